"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_cdc_schema(base_schema: StructType) -> StructType:
    envelope = _build_schema(
        update_id=LONG, is_delete=FLAG, changed_at=TIME, recorded_at=TIME
    )
    return StructType(envelope.fields + base_schema.fields)


APPLICATIONS = _build_schema(
    application_id=TEXT,
    application_name=TEXT,
    business_unit=TEXT,
    criticality=TEXT,
    business_owner=TEXT,
    technology_owner=TEXT,
    hosting_model=TEXT,
    data_sensitivity=TEXT,
    tier=TEXT,
)
RISKS = _build_schema(
    risk_id=TEXT,
    application_id=TEXT,
    risk_category=TEXT,
    risk_title=TEXT,
    risk_owner=TEXT,
    inherent_likelihood=INT,
    inherent_impact=INT,
    inherent_score=INT,
    residual_score=INT,
    risk_status=TEXT,
    identified_date=DATE,
    target_treatment_date=DATE,
)
CONTROLS = _build_schema(
    control_id=TEXT,
    risk_id=TEXT,
    control_name=TEXT,
    control_type=TEXT,
    frequency=TEXT,
    control_owner=TEXT,
    control_status=TEXT,
    key_control=TEXT,
)
ISSUES_ACTIONS = _build_schema(
    action_id=TEXT,
    source_type=TEXT,
    linked_record_id=TEXT,
    action_title=TEXT,
    action_owner=TEXT,
    due_date=DATE,
    status=TEXT,
    severity=TEXT,
)
CONTROL_TESTS = _build_schema(
    test_id=TEXT,
    control_id=TEXT,
    test_result=TEXT,
    failed_samples=INT,
    test_date=DATE,
    recorded_at=TIME,
)
INCIDENTS = _build_schema(
    incident_id=TEXT,
    application_id=TEXT,
    severity=TEXT,
    sla_breached=FLAG,
    opened_at=TIME,
    resolved_at=TIME,
    recorded_at=TIME,
)
RISK_UPDATES = _build_cdc_schema(RISKS)
ACTION_UPDATES = _build_cdc_schema(ISSUES_ACTIONS)
EXPORT_LINES = _build_schema(
    line_id=LONG, file_name=TEXT, table_name=TEXT, line_no=INT, line_text=TEXT
)

SCHEMAS = {
    "applications": APPLICATIONS,
    "risks": RISKS,
    "controls": CONTROLS,
    "issues_actions": ISSUES_ACTIONS,
    "control_tests": CONTROL_TESTS,
    "incidents": INCIDENTS,
    "risk_updates": RISK_UPDATES,
    "action_updates": ACTION_UPDATES,
    "export_lines": EXPORT_LINES,
}

# A register's first column is its primary key. Logs may contain duplicate IDs and duplicate rows.
REGISTER_TABLES = ("applications", "risks", "controls", "issues_actions")
LOG_TABLES = ("control_tests", "incidents")
SOURCE_TABLES = REGISTER_TABLES + LOG_TABLES

# None of the nine reports reads these columns, so log tables may omit them.
OPTIONAL_COLUMNS = {
    "control_tests": ("recorded_at",),
    "incidents": ("opened_at", "resolved_at", "recorded_at"),
}


def id_column(table: str) -> str:
    """Return the name of the table's ID column."""
    return SCHEMAS[table].names[0]
