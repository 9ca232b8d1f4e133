"""A star schema for the three dashboard pages.

Dashboard tools join text case-insensitively and cannot join on null, so units, themes and
applications get numeric surrogate keys. Each key is a hash of the exact name or id, so it is stable
across exports. Every foreign key in a fact table has a dimension row, which may be "(unassigned)".
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from riskloom.functions import rules
from riskloom.functions.dates import utc_date
from riskloom.operators.reshape import union_by_name
from riskloom.plans.executive import business_units
from riskloom.plans.links import with_application
from riskloom.plans.shared import SharedStages
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables

_UNASSIGNED_LABEL = "(unassigned)"
_SURROGATE_KEY_COLUMNS = {
    "business_unit": "unit_key",
    "risk_category": "theme_key",
    "application_name": "application_key",
}
_ID_MARKER = "#"

# The tables used by each dashboard page.
TABLES_BY_PAGE = {
    "Overview": (
        "dim_business_unit",
        "dim_application",
        "dim_theme",
        "fact_unit_exposure",
        "fact_risk",
        "fact_incident_day",
    ),
    "Themes and controls": (
        "dim_business_unit",
        "dim_application",
        "dim_theme",
        "fact_theme_score",
        "fact_control",
    ),
    "Remediation and data quality": (
        "dim_business_unit",
        "dim_application",
        "fact_overdue_action",
        "fact_attention_item",
        "fact_data_quality",
    ),
}


def _surrogate_key(column_name: str) -> Column:
    natural_key = col(column_name)
    if column_name == "application_name":
        natural_key = when(natural_key.startswith(_ID_MARKER), natural_key)
    return xxhash64(natural_key).alias(_SURROGATE_KEY_COLUMNS[column_name])


def _build_dimension(members: DataFrame) -> DataFrame:
    """Build keys and labels from a single column of names, always including a null member."""
    (column_name,) = members.columns
    unassigned_row = members.sparkSession.range(0, 1, 1, 1).select(
        lit(None).cast("string")
    )
    label = coalesce(column_name, lit(_UNASSIGNED_LABEL)).alias("label")
    return (
        members.union(unassigned_row)
        .distinct()
        .select(_surrogate_key(column_name), column_name, label)
    )


def _with_surrogate_keys(df: DataFrame) -> DataFrame:
    return df.select(
        *(
            _surrogate_key(name) if name in _SURROGATE_KEY_COLUMNS else name
            for name in df.columns
        )
    )


def _replace_name_with_id(applications: DataFrame) -> DataFrame:
    """Replace application names, which are not unique, with prefixed ids for use in reports."""
    return applications.withColumn(
        "application_name", concat(lit(_ID_MARKER), "application_id")
    )


def _build_application_dimension(applications: DataFrame) -> DataFrame:
    unassigned_row = applications.sparkSession.range(0, 1, 1, 1).select(
        lit(_UNASSIGNED_LABEL).alias("label")
    )
    labelled = applications.withColumn(
        "label", coalesce("application_name", "application_id")
    )
    return _with_surrogate_keys(
        _replace_name_with_id(union_by_name([labelled, unassigned_row]))
    )


def build_dashboard_model(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the dimension and fact tables, keyed by name."""
    applications = tables.applications
    tables = tables.replace(applications=_replace_name_with_id(applications))
    stages = SharedStages(tables, [as_of])
    reports = stages.reports(as_of)
    application_attributes = applications.drop(
        "application_id", *_SURROGATE_KEY_COLUMNS
    ).columns
    dimension_columns = ("application_name", "business_unit")
    daily_incidents = tables.incidents.groupBy(
        "application_id", utc_date("opened_at").alias("opened_date")
    ).agg(
        count("*").alias("entries"),
        count_if(rules.is_severe_incident()).alias("high_severity_incidents"),
        count_if("sla_breached").alias("sla_breached_incidents"),
    )
    return {
        "dim_business_unit": _build_dimension(business_units(tables.applications)),
        "dim_theme": _build_dimension(tables.risks.select("risk_category")),
        "dim_application": _build_application_dimension(applications),
        "fact_unit_exposure": _with_surrogate_keys(reports["executive_summary_ranked"]),
        "fact_risk": _with_surrogate_keys(
            reports["risk_base"].drop(*application_attributes)
        ),
        "fact_incident_day": _with_surrogate_keys(
            with_application(daily_incidents, tables, *dimension_columns)
        ),
        "fact_theme_score": _with_surrogate_keys(reports["risk_themes"]),
        "fact_control": _with_surrogate_keys(
            reports["control_effectiveness"].drop("risk_title")
        ),
        "fact_overdue_action": _with_surrogate_keys(stages.overdue_actions(as_of)),
        "fact_attention_item": _with_surrogate_keys(reports["attention_items"]),
        "fact_data_quality": reports["data_quality_checks"],
    }


def export_dashboard_model(tables: Tables, output_dir: str, as_of: date) -> DataFrame:
    """Overwrite the stored model and list its tables with their pages and row and column counts."""
    stored_tables = TableSet(tables.risks.sparkSession, output_dir).replace(
        build_dashboard_model(tables, as_of)
    )
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            lit("dimension" if name.startswith("dim_") else "fact").alias("kind"),
            lit(
                [
                    page
                    for page, table_names in TABLES_BY_PAGE.items()
                    if name in table_names
                ]
            ).alias("pages"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in stored_tables.items()
    )
