"""Tests for the standard reports, using a small risk register and hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from riskloom import ExposureWeights, RagThresholds, Tables, load_tables
from riskloom.plans import executive, league_tables, queries, views
from riskloom.sources.schemas import REGISTER_TABLES
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    rows_of,
    write_tables,
)

AS_OF = date(2026, 6, 1)
RECORDED_AT_DEFAULTS = {"recorded_at": datetime(2026, 5, 1, tzinfo=UTC)}
FALLBACK_UNIT = "Enterprise / Audit"

APPLICATIONS = records(
    "application_id application_name business_unit criticality technology_owner",
    ("app1", "Ledger", "North", "Critical", None),
    ("app2", None, "South", "High", "  "),
    ("app3", "Portal", "West", "Critical", "x"),
)
RISKS = records(
    "risk_id application_id risk_category risk_owner inherent_score residual_score risk_status "
    "target_treatment_date",
    ("r1", "app1", "Cyber", "x", 25, 20, "Open", date(2026, 5, 31)),
    ("r2", "app1", "Cyber", None, 20, 15, "Treatment in progress", AS_OF),
    ("r3", "app2", "Privacy", "x", 15, 8, "Open", None),
    ("r4", "app2", "Legacy", "  ", 25, 19, "Closed", date(2026, 1, 1)),
    ("r5", "app9", "Vendor", "x", 19, 14, "Open", date(2026, 7, 1)),
    ("r6", "app2", "Privacy", "x", 8, 7, None, date(2026, 1, 1)),
    ("r7", "app2", "Privacy", "x", None, None, "Open", date(2026, 7, 1)),
)
CONTROLS = records(
    "control_id risk_id control_owner control_status",
    ("c1", "r1", "x", "Active"),
    ("c2", "r1", "x", "Active"),
    ("c3", "r3", "x", "Active"),
    ("c4", "r4", "x", "Active"),
    ("c5", "r3", None, "Retired"),
    ("c6", "r5", "x", "Active"),
)
TEST_RESULTS_BY_CONTROL = {
    "c1": ["Fail"] * 2,
    "c2": ["Pass"] * 9 + ["Partial"],
    "c3": ["Pass"] * 8 + ["Partial"],
    "c4": ["Pass"] * 19 + ["Fail"],
    "c6": ["Pass"] * 18 + ["Partial"] * 2,
}
INCIDENTS = records(
    "incident_id application_id severity sla_breached",
    ("i1", "app1", "Major", True),
    ("i2", "app2", "Low", False),
    ("i3", "app9", "Critical", True),
)
ACTIONS = records(
    "action_id source_type linked_record_id days status severity action_owner",
    ("x1", "Risk", "r1", 90, "Open", "High", "x"),
    ("x2", "Risk", "r4", 60, "In progress", "Low", "x"),
    ("x3", "Control Test", "c3-1", 59, "Open", "Critical", "x"),
    ("x4", "Control Test", "c1", 30, "Open", "Low", "x"),
    ("x5", "Incident PIR", "i1", 29, "Open", "High", "x"),
    ("x6", "Audit Finding", "i1", 1, "Open", "Low", None),
    ("x7", "Risk", "r2", 0, "Overdue", "High", "x"),
    ("x8", "Risk", "r1", 120, "Closed", "High", "x"),
    ("x9", "Risk", "r5", 89, "Open", "Critical", "x"),
)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        applications=APPLICATIONS,
        risks=[{**risk, "identified_date": date(2026, 5, 1)} for risk in RISKS],
        controls=CONTROLS,
        control_tests=[
            {
                "test_id": f"{control_id}-{n}",
                "control_id": control_id,
                "test_result": result,
                **RECORDED_AT_DEFAULTS,
            }
            for control_id, results in TEST_RESULTS_BY_CONTROL.items()
            for n, result in enumerate(results, start=1)
        ],
        incidents=[{**incident, **RECORDED_AT_DEFAULTS} for incident in INCIDENTS],
        issues_actions=[
            {**row, "due_date": AS_OF - timedelta(row["days"])} for row in ACTIONS
        ],
    )


def test_risk_base(spark, example):
    columns = (
        "business_unit",
        "inherent_rating",
        "residual_rating",
        "treatment_status",
    )
    on_track = "On Track / Closed"
    assert collect_by_key(queries.risk_base(spark, example), "risk_id", *columns) == {
        "r1": ("North", "Critical", "Critical", "Treatment Overdue"),
        "r2": ("North", "Critical", "High", on_track),
        "r3": ("South", "High", "Medium", on_track),
        "r4": ("South", "Critical", "High", on_track),
        "r5": (None, "High", "Medium", on_track),
        "r6": ("South", "Medium", "Low", on_track),
        "r7": ("South", "Low", "Low", on_track),
    }


def test_reporting_date_determines_age_and_overdue_status(spark, example):
    next_day = AS_OF + timedelta(1)
    risks_df = queries.risk_base(spark, example, next_day)
    assert collect_by_key(risks_df, "risk_id", "risk_age_days", "treatment_status")[
        "r2"
    ] == (
        32,
        "Treatment Overdue",
    )
    overdue_df = queries.overdue_actions(spark, example, next_day)
    assert collect_by_key(overdue_df, "action_id", "days_overdue")["x7"] == 1


def test_control_effectiveness(spark, example):
    report_df = queries.control_effectiveness(spark, example)
    assert collect_by_key(
        report_df, "control_id", "pass_rate_pct", "control_effectiveness"
    ) == {
        "c1": (Decimal("0.00"), "Ineffective"),
        "c2": (Decimal("90.00"), "Effective"),
        "c3": (Decimal("88.89"), "Needs Attention"),
        "c4": (Decimal("95.00"), "Needs Attention"),
        "c5": (None, "Not Tested"),
        "c6": (Decimal("90.00"), "Needs Attention"),
    }


def test_high_residual_risks(spark, example):
    report_df = queries.high_residual_risks(spark, example)
    assert collect_by_key(report_df, "risk_id", "recommended_management_action") == {
        "r1": "Immediate executive attention",
        "r2": "Prioritise remediation",
    }


def test_overdue_actions_use_due_date_not_overdue_status(spark, example):
    report_df = queries.overdue_actions(spark, example)
    assert collect_by_key(report_df, "action_id", "ageing_band", "action_priority") == {
        "x1": ("90+ days", "Escalate"),
        "x2": ("60-89 days", "Management attention"),
        "x3": ("30-59 days", "Management attention"),
        "x4": ("30-59 days", "Management attention"),
        "x5": ("1-29 days", "Monitor"),
        "x6": ("1-29 days", "Monitor"),
        "x9": ("60-89 days", "Escalate"),
    }


def test_unit_and_application_fall_back_independently(spark, example):
    report_df = queries.action_attribution(spark, example)
    fallback_app = "Not application-specific"
    assert collect_by_key(
        report_df, "action_id", "business_unit", "application_name"
    ) == {
        **dict.fromkeys(["x1", "x5", "x7", "x8"], ("North", "Ledger")),
        **dict.fromkeys(["x2", "x3"], ("South", fallback_app)),
        **dict.fromkeys(["x4", "x6", "x9"], (FALLBACK_UNIT, fallback_app)),
    }


def test_risk_themes_exclude_themes_without_open_risks(spark, example):
    report_df = queries.risk_themes(spark, example)
    assert collect_by_key(report_df, *report_df.columns) == {
        "Cyber": (2, 2, Decimal("17.50"), 2, 2, 1, 2, 1, 16, "Priority 1"),
        "Vendor": (1, 0, Decimal("14.00"), 1, 0, 2, 1, 1, 4, "Priority 2"),
        "Privacy": (2, 0, Decimal("8.00"), 2, 0, 1, 0, 0, 0, "Monitor"),
    }


def test_executive_summary(spark, example):
    report_df = queries.executive_summary(spark, example)
    assert collect_by_key(report_df, *report_df.columns) == {
        "North": (1, 2, 2, Decimal("17.50"), 2, 2, 1, 1, 1, 1, 3, 2, 23, "Green"),
        FALLBACK_UNIT: (0, 0, 0, Decimal("0.00"), 0, 0, 0, 0, 0, 0, 3, 3, 12, "Green"),
        "South": (1, 2, 0, Decimal("8.00"), 3, 1, 1, 1, 0, 0, 2, 2, 9, "Green"),
        "West": (0, 0, 0, Decimal("0.00"), 0, 0, 0, 0, 0, 0, 0, 0, 0, "Green"),
    }


def test_rag_status_by_tertile_and_by_custom_thresholds(spark, example):
    ranked_df = queries.executive_summary_ranked(spark, example)
    strict_df = queries.executive_summary(
        spark, example, thresholds=RagThresholds(red=12, amber=9)
    )
    expected_rag = {
        "North": "Red",
        FALLBACK_UNIT: "Red",
        "South": "Amber",
        "West": "Green",
    }
    assert collect_by_key(ranked_df, "business_unit", "executive_rag") == expected_rag
    assert collect_by_key(strict_df, "business_unit", "executive_rag") == expected_rag


def test_custom_exposure_weights(spark, example):
    weights = ExposureWeights(1000, 100, 10, 1)
    summary_df = executive.executive_summary(
        load_tables(spark, example), AS_OF, weights=weights
    )
    assert (
        collect_by_key(summary_df, "business_unit", "risk_exposure_score")["North"]
        == 2221
    )


def test_data_quality_checks(spark, example):
    assert collect_by_key(
        queries.data_quality_checks(spark, example), "source_table", "issue_count"
    ) == {
        "Risks": 2,
        "Controls": 1,
        "Applications": 1,
        "Risks / Controls": 1,
        "Issues_Actions": 1,
    }


def test_attention_items(spark, example):
    assert collect_by_key(
        queries.attention_items(spark, example), "item_id", "priority_score"
    ) == {
        **{"r1": 20, "r2": 15},
        **{"c1": 2, "c3": 1, "c4": 1, "c5": 0, "c6": 2},
        **{"x1": 90, "x2": 60, "x3": 59, "x4": 30, "x5": 29, "x6": 1, "x9": 89},
    }


@pytest.mark.parametrize(
    "query, column, order",
    [
        (queries.top_risks, "risk_id", "r1 r4 r2 r5 r3 r6 r7"),
        (queries.weakest_controls, "control_id", "c1 c4 c6 c2 c3 c5"),
        (queries.high_risks_by_score, "risk_id", "r1 r2"),
        (queries.overdue_by_age, "action_id", "x1 x9 x2 x3 x4 x5 x6"),
        (queries.themes_by_score, "risk_category", "Cyber Vendor Privacy"),
        (queries.units_by_exposure, "executive_rag", "Red Red Amber Green"),
        (queries.checks_by_count, "severity", "High High High Critical High"),
        (
            queries.top_attention_items,
            "item_id",
            "x1 x9 x2 x3 x4 x5 r1 r2 c1 c6 x6 c3 c4 c5",
        ),
    ],
)
def test_league_tables_are_sorted_by_position(
    spark, example, cluster_plans, query, column, order
):
    rows = query(spark, example).select("position", column).collect()
    assert [tuple(row) for row in rows] == list(enumerate(order.split(), start=1))


def test_top_n_attention_items_rank_across_item_types(spark, example):
    top_df = league_tables.top_attention_items(
        load_tables(spark, example), date(2026, 3, 20), count=4
    )
    assert collect_by_key(top_df, "position", "item_id") == {
        1: "r1",
        2: "x1",
        3: "x9",
        4: "r2",
    }


def test_published_views_can_be_queried_and_replaced(spark, example):
    views.publish_views(load_tables(spark, example), date(2020, 1, 1))
    assert spark.sql("SELECT * FROM vw_OverdueRemediationActions").isEmpty()
    views.publish_views(load_tables(spark, example), AS_OF)
    for report_name, view in views.VIEW_NAMES.items():
        view_df = spark.sql(f"SELECT * FROM {view}")
        query = getattr(queries, report_name)
        assert view_df.columns == query(spark, example).columns
        assert_same_rows(rows_of(view_df), rows_of(query(spark, example)))


def test_other_sessions_can_read_views_over_logs_without_timestamps(spark, example):
    source_tables = load_tables(spark, example)
    tables = Tables.of(
        **{name: source_tables[name] for name in REGISTER_TABLES},
        control_tests=source_tables.control_tests.drop("recorded_at"),
        incidents=source_tables.incidents.drop(
            "opened_at", "resolved_at", "recorded_at"
        ),
    )
    views.publish_views(tables, AS_OF, to_all_sessions=True)
    summary_df = spark.newSession().table("global_temp.vw_ExecutiveRiskSummary_Final")
    assert (
        collect_by_key(summary_df, "business_unit", "risk_exposure_score")["North"]
        == 23
    )
