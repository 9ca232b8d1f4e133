"""Test that the standard reports produce physical plans that scale to large tables."""

import re

import pytest

from riskloom.catalog import QUERIES
from riskloom.plans import queries
from riskloom.plans.views import VIEW_NAMES
from tests.support import (
    TINY_PARTITIONS_CONF,
    get_final_plan,
    records,
    session_settings,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def plan_of(spark, messy_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda report: get_final_plan(QUERIES[report](spark, messy_dir))


def find_file_scans(plan, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize("report", VIEW_NAMES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan_of, report):
    assert not re.findall(
        "EvalPython|InPandas|CartesianProduct|Broadcast", plan_of(report)
    )


@pytest.mark.parametrize(
    "report, table, condition",
    [
        ("high_residual_risks", "risks", "GreaterThanOrEqual(residual_score,15)"),
        ("overdue_actions", "issues_actions", "LessThan(due_date,2026-06-01)"),
        ("risk_themes", "control_tests", "In(test_result, [Fail,Partial])"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, report, table, condition):
    (scan,) = find_file_scans(plan_of(report), table)
    assert condition in scan.partition("PushedFilters")[2]


def test_executive_summary_prunes_free_text_and_unused_test_log_columns(plan_of):
    plan = plan_of("executive_summary")
    assert not re.findall("_title|_owner|_name", plan)
    assert {
        scan.partition("ReadSchema: ")[2]
        for scan in find_file_scans(plan, "control_tests")
    } == {
        "struct<control_id:string,test_result:string>",
        "struct<test_id:string,control_id:string>",
    }


@pytest.mark.parametrize(
    "report, most",
    [
        (
            "executive_summary",
            {
                "issues_actions": 2,
                "control_tests": 2,
                "incidents": 2,
                "applications": 4,
            },
        ),
        ("attention_items", {"issues_actions": 3, "control_tests": 2, "incidents": 1}),
        ("unit_report_reconciliation", {"control_tests": 0, "incidents": 0}),
        ("exposure_change_after_updates", {"control_tests": 0, "incidents": 0}),
    ],
)
def test_table_scan_counts_stay_within_limits(plan_of, report, most):
    """The last two reports allow no log scans because they read each log once before this plan runs."""
    plan = plan_of(report)
    assert {
        table: max(len(find_file_scans(plan, table)), most[table]) for table in most
    } == most


def test_top_risks_enrichment_uses_broadcast_semi_join(plan_of):
    assert re.search(
        r"BroadcastHashJoin \[application_id.*LeftSemi", plan_of("top_risks")
    )


def test_id_shared_by_many_applications_triggers_skew_join(spark, tmp_path):
    ids = [f"A{number}" for number in range(5000)]
    data_dir = write_tables(
        tmp_path,
        applications=records("application_id application_name", *zip(ids, ids)),
        incidents=[{"incident_id": "TBC", "application_id": app_id} for app_id in ids],
        issues_actions=[
            {"action_id": "X", "source_type": "Incident PIR", "linked_record_id": "TBC"}
        ],
    )
    with session_settings(spark, TINY_PARTITIONS_CONF):
        attribution_df = queries.action_attribution(spark, data_dir)
        assert re.search(
            r"skew=true\) \[xxhash64\(_link", get_final_plan(attribution_df)
        )
    assert sorted(row.application_name for row in attribution_df.collect()) == sorted(
        ids
    )
