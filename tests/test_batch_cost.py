"""Test that a small incremental batch reads and writes only a fraction of the stored data."""

from datetime import timedelta

import pytest

from riskloom.catalog import QUERIES
from riskloom.cross_checks import build_cross_check_sql
from riskloom.sources import stored
from tests.support import add_parquet_file, logged_tasks, run_sql, write_tables
from tests.worked import HIGH_RISK_DEFAULTS, ago, moment

NUM_RECORDS = 60_000


def make_large_tables(indices):
    """Build one row per index for each table. Incidents share one application, hours apart."""
    rows = [
        {
            **dict.fromkeys(
                ["risk_id", "control_id", "test_id", "action_id"],
                str(index % NUM_RECORDS),
            ),
            **HIGH_RISK_DEFAULTS,
            "linked_record_id": str(index % NUM_RECORDS),
            "incident_id": str(index),
            "application_id": "A",
            "source_type": "Control Test",
            "status": "Open",
            "due_date": ago(1),
            "test_result": "Fail",
            "update_id": index,
            "is_delete": False,
            "opened_at": moment(0) - timedelta(hours=index % NUM_RECORDS),
            **dict.fromkeys(
                ["changed_at", "recorded_at"], moment(index // NUM_RECORDS * 40)
            ),
        }
        for index in indices
    ]
    event_tables = ["control_tests", "incidents", "risk_updates", "action_updates"]
    return dict.fromkeys(["risks", "controls", "issues_actions", *event_tables], rows)


@pytest.mark.parametrize(
    "name, feed",
    [
        ("action_register_upsert", "action_updates"),
        ("control_test_summary_incremental", "control_tests"),
        ("stream_overdue_actions", "action_updates"),
        ("stream_risk_escalations", "risk_updates"),
        ("stream_incident_storms", "incidents"),
        ("stream_unit_exposure", "control_tests"),
    ],
)
def test_small_batch_avoids_full_scan_and_rewrite(spark, tmp_path, name, feed):
    applications = [{"application_id": "A", "business_unit": "North"}]
    data_dir = write_tables(
        tmp_path / "in",
        applications=applications,
        **make_large_tables(range(NUM_RECORDS)),
    )
    QUERIES[name](spark, data_dir, f"{tmp_path}/out")
    initial_markers = set((tmp_path / "out").rglob(stored.COMMIT_MARKER))

    batch = make_large_tables([NUM_RECORDS + 30_000, NUM_RECORDS + 30_001])[feed]
    add_parquet_file(data_dir, feed, batch)
    input_dir = (
        data_dir
        if name.startswith("stream")
        else write_tables(tmp_path / "new", **{feed: batch})
    )
    with logged_tasks(spark, tmp_path / "events") as tasks:
        result_df = QUERIES[name](spark, input_dir, f"{tmp_path}/out")

    written_dirs = [
        str(marker.parent)
        for marker in set((tmp_path / "out").rglob(stored.COMMIT_MARKER))
        - initial_markers
    ]
    assert (
        0
        < sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < NUM_RECORDS / 4
    )
    assert 0 < spark.read.parquet(*written_dirs).count() < 20
    assert result_df.count() == run_sql(build_cross_check_sql(name), data_dir).num_rows
