"""Test that streaming job output is independent of batching, arrival order and restarts."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from riskloom.cross_checks import build_cross_check_sql
from riskloom.streaming import queries
from riskloom.streaming.control_tests import ControlEffectivenessJob
from riskloom.streaming.incidents import IncidentStormJob
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_by_key,
    records,
    stopping_at_write,
    write_tables,
)

NOON = datetime(2026, 6, 10, 12, tzinfo=UTC)

# Job name -> (input feeds, table writes per micro-batch).
JOBS = {
    "stream_test_log_ingest": (["control_tests"], 2),
    "stream_control_effectiveness": (["control_tests"], 1),
    "stream_unit_exposure": (["control_tests", "incidents"], 2),
    "stream_incident_windows": (["incidents"], 2),
    "stream_incident_storms": (["incidents"], 2),
    "stream_overdue_actions": (["action_updates"], 2),
    "stream_risk_escalations": (["risk_updates"], 2),
    "stream_high_risk_response": (["risk_updates", "action_updates"], 2),
}


@pytest.mark.parametrize("name", JOBS)
def test_handles_shuffled_input_with_interruption_and_replay(
    spark, tmp_path, messy, name
):
    feeds, writes_per_batch = JOBS[name]
    data_dir = write_tables(tmp_path / "in", **{**messy, **dict.fromkeys(feeds, [])})
    shuffled_rows = {
        feed: random.Random(name).sample(messy[feed], len(messy[feed]))
        for feed in feeds
    }

    def write_chunk(chunk_index, *target_feeds):
        for feed in target_feeds:
            add_parquet_file(data_dir, feed, shuffled_rows[feed][chunk_index::3])

    def run_job():
        return getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")

    write_chunk(0, feeds[0])
    assert_matches_sql(run_job(), build_cross_check_sql(name), data_dir)

    # Simulate a crash after the first batch is fully written but before its checkpoint commit.
    for commit_file in (tmp_path / "out" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_chunk(1, *feeds)
    with stopping_at_write(writes_per_batch):
        run_job()

    write_chunk(0, *feeds[1:])
    write_chunk(2, *feeds)
    assert_matches_sql(run_job(), build_cross_check_sql(name), data_dir)


@pytest.mark.parametrize(
    "name, time",
    [
        ("stream_test_log_ingest", "recorded_at"),
        ("stream_incident_storms", "opened_at"),
        ("stream_risk_escalations", "changed_at"),
        ("stream_high_risk_response", "changed_at"),
    ],
)
def test_handles_out_of_order_time_ranges(spark, tmp_path, messy, name, time):
    feeds, _ = JOBS[name]
    data_dir = write_tables(tmp_path / "in", **{**messy, **dict.fromkeys(feeds, [])})
    for chunk_index in (0, 3, 1, 2):
        for feed in feeds:
            rows = sorted(messy[feed], key=lambda row: row[time] or NOON)
            chunk_size = len(rows) // 4
            add_parquet_file(
                data_dir, feed, rows[chunk_index * chunk_size :][: chunk_size + 10]
            )
        result_df = getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(result_df, build_cross_check_sql(name), data_dir)


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, messy):
    data_dir = write_tables(
        tmp_path / "in", **{**messy, "action_updates": messy["action_updates"][::3]}
    )
    for chunk_index in (1, 2):
        add_parquet_file(
            data_dir, "action_updates", messy["action_updates"][chunk_index::3]
        )
    result_df = queries.stream_overdue_actions(
        spark, data_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert_matches_sql(
        result_df, build_cross_check_sql("stream_overdue_actions"), data_dir
    )
    assert len(list((tmp_path / "out" / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_running_job_picks_up_new_files(spark, tmp_path):
    def ingest_and_get_verdicts(*results):
        base_row = {"test_id": "t", "control_id": "c1", "recorded_at": NOON}
        add_parquet_file(
            data_dir, "control_tests", [{**base_row, "test_result": r} for r in results]
        )
        stream.processAllAvailable()
        return collect_by_key(job.result(), "control_id", "control_effectiveness")

    data_dir = write_tables(
        tmp_path / "in", controls=records("control_id", ["c1"], ["c2"])
    )
    job = ControlEffectivenessJob(spark, data_dir, f"{tmp_path}/out")
    stream = job.start(interval="100 milliseconds", files_per_batch=1)
    try:
        assert ingest_and_get_verdicts("Pass") == {
            "c1": "Effective",
            "c2": "Not Tested",
        }
        assert ingest_and_get_verdicts("Fail", "Fail") == {
            "c1": "Ineffective",
            "c2": "Not Tested",
        }
    finally:
        stream.stop()


def test_late_incident_merges_two_session_windows(spark, tmp_path):
    def ingest_and_get_storm_sizes(*minutes):
        base_row = {"application_id": "a", "recorded_at": NOON}
        incidents = [
            {
                **base_row,
                "incident_id": str(minute),
                "opened_at": NOON + timedelta(minutes=minute),
            }
            for minute in minutes
        ]
        add_parquet_file(data_dir, "incidents", incidents)
        storms_df = IncidentStormJob(spark, data_dir, f"{tmp_path}/out").catch_up()
        return sorted(
            collect_by_key(storms_df, "first_opened_at", "incident_count").values()
        )

    data_dir = write_tables(tmp_path / "in")
    assert ingest_and_get_storm_sizes(0, 10, 70, 80, 90, 120.0001) == [3]
    assert ingest_and_get_storm_sizes(40) == [6]


def test_late_update_retracts_alert(spark, tmp_path):
    def ingest_and_get_alerts(update_id, score):
        update = {
            "update_id": update_id,
            "is_delete": False,
            "changed_at": NOON + timedelta(update_id),
            "recorded_at": NOON,
            "risk_id": "r",
            "risk_status": "Open",
            "residual_score": score,
        }
        add_parquet_file(data_dir, "risk_updates", [update])
        alerts_df = queries.stream_risk_escalations(spark, data_dir, f"{tmp_path}/out")
        return collect_by_key(alerts_df, "update_id", "previous_score")

    data_dir = write_tables(tmp_path / "in")
    assert ingest_and_get_alerts(3, score=20) == {3: None}
    assert ingest_and_get_alerts(1, score=5) == {3: 5}
    assert ingest_and_get_alerts(2, score=15) == {2: 5}


def test_resuming_with_different_reporting_date_raises(spark, tmp_path, empty_dir):
    queries.stream_overdue_actions(spark, empty_dir, str(tmp_path), date(2026, 9, 1))
    with pytest.raises(ValueError, match="needs a new folder"):
        queries.stream_overdue_actions(
            spark, empty_dir, str(tmp_path), date(2026, 9, 2)
        )


def test_missing_feed_raises_instead_of_returning_empty_result(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_incident_storms(spark, str(tmp_path))
