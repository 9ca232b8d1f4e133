"""Test that repeated log archiving stores every row exactly once and leaves scores unchanged."""

from datetime import date

import pytest

from riskloom import load_tables
from riskloom.cross_checks import build_cross_check_sql
from riskloom.jobs.queries import log_retention_archive
from riskloom.jobs.retention import LogArchive
from riskloom.sources.schemas import LOG_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    rows_of,
    stopping_at_write,
    write_tables,
)
from tests.worked import ago, moment, table

MARCH = date(2026, 3, 1)
APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
SCORES_SQL = f"SELECT business_unit, risk_exposure_score FROM ({build_cross_check_sql('executive_summary')})"


@pytest.fixture
def cycle(spark, tmp_path):
    """Run a retention cycle, validate it against the full logs, and return the archived test IDs."""
    output_dir = str(tmp_path / "out")

    def run_cycle(data_dir, keep_from, full_dir=None):
        full_dir = full_dir or data_dir
        archive = LogArchive(spark, output_dir)
        report_df = log_retention_archive(spark, data_dir, output_dir, keep_from)
        assert not [file for file in report_df.inputFiles() if "/_archive/" in file]
        assert_matches_sql(
            report_df.select("business_unit", "risk_exposure_score"),
            SCORES_SQL,
            full_dir,
        )

        live_tables = archive.with_live_logs(load_tables(spark, data_dir))
        archived_rows = {log: rows_of(archive.archived(log)) for log in LOG_TABLES}
        for log, rows in archived_rows.items():
            assert_same_rows(
                rows_of(live_tables[log]) + rows, read_table(full_dir, log)
            )
            assert sum(
                total["entries"] for total in rows_of(archive.totals(log))
            ) == len(rows)
        return sorted(row["test_id"] for row in archived_rows["control_tests"])

    return run_cycle


def test_archiving_is_incremental_across_interruption_and_reruns(
    cycle, tmp_path, messy, messy_dir
):
    first_ids = cycle(messy_dir, MARCH)
    first_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("out/_archive/*/*/*")
    }
    live_logs = {
        log: read_table(tmp_path / "out" / "current", log) for log in LOG_TABLES
    }
    live_dir = write_tables(tmp_path / "live", **messy | live_logs)
    with stopping_at_write(1):
        cycle(live_dir, APRIL)
    second_ids = cycle(live_dir, APRIL, full_dir=messy_dir)
    assert 0 < len(first_ids) < len(second_ids) < len(messy["control_tests"])
    assert cycle(messy_dir, APRIL) == second_ids
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in first_mtimes.items())


def test_archived_id_is_restored_while_referenced(cycle, tmp_path):
    def write_inputs(name, tests, actions=()):
        return write_tables(
            tmp_path / name,
            applications=table(
                "application_id business_unit", ("A", "North"), ("B", None)
            ),
            risks=table("risk_id application_id", ("R", "A")),
            controls=table("control_id risk_id", ("C", "R")),
            control_tests=tests,
            issues_actions=actions,
        )

    failed_test_fields = {
        "control_id": "C",
        "test_result": "Fail",
        "recorded_at": moment(0),
    }
    ids = [("cited",), ("cited",), ("redone",), ("quiet",)]
    old_tests = table("test_id", *ids, test_date=ago(200), **failed_test_fields)
    new_tests = table("test_id test_date", ("redone", ago(40)), **failed_test_fields)
    open_actions = table(
        "action_id source_type linked_record_id status due_date",
        ("X", "Control Test", "cited", "Open", ago(5)),
    )
    assert cycle(write_inputs("first", old_tests), APRIL) == [
        "cited",
        "cited",
        "quiet",
        "redone",
    ]
    full_dir = write_inputs("whole", old_tests + new_tests, open_actions)
    for attempt in ("second", "again"):
        assert cycle(
            write_inputs(attempt, new_tests, open_actions), APRIL, full_dir
        ) == ["quiet"]
    assert len(cycle(write_inputs("third", old_tests + new_tests), MAY)) == 5
