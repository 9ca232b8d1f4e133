"""Tests for batch job outputs, recovery from interruption and idempotent reruns."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, size

from riskloom import load_tables
from riskloom.concurrency import run_concurrently
from riskloom.cross_checks import build_cross_check_sql
from riskloom.history.queries import daily_exposure_history
from riskloom.jobs import queries
from riskloom.jobs.action_register import ActionRegister
from riskloom.jobs.control_totals import ControlTotals
from riskloom.jobs.loads import assign_monthly_loads, list_load_names, split_loads
from riskloom.jobs.report_refresh import ReportArchive
from riskloom.plans.shared import SharedStages
from riskloom.plans.views import VIEW_NAMES, build_standard_reports
from riskloom.quality.queries import quality_gated_release, risk_register_validation
from riskloom.sources.stored import COMMIT_MARKER, UpsertTable, SnapshotTable, TableSet
from riskloom.sources.tables import SchemaError
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    logged_tasks,
    read_table,
    records,
    rows_of,
    run_sql,
    stopping_at_write,
    write_tables,
)

APRIL, JUNE = date(2026, 4, 1), date(2026, 6, 1)


def list_committed_dirs(root):
    return {marker.parent for marker in Path(root).rglob(COMMIT_MARKER)}


def test_refresh_resumes_and_stores_all_reports_for_each_date(
    spark, tmp_path, messy_dir
):
    archive = ReportArchive(spark, str(tmp_path))
    dates = [APRIL, JUNE]
    with stopping_at_write(2):
        queries.scheduled_report_refresh(spark, messy_dir, str(tmp_path), dates)
    assert archive.is_finished(APRIL) and not archive.is_finished(JUNE)
    before = list_committed_dirs(tmp_path)

    stored = queries.scheduled_report_refresh(
        spark, messy_dir, str(tmp_path), dates, resume=True
    )
    assert {row.as_of for row in stored.collect()} == set(dates)
    assert {path.parent.name for path in list_committed_dirs(tmp_path) - before} == {
        f"as_of={JUNE}"
    }
    for report in VIEW_NAMES:
        for as_of in dates:
            sql = build_cross_check_sql(report).replace(str(JUNE), str(as_of))
            assert_matches_sql(
                archive.read(report, [as_of]).drop("as_of"), sql, messy_dir
            )


def test_refresh_atomically_overwrites_only_requested_date(
    spark, tmp_path, messy, messy_dir, empty_dir
):
    def count_risks_by_date():
        risks_df = archive.read("risk_base", [APRIL, JUNE])
        return collect_by_key(risks_df.groupBy("as_of").count(), "as_of", "count")

    archive = ReportArchive(spark, str(tmp_path))
    risk_count = len(messy["risks"])
    archive.refresh(load_tables(spark, messy_dir), [APRIL, JUNE])
    with stopping_at_write(1):
        archive.refresh(load_tables(spark, empty_dir), [JUNE])
    assert count_risks_by_date() == {APRIL: risk_count, JUNE: risk_count}
    archive.refresh(load_tables(spark, empty_dir), [JUNE])
    assert count_risks_by_date() == {APRIL: risk_count}


def test_refresh_matches_reports_on_duplicate_and_null_ids(
    spark, tmp_path, repeated_dir
):
    archive = ReportArchive(spark, str(tmp_path))
    tables = load_tables(spark, repeated_dir)
    archive.refresh(tables, [JUNE, APRIL])
    reports = build_standard_reports(tables, APRIL)

    def assert_report_matches(name):
        assert_same_rows(
            rows_of(archive.read(name, [APRIL]).drop("as_of")), rows_of(reports[name])
        )

    run_concurrently(spark, assert_report_matches, VIEW_NAMES)


def test_refresh_scans_control_tests_twice(
    spark, tmp_path, long_log_dir, cluster_plans
):
    with logged_tasks(spark, tmp_path / "events") as tasks:
        queries.scheduled_report_refresh(
            spark, long_log_dir, f"{tmp_path}/out", [APRIL, JUNE]
        )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) // 10_000 == 2


def test_counts_overdue_actions_per_date_without_rescanning_input(spark, tmp_path):
    due_dates = [date(2026, 3, 31), APRIL, date(2026, 5, 31), JUNE, None]
    actions = ((f"X{n}", "Risk", "R", "Open", due) for n, due in enumerate(due_dates))
    data_dir = write_tables(
        tmp_path,
        risks=records("risk_id risk_category risk_status", ("R", "IT", "Open")),
        issues_actions=records(
            "action_id source_type linked_record_id status due_date", *actions
        ),
    )
    stages = SharedStages(load_tables(spark, data_dir), [JUNE, APRIL])
    for as_of, overdue in {APRIL: 1, JUNE: 3}.items():
        reports = stages.reports(as_of)
        assert not any(
            data_dir in file for df in reports.values() for file in df.inputFiles()
        )
        for name in ("risk_themes", "executive_summary"):
            assert reports[name].select(
                "open_actions", "overdue_actions"
            ).collect() == [(5, overdue)]
        checks = collect_by_key(
            reports["data_quality_checks"], "source_table", "issue_count"
        )
        assert checks["Issues_Actions"] == reports["overdue_actions"].count() == overdue
    with pytest.raises(ValueError, match="2026-05-01"):
        stages.reports(date(2026, 5, 1))


def test_refresh_validates_schemas_before_writing(spark, tmp_path, messy_dir):
    for table in Path(messy_dir).iterdir():
        source = (
            table.with_name("risks.parquet")
            if table.name == "incidents.parquet"
            else table
        )
        (tmp_path / table.name).symlink_to(source)
    with pytest.raises(SchemaError, match="incidents.incident_id"):
        queries.scheduled_report_refresh(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_worklist_export_writes_one_csv_partition_per_unit(spark, tmp_path, messy_dir):
    queries.attention_worklist_export(spark, messy_dir, str(tmp_path), date(2030, 1, 1))
    exported_df = queries.attention_worklist_export(spark, messy_dir, str(tmp_path))
    assert_matches_sql(exported_df, build_cross_check_sql("attention_items"), messy_dir)

    rows, csv_rows = rows_of(exported_df), []
    partition_dirs = list(tmp_path.glob("current/unit=*"))
    for partition_dir in partition_dirs:
        (csv_path,) = partition_dir.glob("*.csv")
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            unit_rows = list(csv.DictReader(csv_file))
        assert len({row["business_unit"] for row in unit_rows}) == 1
        csv_rows += unit_rows
    assert len(partition_dirs) == len({row["business_unit"] for row in rows})
    expected = [
        {name: "" if v is None else str(v) for name, v in row.items()} for row in rows
    ]
    assert_same_rows(csv_rows, expected)
    assert spark.read.csv(
        str(tmp_path), header=True, multiLine=True, escape='"'
    ).count() == len(rows)


def test_dashboard_facts_have_valid_foreign_keys_and_reconcile(
    spark, tmp_path, messy_dir
):
    manifest = queries.dashboard_model_export(spark, messy_dir, str(tmp_path))
    row_counts = collect_by_key(
        manifest.where(size("pages") > 0), "table_name", "row_count"
    )
    model_dir = Path(TableSet(spark, str(tmp_path)).current().folder)
    model = {
        table.stem: read_table(model_dir, table.stem)
        for table in model_dir.glob("*.parquet")
    }
    assert row_counts == {name: len(rows) for name, rows in model.items()}
    for key, dimension in [
        ("unit_key", "dim_business_unit"),
        ("theme_key", "dim_theme"),
        ("application_key", "dim_application"),
    ]:
        dim_keys = [row[key] for row in model[dimension]]
        assert len(dim_keys) == len(set(dim_keys)) and None not in dim_keys
        assert {
            row[key] for rows in model.values() for row in rows if key in row
        } <= set(dim_keys)

    app_by_key = {
        row["application_key"]: row["application_id"]
        for row in model["dim_application"]
    }
    app_by_risk = {
        row["risk_id"]: app_by_key[row["application_key"]] for row in model["fact_risk"]
    }
    for row in [*model["fact_risk"], *model["fact_incident_day"]]:
        is_known = row["application_id"] in app_by_key.values()
        assert app_by_key[row["application_key"]] == (
            row["application_id"] if is_known else None
        )
    for row in model["fact_control"]:
        assert app_by_key[row["application_key"]] == app_by_risk.get(row["risk_id"])
    for row in (
        row for row in model["fact_overdue_action"] if row["source_type"] == "Risk"
    ):
        assert app_by_key[row["application_key"]] == app_by_risk.get(
            row["linked_record_id"]
        )

    unit_keys = {
        row["business_unit"]: row["unit_key"] for row in model["dim_business_unit"]
    }
    drill_downs = {
        "failed_control_tests": ("fact_control", "failed_tests"),
        "high_severity_incidents": ("fact_incident_day", "high_severity_incidents"),
        "overdue_actions": ("fact_overdue_action", "matches"),
    }
    summary = run_sql(build_cross_check_sql("executive_summary"), messy_dir).to_pylist()
    for unit in (row for row in summary if row["business_unit"] is not None):
        key = unit_keys[unit["business_unit"]]
        for measure, (fact, column) in drill_downs.items():
            unit_values = [row[column] for row in model[fact] if row["unit_key"] == key]
            assert unit[measure] == sum(unit_values)


def test_action_register_merge_is_order_independent_and_idempotent(
    spark, tmp_path, messy_dir
):
    tables = load_tables(spark, messy_dir)
    register = ActionRegister(spark, str(tmp_path))
    register.initialise(tables.issues_actions)
    loads = list(split_loads(assign_monthly_loads(tables.action_updates)).items())
    for name, updates in [*reversed(loads), loads[1], ("resent", loads[0][1])]:
        register.merge(name, updates)
    assert_matches_sql(
        register.read(), build_cross_check_sql("action_register_upsert"), messy_dir
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_control_totals_merge_is_order_independent_and_idempotent(
    spark, tmp_path, messy_dir, direction
):
    totals = ControlTotals(spark, str(tmp_path))
    tests_df = assign_monthly_loads(load_tables(spark, messy_dir).control_tests)
    loads = list_load_names(tests_df)[::direction]
    for load in [*loads, loads[1]]:
        totals.merge(tests_df.where(col("load") == load))
    totals.merge(tests_df.withColumn("load", lit("resent")))
    sql = build_cross_check_sql("control_test_summary_incremental")
    assert_matches_sql(totals.read(), sql, messy_dir)


def test_control_totals_are_correct_after_each_backfill_load(
    spark, tmp_path, messy, messy_dir
):
    queries.control_test_summary_incremental(spark, messy_dir, f"{tmp_path}/out")
    totals = ControlTotals(spark, f"{tmp_path}/out")
    sql = build_cross_check_sql("control_test_summary_incremental")
    entries = [(f"{row['recorded_at']:%Y-%m}", row) for row in messy["control_tests"]]
    loads = sorted(
        path.name.split("_")[1] for path in list_committed_dirs(tmp_path / "out/totals")
    )
    assert len(loads) == len(dict(entries))
    for load, next_load in zip(loads, [*loads[1:], None]):
        loaded_rows = [row for month, row in entries if month <= load]
        data_dir = write_tables(tmp_path / load, control_tests=loaded_rows)
        assert_matches_sql(totals.read(before=next_load), sql, data_dir)


@pytest.mark.parametrize(
    "name, store, write",
    [
        ("action_register_upsert", ActionRegister, 3),
        ("control_test_summary_incremental", ControlTotals, 4),
        ("control_test_summary_incremental", ControlTotals, 5),
    ],
)
def test_interrupted_merge_stays_readable_and_resumes(
    spark, tmp_path, messy_dir, name, store, write
):
    job = getattr(queries, name)
    with stopping_at_write(write):
        job(spark, messy_dir, str(tmp_path))
    assert not store(spark, str(tmp_path)).read().isEmpty()
    assert_matches_sql(
        job(spark, messy_dir, str(tmp_path)), build_cross_check_sql(name), messy_dir
    )
    committed_dirs = list_committed_dirs(tmp_path)
    job(spark, messy_dir, str(tmp_path))
    assert list_committed_dirs(tmp_path) == committed_dirs


@pytest.mark.parametrize(
    "name, log",
    [
        ("action_register_upsert", "action_updates"),
        ("control_test_summary_incremental", "control_tests"),
    ],
)
def test_rerun_picks_up_late_arriving_rows_for_merged_month(
    spark, tmp_path, messy, name, log
):
    job = getattr(queries, name)
    data_dir = write_tables(tmp_path / "in", **{**messy, log: messy[log][40:]})
    job(spark, data_dir, f"{tmp_path}/out")
    add_parquet_file(data_dir, log, messy[log][:40])
    assert_matches_sql(
        job(spark, data_dir, f"{tmp_path}/out"), build_cross_check_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "name, log",
    [
        ("action_register_upsert", "action_updates"),
        ("control_test_summary_incremental", "control_tests"),
    ],
)
def test_load_is_identified_by_content_not_row_count(spark, tmp_path, messy, name, log):
    def run_job(dir_name, rows):
        data_dir = write_tables(tmp_path / dir_name, **{log: rows})
        return getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")

    june_rows = [row for row in messy[log] if row["recorded_at"].month == 6][:60]
    run_job("first", june_rows[:30])
    combined_dir = write_tables(tmp_path / "both", **{log: june_rows})
    assert_matches_sql(
        run_job("second", june_rows[30:]), build_cross_check_sql(name), combined_dir
    )
    committed_dirs = list_committed_dirs(tmp_path / "out")
    run_job("reordered", june_rows[:29:-1])
    assert list_committed_dirs(tmp_path / "out") == committed_dirs


def test_daily_history_overwrites_only_requested_days(
    spark, tmp_path, messy_dir, empty_dir
):
    days = [date(2026, 6, day) for day in (10, 11, 12)]
    unit_count = (
        daily_exposure_history(
            spark, messy_dir, str(tmp_path), days[0], days[2]
        ).count()
        // 3
    )
    rerun_df = daily_exposure_history(spark, empty_dir, str(tmp_path), days[1], days[1])
    stored_df = UpsertTable(
        spark, str(tmp_path), rerun_df.schema, ["day", "business_unit"]
    ).read()
    assert collect_by_key(stored_df.groupBy("day").count(), "day", "count") == dict(
        zip(days, [unit_count, 1, unit_count])
    )
    sql = f"SELECT * FROM ({build_cross_check_sql('daily_exposure_history')}) WHERE day = '{days[0]}'"
    assert_matches_sql(stored_df.where(col("day") == days[0]), sql, messy_dir)


def test_release_blocks_failing_units_and_survives_interrupted_rerun(
    spark, tmp_path, messy_dir, empty_dir
):
    units_df = quality_gated_release(spark, messy_dir, str(tmp_path), allowed_share=0.5)
    blocked = collect_by_key(
        units_df.where("NOT released"), "business_unit", "failed_checks"
    )
    released = set(collect_by_key(units_df, "business_unit")) - set(blocked)
    with stopping_at_write(1):
        quality_gated_release(spark, empty_dir, str(tmp_path))
    stored = TableSet(spark, str(tmp_path))
    failure_counts_df = stored.read("failed_checks").groupBy("business_unit").count()
    assert (
        blocked
        and collect_by_key(failure_counts_df, "business_unit", "count") == blocked
    )
    assert (
        released
        and set(collect_by_key(stored.read("released_units"), "business_unit"))
        == released
    )


def test_compaction_partitions_by_month_and_overwrites_on_rerun(
    spark, tmp_path, messy, messy_dir
):
    for _ in range(2):
        queries.incident_log_compaction(spark, messy_dir, str(tmp_path))
    table = SnapshotTable(spark, str(tmp_path))
    rows = rows_of(spark.read.parquet(str(tmp_path)))
    assert_same_rows(rows_of(table.read()), rows)
    assert sum(row["entries"] for row in rows) == len(messy["incidents"])
    partition_dirs = list(Path(table.current().folder).glob("opened_month=*"))
    assert len(partition_dirs) == len({row["opened_month"] for row in rows})


def test_validation_splits_risks_into_valid_and_quarantined_unchanged(
    spark, tmp_path, messy, messy_dir
):
    risk_register_validation(spark, messy_dir, str(tmp_path))
    stored = TableSet(spark, str(tmp_path))
    valid_df = stored.read("valid_risks")
    quarantined_df = stored.read("quarantined_risks")
    assert not valid_df.isEmpty() and all(
        row.faults for row in quarantined_df.collect()
    )
    assert_same_rows(
        rows_of(valid_df.union(quarantined_df.drop("faults"))), messy["risks"]
    )
