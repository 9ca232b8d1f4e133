"""Tests that persistent catalog views expose all nine reports to any Spark session."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from riskloom import load_tables
from riskloom.concurrency import run_concurrently
from riskloom.cross_checks import build_cross_check_sql
from riskloom.functions.dates import utc_today
from riskloom.jobs.queries import lasting_database_views
from riskloom.jobs.report_database import ReportDatabase
from riskloom.plans.lasting_views import publish_persistent_views
from riskloom.plans.views import (
    VIEW_NAMES,
    build_standard_reports,
    collect_view_metrics,
)
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.sources.tables import SchemaError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    logged_tasks,
    read_table,
    rows_of,
    expected_view_metrics,
    write_tables,
)
from tests.worked import HIGH_RISK_DEFAULTS, ago, table

JUNE = date(2026, 6, 1)
SEPTEMBER = date(2026, 9, 1)
ONE_RISK = table("risk_id identified_date", ("7", ago(10)), **HIGH_RISK_DEFAULTS)


def install_in_database(spark, name, warehouse_dir, data_dir):
    database = ReportDatabase(spark, name, f"{warehouse_dir}/{name}")
    database.install(load_tables(spark, data_dir))
    return database


@pytest.mark.parametrize("tables", ["messy_dir", "extreme_dir", "empty_dir"])
def test_new_session_reads_every_report_in_full(spark, tmp_path, request, tables):
    data_dir = request.getfixturevalue(tables)
    install_in_database(spark, tables, tmp_path, data_dir).publish(JUNE)
    session = spark.newSession()

    def assert_view_matches(report):
        view_df = session.sql(f"SELECT * FROM {tables}.{VIEW_NAMES[report]}")
        assert_matches_sql(view_df, build_cross_check_sql(report), data_dir)

    run_concurrently(spark, assert_view_matches, VIEW_NAMES)
    table_types = [entry.tableType for entry in session.catalog.listTables(tables)]
    assert sorted(table_types) == ["EXTERNAL"] * 6 + ["VIEW"] * 9


def test_views_match_reports_on_duplicate_and_null_ids(spark, tmp_path, repeated_dir):
    install_in_database(spark, "repeated", tmp_path, repeated_dir).publish(JUNE)
    reports = build_standard_reports(load_tables(spark, repeated_dir), JUNE)

    def assert_view_matches(name):
        view_df = spark.table(f"repeated.{VIEW_NAMES[name]}")
        assert_same_rows(rows_of(view_df), rows_of(reports[name]))

    run_concurrently(spark, assert_view_matches, VIEW_NAMES)


def test_querying_all_views_scans_control_tests_twice(
    spark, tmp_path, long_log_dir, cluster_plans
):
    install_in_database(spark, "long_log", tmp_path, long_log_dir).publish(JUNE)
    with logged_tasks(spark, tmp_path / "events") as tasks:
        metrics = collect_view_metrics(spark, "long_log")
        assert collect_by_key(metrics, *metrics.columns) == expected_view_metrics(
            long_log_dir, JUNE
        )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) // 10_000 == 2


def test_views_reflect_appended_loads_and_current_date(spark, tmp_path):
    controls = table("control_id risk_id", ("C", "7"))
    tests = table("test_id control_id", ("T", "C"))
    data_dir = write_tables(
        tmp_path / "in", risks=ONE_RISK, controls=controls, control_tests=tests
    )
    database = install_in_database(spark, "following", tmp_path, data_dir)
    session = spark.newSession()
    database.publish(utc_today())

    def get_total_tests():
        return session.table("following.vw_ControlEffectiveness").first().total_tests

    assert get_total_tests() == 1
    database.append(
        "control_tests", "later", load_tables(spark, data_dir).control_tests
    )
    assert get_total_tests() == 2
    min_age_days = (datetime.now(UTC).date() - ago(10)).days
    assert session.table(
        "following.vw_RiskBase"
    ).first().risk_age_days - min_age_days in (0, 1)
    assert (
        "current_timestamp()"
        in session.sql("SHOW CREATE TABLE following.vw_RiskBase").first()[0]
    )


def test_views_over_existing_tables_cast_ids_and_reject_missing_column(spark, tmp_path):
    spark.sql(f"CREATE DATABASE own LOCATION '{tmp_path}/own'")
    tables = load_tables(spark, write_tables(tmp_path / "in", risks=ONE_RISK))
    tables = tables.replace(
        risks=tables.risks.withColumn("risk_id", col("risk_id").cast("int"))
    )
    for name in SOURCE_TABLES:
        tables[name].drop("recorded_at", "frequency").write.saveAsTable(f"own.{name}")
    with pytest.raises(SchemaError, match="controls.frequency"):
        publish_persistent_views(spark, "own", JUNE)
    assert not spark.catalog.tableExists("own.vw_RiskBase")

    spark.sql("ALTER TABLE own.controls ADD COLUMN frequency string")
    publish_persistent_views(spark, "own", JUNE)
    assert collect_by_key(
        spark.table("own.vw_RiskBase"), "risk_id", "risk_age_days"
    ) == {"7": 10}


def test_views_and_as_of_dates_are_isolated_per_database(spark, tmp_path, messy_dir):
    install_in_database(spark, "risk_group", tmp_path, messy_dir).publish(JUNE)
    metrics = lasting_database_views(spark, messy_dir, str(tmp_path))
    imported_dir = tmp_path / "risk_sister" / "_imported" / "current"
    rows_by_table = {name: read_table(imported_dir, name) for name in SOURCE_TABLES}
    typed_dir = write_tables(tmp_path / "in", **rows_by_table)
    databases = {"risk_group": (messy_dir, SEPTEMBER), "risk_sister": (typed_dir, JUNE)}
    for name, (data_dir, as_of) in databases.items():
        actual = metrics.where(col("database_name") == name)
        assert collect_by_key(actual, *actual.columns[1:]) == expected_view_metrics(
            data_dir, as_of
        )

    session = spark.newSession()
    session.catalog.setCurrentDatabase("risk_sister")
    session.range(1).createTempView("risks")
    row_counts = [
        session.table(name).count()
        for name in ("risk_group.vw_RiskBase", "vw_RiskBase")
    ]
    assert row_counts[0] == session.table("risk_group.risks").count() != row_counts[1]
