"""Tests for view freshness, catalog-backed views and loose label matching in all nine reports."""

import random
import re
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, current_timestamp, date_add, lit, unix_millis

from riskloom import load_tables
from riskloom.cross_checks import build_cross_check_sql
from riskloom.jobs.queries import catalog_report_database
from riskloom.plans.queries import executive_summary_ranked, live_clock_views
from riskloom.plans.views import VIEW_NAMES, publish_views, refresh_views
from riskloom.quality.labels import _diff_reports
from riskloom.quality.queries import label_matching_audit
from riskloom.sources.schemas import LOG_TABLES
from riskloom.sources.stored import TableSet
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_by_key,
    make_df,
    logged_tasks,
    records,
    rows_of,
    run_sql,
    expected_view_metrics,
    write_tables,
)

OVERVIEW_SQL = build_cross_check_sql("executive_summary_ranked")
LABEL_COLUMNS = (
    "business_unit criticality risk_category risk_status test_result source_type status severity"
).split()


def test_live_views_use_current_date(spark, messy_dir):
    start_date = datetime.now(UTC).date()
    view_metrics = collect_by_key(
        live_clock_views(spark, messy_dir),
        "view_name",
        "read_on",
        "row_count",
        "check_total",
    )
    (today,) = {row[0] for row in view_metrics.values()}
    assert start_date <= today <= datetime.now(UTC).date()
    for view, (row_count, _, total) in expected_view_metrics(messy_dir, today).items():
        assert view_metrics[view][1:] == (row_count, total)
    analyzed_plan = (
        spark.table("vw_RiskBase")._jdf.queryExecution().analyzed().toString()
    )
    assert "current_timestamp()" in analyzed_plan and str(today) not in analyzed_plan


def test_view_reevaluates_date_on_each_query(spark, messy_dir):
    # Advance the reporting date by one day per elapsed millisecond.
    elapsed_ms = unix_millis(current_timestamp()) - int(
        datetime.now(UTC).timestamp() * 1000
    )
    publish_views(
        load_tables(spark, messy_dir),
        date_add(lit(date(2026, 6, 1)), elapsed_ms.cast("int")),
    )
    first, second = (
        spark.sql("SELECT max(risk_age_days) FROM vw_RiskBase").first()
        for _ in range(2)
    )
    assert first < second


def test_refresh_views_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    publish_views(load_tables(spark, data_dir), date(2026, 6, 1))
    add_parquet_file(data_dir, "risks", [{"risk_id": "R"}])
    refresh_views(spark)
    assert spark.table("vw_RiskBase").count() == 1


def test_catalog_views_include_appended_rows_and_rerun_is_idempotent(
    spark, tmp_path, messy, messy_dir
):
    cutoff = date(2026, 5, 1)
    initial_logs = {
        log: [row for row in messy[log] if row["recorded_at"].date() < cutoff]
        for log in LOG_TABLES
    }
    stage_dirs = {
        "installed": write_tables(tmp_path / "in", **messy | initial_logs),
        "appended": messy_dir,
    }
    for _ in range(2):
        result_df = catalog_report_database(
            spark, messy_dir, f"{tmp_path}/it's", "audit", since=cutoff
        )
        for stage, data_dir in stage_dirs.items():
            assert_matches_sql(
                result_df.where(col("stage") == stage).drop("stage"),
                OVERVIEW_SQL,
                data_dir,
            )
    assert_matches_sql(
        executive_summary_ranked(spark, "catalog:audit"), OVERVIEW_SQL, messy_dir
    )


def test_catalog_job_does_not_overwrite_tables_it_did_not_create(
    spark, tmp_path, empty_dir
):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken.risks")
    with pytest.raises(ValueError, match="not installed by this job"):
        catalog_report_database(spark, empty_dir, f"{tmp_path}/out", "taken")
    assert spark.table("taken.risks").count() == 3


def test_label_audit_diffs_reports_on_normalized_and_raw_labels(
    spark, tmp_path, messy, messy_dir
):
    def normalize_labels(row, columns):
        return {
            name: (
                value.rstrip(" ").lower()
                if name in columns and isinstance(value, str)
                else value
            )
            for name, value in row.items()
        }

    def to_multiset(rows):
        return Counter(tuple(normalize_labels(row, row).values()) for row in rows)

    tables = {
        name: [normalize_labels(row, LABEL_COLUMNS) for row in rows]
        for name, rows in messy.items()
    }
    normalized_dir = write_tables(tmp_path / "in", **tables)
    audit_df = label_matching_audit(spark, messy_dir, f"{tmp_path}/out")
    counts = collect_by_key(audit_df, *audit_df.columns)
    loose_tables, unmatched_tables = (
        TableSet(spark, f"{tmp_path}/out/{subdir}") for subdir in ("loose", "unpaired")
    )
    for name, view in VIEW_NAMES.items():
        sql = re.sub("--.*", "", build_cross_check_sql(name))
        exact_rows = to_multiset(run_sql(sql, messy_dir).to_pylist())
        loose_rows = to_multiset(
            run_sql(
                re.sub("'.*?'", lambda match: match[0].lower(), sql), normalized_dir
            ).to_pylist()
        )
        assert to_multiset(rows_of(loose_tables.read(name))) == loose_rows
        assert (
            to_multiset(
                rows_of(
                    unmatched_tables.read(name).where("side = 'exact'").drop("side")
                )
            )
            == exact_rows - loose_rows
        )
        assert counts[view] == tuple(
            rows.total()
            for rows in (
                exact_rows,
                loose_rows,
                exact_rows - loose_rows,
                loose_rows - exact_rows,
            )
        )

    for name, source_table, columns in [
        ("risk_base", "risks", ("risk_id", "risk_category", "risk_status")),
        (
            "overdue_actions",
            "issues_actions",
            ("action_id", "source_type", "status", "severity"),
        ),
    ]:
        raw_values = {
            tuple(row[column] for column in columns) for row in messy[source_table]
        }
        assert (
            set(map(tuple, loose_tables.read(name).select(*columns).collect()))
            <= raw_values
        )
    assert not loose_tables.read("attention_items").where("severity = 'high'").isEmpty()


def test_label_audit_does_not_shuffle_matching_rows(spark, tmp_path):
    # The synthetic titles are random so that they do not compress.
    rng = random.Random(5)
    risks = [
        {
            "risk_id": f"R{n}",
            "risk_title": rng.randbytes(500).hex(),
            "residual_score": 20,
        }
        | {"risk_status": "Open" if n % 100 else "closed "}
        for n in range(3000)
    ]
    actions = [
        {"action_id": "X", "status": "closed "},
        {"action_id": "Y", "status": "Open"},
    ]
    data_dir = write_tables(tmp_path / "in", risks=risks, issues_actions=actions)
    with logged_tasks(spark, tmp_path / "events") as tasks:
        audit_df = label_matching_audit(spark, data_dir, f"{tmp_path}/out")
    assert collect_by_key(audit_df, *audit_df.columns)["vw_HighResidualDataRisks"] == (
        3000,
        2970,
        30,
        0,
    )
    unmatched_df = TableSet(spark, f"{tmp_path}/out/unpaired").read(
        "high_residual_risks"
    )
    assert collect_by_key(
        unmatched_df, "risk_id", "side", "risk_title", "risk_status"
    ) == {
        risk["risk_id"]: ("exact", risk["risk_title"], "closed ")
        for risk in risks[::100]
    }
    summary_df = TableSet(spark, f"{tmp_path}/out/loose").read("executive_summary")
    assert [row.open_actions for row in summary_df.collect()] == [1]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < sum(len(risk["risk_title"]) for risk in risks) / 2


def test_label_audit_does_not_rescan_risks_for_every_report(
    spark, tmp_path, cluster_plans
):
    # Only two risks are high and the other tables are tiny, so the number of records read
    # indicates how many times the risks table is scanned.
    risks = [
        {
            "risk_id": f"R{n}",
            "application_id": "A",
            "residual_score": 20 if n < 2 else 1,
        }
        | {"risk_category": "IT", "risk_status": "Open" if n else "closed "}
        for n in range(10_000)
    ]
    action = "X", "Risk", "R1", "Open"
    data_dir = write_tables(
        tmp_path / "in",
        risks=risks,
        applications=records("application_id business_unit", ("A", "Retail")),
        controls=records("control_id risk_id", ("C", "R1")),
        issues_actions=records("action_id source_type linked_record_id status", action),
    )
    with logged_tasks(spark, tmp_path / "events") as tasks:
        audit_df = label_matching_audit(spark, data_dir, f"{tmp_path}/out")
    counts = collect_by_key(audit_df, *audit_df.columns)
    assert counts["vw_HighResidualDataRisks"] == (2, 1, 1, 0)
    assert counts["vw_OverdueRemediationActions"] == (0, 0, 0, 0)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks) // len(risks) <= 20
    )


def test_diff_reports_matches_rows_one_to_one_with_nulls_and_duplicates(spark):
    schema = "id string, title string, owner string"
    duplicate_row = ("R", "Leak", "Ann")
    only_exact = [("A", "x", None), ("B", "ab", "c"), (None, "", None)]
    only_loose = [("A", None, "x"), ("B", "a", "bc"), (None, None, None)]
    exact_df = make_df(
        spark, schema, *only_exact, duplicate_row, duplicate_row, duplicate_row
    )
    loose_df = make_df(spark, schema, *only_loose, ("r ", "LEAK", "ann"))
    assert Counter(map(tuple, _diff_reports(exact_df, loose_df, "id").collect())) == {
        **{("exact", *row): 1 for row in only_exact},
        **{("loose", *row): 1 for row in only_loose},
        ("exact", *duplicate_row): 2,
    }
