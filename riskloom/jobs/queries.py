"""Batch job entry points, each run against a directory of input tables.

Jobs write their tables under ``output_dir``, which defaults to a new directory in the cluster's
shared storage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import csv_load, retention
from riskloom.jobs.action_register import ActionRegister
from riskloom.jobs.control_totals import ControlTotals
from riskloom.jobs.dashboard_model import export_dashboard_model
from riskloom.jobs.incident_log import compact_incident_log
from riskloom.jobs.loads import assign_monthly_loads
from riskloom.jobs.report_database import (
    ReportDatabase,
    compare_overview_across_load,
    read_from_new_session,
)
from riskloom.jobs.report_refresh import ReportArchive
from riskloom.jobs.worklist_export import export_worklist
from riskloom.plans.attention import attention_items
from riskloom.policy import NEXT_REPORTING_DATE, REPORTING_DATE
from riskloom.sources.tables import load_validated_tables, load_tables
from riskloom.sources.workspace import new_shared_path

REFRESH_DATES = (date(2026, 4, 1), date(2026, 5, 1), REPORTING_DATE)


def register_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into six typed tables and reconcile the line counts of each file."""
    lines = load_tables(spark, data_dir).export_lines
    return csv_load.load_csv_lines(
        lines, output_dir or new_shared_path(spark, "csv-load")
    )


def risk_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a typed risk register from raw CSV lines, with one traceable row per risk."""
    lines = load_tables(spark, data_dir).export_lines
    return csv_load.import_risks(
        lines, output_dir or new_shared_path(spark, "risk-import")
    )


def csv_to_executive_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build and write the executive summary from raw CSV lines in a single run."""
    output_dir = output_dir or new_shared_path(spark, "csv-summary")
    lines = load_tables(spark, data_dir).export_lines
    return csv_load.summarise_csv_lines(lines, output_dir, as_of)


def scheduled_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = REFRESH_DATES,
    resume: bool = False,
) -> DataFrame:
    """Write the nine reports for each date and read back the executive summaries."""
    archive = ReportArchive(spark, output_dir or new_shared_path(spark, "reports"))
    archive.refresh(load_validated_tables(spark, data_dir), dates, resume)
    return archive.read("executive_summary_ranked", dates)


def attention_worklist_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export the worklist as CSV, partitioned by business unit, and read it back."""
    items = attention_items(load_tables(spark, data_dir), as_of)
    return export_worklist(items, output_dir or new_shared_path(spark, "worklist"))


def dashboard_model_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the dashboard's fact and dimension tables and return a manifest of the output."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    return export_dashboard_model(
        load_validated_tables(spark, data_dir), output_dir, as_of
    )


def action_register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert action updates into the stored register, one monthly load at a time."""
    tables = load_tables(spark, data_dir)
    register = ActionRegister(
        spark, output_dir or new_shared_path(spark, "action-register")
    )
    register.initialise(tables.issues_actions)
    register.merge_loads(assign_monthly_loads(tables.action_updates))
    return register.read()


def control_test_summary_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the test log into the stored per-control totals, one monthly load at a time."""
    totals = ControlTotals(
        spark, output_dir or new_shared_path(spark, "control-totals")
    )
    totals.merge(assign_monthly_loads(load_tables(spark, data_dir).control_tests))
    return totals.read()


def incident_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the incident log to the latest row per incident, partitioned by month."""
    incidents = load_tables(spark, data_dir).incidents
    return compact_incident_log(
        incidents, output_dir or new_shared_path(spark, "incidents")
    )


def log_retention_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: date = date(2025, 6, 1),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Archive old rows of both logs and score business units without scanning the archive."""
    archive = retention.LogArchive(
        spark, output_dir or new_shared_path(spark, "retention")
    )
    tables = load_validated_tables(spark, data_dir)
    archive.run_cycle(tables, keep_from)
    return retention.build_retention_report(tables, archive, as_of)


def catalog_report_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "risk_reporting",
    as_of: date = REPORTING_DATE,
    since: date = date(2026, 3, 1),
) -> DataFrame:
    """Register catalog tables and views, then read the summary before and after a load."""
    tables = load_validated_tables(spark, data_dir)
    report_db = ReportDatabase(
        spark, database, output_dir or new_shared_path(spark, "database")
    )
    return compare_overview_across_load(tables, report_db, as_of, since)


def lasting_database_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "risk_group",
    sister_database: str = "risk_sister",
    since: date = REPORTING_DATE,
    as_of: date = NEXT_REPORTING_DATE,
) -> DataFrame:
    """Publish persistent views in two company databases, then advance the group's to ``as_of``."""
    tables = load_validated_tables(spark, data_dir)
    base_dir = output_dir or new_shared_path(spark, "databases")
    db_names = [database, sister_database]
    group_db, sister_db = (
        ReportDatabase(spark, name, f"{base_dir}/{name}") for name in db_names
    )
    group_db.install(tables)
    sister_db.install(
        csv_load.import_tables(tables.export_lines, f"{sister_db.folder}/_imported")
    )
    group_db.publish(since)
    sister_db.publish(since)
    group_db.publish(as_of)
    return read_from_new_session(spark, db_names)
