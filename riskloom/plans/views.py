"""Publish the nine reports as named views for SQL users and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from riskloom.functions.dates import Day
from riskloom.operators.reshape import union_by_name
from riskloom.plans.actions import overdue_actions
from riskloom.plans.attention import attention_items
from riskloom.plans.checks import data_quality_checks
from riskloom.plans.controls import control_effectiveness
from riskloom.plans.executive import executive_summary, with_relative_rag
from riskloom.plans.risks import high_residual_risks, risk_base
from riskloom.plans.themes import risk_themes
from riskloom.sources.tables import Tables

# Maps each report to the view name that dashboards query.
VIEW_NAMES = {
    "risk_base": "vw_RiskBase",
    "control_effectiveness": "vw_ControlEffectiveness",
    "high_residual_risks": "vw_HighResidualDataRisks",
    "overdue_actions": "vw_OverdueRemediationActions",
    "risk_themes": "vw_DataRiskThemes",
    "executive_summary": "vw_ExecutiveRiskSummary",
    "executive_summary_ranked": "vw_ExecutiveRiskSummary_Final",
    "data_quality_checks": "vw_DataQualityChecks",
    "attention_items": "vw_ManagementAttentionItems",
}

# SQL expression summed to get each report's control total, used to verify reads of its view.
_CONTROL_TOTAL_EXPRS = {
    "risk_base": "risk_age_days",
    "control_effectiveness": "total_tests",
    "high_residual_risks": "int(treatment_status = 'Treatment Overdue')",
    "overdue_actions": "days_overdue",
    "risk_themes": "theme_risk_score",
    "executive_summary": "risk_exposure_score",
    "executive_summary_ranked": "risk_exposure_score",
    "data_quality_checks": "issue_count",
    "attention_items": "priority_score",
}


def build_standard_reports(tables: Tables, as_of: Day) -> dict[str, DataFrame]:
    """Return the nine reports as lazily evaluated DataFrames, keyed by name."""
    summary = executive_summary(tables, as_of)
    return {
        "risk_base": risk_base(tables, as_of),
        "control_effectiveness": control_effectiveness(tables),
        "high_residual_risks": high_residual_risks(tables, as_of),
        "overdue_actions": overdue_actions(tables.issues_actions, as_of),
        "risk_themes": risk_themes(tables, as_of),
        "executive_summary": summary,
        "executive_summary_ranked": with_relative_rag(summary),
        "data_quality_checks": data_quality_checks(tables, as_of),
        "attention_items": attention_items(tables, as_of),
    }


def publish_views(tables: Tables, as_of: Day, to_all_sessions: bool = False) -> None:
    """Create or replace the nine temp views in the tables' Spark session.

    If ``as_of`` is ``utc_today()``, the views use the current date without being republished.
    ``to_all_sessions`` also registers them in ``global_temp`` for the application's other sessions.
    """
    for name, report in build_standard_reports(tables, as_of).items():
        report.createOrReplaceTempView(VIEW_NAMES[name])
        if to_all_sessions:
            report.createOrReplaceGlobalTempView(VIEW_NAMES[name])


def refresh_views(spark: SparkSession) -> None:
    """Refresh the published views' cached file listings to pick up newly added files."""
    for name in VIEW_NAMES.values():
        spark.catalog.refreshTable(name)


def collect_view_metrics(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return each view's row count, column count and control total, from the session or a database."""

    def compute_metrics(report_name: str, view_name: str) -> DataFrame:
        view = spark.table(f"{database}.{view_name}" if database else view_name)
        return view.select(
            lit(view_name).alias("view_name"),
            count("*").alias("row_count"),
            lit(len(view.columns)).alias("column_count"),
            coalesce(F.sum(expr(_CONTROL_TOTAL_EXPRS[report_name])), lit(0)).alias(
                "check_total"
            ),
        )

    return union_by_name(
        compute_metrics(report_name, view_name)
        for report_name, view_name in VIEW_NAMES.items()
    )


def collect_view_totals(spark: SparkSession, read_date: Day) -> DataFrame:
    """Return the row count and control total of each published view in a single query."""
    read_date_col = lit(read_date).alias("read_on")
    return collect_view_metrics(spark).select(
        "view_name", read_date_col, "row_count", "check_total"
    )


def collect_view_shapes(spark: SparkSession) -> DataFrame:
    """Return the row and column counts of each published view."""
    return collect_view_metrics(spark).drop("check_total")
