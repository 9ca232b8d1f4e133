"""Entry points that run the standard and ranked reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import utc_today
from riskloom.plans import (
    actions,
    attention,
    checks,
    controls,
    executive,
    league_tables,
    risks,
    themes,
    views,
)
from riskloom.policy import REPORTING_DATE, DEFAULT_THRESHOLDS, RagThresholds
from riskloom.sources.tables import load_validated_tables, load_tables


def risk_base(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return every risk with its application, ratings, age and treatment status."""
    return risks.risk_base(load_tables(spark, data_dir), as_of)


def control_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test results per control id, including ids missing from the controls table."""
    return controls.control_test_summary(load_tables(spark, data_dir).control_tests)


def control_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every control with its test summary and effectiveness rating."""
    return controls.control_effectiveness(load_tables(spark, data_dir))


def high_residual_risks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return open risks with a high residual score and their recommended management action."""
    return risks.high_residual_risks(load_tables(spark, data_dir), as_of)


def overdue_actions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return overdue remediation actions with their ageing band and priority."""
    return actions.overdue_actions(load_tables(spark, data_dir).issues_actions, as_of)


def action_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every action to its business unit and application."""
    return actions.action_attribution(load_tables(spark, data_dir))


def risk_themes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute a score and priority for each risk category."""
    return themes.risk_themes(load_tables(spark, data_dir), as_of)


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    thresholds: RagThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each business unit's scorecard, with RAG status based on fixed thresholds."""
    return executive.executive_summary(load_tables(spark, data_dir), as_of, thresholds)


def executive_summary_ranked(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each business unit's scorecard, with RAG status based on exposure tertile."""
    return executive.executive_summary_ranked(load_tables(spark, data_dir), as_of)


def data_quality_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the records that violate each ownership and coverage rule."""
    return checks.data_quality_checks(load_tables(spark, data_dir), as_of)


def data_quality_offenders(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the records that violate each ownership and coverage rule."""
    return checks.data_quality_offenders(load_tables(spark, data_dir), as_of)


def attention_items(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Combine high risks, weak controls and overdue actions into a single worklist."""
    return attention.attention_items(load_tables(spark, data_dir), as_of)


def publish_report_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register the nine reports as SQL views and return their sizes."""
    views.publish_views(load_validated_tables(spark, data_dir), as_of)
    return views.collect_view_shapes(spark)


def live_clock_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine views with the UTC date evaluated at query time; return current totals."""
    views.publish_views(load_validated_tables(spark, data_dir), utc_today())
    return views.collect_view_totals(spark, utc_today())


def top_risks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top 20 risks by residual score."""
    return league_tables.top_risks(load_tables(spark, data_dir), as_of)


def weakest_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 controls by failed test count."""
    return league_tables.weakest_controls(load_tables(spark, data_dir))


def high_risks_by_score(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank all open high risks by descending residual score."""
    return league_tables.high_risks_by_score(load_tables(spark, data_dir), as_of)


def overdue_by_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank all overdue actions by descending days overdue."""
    return league_tables.overdue_by_age(load_tables(spark, data_dir), as_of)


def themes_by_score(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank risk themes by descending score."""
    return league_tables.themes_by_score(load_tables(spark, data_dir), as_of)


def units_by_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank business units by descending risk exposure score."""
    return league_tables.units_by_exposure(load_tables(spark, data_dir), as_of)


def checks_by_count(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank data quality rules by descending violation count."""
    return league_tables.checks_by_count(load_tables(spark, data_dir), as_of)


def top_attention_items(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top 50 worklist rows by priority score."""
    return league_tables.top_attention_items(load_tables(spark, data_dir), as_of)


def top_attention_per_unit(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top five worklist rows by priority score per business unit and item type."""
    return league_tables.top_attention_per_unit(load_tables(spark, data_dir), as_of)
