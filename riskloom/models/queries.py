"""Run each model on a directory of input tables, training on data from before ``cut_off``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import (
    assessments,
    categories,
    forecast,
    outcomes,
    segments,
    topics,
)
from riskloom.policy import NEXT_REPORTING_DATE, REPORTING_DATE
from riskloom.sources.tables import load_tables


def predict_sla_breach(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict the probability that each new incident breaches its SLA."""
    return outcomes.predict_sla_breach(load_tables(spark, data_dir), cut_off)


def predict_control_failure(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict the probability that each control fails a test in the next quarter."""
    return outcomes.predict_control_failure(load_tables(spark, data_dir), cut_off)


def predict_action_closure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Predict the probability that each open action will be closed."""
    return outcomes.predict_action_closure(load_tables(spark, data_dir), as_of)


def expected_residual_score(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the residual score of each new risk and flag understated assessments."""
    return assessments.expected_residual_score(load_tables(spark, data_dir), cut_off)


def suggest_risk_category(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 1, 1)
) -> DataFrame:
    """Suggest a theme for each new or uncategorised risk based on its title."""
    return categories.suggest_risk_category(load_tables(spark, data_dir), cut_off)


def application_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into five segments by their risk, failed test and incident counts."""
    return segments.application_risk_segments(load_tables(spark, data_dir))


def forecast_unit_incidents(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 5, 4)
) -> DataFrame:
    """Forecast four weeks of daily incident counts for each business unit."""
    return forecast.forecast_unit_incidents(load_tables(spark, data_dir), cut_off)


def emerging_risk_topics(
    spark: SparkSession, data_dir: str, as_of: date = NEXT_REPORTING_DATE
) -> DataFrame:
    """Find phrases that recur in risk titles across themes, and report the trend of each."""
    return topics.emerging_risk_topics(load_tables(spark, data_dir), as_of)
