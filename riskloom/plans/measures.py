"""Measures shared by the theme, business unit and application scorecards.

Measures are pre-aggregated at each level of the hierarchy, so every join is one-to-one and
high-volume controls, risks or applications do not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.scoring import exact_ratio
from riskloom.operators.reshape import sums
from riskloom.sources.tables import Tables

CONTROL_MEASURES = ("total_controls", "failed_control_tests", "partial_control_tests")
ACTION_MEASURES = ("open_actions", "overdue_actions")


def risk_counts() -> list[Column]:
    """Return aggregate expressions for open risks.

    The last two are the additive sum and count used by ``mean_residual_score``.
    """
    return [
        count("*").alias("total_risks"),
        count_if(rules.is_high_risk()).alias("high_residual_risks"),
        F.sum("residual_score").alias("residual_points"),
        count("residual_score").alias("scored_risks"),
    ]


def mean_residual_score() -> Column:
    """Compute the mean of the non-null residual scores from the ``risk_counts`` aggregates."""
    return exact_ratio(col("residual_points"), col("scored_risks"))


def control_rollup(
    tables: Tables, risk_column: str, test_summary_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``CONTROL_MEASURES`` by a column of the risks table.

    Includes retired controls and controls of closed risks. Pass a materialized
    ``control_test_summary`` to avoid rescanning the control tests table.
    """
    per_risk_df = (
        tables.controls.join(
            _count_weak_tests(tables, test_summary_df), "control_id", "left"
        )
        .withColumn("total_controls", lit(1))
        .groupBy("risk_id")
        .agg(*sums(*CONTROL_MEASURES))
    )
    return (
        per_risk_df.join(tables.risks, "risk_id")
        .groupBy(risk_column)
        .agg(*sums(*CONTROL_MEASURES))
    )


def _count_weak_tests(tables: Tables, test_summary_df: DataFrame | None) -> DataFrame:
    """Count failed and partial tests per control, omitting controls that have neither."""
    if test_summary_df is not None:
        return test_summary_df.where(
            col("failed_tests") + col("partial_tests") > 0
        ).select(
            "control_id",
            col("failed_tests").alias("failed_control_tests"),
            col("partial_tests").alias("partial_control_tests"),
        )
    return (
        tables.control_tests.where(rules.has_result(policy.FAIL, policy.PARTIAL))
        .groupBy("control_id")
        .agg(
            count_if(rules.has_result(policy.FAIL)).alias("failed_control_tests"),
            count_if(rules.has_result(policy.PARTIAL)).alias("partial_control_tests"),
        )
    )
