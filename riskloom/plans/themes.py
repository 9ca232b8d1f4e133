"""Risk theme scorecard, showing which risk categories drive exposure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import Day
from riskloom.functions.scoring import weighted_score
from riskloom.operators.ranking import order_by_score_desc, label_terciles
from riskloom.operators.reshape import sum_by_key, sums
from riskloom.plans import measures
from riskloom.policy import ExposureWeights
from riskloom.sources.tables import Tables

# Incidents belong to an application rather than a theme, so they are not scored here.
SCORED_MEASURES = ("high_residual_risks", "failed_control_tests", "overdue_actions")


def theme_risk_rollup(tables: Tables) -> DataFrame:
    """Aggregate open risk counts and residual score totals by category."""
    open_risks = tables.risks.where(rules.is_open_risk())
    return open_risks.groupBy("risk_category").agg(*measures.risk_counts())


def theme_control_rollup(
    tables: Tables, test_summary: DataFrame | None = None
) -> DataFrame:
    """Count controls and their failed and partial tests per non-null category."""
    rollup = measures.control_rollup(tables, "risk_category", test_summary)
    return rollup.where(isnotnull("risk_category"))


def theme_action_rollup(tables: Tables, as_of: Day, *group_cols: str) -> DataFrame:
    """Count open and overdue actions raised directly on a risk, per non-null category.

    ``group_cols`` are additional action columns to group by.
    """
    counts_by_risk = (
        tables.issues_actions.where(
            rules.is_open_action() & rules.has_source(policy.RISK_SOURCE)
        )
        .groupBy(col("linked_record_id").alias("risk_id"), *group_cols)
        .agg(
            count("*").alias("open_actions"),
            count_if(rules.is_overdue_action(as_of)).alias("overdue_actions"),
        )
    )
    categorised = counts_by_risk.join(tables.risks, "risk_id").where(
        isnotnull("risk_category")
    )
    return categorised.groupBy("risk_category", *group_cols).agg(
        *sums(*measures.ACTION_MEASURES)
    )


def compute_theme_scores(
    risks: DataFrame,
    controls: DataFrame,
    actions: DataFrame,
    weights: ExposureWeights = policy.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Combine the three rollups into one scored row per category that has an open risk."""
    themes = sum_by_key("risk_category", risks, controls, actions).where(
        col("total_risks") > 0
    )
    return themes.select(
        "risk_category",
        "total_risks",
        "high_residual_risks",
        measures.mean_residual_score().alias("avg_residual_score"),
        *measures.CONTROL_MEASURES,
        *measures.ACTION_MEASURES,
        weighted_score(weights, SCORED_MEASURES).alias("theme_risk_score"),
    )


def add_theme_priority(scores: DataFrame) -> DataFrame:
    """Add a ``theme_priority`` column based on each theme's score tercile."""
    order = order_by_score_desc("theme_risk_score", "risk_category")
    return scores.withColumn(
        "theme_priority", label_terciles(order, policy.THEME_PRIORITIES)
    )


def risk_themes(
    tables: Tables, as_of: Day, weights: ExposureWeights = policy.DEFAULT_WEIGHTS
) -> DataFrame:
    """Score and prioritise categories by their high risks, failed tests and overdue actions.

    Risks with a null category get their own row, with no controls or actions.
    """
    risks = theme_risk_rollup(tables)
    controls = theme_control_rollup(tables)
    return add_theme_priority(
        compute_theme_scores(
            risks, controls, theme_action_rollup(tables, as_of), weights
        )
    )
