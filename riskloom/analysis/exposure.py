"""Exposure score analysis: application scorecards, concentration and weight sensitivity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    ntile,
    row_number,
    stack,
    try_divide,
    when,
)

from riskloom import policy
from riskloom.analysis.remediation import find_mislinked_actions
from riskloom.functions import rules
from riskloom.functions.scoring import SCORED_MEASURES
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import order_by_score_desc, label_terciles
from riskloom.operators.reshape import sum_by_key
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.plans.executive import (
    executive_summary,
    with_exposure_score,
    with_relative_rag,
    with_threshold_rag,
)
from riskloom.plans.links import LINK_COLUMNS, get_linked_records
from riskloom.plans.measures import control_rollup
from riskloom.policy import ExposureWeights, RagThresholds
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def application_scorecard(
    tables: Tables, as_of: date, thresholds: RagThresholds = policy.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return scored measures, exposure score and RAG status per application, even if all zero."""
    high_risks = tables.risks.where(rules.is_high_risk())
    severe_incidents = tables.incidents.where(rules.is_severe_incident())
    overdue_actions = tables.issues_actions.where(rules.is_overdue_action(as_of))
    overdue_per_link = overdue_actions.groupBy(*LINK_COLUMNS).agg(
        count("*").alias("overdue_actions")
    )
    overdue_matches = lookup_join(
        get_linked_records(overdue_actions, tables),
        overdue_per_link,
        LINK_COLUMNS,
        "inner",
    )
    measures = sum_by_key(
        "application_id",
        high_risks.select("application_id", lit(1).alias("high_residual_risks")),
        control_rollup(tables, "application_id").select(
            "application_id", "failed_control_tests"
        ),
        overdue_matches.select("application_id", "overdue_actions"),
        severe_incidents.select(
            "application_id", lit(1).alias("high_severity_incidents")
        ),
    )
    applications = tables.applications.select(
        "application_id", "business_unit", "criticality"
    )
    scorecard = applications.join(measures, "application_id", "left").fillna(
        0, SCORED_MEASURES
    )
    return with_threshold_rag(with_exposure_score(scorecard), thresholds)


def exposure_concentration(tables: Tables, as_of: date) -> DataFrame:
    """Rank applications by descending exposure score with their cumulative share (Pareto curve).

    ``in_top_80`` flags the fewest top-ranked applications that account for 80% of the total.
    """
    score = col("risk_exposure_score")
    cumulative_score = col("cumulative_score")
    scores = materialized(
        application_scorecard(tables, as_of).select("application_id", score)
    )
    pareto_curve = with_running_totals_and_lags(
        scores.withColumns({"falling_score": -score, "one": lit(1)}),
        keys=[],
        order=["falling_score", "application_id"],
        totals={"position": "one", "cumulative_score": "risk_exposure_score"},
    )
    total = col("total")
    return pareto_curve.withColumn(
        "total", scores.select(F.sum(score)).scalar()
    ).select(
        "application_id",
        score,
        "position",
        cumulative_score,
        try_divide(cumulative_score, total).alias("cumulative_share"),
        ((cumulative_score - score) * 100 < total * 80).alias("in_top_80"),
    )


def exposure_weight_sensitivity(
    tables: Tables, as_of: date, weights: ExposureWeights = policy.DEFAULT_WEIGHTS
) -> DataFrame:
    """Measure how each unit's rank and RAG status vary as each weight shifts by -1, 0 or +1.

    The executive summary is computed once, and only its few rows are rescored in the 81 scenarios.
    """
    scenarios = executive_summary(tables, as_of).select(
        "business_unit", *SCORED_MEASURES
    )
    shift_cols = {measure: f"{measure}_shift" for measure in SCORED_MEASURES}
    for shift_col in shift_cols.values():
        scenarios = scenarios.withColumn(shift_col, explode(lit([-1, 0, 1])))
    score = sum(
        col(measure) * (getattr(weights, measure) + col(shift_col))
        for measure, shift_col in shift_cols.items()
    )
    rank_window = Window.partitionBy(*shift_cols.values()).orderBy(
        *order_by_score_desc("score", "business_unit")
    )
    ranked = scenarios.withColumn("score", score).select(
        "business_unit",
        (sum(F.abs(shift_col) for shift_col in shift_cols.values()) == 0).alias(
            "is_base"
        ),
        row_number().over(rank_window).cast("long").alias("position"),
        ntile(3).over(rank_window).alias("third"),
    )
    return ranked.groupBy("business_unit").agg(
        F.max(when(col("is_base"), col("position"))).alias("base_position"),
        F.min("position").alias("best_position"),
        F.max("position").alias("worst_position"),
        *(
            count_if(col("third") == tercile)
            .cast("int")
            .alias(f"{colour.lower()}_scenarios")
            for tercile, colour in enumerate(policy.RAG_COLOURS, start=1)
        ),
    )


def exposure_after_link_repair(tables: Tables, as_of: date) -> DataFrame:
    """Compare each unit's score and RAG status before and after reassigning mislinked actions.

    Actions that reference a control go to the fallback unit, understating their real unit's score.
    """
    overdue_actions = tables.issues_actions.where(rules.is_overdue_action(as_of))
    increment = ("business_unit", lit(1))
    decrement = (lit(policy.FALLBACK_UNIT), lit(-1))
    delta_expr = stack(lit(2), *increment, *decrement).alias(
        "business_unit", "moved_actions"
    )
    action_deltas = find_mislinked_actions(overdue_actions, tables).select(delta_expr)
    scores = executive_summary(tables, as_of).select(
        "business_unit", "risk_exposure_score"
    )
    score_delta = col("moved_actions") * policy.DEFAULT_WEIGHTS.overdue_actions
    sort_order = order_by_score_desc("repaired_score", "business_unit")
    return (
        with_relative_rag(sum_by_key("business_unit", action_deltas, scores))
        .withColumn("repaired_score", col("risk_exposure_score") + score_delta)
        .withColumn("repaired_rag", label_terciles(sort_order, policy.RAG_COLOURS))
    )
