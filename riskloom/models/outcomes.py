"""Predict SLA breaches, control failures and action closures.

Each result includes the actual outcome alongside the predicted probability, for backtesting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    weekday,
    xxhash64,
)

from riskloom import policy
from riskloom.analysis.incidents import get_latest_incidents
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.functions.dates import days_since, utc_date, utc_hour, utc_midnight
from riskloom.functions.scoring import null_as_false
from riskloom.functions.text import is_blank
from riskloom.models.scorecard import Scorecard, log2_bucket
from riskloom.operators.reshape import union_by_name
from riskloom.plans.links import with_application, with_risk
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def predict_sla_breach(tables: Tables, cut_off: date) -> DataFrame:
    """Predict the SLA breach probability of incidents opened on or after ``cut_off``.

    The model is trained on earlier incidents and uses only features known when an incident opens:
    severity, time and application attributes.
    """
    application_features = [
        "criticality",
        "hosting_model",
        "data_sensitivity",
        "business_unit",
    ]
    time_features = {
        "hour": utc_hour("opened_at"),
        "weekend": weekday(utc_date("opened_at")) >= 5,
    }
    feature_cols = ["severity", *time_features, *application_features]
    incidents_df = materialized(
        with_application(
            get_latest_incidents(tables.incidents), tables, *application_features
        )
        .withColumns(time_features)
        .select("incident_id", "opened_at", "sla_breached", *feature_cols)
    )
    is_before_cut_off = col("opened_at") < utc_midnight(cut_off)
    training_df = incidents_df.where(is_before_cut_off & isnotnull("sla_breached"))
    scorecard = Scorecard(training_df, feature_cols, "sla_breached")
    scored_df = scorecard.score(
        incidents_df.where(~is_before_cut_off), "breach_probability"
    )
    return scored_df.select("incident_id", "breach_probability", "sla_breached")


def predict_control_failure(tables: Tables, cut_off: date) -> DataFrame:
    """Predict each control's probability of failing a test in the three months from ``cut_off``.

    The model is trained on the previous quarter, for which the outcomes are known.
    """
    quarter = explode(array(add_months(lit(cut_off), -3), lit(cut_off)))
    test_history_df = _build_test_history_features(
        tables.control_tests.withColumn("quarter", quarter)
    )
    test_count = col("tests")
    failed_count = col("failed")
    partial_count = col("partial")
    history_features = {
        "test_volume": log2_bucket(test_count),
        "recent_volume": log2_bucket(col("recent_tests")),
        "recent_failures": log2_bucket(col("recent_failed")),
        # Smooth with a pseudocount of ten passing tests, so short histories avoid extreme rates.
        "failure_rate": floor(20 * failed_count / (test_count + 10)),
        "partial_rate": floor(10 * partial_count / (test_count + 10)),
    }
    feature_cols = [
        "frequency",
        "control_status",
        "control_type",
        "risk_rating",
        *history_features,
    ]
    controls_df = materialized(
        with_risk(tables.controls, tables, "residual_score")
        .withColumn("risk_rating", rules.score_rating(col("residual_score")))
        .withColumn("quarter", quarter)
        .join(test_history_df, ["control_id", "quarter"], "left")
        .fillna(0)
        .withColumns(
            {
                **history_features,
                "failed_in_quarter": null_as_false(col("failed_in_quarter")),
            }
        )
        .select("control_id", "quarter", "failed_in_quarter", *feature_cols)
    )
    is_before_cut_off = col("quarter") < lit(cut_off)
    scorecard = Scorecard(
        controls_df.where(is_before_cut_off), feature_cols, "failed_in_quarter"
    )
    scored_df = scorecard.score(
        controls_df.where(~is_before_cut_off), "failure_probability"
    )
    return scored_df.select("control_id", "failure_probability", "failed_in_quarter")


def _build_test_history_features(tests_df: DataFrame) -> DataFrame:
    """Aggregate each control's tests before each ``quarter``, and flag failures during it."""

    def tested_before(month_offset: int) -> Column:
        return col("test_date") < add_months("quarter", month_offset)

    is_failed = rules.has_result(policy.FAIL)
    is_before_quarter = tested_before(0)
    is_recent = is_before_quarter & ~tested_before(-6)
    return tests_df.groupBy("control_id", "quarter").agg(
        count_if(is_before_quarter).alias("tests"),
        count_if(is_before_quarter & is_failed).alias("failed"),
        count_if(is_before_quarter & rules.has_result(policy.PARTIAL)).alias("partial"),
        count_if(is_recent).alias("recent_tests"),
        count_if(is_recent & is_failed).alias("recent_failed"),
        bool_or(is_failed & ~is_before_quarter & tested_before(3)).alias(
            "failed_in_quarter"
        ),
    )


def predict_action_closure(
    tables: Tables, as_of: date, num_folds: int = 3
) -> DataFrame:
    """Predict the probability that each open action is closed by a later update.

    Predictions are out-of-fold: actions are assigned to folds by a hash of their id, and each fold
    is scored by a model trained only on the other folds.
    """
    is_closure = ~col("is_delete") & (col("status") == policy.CLOSED)
    closed_df = tables.action_updates.where(is_closure).select(
        "action_id", lit(True).alias("closed")
    )
    derived_features = {
        "lateness": log2_bucket(days_since("due_date", as_of) / 7),
        "unowned": is_blank("action_owner"),
    }
    feature_cols = ["status", "severity", "source_type", *derived_features]
    fold = pmod(xxhash64("action_id"), lit(num_folds))
    actions_df = materialized(
        tables.issues_actions.where(rules.is_open_action())
        .join(closed_df.distinct(), "action_id", "left")
        .withColumns({**derived_features, "was_closed": null_as_false(col("closed"))})
        .select("action_id", "was_closed", *feature_cols)
    )

    def score_fold(fold_index: int) -> DataFrame:
        scorecard = Scorecard(
            actions_df.where(fold != fold_index), feature_cols, "was_closed"
        )
        return scorecard.score(
            actions_df.where(fold == fold_index), "closure_probability"
        )

    scored_df = union_by_name(
        run_concurrently(actions_df.sparkSession, score_fold, range(num_folds))
    )
    return scored_df.select("action_id", "closure_probability", "was_closed")
