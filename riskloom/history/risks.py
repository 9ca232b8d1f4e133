"""Risk history, rebuilt from the snapshot and its subsequent updates.

A snapshot row is treated as a change with a null timestamp, so it sorts before every update.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import utc_midnight
from riskloom.functions.scoring import null_as_false
from riskloom.operators.latest import CHANGE_ORDER
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.plans.links import with_application
from riskloom.sources.tables import Tables

_SCD_TRACKED_COLUMNS = ("residual_score", "risk_status", "risk_owner")
_ABSENT = "Absent"


def build_risk_states(tables: Tables) -> DataFrame:
    """Return every state of each risk: its snapshot row and all of its updates."""
    return union_by_name(
        [tables.risk_updates, tables.risks.withColumn("is_delete", lit(False))]
    )


def is_high_state() -> Column:
    """Check whether a ``build_risk_states`` row is an open high risk that is not deleted."""
    return ~col("is_delete") & null_as_false(rules.is_high_risk())


def risk_history_versions(tables: Tables) -> DataFrame:
    """Build a type 2 slowly changing dimension of each risk's score, status and owner.

    Updates that change none of the three create no version, and a delete only closes one.
    """
    starts_version = col("state.present").cast("int")
    state_changes = _get_state_changes(tables).withColumns(
        {
            "starts": starts_version,
            "version": struct(col("changed_at").alias("valid_from"), "state"),
        }
    )
    # Every state change closes the previous version, so no look-ahead is needed.
    closed_versions = with_running_totals_and_lags(
        state_changes,
        keys=["risk_id"],
        order=["is_end", "changed_at"],
        totals={"started": "starts"},
        previous={"closed": "version"},
    )
    return closed_versions.where("closed.state.present").select(
        "risk_id",
        (col("started") - starts_version).cast("int").alias("version_no"),
        *(f"closed.state.{name}" for name in _SCD_TRACKED_COLUMNS),
        "closed.valid_from",
        col("changed_at").alias("valid_to"),
        col("is_end").alias("is_current"),
    )


def _get_state_changes(tables: Tables) -> DataFrame:
    """Return each change to a risk's ``state``, plus a final ``is_end`` sentinel row per risk."""
    is_present = ~col("is_delete")
    tracked_values = [
        when(is_present, col(name)).alias(name) for name in _SCD_TRACKED_COLUMNS
    ]
    state = struct(is_present.alias("present"), *tracked_values).alias("state")
    latest_per_timestamp = (
        build_risk_states(tables)
        .groupBy("risk_id", "changed_at")
        .agg(F.max(struct("update_id", state))["state"].alias("state"))
    )
    transitions = with_running_totals_and_lags(
        latest_per_timestamp, ["risk_id"], ["changed_at"], previous={"before": "state"}
    )
    is_end_flags = when(isnull("before"), lit([False, True])).otherwise(lit([False]))
    return (
        transitions.where(~col("state").eqNullSafe(col("before")))
        .select("risk_id", "changed_at", "state", explode(is_end_flags).alias("is_end"))
        .withColumn("changed_at", when(~col("is_end"), col("changed_at")))
    )


def high_risks_point_in_time(tables: Tables, cutoff_dates: Sequence[date]) -> DataFrame:
    """Count each unit's open high risks at the start of each date: actual, and as known then.

    The two counts differ by the changes that had been made but not yet recorded. All dates are
    computed in a single aggregation per risk.
    """
    state = struct(*CHANGE_ORDER, is_high_state().alias("is_high"), "application_id")

    def get_state_as_of(as_of: date, known_only: bool) -> Column:
        before_cutoff = col("changed_at") < utc_midnight(as_of)
        if known_only:
            before_cutoff &= col("recorded_at") < utc_midnight(as_of)
        return struct(
            lit(as_of).alias("as_of"),
            lit(known_only).alias("known_only"),
            F.max(when(before_cutoff | isnull("changed_at"), state)).alias("state"),
        )

    as_of_states = [
        get_state_as_of(day, known_only)
        for day in sorted(set(cutoff_dates))
        for known_only in (False, True)
    ]
    application_counts = (
        build_risk_states(tables)
        .groupBy("risk_id")
        .agg(array(*as_of_states).alias("views"))
        .select(inline("views"))
        .where("state.is_high")
        .groupBy("as_of", col("state.application_id").alias("application_id"))
        .agg(
            count_if(~col("known_only")).alias("actual_high_risks"),
            count_if("known_only").alias("known_high_risks"),
        )
    )
    counts_with_unit = with_application(
        application_counts, tables, "business_unit"
    ).drop("application_id")
    return sum_by_key(["as_of", "business_unit"], counts_with_unit)


def risk_rating_migration(tables: Tables) -> DataFrame:
    """Count risks by their rating in the snapshot and their rating after all updates."""
    rating = (
        when(col("is_delete"), _ABSENT)
        .when(rules.is_open_risk(), rules.score_rating(col("residual_score")))
        .otherwise(policy.CLOSED)
    )
    transition_counts = (
        build_risk_states(tables)
        .groupBy("risk_id")
        .agg(
            F.max(when(isnull("changed_at"), rating)).alias("old_state"),
            max_by(rating, struct(*CHANGE_ORDER)).alias("new_state"),
        )
        .fillna({"old_state": _ABSENT})
        .groupBy("old_state", "new_state")
        .agg(count("*").alias("risk_count"))
    )
    old_state_total = F.sum("risk_count").over(Window.partitionBy("old_state"))
    return transition_counts.withColumn("share", col("risk_count") / old_state_total)


def find_risk_escalations(states: DataFrame) -> DataFrame:
    """Return the updates in ``build_risk_states`` output that make a risk open and high."""
    score = when(~col("is_delete"), col("residual_score"))
    state = struct(is_high_state().alias("is_high"), score.alias("score"))
    distinct_states = states.select(
        "risk_id", *CHANGE_ORDER, state.alias("state")
    ).distinct()
    transitions = with_running_totals_and_lags(
        distinct_states, ["risk_id"], CHANGE_ORDER, previous={"before": "state"}
    )
    is_escalation = col("state.is_high") & ~null_as_false(col("before.is_high"))
    return transitions.where(is_escalation & isnotnull("update_id")).select(
        "update_id",
        "risk_id",
        "changed_at",
        col("before.score").alias("previous_score"),
        col("state.score").alias("residual_score"),
    )
