"""Review of high-risk exits against the evidence as of the time of each exit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.scoring import null_as_false
from riskloom.history.risks import is_high_state, build_risk_states
from riskloom.operators.joins import filter_by_batch_keys
from riskloom.operators.latest import CHANGE_ORDER
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

# Each evidence column is the running total of its delta column.
_EVIDENCE_DELTA_COLUMNS = {
    "ineffective_controls": "control_step",
    "open_actions": "action_step",
}


def high_risk_exit_review(tables: Tables) -> DataFrame:
    """Return each high-risk exit with its ineffective control and open action counts at the time.

    Only tests recorded and actions changed strictly before the update count. An exit with any such
    evidence is flagged ``needs_review``. Exits are never joined to tests or actions: those become
    deltas on their risk's timeline, and each exit takes the running totals at its own timestamp.
    """
    exits = materialized(find_high_risk_exits(tables))
    deltas = sum_by_key(
        ["risk_id", "changed_at"],
        _compute_control_deltas(tables, exits),
        _compute_action_deltas(tables, exits),
    )
    timeline = union_by_name([exits, deltas]).withColumn("is_step", isnull("update_id"))
    running_totals = with_running_totals_and_lags(
        timeline.fillna(0, list(_EVIDENCE_DELTA_COLUMNS.values())),
        keys=["risk_id"],
        order=["changed_at", "is_step", "update_id"],
        totals=_EVIDENCE_DELTA_COLUMNS,
    )
    needs_review = (greatest(*_EVIDENCE_DELTA_COLUMNS) > 0).alias("needs_review")
    return running_totals.where(~col("is_step")).select(
        *exits.columns, *_EVIDENCE_DELTA_COLUMNS, needs_review
    )


def find_high_risk_exits(tables: Tables) -> DataFrame:
    """Return the updates that delete, close or downgrade an open high risk."""
    exit_type = (
        when(col("is_delete"), "deleted")
        .when(~null_as_false(rules.is_open_risk()), "closed")
        .when(~is_high_state(), "rescored")
    )
    state = struct(exit_type.alias("exit_type"), "residual_score")
    states = (
        build_risk_states(tables)
        .select("risk_id", *CHANGE_ORDER, state.alias("state"))
        .distinct()
    )
    transitions = with_running_totals_and_lags(
        states, ["risk_id"], CHANGE_ORDER, previous={"before": "state"}
    )
    was_high = isnotnull("before") & isnull("before.exit_type")
    return transitions.where(was_high & isnotnull("state.exit_type")).select(
        "update_id",
        "risk_id",
        "changed_at",
        "state.exit_type",
        col("before.residual_score").alias("previous_score"),
    )


def _compute_control_deltas(tables: Tables, exits: DataFrame) -> DataFrame:
    """Emit +1 when a control reaches the failure threshold. Later passes do not reverse it."""
    controls = filter_by_batch_keys(
        tables.controls.select("control_id", "risk_id"), exits, "risk_id"
    )
    failed_tests = tables.control_tests.where(rules.has_result(policy.FAIL))
    relevant_failures = filter_by_batch_keys(failed_tests, controls, "control_id")
    failure_counts = relevant_failures.groupBy("control_id", "recorded_at").count()
    running_failures = with_running_totals_and_lags(
        failure_counts, ["control_id"], ["recorded_at"], totals={"failed": "count"}
    )
    ineffective_controls = (
        running_failures.where(col("failed") >= policy.INEFFECTIVE_FAILURES)
        .groupBy("control_id")
        .agg(F.min("recorded_at").alias("changed_at"), lit(1).alias("control_step"))
    )
    return ineffective_controls.join(controls, "control_id").drop("control_id")


def _compute_action_deltas(tables: Tables, exits: DataFrame) -> DataFrame:
    """For each action change, emit +1 for the risk it is open on and -1 for the previous one."""

    def build_delta(state_col: str, amount: int) -> Column:
        return struct(
            col(state_col)["risk"].alias("risk_id"), lit(amount).alias("action_step")
        )

    states = union_by_name([tables.action_updates, tables.issues_actions])
    is_open = ~null_as_false(col("is_delete")) & rules.is_open_action()
    linked_risk_id = when(
        is_open & rules.has_source(policy.RISK_SOURCE), col("linked_record_id")
    )
    state = struct(linked_risk_id.alias("risk")).alias("state")
    link_states = states.select("action_id", *CHANGE_ORDER, state).distinct()
    transitions = with_running_totals_and_lags(
        link_states, ["action_id"], CHANGE_ORDER, previous={"before": "state"}
    )
    deltas = transitions.select(
        "changed_at", inline(array(build_delta("before", -1), build_delta("state", 1)))
    )
    return filter_by_batch_keys(deltas, exits, "risk_id")
