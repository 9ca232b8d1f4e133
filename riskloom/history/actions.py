"""Remediation history: due date slippage, burn-down, time to close and response to high scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    product,
    struct,
    trunc,
    unix_micros,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import MICROS_PER_HOUR, utc_date
from riskloom.history.risks import is_high_state
from riskloom.operators.latest import CHANGE_ORDER
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.sources.tables import Tables

# Maximum delay after a high risk score for an action update to count as a response.
RESPONSE_WINDOW_HOURS = 168


def action_due_date_slippage(tables: Tables) -> DataFrame:
    """Summarise due date extensions per action: count, total days and count while overdue.

    Deletes and null due dates are ignored. Moving a date earlier does not offset an extension.
    """
    due_dates_df = (
        union_by_name(
            [tables.action_updates.where(~col("is_delete")), tables.issues_actions]
        )
        .where(isnotnull("due_date"))
        .select("action_id", *CHANGE_ORDER, "due_date")
        .distinct()
    )
    changes_df = with_running_totals_and_lags(
        due_dates_df, ["action_id"], CHANGE_ORDER, previous={"replaced": "due_date"}
    )
    shift_days = datediff("due_date", "replaced")
    first_due_date = F.max(when(isnull("replaced"), col("due_date")))
    was_overdue = utc_date("changed_at") > col("replaced")
    slippage_df = changes_df.groupBy("action_id").agg(
        first_due_date.alias("first_due_date"),
        date_add(first_due_date, F.sum(shift_days).cast("int")).alias("last_due_date"),
        count_if(shift_days > 0).alias("extensions"),
        F.sum(greatest(shift_days, lit(0))).alias("days_extended"),
        count_if((shift_days > 0) & was_overdue).alias("extensions_when_late"),
    )
    return slippage_df.where(col("extensions") > 0)


def remediation_burn_down(tables: Tables) -> DataFrame:
    """Compute the open backlog's inflow, outflow and ending size for each week with changes.

    Weeks start on Monday, UTC. An open action that is deleted counts as ``removed``, not closed.
    """

    def count_transitions(from_state: str, to_state: str) -> Column:
        return count_if((col("before") == from_state) & (col("state") == to_state))

    # Snapshot rows fall into a null week, which seeds the running total with the opening backlog.
    week_start = trunc(utc_date("changed_at"), "week").alias("week_start")
    net_change = col("raised") + col("reopened") - col("closed") - col("removed")
    return (
        _get_state_transitions(tables)
        .groupBy(week_start)
        .agg(
            count_transitions("absent", "open").alias("raised"),
            count_transitions("done", "open").alias("reopened"),
            count_transitions("open", "done").alias("closed"),
            count_transitions("open", "absent").alias("removed"),
        )
        .withColumn("open_at_end", F.sum(net_change).over(Window.orderBy("week_start")))
        .where(isnotnull("week_start"))
    )


def build_remediation_episodes(tables: Tables) -> DataFrame:
    """Build one row per remediation episode, with ``severity``, ``days_open`` and ``is_closed``.

    An episode starts when an update raises an action. It ends when the action is next closed or
    deleted, or otherwise at the latest update to any action. Reopening a closed action does not
    start a new episode, but recreating a deleted one does.
    """
    transitions_df = _get_state_transitions(tables, "severity").where(
        isnotnull("update_id")
    )
    state = col("state")
    prev_state = col("before")
    change_date = utc_date("changed_at")
    is_start = (prev_state == "absent") & (state == "open")
    is_end = (prev_state == "open") & (state != "open")
    boundaries_df = transitions_df.where(is_start | is_end).withColumn(
        "starts", is_start.cast("int")
    )
    numbered_df = with_running_totals_and_lags(
        boundaries_df, ["action_id"], CHANGE_ORDER, totals={"spell": "starts"}
    )

    end_event = F.min(
        when(is_end, struct(*CHANGE_ORDER, state, change_date.alias("day")))
    )
    last_change_date = tables.action_updates.select(F.max(change_date)).scalar()
    return (
        numbered_df.where(col("spell") > 0)
        .groupBy("action_id", "spell")
        .agg(
            F.max(when(is_start, col("severity"))).alias("severity"),
            F.min(change_date).alias("raised_on"),
            end_event.alias("end"),
        )
        .withColumn(
            "days_open", datediff(coalesce("end.day", last_change_date), "raised_on")
        )
        .withColumn("is_closed", col("end.state").eqNullSafe("done"))
        .drop("end")
    )


def remediation_time_to_close(tables: Tables) -> DataFrame:
    """Compute the Kaplan-Meier share of new actions still open after each day, by severity.

    An episode that ends in a delete or is still open is ``censored``: it counts as ``at_risk``
    while observed, then drops out without lowering the survival estimate. Episodes are aggregated
    first, so the window functions process one row per severity and day.
    """
    severity_window = Window.partitionBy("severity")
    episode_count = F.sum(col("closed") + col("censored"))
    at_risk = episode_count.over(severity_window.orderBy(desc("days_open"))).alias(
        "at_risk"
    )
    survival = product(1 - col("closed") / col("at_risk")).over(
        severity_window.orderBy("days_open")
    )
    is_closed = col("is_closed")
    return (
        build_remediation_episodes(tables)
        .groupBy("severity", "days_open")
        .agg(
            count_if(is_closed).alias("closed"), count_if(~is_closed).alias("censored")
        )
        .select("severity", "days_open", at_risk, "closed", "censored")
        .withColumn("share_still_open", survival)
    )


def _get_state_transitions(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return each action's ``state`` history (absent, open or done), with its lag in ``before``."""
    state = (
        when(col("is_delete"), "absent")
        .when(rules.is_open_action(), "open")
        .otherwise("done")
    )
    history_df = union_by_name([tables.action_updates, tables.issues_actions])
    states_df = history_df.select(
        "action_id", *CHANGE_ORDER, state.alias("state"), *extra_cols
    ).distinct()
    transitions_df = with_running_totals_and_lags(
        states_df, ["action_id"], CHANGE_ORDER, previous={"before": "state"}
    )
    return transitions_df.fillna({"before": "absent"})


def build_signal_response_events(tables: Tables) -> DataFrame:
    """Union open high-risk updates (signals) with updates to risk-linked actions (responses)."""
    signals_df = tables.risk_updates.where(is_high_state())
    is_risk_linked = rules.has_source(policy.RISK_SOURCE) & isnotnull(
        "linked_record_id"
    )
    responses_df = tables.action_updates.where(is_risk_linked & ~col("is_delete"))
    return signals_df.select(
        "risk_id", *CHANGE_ORDER, lit(True).alias("is_signal")
    ).union(responses_df.select("linked_record_id", *CHANGE_ORDER, lit(False)))


def match_signal_responses(events_df: DataFrame) -> DataFrame:
    """Return each signal's response count and first response time within the response window.

    Expects the output of ``build_signal_response_events``. To avoid a range join, each risk's
    timeline is scanned in reverse with a running count of responses. A signal's response count is
    the running count at its own timestamp minus the running count at its deadline.
    """
    deadline_kind, response_kind, signal_kind = range(3)

    def build_marker(offset_hours: int, kind: int) -> Column:
        micros = unix_micros("changed_at") + offset_hours * MICROS_PER_HOUR
        return struct((-micros).alias("rewind"), lit(kind).alias("kind"))

    signal_markers = array(
        build_marker(RESPONSE_WINDOW_HOURS, deadline_kind), build_marker(0, signal_kind)
    )
    markers = when(col("is_signal"), signal_markers).otherwise(
        array(build_marker(0, response_kind))
    )
    kind = col("kind")
    timeline_df = (
        events_df.distinct()
        .select("risk_id", *CHANGE_ORDER, inline(markers))
        .withColumn("responds", (kind == response_kind).cast("int"))
        .withColumn("responded_at", when(kind == response_kind, col("changed_at")))
    )
    running_counts_df = with_running_totals_and_lags(
        timeline_df,
        keys=["risk_id"],
        order=["rewind", "kind", "update_id"],
        totals={"passed": "responds"},
        previous={"next_response_at": "responded_at"},
    )
    response_count = F.sum(
        when(kind == signal_kind, col("passed")).otherwise(-col("passed"))
    )
    return (
        running_counts_df.where(kind != response_kind)
        .groupBy("update_id", "risk_id", "changed_at")
        .agg(
            response_count.alias("responses"),
            when(response_count > 0, F.min("next_response_at")).alias(
                "first_response_at"
            ),
        )
    )
