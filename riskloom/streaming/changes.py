"""Streaming jobs for the risk and action change feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.scoring import null_as_false
from riskloom.history.actions import (
    RESPONSE_WINDOW_HOURS,
    match_signal_responses,
    build_signal_response_events,
)
from riskloom.history.risks import find_risk_escalations
from riskloom.jobs.action_register import ActionRegister
from riskloom.operators.latest import CHANGE_ORDER, get_latest_records
from riskloom.plans.actions import overdue_actions
from riskloom.sources.stored import AppendTable, UpsertTable
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized
from riskloom.streaming.feed_job import MicroBatchJob, is_initialized_for
from riskloom.streaming.spans import TimeSpan

_RISK_CHANGES_SCHEMA = (
    "risk_id string, changed_at timestamp, update_id bigint, is_delete boolean, "
    "residual_score int, risk_status string"
)
_ALERTS_SCHEMA = "update_id bigint, risk_id string, changed_at timestamp, previous_score int, residual_score int"
_EVENTS_SCHEMA = (
    "risk_id string, changed_at timestamp, update_id bigint, is_signal boolean"
)
_SIGNALS_SCHEMA = (
    "update_id bigint, risk_id string, changed_at timestamp, "
    "responses bigint, first_response_at timestamp"
)


class OverdueActionsJob(MicroBatchJob):
    """Maintains the action ``register`` and the ``overdue`` actions table derived from it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, as_of: date
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.as_of = as_of
        self.register = ActionRegister(spark, f"{output_dir}/register")
        schema = overdue_actions(self.tables.issues_actions, as_of).schema
        self.overdue = UpsertTable(
            spark, f"{output_dir}/overdue", schema, ["action_id"]
        )

    def prepare(self) -> None:
        if not is_initialized_for(self.overdue, self.as_of):
            snapshot = self.tables.issues_actions
            self.register.initialise(snapshot)
            self.overdue.merge(str(self.as_of), overdue_actions(snapshot, self.as_of))

    def stream(self, streams: Tables) -> DataFrame:
        return streams.action_updates

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.register.merge(batch_id, batch_df)
        still_overdue = overdue_actions(self.register.left_by(batch_id), self.as_of)
        self.overdue.merge(
            batch_id, still_overdue, remove=batch_df.select("action_id").distinct()
        )

    def result(self) -> DataFrame:
        return self.overdue.read()


class RiskEscalationJob(MicroBatchJob):
    """Maintains a row in ``alerts`` for every change that makes a risk open and high.

    A late change can insert, update or delete alerts, so alerts for the risks in a batch are
    recomputed from the stored ``changes``, starting at the batch's earliest timestamp. The initial
    snapshot is stored in the same table, so a batch reads only the history of its own risks.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.changes = AppendTable(
            spark, f"{output_dir}/changes", _RISK_CHANGES_SCHEMA, ["risk_id"]
        )
        self.alerts = UpsertTable(
            spark, f"{output_dir}/alerts", _ALERTS_SCHEMA, ["risk_id", "update_id"]
        )

    def prepare(self) -> None:
        snapshot = self.tables.risks.withColumn("is_delete", lit(False))
        self.changes.append("snapshot", snapshot.to(self.changes.schema))

    def stream(self, streams: Tables) -> DataFrame:
        return streams.risk_updates.select(*self.changes.schema.names)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        new_changes = self.changes.append(batch_id, batch_df)
        is_affected = TimeSpan.of(new_changes, "changed_at").has_begun_by("changed_at")
        history = materialized(
            self.changes.read(matching=new_changes.select("risk_id"))
        )
        prior_states = get_latest_records(
            history.where(~null_as_false(is_affected)), "risk_id", CHANGE_ORDER
        )
        alerts = find_risk_escalations(prior_states.union(history.where(is_affected)))
        stale_alerts = self.alerts.read(matching=new_changes.select("risk_id")).where(
            is_affected
        )
        self.alerts.merge(batch_id, alerts.where(is_affected), remove=stale_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()


class HighRiskResponseJob(MicroBatchJob):
    """Maintains ``signals``: each high risk score and the action updates in the following week.

    Either feed can lag the other indefinitely, so matches for the risks in a batch are recomputed
    from the stored ``events`` within a week of the batch's time range.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.events = AppendTable(
            spark, f"{output_dir}/events", _EVENTS_SCHEMA, ["risk_id", "changed_at"]
        )
        self.signals = UpsertTable(
            spark, f"{output_dir}/signals", _SIGNALS_SCHEMA, ["update_id"]
        )

    def stream(self, streams: Tables) -> DataFrame:
        return build_signal_response_events(streams)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        new_events = self.events.append(batch_id, batch_df)
        span = TimeSpan.of(new_events, "changed_at")
        history = self.events.read(matching=new_events.select("risk_id"))
        events = history.where(
            span.covers("changed_at", RESPONSE_WINDOW_HOURS, RESPONSE_WINDOW_HOURS)
        )
        is_affected = span.covers("changed_at", hours_before=RESPONSE_WINDOW_HOURS)
        self.signals.merge(batch_id, match_signal_responses(events).where(is_affected))

    def result(self) -> DataFrame:
        return self.signals.read()
