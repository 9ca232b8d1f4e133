"""Streaming exposure scorecard, updated from the control test and incident feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.scoring import SCORED_MEASURES
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name, sums
from riskloom.plans import executive
from riskloom.plans.links import LINK_COLUMNS, application_units, control_units
from riskloom.sources.schemas import LOG_TABLES
from riskloom.sources.stored import AppendTable, SnapshotTable
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized
from riskloom.streaming.feed_job import MicroBatchJob, is_initialized_for

_STREAMED_MEASURES = ("failed_control_tests", "high_severity_incidents")
_ACTION_LINKS_SCHEMA = (
    "source_type string, linked_record_id string, overdue_actions bigint"
)
_CONTROL_UNITS_SCHEMA = "control_id string, business_unit string"
_SCORECARD_SCHEMA = (
    "business_unit string, high_residual_risks bigint, failed_control_tests bigint, "
    "overdue_actions bigint, high_severity_incidents bigint, risk_exposure_score bigint, "
    "executive_rag string"
)


class UnitExposureJob(MicroBatchJob):
    """Maintains each business unit's measures, exposure score and RAG status in ``scorecard``.

    The measures are additive, so each batch applies only a delta. An overdue action is attributed
    to the fallback unit until its linked test or incident arrives; ``traced_links`` records the
    resolved links so that each action is reassigned exactly once. The registers are joined and
    persisted on the first start, and each batch looks up only its own controls and links.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, as_of: date
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.as_of = as_of
        link_key = ["linked_record_id"]
        control_key = ["control_id"]
        self.overdue_links = AppendTable(
            spark, f"{output_dir}/overdue_links", _ACTION_LINKS_SCHEMA, link_key
        )
        self.traced_links = AppendTable(
            spark, f"{output_dir}/traced_links", _ACTION_LINKS_SCHEMA, link_key
        )
        self.control_units = AppendTable(
            spark, f"{output_dir}/control_units", _CONTROL_UNITS_SCHEMA, control_key
        )
        self.scorecard = SnapshotTable(
            spark, f"{output_dir}/scorecard", _SCORECARD_SCHEMA
        )

    def prepare(self) -> None:
        if is_initialized_for(self.scorecard, self.as_of):
            return
        has_log_source = col("source_type").isin(
            policy.TEST_SOURCE, policy.INCIDENT_SOURCE
        )
        overdue = self.tables.issues_actions.where(
            rules.is_overdue_action(self.as_of) & has_log_source
        )
        per_link = overdue.groupBy(*LINK_COLUMNS).agg(
            count("*").alias("overdue_actions")
        )
        if not is_initialized_for(self.overdue_links, self.as_of):
            self.overdue_links.append(str(self.as_of), per_link)
        self.control_units.append("snapshot", control_units(self.tables).dropna())
        baseline_tables = self.tables.replace(
            **{name: self.tables[name].limit(0) for name in LOG_TABLES}
        )
        self._publish(
            str(self.as_of), executive.executive_summary(baseline_tables, self.as_of)
        )

    def stream(self, streams: Tables) -> DataFrame:
        tests = streams.control_tests.select(
            lit(policy.TEST_SOURCE).alias("source_type"),
            col("test_id").alias("linked_record_id"),
            "control_id",
            rules.has_result(policy.FAIL).cast("int").alias("failed_control_tests"),
        )
        incidents = streams.incidents.select(
            lit(policy.INCIDENT_SOURCE).alias("source_type"),
            col("incident_id").alias("linked_record_id"),
            "application_id",
            rules.is_severe_incident().cast("int").alias("high_severity_incidents"),
        )
        return union_by_name([tests, incidents])

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        if self.scorecard.current().batch == batch_id:
            return
        scored_entries = batch_df.where(coalesce(*_STREAMED_MEASURES) == 1)
        entries = batch_df.drop(*_STREAMED_MEASURES)
        overdue = self.overdue_links.read(matching=entries.select(*LINK_COLUMNS))
        linked_entries = materialized(
            lookup_join(entries, overdue, LINK_COLUMNS, "inner")
        )
        links = linked_entries.select(*LINK_COLUMNS, "overdue_actions")
        already_resolved = self.traced_links.read(
            matching=linked_entries.select(*LINK_COLUMNS)
        )
        newly_resolved = self.traced_links.append(
            batch_id, links.subtract(already_resolved)
        )
        unit_deltas = materialized(
            self._per_unit(union_by_name([scored_entries, linked_entries]))
        )
        self._publish(
            batch_id,
            self.scorecard.read(),
            unit_deltas,
            # The fallback unit gains matches with no business unit and loses newly resolved actions.
            _fallback_unit_delta(linked_entries, +1),
            _fallback_unit_delta(unit_deltas, -1),
            _fallback_unit_delta(newly_resolved, -1),
        )

    def result(self) -> DataFrame:
        return self.scorecard.read()

    def _per_unit(self, entries: DataFrame) -> DataFrame:
        sum_exprs = sums(*_STREAMED_MEASURES, "overdue_actions")
        per_control = entries.groupBy("control_id").agg(*sum_exprs)
        per_application = entries.groupBy("application_id").agg(*sum_exprs)
        controls = self.control_units.read(matching=entries.select("control_id"))
        joined_dfs = [
            per_control.join(controls, "control_id"),
            per_application.join(application_units(self.tables), "application_id"),
        ]
        return union_by_name(joined_dfs).groupBy("business_unit").agg(*sum_exprs)

    def _publish(self, batch_id: str, *partial_sums: DataFrame) -> None:
        totals = (
            union_by_name(partial_sums)
            .groupBy("business_unit")
            .agg(*sums(*SCORED_MEASURES))
        )
        self.scorecard.replace(
            executive.with_relative_rag(executive.with_exposure_score(totals)), batch_id
        )


def _fallback_unit_delta(df: DataFrame, sign: int) -> DataFrame:
    delta = df.select(lit(policy.FALLBACK_UNIT), col("overdue_actions") * sign)
    return delta.toDF("business_unit", "overdue_actions")
