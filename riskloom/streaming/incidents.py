"""Streaming jobs for the incident feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_micros,
    window,
)

from riskloom.functions.dates import MICROS_PER_SECOND, time_bucket
from riskloom.functions.rules import is_severe_incident
from riskloom.operators.joins import lookup_join, filter_by_batch_keys
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.sources.schemas import INCIDENTS
from riskloom.sources.stored import AppendTable, UpsertTable
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized
from riskloom.streaming.feed_job import MicroBatchJob
from riskloom.streaming.spans import TimeSpan, filter_new_entries

BURST_GAP_SECONDS = 30 * 60
STORM_MIN_INCIDENTS = 3

_WINDOWS_SCHEMA = (
    "business_unit string, window_start timestamp, window_end timestamp, "
    "entries bigint, high_severity bigint, sla_breaches bigint"
)
_OPENINGS_SCHEMA = (
    "application_id string, incident_id string, opened_at timestamp, severity string"
)
_BURSTS_SCHEMA = (
    "application_id string, first_opened_at timestamp, last_opened_at timestamp, "
    "incident_count bigint, severe_incidents bigint"
)


class IncidentWindowJob(MicroBatchJob):
    """Maintains incident counts per business unit in ``periods``: 24-hour windows, 6-hour slide."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        keys = ["business_unit", "window_start", "window_end"]
        self.counted = AppendTable(spark, f"{output_dir}/counted", INCIDENTS)
        self.periods = UpsertTable(
            spark, f"{output_dir}/periods", _WINDOWS_SCHEMA, keys
        )

    def stream(self, streams: Tables) -> DataFrame:
        return streams.incidents.where(isnotnull("opened_at"))

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        new_entries = self.counted.append(
            batch_id, filter_new_entries(batch_df, self.counted.read())
        )
        applications = filter_by_batch_keys(
            self.tables.applications, new_entries, "application_id"
        )
        batch_counts = materialized(
            lookup_join(new_entries, applications, "application_id")
            .groupBy("business_unit", window("opened_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("entries"),
                count_if(is_severe_incident()).alias("high_severity"),
                count_if("sla_breached").alias("sla_breaches"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )
        stored_counts = self.periods.read(
            matching=batch_counts.select(*self.periods.keys)
        )
        self.periods.merge(
            batch_id, sum_by_key(self.periods.keys, stored_counts, batch_counts)
        )

    def result(self) -> DataFrame:
        return self.periods.read()


def _time_bucket(moment: str) -> Column:
    """Bucket a timestamp by the gap duration, so incidents in one bucket always share a burst."""
    return time_bucket(moment, BURST_GAP_SECONDS)


class IncidentStormJob(MicroBatchJob):
    """Sessionizes each application's incidents into ``bursts``, with gaps of at most 30 minutes.

    Small bursts are stored too, since a late entry can extend one or merge two. Each batch
    recomputes only the affected bursts, and the result includes those that meet the storm threshold.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        opening_keys = ["application_id", "opened_at"]
        burst_keys = ["application_id", "first_opened_at"]
        self.openings = AppendTable(
            spark, f"{output_dir}/openings", _OPENINGS_SCHEMA, opening_keys
        )
        self.bursts = UpsertTable(
            spark, f"{output_dir}/bursts", _BURSTS_SCHEMA, burst_keys
        )

    def stream(self, streams: Tables) -> DataFrame:
        return streams.incidents.dropna(subset=["application_id", "opened_at"])

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        spans = materialized(
            self._touched_spans(self.openings.append(batch_id, batch_df))
        )
        self.bursts.merge(
            batch_id, self._recount(spans), remove=spans.where(isnull("is_new"))
        )

    def result(self) -> DataFrame:
        return self.bursts.read().where(col("incident_count") >= STORM_MIN_INCIDENTS)

    def _touched_spans(self, new_incidents: DataFrame) -> DataFrame:
        """Return the new spans and the stored bursts they merge with, labeled by merged ``burst`` ID.

        An application has at most two spans per half hour, which bounds the window partition size.
        """
        new_spans = new_incidents.groupBy(
            "application_id", _time_bucket("opened_at")
        ).agg(
            F.min("opened_at").alias("first_opened_at"),
            F.max("opened_at").alias("last_opened_at"),
            lit(True).alias("is_new"),
        )
        batch_span = TimeSpan.of(new_incidents, "opened_at")
        is_within_gap = batch_span.meets(
            "first_opened_at", "last_opened_at", BURST_GAP_SECONDS
        )
        stored_bursts = self.bursts.read(
            matching=new_incidents.select("application_id"), where=is_within_gap
        )
        app_window = Window.partitionBy("application_id").orderBy("first_opened_at")
        prev_max_end = F.max("last_opened_at").over(
            app_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("first_opened_at") - unix_micros(prev_max_end)
        burst_window = Window.partitionBy("application_id", "burst")
        return (
            union_by_name([new_spans, stored_bursts])
            .select("application_id", "first_opened_at", "last_opened_at", "is_new")
            .withColumn("starts", gap_micros > BURST_GAP_SECONDS * MICROS_PER_SECOND)
            .withColumn("burst", count_if("starts").over(app_window))
            .withColumn("touched", bool_or("is_new").over(burst_window))
            .where("touched")
        )

    def _recount(self, spans: DataFrame) -> DataFrame:
        bound_cols = ("first_opened_at", "last_opened_at")
        bursts = spans.groupBy("application_id", "burst").agg(
            F.min("first_opened_at").alias("first_opened_at"),
            F.max("last_opened_at").alias("last_opened_at"),
        )
        burst_buckets = bursts.withColumn(
            "slot", explode(sequence(*map(_time_bucket, bound_cols)))
        )
        incidents = self.openings.read(matching=spans.select("application_id"))
        incidents = incidents.where(TimeSpan.of(spans, *bound_cols).covers("opened_at"))
        bucketed_incidents = incidents.withColumn("slot", _time_bucket("opened_at"))
        return (
            lookup_join(
                bucketed_incidents, burst_buckets, ["application_id", "slot"], "inner"
            )
            .groupBy("application_id", *bound_cols, "incident_id")
            .agg(bool_or(is_severe_incident()).alias("severe"))
            .groupBy("application_id", *bound_cols)
            .agg(
                count("*").alias("incident_count"),
                count_if("severe").alias("severe_incidents"),
            )
        )
