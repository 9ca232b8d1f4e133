"""Streaming jobs for the control test feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.types import StructField, StructType

from riskloom import policy
from riskloom.functions.dates import utc_date
from riskloom.functions.rules import has_result
from riskloom.functions.scoring import null_as_false
from riskloom.operators.joins import filter_by_batch_keys, with_register_match
from riskloom.plans.controls import (
    TEST_COUNT_COLUMNS,
    result_counts,
    with_effectiveness_rating,
)
from riskloom.sources.schemas import CONTROL_TESTS, INT, TEXT
from riskloom.sources.stored import AppendTable, UpsertTable
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized
from riskloom.streaming.feed_job import MicroBatchJob
from riskloom.streaming.spans import filter_new_entries

_ACCEPTED = "accepted"
_VALIDATED_TESTS_SCHEMA = StructType(
    [*CONTROL_TESTS, StructField("outcome", TEXT), StructField("days_late", INT)]
)
_EFFECTIVENESS_SCHEMA = (
    "control_id string, total_tests bigint, passed_tests bigint, failed_tests bigint, "
    "partial_tests bigint, pass_rate_pct decimal(5,2), control_effectiveness string"
)


def validate_test_entries(entries: DataFrame, controls: DataFrame) -> DataFrame:
    """Add ``outcome`` (accepted, or the first failed check) and ``days_late`` to each test entry."""
    days_late = datediff(utc_date("recorded_at"), "test_date")
    outcome = (
        when(~col("known"), "unknown_control")
        .when(
            ~null_as_false(has_result(policy.PASS, policy.FAIL, policy.PARTIAL)),
            "bad_result",
        )
        .when(~null_as_false(days_late >= 0), "bad_date")
        .otherwise(_ACCEPTED)
    )
    return with_register_match(entries, controls, "control_id").select(
        *entries.columns, outcome.alias("outcome"), days_late.alias("days_late")
    )


class ControlTestIngestJob(MicroBatchJob):
    """Deduplicates and validates test entries, appending each to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.accepted = AppendTable(
            spark, f"{output_dir}/accepted", _VALIDATED_TESTS_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", _VALIDATED_TESTS_SCHEMA
        )

    def stream(self, streams: Tables) -> DataFrame:
        return streams.control_tests

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        controls = filter_by_batch_keys(self.tables.controls, batch_df, "control_id")
        validated = materialized(
            validate_test_entries(filter_new_entries(batch_df, self.result()), controls)
        )
        self.accepted.append(batch_id, validated.where(col("outcome") == _ACCEPTED))
        self.quarantine.append(batch_id, validated.where(col("outcome") != _ACCEPTED))

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class ControlEffectivenessJob(MicroBatchJob):
    """Maintains an effectiveness rating for every control in ``verdicts``.

    Spark's state store holds four counters per control, and each batch upserts only the controls
    that have new tests.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.verdicts = UpsertTable(
            spark, f"{output_dir}/verdicts", _EFFECTIVENESS_SCHEMA, ["control_id"]
        )

    def prepare(self) -> None:
        zero_counts = dict.fromkeys(TEST_COUNT_COLUMNS, lit(0).cast("long"))
        self.verdicts.merge(
            "untested",
            with_effectiveness_rating(self.tables.controls.withColumns(zero_counts)),
        )

    def stream(self, streams: Tables) -> DataFrame:
        return streams.control_tests.groupBy("control_id").agg(*result_counts())

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        # Spark commits state only once a batch is fully consumed, so materialize it even on replay.
        counts = materialized(batch_df)
        matched_counts = counts.join(self.tables.controls, "control_id")
        self.verdicts.merge(batch_id, with_effectiveness_rating(matched_counts))

    def result(self) -> DataFrame:
        return self.verdicts.read()
