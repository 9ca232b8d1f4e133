"""Stored test totals per control, updated incrementally from loads that may contain corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from riskloom import policy
from riskloom.functions.rules import has_result
from riskloom.jobs.loads import list_load_names, filter_pending_loads, split_loads
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import to_ordering_struct
from riskloom.operators.reshape import sum_by_key, union_by_name, sums
from riskloom.plans.controls import TEST_COUNT_COLUMNS
from riskloom.sources.schemas import CONTROL_TESTS, INT, TEXT
from riskloom.sources.stored import AppendTable, UpsertTable
from riskloom.sources.workspace import materialized

_MEASURE_COLUMNS = (*TEST_COUNT_COLUMNS, "failed_samples")
_LEDGER_SCHEMA = StructType(
    [*CONTROL_TESTS, StructField("load", TEXT), StructField("sign", INT)]
)
_TEST_DAYS_SCHEMA = "control_id string, test_date date, sign bigint"
_TOTALS_SCHEMA = (
    "control_id string, total_tests bigint, passed_tests bigint, failed_tests bigint, "
    "partial_tests bigint, failed_samples bigint, latest_test_date date"
)


class ControlTotals:
    """Per-control totals over the active (most recently recorded) entry of each test.

    A ledger records each newly active entry with sign +1 and retracts the entry it supersedes
    with sign -1. Each load then upserts totals only for the controls it has ledger rows for.
    Loads that arrive together are processed together, so a backfill reads each stored table once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, ["test_id"])
        self._test_days = AppendTable(
            spark, f"{path}/test_days", _TEST_DAYS_SCHEMA, ["control_id"]
        )
        self._totals = UpsertTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, ["control_id"]
        )

    def merge(self, entries: DataFrame) -> None:
        """Apply test entries by their ``load``, after completing any interrupted merge.

        Loads that are already committed are skipped.
        """
        self._post_latest_bookings()
        pending = filter_pending_loads(entries, self._totals)
        if self._ledger.writes():
            # Materialize so Spark knows the new loads are small and avoids shuffling the ledger.
            pending = materialized(pending)
        if load_names := list_load_names(pending):
            self._ledger.append(load_names[-1], self._bookings(pending))
            self._post_latest_bookings()

    def read(self, before: str | None = None) -> DataFrame:
        """Return totals for each control id with an active test, now or ``before`` a named load."""
        return self._totals.read(before=before).where(col("total_tests") > 0)

    def _bookings(self, entries: DataFrame) -> DataFrame:
        existing_entries = self._ledger.read(matching=entries.select("test_id")).drop(
            "load", "sign"
        )
        entry = to_ordering_struct(existing_entries, "test_id", ["recorded_at"])
        # Each test has one row per load here. Its existing entry has a null load and sorts first.
        load_window = Window.partitionBy("test_id").orderBy("load")
        new, old = col("new"), col("old")
        signed_entries = explode(create_map(lit(1), new, lit(-1), old)).alias(
            "sign", "entry"
        )
        return (
            union_by_name([existing_entries, entries])
            .groupBy("test_id", "load")
            .agg(F.max(entry).alias("new"))
            .withColumn(
                "old",
                F.max(new).over(load_window.rowsBetween(Window.unboundedPreceding, -1)),
            )
            .where(isnotnull("load") & (old.isNull() | (new > old)))
            .select("test_id", "load", signed_entries)
            .where(isnotnull("entry"))
            .select("test_id", "entry.*", "load", "sign")
        )

    def _post_latest_bookings(self) -> None:
        """Apply the latest ledger batch, named after its last load, to the totals load by load."""
        writes = self._ledger.writes()
        if not writes or self._totals.has(last_load := writes[-1].batch):
            return
        ledger_rows = self._ledger.written_by(last_load).where(isnotnull("control_id"))
        date_deltas = ledger_rows.select("control_id", "test_date", "sign")
        self._test_days.append(
            last_load, sum_by_key(["control_id", "test_date"], date_deltas)
        )

        corrections = ledger_rows.where(col("sign") < 0).select("control_id", "load")
        prior_date_deltas = self._test_days.read(
            corrections.drop("load"), before=last_load
        )
        active_dates = _get_active_test_dates(
            ledger_rows, corrections.distinct(), prior_date_deltas
        )
        deltas = filter_pending_loads(
            _compute_load_deltas(ledger_rows, active_dates), self._totals
        )
        current_totals = self._totals.read(matching=ledger_rows.select("control_id"))
        totals_by_load = split_loads(_compute_running_totals(current_totals, deltas))
        totals_by_load.setdefault(last_load, current_totals.limit(0))
        for load, totals in totals_by_load.items():
            self._totals.merge(load, totals)


def _compute_running_totals(current_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each control's totals after each ``load`` that changes them."""
    load_window = Window.partitionBy("control_id").orderBy("load")
    restatement_window = Window.partitionBy("control_id", "restatements").orderBy(
        "load"
    )
    return (
        union_by_name([current_totals, deltas])
        .withColumn("restatements", count_if("restated").over(load_window))
        .select(
            "control_id",
            "load",
            *(
                F.sum(measure).over(load_window).alias(measure)
                for measure in _MEASURE_COLUMNS
            ),
            F.max("latest_test_date")
            .over(restatement_window)
            .alias("latest_test_date"),
        )
        .where(isnotnull("load"))
    )


def _compute_load_deltas(ledger_rows: DataFrame, active_dates: DataFrame) -> DataFrame:
    """Return the net change to each control's totals from each load."""
    sign = col("sign")
    signed_measures = ledger_rows.select(
        "control_id",
        "load",
        "test_date",
        sign.alias("total_tests"),
        when(has_result(policy.PASS), sign).alias("passed_tests"),
        when(has_result(policy.FAIL), sign).alias("failed_tests"),
        when(has_result(policy.PARTIAL), sign).alias("partial_tests"),
        (col("failed_samples").cast("long") * sign).alias("failed_samples"),
    )
    is_restated = bool_or("restated")
    latest_date = when(is_restated, F.max("standing_date")).otherwise(
        F.max("test_date")
    )
    return (
        union_by_name([signed_measures, active_dates])
        .groupBy("control_id", "load")
        .agg(
            *sums(*_MEASURE_COLUMNS),
            latest_date.alias("latest_test_date"),
            is_restated.alias("restated"),
        )
    )


def _get_active_test_dates(
    ledger_rows: DataFrame, corrections: DataFrame, prior_date_deltas: DataFrame
) -> DataFrame:
    """Return the test dates still active after each load that retracted an entry from a control.

    A maximum cannot be undone by subtraction, so the latest date is recomputed for these controls.
    """
    ledger = union_by_name(
        [prior_date_deltas, ledger_rows.withColumnRenamed("load", "booked_in")]
    )
    date_deltas = (
        lookup_join(ledger, corrections, "control_id", "semi")
        .groupBy("control_id", "test_date", "booked_in")
        .agg(*sums("sign"))
    )
    return (
        lookup_join(date_deltas, corrections, "control_id", "inner")
        .where(isnull("booked_in") | (col("booked_in") <= col("load")))
        .groupBy("control_id", "load", "test_date")
        .agg(when(F.sum("sign") > 0, col("test_date")).alias("standing_date"))
        .select("control_id", "load", "standing_date", lit(True).alias("restated"))
    )
