"""Skew-tolerant running totals and lags, for any number of rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from riskloom.sources.workspace import materialized


def with_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running total and lag columns, computed per key in ascending ``order``.

    ``totals`` maps each output column to a non-null column to sum through the current row.
    ``previous`` maps each output column to a column whose last preceding non-null value it takes.
    ``order`` must be unique within a key; without keys the whole table is one sequence.

    A plain window would send all rows of a key to one task. Here the rows are range-partitioned
    evenly, so a large key spans many partitions. Each partition is windowed independently and
    combined with the carry-over from earlier partitions.
    """
    totals, previous = totals or {}, previous or {}
    partitioned = materialized(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    ).withColumn("_key", struct(*keys) if keys else lit(0))
    carryover = _compute_partition_carryover(partitioned, order, totals, previous)

    partition_window = Window.partitionBy("_range", *keys).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    return partitioned.join(broadcast(carryover), ["_range", "_key"], "left").select(
        *df.columns,
        *(
            (F.sum(source).over(running_window) + coalesce(name, lit(0))).alias(name)
            for name, source in totals.items()
        ),
        *(
            coalesce(last(source, ignorenulls=True).over(preceding_window), name).alias(
                name
            )
            for name, source in previous.items()
        ),
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return one carry-over row per partition, as only its last key can continue into the next."""
    last_keys = partitioned.groupBy("_range").agg(F.max("_key").alias("_key"))
    last_key_aggs = (
        partitioned.join(broadcast(last_keys), ["_range", "_key"], "semi")
        .groupBy("_range", "_key")
        .agg(
            *(F.sum(source).alias(name) for name, source in totals.items()),
            *(
                max_by(source, when(isnotnull(source), struct(*order))).alias(name)
                for name, source in previous.items()
            ),
        )
        .withColumn("_next_range", lead("_range").over(Window.orderBy("_range")))
    )
    running_window = Window.partitionBy("_key").orderBy("_range")
    return last_key_aggs.select(
        col("_next_range").alias("_range"),
        "_key",
        *(F.sum(name).over(running_window).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in previous
        ),
    )
