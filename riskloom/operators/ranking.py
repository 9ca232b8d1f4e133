"""Row numbers, top-k and terciles. Each ``order`` must break any ties that affect the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    element_at,
    lit,
    monotonically_increasing_id,
    ntile,
    row_number,
    spark_partition_id,
    when,
)

from riskloom.operators.slices import SLICE_COLUMN, repartition_into_slices
from riskloom.sources.workspace import reliable_checkpoint

SortOrder = Sequence[Column | str]


def order_by_score_desc(score_col: str, name_col: str) -> list[Column]:
    """Return the ranking sort order: score descending, then name ascending with nulls last."""
    return [desc(score_col), asc_nulls_last(name_col)]


def label_terciles(
    order: SortOrder, labels: Sequence[str], partition_by: Sequence[str] = ()
) -> Column:
    """Label each row of a small table with its tercile; earlier terciles take any remainder.

    Each ``partition_by`` group is processed by a single task, so use this for one row per unit or
    theme, never for record-level data.
    """
    tercile = ntile(3).over(Window.partitionBy(*partition_by).orderBy(*order))
    return element_at(lit(list(labels)), tercile)


def add_row_number_small(df: DataFrame, order: SortOrder) -> DataFrame:
    """Prepend a 1-based ``position`` column to a small table of bounded size."""
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return df.select(position.alias("position"), "*").orderBy("position")


def get_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, checkpointed. A per-partition top-k avoids a global sort."""
    return reliable_checkpoint(df.orderBy(*order).limit(k))


def add_row_number(df: DataFrame, order: SortOrder) -> DataFrame:
    """Prepend a 1-based ``position`` column to a table of any size.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes, one row per shuffle partition, go to a single task to compute the offsets.
    """
    partitioned = reliable_checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    last_position = F.sum("size").over(Window.orderBy("_range"))
    offsets = sizes.select("_range", (last_position - col("last")).alias("_shift"))
    return partitioned.join(broadcast(offsets), "_range").select(
        (col("_serial") + col("_shift")).alias("position"), *df.columns
    )


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    spread_by: str,
    size: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position`` and the ``group_size``.

    Rows are hash-partitioned on ``spread_by`` into fixed-size slices. Only each slice's top rows
    are merged, so no task processes a whole group. Passing an estimated row count as ``size`` skips
    counting the input and never affects the result. With ``distinct``, duplicate rows count once.
    """
    sliced = repartition_into_slices(
        df, [spread_by], df.count() if size is None else size
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    slice_top_k = (
        (sliced.distinct() if distinct else sliced)
        .withColumn("_place", row_number().over(slice_window.orderBy(*order)))
        .withColumn("_slice_size", count("*").over(slice_window))
        .where(col("_place") <= k)
    )
    group_window = Window.partitionBy(*keys)
    first_row_slice_size = when(col("_place") == 1, col("_slice_size"))
    return slice_top_k.select(
        *df.columns,
        row_number().over(group_window.orderBy(*order)).alias("position"),
        F.sum(first_row_slice_size).over(group_window).alias("group_size"),
    ).where(col("position") <= k)
