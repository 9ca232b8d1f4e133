"""Helpers to union, sum and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, expr, least, lit, sequence

_COPIES_PER_BLOCK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sums(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, keeping its name and defaulting to 0."""
    return [
        expr(f"coalesce(sum(`{measure}`), 0) AS `{measure}`") for measure in measures
    ]


def sum_by_key(keys: str | Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, using 0 for missing values.

    This combines measures from several sources in one partially aggregated shuffle, whereas outer
    joins would need one shuffle each. Null keys form their own group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *sums(*(name for name in unioned.columns if name not in keys))
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col`` (at least 1), then drop that column.

    Copies are generated in rebalanced blocks, so a huge count cannot overload one array or task.
    """
    block_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_BLOCK))
    blocks = df.withColumn("_start", explode(block_starts)).hint("rebalance")
    block_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_BLOCK)).cast(
        "int"
    )
    repeated = blocks.withColumn("_copy", explode(array_repeat(lit(0), block_size)))
    return repeated.drop(count_col, "_start", "_copy")
