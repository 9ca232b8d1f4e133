"""Exact medians of groups that may be too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull

from riskloom.operators.joins import lookup_join
from riskloom.operators.sequences import with_running_totals_and_lags


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's ``median``, ignoring nulls and averaging the middle two of an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    counts each value instead and locates the middle with a distributed cumulative count. ``df``
    is read twice, and ``group_col`` must not be null (a struct of nullable columns is allowed).
    """
    non_null = df.where(isnotnull(value_col))
    group_sizes = non_null.groupBy(group_col).agg(count("*").alias("size"))
    value_counts = non_null.groupBy(group_col, value_col).count()
    cumulative = with_running_totals_and_lags(
        value_counts, [group_col], [value_col], totals={"last": "count"}
    )
    size, last_position = col("size"), col("last")
    is_middle = size.between((last_position - col("count")) * 2, last_position * 2)
    middle_values = lookup_join(cumulative, group_sizes, group_col, "inner").where(
        is_middle
    )
    return middle_values.groupBy(group_col).agg(avg(value_col).alias("median"))
