"""Hash-bucketed Parquet layout that enables data skipping for key lookups.

Rows are sorted by the hash bucket of their key. A lookup filters on the buckets it needs, so
Parquet min/max statistics can prune the row groups and pages that contain none of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import collect_set, lit, pmod, sort_array, struct, xxhash64

from riskloom.operators.joins import lookup_join

BUCKET_COLUMN = "_bucket"

_NUM_BUCKETS = 1 << 16
_ROWS_PER_PAGE = 1000
_MAX_FILTER_RANGES = 256


def bucketed_writer(df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a Parquet writer that buckets by the first key and sorts each bucket by all keys."""
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(keys[0])).hint(
        "rebalance", BUCKET_COLUMN
    )
    writer = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *keys).write.format(
        "parquet"
    )
    return writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, bucket_key: str) -> DataFrame:
    """Semi-join a bucketed table with ``keys_df`` on all columns of ``keys_df``.

    The comparison is null-safe.
    """
    buckets = keys_df.select(sort_array(collect_set(_bucket_id(bucket_key)))).first()[0]
    ranges = _covering_ranges(buckets)
    if sum(upper - lower + 1 for lower, upper in ranges) < _NUM_BUCKETS / 2:
        df = df.where(_build_range_predicate(ranges))
    join_key = struct(*keys_df.columns).alias("_key")
    matched_df = lookup_join(
        df.select("*", join_key), keys_df.distinct().select(join_key), "_key", "semi"
    )
    return matched_df.drop("_key")


def _bucket_id(key: str) -> Column:
    return pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")


def _covering_ranges(buckets: list[int]) -> list[tuple[int, int]]:
    """Cover sorted buckets with at most ``_MAX_FILTER_RANGES`` ranges, split at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    boundaries = sorted({0, *indices_by_gap[: _MAX_FILTER_RANGES - 1], len(buckets)})
    return [
        (buckets[start], buckets[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate of ORed ranges. Parquet skips pages for these, but not for a long IN list."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
    return (
        f"{BUCKET_COLUMN} >= {ranges[0][0]} AND {BUCKET_COLUMN} <= {ranges[0][1]}"
        if ranges
        else "false"
    )
