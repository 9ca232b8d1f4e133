"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    In an inner join, ``lookup_df`` may be skewed as well. The result equals that of a plain join,
    and Spark still broadcasts a side that it finds small enough. The join key is prefixed with its
    own hash, which has two benefits when both sides are large:

    * Adaptive query execution splits a skewed partition only if neither of the join's shuffles is
      reused. The hash prevents an adjacent aggregation or window from reusing them.
    * Spark sorts on an eight-byte key prefix, which is identical for ids like TEST00000123.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _get_column_types(df, keys) != _get_column_types(lookup_df, keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or they hash differently"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    hash_condition = xxhash64(*aliases) == xxhash64(*aliases.values())
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*aliases.values())


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [df.schema[column].dataType.simpleString() for column in columns]


def with_register_match(
    df: DataFrame, register: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Left-join ``columns`` from the register and add a ``known`` flag for keys that matched."""
    lookup_df = register.select(key, *columns, lit(True).alias("known"))
    return lookup_join(df, lookup_df, key).withColumn("known", isnotnull("known"))


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``batch``. A small batch avoids shuffling ``df``."""
    return lookup_join(df, batch.select(key).distinct(), key, "semi")


def filter_by_top_keys(df: DataFrame, top_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``top_df``, without shuffling ``df``.

    ``top_df`` is broadcast, so its size must be bounded by a limit.
    """
    return df.join(broadcast(top_df.select(key)), key, "semi")
