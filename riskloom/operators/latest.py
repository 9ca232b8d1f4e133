"""Deduplication to the latest version of each record, and merging of change records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

# The order in which changes to one record take effect.
CHANGE_ORDER = ("changed_at", "update_id")


def to_ordering_struct(df: DataFrame, key: str, order: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order``, then by the other columns.

    Nulls sort first, so the maximum struct is deterministic regardless of input row order.
    """
    return struct(*order, *(name for name in df.columns if name not in (key, *order)))


def get_latest_records(
    df: DataFrame, key: str, order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each key's latest row by ``order``, plus ``extra_aggs`` computed over all its rows.

    Uses an aggregation rather than a window, so duplicate keys are combined before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(
            F.max(to_ordering_struct(df, key, order)).alias("_latest"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .select(key, "_latest.*", *extra_aggs)
        .select(*df.columns, *extra_aggs)
    )


def apply_updates(register: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge the latest change for each key into the register as an upsert or a delete."""
    changes = updates.select(*CHANGE_ORDER, "is_delete", *register.columns)
    latest_changes = get_latest_records(changes, key, CHANGE_ORDER)
    unchanged = register.join(updates.select(key).distinct(), key, "anti")
    return unchanged.unionByName(
        latest_changes.where(~col("is_delete")).select(*register.columns)
    )
