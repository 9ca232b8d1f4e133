"""Join an operator's findings back to the documents while avoiding a shuffle of their text.

Small findings tables are broadcast. Large ones are first mapped to row addresses (file and row
position), which are encoded as bitmaps with one bit per row. The files are then filtered in
batches, each with a size-bounded broadcast of its own bitmaps. Only keys and addresses are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from riskloom.llm import documents
from riskloom.llm.documents import temp_column_name
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

# A bitmap takes 4 kB and covers 32,768 rows, so each batch broadcasts about 32 MB.
BITMAPS_PER_WAVE = 8192

_BITMAP_COLUMN = temp_column_name()


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    how: str,
    entries: Column | int = 1,
) -> DataFrame:
    """Semi, anti or left join documents to materialized ``findings`` on ``key`` = ``row``.

    The documents may have any schema. The findings are broadcast if their size, counted as
    ``entries`` per row, is within the broadcast threshold. Otherwise they are applied by row
    address: a semi or anti join shuffles no text, and a left join shuffles only matched documents.
    Documents not read directly from Parquet files have no row address, so they fall back to a
    shuffle join that splits skewed keys.
    """
    key_col = temp_column_name()
    keyed_docs, findings = docs.withColumn(key_col, key), findings.withColumnRenamed(
        "row", key_col
    )
    if (findings.agg(F.sum(lit(entries))).first()[0] or 0) <= documents.BROADCAST_ROWS:
        return keyed_docs.join(broadcast(findings), key_col, how).drop(key_col)
    if (address := get_row_address(keyed_docs)) is None:
        return lookup_join(keyed_docs, findings, key_col, how).drop(key_col)

    file_hash, position = address
    addresses = keyed_docs.select(
        key_col, file_hash.alias("file"), position.alias("position")
    )
    bitmaps = materialized(
        lookup_join(addresses, findings.select(key_col).distinct(), key_col, "semi")
        .groupBy("file", bitmap_bucket_number("position").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("position")).alias("bits"))
    )

    def apply_join(df: DataFrame, is_match: Column) -> DataFrame:
        matched, unmatched = (
            df.where(cond).drop(_BITMAP_COLUMN) for cond in (is_match, ~is_match)
        )
        if how != "left":
            return {"semi": matched, "anti": unmatched}[how].drop(key_col)
        return (
            lookup_join(matched, findings, key_col)
            .unionByName(unmatched, True)
            .drop(key_col)
        )

    return _apply_in_batches(keyed_docs, file_hash, position, bitmaps, apply_join)


def get_row_address(docs: DataFrame) -> tuple[Column, Column] | None:
    """Return each row's file path hash and 1-based position, or None if not a direct file scan."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = docs.metadataColumn("_metadata")
        address = xxhash64(metadata["file_path"]), metadata["row_index"] + 1
        docs.select(*address)
    except AnalysisException:
        return None
    return address


def _apply_in_batches(
    docs: DataFrame,
    file_hash: Column,
    position: Column,
    bitmaps: DataFrame,
    apply_join: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply the join to disjoint batches of files, materializing each in turn if there are several."""
    num_batches = _compute_batch_count(bitmaps)
    bitmap = col(_BITMAP_COLUMN)
    bit = bitmap_bit_position(position)
    join_cond = (bitmap["file"] == file_hash) & (
        bitmap["bucket"] == bitmap_bucket_number(position)
    )
    byte = conv(F.hex(substring(bitmap["bits"], shiftright(bit, 3) + 1, 1)), 16, 10)
    is_match = getbit(byte.cast("int"), (bit % 8).cast("int")).eqNullSafe(1)

    def process_batch(batch_id: int) -> DataFrame:
        batch_bitmaps = bitmaps.where(pmod("file", lit(num_batches)) == batch_id)
        batch_docs = docs.where(pmod(file_hash, lit(num_batches)) == batch_id)
        joined = batch_docs.join(
            broadcast(batch_bitmaps.select(struct("*").alias(_BITMAP_COLUMN))),
            join_cond,
            "left",
        )
        return apply_join(joined, is_match)

    if num_batches == 1:
        return process_batch(0)
    return reduce(
        DataFrame.union,
        (materialized(process_batch(batch_id)) for batch_id in range(num_batches)),
    )


def _compute_batch_count(bitmaps: DataFrame) -> int:
    """Return a batch count that keeps each batch within the bitmap limit, excluding its largest file."""
    file_counts = bitmaps.groupBy("file").count()
    num_batches = max(1, ceil(bitmaps.count() / BITMAPS_PER_WAVE))
    while num_batches > 1:
        excess = (F.sum("count") - F.max("count")).alias("excess")
        batch_sizes = file_counts.groupBy(pmod("file", lit(num_batches))).agg(excess)
        if batch_sizes.where(col("excess") > BITMAPS_PER_WAVE).isEmpty():
            break
        num_batches += ceil(num_batches / 4)
    return num_batches
