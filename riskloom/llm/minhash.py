"""Near-duplicate detection by Jaccard similarity of word shingles, using SetSketch and LSH.

Documents with identical shingle sets are deduplicated before the search. Each distinct set is
sketched, and sets whose registers match across a whole band share an LSH bucket. Buckets are then
resolved in two stages, neither of which generates all pairs in a bucket:

1. Each set is compared with a single pivot: the central set that is the pivot of most of its
   buckets. This merges a large cluster of near-duplicates in linear time.
2. Buckets that still span several components are split into tiles of bounded size, in which each
   set outside the largest component is compared with all others. No candidate pair is missed.

Both stages first estimate similarity by likelihood, then verify each edge on the full sets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from riskloom.llm.components import find_connected_components
from riskloom.llm.documents import row_key, bloom_prefilter, sanitize_text
from riskloom.llm.findings import join_findings
from riskloom.llm.set_sketch import build_sketches
from riskloom.llm.shingles import shingle_sets
from riskloom.llm.sketch_tiles import (
    TILE_COLUMNS,
    LshConfig,
    filter_candidate_members,
    find_verified_edges,
)
from riskloom.llm.tasks import map_text_column
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

# Cells per Bloom filter. Each filter takes a few MB and avoids a second shuffle for most rows.
_FILTER_CELLS = 1 << 17


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection on sets of ``shingle_words``-word shingles.

    The last three settings limit the data held per task and never affect the result. Each side of
    a tile holds at most roughly ``tile_sets`` sets and ``tile_bytes`` of text.
    """

    shingle_words: int = 5
    banding: LshConfig = LshConfig()
    tile_sets: int = 2048
    tile_bytes: int = 1 << 23
    links_per_task: int = 500_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_sets, self.tile_bytes) < 1:
            raise ValueError(f"{self} is out of range")


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    The component ID is the smallest document ID in the connected component, and that document is
    the one kept. Every edge is verified on 64-bit hashes of all shingles. The default banding
    misses fewer than 1 in 100,000 pairs at the threshold, and 1 in 10^15 at a similarity of 0.9.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms
    a single shingle. Null or blank text has no shingles and matches nothing. Long text is not
    truncated. Every row is returned, including duplicates. A component ID is null only if the
    component has no non-null ID. Columns other than ``doc_id`` and ``text`` are ignored, and empty
    input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    sketch_fn = partial(_compute_sketch_columns, settings)
    schema = "set_id long, size long, sketch binary"
    texts = _select_keyed_text(docs).withColumn("bytes", octet_length("text"))
    sketched = materialized(map_text_column(texts, "text", sketch_fn, schema))
    sets = materialized(
        sketched.where("size > 0")
        .groupBy("set_id", "size", "sketch")
        .agg(F.min("row").alias("row"), min_by("bytes", "row").alias("bytes"))
    )

    has_duplicate_rows = (
        not sketched.groupBy("row").count().where("count > 1").isEmpty()
    )
    components = _components(docs, sets, has_duplicate_rows, settings).toDF(
        "set_id", "component"
    )
    set_min_ids = sets.select("set_id", col("row.doc_id").alias("first"))
    linked_sets = materialized(components.join(set_min_ids, "set_id"))
    component_min_ids = linked_sets.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    set_labels = set_min_ids.join(
        lookup_join(linked_sets, component_min_ids, "component").drop("first"),
        "set_id",
        "left",
    )

    component_id = coalesce("leader", "first", "doc_id")
    return lookup_join(
        sketched.select("row.doc_id", "set_id", "size"), set_labels, "set_id"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _components(
    docs: DataFrame, sets: DataFrame, has_duplicate_rows: bool, settings: MinHashConfig
) -> DataFrame:
    """Return the connected component of each set that has at least one verified edge."""
    entries = materialized(_find_shared_buckets(sets, settings.banding))
    weights = materialized(
        entries.groupBy("set_id").agg(F.sum("members").alias("weight"))
    )
    candidate_sets = materialized(
        bloom_prefilter(sets, weights, "set_id", _FILTER_CELLS).join(weights, "set_id")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        """Verify edges, re-reading text only for likely matches; full sets are too big to store."""
        sketched = lookup_join(
            tiles, candidate_sets.drop("weight", "bytes"), "set_id", "inner"
        )
        candidates = materialized(filter_candidate_members(sketched, settings.banding))
        texts = _select_keyed_text(
            join_findings(docs, row_key(), candidates.select("row").distinct(), "semi")
        )
        with_text = lookup_join(
            candidates,
            texts.distinct() if has_duplicate_rows else texts,
            "row",
            "inner",
        )
        shingle_fn = partial(shingle_sets, shingle_words=settings.shingle_words)
        return find_verified_edges(with_text.drop("row"), settings.banding, shingle_fn)

    pivot_edges = find_edges(_build_pivot_tiles(entries, weights))
    pivot_components = materialized(
        find_connected_components(pivot_edges, settings.links_per_task)
    )
    labeled_entries = lookup_join(
        entries, pivot_components.toDF("set_id", "component"), "set_id"
    ).withColumn("component", coalesce("component", "set_id"))
    residual_edges = find_edges(_build_residual_tiles(labeled_entries, settings))
    return find_connected_components(
        pivot_components.union(residual_edges), settings.links_per_task
    )


def _find_shared_buckets(sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Return one row per set and ``bucket``, for buckets with two or more ``members``.

    Only the bucket keys are shuffled in full.
    """
    band_width = banding.band_registers
    band_values = substring("sketch", col("band") * band_width + 1, band_width)
    entries = sets.withColumn("band", explode(lit(list(range(banding.bands))))).select(
        xxhash64("band", band_values).alias("bucket"), "band", "set_id", "bytes"
    )
    shared_buckets = materialized(
        entries.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    return lookup_join(
        bloom_prefilter(entries, shared_buckets, "bucket", _FILTER_CELLS),
        shared_buckets,
        "bucket",
        "inner",
    )


def _build_pivot_tiles(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Build a two-member (set, pivot) tile for each set that is not the pivot of all its buckets.

    A bucket's pivot is the member whose buckets have the largest total size. Among near-duplicates,
    this is the one closest to their common original.
    """
    weighted = lookup_join(entries, weights, "set_id", "inner")
    pivots = weighted.groupBy("bucket").agg(
        F.max(struct("weight", "set_id")).alias("pivot")
    )
    pivot_pairs = (
        lookup_join(entries.select("bucket", "set_id"), pivots, "bucket", "inner")
        .where("set_id != pivot.set_id")
        .groupBy("set_id", "pivot")
        .count()
        .groupBy(col("set_id").alias("tile"))
        .agg(max_by("pivot.set_id", struct("count", "pivot")).alias("pivot"))
    )
    return (
        pivot_pairs.withColumn("set_id", explode(array("tile", "pivot")))
        .withColumns({"band": lit(0), "component": col("set_id")})
        .withColumns(dict.fromkeys(["asks", "answers"], lit(True)))
        .select(TILE_COLUMNS)
    )


def _build_residual_tiles(entries: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Build tiles that pair each set outside a bucket's largest component with all other members.

    These residual sets are hash-partitioned into blocks, and the largest component into additional
    blocks. Each residual block forms a tile with itself and with every later block.
    """

    def count_blocks(num_sets: Column, text_bytes: Column) -> Column:
        required_blocks = greatest(
            num_sets / settings.tile_sets, text_bytes / settings.tile_bytes
        )
        return least(ceil(required_blocks), num_sets)

    component_sizes = entries.groupBy("bucket", "component").agg(
        count("*").alias("sets"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(struct("sets", "bytes", "component"))
    residual_sizes = (F.sum(metric) - largest[metric] for metric in ("sets", "bytes"))
    layouts = materialized(
        component_sizes.groupBy("bucket")
        .agg(
            largest["component"].alias("bulk"),
            count_blocks(largest["sets"], largest["bytes"]).alias("bulk_blocks"),
            count_blocks(*residual_sizes).alias("stray_blocks"),
        )
        .where("stray_blocks > 0")
    )

    residual_blocks = col("stray_blocks")
    largest_component_blocks = col("bulk_blocks")
    is_residual = col("component") != col("bulk")
    own_block = col("own")
    other_block = col("other")
    block_id = when(is_residual, pmod("set_id", residual_blocks)).otherwise(
        residual_blocks + pmod("set_id", largest_component_blocks)
    )
    num_paired_blocks = residual_blocks + when(
        is_residual, largest_component_blocks
    ).otherwise(0)
    tile_id = xxhash64(
        "bucket", least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        lookup_join(entries, layouts, "bucket", "inner")
        .withColumn("own", block_id)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumns(
            {
                "tile": tile_id,
                "asks": own_block <= other_block,
                "answers": own_block >= other_block,
            }
        )
        .select(TILE_COLUMNS)
    )


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row"), sanitize_text())


def _compute_sketch_columns(settings: MinHashConfig, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    set_ids = [
        xxh3_64_intdigest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    sketches = build_sketches(shingles, offsets, settings.banding.registers)
    return [
        pa.array(np.array(set_ids, np.uint64).view(np.int64)),
        pa.array(np.diff(offsets)),
        pa.array(map(np.ndarray.tobytes, sketches), pa.binary()),
    ]
