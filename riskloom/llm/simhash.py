"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    lpad,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from riskloom.llm.components import find_connected_components
from riskloom.llm.documents import row_key, temp_column_name
from riskloom.llm.findings import join_findings
from riskloom.llm.tasks import map_text_column
from riskloom.llm.vantage_tree import find_hamming_edges
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_HASH_SEED = 42
_STRETCH_BYTES = 1 << 16
_WORD_END = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Two 64-bit fingerprints match within Hamming distance ``max_distance``.

    ``shard_size`` and ``links_per_task`` bound per-task memory and never affect the result.
    Larger shards mean fewer fingerprints are replicated across shard boundaries.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 50_000
    links_per_task: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= 64
            or self.shard_size < 2
        ):
            raise ValueError(f"{self} is out of range")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for hashes in _iter_shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.uint64)[0])


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    The ``component_id`` is the minimum id in the document's connected component, including its
    own. Fingerprints are deduplicated before the search, however many documents share them.

    A null text is treated as empty, and all texts with no words form one group. Very long texts
    are not truncated, and a tied bit is 0. Every row is returned, including duplicates. A group's
    id is null only if all its ids are null. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces empty output.
    """
    return _assign_representatives(docs, config).select(
        col("row.doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``near_duplicate_groups`` group, with all columns.

    Only one copy is kept, even if several rows have the same id and text.
    """
    is_representative = col("row") == col("leader")
    duplicate_keys = materialized(
        _assign_representatives(docs, config)
        .groupBy("row", is_representative.alias("is_leader"))
        .count()
        .where(~col("is_leader") | (col("count") > 1))
    )
    unique_docs = join_findings(docs, row_key(), duplicate_keys.select("row"), "anti")
    repeated_representatives = duplicate_keys.where("is_leader").select("row")
    if repeated_representatives.isEmpty():
        return unique_docs
    row_number_col = temp_column_name()
    dedup_window = Window.partitionBy(row_key()).orderBy(to_json(struct("*")))
    ranked = join_findings(
        docs, row_key(), repeated_representatives, "semi"
    ).withColumn(row_number_col, row_number().over(dedup_window))
    return unique_docs.union(
        ranked.where(col(row_number_col) == 1).drop(row_number_col)
    )


def _assign_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``leader`` (minimum key in its group)."""
    texts = docs.select(row_key().alias("row"), col("text").cast("binary"))
    fingerprint_fn = partial(_compute_fingerprints, config.shingle_words)
    fingerprints = materialized(
        map_text_column(texts, "text", fingerprint_fn, "fingerprint long")
    )
    distinct_fingerprints = materialized(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"),
        config.max_distance,
        config.shard_size,
    )
    components = find_connected_components(edges, config.links_per_task).toDF(
        "fingerprint", "component"
    )
    members = materialized(components.join(distinct_fingerprints, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_representatives = lookup_join(members, representatives, "component").select(
        "fingerprint", "leader"
    )
    representative_lookup = distinct_fingerprints.join(
        member_representatives, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("leader"))
    return lookup_join(fingerprints, representative_lookup, "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    fingerprints = [
        compute_fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
    ]
    return [pa.array(np.array(fingerprints, np.uint64).view(np.int64))]


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes one chunk at a time, so memory use does not grow with text length."""
    words, start, word_count = [], 0, 0
    while start < len(text):
        end = _WORD_END.search(text, start + _STRETCH_BYTES).end()
        chunk_words = text[start:end].lower().split()
        words += chunk_words
        shifted_words = (islice(words, offset, None) for offset in range(shingle_words))
        yield (hashes := _hash_shingles(zip(*shifted_words)))
        words, start, word_count = (
            words[len(hashes) :],
            end,
            word_count + len(chunk_words),
        )
    if 0 < word_count < shingle_words:
        yield _hash_shingles([words])


def _hash_shingles(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    joined = map(b" ".join, shingles)
    return np.fromiter(map(xxh64_intdigest, joined, repeat(_HASH_SEED)), np.uint64)
