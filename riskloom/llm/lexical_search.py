"""Rank documents by BM25 for many query items, indexing the queries instead of the corpus.

The corpus is never indexed or shuffled. Instead, the items' terms form a small inverted index that
is broadcast. Each task streams its documents' term frequencies through that index and maintains a
top-k heap per item, and the heaps are merged at the end. Scores are integers, so they do not depend
on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from riskloom.llm.documents import sanitize_text
from riskloom.llm.tasks import (
    Batches,
    chunk_by_cost,
    map_batches,
    concat_ranges,
    map_text_column,
)
from riskloom.llm.word_splitter import WordSplitter, ascii_lower
from riskloom.operators.joins import lookup_join
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.sources.workspace import materialized

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TERM_SPLITTER = WordSplitter(f"[{_SEPARATORS}]".encode())

# Estimated size of one postings list or heap entry.
_ENTRY_BYTES = 24
_MAX_SCORES_PER_CHUNK = 1 << 18
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BM25Config:
    """BM25 settings: k1 = ``k1_tenths`` / 10, b = ``b_percent`` / 100, ``top`` results per item.

    ``index_bytes`` limits a task's memory for terms, postings and heaps, and may be exceeded by at
    most one item. Remaining items are searched in additional passes, which never affects the result.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    index_bytes: int = 1 << 24

    def __post_init__(self) -> None:
        has_valid_params = self.k1_tenths >= 0 and 0 <= self.b_percent <= 100
        if min(self.top, self.index_bytes) < 1 or not has_valid_params:
            raise ValueError(f"{self} is out of range")


def rank_documents(
    docs: DataFrame, items: DataFrame, ranking: BM25Config = BM25Config()
) -> DataFrame:
    """Return the 1-based ``rank``, ``doc_id`` and ``score`` of the top documents per ``item_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be
    the number of documents with terms and L their total term count. A term with document frequency
    df has IDF weight floor(1000 ln((2N + 2) / (2df + 1))). For each occurrence of the term in an
    item, a document of length n with term frequency tf scores that weight times
    10^9 tf div (1000 tf + k1_tenths m), where m = 100 - b_percent + (b_percent n N div L). Only
    positive scores are returned.

    Null or empty text has no terms, and long text is never truncated. Ties are broken by ascending
    integer ID, nulls last. Documents are not deduplicated: every row counts and may be returned.
    Items are deduplicated on ID and text, and different texts with the same ID are ranked
    separately. Other columns are ignored. If either input is empty, so is the result.
    """
    postings = materialized(_build_postings(items))
    item_blocks = materialized(_assign_item_blocks(postings, ranking))
    block_postings = lookup_join(postings, item_blocks, "item", "inner")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())

    block_ids = sorted(
        block_id for (block_id,) in item_blocks.select("block").distinct().collect()
    ) or [0]
    results = (
        _search_block(texts, block_postings.where(col("block") == block_id), ranking)
        for block_id in block_ids
    )
    ranked = lookup_join(
        reduce(DataFrame.union, results), item_blocks, "number", "inner"
    )
    return ranked.select("item.item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _InvertedIndex:
    """Inverted index in CSR layout. Term t's (item, weight) postings span ``bounds`` t to t + 1."""

    numbers: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    documents: int
    corpus_terms: int


class _TopKHeaps:
    """One bounded min-heap per item, holding its highest-scoring documents so far."""

    def __init__(self, num_items: int, size: int) -> None:
        self._heaps = [[] for _ in range(num_items)]
        self._size = size
        # Thresholds for entering each heap. Until a heap is full, any positive score qualifies.
        self._least_scores = np.zeros(num_items, np.int64)
        self._last_ids = np.full(num_items, -_MAX_ID - 1)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps from a score matrix with one row per document and one column per item."""
        sort_ids = doc_ids.fill_null(_MAX_ID).to_numpy()[:, None]
        wins_tie = (
            (scores == self._least_scores) & (sort_ids <= self._last_ids) & (scores > 0)
        )
        rows, items = np.nonzero((scores > self._least_scores) | wins_tie)
        candidates = zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids.take(rows).to_pylist()
        )
        for item, score, doc_id in candidates:
            heap = self._heaps[item]
            push = heappush if len(heap) < self._size else heappushpop
            push(heap, (score, -_MAX_ID - 1 if doc_id is None else -doc_id))
        for item in np.unique(items):
            if len(heap := self._heaps[item]) == self._size:
                score, negated_id = heap[0]
                self._least_scores[item], self._last_ids[item] = score, min(
                    -negated_id, _MAX_ID
                )

    def entries(self, item_numbers: np.ndarray) -> Batches:
        """Yield all heap entries as batches of item ``number``, ``doc_id`` and ``score``."""
        heap_sizes = np.array([len(heap) for heap in self._heaps], np.int64)
        for chunk in chunk_by_cost(heap_sizes, _MAX_SCORES_PER_CHUNK):
            chunk_entries = [entry for heap in self._heaps[chunk] for entry in heap]
            doc_ids = [
                None if -negated_id > _MAX_ID else -negated_id
                for _, negated_id in chunk_entries
            ]
            yield pa.record_batch(
                {
                    "number": np.repeat(item_numbers[chunk], heap_sizes[chunk]),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "score": pa.array(
                        [score for score, _ in chunk_entries], pa.int64()
                    ),
                }
            )


def _build_postings(items: DataFrame) -> DataFrame:
    """Return the term frequency (``repeats``) of each ``term`` in each ``item``."""
    terms = regexp_extract_all(ascii_lower(col("text")), lit(f"[^{_SEPARATORS}]+"), 0)
    item_key = struct("item_id", xxhash64("text").alias("contents"))
    return (
        items.select("item_id", sanitize_text())
        .distinct()
        .select(item_key.alias("item"), explode(terms).alias("term"))
        .groupBy("item", col("term").cast("binary").alias("term"))
        .agg(count("*").alias("repeats"))
    )


def _assign_item_blocks(postings: DataFrame, ranking: BM25Config) -> DataFrame:
    """Assign each item a sequential ``number`` and a ``block`` of items that share one index."""
    item_bytes = F.sum(length("term") + _ENTRY_BYTES) + ranking.top * _ENTRY_BYTES
    item_sizes = postings.groupBy("item").agg(
        item_bytes.alias("size"), lit(1).alias("one")
    )
    running_totals = with_running_totals_and_lags(
        item_sizes, [], ["item"], totals={"number": "one", "end": "size"}
    )
    block_id = call_function("div", col("end") - col("size"), lit(ranking.index_bytes))
    return running_totals.select("item", "number", block_id.alias("block"))


def _search_block(
    texts: DataFrame, postings: DataFrame, ranking: BM25Config
) -> DataFrame:
    """Rank all documents for one block of items, scanning the texts once."""
    sc = texts.sparkSession.sparkContext
    sorted_postings = (
        postings.select("term", "number", "repeats").toArrow().sort_by("term")
    )
    terms = sorted_postings["term"].combine_chunks().dictionary_encode()
    vocabulary = sc.broadcast(
        {term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())}
    )
    schema = "length long, terms array<int>, counts array<long>"
    term_counts = materialized(
        map_text_column(texts, "text", partial(_count_terms, vocabulary), schema).where(
            "length > 0"
        )
    )

    index = sc.broadcast(
        _build_weighted_index(sorted_postings, terms.indices.to_numpy(), term_counts)
    )
    score_partition = partial(_fill_heaps, index, ranking)
    candidates = map_batches(
        term_counts, score_partition, "number long, doc_id long, score long"
    )
    window = Window.partitionBy("number").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = candidates.withColumn("rank", row_number().over(window))
    top_k = materialized(ranked.where(col("rank") <= ranking.top))
    vocabulary.destroy()
    index.destroy()
    return top_k


def _build_weighted_index(
    postings: pa.Table, term_ids: np.ndarray, term_counts: DataFrame
) -> _InvertedIndex:
    """Build an IDF-weighted inverted index. The postings must be sorted by ``term_ids``."""
    num_docs, corpus_terms = term_counts.agg(count("*"), F.sum("length")).first()
    doc_freqs = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    posting_counts = np.bincount(term_ids)
    idf = np.zeros(len(posting_counts), np.int64)
    idf[doc_freqs["term"].to_numpy()] = [
        floor(1000 * log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    item_numbers, item_indices = np.unique(
        postings["number"].to_numpy(), return_inverse=True
    )
    weights = idf[term_ids] * postings["repeats"].to_numpy()
    return _InvertedIndex(
        item_numbers,
        np.r_[0, np.cumsum(posting_counts)],
        item_indices,
        weights,
        num_docs,
        corpus_terms,
    )


def _count_terms(known: Broadcast, texts: pa.Array) -> list[pa.Array]:
    """Return each text's total term count and the IDs and frequencies of its ``known`` terms."""
    vocabulary = known.value
    vocab_size = max(1, len(known.value))
    lengths = np.zeros(len(texts), np.int64)
    flat_indices = []
    counts = []
    for term_ids, doc_indices in _TERM_SPLITTER.numbered(
        texts, lambda term: vocabulary.get(term, -1), np.int64
    ):
        lengths += np.bincount(doc_indices, minlength=len(texts))
        unique = np.unique_counts(
            (doc_indices * np.int64(vocab_size) + term_ids)[term_ids >= 0]
        )
        flat_indices.append(unique.values)
        counts.append(unique.counts)

    flat_indices, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    term_freqs = np.zeros(len(flat_indices), np.int64)
    np.add.at(term_freqs, inverse, np.concatenate(counts))
    offsets = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1) * vocab_size
    ).astype(np.int32)
    list_values = ((flat_indices % vocab_size).astype(np.int32), term_freqs)
    return [
        pa.array(lengths),
        *(pa.ListArray.from_arrays(offsets, values) for values in list_values),
    ]


def _fill_heaps(shared: Broadcast, ranking: BM25Config, batches: Batches) -> Batches:
    index = shared.value
    heaps = _TopKHeaps(len(index.numbers), ranking.top)
    for batch in batches:
        for rows, scores in _iter_scores(index, ranking, batch):
            heaps.offer(batch["doc_id"][rows], scores)
    yield from heaps.entries(index.numbers)


def _iter_scores(
    index: _InvertedIndex, ranking: BM25Config, batch: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and document-by-item score matrix for each chunk of documents."""
    term_ids, term_freqs = (
        batch[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    doc_indices = batch["terms"].value_parent_indices().to_numpy()
    # Use Python integers because this product overflows int64 on a very large corpus.
    scaled_lengths = (
        batch["length"].to_numpy().astype(object) * ranking.b_percent * index.documents
    )
    length_norms = (
        100
        - ranking.b_percent
        + (scaled_lengths // index.corpus_terms).astype(np.int64)
    )
    tf_weights = (
        10**9
        * term_freqs
        // (1000 * term_freqs + ranking.k1_tenths * length_norms[doc_indices])
    )

    starts = index.bounds[term_ids]
    sizes = index.bounds[term_ids + 1] - index.bounds[term_ids]
    num_items = len(index.numbers)
    costs = np.bincount(doc_indices, sizes, len(batch)).astype(np.int64) + num_items
    for rows in chunk_by_cost(costs, _MAX_SCORES_PER_CHUNK):
        term_slice = slice(*np.searchsorted(doc_indices, [rows.start, rows.stop]))
        postings = concat_ranges(starts[term_slice], sizes[term_slice])
        flat_indices = (
            np.repeat(
                (doc_indices[term_slice] - rows.start) * num_items, sizes[term_slice]
            )
            + index.items[postings]
        )
        term_scores = (
            np.repeat(tf_weights[term_slice], sizes[term_slice])
            * index.weights[postings]
        )
        scores = np.zeros((rows.stop - rows.start, num_items), np.int64)
        np.add.at(scores.ravel(), flat_indices, term_scores)
        yield rows, scores
