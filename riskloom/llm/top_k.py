"""Exact top-k inner products by Fagin's threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are stored once, in blocks of nearby vectors with a sorted list for each dimension. A
query scans these lists in best-first order and scores each candidate it encounters. The values at
the current depth give an upper bound on the score of any unseen candidate, so the scan stops as
soon as the k-th best score exceeds that bound.

Each query first searches the block with its highest mean score. The k-th score from that block is
the initial threshold for all other blocks, and rises as better candidates are found. Blocks whose
upper bound is below the threshold are pruned without reading their vectors. Tasks read blocks from
shared storage, so each vector is shuffled once regardless of the number of queries.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, row_number

from riskloom.llm.tasks import Batches, map_batches, repartition_by_keys
from riskloom.llm.vector_blocks import (
    MAX_EXACT_DOUBLE_INT,
    BlockStore,
    Extent,
    store_blocks,
)
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_SCORES_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class BlockConfig:
    """Block size limits for candidates and queries. These do not affect the result.

    Blocks of long vectors hold fewer rows, so that no block has much more than ``components``
    values. Each scan compares one query block with up to ``per_task`` candidate blocks.
    """

    candidates: int = 16_384
    queries: int = 8_192
    components: int = 1 << 22
    per_task: int = 32


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the 1-based ``rank``, ``vec_id`` and ``score`` of the top k for each ``query_id``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. A query never matches the
    candidate with its own id, and ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    candidate_store = store_blocks(
        _clean_vectors(candidates), config.candidates, config.components
    )
    query_store = store_blocks(
        _clean_vectors(queries), config.queries, config.components
    )
    query_blocks = queries.sparkSession.read.parquet(
        *query_store.directory_files
    ).select("block")
    plan_scans = partial(
        _plan_block_scans, query_store, candidate_store, k, config.per_task
    )
    schema = "block long, floors array<long>, stops array<long>"
    scans = map_batches(repartition_by_keys(query_blocks, "block"), plan_scans, schema)
    partial_top_k = map_batches(
        repartition_by_keys(scans, "block", "stops"),
        partial(_run_block_scans, query_store, candidate_store, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = partial_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


class ThresholdSearch:
    """Threshold algorithm search over one block of candidates.

    Each column of ``lists`` holds the candidate indices sorted along one dimension. ``scored``
    counts the inner products computed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self._lists = lists
        self.scored = 0

    def run(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return each query's top k as rows of (query index, candidate id, score).

        Only scores at or above the query's entry in ``min_scores`` qualify. A list is scanned in
        descending order for a positive weight and in ascending order otherwise. All queries advance
        together in growing steps and share the candidates they encounter.
        """
        count = len(self._ids)
        width = min(weights.shape[1], self._vectors.shape[1])
        weights, vectors = _cast_for_exact_matmul(
            weights[:, :width], self._vectors[:, :width]
        )
        ascending = self._lists[:, :width]
        dimensions = np.arange(width)
        descending = ascending[::-1]

        top_k = np.empty((0, 3), np.int64)
        kth_scores = min_scores.copy()
        active, is_seen, depth = np.arange(len(weights)), np.zeros(count, bool), 0
        while len(active) and not is_seen.all():
            step = slice(depth, depth := min(count, depth + depth // 2 + k))
            is_positive = weights[active] > 0
            scanned = np.union1d(
                descending[step, is_positive.any(axis=0)],
                ascending[step, ~is_positive.all(axis=0)],
            )
            unseen = scanned[~is_seen[scanned]]
            is_seen[unseen] = True
            chunk_size = max(1, _SCORES_PER_BATCH // len(active))
            for chunk in (
                unseen[i : i + chunk_size] for i in range(0, len(unseen), chunk_size)
            ):
                scores = _as_long(weights[active] @ vectors[chunk].T)
                is_not_self = query_ids[active, None] != (ids := self._ids[chunk])
                row, column = np.nonzero(
                    is_not_self
                    & (scores >= _min_qualifying_score(scores, kth_scores[active], k))
                )
                matches = np.column_stack(
                    [active[row], ids[column], scores[row, column]]
                )
                top_k = _keep_top_k(np.vstack([top_k, matches]), kth_scores, k)
                self.scored += scores.size

            highs, lows = (
                vectors[order[depth - 1], dimensions]
                for order in (descending, ascending)
            )
            threshold = _as_long(
                (weights[active] * np.where(is_positive, highs, lows)).sum(axis=1)
            )
            # Keep scanning on a tie: an unseen candidate could still win with a smaller id.
            active = active[kth_scores[active] <= threshold]
        return top_k


def _plan_block_scans(
    asked: BlockStore, offered: BlockStore, k: int, per_task: int, batches: Batches
) -> Batches:
    """Yield each query block's initial thresholds and the candidate blocks that survive pruning.

    ``asked`` is the query store and ``offered`` is the candidate store.
    """
    for query_block in (
        block for batch in batches for block in batch["block"].to_pylist()
    ):
        with asked.opened(query_block) as arrays:
            ids, weights = arrays["ids"], arrays["vectors"]
        min_scores, priorities = _initial_thresholds(ids, weights, offered, k), {}
        for candidate_block, extent in offered.extents():
            mean_scores, upper_bounds = extent.outlook(weights)
            if (upper_bounds >= min_scores).any():
                priorities[candidate_block] = mean_scores.mean()
        scan_order = sorted(priorities, key=lambda block: (-priorities[block], block))
        for start in range(0, len(scan_order), per_task):
            scan = {
                "block": query_block,
                "floors": min_scores,
                "stops": scan_order[start : start + per_task],
            }
            yield pa.RecordBatch.from_pylist([scan])


def _initial_thresholds(
    ids: np.ndarray, weights: np.ndarray, offered: BlockStore, k: int
) -> np.ndarray:
    """Return each query's k-th score in the block where its mean score is highest.

    Only blocks with more than k candidates are considered.
    """
    best_means = np.full(len(ids), -np.inf)
    best_blocks = np.full(len(ids), -1)
    for block, extent in offered.extents():
        if extent.size > k:
            mean_scores, _ = extent.outlook(weights)
            best_blocks[mean_scores > best_means] = block
            best_means = np.maximum(best_means, mean_scores)

    min_scores = np.full(len(ids), _INT64_INFO.min)
    for best_block in np.unique(best_blocks[best_blocks >= 0]):
        with offered.opened(best_block) as arrays:
            matches = _search_block(
                arrays,
                ids,
                weights,
                np.flatnonzero(best_blocks == best_block),
                min_scores,
                k,
            )
        _keep_top_k(matches, min_scores, k)
    return min_scores


def _run_block_scans(
    asked: BlockStore, offered: BlockStore, k: int, batches: Batches
) -> Batches:
    """Yield each query's top k for each planned scan, omitting scores below its initial threshold.

    ``asked`` is the query store and ``offered`` is the candidate store.
    """
    for scan in (scan for batch in batches for scan in batch.to_pylist()):
        with asked.opened(scan["block"]) as arrays:
            ids, weights = arrays["ids"], arrays["vectors"]
        top_k = np.empty((0, 3), np.int64)
        kth_scores = np.array(scan["floors"])
        for candidate_block in scan["stops"]:
            with offered.opened(candidate_block) as arrays:
                _, upper_bounds = Extent(*map(arrays.get, Extent._fields)).outlook(
                    weights
                )
                if len(active := np.flatnonzero(upper_bounds >= kth_scores)):
                    matches = _search_block(arrays, ids, weights, active, kth_scores, k)
                    top_k = _keep_top_k(np.vstack([top_k, matches]), kth_scores, k)
        query_indices, candidate_ids, scores = top_k.T.copy()
        yield pa.record_batch(
            {"query_id": ids[query_indices], "vec_id": candidate_ids, "score": scores}
        )


def _search_block(
    block: Mapping[str, np.ndarray],
    ids: np.ndarray,
    weights: np.ndarray,
    query_indices: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Search a stored block with the queries at ``query_indices``."""
    search = ThresholdSearch(block["ids"], block["vectors"], block["lists"])
    matches = search.run(
        ids[query_indices], weights[query_indices], k, min_scores[query_indices]
    )
    matches[:, 0] = query_indices[matches[:, 0]]
    return matches


def _min_qualifying_score(
    scores: np.ndarray, kth_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest score that can enter each query's top k, allowing for one self-match."""
    if scores.shape[1] > k + 1:
        kth_scores = np.maximum(
            kth_scores, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    return kth_scores[:, None]


def _keep_top_k(matches: np.ndarray, kth_scores: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top k matches, updating ``kth_scores`` in place for those that have k."""
    matches = matches[np.lexsort((matches[:, 1], ~matches[:, 2], matches[:, 0]))]
    ranks = np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])
    kth_matches = matches[ranks == k - 1]
    kth_scores[kth_matches[:, 0]] = kth_matches[:, 2]
    return matches[ranks < k]


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to doubles, which are fast and exact for sums below 2**53, or else to Python ints."""
    max_abs = [np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)]
    dtype = (
        float
        if max_abs[0] * max_abs[1] * left.shape[1] < MAX_EXACT_DOUBLE_INT
        else object
    )
    return left.astype(dtype), right.astype(dtype)


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate by id, shuffling only the vectors of duplicate ids."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = materialized(typed).where(forall("vector", isnotnull)).dropna()
    duplicate_ids = materialized(
        valid.groupBy("vec_id").count().where("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return valid
    deduplicated = (
        lookup_join(valid, duplicate_ids, "vec_id", "semi")
        .groupBy("vec_id")
        .agg(F.max("vector"))
    )
    return materialized(
        lookup_join(valid, duplicate_ids, "vec_id", "anti").union(deduplicated)
    )
