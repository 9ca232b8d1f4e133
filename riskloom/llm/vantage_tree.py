"""Find all 64-bit fingerprints within a Hamming distance of each other using vantage-point trees.

A node splits its fingerprints by their distance from one of them, the vantage point. By the
triangle inequality, the distances of two fingerprints that are r bits apart differ by at most r.
So when the inner branch overlaps the outer by r, every matching pair shares at least one branch,
and all comparisons between the branches can be pruned.

The overlap is the main cost of a tree. If two fingerprints are within r bits, at least one of their
32-bit halves is within r // 2 bits, so two trees are built, each on one half with half the overlap.
Their upper levels are built across the cluster and end in shards; a single task then builds the
subtree for each shard.

In a large group of near-duplicates, all distances from any vantage point fall within the overlap.
Such a dense node is instead partitioned r + 1 times, using disjoint bit masks. By the pigeonhole
principle, a matching pair agrees on all bits of at least one mask, so it still shares a branch.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.llm.components import union_edges
from riskloom.llm.tasks import prepare_session, repartition_by_keys
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.sources.workspace import materialized

_FULL_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)
_HALF_MASKS = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_NUM_DISTANCES = 65
_SHARD_KEYS = ("tree", "shard")

_LEAF_SIZE = 256
_VANTAGE_CANDIDATES = 8
_SAMPLES_PER_SHARD = 4096
_MIN_SAMPLES_PER_LEAF = 48
_PAIRS_PER_BATCH = 1 << 20
_DENSE_SPLIT_THRESHOLD = 1024
_DENSE_SPLIT_BRANCHES = 37
# Max fraction of a node's comparisons left by a split to accept it immediately, or to use it at all.
_GOOD_SPLIT, _USEFUL_SPLIT = 0.75, 0.95


class _VantageSplit(NamedTuple):
    work_left: float
    vantage: np.uint64
    mask: np.uint64
    boundary: int
    overlap: int

    def branches(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.mask)
        yield distances <= self.boundary + self.overlap
        yield distances > self.boundary


class _DenseSplit(NamedTuple):
    work_left: float
    masks: list[np.uint64]

    def branches(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        for mask in self.masks:
            buckets = (fingerprints & mask) % np.uint64(_DENSE_SPLIT_BRANCHES)
            yield from (buckets == bucket for bucket in range(_DENSE_SPLIT_BRANCHES))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``max_distance`` bits.

    The input must contain distinct ``fingerprint`` values. The edges form exactly the same
    connected components as the full set of matching pairs. Each shard emits at most one edge per
    fingerprint, so a group of near-duplicates never expands into all of its pairs.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.unique(shard["fingerprint"].to_numpy())
        roots = _roots(members.view(np.uint64), shard["tree"][0].as_py(), max_distance)
        is_non_root = roots != np.arange(len(members))
        return pa.table({"a": members[is_non_root], "b": members[roots[is_non_root]]})

    prepare_session(fingerprints.sparkSession)
    shards = assign_overlapping_shards(fingerprints, max_distance, shard_size)
    return (
        repartition_by_keys(shards, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(find_shard_edges, "a long, b long")
    )


def assign_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards of each ``tree`` so that every matching pair shares a ``shard``.

    Each pass replaces the shards larger than ``shard_size`` with the leaves of a subtree. A shard
    stays oversized only if nearly all of its fingerprints are close to each other, which limits
    how large it can be.
    """
    tree = explode(sequence(lit(0), lit(len(_HALF_MASKS) - 1))).alias("tree")
    pending = fingerprints.select(
        tree, lit(0).cast("long").alias("shard"), "fingerprint"
    )
    finished = []
    while True:
        sizes = pending.groupBy(*_SHARD_KEYS).agg(count("*").alias("size"))
        large_shards = materialized(sizes.where(col("size") > shard_size))
        if large_shards.isEmpty():
            return union_by_name([*finished, pending])
        finished.append(lookup_join(pending, large_shards, _SHARD_KEYS, "anti"))
        rows_to_split = lookup_join(pending, large_shards, _SHARD_KEYS, "inner")
        resharded = materialized(
            _split_large_shards(rows_to_split, max_distance, shard_size)
        )
        finished.append(resharded.where("is_whole").drop("is_whole"))
        pending = resharded.where(~col("is_whole")).drop("is_whole")


def _split_large_shards(
    shards: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split each oversized shard into the leaves of a subtree, in slices that fit in a task.

    A small sample of the shard, flagged by ``is_guide``, is replicated to every slice. The subtree
    depends only on that sample, so all slices build the same one.
    """

    def assign_leaves(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        is_sampled = table["is_guide"].to_numpy()
        is_member = table["is_member"].to_numpy()
        samples_per_half_shard = ceil(
            is_sampled.sum() * shard_size / 2 / table["size"][0].as_py()
        )
        samples_per_leaf = max(
            samples_per_half_shard, min(_MIN_SAMPLES_PER_LEAF, shard_size // 2)
        )
        tree = table["tree"][0].as_py()
        leaves = [
            leaf[is_member[leaf]]
            for leaf in _iter_leaves(
                fingerprints, is_sampled, samples_per_leaf, tree, max_distance
            )
        ]
        assigned = table.select([*_SHARD_KEYS, "fingerprint"]).take(
            np.concatenate(leaves)
        )
        leaf_ids = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
        is_unsplit = np.full(len(assigned), len(leaves) == 1)
        return assigned.append_column("leaf", [leaf_ids]).append_column(
            "is_whole", [is_unsplit]
        )

    slice_count = F.ceil(col("size") / shard_size)
    slice_id = pmod(xxhash64("fingerprint"), slice_count)
    is_sampled = pmod(xxhash64("shard", "fingerprint"), "size") < _SAMPLES_PER_SHARD
    slices = when(is_sampled, sequence(lit(0), slice_count - 1)).otherwise(
        array(slice_id)
    )
    sliced = shards.withColumn("slice", explode(slices)).withColumns(
        {"is_guide": is_sampled, "is_member": col("slice") == slice_id}
    )
    return (
        sliced.groupBy(*_SHARD_KEYS, "slice")
        .applyInArrow(
            assign_leaves,
            "tree int, shard long, fingerprint long, leaf long, is_whole boolean",
        )
        .select(
            "tree", xxhash64("shard", "leaf").alias("shard"), "fingerprint", "is_whole"
        )
    )


def _roots(fingerprints: np.ndarray, tree: int, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    roots = np.arange(len(fingerprints))
    edge_buffer = []
    num_buffered = 0
    all_sampled = np.ones(len(fingerprints), bool)
    for leaf in _iter_leaves(fingerprints, all_sampled, _LEAF_SIZE, tree, max_distance):
        chunk_size = _PAIRS_PER_BATCH // (len(leaf) + 1) + 1
        for start in range(0, len(leaf), chunk_size):
            chunk = leaf[start : start + chunk_size]
            remaining = leaf[start:]
            distances = np.bitwise_count(
                fingerprints[chunk, None] ^ fingerprints[remaining]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(remaining)
            )
            edge_buffer.append(
                np.stack([chunk[left], remaining[right]])[:, left < right]
            )
            num_buffered += edge_buffer[-1].shape[1]
            if num_buffered > _PAIRS_PER_BATCH:
                union_edges(roots, *np.hstack(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        union_edges(roots, *np.hstack(edge_buffer))
    return roots


def _iter_leaves(
    fingerprints: np.ndarray,
    is_sampled: np.ndarray,
    leaf_size: int,
    tree: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield the indices in each leaf, splitting nodes above ``leaf_size`` samples where useful."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        node = stack.pop()
        members = fingerprints[node]
        sample = members[is_sampled[node]]
        split = (
            _find_best_split(sample, tree, max_distance)
            if len(sample) > leaf_size
            else None
        )
        if split is None:
            yield node
        else:
            stack.extend(node[branch] for branch in split.branches(members))


def _find_best_split(
    sample: np.ndarray, tree: int, max_distance: int
) -> _VantageSplit | _DenseSplit | None:
    """Return the split that leaves the fewest comparisons, or None if no split is useful.

    Falls back to all 64 bits for fingerprints that the tree's own half does not separate well.
    """
    sample = sample[:: ceil(len(sample) / _SAMPLES_PER_SHARD)]
    splits = [_build_vantage_split(sample, _HALF_MASKS[tree], max_distance // 2)]
    if splits[0].work_left > _GOOD_SPLIT:
        splits.append(_build_vantage_split(sample, _FULL_MASK, max_distance))
        if splits[1].work_left > _GOOD_SPLIT and len(sample) > _DENSE_SPLIT_THRESHOLD:
            splits.append(_build_dense_split(sample, ways=max_distance + 1))
    best = min(splits, key=lambda split: split.work_left)
    return best if best.work_left <= _USEFUL_SPLIT else None


def _build_dense_split(sample: np.ndarray, ways: int) -> _DenseSplit:
    """Assign bits to ``ways`` masks round-robin by variance, so each gets some informative bits."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bit_frequencies = ((sample[:, None] & bits) != 0).mean(axis=0)
    bits = bits[np.argsort(np.abs(bit_frequencies - 0.5), kind="stable")]
    split = _DenseSplit(0, [bits[i::ways].sum() for i in range(ways)])
    return split._replace(
        work_left=sum(branch.mean() ** 2 for branch in split.branches(sample))
    )


def _build_vantage_split(
    sample: np.ndarray, mask: np.uint64, overlap: int
) -> _VantageSplit:
    vantage_points = sample[:: ceil(len(sample) / _VANTAGE_CANDIDATES)]
    distances = np.bitwise_count((vantage_points[:, None] ^ sample) & mask)
    bins = distances + _NUM_DISTANCES * np.arange(len(vantage_points))[:, None]
    histogram = np.bincount(
        bins.ravel(), minlength=_NUM_DISTANCES * len(vantage_points)
    )
    cdf = histogram.reshape(-1, _NUM_DISTANCES).cumsum(axis=1) / len(sample)
    inner_fraction = cdf.take(np.arange(_NUM_DISTANCES) + overlap, axis=1, mode="clip")
    costs = inner_fraction**2 + (1 - cdf) ** 2
    best, boundary = divmod(int(costs.argmin()), _NUM_DISTANCES)
    return _VantageSplit(
        costs[best, boundary], vantage_points[best], mask, boundary, overlap
    )
