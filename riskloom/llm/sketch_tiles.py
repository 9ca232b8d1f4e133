"""Similarity search within LSH tiles: screen by sketch estimate, then verify on the full sets.

A tile is a bounded group of sets that collided in an LSH band. Query rows (``asks``) are compared
with candidate rows (``answers``) a few thousand pairs at a time, skipping pairs that are already
in the same connected component. A task emits at most one row per input set, never all the pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.components import union_edges
from riskloom.llm.set_sketch import estimate_jaccard_similarity
from riskloom.llm.tasks import (
    Batches,
    chunk_by_cost,
    map_batches,
    concat_ranges,
    find_run_bounds,
    repartition_by_keys,
)

TILE_COLUMNS = ["tile", "band", "set_id", "component", "asks", "answers"]

_PAIRS_PER_BATCH = 1 << 12
_ELEMENTS_PER_BATCH = 1 << 20
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_Pairs = tuple[np.ndarray, np.ndarray]
# Maps texts to a flat array of their set elements and the offsets that delimit each set.
_SetBuilder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LshConfig:
    """LSH banding settings, with ``percent`` as the inclusive Jaccard similarity threshold.

    Sets that share a band are candidates. A sketch has ``bands * band_registers`` registers.
    """

    percent: int = 80
    bands: int = 64
    band_registers: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.bands, self.band_registers) < 1:
            raise ValueError(f"{self} is out of range")

    @property
    def registers(self) -> int:
        """The length of a sketch in bytes."""
        return self.bands * self.band_registers

    @property
    def miss_chance(self) -> float:
        """An upper bound on the probability that two sets at the threshold share no band."""
        return (1 - (self.percent / 100) ** self.band_registers) ** self.bands

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        threshold = self.percent / 100
        std_error = sqrt(
            max(threshold * (1 - threshold), 1 / self.registers) / self.registers
        )
        return threshold - _STANDARD_ERRORS * std_error


def filter_candidate_members(tiles: DataFrame, banding: LshConfig) -> DataFrame:
    """Keep the rows whose ``size`` and ``sketch`` indicate a likely match within their tile."""
    return map_batches(
        _repartition_by_tile(tiles),
        partial(_screen_partition, banding),
        tiles.schema.toDDL(),
    )


def find_verified_edges(
    tiles: DataFrame, banding: LshConfig, sets_of: _SetBuilder
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between components, verified on each ``text``'s full set."""
    return map_batches(
        _repartition_by_tile(tiles),
        partial(_verify_partition, banding, sets_of),
        "a long, b long",
    )


def _repartition_by_tile(tiles: DataFrame) -> DataFrame:
    return repartition_by_keys(tiles, "tile").sortWithinPartitions(
        "tile", "answers", "asks"
    )


def _screen_partition(banding: LshConfig, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        search = _ComponentSearch(batch, banding)
        is_candidate = np.zeros(len(batch), bool)
        for left, right in search.pairs():
            needs_check = ~(is_candidate[left] & is_candidate[right])
            for indices in search.likely(left[needs_check], right[needs_check]):
                is_candidate[indices] = True
        yield batch.filter(is_candidate)


def _verify_partition(
    banding: LshConfig, sets_of: _SetBuilder, batches: Batches
) -> Batches:
    for batch in _rebatch_by_tile(batches):
        search = _ComponentSearch(batch, banding)
        exact_sets = _ExactSets(*sets_of(batch["text"]))
        for pairs in search.pairs(exact_sets.shareable):
            left, right = search.likely(*pairs)
            for start, end in find_run_bounds(left):
                queries, candidates = search.apart(left[start:end], right[start:end])
                if len(candidates):
                    is_match = search.is_similar(
                        queries, candidates, exact_sets.common(queries[0], candidates)
                    )
                    search.link(queries[is_match], candidates[is_match])
        yield search.spanning_links()


class _ComponentSearch:
    """Union-find state and candidate pair generation for a batch of complete tiles."""

    def __init__(self, batch: pa.RecordBatch, banding: LshConfig) -> None:
        self._rows, self._banding = batch, banding
        self._sizes = batch["size"].to_numpy()
        self._bands = batch["band"].to_numpy()
        sketch_bytes = b"".join(batch["sketch"].to_numpy(False))
        self._sketches = np.frombuffer(sketch_bytes, np.uint8).reshape(len(batch), -1)
        self._names, self._components = np.unique(
            batch["component"], return_inverse=True
        )
        self._roots = np.arange(len(self._names))

    def pairs(self, max_overlap: np.ndarray | None = None) -> Iterator[_Pairs]:
        """Yield each unconnected pair once, unless its maximum overlap is below the threshold."""
        max_overlap = self._sizes if max_overlap is None else max_overlap
        tiles = self._rows["tile"].to_numpy()
        queries = np.flatnonzero(self._rows["asks"])
        candidates = np.flatnonzero(self._rows["answers"])
        starts = np.searchsorted(candidates, queries, side="right")
        counts = (
            np.searchsorted(tiles[candidates], tiles[queries], side="right") - starts
        )
        for chunk in chunk_by_cost(counts, _PAIRS_PER_BATCH):
            left, right = self.apart(
                np.repeat(queries[chunk], counts[chunk]),
                candidates[concat_ranges(starts[chunk], counts[chunk])],
            )
            can_match = self.is_similar(
                left, right, np.minimum(max_overlap[left], max_overlap[right])
            )
            if can_match.any():
                yield left[can_match], right[can_match]

    def likely(self, left: np.ndarray, right: np.ndarray) -> _Pairs:
        """Return the pairs that share no earlier band and pass the estimated similarity cutoff."""
        left_sketches = self._sketches[left]
        right_sketches = self._sketches[right]
        is_first_band = (
            _first_shared_band(left_sketches, right_sketches, self._banding)
            >= self._bands[left]
        )
        left = left[is_first_band]
        right = right[is_first_band]
        if not len(left):
            return left, right
        estimates = estimate_jaccard_similarity(
            left_sketches[is_first_band],
            right_sketches[is_first_band],
            self._sizes[left],
            self._sizes[right],
        )
        is_likely = estimates >= self._banding.least_estimate
        return left[is_likely], right[is_likely]

    def apart(self, left: np.ndarray, right: np.ndarray) -> _Pairs:
        """Return the pairs that are still in different components."""
        is_disconnected = (
            self._roots[self._components[left]] != self._roots[self._components[right]]
        )
        return left[is_disconnected], right[is_disconnected]

    def is_similar(
        self, left: np.ndarray, right: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size."""
        union_sizes = self._sizes[left] + self._sizes[right] - intersection_sizes
        return 100 * intersection_sizes >= self._banding.percent * union_sizes

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair."""
        union_edges(self._roots, self._components[left], self._components[right])

    def spanning_links(self) -> pa.RecordBatch:
        """Return one edge from each merged component to its root."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {"a": self._names[non_roots], "b": self._names[self._roots[non_roots]]}
        )


class _ExactSets:
    """Exact set intersections. ``shareable`` counts each set's elements found in any other set."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._codes = pa.array(elements).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(self._codes) > 1
        self.shareable = np.add.reduceat(
            is_shared[self._codes], self._starts, dtype=np.int64
        )
        self._is_held = np.zeros(len(is_shared), bool)

    def common(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the query set with each candidate set."""
        query_codes = self._codes[self._starts[query] :][: self._sizes[query]]
        self._is_held[query_codes] = True
        counts = np.empty(len(candidates), np.int64)
        for chunk in chunk_by_cost(self._sizes[candidates], _ELEMENTS_PER_BATCH):
            starts = self._starts[candidates[chunk]]
            sizes = self._sizes[candidates[chunk]]
            hits = self._is_held[self._codes[concat_ranges(starts, sizes)]]
            counts[chunk] = np.add.reduceat(
                hits, np.cumsum(sizes) - sizes, dtype=np.int64
            )
        self._is_held[query_codes] = False
        return counts


def _first_shared_band(
    left: np.ndarray, right: np.ndarray, banding: LshConfig
) -> np.ndarray:
    """Return each pair's first shared band, comparing by the widest word that divides a band."""
    word_size = np.gcd(banding.band_registers, 8)
    is_equal = left.view(f"u{word_size}") == right.view(f"u{word_size}")
    by_band = is_equal.reshape(
        len(left), banding.bands, banding.band_registers // word_size
    )
    return by_band.all(axis=2).argmax(axis=1)


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted input so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (pending and pending[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
