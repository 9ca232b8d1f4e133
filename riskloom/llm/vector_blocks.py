"""Store integer vectors once, in blocks of nearby vectors that any number of tasks can read.

Each vector is assigned to its nearest pivot, and each pivot's vectors are split into blocks of
bounded size. A block file holds the vectors and their per-dimension sorted lists, and a Parquet
directory table holds each block's extent. Pivots are chosen from a sample, but they affect only how
tight the extents are, never the search results.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from riskloom.llm.files import creating, generate_file_numbers, open_file
from riskloom.llm.tasks import (
    Batches,
    chunk_by_cost,
    map_batches,
    find_run_bounds,
    repartition_by_keys,
)
from riskloom.llm.vectors import to_matrix
from riskloom.sources.workspace import (
    glob_paths,
    qualify_path,
    create_scratch_dir,
    write_scratch,
)

MAX_EXACT_DOUBLE_INT = 2**53

_MOST_PIVOTS = 1024
_SAMPLED_ROWS = 4096
_SAMPLED_DIMENSIONS = 256
_ROUNDING_TOLERANCE = 1e-9


class Extent(NamedTuple):
    """The bounding box and bounding sphere of the ``size`` vectors in a block."""

    lows: np.ndarray
    highs: np.ndarray
    centre: np.ndarray
    radius: float
    size: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Extent":
        """Compute the extent of the rows of a matrix."""
        points = vectors.astype(float)
        centre = points.mean(axis=0)
        radius = np.linalg.norm(points - centre, axis=1).max()
        return cls(
            points.min(axis=0), points.max(axis=0), centre, float(radius), len(points)
        )

    def outlook(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's mean score in the block and an upper bound on its scores there."""
        width = min(queries.shape[1], len(self.centre))
        weights = queries[:, :width].astype(float)
        lows, highs, centre = (np.asarray(point[:width]) for point in self[:3])
        mean = weights @ centre
        box_bound = np.maximum(weights * lows, weights * highs).sum(axis=1)
        sphere_bound = mean + np.linalg.norm(weights, axis=1) * self.radius * (
            1 + _ROUNDING_TOLERANCE
        )
        margin = np.abs(weights) @ np.maximum(-lows, highs) * _ROUNDING_TOLERANCE
        return mean, np.maximum(
            np.minimum(box_bound, sphere_bound) + margin, np.iinfo(np.int64).min
        )


@dataclass(frozen=True)
class BlockStore:
    """The folder of block files and the Parquet files of their directory table."""

    folder: str
    directory_files: tuple[str, ...]

    def extents(self) -> Iterator[tuple[int, Extent]]:
        """Yield the id and extent of each block."""
        for path in self.directory_files:
            with open_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(256, use_threads=False):
                    yield from (
                        (row.pop("block"), Extent(**row)) for row in batch.to_pylist()
                    )

    @contextmanager
    def opened(self, block: int) -> Iterator[np.lib.npyio.NpzFile]:
        """Open a block, lazily loading its ``ids``, ``vectors``, ``lists`` and extent fields."""
        with open_file(_block_path(self.folder, block)) as file, np.load(
            file
        ) as arrays:
            yield arrays


def store_blocks(df: DataFrame, most_rows: int, most_components: int) -> BlockStore:
    """Write rows of unique ``vec_id`` and ``vector`` to blocks in scratch space with one shuffle."""
    spark = df.sparkSession
    num_rows, num_components = df.agg(count("*"), F.sum(F.size("vector"))).first()
    estimated_blocks = max(
        num_rows / most_rows, (num_components or 0) / most_components
    )
    pivots, fractions = _select_pivots(
        df, num_rows, min(ceil(estimated_blocks), _MOST_PIVOTS)
    )

    # Salt each pivot's vectors into one part per block that they are expected to fill.
    num_parts = lit(np.ceil(fractions * estimated_blocks).clip(1).astype(int).tolist())[
        col("pivot")
    ]
    schema = "vec_id long, vector array<long>, pivot long"
    assigned = map_batches(df, partial(_assign_pivots, pivots), schema).withColumn(
        "part", xxhash64("pivot", pmod(xxhash64("vec_id"), num_parts))
    )
    partitioned = repartition_by_keys(assigned, "part").sortWithinPartitions(
        "part", "vec_id"
    )

    folder = qualify_path(spark, create_scratch_dir(spark))
    write = partial(_write_blocks, folder, most_rows, most_components)
    bounds_schema = "lows array<double>, highs array<double>, centre array<double>"
    entries = map_batches(
        partitioned, write, f"block long, {bounds_schema}, radius double, size long"
    )
    directory = write_scratch(entries.hint("rebalance", "block"))
    return BlockStore(folder, tuple(glob_paths(spark, f"{directory}/*.parquet")))


def group_by_length_and_magnitude(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and vectors in groups of similar length and magnitude.

    This stops one very long vector from forcing padding on the others, and one with very large
    values from forcing them onto slow arbitrary-precision arithmetic.
    """
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    _, length_buckets = np.frexp(lengths)
    for bucket in np.unique(length_buckets):
        group = batch.filter(length_buckets == bucket)
        width = lengths[length_buckets == bucket].max(initial=1)
        ids, vectors = group["vec_id"].to_numpy(), to_matrix(group["vector"], width)
        is_large = (
            np.abs(vectors, dtype=float).max(axis=1) ** 2 * width
            >= MAX_EXACT_DOUBLE_INT
        )
        yield from (
            (ids[mask], vectors[mask]) for mask in (~is_large, is_large) if mask.any()
        )


def _select_pivots(
    df: DataFrame, num_rows: int, max_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pivots chosen by k-means++ seeding and the fraction of the sample nearest to each."""
    if max_pivots < 2:
        return np.zeros((1, 1)), np.ones(1)
    is_sampled = (
        pmod(xxhash64("vec_id", lit("sample")), ceil(num_rows / _SAMPLED_ROWS)) == 0
    )
    sample_df = df.where(is_sampled).select(F.slice("vector", 1, _SAMPLED_DIMENSIONS))
    vectors = [vector for (vector,) in sample_df.head(2 * _SAMPLED_ROWS)]
    sample = to_matrix(pa.array(vectors, pa.list_(pa.int64()))).astype(float)

    rng = np.random.default_rng(0)
    pivots = []
    min_distances = np.ones(len(sample))
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(
            sample[rng.choice(len(sample), p=min_distances / min_distances.sum())]
        )
        distances = ((sample - pivots[-1]) ** 2).sum(axis=1)
        min_distances = (
            distances if len(pivots) == 1 else np.minimum(min_distances, distances)
        )
    pivots = np.array(pivots)
    return pivots, np.bincount(
        _find_nearest_pivot(sample, pivots), minlength=len(pivots)
    ) / len(sample)


def _find_nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (2 * points @ pivots.T - (pivots**2).sum(axis=1)).argmax(axis=1)


def _assign_pivots(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _MOST_PIVOTS):
            chunk = batch[start : start + _MOST_PIVOTS]
            points = to_matrix(chunk["vector"], pivots.shape[1]).astype(float)
            yield chunk.append_column(
                "pivot", pa.array(_find_nearest_pivot(points, pivots))
            )


def _write_blocks(
    folder: str, most_rows: int, most_components: int, batches: Batches
) -> Batches:
    chunks = _rebatch_by_part(batches, most_rows, most_components)
    groups = (
        group for chunk in chunks for group in group_by_length_and_magnitude(chunk)
    )
    for block, (ids, vectors) in zip(generate_file_numbers(), groups):
        extent = Extent.of(vectors)._asdict()
        buffer = io.BytesIO()
        sorted_indices = np.argsort(vectors, axis=0, kind="stable").astype(
            np.min_scalar_type(len(ids))
        )
        min_dtype = np.min_scalar_type(min(int(vectors.min()), ~int(vectors.max())))
        np.savez(
            buffer,
            ids=ids,
            vectors=vectors.astype(min_dtype),
            lists=sorted_indices,
            **extent,
        )
        with creating(_block_path(folder, block)) as file:
            file.write(buffer.getbuffer())
        yield pa.RecordBatch.from_pylist([{"block": block, **extent}])


def _rebatch_by_part(batches: Batches, most_rows: int, most_components: int) -> Batches:
    """Rebatch rows by ``part``, starting a new batch at the row or component limit."""
    buffer, buffered_cost, current_part = [], 0, None
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        costs = np.maximum(lengths, ceil(most_components / most_rows))
        parts = batch["part"].to_numpy()
        for start, end in find_run_bounds(parts):
            while start < end:
                if buffer and (
                    parts[start] != current_part or buffered_cost >= most_components
                ):
                    yield pa.concat_batches(buffer)
                    buffer, buffered_cost = [], 0
                stop = (
                    start
                    + chunk_by_cost(costs[start:end], most_components - buffered_cost)[
                        0
                    ].stop
                )
                buffer.append(batch[start:stop])
                buffered_cost = buffered_cost + int(costs[start:stop].sum())
                current_part = parts[start]
                start = stop
    if buffer:
        yield pa.concat_batches(buffer)


def _block_path(folder: str, block: int) -> str:
    return f"{folder}/{block}.npz"
