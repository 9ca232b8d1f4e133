"""Utilities for running Python code in Spark tasks on size-bounded Arrow batches."""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.workspace import create_file, new_shared_path

Batches = Iterator[pa.RecordBatch]

_LIBRARY_ARCHIVE_NAME = "riskloom-library.zip"
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 19
_STRETCH_BYTES = 3 << 18


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to executors and set a small Arrow batch size unless one is configured.

    Batches are kept small because both Spark and Python hold several off-heap copies of each.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "2m")
    _ship_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply ``func`` to the Arrow batches of each partition."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], list[pa.Array]], schema: str
) -> DataFrame:
    """Replace a text column with the columns ``func`` derives from it, one row per input row."""
    passthrough_schema = df.drop(column).schema

    def derive_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            arrays = [
                *batch.select(passthrough_schema.names).columns,
                *func(batch[column]),
            ]
            yield pa.record_batch(arrays, names=output_columns)

    output_schema = ", ".join(filter(None, [passthrough_schema.toDDL(), schema]))
    output_columns = passthrough_schema.fromDDL(output_schema).names
    return map_batches(df, derive_columns, output_schema)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    Spark would otherwise coalesce rows that are small but expensive to process into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches on row boundaries into slices holding about 512 KiB of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in chunk_by_cost(sizes, _SLICE_BYTES)
        )


def split_text_chunks(
    texts: pa.Array, boundary_pattern: re.Pattern[bytes]
) -> Iterator[pa.Array]:
    """Split non-null texts into zero-copy chunks of under 1 MB.

    A text is only split just before a match of ``boundary_pattern``, so a chunk can exceed the
    limit if a text has a long span with no match. Every chunk has one row per text, and
    concatenating a row across all chunks reconstructs that text.
    """
    data, offsets = get_utf8_buffers(texts)
    start = 0
    while True:
        target_end = min(start + _STRETCH_BYTES, len(data))
        end = int(offsets[np.searchsorted(offsets, target_end)])
        if target_end < end and (
            match := boundary_pattern.search(data, target_end, end)
        ):
            end = match.start()
        buffers = map(pa.py_buffer, (offsets.clip(start, end), data))
        yield pa.LargeStringArray.from_buffers(len(texts), *buffers)
        if (start := end) == len(data):
            return


def chunk_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive slices whose total cost exceeds ``budget`` by at most one item."""
    return [
        slice(*run)
        for run in find_run_bounds((np.cumsum(costs, dtype=np.int64) - costs) // budget)
    ]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all the given ranges, concatenated in order."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of consecutive equal values."""
    if not len(values):
        return []
    change_points = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return list(zip([0, *change_points], [*change_points, len(values)]))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their zero-based offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if it has no statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.schema[column].dataType.simpleString()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, including those that join the job later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_path = f"{new_shared_path(spark, 'library')}/{_LIBRARY_ARCHIVE_NAME}"
    create_file(spark, archive_path, zip_buffer.getvalue())
    sc.addPyFile(archive_path)
