"""Binary file I/O for tasks, on storage shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from riskloom.sources.workspace import exists, qualify_path

_MAX_FILES_PER_TASK = 1_000_000


def require_new_location(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified output path, raising if it exists so nothing is overwritten."""
    if exists(spark, directory):
        raise FileExistsError(f"{directory} exists already")
    return qualify_path(spark, directory)


def generate_file_numbers() -> Iterator[int]:
    """Return the current task's file numbers, ordered by partition ID and stable across retries."""
    start = TaskContext.get().partitionId() * _MAX_FILES_PER_TASK
    return iter(range(start, start + _MAX_FILES_PER_TASK))


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so a failed task leaves no partial output."""
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_parquet_folder(location: str, schema: pa.Schema) -> pa.Table:
    """Read all Parquet files in a small directory. Return an empty table if it does not exist."""
    filesystem, path = _resolve_filesystem(location)
    tables = [schema.empty_table()]
    for file_info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as file:
                tables.append(pq.ParquetFile(file).read(use_threads=False).cast(schema))
    return pa.concat_tables(tables).combine_chunks()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
