"""Scratch storage in the cluster's shared directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Codec for scratch tables of raw text, where Parquet dictionary encoding is ineffective.
TEXT_COMPRESSION = "zstd"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured directory that is accessible to all executors.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/riskloom/{purpose}-{uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def write_scratch(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> str:
    """Write a DataFrame as Parquet to a new scratch directory and return its path."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    rows.write.parquet(
        scratch_dir,
        mode="append",
        partitionBy=list(partition_by),
        compression=compression,
    )
    return scratch_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, "scratch")
    fs, path = _locate(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(fs.cancelDeleteOnExit, path)
        scope.callback(fs.delete, path, True)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs do not leak storage."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialized(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to a scratch table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics,
    so the planner can choose between a broadcast join and a shuffle join.
    """
    scratch_dir = write_scratch(rows, partition_by, compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file rather than a directory."""
    fs, path = _locate(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def create_file(spark: SparkSession, location: str, contents: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, path = _locate(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(contents)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark would resolve the location to."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _locate(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot rename {source} to {target}")


def get_modification_time(spark: SparkSession, location: str) -> int | None:
    """Return a path's modification time, or None if it is missing or the storage reports none."""
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        return None
    status = fs.getFileStatus(path)
    mtime = status.getModificationTime()
    return mtime if mtime or status.isFile() else None


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location; PySpark has no public API for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
