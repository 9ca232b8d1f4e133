"""Plain Parquet output tables with atomic commits, so jobs are safe to rerun or interrupt.

Each write goes to a new directory and becomes visible only once committed. Readers never see a
partial write, and no data is overwritten or deleted. Each table supports one writer at a time.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructField, StructType

from riskloom.concurrency import run_concurrently
from riskloom.operators.joins import lookup_join
from riskloom.sources.buckets import BUCKET_COLUMN, bucketed_writer, filter_by_keys
from riskloom.sources.schemas import FLAG, INT, LONG
from riskloom.sources.tables import table_path
from riskloom.sources.workspace import create_file, glob_paths, move

COMMIT_MARKER = "_FINISHED"
CURRENT_DIR = "current"

_log = logging.getLogger(__name__)

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9.-]+")
_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)_({_BATCH_NAME_PATTERN.pattern})_[0-9a-f]+")
_COMPACTION_NAME_PATTERN = re.compile(r"compacted\.level(\d+)\.from(\d+)")
_COMMIT_LABEL_PREFIX = "_WRITE_"


class Commit(NamedTuple):
    """A committed write to a table."""

    number: int
    batch: str
    folder: str


class StoredTable(ABC):
    """A directory of numbered commits, each named after its input batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def writes(self) -> list[Commit]:
        """Return the commits, oldest first."""

    def has(self, batch: str) -> bool:
        """Return whether the batch has already been committed."""
        return any(commit.batch == batch for commit in self.writes())

    def _commit(self, commit: Commit) -> None:
        create_file(self.spark, f"{commit.folder}/{COMMIT_MARKER}")
        _log.info("stored %s", commit.folder)


class OverwriteTable(StoredTable):
    """A table whose latest commit is in the ``current`` directory, where any tool can read it.

    Each write goes to a staging directory and is published by a rename. The previous commit
    remains readable in ``_history``, which Spark and Arrow ignore when listing files.
    """

    def writes(self) -> list[Commit]:
        names = self._labels("_history/*")
        history = [
            _parse_commit_name(name, f"{self.path}/_history/{name}") for name in names
        ]
        return history + self._published()

    def current(self) -> Commit:
        """Return the latest commit, even if a publish was interrupted between renames."""
        if not (commits := self._published() or self.writes()):
            raise FileNotFoundError(f"no finished write under {self.path}")
        return commits[-1]

    def _publish(self, batch: str, save: Callable[[str], object]) -> Commit:
        name = _next_commit_name(self._published() or self.writes(), batch)
        commit = _parse_commit_name(name, f"{self.path}/_incoming/{name}")
        save(commit.folder)
        create_file(self.spark, f"{commit.folder}/{_COMMIT_LABEL_PREFIX}{name}")
        self._commit(commit)
        for previous_name in self._labels(CURRENT_DIR):
            move(
                self.spark,
                f"{self.path}/{CURRENT_DIR}",
                f"{self.path}/_history/{previous_name}",
            )
        move(self.spark, commit.folder, f"{self.path}/{CURRENT_DIR}")
        return commit._replace(folder=f"{self.path}/{CURRENT_DIR}")

    def _published(self) -> list[Commit]:
        return [
            _parse_commit_name(name, f"{self.path}/{CURRENT_DIR}")
            for name in self._labels(CURRENT_DIR)
        ]

    def _labels(self, dir_glob: str) -> list[str]:
        label_paths = glob_paths(
            self.spark, f"{self.path}/{dir_glob}/{_COMMIT_LABEL_PREFIX}*"
        )
        return [
            label_path.rpartition(_COMMIT_LABEL_PREFIX)[2] for label_path in label_paths
        ]


class SnapshotTable(OverwriteTable):
    """A table that is fully replaced by each write."""

    def publish(self, writer: DataFrameWriter, batch: str = "full") -> Commit:
        """Replace the table with the output of a configured writer, in any format."""
        return self._publish(batch, writer.save)

    def replace(
        self, df: DataFrame, batch: str = "full", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table with ``df`` and return the rows read back from storage."""
        if partition_by:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *partition_by)
        commit = self.publish(
            df.write.format("parquet").partitionBy(*partition_by), batch
        )
        return (
            self.spark.read.schema(df.schema).parquet(commit.folder).select(*df.columns)
        )

    def read(self) -> DataFrame:
        """Read the latest commit."""
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(self.current().folder)


class TableSet(OverwriteTable):
    """A group of tables replaced atomically. Each commit has the layout of a data directory."""

    def replace(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace all tables, writing concurrently, and return them read back from storage."""

        def write_tables(commit_dir: str) -> None:
            def write_table(name: str) -> None:
                dfs[name].write.parquet(table_path(commit_dir, name))

            run_concurrently(self.spark, write_table, dfs)

        commit_dir = self._publish("full", write_tables).folder
        return {
            name: self.spark.read.schema(df.schema).parquet(
                table_path(commit_dir, name)
            )
            for name, df in dfs.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read one table from the latest commit."""
        return self.spark.read.parquet(table_path(self.current().folder, name))


class IncrementalTable(StoredTable):
    """A table with one commit per batch, bucketed by the first of its ``keys``, if any.

    When a level has more than ``compact_after`` commits, they are compacted into one at the next
    level. Readers therefore open few commits, and write amplification is only logarithmic.
    """

    _BOOKKEEPING: Sequence[StructField] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._known: list[Commit] = []

    def writes(self) -> list[Commit]:
        """Return the commits, oldest first. After one full listing, only newer ones are listed."""
        self._known = self._known or self._find("*")
        while self._known and (
            new_commits := self._find(f"{self._known[-1].number + 1:010d}_*")
        ):
            self._known = self._known + new_commits
        return self._known

    @abstractmethod
    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows of a compacted commit equivalent to ``commits``."""

    def _find(self, name_glob: str) -> list[Commit]:
        markers = glob_paths(self.spark, f"{self.path}/{name_glob}/{COMMIT_MARKER}")
        commit_names = filter(
            _COMMIT_NAME_PATTERN.fullmatch,
            (marker.split("/")[-2] for marker in markers),
        )
        return [
            _parse_commit_name(name, f"{self.path}/{name}") for name in commit_names
        ]

    def _live(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, either now or as of just before batch ``before``."""
        active: list[Commit] = []
        for commit in takewhile(lambda commit: commit.batch != before, self.writes()):
            if compaction := _COMPACTION_NAME_PATTERN.fullmatch(commit.batch):
                active = [
                    earlier for earlier in active if earlier.number < int(compaction[2])
                ]
            active.append(commit)
        return active

    def _save(self, batch: str, df: DataFrame) -> None:
        name = _next_commit_name(self.writes(), batch)
        commit = _parse_commit_name(name, f"{self.path}/{name}")
        writer = (
            bucketed_writer(df, self.keys) if self.keys else df.write.format("parquet")
        )
        writer.save(commit.folder)
        self._commit(commit)

    def _compact(self) -> None:
        while active := self._live():
            candidates = [
                commit
                for commit in active
                if _compaction_level(commit) <= _compaction_level(active[-1])
            ]
            if len(candidates) <= self.compact_after:
                return
            batch = f"compacted.level{_compaction_level(active[-1]) + 1}.from{candidates[0].number}"
            self._save(batch, self._folded(candidates))

    def _scan(
        self, commits: Sequence[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *self._BOOKKEEPING, StructField(BUCKET_COLUMN, INT)]
        )
        df = self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )
        if matching is not None and commits:
            df = filter_by_keys(df, matching, self.keys[0])
        return df.drop(BUCKET_COLUMN)

    def _of_batch(self, batch: str) -> DataFrame:
        return self._scan([commit for commit in self.writes() if commit.batch == batch])


class AppendTable(IncrementalTable):
    """An append-only table that commits each named batch exactly once."""

    def append(self, batch: str, df: DataFrame) -> DataFrame:
        """Append a batch unless already committed, and return it read back from storage."""
        if not self.has(batch):
            self._compact()
            self._save(batch, df.select(*self.schema.names))
        return self.written_by(batch)

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows appended by the batch."""
        return self._of_batch(batch)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally only keys in ``matching`` or rows written ``before`` a batch."""
        return self._scan(self._live(before), matching)

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits)


class UpsertTable(IncrementalTable):
    """A merge-on-read table with one row per key, where each batch writes only its changed rows."""

    _BOOKKEEPING = (StructField("_write", LONG), StructField("_present", FLAG))

    def merge(self, batch: str, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Delete the keys in ``remove``, then upsert ``df``. Idempotent per batch name."""
        if self.has(batch):
            return
        changes_df = df.select(*self.schema.names, lit(True).alias("_present"))
        if remove is not None:
            common_cols = [name for name in self.schema.names if name in remove.columns]
            tombstones_df = remove.select(*common_cols, lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._save(
            batch, changes_df.withColumn("_write", lit(len(self.writes())).cast(LONG))
        )
        self._compact()

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows upserted by the batch."""
        return self._present(self._of_batch(batch))

    def read(
        self,
        matching: DataFrame | None = None,
        where: Column | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of just before batch ``before``.

        ``matching`` must contain the first key column and may contain others; it is compared
        null-safely. ``where`` is pushed down to the scan, before versions are merged, so if it is
        true for a row it must also be true for any later version or tombstone of that row.
        """
        commits = self._live(before)
        if matching is not None or where is not None:
            changes_df = self._scan(commits, matching)
            return self._present(
                self._latest(changes_df if where is None else changes_df.where(where))
            )
        base_df = self._scan(commits[:1])
        if len(commits) < 2:
            return self._present(base_df)
        # The first commit is the large one. It avoids a shuffle as long as the deltas are small.
        join_key = struct(*self.keys).alias("_key")
        deltas_df = self._scan(commits[1:])
        unchanged_df = lookup_join(
            base_df.select("*", join_key), deltas_df.select(join_key), "_key", "anti"
        )
        return self._present(unchanged_df).union(self._present(self._latest(deltas_df)))

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        changes_df = self._latest(self._scan(commits))
        return changes_df.where("_present") if commits == self._live() else changes_df

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest = F.max(struct("_write", "_present", *value_cols)).alias("_latest")
        return (
            changes_df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
        )

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where("_present").select(*self.schema.names)


def _next_commit_name(commits: Sequence[Commit], batch: str) -> str:
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(
            f"a batch name holds letters, digits, dots and dashes, not {batch!r}"
        )
    return f"{commits[-1].number + 1 if commits else 1:010d}_{batch}_{uuid4().hex[:8]}"


def _parse_commit_name(name: str, commit_dir: str) -> Commit:
    number, batch = _COMMIT_NAME_PATTERN.fullmatch(name).groups()
    return Commit(int(number), batch, commit_dir)


def _compaction_level(commit: Commit) -> int:
    compaction = _COMPACTION_NAME_PATTERN.fullmatch(commit.batch)
    return int(compaction[1]) if compaction else 0
