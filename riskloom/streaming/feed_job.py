"""Common streaming job infrastructure: file sources, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import (
    Tables,
    get_validated_schema,
    load_tables,
    table_path,
)
from riskloom.sources.workspace import is_file, short_lived_scratch


def read_table_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Tables:
    """Return the tables in a data directory as file streams with validated schemas."""

    def read_stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(get_validated_schema(spark, data_dir, name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_file(spark, table_path(data_dir, name)):
            # Spark can stream from a single file only if its path is a glob pattern.
            return reader.parquet(table_path(data_dir, f"{{{name}}}"))
        return reader.parquet(table_path(data_dir, name))

    return Tables(read_stream)


class MicroBatchJob(ABC):
    """Base class for jobs that apply each micro-batch to stored tables under ``output_dir``.

    On restart, Spark replays the uncommitted batch with the same ID, and each stored table skips
    batches it has already committed. These idempotent writes give exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.tables = load_tables(spark, data_dir)

    @abstractmethod
    def stream(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def prepare(self) -> None:
        """Write any initial state needed before the first batch. Called on every start."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. "1 minute") or until caught up."""
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream(read_table_streams(self.spark, self.data_dir, files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with short_lived_scratch():
            self.apply(f"batch-{batch_number}", batch_df)


def is_initialized_for(table: StoredTable, as_of: date) -> bool:
    """Return whether the table has its initial batch, whose ID is the reporting date.

    Raises ValueError if that date differs from ``as_of``, since resuming would mix reporting dates.
    """
    commits = table.writes()
    if commits and commits[0].batch != str(as_of):
        raise ValueError(
            f"{table.path} is as of {commits[0].batch}; {as_of} needs a new folder"
        )
    return bool(commits)
