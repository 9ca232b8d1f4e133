"""Register the six input tables in a catalog database, with views that pick up new loads."""

import re
from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.concurrency import run_concurrently
from riskloom.functions.dates import Day, utc_midnight
from riskloom.functions.scoring import null_as_false
from riskloom.plans.lasting_views import publish_persistent_views
from riskloom.plans.views import VIEW_NAMES, publish_views, collect_view_metrics
from riskloom.sources.schemas import LOG_TABLES, SCHEMAS, SOURCE_TABLES
from riskloom.sources.tables import Tables, load_catalog_tables
from riskloom.sources.workspace import materialized, qualify_path, write_scratch

_OWNERSHIP_MARKER = "Installed by riskloom"


class ReportDatabase:
    """A database of external Parquet tables in the session catalog, stored under ``folder``.

    Each load of a log table is added atomically as a partition. Views see it without a refresh,
    because Spark fetches a table's partitions from the catalog for every query.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = qualify_path(spark, folder)

    def install(self, tables: Tables) -> None:
        """Write and register the six tables, replacing those from any previous installation.

        The catalog entries are pointed at new files; the old files are not deleted. Tables that
        this job did not create are never modified.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(self.folder)}"
        )
        catalog = self.spark.catalog
        for table in (f"{self.name}.{name}" for name in SOURCE_TABLES):
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).description != _OWNERSHIP_MARKER
            ):
                raise ValueError(f"{table} exists and was not installed by this job")
        run_concurrently(
            self.spark, lambda name: self._install(name, tables[name]), SOURCE_TABLES
        )

    def append(self, log_name: str, load_name: str, df: DataFrame) -> None:
        """Add a load to a log table as a new partition, unless that partition already exists."""
        self.spark.sql(
            f"ALTER TABLE {self.name}.{log_name} ADD IF NOT EXISTS "
            f"PARTITION (load = '{_validate_identifier(load_name)}') LOCATION {self._write(log_name, df)}"
        )

    def tables(self) -> Tables:
        """Load the tables from the catalog."""
        return load_catalog_tables(self.spark, self.name)

    def publish(self, as_of: Day) -> None:
        """Create or replace the nine reports as persistent views in this database."""
        publish_persistent_views(self.spark, self.name, as_of)

    def _install(self, name: str, df: DataFrame) -> None:
        if name in LOG_TABLES:
            storage_ddl = f"PARTITIONED BY (load string) LOCATION {_quote_sql_string(f'{self.folder}/{name}')}"
        else:
            storage_ddl = f"LOCATION {self._write(name, df)}"
        # Dropping an external table removes only its catalog entry, not its data files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}")
        self.spark.sql(
            f"CREATE TABLE {self.name}.{name} ({SCHEMAS[name].toDDL()}) "
            f"USING parquet COMMENT '{_OWNERSHIP_MARKER}' {storage_ddl}"
        )
        if name in LOG_TABLES:
            self.append(name, "installed", df)

    def _write(self, name: str, df: DataFrame) -> str:
        location = f"{self.folder}/{name}/{uuid4().hex}"
        df.select(*SCHEMAS[name].names).write.parquet(location)
        return _quote_sql_string(location)


def compare_overview_across_load(
    tables: Tables, database: ReportDatabase, as_of: date, since: date
) -> DataFrame:
    """Return the executive summary before and after loading log rows recorded from ``since`` on."""

    def snapshot_summary(stage: str) -> DataFrame:
        summary_df = database.spark.table(VIEW_NAMES["executive_summary_ranked"])
        return materialized(summary_df.select(lit(stage).alias("stage"), "*"))

    is_new = null_as_false(col("recorded_at") >= utc_midnight(since))
    database.install(
        tables.replace(**{name: tables[name].where(~is_new) for name in LOG_TABLES})
    )
    publish_views(database.tables(), as_of)
    before_df = snapshot_summary("installed")
    for name in LOG_TABLES:
        database.append(name, f"since_{since:%Y_%m_%d}", tables[name].where(is_new))
    return before_df.union(snapshot_summary("appended"))


def read_from_new_session(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """Return metrics for each database's persistent views, queried from a new Spark session."""
    new_session = spark.newSession()

    def write_metrics(name: str) -> str:
        metrics_df = collect_view_metrics(new_session, _validate_identifier(name))
        return write_scratch(metrics_df.select(lit(name).alias("database_name"), "*"))

    return spark.read.parquet(*run_concurrently(spark, write_metrics, databases))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"a name holds letters, digits and underscores, not {name!r}")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
