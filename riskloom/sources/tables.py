"""Load the input tables from files or a catalog and validate their schemas."""

from collections.abc import Callable, Iterable
from functools import cache
from operator import eq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampNTZType

from riskloom.sources.csv_files import read_register_csv
from riskloom.sources.csv_lines import merge_multiline_records, read_raw_csv_lines
from riskloom.sources.schemas import (
    DATE,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SOURCE_TABLES,
    TIME,
)
from riskloom.sources.workspace import exists, get_modification_time, materialized

CATALOG_PREFIX = "catalog:"

# Maps each validated Parquet table's path to (modification time when validated, schema).
_validated_schema_cache: dict[str, tuple[int | None, StructType]] = {}


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables:
    """The input tables by name. Each is loaded lazily, so a job needs only the tables it reads."""

    applications = _table("applications")
    risks = _table("risks")
    controls = _table("controls")
    issues_actions = _table("issues_actions")
    control_tests = _table("control_tests")
    incidents = _table("incidents")
    risk_updates = _table("risk_updates")
    action_updates = _table("action_updates")
    export_lines = _table("export_lines")

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._open = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def of(cls, **dfs: DataFrame) -> "Tables":
        """Create an instance from existing DataFrames."""
        return cls(dfs.__getitem__)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])


def table_path(data_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return a table's path in a data directory. It may be a single file or a directory."""
    return f"{data_dir}/{table}.{file_format}"


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load tables from a data directory, or from a catalog database given as ``catalog:<name>``.

    Each table is read from ``<name>.parquet``, falling back to ``<name>.csv``. A CSV table is
    materialized, so it is parsed only once. If there is no ``export_lines`` table, it is built
    from the lines of the directory's CSV files. A table with a missing column or a type mismatch
    raises ``SchemaError`` on first access.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return load_catalog_tables(spark, data_dir.removeprefix(CATALOG_PREFIX))

    def load_table(name: str) -> DataFrame:
        parquet_path = table_path(data_dir, name)
        csv_path = table_path(data_dir, name, "csv")
        if not exists(spark, parquet_path):
            if exists(spark, csv_path):
                return materialized(read_register_csv(spark, csv_path, name))
            if name == "export_lines" and (
                raw_paths := _find_csv_paths(spark, data_dir)
            ):
                return merge_multiline_records(read_raw_csv_lines(spark, raw_paths))
        return spark.read.schema(get_validated_schema(spark, data_dir, name)).parquet(
            parquet_path
        )

    return Tables(load_table)


def load_validated_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> Tables:
    """Like ``load_tables``, but load the named tables eagerly to fail before any output is written."""
    tables = load_tables(spark, data_dir)
    return tables.replace(**{name: tables[name] for name in names})


def get_validated_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Validate a Parquet table's files against its declared schema and return that schema.

    Without validation, Spark would fill a missing column with nulls and reports would show zeros.
    The result is cached until the table's modification time changes.
    """
    path = table_path(data_dir, name)
    mtime = get_modification_time(spark, path)
    if (
        mtime is None
        or path not in _validated_schema_cache
        or _validated_schema_cache[path][0] != mtime
    ):
        try:
            actual_schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            # Treat a directory with no data files yet as an empty table.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            actual_schema = SCHEMAS[name]
        _validated_schema_cache[path] = mtime, _validate_columns(
            name, actual_schema, eq
        )
    return _validated_schema_cache[path][1]


def load_catalog_tables(spark: SparkSession, database: str | None = None) -> Tables:
    """Load tables or views from the session catalog, validated and cast to the declared types.

    Integral types are accepted for IDs and booleans, and timestamps for dates. Numeric IDs are
    cast to strings once here, so downstream joins do not need to cast their join keys.
    """

    def load_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}" if database else name)
        schema = _validate_columns(name, df.schema, _is_compatible_type)
        return df.select(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    return Tables(load_table)


def _find_csv_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    paths = {name: table_path(data_dir, name, "csv") for name in SOURCE_TABLES}
    return {name: path for name, path in paths.items() if exists(spark, path)}


def _is_compatible_type(found: DataType, declared: DataType) -> bool:
    if declared in (DATE, TIME):
        return found in (declared, TIME, TimestampNTZType())
    return isinstance(found, (type(declared), IntegralType))


def _validate_columns(
    name: str,
    actual_schema: StructType,
    is_compatible: Callable[[DataType, DataType], bool],
) -> StructType:
    """Validate and return the schema, omitting absent optional columns so jobs that need them fail."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[name]:
        error_prefix = f"{name}.{field.name} should be {field.dataType.simpleString()}"
        if field.name in actual_types and not is_compatible(
            actual_types[field.name], field.dataType
        ):
            errors.append(
                f"{error_prefix} but is {actual_types[field.name].simpleString()}"
            )
        elif field.name not in (*actual_types, *OPTIONAL_COLUMNS.get(name, ())):
            errors.append(f"{error_prefix} but is missing")
    if errors:
        raise SchemaError("; ".join(errors))
    return StructType([field for field in SCHEMAS[name] if field.name in actual_types])
