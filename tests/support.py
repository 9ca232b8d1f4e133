"""Test helpers for building small tables and comparing results."""

import json
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.cross_checks import build_cross_check_sql
from riskloom.plans.views import VIEW_NAMES
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.stored import StoredTable

# Disable automatic broadcast joins and partition coalescing to plan small inputs like large ones.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the AQE partition size thresholds so that even a small hot key triggers skew handling.
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
}


def records(columns, *rows):
    """Build row dictionaries from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def add_parquet_file(data_dir, table, rows):
    """Add one Parquet file to a table's directory. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(SCHEMAS[table])
    )
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir, table):
    """Read a table from a data directory as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_df(spark, schema, *rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        records(" ".join(struct.names), *rows), to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def rows_of(frame):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_by_key(frame, key, *columns):
    """Map each value of a unique key to its column value, or a tuple for multiple columns."""
    rows = rows_of(frame)
    by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats"
    return {
        k: values[0] if len(columns) == 1 else values for k, values in by_key.items()
    }


def run_sql(sql, data_dir):
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def expected_view_metrics(data_dir, as_of):
    """Return each view's expected row count, column count and control total as of a date."""
    total_exprs = {
        "risk_base": "risk_age_days",
        "control_effectiveness": "total_tests",
        "high_residual_risks": "(treatment_status = 'Treatment Overdue')::INT",
        "overdue_actions": "days_overdue",
        "risk_themes": "theme_risk_score",
        "executive_summary": "risk_exposure_score",
        "executive_summary_ranked": "risk_exposure_score",
        "data_quality_checks": "issue_count",
        "attention_items": "priority_score",
    }
    metrics = {}
    for name, total_expr in total_exprs.items():
        report_sql = build_cross_check_sql(name).replace("2026-06-01", str(as_of))
        *columns, values = run_sql(
            f"SELECT *, ifnull({total_expr}, 0) FROM ({report_sql})", data_dir
        )
        metrics[VIEW_NAMES[name]] = len(values), len(columns), sum(values.to_pylist())
    return metrics


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring order and with a float tolerance."""

    def sort_rows(rows):
        values = [list(row.values()) for row in rows]
        return sorted(values, key=lambda row: [_sort_key(value) for value in row])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]


def _sort_key(value):
    return (value is None, f"{value:.6g}" if isinstance(value, float) else str(value))


def assert_matches_sql(frame, sql, data_dir):
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert (
        frame.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(rows_of(frame), expected.to_pylist())


def get_final_plan(frame):
    """Execute a DataFrame and return its final AQE physical plan as text."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def logged_tasks(spark, folder):
    """Log Spark events to a new directory; the yielded list is filled with task metrics on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = []
    folder.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    lines = (
        line
        for file in folder.rglob("events_*")
        for line in file.read_bytes().splitlines()
    )
    metrics += [
        event["Task Metrics"]
        for event in map(json.loads, lines)
        if "Task Metrics" in event
    ]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at_write(number):
    """Inject a failure at the n-th table write, leaving its files uncommitted; expect it to raise."""
    original_commit = StoredTable._commit
    write_counter = count(1)

    def failing_commit(table, write):
        if next(write_counter) >= number:
            raise RuntimeError("stopped on purpose")
        original_commit(table, write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "_commit", failing_commit)
        yield
