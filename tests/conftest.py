import os
from datetime import date
from pathlib import Path

import pytest

from riskloom import build_session
from riskloom.catalog import QUERIES
from riskloom.sources.schemas import id_column
from tests.messy_data import generate_extreme_rows, generate_messy_rows
from tests.support import (
    CLUSTER_PLAN_CONF,
    records,
    rows_of,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch date arithmetic that depends on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic sample tables, large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy():
    """Small tables, as lists of rows, with nulls, duplicates, ties, orphaned references and hot keys."""
    return generate_messy_rows(seed=7)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def repeated_dir(messy, tmp_path_factory):
    """The messy tables, with duplicate and null-ID rows added to applications, risks and controls."""
    registers = {
        name: [
            *rows,
            *rows[::3],
            *(row | {id_column(name): None} for row in rows[::10]),
        ]
        for name, rows in messy.items()
        if name in ("applications", "risks", "controls")
    }
    return write_tables(tmp_path_factory.mktemp("repeated"), **messy | registers)


@pytest.fixture(scope="session")
def long_log_dir(tmp_path_factory):
    """10,000 tests and one record of each other type, so rows read reveal the number of log scans."""
    results = ["Pass", "Fail", "Partial", "fail ", None]
    tests = ((f"T{n}", "C", results[n % 5]) for n in range(10_000))
    action = "X", "Control Test", "T1", "Open", date(2026, 1, 1)
    return write_tables(
        tmp_path_factory.mktemp("long_log"),
        applications=records("application_id business_unit", ("A", "Retail")),
        risks=records(
            "risk_id application_id risk_category risk_status", ("R", "A", "IT", "Open")
        ),
        controls=records("control_id risk_id", ("C", "R")),
        control_tests=records("test_id control_id test_result", *tests),
        incidents=records("incident_id application_id", ("I", "A")),
        issues_actions=records(
            "action_id source_type linked_record_id status due_date", action
        ),
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_rows(seed=21)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_plans(spark):
    with session_settings(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture
def worked(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables and returns sorted tuples, nulls last."""

    def run_query(name, **tables):
        result_df = QUERIES[name](
            spark, write_tables(tmp_path_factory.mktemp("worked"), **tables)
        )
        rows = (tuple(row.values()) for row in rows_of(result_df))
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


@pytest.fixture
def small_slices(spark):
    """Reduce the slice size so test data spans many slices, and use few shuffle partitions."""
    spark.conf.set("spark.riskloom.rowsPerSlice", "20000")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
    spark.conf.unset("spark.riskloom.rowsPerSlice")
