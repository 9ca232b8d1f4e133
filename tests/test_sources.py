"""Tests for input readers, output tables and scratch directories."""

import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from riskloom.catalog import QUERIES
from riskloom.sources import workspace
from riskloom.sources.csv_files import (
    lossless_csv_writer,
    read_lossless_csv,
    read_register_csv,
)
from riskloom.sources.schemas import RISKS, SCHEMAS, SOURCE_TABLES
from riskloom.sources.stored import AppendTable, UpsertTable, SnapshotTable
from riskloom.sources.tables import (
    SchemaError,
    load_catalog_tables,
    load_validated_tables,
    load_tables,
)
from tests.messy_data import format_csv_line
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    logged_tasks,
    rows_of,
    session_settings,
    stopping_at_write,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value int"
INCIDENT_HEADER = ",".join(SCHEMAS["incidents"].names)


def drop_parquet_column(data_dir, table, column):
    (file,) = (data_dir / f"{table}.parquet").iterdir()
    temp_file = file.with_name(".narrower")
    pq.write_table(pq.read_table(file).drop_columns(column), temp_file)
    temp_file.replace(file)


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_csv_extracts_load_with_declared_types(spark, tmp_path, messy, table):
    def normalize_for_csv(value):
        if isinstance(value, datetime):
            return value.replace(microsecond=0)
        return value.replace("\r\n", "\n") or None if isinstance(value, str) else value

    rows = [
        {name: normalize_for_csv(value) for name, value in row.items()}
        for row in messy[table]
    ]
    lines = [
        format_csv_line(SCHEMAS[table].names),
        *(format_csv_line(row.values()) for row in rows),
    ]
    (tmp_path / f"{table}.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    assert_same_rows(rows_of(load_tables(spark, str(tmp_path))[table]), rows)


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_flags_accept_boolean_literals(spark, tmp_path, multi_line):
    (tmp_path / "log.csv").write_text(
        f"{INCIDENT_HEADER}\nI1,A1,Low,true,,,2026-03-17T09:15:00Z\n"
    )
    incidents_df = read_register_csv(spark, str(tmp_path), "incidents", multi_line)
    assert collect_by_key(
        incidents_df, "incident_id", "sla_breached", "recorded_at"
    ) == {"I1": (True, datetime(2026, 3, 17, 9, 15, tzinfo=UTC))}


@pytest.mark.parametrize("multi_line", [True, False])
def test_skips_blank_lines_and_files_without_records(spark, tmp_path, multi_line):
    files = {
        "late": f"\r\n\r\n{INCIDENT_HEADER}\r\n\r\nI1,A1,Low,1,,,\r\n",
        "marked": f"\ufeff{INCIDENT_HEADER}\nI2,A2,Low,0,,,\n\n",
        "header_only": f"\n{INCIDENT_HEADER}",
        "empty": "",
    }
    for name, contents in files.items():
        (tmp_path / f"{name}.csv").write_bytes(contents.encode())
    incidents_df = read_register_csv(spark, str(tmp_path), "incidents", multi_line)
    assert collect_by_key(incidents_df, "incident_id", "application_id") == {
        "I1": "A1",
        "I2": "A2",
    }


def test_unclosed_quote_in_header_raises_instead_of_dropping_records(spark, tmp_path):
    # This synthetic header is intentionally malformed.
    header = INCIDENT_HEADER.replace("recorded_at", '"recorded_at')
    (tmp_path / "log.csv").write_text(f'{header}\nI1,A1,Low,1,,,"\n')
    with pytest.raises(Exception, match="line 1 of .*log.csv is not the header"):
        read_register_csv(spark, str(tmp_path), "incidents").collect()


# These synthetic extracts are intentionally malformed.
@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "contents",
    [
        INCIDENT_HEADER.replace("severity", "level") + "\nI1,A1,Low,1,,,\n",
        INCIDENT_HEADER + "\nI1,A1,Low,1,yesterday,,\n",
        INCIDENT_HEADER + "\nI1,A1,Low,perhaps,,,\n",
        INCIDENT_HEADER + "\nI1,A1\n",
    ],
)
def test_malformed_extract_raises(spark, tmp_path, contents, multi_line):
    (tmp_path / "log.csv").write_text(contents)
    error_pattern = (
        "MALFORMED_RECORD|is not the header" if multi_line else "FAILED_READ_FILE"
    )
    with pytest.raises(Exception, match=f"{error_pattern}|CAST_INVALID_INPUT"):
        read_register_csv(spark, str(tmp_path), "incidents", multi_line).collect()


def test_unclosed_quote_error_reports_line_number(spark, tmp_path):
    header = ",".join(SCHEMAS["controls"].names)
    (tmp_path / "c.csv").write_text(
        f'{header}\nC1,,"a\nb",,,,,\nC2,,,,,,,"Y\nC3,,,,,,,\n'
    )
    with pytest.raises(Exception, match="line 4 of .*c.csv never closes its quote"):
        read_register_csv(spark, str(tmp_path), "controls").collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_correctly_across_tasks(spark, tmp_path, line_end):
    rng = random.Random(3)
    columns = SCHEMAS["controls"].names
    fragments = [*'a ,"\\\n\t#é', '""', "\r\n", "x\ry"]
    rows = [
        [
            f"C{number}",
            *("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in columns[1:]),
        ]
        for number in range(3000)
    ]
    lines = (
        format_csv_line(value or None for value in row) for row in [columns, *rows]
    )
    (tmp_path / "controls.csv").write_bytes(line_end.join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        with logged_tasks(spark, tmp_path / "log") as tasks:
            actual = rows_of(
                read_register_csv(spark, f"{tmp_path}/controls.csv", "controls")
            )
    expected = [
        [value.replace(line_end, "\n") or None for value in row] for row in rows
    ]
    assert_same_rows(actual, [dict(zip(columns, row)) for row in expected])
    assert (
        max(task["Input Metrics"]["Records Read"] for task in tasks[:15])
        < len(rows) / 5
    )


def test_lossless_csv_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(2)
    fragments = [*"a ,\"\\\r\n\t#\0\ufeff\x85\u2028é\U0001f3ed'", '""', "null"]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 5]
        )

    rows = [(random_text(), random_text(), random_text()) for _ in range(20_000)]
    df = make_df(spark, "a string, b string, c string", *rows)
    lossless_csv_writer(df).save(f"{tmp_path}/out")
    loaded_df = read_lossless_csv(spark, f"{tmp_path}/out", df.schema)
    assert Counter(tuple(row.values()) for row in rows_of(loaded_df)) == Counter(rows)


def test_schema_validation_reports_all_errors(spark, tmp_path, messy_dir):
    risks_df = load_tables(spark, messy_dir).risks
    invalid_df = risks_df.drop("risk_owner").withColumn("residual_score", lit("high"))
    invalid_df.write.parquet(f"{tmp_path}/risks.parquet")
    with pytest.raises(
        SchemaError, match="risk_owner.*is missing.*residual_score.*is string"
    ):
        load_validated_tables(spark, str(tmp_path), ["risks"])


@pytest.mark.parametrize("name", ["executive_summary", "stream_control_effectiveness"])
def test_missing_column_fails_batch_and_streaming_queries(spark, tmp_path, messy, name):
    data_dir = write_tables(tmp_path, **messy)
    QUERIES["control_test_summary"](spark, data_dir)
    drop_parquet_column(tmp_path, "control_tests", "test_result")
    with pytest.raises(SchemaError, match="control_tests.test_result"):
        QUERIES[name](spark, data_dir)


def test_missing_timestamp_column_fails_only_jobs_that_require_it(
    spark, tmp_path, messy
):
    data_dir = write_tables(tmp_path, **messy)
    expected = rows_of(QUERIES["executive_summary"](spark, data_dir))
    drop_parquet_column(tmp_path, "incidents", "recorded_at")
    assert_same_rows(rows_of(QUERIES["executive_summary"](spark, data_dir)), expected)
    with pytest.raises(AnalysisException, match="recorded_at"):
        QUERIES["incident_log_compaction"](spark, data_dir)


def test_csv_with_multiline_fields_is_splittable_and_parsed_once(spark, tmp_path):
    def count_partitions():
        return read_register_csv(
            spark, str(csv_path), "incidents"
        ).rdd.getNumPartitions()

    csv_path = tmp_path / "incidents.csv"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        csv_path.write_text(INCIDENT_HEADER + '\nI1,"A ""1""",Low,1,,,' * 500)
        assert count_partitions() > 5
        csv_path.write_text(INCIDENT_HEADER + '\nI1,"A\n1",Low,1,,,' * 500)
        assert count_partitions() > 5
    parsed_df = load_tables(spark, str(tmp_path)).incidents
    assert parsed_df.count() == 500 and all(
        file.endswith(".parquet") for file in parsed_df.inputFiles()
    )


def test_rejects_catalog_column_with_wrong_type(spark, messy_dir):
    controls_df = load_tables(spark, messy_dir).controls.drop("frequency")
    controls_df.withColumn("risk_id", lit(1.5)).createOrReplaceTempView("controls")
    with pytest.raises(SchemaError, match="risk_id.*is double.*frequency.*is missing"):
        load_catalog_tables(spark)["controls"]


def test_catalog_tables_are_cast_to_declared_schema(spark, messy_dir):
    risks_df = load_tables(spark, messy_dir).risks.limit(1)
    risks_df.withColumns({"risk_id": lit(7), "note": lit("x")}).createOrReplaceTempView(
        "risks"
    )
    loaded_df = load_catalog_tables(spark).risks
    assert loaded_df.schema.simpleString() == RISKS.simpleString()
    assert loaded_df.first().risk_id == "7"


def test_snapshot_is_replaced_only_by_committed_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    with stopping_at_write(1):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("b", 2)))
    assert collect_by_key(table.read(), "key", "value") == {"a": 1}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("c", 3)))
    assert collect_by_key(table.read(), "key", "value") == {"c": 3}


def test_snapshot_retains_history_and_survives_interruption_between_renames(
    spark, tmp_path
):
    def move_only_into_history(session, source, target):
        if "_history" not in target:
            raise InterruptedError
        workspace.move(session, source, target)

    table = SnapshotTable(spark, str(tmp_path))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("riskloom.sources.stored.move", move_only_into_history)
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("b", 2)))
    assert collect_by_key(table.read(), "key", "value") == {"a": 1}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, ("c", 3)))
    assert pq.read_table(tmp_path).to_pylist() == [{"key": "c", "value": 3}]
    assert [
        spark.read.parquet(write.folder).first().key for write in table.writes()
    ] == ["a", "c"]


def test_snapshot_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        SnapshotTable(spark, str(tmp_path)).replace(
            make_df(spark, KEY_VALUE_SCHEMA, ("a", 1))
        )
    assert [file.name for file in (tmp_path / "current").iterdir()] == ["notes.txt"]


def test_batches_are_compacted_into_fewer_writes(spark, tmp_path):
    append_table = AppendTable(
        spark, f"{tmp_path}/appended", KEY_VALUE_SCHEMA, ["key"], compact_after=1
    )
    upsert_table = UpsertTable(
        spark, f"{tmp_path}/keyed", KEY_VALUE_SCHEMA, ["key"], compact_after=1
    )
    for batch_id in range(7):
        batch_df = make_df(spark, KEY_VALUE_SCHEMA, (str(batch_id), batch_id))
        append_table.append(str(batch_id), batch_df)
        upsert_table.merge(
            str(batch_id),
            batch_df,
            remove=make_df(spark, "key string", (str(batch_id - 3),)),
        )
    for table, min_value in ((append_table, 0), (upsert_table, 4)):
        reopened = type(table)(spark, table.path, KEY_VALUE_SCHEMA, ["key"])
        assert sorted(row.value for row in reopened.read().collect()) == list(
            range(min_value, 7)
        )
        assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 3
        assert reopened.has("0") and reopened.read(before="2").count() == 2


def test_key_lookup_returns_all_matches_beyond_filter_size_limit(spark, tmp_path):
    df = spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append("all", df)
    for count in (0, 1, 400, 5000):
        matched_df = table.read(matching=df.where(col("value") < count).select("key"))
        assert sorted(row.value for row in matched_df.collect()) == list(range(count))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch, row in [("one", ("a", 1)), ("two", ("b", 2)), ("one", ("c", 3))]:
        stored_df = table.append(batch, make_df(spark, KEY_VALUE_SCHEMA, row))
    assert collect_by_key(stored_df, "key", "value") == {"a": 1}
    assert collect_by_key(table.read(), "key", "value") == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="batch name"):
        table.append("../elsewhere", stored_df)


def test_upsert_table_merges_deletes_and_compacts(spark, tmp_path):
    def make_keys_df(*keys):
        return make_df(spark, "key string", *((key,) for key in keys))

    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    table.merge("z", make_df(spark, KEY_VALUE_SCHEMA, ("a", 9), ("b", 9), (None, 9)))
    table.merge(
        "y",
        make_df(spark, KEY_VALUE_SCHEMA, ("a", None)),
        remove=make_keys_df("a", "b"),
    )
    assert collect_by_key(table.read(), "key", "value") == {"a": None, None: 9}
    table.merge("x", make_df(spark, KEY_VALUE_SCHEMA, (None, 1), ("c", 1)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.merge("z", make_df(spark, KEY_VALUE_SCHEMA, ("replayed", 0)))
    table.merge(
        "w", make_df(spark, KEY_VALUE_SCHEMA, ("b", 2)), remove=make_keys_df("c")
    )
    assert collect_by_key(table.read(), "key", "value") == {"a": None, "b": 2, None: 1}
    assert collect_by_key(
        table.read(make_keys_df(None, "b", "b", "c")), "key", "value"
    ) == {"b": 2, None: 1}


def test_short_lived_scratch_deletes_only_its_own_directories(spark):
    def get_storage_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    persistent_dir = get_storage_dir(workspace.materialized(spark.range(3)))
    with workspace.short_lived_scratch():
        temp_dir = get_storage_dir(workspace.materialized(spark.range(3)))
        assert temp_dir.is_relative_to(urlparse(workspace.get_shared_dir(spark)).path)
    assert persistent_dir.exists() and not temp_dir.exists()


def test_checkpoint_dir_is_required_unless_session_is_local():
    def resolve_shared_dir(master, conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return workspace.get_shared_dir(
            SimpleNamespace(conf=conf, sparkContext=context)
        )

    assert (
        resolve_shared_dir("yarn", {"spark.checkpoint.dir": "hdfs:/work"})
        == "hdfs:/work"
    )
    assert Path(resolve_shared_dir("local[2]", {})).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_dir("yarn", {})
