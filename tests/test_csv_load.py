"""Test the CSV jobs against a character-by-character reference parser."""

import os
import random
from collections import Counter

import pytest

from riskloom.cross_checks import build_cross_check_sql
from riskloom.jobs import queries
from riskloom.sources.csv_lines import (
    REJECT_REASONS,
    merge_multiline_records,
    read_raw_csv_lines,
)
from riskloom.sources.schemas import REGISTER_TABLES, SCHEMAS, SOURCE_TABLES, id_column
from riskloom.sources.stored import TableSet
from tests.brute_force import parse_export_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    logged_tasks,
    read_table,
    rows_of,
    session_settings,
    stopping_at_write,
    write_tables,
)


def make_file_lines(table, texts):
    """Build the export_lines rows for a CSV file with a valid header."""
    file_metadata = {"file_name": "f.csv", "table_name": table}
    numbered_lines = enumerate([",".join(SCHEMAS[table].names), *texts], start=1)
    return [
        {**file_metadata, "line_id": n, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    """Write synthetic CSV lines of random quotes, commas and spaces for fuzz testing."""
    rng = random.Random(4)
    tokens = ["a", " ", "\\", "\r", '"', '""', '"a"', '",', ',"', *"," * 9]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(8, 20))) for _ in range(8000)]
    return write_tables(
        tmp_path_factory.mktemp("lines"),
        export_lines=make_file_lines("controls", texts),
    )


@pytest.fixture(params=["messy_dir", "sample_dir", "scrambled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def judged(data_dir):
    lines = sorted(
        read_table(data_dir, "export_lines"), key=lambda line: line["line_id"]
    )
    return list(parse_export_lines(lines))


def get_loaded_records(parsed_lines, table):
    return [
        (line, record)
        for line, _, record in parsed_lines
        if record and line["table_name"] == table
    ]


def test_every_line_is_loaded_or_quarantined_after_reruns(
    spark, tmp_path, data_dir, judged
):
    with stopping_at_write(1):
        queries.register_csv_load(spark, data_dir, str(tmp_path))
    for _ in range(2):
        summary_df = queries.register_csv_load(spark, data_dir, str(tmp_path))

    lines = read_table(data_dir, "export_lines")
    counts_by_file = {
        (line["table_name"], line["file_name"]): Counter() for line in lines
    }
    for line, outcome, _ in judged:
        counts_by_file[line["table_name"], line["file_name"]][outcome] += 1
    assert sorted(map(tuple, summary_df.collect())) == sorted(
        (
            *file_key,
            counts.total(),
            *(counts[outcome] for outcome in ("loaded", *REJECT_REASONS)),
        )
        for file_key, counts in counts_by_file.items()
    )
    for table in SOURCE_TABLES:
        stored_df = (
            TableSet(spark, str(tmp_path)).read(table).select(SCHEMAS[table].names)
        )
        assert stored_df.schema.simpleString() == SCHEMAS[table].simpleString()
        assert_same_rows(
            rows_of(stored_df),
            [record for _, record in get_loaded_records(judged, table)],
        )
    quarantine_df = TableSet(spark, str(tmp_path)).read("quarantine")
    assert collect_by_key(
        quarantine_df, "line_id", "file_name", "line_no", "line_text", "fault"
    ) == {
        line["line_id"]: (
            line["file_name"],
            line["line_no"],
            line["line_text"],
            outcome,
        )
        for line, outcome, _ in judged
        if outcome != "loaded"
    }


def test_import_keeps_latest_valid_record_per_risk(spark, data_dir, judged):
    latest_by_id = {
        record["risk_id"]: {
            **record,
            "file_name": line["file_name"],
            "line_no": line["line_no"],
        }
        for line, record in get_loaded_records(judged, "risks")
    }
    assert_same_rows(
        rows_of(queries.risk_csv_import(spark, data_dir)), list(latest_by_id.values())
    )


def test_summary_from_csv_matches_summary_from_parsed_records(
    spark, tmp_path, data_dir, judged
):
    tables = {
        name: [record for _, record in get_loaded_records(judged, name)]
        for name in SOURCE_TABLES
    }
    for name in REGISTER_TABLES:
        tables[name] = {
            record[id_column(name)]: record for record in tables[name]
        }.values()
    summary_df = queries.csv_to_executive_summary(spark, data_dir)
    typed_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        summary_df, build_cross_check_sql("executive_summary_ranked"), typed_dir
    )


def test_quarantines_lines_with_first_matching_reject_reason(spark, tmp_path):
    # Synthetic test lines, deliberately malformed.
    reject_reasons = {
        'T1,"C""1,",Pass,-0,2024-02-29,2026-03-17T23:59:59Z': None,
        'T1,"' + 'x"",' * 200_000 + '",\\,"2147483647","",': None,
        "T1,C\r1,,,,\r": None,
        "T1,,,,,\r\r": "bad_value",
        "T1,,,2147483648,,": "bad_value",
        "T1,,,1\n,,": "bad_value",
        "T1,,,,2023-02-29,": "bad_value",
        "T1,,,,0000-01-01,": "bad_value",
        "T1,,,,,2026-03-17T09:15:00+00:00": "bad_value",
        '"",,,x,,': "missing_id",
        ",,,x,": "bad_shape",
        'T1,C"1,,,,': "bad_shape",
        'T1, "C1",,,,': "bad_shape",
        'T1,"C1" ,,,,': "bad_shape",
        'T1,"C1\\",,,,"': "bad_shape",
    }
    data_dir = write_tables(
        tmp_path / "in", export_lines=make_file_lines("control_tests", reject_reasons)
    )
    queries.register_csv_load(spark, data_dir, f"{tmp_path}/out")
    quarantine_df = TableSet(spark, f"{tmp_path}/out").read("quarantine")
    rejected = {text: reason for text, reason in reject_reasons.items() if reason}
    assert collect_by_key(quarantine_df, "line_text", "fault") == rejected


def test_numbers_lines_across_splits_in_file_arrival_order(
    spark, tmp_path, cluster_plans
):
    files = [("risks", "z.csv", 900), ("controls", "m.csv", 1), ("risks", "a.csv", 400)]
    expected = []
    for mtime, (table, name, num_lines) in enumerate(files, start=1):
        texts = [
            f"{name},é{line_no}\r" if line_no % 50 else ""
            for line_no in range(1, num_lines + 1)
        ]
        path = tmp_path / table / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join(f"{text}\n" for text in texts).encode())
        os.utime(path, (mtime, mtime))
        expected += [
            (f"file:{path}", table, *line) for line in enumerate(texts, start=1)
        ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_raw_csv_lines(
            spark, {table: f"{tmp_path}/{table}" for table, _, _ in files}
        )
    assert lines_df.schema.simpleString() == SCHEMAS["export_lines"].simpleString()
    assert collect_by_key(lines_df, *lines_df.columns) == dict(
        enumerate(expected, start=1)
    )


def test_merges_multiline_records_and_isolates_unbalanced_quotes(spark, tmp_path):
    # Synthetic test records; some are deliberately malformed.
    records = [
        'C1,R1,"two\r\nlines",,,,,\r',
        'C2,R1,"stray,,,,,\r',
        "C3,R1,plain,,,,,\r",
        'C4,R1,"\nsay ""so""\n\nend",,,,,',
        'C5,R1,5" disk,,,,,',
        'C6,R1,3" disk,,,,,',
    ]
    (tmp_path / "controls.csv").write_bytes("\n".join(records).encode())
    lines_df = merge_multiline_records(
        read_raw_csv_lines(spark, {"controls": f"{tmp_path}/controls.csv"})
    )
    assert collect_by_key(lines_df, "line_no", "line_text") == dict(
        zip([1, 3, 4, 5, 9, 10], records)
    )


def test_large_record_is_merged_or_raises_with_file_and_line(spark, tmp_path):
    record = 'C1,R1,"' + "x" * (17 << 20) + '\nend",,,,,'
    (tmp_path / "controls.csv").write_text(record)
    lines_df = read_raw_csv_lines(spark, {"controls": f"{tmp_path}/controls.csv"})
    sizes_df = merge_multiline_records(lines_df).selectExpr(
        "line_no", "length(line_text) AS size"
    )
    assert collect_by_key(sizes_df, "line_no", "size") == {1: len(record)}
    with pytest.raises(
        Exception, match="line 1 of .*controls.csv is over the limit of 1000 bytes"
    ):
        merge_multiline_records(lines_df, longest_record=1000)


def test_does_not_merge_lines_between_distant_unbalanced_quotes(spark, tmp_path):
    # Synthetic test records; the first and last are deliberately malformed.
    records = ['C1,R1,"stray,,,,,', *["C2,R1,plain,,,,,"] * 25_000, 'C3,R1,a,b,5",,,']
    (tmp_path / "controls.csv").write_text("\n".join(records))
    lines_df = read_raw_csv_lines(spark, {"controls": f"{tmp_path}/controls.csv"})
    assert merge_multiline_records(lines_df, longest_record=1000).count() == len(
        records
    )


def test_load_keeps_task_memory_bounded(spark, tmp_path):
    # Synthetic test records.
    records = [f"C{n},R1,{'long name ' * 100}{n},,,,," for n in range(30_000)]
    data_dir = write_tables(
        tmp_path / "in", export_lines=make_file_lines("controls", records)
    )
    with logged_tasks(spark, tmp_path / "events") as tasks:
        summary_df = queries.register_csv_load(spark, data_dir, f"{tmp_path}/out")
    assert collect_by_key(summary_df, "table_name", "loaded") == {
        "controls": len(records)
    }
    assert TableSet(spark, f"{tmp_path}/out").read("controls").count() == len(records)
    assert (
        max(task["Peak Execution Memory"] for task in tasks)
        < sum(map(len, records)) / 2
    )
