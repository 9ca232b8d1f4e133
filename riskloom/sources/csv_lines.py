"""Ingest raw CSV lines with their file name and line number, then validate and parse them.

Spark's CSV reader accepts stray quotes, padded numbers and short dates, and does not report why it
rejects a line. Accounting for every input line requires the strict parser in this module.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from riskloom.functions.scoring import null_as_false, translate
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.sources.schemas import DATE, FLAG, INT, SCHEMAS, SOURCE_TABLES, TEXT, TIME
from riskloom.sources.workspace import TEXT_COMPRESSION, materialized

FILE_KEY_COLUMNS = ("table_name", "file_name")
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")

LOADED, SKIPPED = "loaded", "skipped"
REJECT_REASONS = ("bad_header", "bad_shape", "missing_id", "bad_value")

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so long lines match in one pass without overflowing the stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"|[^",]*+'

# Several copies of a record must fit in one row. A larger record fails the job with its location.
MAX_RECORD_BYTES = 256 << 20
# Line ranges between quotes are exploded in blocks, since stray quotes may be a whole file apart.
_LINES_PER_BLOCK = 10_000

# Required format for each data type. The cast then rejects invalid dates and overflows.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    INT: r"[+-]?[0-9]+",
    DATE: _DATE_PATTERN,
    TIME: rf"{_DATE_PATTERN}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
    FLAG: r"[01]",
}


def read_raw_csv_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the files at each table's path as numbered lines, in the ``export_lines`` schema.

    ``line_id`` is ordered by file modification time. Large files are read in multiple splits and
    lines are counted per split, so only the counts are sorted, never the lines themselves.

    Every LF ends a line, so a stray quote corrupts only that line. If quoted fields may contain
    line breaks, pass the result to ``merge_multiline_records``.
    """
    metadata_cols = [
        col("_metadata.file_modification_time").alias("received"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
    ]
    reader = spark.read.option("lineSep", "\n")
    raw_df = union_by_name(
        reader.text(path).select(lit(name).alias("table_name"), *metadata_cols, "value")
        for name, path in paths.items()
    )
    numbered_df = raw_df.withColumn("serial", monotonically_increasing_id())
    lines_df = materialized(numbered_df, compression=TEXT_COMPRESSION)
    split_keys = ["received", *FILE_KEY_COLUMNS, "split"]
    counts_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("split")
    counts_df = counts_df.withColumn("last_line_no", F.sum("size").over(file_window))
    offsets_df = with_running_totals_and_lags(
        counts_df, keys=[], order=split_keys, totals={"last_line_id": "size"}
    )
    offset_from_end = col("last") - col("serial")
    return lookup_join(lines_df, materialized(offsets_df), split_keys).select(
        (col("last_line_id") - offset_from_end).alias("line_id"),
        "file_name",
        "table_name",
        (col("last_line_no") - offset_from_end).cast("int").alias("line_no"),
        col("value").alias("line_text"),
    )


def has_odd_quote_count(line: Column) -> Column:
    """Check for an odd number of quotes, which means a quoted field starts or ends on another line."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def starts_multiline_record(line: Column) -> Column:
    """Check whether a line starts as a valid record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}\z')


def merge_multiline_records(
    lines_df: DataFrame, longest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Merge the lines of each multiline record, keeping the first line's ID and line number.

    Lines are merged only if they form a record with the expected field count. All others, such as
    those between two stray quotes, are left unchanged and validated individually. Fields are
    counted per line, so only well-formed records are ever aggregated. A record larger than
    ``longest_record`` bytes raises an error with its file name and line number.
    """
    line_no, first_line, last_line, text = map(
        col, ("line_no", "first", "last", "line_text")
    )
    line_keys = [*FILE_KEY_COLUMNS, "line_no"]
    span_keys = [*FILE_KEY_COLUMNS, "first"]
    span_lines_df = materialized(
        lookup_join(
            lines_df, materialized(_find_multiline_spans(lines_df)), line_keys, "inner"
        )
    )

    # Add the missing quotes so that each line of a well-formed record can be parsed independently.
    left_quoted = concat(when(line_no > first_line, '"').otherwise(""), text)
    fully_quoted = when(line_no < last_line, concat(left_quoted, lit('"')))
    field_count = array_size(
        _split(fully_quoted.otherwise(regexp_replace(left_quoted, r"\r\z", "")))
    )
    message = f"the record at line %s of %s is over the limit of {longest_record} bytes"
    size_error = raise_error(format_string(message, first_line, "file_name"))
    valid_spans_df = materialized(
        span_lines_df.withColumn("commas", field_count - 1)
        .groupBy(*span_keys)
        .agg(
            every(isnotnull("commas")).alias("is_readable"),
            F.sum("commas").alias("commas"),
            F.sum(octet_length(text) + 1).alias("bytes"),
        )
        .where(
            col("is_readable")
            & (col("commas") + 1 == array_size(_expected_column_names()))
        )
        .withColumn(
            "fits", when(col("bytes") > longest_record, size_error).otherwise(True)
        )
    )
    to_merge_df = lookup_join(span_lines_df, valid_spans_df, span_keys, "semi")
    sorted_lines = sort_array(collect_list(struct(line_no, text)))["line_text"]
    merged_df = to_merge_df.groupBy(*FILE_KEY_COLUMNS, first_line.alias("line_no")).agg(
        F.min("line_id").alias("line_id"),
        array_join(sorted_lines, "\n").alias("line_text"),
    )
    unmerged_df = lookup_join(
        lines_df, materialized(to_merge_df.select(*line_keys)), line_keys, "anti"
    )
    return union_by_name([unmerged_df, materialized(merged_df)]).select(
        *lines_df.columns
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return a row per ``line_no`` in each span from an opening (``first``) to a closing (``last``) line.

    Only the line numbers of lines with an odd quote count are sorted. If opening and closing lines
    alternate throughout a file, they are paired by parity. Otherwise the file has stray quotes,
    and each line is classified by pattern matching.
    """
    text, ordinal = col("line_text"), col("turn")
    odd_quote_df = lines_df.where(has_odd_quote_count(text)).select(
        *FILE_KEY_COLUMNS,
        "line_no",
        lit(1).alias("one"),
        starts_multiline_record(text).alias("may_open"),
        text.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,(?:{_FIELD_PATTERN}))*+\r?\z').alias(
            "may_close"
        ),
        text.rlike(r',"\r?\z').alias("starts_field"),
    )
    is_closing = col("may_close") & ~col("starts_field")
    ordered_df = with_running_totals_and_lags(
        materialized(
            odd_quote_df.withColumn(
                "own", struct("line_no", is_closing.alias("closes"))
            )
        ),
        keys=FILE_KEY_COLUMNS,
        order=["line_no"],
        totals={"turn": "one"},
        previous={"before": "own"},
    )
    is_alternating = every(
        when(ordinal % 2 == 1, col("may_open")).otherwise(col("may_close"))
    )
    files_df = ordered_df.groupBy(*FILE_KEY_COLUMNS).agg(
        (is_alternating & (F.max(ordinal) % 2 == 0)).alias("is_regular")
    )
    is_span_end = when(col("is_regular"), ordinal % 2 == 0).otherwise(
        is_closing & ~col("before.closes")
    )

    first_line, last_line, block_start = map(col, ("first", "last", "start"))
    block_lines = sequence(
        block_start,
        block_start + least(last_line - block_start, lit(_LINES_PER_BLOCK - 1)),
    )
    return (
        lookup_join(ordered_df, files_df, FILE_KEY_COLUMNS)
        .where(is_span_end)
        .select(
            *FILE_KEY_COLUMNS,
            col("before.line_no").alias("first"),
            col("line_no").alias("last"),
        )
        .withColumn(
            "start", explode(sequence(first_line, last_line, lit(_LINES_PER_BLOCK)))
        )
        .hint("rebalance")
        .withColumn("line_no", explode(block_lines))
        .drop("start")
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: loaded, skipped (header or empty line) or the first reject reason.

    Loaded lines carry parsed ``fields`` instead of their text; all others keep the raw text.
    """
    text = regexp_replace("line_text", r"\r\z", "")
    table = col("table_name")
    is_first_line = col("line_no") == 1
    expected_columns = _expected_column_names()
    valid_files_df = materialized(
        lines_df.where(is_first_line & (_split(text) == expected_columns))
        .select(*FILE_KEY_COLUMNS, lit(True).alias("has_header"))
        .distinct()
    )

    bad_header, bad_shape, missing_id, bad_value = REJECT_REASONS
    is_unparseable = reduce(
        or_, ((table == name) & _has_bad_value(name) for name in SOURCE_TABLES)
    )
    outcome = (
        when(is_first_line | col("line_text").isin("", "\r"), SKIPPED)
        .when(isnull("has_header"), bad_header)
        .when(
            ~null_as_false(array_size("fields") == array_size(expected_columns)),
            bad_shape,
        )
        .when(isnull(get("fields", 0)), missing_id)
        .when(is_unparseable, bad_value)
        .otherwise(LOADED)
    )
    is_loaded = col("outcome") == LOADED
    return (
        lookup_join(lines_df, valid_files_df, FILE_KEY_COLUMNS)
        .withColumn("fields", _split(text))
        .withColumn("outcome", outcome)
        .select(
            "table_name",
            *LINEAGE_COLUMNS,
            "outcome",
            when(is_loaded, col("fields")).alias("fields"),
            when(~is_loaded, col("line_text")).alias("line_text"),
        )
    )


def parse_typed_records(loaded_df: DataFrame, table: str) -> DataFrame:
    """Cast a table's loaded lines to its declared schema and append the ``LINEAGE_COLUMNS``."""
    columns = [
        get("fields", index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(SCHEMAS[table])
    ]
    return loaded_df.select(*columns, *LINEAGE_COLUMNS)


def _expected_column_names() -> Column:
    return translate(
        col("table_name"), {name: SCHEMAS[name].names for name in SOURCE_TABLES}
    )


def _split(text: Column) -> Column:
    """Split a line into unquoted fields, with empty ones as null. Malformed quoting returns null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    terminated = concat(text, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        transform(fields, unquote),
    )


def _has_bad_value(table: str) -> Column:
    def is_invalid(value: Column, data_type: DataType) -> Column:
        is_parseable = (
            value.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
            & value.try_cast(data_type).isNotNull()
        )
        return value.isNotNull() & ~is_parseable

    checks = [
        is_invalid(get("fields", index), field.dataType)
        for index, field in enumerate(SCHEMAS[table])
        if field.dataType != TEXT
    ]
    return reduce(or_, checks, lit(False))
