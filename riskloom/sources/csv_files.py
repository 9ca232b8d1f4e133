"""I/O for well-formed CSV files: typed reads of register extracts, and lossless exports."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from riskloom.operators.joins import lookup_join
from riskloom.sources import csv_lines
from riskloom.sources.schemas import FLAG, SCHEMAS, TEXT
from riskloom.sources.workspace import materialized

MULTI_LINE_CONF_KEY = "spark.riskloom.csv.multiLine"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail on a malformed line or header. Without the last option, a NUL next to a quote is dropped.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
}

# Most readers cannot split a CSV file with multiline fields across tasks, so cap the file size.
_ROWS_PER_FILE = 1_000_000


def read_register_csv(
    spark: SparkSession, path: str, table: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the CSV extracts of a table, failing on a header mismatch or an unparseable value.

    Dates use ISO format, lines may end in CRLF, empty fields are null, and booleans may be 0/1 or
    true/false. Large files stay splittable even when ``multi_line`` allows line breaks in fields;
    only the multiline records are shuffled. If neither ``multi_line`` nor the session's
    ``MULTI_LINE_CONF_KEY`` is set, the files are scanned to detect multiline fields.
    """
    if multi_line is None:
        conf_value = spark.conf.get(MULTI_LINE_CONF_KEY, None)
        multi_line = (
            conf_value == "true" if conf_value else _has_multiline_fields(spark, path)
        )
    schema = SCHEMAS[table]
    read_schema = StructType(
        [
            StructField(field.name, TEXT) if field.dataType == FLAG else field
            for field in schema
        ]
    )
    if multi_line:
        df = _read_multiline_csv(spark, path, table, read_schema)
    else:
        df = spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS).csv(
            path, read_schema
        )
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    has_odd_quotes = csv_lines.has_odd_quote_count(col("value"))
    return not spark.read.text(path).where(has_odd_quotes).isEmpty()


def _read_multiline_csv(
    spark: SparkSession, path: str, table: str, schema: StructType
) -> DataFrame:
    """Read the files as splittable text, merging multiline records before parsing.

    As in Spark's CSV reader, the header is the first non-blank line, and CRLF inside a field is
    normalized to LF if the file uses CRLF line endings.
    """
    text = col("line_text")
    line_no = col("line_no")
    is_non_blank = text.rlike(r"\S")
    record = regexp_replace(text, r"\r\z", "")
    options = {
        name: str(value)
        for name, value in (_CSV_OPTIONS | _STRICT_READ_OPTIONS).items()
    }

    def raise_if(condition: Column, reason: str, value: Column) -> Column:
        message = format_string(f"line %s of %s {reason}", "line_no", "file_name")
        return when(condition, raise_error(message)).otherwise(value)

    lines_df = csv_lines.read_raw_csv_lines(spark, {table: path})
    has_wrong_names = lower(replace(record, lit('"'))) != ",".join(schema.names)
    is_bad_header = has_wrong_names | csv_lines.has_odd_quote_count(text)
    ends_in_crlf = raise_if(
        is_bad_header, f"is not the header of {table}", text.endswith("\r")
    )
    headers_df = _get_first_line_per_file(lines_df.where(is_non_blank))
    files_df = materialized(
        headers_df.select(
            "file_name", line_no.alias("header_no"), ends_in_crlf.alias("crlf")
        )
    )

    records_df = lookup_join(
        csv_lines.merge_multiline_records(lines_df).where(is_non_blank),
        files_df,
        "file_name",
    )
    normalized = when(col("crlf"), replace(record, lit("\r\n"), lit("\n"))).otherwise(
        record
    )
    validated = raise_if(
        csv_lines.starts_multiline_record(text), "never closes its quote", normalized
    )
    parsed = from_csv(validated, schema.toDDL(), options)
    return records_df.where(line_no > col("header_no")).select(inline(array(parsed)))


def _get_first_line_per_file(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line, filtering before the join to avoid shuffling later lines."""
    starts_df = materialized(
        lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    (max_start,) = starts_df.agg(F.max("line_no")).first()
    return lookup_join(
        lines_df.where(col("line_no") <= lit(max_start)),
        starts_df,
        starts_df.columns,
        "semi",
    )


def lossless_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes null as an empty field and an empty string as two quotes."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )


def read_lossless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the files written by ``lossless_csv_writer`` under ``path``."""
    # Spark reads empty strings as null by default, so set nullValue to a sentinel no field contains.
    return spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, recursiveFileLookup=True
    ).csv(path, schema, multiLine=True, lineSep="\n", nullValue=uuid4().hex)
