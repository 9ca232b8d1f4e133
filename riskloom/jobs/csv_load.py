"""Load raw CSV lines into typed tables, quarantining rejects and reconciling line counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from riskloom.operators.latest import get_latest_records
from riskloom.plans.executive import executive_summary_ranked
from riskloom.sources.csv_lines import (
    REJECT_REASONS,
    FILE_KEY_COLUMNS,
    LINEAGE_COLUMNS,
    LOADED,
    SKIPPED,
    classify_lines,
    parse_typed_records,
)
from riskloom.sources.schemas import REGISTER_TABLES, SOURCE_TABLES, id_column
from riskloom.sources.stored import SnapshotTable, TableSet
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import TEXT_COMPRESSION, materialized


def _parse_and_stage(lines: DataFrame) -> DataFrame:
    """Classify lines, add their ``destination`` and stage them in input order.

    Partitioning by destination would make every task sort and spill its lines. A file's lines are
    contiguous anyway, so Parquet statistics let each output skip the lines of other tables.
    """
    destination = when(col("outcome") == LOADED, col("table_name")).otherwise(
        "not_loaded"
    )
    routed = classify_lines(lines).withColumn("destination", destination)
    return materialized(routed, compression=TEXT_COMPRESSION)


def _write_tables(
    parsed: DataFrame,
    output_dir: str,
    table_names: Sequence[str],
    one_row_per_id: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite the typed tables and the quarantine; deduplicate ``one_row_per_id`` by last line."""
    destination = col("destination")
    outputs = {
        name: parse_typed_records(parsed.where(destination == name), name)
        for name in table_names
    }
    for name in one_row_per_id:
        outputs[name] = get_latest_records(outputs[name], id_column(name), ["line_id"])
    rejected = parsed.where((destination == "not_loaded") & (col("outcome") != SKIPPED))
    reject_reason = col("outcome").alias("fault")
    outputs["quarantine"] = rejected.select(
        "table_name", *LINEAGE_COLUMNS, "line_text", reject_reason
    )
    return TableSet(parsed.sparkSession, output_dir).replace(outputs)


def load_csv_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the six typed tables and the quarantine, and count each file's lines by outcome.

    Every run fully overwrites the tables, so no line is ever loaded twice.
    """
    parsed = _parse_and_stage(lines)
    _write_tables(parsed, output_dir, SOURCE_TABLES)
    outcome = col("outcome")
    return parsed.groupBy(*FILE_KEY_COLUMNS).agg(
        count_if(outcome != SKIPPED).alias("data_lines"),
        *(count_if(outcome == name).alias(name) for name in (LOADED, *REJECT_REASONS)),
    )


def import_risks(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a register of each risk's last valid line, with source file and line lineage."""
    parsed = _parse_and_stage(lines.where(col("table_name") == "risks"))
    return _write_tables(parsed, output_dir, ["risks"], one_row_per_id=["risks"])[
        "risks"
    ].drop("line_id")


def import_tables(lines: DataFrame, output_dir: str) -> Tables:
    """Write the six tables and the quarantine, keeping the last valid line per id in registers."""
    stored_tables = _write_tables(
        _parse_and_stage(lines),
        output_dir,
        SOURCE_TABLES,
        one_row_per_id=REGISTER_TABLES,
    )
    return Tables(lambda name: stored_tables[name].drop(*LINEAGE_COLUMNS))


def summarise_csv_lines(lines: DataFrame, output_dir: str, as_of: date) -> DataFrame:
    """Load CSV lines into ``tables``, write the executive summary to ``overview`` and return it."""
    summary = executive_summary_ranked(
        import_tables(lines, f"{output_dir}/tables"), as_of
    )
    return SnapshotTable(lines.sparkSession, f"{output_dir}/overview").replace(summary)
