"""Referential integrity audits, duplicate log record audits and text column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    trim,
    when,
)

from riskloom import policy
from riskloom.functions.rules import has_source
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.operators.slices import SLICE_COLUMN, repartition_into_slices
from riskloom.sources.schemas import LOG_TABLES, SCHEMAS, SOURCE_TABLES, TEXT, id_column
from riskloom.sources.tables import Tables

# Maps each child table to its parent. The foreign key has the same name as the parent's id column.
_PARENT_TABLES = {
    "risks": "applications",
    "controls": "risks",
    "control_tests": "controls",
    "incidents": "applications",
}

# Maps an action's source type to the table it references.
_ACTION_PARENT_TABLES = {
    policy.RISK_SOURCE: "risks",
    policy.TEST_SOURCE: "control_tests",
    policy.INCIDENT_SOURCE: "incidents",
}


def _weighted_count_if(condition: Column) -> Column:
    """Count pre-aggregated rows that meet the condition, weighted by the ``rows`` column."""
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))


def broken_link_audit(tables: Tables) -> DataFrame:
    """Count null, matched and dangling foreign keys for the seven relationships the reports use."""
    audits = [
        _audit_foreign_key(
            tables, child, parent, tables[child].select(id_column(parent))
        )
        for child, parent in _PARENT_TABLES.items()
    ]
    for source, parent in _ACTION_PARENT_TABLES.items():
        foreign_keys = tables.issues_actions.where(has_source(source)).select(
            "linked_record_id"
        )
        audits.append(
            _audit_foreign_key(tables, "issues_actions", parent, foreign_keys)
        )
    return union_by_name(audits)


def _audit_foreign_key(
    tables: Tables, child: str, parent: str, foreign_keys: DataFrame
) -> DataFrame:
    key_counts = sum_by_key(
        "id",
        foreign_keys.toDF("id").withColumn("rows", lit(1)),
        tables[parent].select(
            col(id_column(parent)).alias("id"), lit(1).alias("parents")
        ),
    )
    is_matched = isnotnull("id") & (col("parents") > 0)
    is_dangling = isnotnull("id") & (col("parents") == 0)
    return key_counts.select(
        lit(child).alias("child_table"),
        lit(parent).alias("parent_table"),
        _weighted_count_if(lit(True)).alias("child_rows"),
        _weighted_count_if(isnull("id")).alias("null_links"),
        _weighted_count_if(is_matched).alias("matched_links"),
        _weighted_count_if(is_dangling).alias("dangling_links"),
        count_if(is_dangling).alias("missing_ids"),
    )


def repeated_record_audit(tables: Tables) -> DataFrame:
    """Find duplicate test and incident ids, and list the columns in which their rows differ."""
    return union_by_name(
        _audit_log_duplicates(tables[name], name) for name in LOG_TABLES
    )


def _audit_log_duplicates(log: DataFrame, table_name: str) -> DataFrame:
    def has_conflicting_values(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    key_col, *value_cols = log.columns
    duplicate_keys = log.groupBy(key_col).count().where(col("count") > 1)
    differing_cols = array(
        *(when(has_conflicting_values(column), column) for column in value_cols)
    )
    return (
        lookup_join(log, duplicate_keys, key_col, "semi")
        .groupBy(*log.columns)
        .count()
        .groupBy(lit(table_name).alias("table_name"), col(key_col).alias("record_id"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            array_compact(differing_cols).alias("differing_columns"),
        )
    )


def register_column_profile(tables: Tables) -> DataFrame:
    """Profile every text column for completeness, exact distinct counts and most frequent value.

    ``distinct_folded`` ignores case and padding, so a gap between the two distinct counts indicates
    spelling variants. Each table is scanned once, and columns are identified by an integer index
    to keep the shuffle small.

    Values are pre-aggregated within slices of each table to collapse frequent ones. They are then
    repartitioned so that all variants of a value share a slice, where both distinct counts are
    computed.
    """
    profiled_columns, value_counts, total_cells = [], [], 0
    for table in SOURCE_TABLES:
        columns = [field.name for field in SCHEMAS[table] if field.dataType == TEXT]
        num_cells = tables[table].count() * len(columns)
        slice_counts = _count_values_by_slice(tables[table].select(*columns), num_cells)
        column_no = (col("place") + len(profiled_columns)).alias("column_no")
        value_counts.append(slice_counts.select(column_no, "value", "rows"))
        profiled_columns += [(table, column) for column in columns]
        total_cells += num_cells
    column_indexes = tables.risks.sparkSession.range(
        0, len(profiled_columns), 1, 1
    ).toDF("column_no")

    value, row_count = col("value"), col("rows")
    normalized = lower(trim(value))
    repartitioned = repartition_into_slices(
        union_by_name([column_indexes, *value_counts]),
        ["column_no", normalized],
        total_cells,
    )
    per_column = sum_by_key(
        [SLICE_COLUMN, "column_no", "value"], repartitioned
    ).groupBy("column_no")
    column_stats = per_column.agg(
        F.sum(row_count).alias("row_count"),
        _weighted_count_if(value.isNull()).alias("null_count"),
        _weighted_count_if(trim(value) == "").alias("blank_count"),
        count(value).alias("distinct_values"),
        count_distinct(SLICE_COLUMN, normalized).alias("distinct_folded"),
        F.max(char_length(value)).alias("max_length"),
    )
    # Aggregated separately, since combining it with the distinct count would sort every value.
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    top_values = per_column.agg(
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )
    profile = column_stats.join(top_values, "column_no")
    table_names, column_names = (lit(list(names)) for names in zip(*profiled_columns))
    return profile.select(
        table_names[col("column_no")].alias("table_name"),
        column_names[col("column_no")].alias("column_name"),
        *profile.columns[1:],
    )


def _count_values_by_slice(text_df: DataFrame, num_cells: int) -> DataFrame:
    """Count ``rows`` per slice, column position (``place``) and ``value``."""
    cell = posexplode(array(*text_df.columns)).alias("place", "value")
    exploded = repartition_into_slices(text_df, text_df.columns, num_cells).select(
        SLICE_COLUMN, cell
    )
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("rows"))
