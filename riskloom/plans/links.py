"""Foreign key joins from test to control to risk to application, and from actions to records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    struct,
)

from riskloom import policy
from riskloom.functions.rules import has_source
from riskloom.operators.joins import lookup_join, filter_by_batch_keys
from riskloom.operators.reshape import repeat_rows, union_by_name
from riskloom.sources.schemas import id_column
from riskloom.sources.tables import Tables

# Composite key from an action to its linked record. The id alone does not identify the record.
LINK_COLUMNS = ("source_type", "linked_record_id")

_TRACEABLE_SOURCES = [policy.RISK_SOURCE, policy.TEST_SOURCE, policy.INCIDENT_SOURCE]
_FALLBACK_VALUES = {
    "business_unit": policy.FALLBACK_UNIT,
    "application_name": policy.FALLBACK_APPLICATION,
}


def with_application(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Left join the given application columns on ``application_id``; unmatched rows get nulls."""
    return lookup_join(
        df, tables.applications.select("application_id", *columns), "application_id"
    )


def with_risk(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Left join the given risk columns on ``risk_id``; unmatched rows get nulls."""
    return lookup_join(df, tables.risks.select("risk_id", *columns), "risk_id")


def with_control(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Left join the given control columns on ``control_id``; unmatched rows get nulls."""
    return lookup_join(df, tables.controls.select("control_id", *columns), "control_id")


def with_control_application(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``application_id`` by joining each row to its control and that control's risk."""
    with_risk_id_df = with_control(df, tables, "risk_id")
    return with_risk(with_risk_id_df, tables, "application_id").drop("risk_id")


def application_units(tables: Tables) -> DataFrame:
    """Return the ``application_id`` to ``business_unit`` mapping, excluding null units."""
    assigned_df = tables.applications.where(isnotnull("business_unit"))
    return assigned_df.select("application_id", "business_unit")


def map_to_business_units(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace ``application_id`` with ``business_unit``, dropping rows that have no unit."""
    return lookup_join(df, application_units(tables), "application_id", "inner").drop(
        "application_id"
    )


def control_units(tables: Tables) -> DataFrame:
    """Map ``control_id`` to ``business_unit``, so a large fact table needs only one join."""
    controls_df = with_risk(tables.controls, tables, "application_id")
    return with_application(controls_df, tables, "business_unit").select(
        "control_id", "business_unit"
    )


def filter_referenced_rows(
    df: DataFrame, id_col: str, actions_df: DataFrame, source_type: str
) -> DataFrame:
    """Return the rows referenced by at least one action of the given source type."""
    referenced_ids_df = actions_df.where(has_source(source_type)).select(
        col("linked_record_id").alias(id_col)
    )
    return filter_by_batch_keys(df, referenced_ids_df, id_col)


def get_linked_records(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the link key and ``application_id`` of each referenced risk, test and incident row.

    Each table is semi joined to the referenced ids first, keeping other rows out of the downstream
    joins. All three semi joins share one set of ids, which Spark computes once. A record whose id
    is referenced only under another source type passes this filter but matches no link key later.
    """
    is_traceable = col("source_type").isin(_TRACEABLE_SOURCES)
    referenced_ids_df = (
        actions_df.where(is_traceable).select("linked_record_id").distinct()
    )
    risks_df, tests_df, incidents_df = (
        lookup_join(
            tables[name],
            referenced_ids_df.toDF(id_column(name)),
            id_column(name),
            "semi",
        )
        for name in ("risks", "control_tests", "incidents")
    )
    sources = [
        (policy.RISK_SOURCE, "risk_id", risks_df),
        (policy.TEST_SOURCE, "test_id", with_control_application(tests_df, tables)),
        (policy.INCIDENT_SOURCE, "incident_id", incidents_df),
    ]
    return union_by_name(
        df.select(lit(source_type), id_col, "application_id").toDF(
            *LINK_COLUMNS, "application_id"
        )
        for source_type, id_col, df in sources
    )


def actions_by_unit(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per action and distinct linked business unit.

    ``matches`` counts the linked rows in that unit; an unmatched action counts as one match in the
    fallback unit. Reports use the count as a weight, which avoids join fan-out when a heavily
    duplicated record is referenced by many actions.
    """
    records_df = with_application(
        get_linked_records(actions_df, tables), tables, "business_unit"
    )
    fallback = {"business_unit": policy.FALLBACK_UNIT}
    grouped = records_df.fillna(fallback).groupBy(*LINK_COLUMNS, "business_unit")
    targets_df = grouped.agg(count("*").alias("matches"))
    return lookup_join(actions_df, targets_df, LINK_COLUMNS).fillna(
        {**fallback, "matches": 1}
    )


def actions_by_application(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Like ``actions_by_unit``, with one row per distinct unit and ``application_name``."""
    return _join_on_link(actions_df, _resolve_link_targets(actions_df, tables))


def attribute_actions(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the business unit and application to actions, with one output row per matching record.

    Control Test actions match on test id only, so those referencing a control id get the fallback
    values, as do actions with a source type other than Risk, Control Test or Incident PIR.
    """
    return _join_on_link(
        actions_df, repeat_rows(_resolve_link_targets(actions_df, tables), "matches")
    )


def _join_on_link(actions_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    keyed_df = actions_df.select("*", struct(*LINK_COLUMNS).alias("_link"))
    return lookup_join(keyed_df, targets_df, "_link", "inner").drop("_link")


def _resolve_link_targets(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Resolve each link key to its business units and application names, with ``matches`` counts.

    An id recorded against many applications skews the target side, which Spark can split across
    tasks only in an inner join. To allow one, the same aggregation also computes a total per link
    key and emits a fallback row for each key with no matching records.
    """
    link_key = struct(*LINK_COLUMNS).alias("_link")
    matches = col("matches")
    records_df = with_application(
        get_linked_records(actions_df, tables), tables, *_FALLBACK_VALUES
    )
    keyed_df = records_df.fillna(_FALLBACK_VALUES).select(
        link_key, *_FALLBACK_VALUES, lit(1).alias("record")
    )
    return (
        union_by_name([keyed_df, actions_df.select(link_key)])
        .groupingSets(
            [["_link", *_FALLBACK_VALUES], ["_link"]], "_link", *_FALLBACK_VALUES
        )
        .agg(count("record").alias("matches"), (grouping_id() > 0).alias("is_total"))
        .where(col("is_total") == (matches == 0))
        .select("_link", *_FALLBACK_VALUES, greatest(matches, lit(1)).alias("matches"))
        .fillna(_FALLBACK_VALUES)
    )
