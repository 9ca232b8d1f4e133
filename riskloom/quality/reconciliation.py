"""Reconcile the executive summary with its sources to measure the impact of data quality issues."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.scoring import SCORED_MEASURES
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.plans.executive import executive_summary
from riskloom.plans.links import actions_by_unit, application_units, control_units
from riskloom.plans.shared import with_filtered_scoring_logs
from riskloom.sources.tables import Tables


def unit_report_reconciliation(tables: Tables, as_of: date) -> DataFrame:
    """Count the source rows that the executive summary drops or double-counts, per scored measure.

    Both counts are derived from the source tables rather than from the summary, so
    ``reported_count = source_count - dropped + counted_again`` is an independent check.
    """

    def count_source_and_dropped(
        measure: str, counts: DataFrame, unit_lookup: DataFrame
    ) -> DataFrame:
        return counts.join(unit_lookup, unit_lookup.columns[0], "left").select(
            lit(measure).alias("measure"),
            col("count").alias("source_count"),
            when(isnull("business_unit"), col("count")).alias("dropped"),
        )

    overdue = tables.issues_actions.where(rules.is_overdue_action(as_of))
    tables = with_filtered_scoring_logs(tables, overdue)
    high_risk_counts = (
        tables.risks.where(rules.is_high_risk()).groupBy("application_id").count()
    )
    failed_test_counts = (
        tables.control_tests.where(rules.has_result(policy.FAIL))
        .groupBy("control_id")
        .count()
    )
    severe_incident_counts = (
        tables.incidents.where(rules.is_severe_incident())
        .groupBy("application_id")
        .count()
    )
    all_matches = actions_by_unit(overdue, tables).select(
        col("matches").alias("counted_again")
    )
    first_matches = overdue.select(
        lit(1).alias("source_count"), lit(-1).alias("counted_again")
    )
    action_counts = union_by_name([all_matches, first_matches]).withColumn(
        "measure", lit("overdue_actions")
    )
    fallback_count = when(
        col("business_unit") == policy.FALLBACK_UNIT, col("reported_count")
    )
    reported_counts = (
        executive_summary(tables, as_of)
        .unpivot("business_unit", list(SCORED_MEASURES), "measure", "reported_count")
        .select("measure", "reported_count", fallback_count.alias("in_fallback"))
    )
    totals = sum_by_key(
        "measure",
        count_source_and_dropped(
            "high_residual_risks", high_risk_counts, application_units(tables)
        ),
        count_source_and_dropped(
            "failed_control_tests", failed_test_counts, control_units(tables)
        ),
        count_source_and_dropped(
            "high_severity_incidents", severe_incident_counts, application_units(tables)
        ),
        action_counts,
        reported_counts,
    )
    return totals.select(
        "measure",
        "source_count",
        "reported_count",
        "dropped",
        "counted_again",
        "in_fallback",
    )
