"""Remediation backlog analyses: ageing, daily growth, and mislinked or missing actions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import days_since, utc_date
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name, sums
from riskloom.plans.actions import with_action_ageing, overdue_actions
from riskloom.plans.links import (
    actions_by_unit,
    filter_referenced_rows,
    with_application,
    with_risk,
)
from riskloom.sources.tables import Tables

# Count column for each ageing band, keyed by the band's lower bound in days overdue.
_BAND_COLUMNS = {1: "days_1_29", 30: "days_30_59", 60: "days_60_89", 90: "days_90_plus"}


def open_action_ageing(tables: Tables, as_of: date) -> DataFrame:
    """Return the ageing of each open action, flagging those marked Overdue but not past due."""
    aged_df = with_action_ageing(
        tables.issues_actions.where(rules.is_open_action()), as_of
    )
    has_conflict = (col("status") == "Overdue") & (
        col("ageing_band") == policy.NOT_OVERDUE
    )
    return aged_df.select(
        "action_id",
        "status",
        "severity",
        "due_date",
        "days_overdue",
        "ageing_band",
        "ageing_band_sort",
        "action_priority",
        has_conflict.alias("status_conflict"),
    )


def overdue_ageing_by_unit(tables: Tables, as_of: date) -> DataFrame:
    """Count overdue actions by business unit, source type and ageing band, each once per unit."""
    overdue_df = actions_by_unit(overdue_actions(tables.issues_actions, as_of), tables)
    return overdue_df.groupBy("business_unit", "source_type").agg(
        count("*").alias("overdue_actions"),
        *(
            count_if(col("ageing_band") == policy.AGEING_BANDS[min_days]).alias(
                col_name
            )
            for min_days, col_name in _BAND_COLUMNS.items()
        ),
        count_if(col("action_priority") == policy.ESCALATE).alias("to_escalate"),
        F.max("days_overdue").alias("oldest_days"),
    )


def overdue_backlog_by_day(
    tables: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Compute each business unit's daily overdue backlog, assuming open actions stay open.

    To avoid one row per action per day, each action contributes one delta when it becomes overdue
    and another when it enters the oldest ageing band. The backlog is their running total by date.
    """
    end_exclusive = lit(last_day + timedelta(days=1))

    def build_delta(
        day: Column, overdue: Column, new: Column, oldest: Column
    ) -> Column:
        clamped = greatest(least(day, end_exclusive), lit(first_day))
        return struct(
            clamped.alias("day"),
            overdue.alias("overdue"),
            new.alias("new"),
            oldest.alias("oldest"),
        )

    due_count, zero = col("count"), lit(0)
    overdue_from = date_add("due_date", 1)
    deltas = array(
        build_delta(lit(first_day), zero, zero, zero),
        build_delta(
            overdue_from,
            due_count,
            when(overdue_from >= lit(first_day), due_count),
            zero,
        ),
        build_delta(
            date_add("due_date", max(policy.AGEING_BANDS)), zero, zero, due_count
        ),
    )
    daily_deltas_df = (
        actions_by_unit(tables.issues_actions.where(rules.is_open_action()), tables)
        .groupBy("business_unit", "due_date")
        .count()
        .select("business_unit", inline(deltas))
        .where(col("day") < end_exclusive)
        .groupBy("business_unit", "day")
        .agg(*sums("overdue", "new", "oldest"))
    )
    unit_window = Window.partitionBy("business_unit").orderBy("day")
    intervals_df = daily_deltas_df.select(
        "business_unit",
        "new",
        col("day").alias("since"),
        date_sub(coalesce(lead("day").over(unit_window), end_exclusive), 1).alias(
            "until"
        ),
        F.sum("overdue").over(unit_window).alias("overdue_actions"),
        F.sum("oldest").over(unit_window).alias("overdue_90_plus"),
    )
    return intervals_df.withColumn("day", explode(sequence("since", "until"))).select(
        "business_unit",
        "day",
        "overdue_actions",
        when(col("day") == col("since"), col("new"))
        .otherwise(0)
        .alias("newly_overdue"),
        "overdue_90_plus",
    )


def find_mislinked_actions(actions_df: DataFrame, tables: Tables) -> DataFrame:
    """Return Control Test actions linked to a ``control_id``, with that control's business unit."""
    linked_tests_df = filter_referenced_rows(
        tables.control_tests, "test_id", actions_df, policy.TEST_SOURCE
    )
    test_ids_df = linked_tests_df.select(col("test_id").alias("control_id")).distinct()
    control_actions_df = lookup_join(
        _select_actions_with_control_id(actions_df),
        tables.controls,
        "control_id",
        "inner",
    )
    mislinked_df = lookup_join(control_actions_df, test_ids_df, "control_id", "anti")
    with_application_df = with_risk(mislinked_df, tables, "application_id")
    with_unit_df = with_application(with_application_df, tables, "business_unit")
    return with_unit_df.fillna({"business_unit": policy.FALLBACK_UNIT})


def control_action_link_repair(tables: Tables) -> DataFrame:
    """Propose a test and business unit for each Control Test action linked to a control.

    The proposed test is the control's latest failed or partial test on or before the due date.
    """
    join_keys = ["control_id", "due_date"]
    due_dates_df = _select_actions_with_control_id(tables.issues_actions).select(
        *join_keys
    )
    proposals_df = _find_latest_weak_tests(tables.control_tests, due_dates_df)
    return lookup_join(
        find_mislinked_actions(tables.issues_actions, tables), proposals_df, join_keys
    ).select(
        "action_id",
        "control_id",
        "proposed_test_id",
        "proposed_test_date",
        "business_unit",
    )


def _select_actions_with_control_id(actions_df: DataFrame) -> DataFrame:
    test_actions_df = actions_df.where(rules.has_source(policy.TEST_SOURCE))
    return test_actions_df.withColumnRenamed("linked_record_id", "control_id")


def _find_latest_weak_tests(
    control_tests_df: DataFrame, due_dates_df: DataFrame
) -> DataFrame:
    """As-of join due dates to failed or partial tests, using at most one row per control per day."""
    weak_tests_df = control_tests_df.where(
        rules.has_result(policy.FAIL, policy.PARTIAL)
    ).select("control_id", col("test_date").alias("due_date"), "test_id")
    timeline_df = (
        union_by_name(
            [weak_tests_df, due_dates_df.withColumn("is_deadline", lit(True))]
        )
        .dropna(subset=["control_id", "due_date"])
        .groupBy("control_id", "due_date")
        .agg(
            F.max("test_id").alias("test_id"),
            bool_or("is_deadline").alias("is_deadline"),
        )
    )
    control_window = Window.partitionBy("control_id").orderBy("due_date")
    test_date = when(isnotnull("test_id"), col("due_date"))
    latest_df = timeline_df.withColumns(
        {
            "proposed_test_id": last("test_id", ignorenulls=True).over(control_window),
            "proposed_test_date": F.max(test_date).over(control_window),
        }
    )
    return latest_df.where("is_deadline").drop("test_id", "is_deadline")


def findings_without_action(tables: Tables, as_of: date) -> DataFrame:
    """Find failed tests and severe incidents with no linked action of the matching source type."""

    def find_unmatched(
        finding_type: str, source_type: str, findings_df: DataFrame
    ) -> DataFrame:
        actions_df = tables.issues_actions.where(rules.has_source(source_type))
        linked_ids_df = actions_df.select(
            col("linked_record_id").alias("record_id")
        ).distinct()
        return (
            findings_df.toDF("record_id", "found_date")
            .groupBy("record_id")
            .agg(F.min("found_date").alias("found_date"))
            .join(linked_ids_df, "record_id", "anti")
            .select(lit(finding_type).alias("finding_type"), "*")
        )

    failed_tests_df = tables.control_tests.where(rules.has_result(policy.FAIL))
    severe_incidents_df = tables.incidents.where(rules.is_severe_incident())
    test_findings_df = failed_tests_df.select("test_id", "test_date")
    incident_findings_df = severe_incidents_df.select(
        "incident_id", utc_date("opened_at")
    )
    unmatched_dfs = [
        find_unmatched("Failed test", policy.TEST_SOURCE, test_findings_df),
        find_unmatched("Severe incident", policy.INCIDENT_SOURCE, incident_findings_df),
    ]
    return union_by_name(unmatched_dfs).withColumn(
        "age_days", days_since("found_date", as_of)
    )
