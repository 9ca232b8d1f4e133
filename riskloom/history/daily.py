"""Point-in-time exposure of each business unit at the start of every day in a period.

Instead of running a report per day, each record is converted to a few deltas, each adjusting one
unit's measures from a given day onward. A day's measures are the cumulative sum of those deltas,
so cost scales with the number of changes rather than records times days. Changes and log entries
are first reduced to one row per key and day, so the number of days bounds every window partition
and the fan-out of every join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
)

from riskloom import policy
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.functions.dates import explode_date_range, utc_date
from riskloom.functions.scoring import SCORED_MEASURES
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import CHANGE_ORDER
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.plans.executive import (
    business_units,
    with_exposure_score,
    with_relative_rag,
)
from riskloom.plans.links import (
    LINK_COLUMNS,
    filter_referenced_rows,
    map_to_business_units,
    with_control,
)
from riskloom.sources.stored import UpsertTable
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


@dataclass(frozen=True)
class _ReportingPeriod:
    first_day: date
    last_day: date

    def dated(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add ``day``, the period's first day starting after the timestamp; drop rows with none."""
        day = greatest(date_add(utc_date(timestamp_col), 1), lit(self.first_day))
        return df.withColumn("day", day).where(col("day") <= lit(self.last_day))

    def states(
        self, snapshot: DataFrame, updates: DataFrame, key: str, *columns: str
    ) -> DataFrame:
        """Return each record's versions, valid from ``day`` up to but excluding ``until``."""
        changes = union_by_name([updates, snapshot.withColumn("is_delete", lit(False))])
        exclusive_end = lit(self.last_day + timedelta(days=1))
        return (
            self.dated(changes, "changed_at")
            .groupBy(key, "day")
            .agg(F.max(struct(*CHANGE_ORDER, "is_delete", *columns)).alias("state"))
            .withColumn(
                "next_day", lead("day").over(Window.partitionBy(key).orderBy("day"))
            )
            .select(
                key,
                "day",
                coalesce("next_day", exclusive_end).alias("until"),
                "state.*",
            )
            .where(~col("is_delete"))
            .drop(*CHANGE_ORDER, "is_delete")
        )

    def arrivals(self, log: DataFrame, *keys: str) -> DataFrame:
        """Count log entries by key and by the ``day`` on which they take effect."""
        return self.dated(log, "recorded_at").groupBy(*keys, "day").count()


def daily_exposure(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return each unit's scored measures, score and RAG status at the start of each UTC day.

    Changes take effect from ``changed_at`` and log entries from ``recorded_at``. When a risk moves
    to another application, its tests and actions are reattributed with it.
    """
    if last_day < first_day:
        raise ValueError(
            f"the last day, {last_day}, lies before the first, {first_day}"
        )
    period = _ReportingPeriod(first_day, last_day)
    risk_columns = ("risk_id", "application_id", "risk_status", "residual_score")
    open_actions = period.states(
        tables.issues_actions,
        tables.action_updates,
        "action_id",
        *LINK_COLUMNS,
        "status",
        "due_date",
    ).where(rules.is_open_action() & isnotnull("due_date"))
    overdue_intervals = open_actions.withColumn(
        "day", greatest("day", date_add("due_date", 1))
    )
    risks, overdue = run_concurrently(
        tables.risks.sparkSession,
        materialized,
        [
            map_to_business_units(
                period.states(tables.risks, tables.risk_updates, *risk_columns), tables
            ),
            overdue_intervals.where(col("day") < col("until"))
            .groupBy(*LINK_COLUMNS, "day", "until")
            .count(),
        ],
    )

    high_risks = risks.where(rules.is_high_risk()).withColumn("count", lit(1))
    failed_tests = period.arrivals(
        tables.control_tests.where(rules.has_result(policy.FAIL)), "control_id"
    )
    severe_incidents = period.arrivals(
        tables.incidents.where(rules.is_severe_incident()), "application_id"
    )
    link_deltas = _compute_link_deltas(tables, period, risks, overdue)
    deltas_by_measure = {
        "high_residual_risks": _intervals_to_deltas(high_risks),
        "failed_control_tests": _restrict_to_intervals(
            with_control(failed_tests, tables, "risk_id"), risks, ["risk_id"]
        ),
        "overdue_actions": union_by_name(
            [
                _assign_fallback_unit(_intervals_to_deltas(overdue)),
                _restrict_to_intervals(link_deltas, overdue, LINK_COLUMNS),
            ]
        ),
        "high_severity_incidents": map_to_business_units(severe_incidents, tables),
    }
    date_spine = business_units(tables.applications).withColumn(
        "day", explode_date_range(first_day, last_day)
    )
    measure_deltas = (
        df.select("business_unit", "day", col("count").alias(measure))
        for measure, df in deltas_by_measure.items()
    )
    running_window = Window.partitionBy("business_unit").orderBy("day")
    daily_deltas = sum_by_key(
        ["business_unit", "day"], date_spine, *measure_deltas
    ).where(col("day") <= last_day)
    daily_measures = daily_deltas.select(
        "day",
        "business_unit",
        *(F.sum(name).over(running_window).alias(name) for name in SCORED_MEASURES),
    )
    return with_relative_rag(with_exposure_score(daily_measures), within=["day"])


def write_daily_exposure(
    tables: Tables, output_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite only this date range in the stored history and return its stored rows."""
    exposure = daily_exposure(tables, first_day, last_day)
    history = UpsertTable(
        exposure.sparkSession, output_dir, exposure.schema, ["day", "business_unit"]
    )
    in_period = col("day").between(first_day, last_day)
    history.merge(
        f"{last_day}.{uuid4().hex[:8]}", exposure, remove=history.read(where=in_period)
    )
    return history.read(where=in_period)


def _compute_link_deltas(
    tables: Tables, period: _ReportingPeriod, risks: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return the unit attribution deltas for one action per link, starting in the fallback unit."""

    def count_duplicate_entries(
        entry_counts: DataFrame, id_col: str
    ) -> list[DataFrame]:
        first_entry_offset = entry_counts.groupBy(id_col).agg(
            F.min("day").alias("day"), lit(-1).alias("count")
        )
        return [
            _assign_fallback_unit(entry_counts),
            _assign_fallback_unit(first_entry_offset),
        ]

    def reassign_from_fallback(deltas: DataFrame) -> list[DataFrame]:
        return [
            deltas,
            _assign_fallback_unit(deltas).withColumn("count", -col("count")),
        ]

    def count_referenced_entries(
        log: DataFrame, id_col: str, parent_id_col: str, source: str
    ) -> DataFrame:
        return period.arrivals(
            filter_referenced_rows(log, id_col, actions, source), id_col, parent_id_col
        )

    tests = count_referenced_entries(
        tables.control_tests, "test_id", "control_id", policy.TEST_SOURCE
    )
    incidents = count_referenced_entries(
        tables.incidents, "incident_id", "application_id", policy.INCIDENT_SOURCE
    )
    tests, incidents = run_concurrently(
        risks.sparkSession,
        materialized,
        [with_control(tests, tables, "risk_id"), incidents],
    )
    deltas_by_source = {
        (policy.RISK_SOURCE, "risk_id"): reassign_from_fallback(
            _intervals_to_deltas(risks.withColumn("count", lit(1)))
        ),
        (policy.TEST_SOURCE, "test_id"): [
            *count_duplicate_entries(tests, "test_id"),
            *reassign_from_fallback(_restrict_to_intervals(tests, risks, ["risk_id"])),
        ],
        (policy.INCIDENT_SOURCE, "incident_id"): [
            *count_duplicate_entries(incidents, "incident_id"),
            *reassign_from_fallback(map_to_business_units(incidents, tables)),
        ],
    }
    delta_columns = ("business_unit", "day", "count")
    return sum_by_key(
        [*LINK_COLUMNS, "business_unit", "day"],
        *(
            df.select(lit(source), id_col, *delta_columns).toDF(
                *LINK_COLUMNS, *delta_columns
            )
            for (source, id_col), dfs in deltas_by_source.items()
            for df in dfs
        ),
    ).where(col("count") != 0)


def _intervals_to_deltas(intervals: DataFrame) -> DataFrame:
    """Convert each non-empty interval to deltas: +``count`` on ``day``, -``count`` on ``until``."""

    def build_delta(day_col: str, count: Column) -> Column:
        return struct(col(day_col).alias("day"), count.alias("count"))

    boundary_deltas = array(
        build_delta("day", col("count")), build_delta("until", -col("count"))
    )
    non_empty = intervals.where(col("day") < col("until"))
    return non_empty.select(
        *intervals.drop("day", "until", "count").columns, inline(boundary_deltas)
    )


def _restrict_to_intervals(
    deltas: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply deltas only within each matching interval, weighted by its ``count`` if it has one."""
    weight = col("count") if "count" in intervals.columns else lit(1)
    intervals = intervals.withColumns({"since": col("day"), "weight": weight}).drop(
        "day", "count"
    )
    adjusted_columns = {
        "day": greatest("day", "since"),
        "count": col("count") * col("weight"),
    }
    return _intervals_to_deltas(
        lookup_join(deltas, intervals, keys, "inner").withColumns(adjusted_columns)
    )


def _assign_fallback_unit(deltas: DataFrame) -> DataFrame:
    return deltas.withColumn("business_unit", lit(policy.FALLBACK_UNIT))
