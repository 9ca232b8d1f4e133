"""Incident analysis: SLA performance, recurrence, preceding test failures and spike detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    utc_date,
    utc_month,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import get_latest_records
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.reshape import sum_by_key
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.plans.links import with_application, with_control_application
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def get_latest_incidents(incidents: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest record per incident, with ``extra_aggs`` computed over all its records."""
    return get_latest_records(incidents, "incident_id", ["recorded_at"], **extra_aggs)


def resolution_micros() -> Column:
    """Return the resolution time in microseconds, or null if it is unknown or negative."""
    elapsed = unix_micros("resolved_at") - unix_micros("opened_at")
    return when(elapsed >= 0, elapsed)


def incident_sla_by_month(tables: Tables) -> DataFrame:
    """Return incident counts, SLA breach rate and exact median resolution time per unit-month."""
    dated_incidents = get_latest_incidents(tables.incidents).where(
        isnotnull("opened_at")
    )
    unit_month = struct("business_unit", utc_month("opened_at").alias("month_start"))
    incidents = materialized(
        with_application(dated_incidents, tables, "business_unit").select(
            unit_month.alias("unit_month"),
            "severity",
            "sla_breached",
            resolution_micros().alias("micros"),
        )
    )
    counts = incidents.groupBy("unit_month").agg(
        F.count("*").alias("total_incidents"),
        count_if(rules.is_severe_incident()).alias("high_severity_incidents"),
        count_if("sla_breached").alias("sla_breached_incidents"),
        try_divide(count_if("sla_breached"), F.count("sla_breached")).alias(
            "breach_rate"
        ),
    )
    medians = exact_medians(incidents, "unit_month", "micros")
    return counts.join(medians, "unit_month", "left").select(
        "unit_month.*",
        *counts.columns[1:],
        (col("median") / MICROS_PER_SECOND).alias("median_seconds"),
    )


def _get_earliest_open_times(incidents: DataFrame) -> DataFrame:
    """Return the earliest non-null ``opened_at`` for each (application, incident) pair."""
    return (
        incidents.dropna(subset=["application_id", "opened_at"])
        .groupBy("application_id", "incident_id")
        .agg(F.min("opened_at").alias("opened_at"))
    )


def incident_recurrence(tables: Tables, recurrence_threshold: int = 3) -> DataFrame:
    """Add the application's prior 30-day incident count and previous open time to each incident.

    Uses a sweep line to avoid a self-join. Each incident reads a running count when it opens, then
    increments it, and decrements it 30 days later. Reads sort before writes, so simultaneous
    incidents do not count each other and an incident exactly 30 days old is still counted.
    """

    def make_event(micros: Column, is_read: bool, delta: int) -> Column:
        return struct(
            micros.alias("at"),
            lit(not is_read).alias("writes"),
            lit(delta).alias("change"),
        )

    opened_micros = unix_micros("opened_at")
    expiry_micros = opened_micros + 30 * 24 * MICROS_PER_HOUR
    events = array(
        make_event(opened_micros, True, 0),
        make_event(opened_micros, False, 1),
        make_event(expiry_micros, False, -1),
    )
    timeline = (
        _get_earliest_open_times(tables.incidents)
        .select("*", inline(events))
        .withColumn("entered_at", when(col("change") == 1, col("opened_at")))
    )
    running_counts = with_running_totals_and_lags(
        timeline,
        keys=["application_id"],
        order=["at", "writes", "incident_id"],
        totals={"prior_30_days": "change"},
        previous={"previous_opened_at": "entered_at"},
    )
    return running_counts.where(~col("writes")).select(
        "application_id",
        "incident_id",
        "opened_at",
        "prior_30_days",
        "previous_opened_at",
        (col("prior_30_days") >= recurrence_threshold).alias("recurring"),
    )


def incidents_after_failed_tests(tables: Tables, lookback_days: int = 30) -> DataFrame:
    """Count the application's failed control tests in the lookback before each severe incident.

    To avoid a range join between incidents and tests, running totals are computed over a timeline
    with at most one row per application and day, then joined to incidents on their open date.
    """
    keys = ["application_id", "opened_date"]
    incidents = _get_earliest_open_times(
        tables.incidents.where(rules.is_severe_incident())
    ).select(
        "application_id", "incident_id", utc_date("opened_at").alias("opened_date")
    )
    incident_days = incidents.select(*keys, lit(1).alias("incidents"))
    timeline = sum_by_key(
        keys, _compute_warning_deltas(tables, lookback_days), incident_days
    )

    running_window = Window.partitionBy("application_id").orderBy("opened_date")
    failed_tests = F.sum("tests").over(running_window)
    last_failed_date = F.max(when(col("starts") > 0, date_sub("opened_date", 1))).over(
        running_window
    )
    failure_counts = timeline.select(
        *keys,
        "incidents",
        failed_tests.alias("failed_tests"),
        F.sum("controls").over(running_window).alias("failed_controls"),
        when(failed_tests > 0, last_failed_date).alias("last_failed_date"),
    )
    return lookup_join(
        incidents, failure_counts.where(col("incidents") > 0).drop("incidents"), keys
    )


def _compute_warning_deltas(tables: Tables, lookback_days: int) -> DataFrame:
    """Return count deltas for the days failed tests and controls enter and leave the lookback."""
    failures = (
        tables.control_tests.where(rules.has_result(policy.FAIL))
        .dropna(subset=["control_id", "test_date"])
        .groupBy("control_id", date_add("test_date", 1).alias("start"))
        .count()
    )
    start, test_count = col("start"), col("count")
    end = date_add(start, lookback_days)
    # Truncate a control's interval where its next one starts, so it is never counted twice in a day.
    control_end = least(
        end, lead(start).over(Window.partitionBy("control_id").orderBy(start))
    )

    def make_delta(
        day: Column, test_delta: Column, control_delta: int, start_count: int
    ) -> Column:
        return struct(
            day.alias("opened_date"),
            test_delta.alias("tests"),
            lit(control_delta).alias("controls"),
            lit(start_count).alias("starts"),
        )

    deltas = array(
        make_delta(start, test_count, 1, 1),
        make_delta(end, -test_count, 0, 0),
        make_delta(col("handover"), lit(0), -1, 0),
    )
    application_failures = with_control_application(
        failures.withColumn("handover", control_end), tables
    )
    return application_failures.select("application_id", inline(deltas))


def incident_spike_days(
    tables: Tables,
    baseline_days: int = 28,
    num_stddevs: int = 3,
    min_incidents: int = 5,
) -> DataFrame:
    """Find days when an application's incident count is a high outlier against its trailing mean.

    Days without incidents count as 0 but are not materialized. The comparison uses exact integer
    arithmetic, so a count exactly at the threshold is never flagged due to rounding error.
    """
    daily_counts = (
        tables.incidents.dropna(subset=["application_id", "opened_at"])
        .groupBy("application_id", utc_date("opened_at").alias("day"))
        .agg(count_distinct("incident_id").alias("incident_count"))
    )
    application_window = Window.partitionBy("application_id").orderBy(unix_date("day"))
    baseline_window = application_window.rangeBetween(-baseline_days, -1)
    count = col("incident_count").cast("decimal(15,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    scaled_stats = daily_counts.withColumns(
        {
            "total": total,
            "excess": count * baseline_days - total,
            "variance": sum_of_squares * baseline_days - total * total,
        }
    )
    excess = col("excess")
    variance = col("variance")
    is_spike = (excess > 0) & (excess * excess > variance * num_stddevs**2)
    return scaled_stats.where(is_spike & (count >= min_incidents)).select(
        *daily_counts.columns,
        (col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_stddev"),
    )
