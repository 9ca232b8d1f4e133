"""Control test analysis: verdicts, recent results, schedule gaps, failure episodes and trends.

Tests are reduced to one row per day before any window function runs over a control's history.
This bounds each window partition by the number of days, regardless of the number of tests.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    trunc,
    when,
    year,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import days_since
from riskloom.functions.scoring import null_as_false, translate
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import sums
from riskloom.plans.controls import (
    rate_controls,
    result_counts,
    with_effectiveness_rating,
)
from riskloom.plans.links import with_risk
from riskloom.sources.tables import Tables

_VERDICT_COLUMNS = {
    "effective": policy.EFFECTIVE,
    "needs_attention": policy.NEEDS_ATTENTION,
    "ineffective": policy.INEFFECTIVE,
    "not_tested": policy.NOT_TESTED,
}


def control_verdict_breakdown(tables: Tables) -> DataFrame:
    """Return verdict counts and pooled pass rate by risk category, control type and key flag."""
    return (
        with_risk(rate_controls(tables), tables, "risk_category")
        .groupBy("risk_category", "control_type", "key_control")
        .agg(
            count("*").alias("total_controls"),
            *(
                count_if(col("control_effectiveness") == verdict).alias(name)
                for name, verdict in _VERDICT_COLUMNS.items()
            ),
            *sums("failed_samples"),
            rules.pass_rate_pct(F.sum("passed_tests"), F.sum("total_tests")).alias(
                "pass_rate_pct"
            ),
        )
    )


def recent_control_effectiveness(
    tables: Tables, as_of: date, months: int = 12
) -> DataFrame:
    """Compare each control's verdict over the last ``months`` months with its lifetime verdict.

    A control is ``recovered`` if its recent verdict is effective but its lifetime verdict is not.
    """
    start_date = add_months(lit(as_of), -months)
    is_recent = (col("test_date") >= start_date) & (col("test_date") < lit(as_of))
    counts = tables.control_tests.groupBy("control_id").agg(
        *result_counts(),
        count_if(is_recent).alias("recent_tests"),
        count_if(is_recent & rules.has_result(policy.PASS)).alias("recent_passed"),
        count_if(is_recent & rules.has_result(policy.FAIL)).alias("recent_failed"),
        count_if(is_recent & rules.has_result(policy.PARTIAL)).alias("recent_partial"),
    )
    controls = (
        tables.controls.select("control_id")
        .join(counts, "control_id", "left")
        .fillna(0)
    )
    total, failed, partial = map(
        col, ("recent_tests", "recent_failed", "recent_partial")
    )
    pass_rate = rules.pass_rate_pct(col("recent_passed"), total)
    recent_verdict = rules.control_verdict(total, failed, partial, pass_rate)
    lifetime_verdict = col("control_effectiveness")
    return with_effectiveness_rating(controls).select(
        "control_id",
        total,
        failed,
        partial,
        recent_verdict.alias("recent_verdict"),
        lifetime_verdict.alias("lifetime_verdict"),
        (
            (recent_verdict == policy.EFFECTIVE)
            & (lifetime_verdict != policy.EFFECTIVE)
        ).alias("recovered"),
    )


def control_test_schedule_gaps(tables: Tables, as_of: date) -> DataFrame:
    """Check whether each live control with a known test frequency is tested on schedule."""
    allowed_days = col("allowed_days")
    gap = col("gap")
    days_since_test = col("days_since_test")
    interval = translate(col("frequency"), policy.TEST_INTERVAL_DAYS).alias(
        "allowed_days"
    )
    live_controls = tables.controls.where(rules.is_live_control())
    scheduled_controls = live_controls.select("control_id", interval).dropna()
    previous_test_date = lag("test_date").over(
        Window.partitionBy("control_id").orderBy("test_date")
    )
    test_days = (
        tables.control_tests.where(col("test_date") <= lit(as_of))
        .select("control_id", "test_date")
        .distinct()
        .withColumn("gap", datediff("test_date", previous_test_date))
    )
    return (
        scheduled_controls.join(test_days, "control_id", "left")
        .groupBy("control_id", allowed_days)
        .agg(
            count("test_date").alias("test_days"),
            F.max(gap).alias("longest_gap_days"),
            count_if(gap > allowed_days).alias("late_gaps"),
            days_since(F.max("test_date"), as_of).alias("days_since_test"),
        )
        .withColumn("test_overdue", ~null_as_false(days_since_test <= allowed_days))
    )


def control_failure_episodes(tables: Tables) -> DataFrame:
    """Return each control's streaks of failing test days, with the recovery date if there is one.

    A day is failing if any test failed on it. Days with neither a pass nor a failure are ignored.
    """
    test_date = col("test_date")
    is_failing = col("failing")
    daily_results = (
        tables.control_tests.where(rules.has_result(policy.PASS, policy.FAIL))
        .dropna(subset=["control_id", "test_date"])
        .groupBy("control_id", test_date)
        .agg(bool_or(rules.has_result(policy.FAIL)).alias("failing"))
    )
    # Gaps and islands: a streak and the pass that ends it share the same count of prior passing days.
    control_window = Window.partitionBy("control_id").orderBy(test_date)
    preceding_window = control_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_results.withColumn("spell", count_if(~is_failing).over(preceding_window))
        .groupBy("control_id", "spell")
        .agg(
            F.min(test_date).alias("first_fail_date"),
            F.max(when(is_failing, test_date)).alias("last_fail_date"),
            count_if(is_failing).alias("failing_days"),
            F.max(when(~is_failing, test_date)).alias("recovered_date"),
        )
        .where(col("failing_days") > 0)
        .withColumn("days_to_recover", datediff("recovered_date", "first_fail_date"))
        .drop("spell")
    )


def monthly_pass_rate_trend(tables: Tables) -> DataFrame:
    """Return monthly, previous-month and rolling three-month pass rates per risk category."""
    month = trunc("test_date", "month").alias("month_start")
    dated_tests = tables.control_tests.where(isnotnull("test_date"))
    per_control = dated_tests.groupBy("control_id", month).agg(*result_counts())
    per_category = (
        lookup_join(
            per_control,
            with_risk(tables.controls, tables, "risk_category"),
            "control_id",
        )
        .groupBy("risk_category", "month_start")
        .agg(*sums("total_tests", "passed_tests", "failed_tests"))
    )
    month_index = year("month_start") * 12 + F.month("month_start")
    category_window = Window.partitionBy("risk_category").orderBy(month_index)
    rate_windows = {
        "pass_rate": category_window.rangeBetween(0, 0),
        "rolling_pass_rate": category_window.rangeBetween(-2, 0),
        "previous_pass_rate": category_window.rangeBetween(-1, -1),
    }
    return per_category.withColumns(
        {
            name: F.sum("passed_tests").over(window) / F.sum("total_tests").over(window)
            for name, window in rate_windows.items()
        }
    )
