"""Control effectiveness ratings derived from test history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskloom import policy
from riskloom.functions import rules
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import sums
from riskloom.plans.links import with_application
from riskloom.sources.tables import Tables

TEST_COUNT_COLUMNS = ("total_tests", "passed_tests", "failed_tests", "partial_tests")

_RISK_CONTEXT_COLUMNS = ("risk_title", "risk_category")
_APPLICATION_CONTEXT_COLUMNS = ("application_name", "business_unit", "criticality")


def result_counts() -> list[Column]:
    """Return ``TEST_COUNT_COLUMNS`` aggregates. Other or null results count only in the total."""
    return [
        count("*").alias("total_tests"),
        count_if(rules.has_result(policy.PASS)).alias("passed_tests"),
        count_if(rules.has_result(policy.FAIL)).alias("failed_tests"),
        count_if(rules.has_result(policy.PARTIAL)).alias("partial_tests"),
    ]


def control_test_summary(control_tests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate test counts, failed samples and latest test date per control. Duplicates count."""
    latest_test_date = F.max("test_date").alias("latest_test_date")
    return control_tests.groupBy("control_id").agg(
        *result_counts(), *sums("failed_samples"), latest_test_date, *extra_aggs
    )


def with_effectiveness_rating(test_counts: DataFrame) -> DataFrame:
    """Add ``pass_rate_pct`` and ``control_effectiveness``, derived from ``TEST_COUNT_COLUMNS``."""
    total, passed, failed, partial = map(col, TEST_COUNT_COLUMNS)
    rating = rules.control_verdict(total, failed, partial, col("pass_rate_pct"))
    with_pass_rate = test_counts.withColumn(
        "pass_rate_pct", rules.pass_rate_pct(passed, total)
    )
    return with_pass_rate.withColumn("control_effectiveness", rating)


def rate_controls(tables: Tables, test_summary: DataFrame | None = None) -> DataFrame:
    """Return every control, including retired ones, with its test summary and rating.

    Tests are aggregated before the join, so a heavily tested control does not skew it.
    Pass a precomputed ``control_test_summary`` to avoid rescanning the test log.
    """
    if test_summary is None:
        test_summary = control_test_summary(tables.control_tests)
    joined = tables.controls.join(test_summary, "control_id", "left")
    return with_effectiveness_rating(
        joined.fillna(0, [*TEST_COUNT_COLUMNS, "failed_samples"])
    )


def with_risk_context(controls: DataFrame, tables: Tables) -> DataFrame:
    """Add each control's risk and application attributes after ``control_id`` and ``risk_id``."""
    risks = tables.risks.select("risk_id", "application_id", *_RISK_CONTEXT_COLUMNS)
    risk_context = with_application(risks, tables, *_APPLICATION_CONTEXT_COLUMNS)
    id_columns = ("control_id", "risk_id")
    return lookup_join(controls, risk_context, "risk_id").select(
        *id_columns,
        *_RISK_CONTEXT_COLUMNS,
        *_APPLICATION_CONTEXT_COLUMNS,
        *(name for name in controls.columns if name not in id_columns),
    )


def control_effectiveness(
    tables: Tables, test_summary: DataFrame | None = None
) -> DataFrame:
    """Return every control with its risk and application, test counts, pass rate and rating."""
    return with_risk_context(rate_controls(tables, test_summary), tables)
