"""Approximate distinct counts, percentiles and heavy hitters using mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
)

from riskloom.analysis.incidents import resolution_micros
from riskloom.functions.dates import MICROS_PER_SECOND
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import sums
from riskloom.plans.links import control_units, with_application
from riskloom.sources.tables import Tables

# 2^14 registers give a distinct count with a standard error of about 0.8%.
_SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def build_quarterly_coverage(tables: Tables) -> DataFrame:
    """Build test row counts and HyperLogLog sketches of tested controls per unit and quarter."""
    quarter = trunc("test_date", "quarter").alias("quarter")
    valid_tests_df = tables.control_tests.dropna(subset=["control_id", "test_date"])
    test_counts_df = valid_tests_df.groupBy("control_id", quarter).agg(
        count("*").alias("test_rows")
    )
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("control_id"), _SKETCH_PRECISION)
    return (
        lookup_join(test_counts_df, control_units(tables), "control_id")
        .groupBy("business_unit", "quarter")
        .agg(*sums("test_rows"), sketch.alias("controls"))
    )


def controls_tested(coverage_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct controls per unit, by quarter and overall (``all``)."""
    quarter = format_string("%04d-Q%d", year("quarter"), F.quarter("quarter"))
    estimate = hll_sketch_estimate(hll_union_agg("controls"))
    return (
        coverage_df.withColumn("period", explode(array(quarter, lit("all"))))
        .groupBy("business_unit", "period")
        .agg(*sums("test_rows"), estimate.alias("controls_tested"))
    )


def estimate_resolution_percentiles(tables: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times in seconds per business unit and severity."""
    seconds = floor(resolution_micros() / MICROS_PER_SECOND)
    resolved_df = tables.incidents.withColumn("seconds", seconds).where(
        isnotnull("seconds")
    )
    fractions = [percent / 100 for percent in _PERCENTILES]
    quantiles = percentile_approx("seconds", fractions, _PERCENTILE_ACCURACY)
    return (
        with_application(resolved_df, tables, "business_unit")
        .groupBy("business_unit", "severity")
        .agg(
            count("*").alias("resolved_rows"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def find_noisy_applications(tables: Tables, inverse_support: int = 200) -> DataFrame:
    """Find applications that account for at least ``1 / inverse_support`` of the incident rows.

    ``freqItems`` returns at most ``2 * inverse_support`` candidates, with no false negatives.
    Only the candidates are counted individually, so the incident rows are never shuffled.
    """
    incidents_df = tables.incidents.select("application_id").dropna()
    candidate_ids = incidents_df.freqItems(
        ["application_id"], support=0.5 / inverse_support
    ).first()[0]
    candidate_id = when(
        col("application_id").isin(candidate_ids), col("application_id")
    )
    row_count = col("estimated_rows")
    total_count = col("total_rows")
    return (
        incidents_df.groupBy(candidate_id.alias("application_id"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum(row_count).over(Window.partitionBy()))
        .where(
            isnotnull("application_id") & (row_count * inverse_support >= total_count)
        )
    )
