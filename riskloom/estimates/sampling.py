"""Stratified sampling of control tests for auditors to re-perform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from riskloom import policy
from riskloom.functions.rules import has_result
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import get_top_k_per_group
from riskloom.plans.links import control_units
from riskloom.sources.tables import Tables


def audit_test_sample(
    tables: Tables, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample distinct tests per business unit and test result, with their sampling weights.

    Selecting the lowest seeded hashes gives every test in a stratum the same probability, and
    makes the sample deterministic for the same data and seed.
    """
    strata_cols = ["business_unit", "test_result"]
    performed_df = tables.control_tests.where(
        has_result(policy.PASS, policy.FAIL, policy.PARTIAL)
    )
    # A shuffle hash join streams the tests, so no task has to buffer and sort a skewed control_id.
    units_df = control_units(tables).dropna().hint("shuffle_hash")
    tests_df = lookup_join(performed_df, units_df, "control_id", "inner").select(
        *strata_cols, "test_id"
    )
    hash_order = [xxhash64(lit(seed), *strata_cols, "test_id"), "test_id"]
    row_count = tables.control_tests.count()
    sample_df = get_top_k_per_group(
        tests_df,
        strata_cols,
        hash_order,
        per_stratum,
        spread_by="test_id",
        size=row_count,
        distinct=True,
    )
    population = col("group_size")
    return sample_df.select(
        *strata_cols,
        "test_id",
        population.alias("population"),
        (population / least(population, lit(per_stratum))).alias("weight"),
    )
