"""Entry points for estimates and samples. Each loads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.estimates import sampling, sketches
from riskloom.sources.stored import SnapshotTable
from riskloom.sources.tables import load_tables
from riskloom.sources.workspace import new_shared_path


def approx_controls_tested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quarterly coverage sketches and use them to estimate distinct controls tested."""
    coverage_df = sketches.build_quarterly_coverage(load_tables(spark, data_dir))
    table = SnapshotTable(spark, output_dir or new_shared_path(spark, "test-coverage"))
    return sketches.controls_tested(table.replace(coverage_df))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incident resolution time percentiles for each business unit and severity."""
    return sketches.estimate_resolution_percentiles(load_tables(spark, data_dir))


def approx_noisy_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that each account for at least 0.5 percent of all incidents."""
    return sketches.find_noisy_applications(load_tables(spark, data_dir))


def audit_test_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of 25 tests per business unit and test result."""
    return sampling.audit_test_sample(load_tables(spark, data_dir), seed=seed)
