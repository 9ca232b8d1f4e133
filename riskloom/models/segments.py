"""Cluster applications into segments with similar risk profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.models.examples import to_weighted_examples
from riskloom.operators.reshape import sum_by_key
from riskloom.plans.measures import control_rollup
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

_COUNT_COLUMNS = ("open_risks", "high_risks", "failed_tests", "incident_count")
_KMEANS_SEEDS = (1, 2, 3)


def application_counts(tables: Tables) -> DataFrame:
    """Count open risks, high risks, failed tests and distinct incidents for every application."""
    risks_df = tables.risks.where(rules.is_open_risk()).select(
        "application_id",
        lit(1).alias("open_risks"),
        rules.is_high_risk().cast("int").alias("high_risks"),
    )
    tests_df = control_rollup(tables, "application_id").select(
        "application_id", F.col("failed_control_tests").alias("failed_tests")
    )
    incidents_df = tables.incidents.groupBy("application_id").agg(
        count_distinct("incident_id").alias("incident_count")
    )
    counts_df = sum_by_key("application_id", risks_df, tests_df, incidents_df)
    applications_df = tables.applications.select("application_id")
    return applications_df.join(counts_df, "application_id", "left").fillna(0)


def application_risk_segments(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Return each application's counts and k-means ``segment``, numbered from the lowest risk.

    Applications with identical counts are clustered as one weighted point. K-means runs with
    several seeds, and the model with the lowest training cost is used.
    """
    applications_df = materialized(application_counts(tables))
    features = _standardized_log_counts(applications_df)
    training_df = to_weighted_examples(
        applications_df.select(*_COUNT_COLUMNS)
    ).withColumn("features", features)
    if training_df.count() < 2:
        return applications_df.withColumn("segment", lit(1))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=40, tol=0.01
        ).fit(training_df)

    models = run_concurrently(training_df.sparkSession, fit_kmeans, _KMEANS_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    clusters_by_risk = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = array_position(lit(clusters_by_risk), F.col("prediction")).cast("int")
    clustered_df = best_model.transform(
        applications_df.withColumn("features", features)
    )
    return clustered_df.select(*applications_df.columns, segment.alias("segment"))


def _standardized_log_counts(applications_df: DataFrame) -> Column:
    """Build a vector of log counts, standardized to mean 0 and variance 1 across applications."""
    log_counts = [log1p(name) for name in _COUNT_COLUMNS]
    stats = applications_df.select(
        *(array(avg(col), stddev_pop(col)) for col in log_counts)
    ).first()
    standardized = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_counts, stats)
    ]
    return array_to_vector(array(*standardized))
