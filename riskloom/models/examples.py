"""Preparing examples for a learner."""

from pyspark.sql import DataFrame

from riskloom.sources.workspace import materialized


def to_weighted_examples(examples: DataFrame) -> DataFrame:
    """The distinct examples with their ``count``, computed once and sorted so that fits repeat.

    A learner's passes then cost the number of distinct combinations, not the number of records.
    """
    merged = examples.groupBy(*examples.columns).count()
    return materialized(merged.sortWithinPartitions(*examples.columns))
