"""Scoring expressions shared by the reports: threshold bands, exact ratios and weighted scores."""

from collections.abc import Iterable, Mapping
from dataclasses import fields

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

from riskloom.policy import ExposureWeights

SCORED_MEASURES = tuple(field.name for field in fields(ExposureWeights))


def label_by_threshold(
    value: Column, labels: Mapping[int, str | int], default: str | int
) -> Column:
    """Return the label of the highest threshold met. Null and lower values get ``default``."""
    max_threshold, *lower_thresholds = sorted(labels, reverse=True)
    label_expr = when(value >= max_threshold, labels[max_threshold])
    for threshold in lower_thresholds:
        label_expr = label_expr.when(value >= threshold, labels[threshold])
    return label_expr.otherwise(default)


def translate(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the value in a small constant mapping, returning null if there is no match."""
    map_expr = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_expr, value)


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers as ``decimal(5,2)``, rounded half up.

    Decimal division keeps ties such as 1.005 exact, which a double cannot. The result is null
    if the denominator is zero or the ratio overflows the type.
    """
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return quotient.try_cast("decimal(5,2)")


def weighted_score(
    weights: ExposureWeights, measures: Iterable[str] = SCORED_MEASURES
) -> Column:
    """Return the weighted sum of the given measure columns."""
    first, *rest = (col(measure) * getattr(weights, measure) for measure in measures)
    return sum(rest, first)
