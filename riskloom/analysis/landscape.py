"""Open risk distribution: unit-by-category matrix, heat map and category co-occurrence."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.operators.joins import lookup_join, with_register_match
from riskloom.operators.reshape import sum_by_key, sums
from riskloom.plans.links import map_to_business_units
from riskloom.plans.measures import risk_counts
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def unit_theme_matrix(tables: Tables, as_of: date) -> DataFrame:
    """Aggregate open risks by business unit and risk category, with subtotals and a grand total.

    Each application is pre-aggregated to one row per category and one across all categories, so
    applications can be counted at every grain without a distinct aggregate.
    """
    reduction = col("inherent_score").cast("long") - col("residual_score")
    application = col("application_id")
    category = col("risk_category")
    per_application = (
        tables.risks.where(rules.is_open_risk())
        .groupingSets([[application, category], [application]], application, category)
        .agg(
            (grouping(category) == 1).alias("all_themes"),
            count("*").alias("open_risks"),
            count_if(rules.is_high_risk()).alias("high_residual_risks"),
            count_if(col("target_treatment_date") < lit(as_of)).alias(
                "treatment_overdue"
            ),
            F.sum(reduction).alias("reduction"),
            count(reduction).alias("reduced_risks"),
        )
    )
    unit = col("business_unit")
    is_rollup = col("all_themes")
    grain = when(
        grouping(unit) == 1, when(is_rollup, "all").otherwise("theme")
    ).otherwise(when(is_rollup, "unit").otherwise("cell"))
    matrix = (
        with_register_match(
            per_application, tables.applications, "application_id", "business_unit"
        )
        .groupingSets(
            [[unit, category, is_rollup], [category, is_rollup]],
            unit,
            category,
            is_rollup,
        )
        .agg(
            grain.alias("grain"),
            *sums("open_risks"),
            count_if("known").alias("applications_with_risks"),
            *sums("high_residual_risks", "treatment_overdue"),
            try_divide(F.sum("reduction"), F.sum("reduced_risks")).alias(
                "avg_reduction"
            ),
        )
    )
    return matrix.select("grain", *matrix.drop("grain", "all_themes").columns)


def likelihood_impact_heatmap(tables: Tables) -> DataFrame:
    """Return the 5x5 grid of open risks for each non-null business unit, including empty cells."""
    axes = ("inherent_likelihood", "inherent_impact")
    scale_min, scale_max = policy.SCALE_RANGE
    risks = tables.risks.where(rules.is_open_risk())
    grid = tables.applications.select("business_unit").dropna().distinct()
    for axis in axes:
        risks = risks.where(col(axis).between(scale_min, scale_max))
        grid = grid.withColumn(axis, explode(sequence(lit(scale_min), lit(scale_max))))
    per_application = risks.groupBy("application_id", *axes).agg(*risk_counts())
    return sum_by_key(
        ["business_unit", *axes], grid, map_to_business_units(per_application, tables)
    ).select(
        "business_unit",
        *axes,
        col("total_risks").alias("open_risks"),
        "high_residual_risks",
        try_divide("residual_points", "scored_risks").alias("avg_residual_score"),
    )


def theme_cooccurrence(tables: Tables, min_support_pct: int = 1) -> DataFrame:
    """Find frequent pairs and triples of open risk categories across applications, with their lift.

    An itemset must occur in at least two applications and in ``min_support_pct`` percent of those
    with an open category. Infrequent categories are pruned first, as they cannot be in a frequent
    itemset, and applications with the same categories are grouped. The candidate count therefore
    depends on the few frequent categories, not on the number of risks or applications.
    """
    open_categories = tables.risks.where(rules.is_open_risk()).select(
        "application_id", "risk_category"
    )
    app_categories = materialized(open_categories.dropna().distinct())
    total_applications = app_categories.select(
        count_distinct("application_id")
    ).scalar()
    application_count = col("application_count")
    is_frequent = (application_count >= 2) & (
        application_count * 100 >= total_applications * min_support_pct
    )
    support = (application_count / total_applications).alias("support")

    category_counts = app_categories.groupBy("risk_category").agg(
        count("*").alias("application_count")
    )
    frequent_categories = category_counts.where(is_frequent).select(
        "risk_category", support
    )
    category_sets = (
        lookup_join(app_categories, frequent_categories, "risk_category", "inner")
        .groupBy("application_id")
        .agg(sort_array(collect_list(struct("risk_category", "support"))).alias("rest"))
        .groupBy("rest")
        .agg(
            count("*").alias("application_count"),
            F.slice("rest", 1, 0).alias("members"),
        )
    )
    pairs = _extend_combinations(_extend_combinations(category_sets))
    itemsets = (
        pairs.union(_extend_combinations(pairs))
        .groupBy("members")
        .agg(*sums("application_count"))
    )
    return itemsets.where(is_frequent).select(
        col("members.risk_category").alias("themes"),
        application_count,
        support,
        (support / _array_product(col("members.support"))).alias("lift"),
    )


def _extend_combinations(itemsets: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, adding it to ``members`` and keeping the items after it."""
    return itemsets.select("*", posexplode("rest").alias("place", "theme")).select(
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "application_count",
        array_append("members", col("theme")).alias("members"),
    )


def _array_product(factors: Column) -> Column:
    return aggregate(factors, lit(1.0), lambda acc, x: acc * x)
