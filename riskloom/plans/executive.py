"""The executive summary: an exposure score and red/amber/green (RAG) status per business unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import Day
from riskloom.functions.scoring import weighted_score
from riskloom.operators.ranking import order_by_score_desc, label_terciles
from riskloom.operators.reshape import sum_by_key, union_by_name
from riskloom.plans import measures
from riskloom.plans.links import (
    actions_by_unit,
    application_units,
    map_to_business_units,
)
from riskloom.policy import ExposureWeights, RagThresholds
from riskloom.sources.tables import Tables


def business_units(applications: DataFrame) -> DataFrame:
    """Return the applications' distinct units plus the fallback unit, regardless of activity."""
    fallback = applications.sparkSession.range(0, 1, 1, 1).select(
        lit(policy.FALLBACK_UNIT)
    )
    return applications.select("business_unit").union(fallback).distinct()


def unit_register_rollup(
    tables: Tables, test_summary: DataFrame | None = None
) -> DataFrame:
    """Aggregate measures per unit for its open risks and for the controls of all its risks.

    Both are pre-aggregated per application, so a single join maps them to business units.
    """
    open_risks = (
        tables.risks.where(rules.is_open_risk())
        .groupBy("application_id")
        .agg(lit(1).alias("applications_with_risks"), *measures.risk_counts())
    )
    controls = measures.control_rollup(tables, "application_id", test_summary)
    per_application = union_by_name([open_risks, controls])
    with_units = per_application.join(application_units(tables), "application_id")
    return sum_by_key("business_unit", with_units.drop("application_id"))


def unit_incident_rollup(tables: Tables) -> DataFrame:
    """Count each unit's distinct incidents, and its log rows that are severe or breached the SLA."""
    return (
        map_to_business_units(tables.incidents, tables)
        .groupBy("business_unit")
        .agg(
            count_distinct("incident_id").alias("total_incidents"),
            count_if(rules.is_severe_incident()).alias("high_severity_incidents"),
            count_if("sla_breached").alias("sla_breached_incidents"),
        )
    )


def unit_action_rollup(
    open_actions: DataFrame, as_of: Day, *group_by: str
) -> DataFrame:
    """Count distinct actions and overdue matches per unit, from open rows of ``actions_by_unit``.

    ``group_by`` lists any additional action columns to group by.
    """
    overdue_matches = when(rules.is_overdue_action(as_of), col("matches")).otherwise(0)
    return open_actions.groupBy("business_unit", *group_by).agg(
        count("*").alias("open_actions"),
        F.sum(overdue_matches).alias("overdue_actions"),
    )


def undated_unit_rollups(
    tables: Tables, test_summary: DataFrame | None = None
) -> list[DataFrame]:
    """Return the scorecard inputs that do not depend on the reporting date."""
    units = business_units(tables.applications)
    return [
        units,
        unit_register_rollup(tables, test_summary),
        unit_incident_rollup(tables),
    ]


def unit_scorecard(*rollups: DataFrame) -> DataFrame:
    """Combine the unit list and the four rollups into twelve measures; missing ones are 0."""
    mean_score = when(col("scored_risks") > 0, measures.mean_residual_score())
    return sum_by_key("business_unit", *rollups).select(
        "business_unit",
        "applications_with_risks",
        "total_risks",
        "high_residual_risks",
        mean_score.otherwise(lit(0).cast("decimal(5,2)")).alias("avg_residual_score"),
        *measures.CONTROL_MEASURES,
        "total_incidents",
        "high_severity_incidents",
        "sla_breached_incidents",
        *measures.ACTION_MEASURES,
    )


def with_exposure_score(
    scorecard: DataFrame, weights: ExposureWeights = policy.DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``risk_exposure_score``. Partial tests and SLA breaches are reported but not scored."""
    return scorecard.withColumn("risk_exposure_score", weighted_score(weights))


def with_threshold_rag(
    scored: DataFrame, thresholds: RagThresholds = policy.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``executive_rag`` by comparing the exposure score with fixed thresholds."""
    rag_status = rules.absolute_rag(col("risk_exposure_score"), thresholds)
    return scored.withColumn("executive_rag", rag_status)


def with_relative_rag(scored: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``executive_rag`` by exposure score tercile, so at least one unit is always red."""
    order = order_by_score_desc("risk_exposure_score", "business_unit")
    return scored.withColumn(
        "executive_rag", label_terciles(order, policy.RAG_COLOURS, within)
    )


def executive_summary(
    tables: Tables,
    as_of: Day,
    thresholds: RagThresholds = policy.DEFAULT_THRESHOLDS,
    weights: ExposureWeights = policy.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return twelve measures, an exposure score and a threshold-based RAG status per business unit.

    Risks, controls and incidents that do not map to a unit are excluded; only actions have a
    fallback unit.
    """
    open_actions = actions_by_unit(
        tables.issues_actions.where(rules.is_open_action()), tables
    )
    rollups = [*undated_unit_rollups(tables), unit_action_rollup(open_actions, as_of)]
    return with_threshold_rag(
        with_exposure_score(unit_scorecard(*rollups), weights), thresholds
    )


def executive_summary_ranked(
    tables: Tables, as_of: Day, weights: ExposureWeights = policy.DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the executive summary with RAG by tercile, which separates units at any data volume."""
    return with_relative_rag(executive_summary(tables, as_of, weights=weights))
