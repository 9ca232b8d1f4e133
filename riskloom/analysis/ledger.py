"""Record-level attribution of each business unit's exposure score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom import policy
from riskloom.functions import rules
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.plans.links import actions_by_unit, control_units, map_to_business_units
from riskloom.policy import ExposureWeights
from riskloom.sources.tables import Tables


def exposure_ledger(
    tables: Tables, as_of: date, weights: ExposureWeights = policy.DEFAULT_WEIGHTS
) -> DataFrame:
    """Return one row per unit, scored measure and record; ``points`` sum to the unit's score.

    ``times_counted`` exceeds 1 for duplicated records and for actions that reference them. An id
    with conflicting records may appear under several units.
    """
    high_risks = map_to_business_units(tables.risks.where(rules.is_high_risk()), tables)
    failed_tests = tables.control_tests.where(rules.has_result(policy.FAIL))
    failed_tests_with_unit = lookup_join(
        failed_tests, control_units(tables).dropna(), "control_id", "inner"
    )
    severe_incidents = map_to_business_units(
        tables.incidents.where(rules.is_severe_incident()), tables
    )
    overdue_actions = actions_by_unit(
        tables.issues_actions.where(rules.is_overdue_action(as_of)), tables
    )
    counts_by_measure = {
        "high_residual_risks": high_risks.select(
            "business_unit", "risk_id", lit(1).cast("long")
        ),
        "failed_control_tests": failed_tests_with_unit.groupBy(
            "business_unit", "test_id"
        ).count(),
        "high_severity_incidents": severe_incidents.groupBy(
            "business_unit", "incident_id"
        ).count(),
        "overdue_actions": overdue_actions.select(
            "business_unit", "action_id", "matches"
        ),
    }
    return union_by_name(
        records.toDF("business_unit", "record_id", "times_counted").select(
            "business_unit",
            lit(measure).alias("measure"),
            "record_id",
            "times_counted",
            (col("times_counted") * getattr(weights, measure)).alias("points"),
        )
        for measure, records in counts_by_measure.items()
    )
