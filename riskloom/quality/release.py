"""Publish a business unit's scorecard only if its source data passes the quality gate."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from riskloom import policy
from riskloom.functions import rules
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.plans.checks import quality_rules
from riskloom.plans.executive import executive_summary_ranked
from riskloom.plans.links import actions_by_unit, control_units, with_application
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def run_unit_quality_checks(tables: Tables, as_of: date) -> DataFrame:
    """Return a row per quality rule and checked record, with its unit and a ``failed`` flag.

    Records without a unit go to the fallback unit. An action counts in every unit it maps to.
    """
    risks = with_application(tables.risks, tables, "business_unit")
    overdue = tables.issues_actions.where(rules.is_overdue_action(as_of))
    records_by_source = {
        "Risks": risks,
        "Controls": control_units(tables),
        "Applications": tables.applications.where(rules.is_critical_application()),
        "Risks / Controls": risks.where(rules.is_high_risk()),
        "Issues_Actions": actions_by_unit(overdue, tables),
    }
    checks = []
    for rule in quality_rules(as_of):
        violations = rule.offenders(tables)
        (id_col,) = violations.columns
        flagged = violations.withColumn("failed", lit(True))
        checks.append(
            records_by_source[rule.source_table]
            .join(flagged, id_col, "left")
            .select(
                coalesce("business_unit", lit(policy.FALLBACK_UNIT)).alias(
                    "business_unit"
                ),
                lit(rule.issue_type).alias("issue_type"),
                col(id_col).alias("record_id"),
                isnotnull("failed").alias("failed"),
            )
        )
    return union_by_name(checks)


def release_scorecard(
    tables: Tables, output_dir: str, as_of: date, max_failure_rate: float
) -> DataFrame:
    """Overwrite the ``released_units`` and ``held_units`` tables, and the latter's ``failed_checks``.

    A unit is held if its check failure rate exceeds ``max_failure_rate``. RAG statuses are assigned
    before any unit is held, so a status never depends on another unit's data quality. Returns the
    released and held units as written.
    """
    if not 0 <= max_failure_rate <= 1:
        raise ValueError(
            f"the allowed share must lie between 0 and 1, not {max_failure_rate}"
        )
    checks = materialized(run_unit_quality_checks(tables, as_of))
    check_counts = checks.groupBy("business_unit").agg(
        count("*").alias("total_checks"), count_if("failed").alias("failed_checks")
    )
    max_failures = col("total_checks") * lit(Decimal(str(max_failure_rate)))
    units = materialized(
        executive_summary_ranked(tables, as_of)
        .join(check_counts, "business_unit", "left")
        .fillna(0, ["total_checks", "failed_checks"])
        .select(
            *check_counts.columns,
            (col("failed_checks") <= max_failures).alias("released"),
            "risk_exposure_score",
            "executive_rag",
        )
    )
    held_units = units.where(~col("released"))
    failed_checks = lookup_join(
        checks.where("failed").drop("failed"), held_units, "business_unit", "semi"
    )
    output_tables = TableSet(units.sparkSession, output_dir).replace(
        {
            "released_units": units.where("released"),
            "held_units": held_units,
            "failed_checks": failed_checks,
        }
    )
    return output_tables["released_units"].union(output_tables["held_units"])
