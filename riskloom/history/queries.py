"""Entry points that run the history and movement reports on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.history import actions, daily, exits, movement, risks
from riskloom.policy import NEXT_REPORTING_DATE, REPORTING_DATE
from riskloom.sources.stored import SnapshotTable
from riskloom.sources.tables import load_tables
from riskloom.sources.workspace import new_shared_path

CUTOFF_DATES = (date(2026, 7, 1), date(2026, 8, 1), NEXT_REPORTING_DATE)


def risk_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each risk's score, status and owner."""
    history = SnapshotTable(spark, output_dir or new_shared_path(spark, "risk-history"))
    return history.replace(risks.risk_history_versions(load_tables(spark, data_dir)))


def high_risks_point_in_time(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = CUTOFF_DATES
) -> DataFrame:
    """Count each unit's high risks at past month ends, both actual and as known at the time."""
    return risks.high_risks_point_in_time(load_tables(spark, data_dir), dates)


def daily_exposure_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = REPORTING_DATE,
    last_day: date = NEXT_REPORTING_DATE,
) -> DataFrame:
    """Write each unit's point-in-time score and RAG status for every day in the period."""
    output_dir = output_dir or new_shared_path(spark, "exposure-history")
    return daily.write_daily_exposure(
        load_tables(spark, data_dir), output_dir, first_day, last_day
    )


def risk_rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk rating transitions since the snapshot."""
    return risks.risk_rating_migration(load_tables(spark, data_dir))


def high_risk_exit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk closure, downgrade or deletion, with contrary evidence at the time."""
    return exits.high_risk_exit_review(load_tables(spark, data_dir))


def action_due_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions whose due dates have been extended, and by how much."""
    return actions.action_due_date_slippage(load_tables(spark, data_dir))


def remediation_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions raised, reopened, closed and removed each week, and the remaining backlog."""
    return actions.remediation_burn_down(load_tables(spark, data_dir))


def remediation_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to close for new actions by severity, accounting for those still open."""
    return actions.remediation_time_to_close(load_tables(spark, data_dir))


def exposure_change_after_updates(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORTING_DATE,
    as_of: date = NEXT_REPORTING_DATE,
) -> DataFrame:
    """Return each unit's change in exposure between two reports, broken down by measure."""
    return movement.exposure_change_after_updates(
        load_tables(spark, data_dir), since, as_of
    )


def attention_worklist_changes(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORTING_DATE,
    as_of: date = NEXT_REPORTING_DATE,
) -> DataFrame:
    """Return the worklist items added, removed or changed between two reports."""
    return movement.attention_worklist_changes(
        load_tables(spark, data_dir), since, as_of
    )
