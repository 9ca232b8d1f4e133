"""Entry points for the drill-down analyses. Each loads its input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.analysis import (
    control_testing,
    cover,
    exposure,
    incidents,
    landscape,
    ledger,
    ownership,
    remediation,
)
from riskloom.policy import REPORTING_DATE
from riskloom.sources.tables import load_tables


def open_action_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the ageing of each open action, flagging statuses that contradict the due date."""
    return remediation.open_action_ageing(load_tables(spark, data_dir), as_of)


def overdue_ageing_by_unit(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count overdue actions by business unit, source type and ageing band."""
    return remediation.overdue_ageing_by_unit(load_tables(spark, data_dir), as_of)


def overdue_backlog_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 8, 31),
) -> DataFrame:
    """Compute each business unit's daily overdue backlog, assuming no open action is closed."""
    return remediation.overdue_backlog_by_day(
        load_tables(spark, data_dir), first_day, last_day
    )


def control_action_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions that reference a control instead of a test, and propose a corrected link."""
    return remediation.control_action_link_repair(load_tables(spark, data_dir))


def findings_without_action(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find failed tests and severe incidents that have no linked action."""
    return remediation.findings_without_action(load_tables(spark, data_dir), as_of)


def application_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the exposure score and RAG status of each application."""
    return exposure.application_scorecard(load_tables(spark, data_dir), as_of)


def exposure_ledger(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List the risks, tests, actions and incidents that contribute to each unit's score."""
    return ledger.exposure_ledger(load_tables(spark, data_dir), as_of)


def exposure_concentration(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank applications by descending exposure, with their cumulative share of the total."""
    return exposure.exposure_concentration(load_tables(spark, data_dir), as_of)


def exposure_weight_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Measure how sensitive each unit's rank and RAG status are to changes in the weights."""
    return exposure.exposure_weight_sensitivity(load_tables(spark, data_dir), as_of)


def exposure_after_link_repair(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Show how repairing mislinked actions would change each unit's score and RAG status."""
    return exposure.exposure_after_link_repair(load_tables(spark, data_dir), as_of)


def unit_theme_matrix(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarise open risks by business unit and theme, with subtotals."""
    return landscape.unit_theme_matrix(load_tables(spark, data_dir), as_of)


def likelihood_impact_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each business unit's open risks by likelihood and impact."""
    return landscape.likelihood_impact_heatmap(load_tables(spark, data_dir))


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open risk themes that often co-occur on an application, with support and lift."""
    return landscape.theme_cooccurrence(load_tables(spark, data_dir))


def high_risk_control_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the control coverage of each open high risk."""
    return cover.high_risk_control_cover(load_tables(spark, data_dir))


def risk_dossier(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build a nested record of controls and open actions for each open high risk."""
    return cover.risk_dossier(load_tables(spark, data_dir), as_of)


def risk_dossier_pages(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Paginate the risk dossiers at 100 entries per page, to support risks of any size."""
    return cover.risk_dossier_pages(load_tables(spark, data_dir), as_of)


def control_verdict_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of control verdicts by theme and control type."""
    return control_testing.control_verdict_breakdown(load_tables(spark, data_dir))


def recent_control_effectiveness(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare each control's verdict over the past year with its lifetime verdict."""
    return control_testing.recent_control_effectiveness(
        load_tables(spark, data_dir), as_of
    )


def control_test_schedule_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare each live control's test history with its stated test frequency."""
    return control_testing.control_test_schedule_gaps(
        load_tables(spark, data_dir), as_of
    )


def control_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each control's episodes of consecutive failures, with the time to recovery."""
    return control_testing.control_failure_episodes(load_tables(spark, data_dir))


def monthly_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, rolling and previous pass rates for each theme."""
    return control_testing.monthly_pass_rate_trend(load_tables(spark, data_dir))


def incident_sla_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts, SLA breach rate and median resolution time per unit and month."""
    return incidents.incident_sla_by_month(load_tables(spark, data_dir))


def incident_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents on the same application in the preceding 30 days."""
    return incidents.incident_recurrence(load_tables(spark, data_dir))


def incidents_after_failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the control tests that failed shortly before each severe incident."""
    return incidents.incidents_after_failed_tests(load_tables(spark, data_dir))


def incident_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an application had an unusually high incident count."""
    return incidents.incident_spike_days(load_tables(spark, data_dir))


def owner_workload(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarise the risks, controls and actions assigned to each owner."""
    return ownership.owner_workload(load_tables(spark, data_dir), as_of)


def ownership_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications that are connected through shared owners."""
    return ownership.ownership_clusters(load_tables(spark, data_dir))


def key_person_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's centrality across applications and their open risks."""
    return ownership.key_person_centrality(load_tables(spark, data_dir))
