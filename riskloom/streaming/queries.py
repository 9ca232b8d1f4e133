"""Entry points that run each streaming job over all available data in a directory of Parquet tables.

Rerun a job with the same ``output_dir`` to process only new files. If it is omitted, the job starts
from scratch in a new directory in the cluster's shared storage. A backlog is processed
``files_per_batch`` files at a time, which limits the work lost if the job is interrupted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.policy import NEXT_REPORTING_DATE, REPORTING_DATE
from riskloom.sources.workspace import new_shared_path
from riskloom.streaming.changes import (
    HighRiskResponseJob,
    OverdueActionsJob,
    RiskEscalationJob,
)
from riskloom.streaming.control_tests import (
    ControlTestIngestJob,
    ControlEffectivenessJob,
)
from riskloom.streaming.exposure import UnitExposureJob
from riskloom.streaming.incidents import IncidentStormJob, IncidentWindowJob

FILES_PER_BATCH = 1000


def stream_test_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the control test feed, dropping duplicates and quarantining invalid entries."""
    output_dir = output_dir or new_shared_path(spark, "test-ingest")
    return ControlTestIngestJob(spark, data_dir, output_dir).catch_up(files_per_batch)


def stream_control_effectiveness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each control's effectiveness rating as its test results arrive."""
    output_dir = output_dir or new_shared_path(spark, "control-verdicts")
    return ControlEffectivenessJob(spark, data_dir, output_dir).catch_up(
        files_per_batch
    )


def stream_unit_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each business unit's exposure score as tests and incidents arrive."""
    output_dir = output_dir or new_shared_path(spark, "unit-exposure")
    return UnitExposureJob(spark, data_dir, output_dir, as_of).catch_up(files_per_batch)


def stream_incident_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count incoming incidents per business unit in 24-hour sliding windows."""
    output_dir = output_dir or new_shared_path(spark, "incident-windows")
    return IncidentWindowJob(spark, data_dir, output_dir).catch_up(files_per_batch)


def stream_incident_storms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect bursts of three or more incidents in quick succession on one application."""
    output_dir = output_dir or new_shared_path(spark, "incident-storms")
    return IncidentStormJob(spark, data_dir, output_dir).catch_up(files_per_batch)


def stream_overdue_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = NEXT_REPORTING_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the overdue actions table from the action change feed."""
    output_dir = output_dir or new_shared_path(spark, "overdue-list")
    return OverdueActionsJob(spark, data_dir, output_dir, as_of).catch_up(
        files_per_batch
    )


def stream_risk_escalations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each incoming change that makes a risk open and high."""
    output_dir = output_dir or new_shared_path(spark, "risk-escalations")
    return RiskEscalationJob(spark, data_dir, output_dir).catch_up(files_per_batch)


def stream_high_risk_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track whether each high risk score is followed by action updates within a week."""
    output_dir = output_dir or new_shared_path(spark, "risk-responses")
    return HighRiskResponseJob(spark, data_dir, output_dir).catch_up(files_per_batch)
