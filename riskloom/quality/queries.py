"""Entry points that run each data quality audit on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.policy import REPORTING_DATE
from riskloom.quality import audits, labels, reconciliation, release, risk_register
from riskloom.sources.tables import load_validated_tables, load_tables
from riskloom.sources.workspace import new_shared_path


def broken_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys between the tables."""
    return audits.broken_link_audit(load_tables(spark, data_dir))


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test and incident ids with exact duplicate or conflicting log rows."""
    return audits.repeated_record_audit(load_tables(spark, data_dir))


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column for missing values, distinct counts and spelling variants."""
    return audits.register_column_profile(load_tables(spark, data_dir))


def unit_report_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Reconcile the executive summary's totals with the source tables."""
    return reconciliation.unit_report_reconciliation(
        load_tables(spark, data_dir), as_of
    )


def executive_summary_loose_text(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the ranked executive summary, ignoring case and trailing spaces in labels."""
    return labels.executive_summary_loose_text(load_tables(spark, data_dir), as_of)


def label_matching_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write all nine reports with loose label matching, and count the rows that change."""
    output_dir = output_dir or new_shared_path(spark, "label-audit")
    return labels.audit_label_matching(
        load_validated_tables(spark, data_dir), output_dir, as_of
    )


def quality_gated_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    allowed_share: float = 0.05,
) -> DataFrame:
    """Publish unit scorecards that pass the quality gate; hold the rest with their failed checks."""
    tables = load_tables(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "release")
    return release.release_scorecard(tables, output_dir, as_of, allowed_share)


def risk_register_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Split risks into valid and quarantine tables, and list each risk's validation errors."""
    output_dir = output_dir or new_shared_path(spark, "risk-validation")
    return risk_register.validate_risks(load_tables(spark, data_dir), output_dir, as_of)


def near_duplicate_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find risks whose title nearly matches that of an earlier risk in the same application."""
    return risk_register.find_near_duplicate_risks(load_tables(spark, data_dir))
