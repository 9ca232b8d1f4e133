"""Reports with one row per risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions import rules
from riskloom.functions.dates import Day
from riskloom.plans.links import with_application
from riskloom.sources.tables import Tables

_APPLICATION_COLUMNS = (
    "application_name",
    "business_unit",
    "criticality",
    "business_owner",
    "technology_owner",
    "data_sensitivity",
)


def risk_base(tables: Tables, as_of: Day, *extra_columns: str) -> DataFrame:
    """Return every risk, open or closed, with its application, ratings, age and treatment status.

    Scores are assessed values and are used as stored, never derived from likelihood and impact.
    Any ``extra_columns`` from the risks table are appended after the report's columns.
    """
    return with_application(tables.risks, tables, *_APPLICATION_COLUMNS).select(
        "risk_id",
        "application_id",
        *_APPLICATION_COLUMNS,
        "risk_category",
        "risk_title",
        "risk_owner",
        "inherent_score",
        "residual_score",
        "risk_status",
        "identified_date",
        "target_treatment_date",
        rules.score_rating(col("residual_score")).alias("residual_rating"),
        rules.score_rating(col("inherent_score")).alias("inherent_rating"),
        *(
            column.alias(name)
            for name, column in _date_dependent_columns(as_of).items()
        ),
        *extra_columns,
    )


def high_residual_risks(tables: Tables, as_of: Day, *extra_columns: str) -> DataFrame:
    """Return open risks with a High or Critical residual rating and their recommended action."""
    recommendation = rules.risk_recommendation(col("residual_score"))
    high_risks_df = risk_base(tables, as_of, *extra_columns).where(rules.is_high_risk())
    return high_risks_df.select(
        "risk_id",
        "application_id",
        "application_name",
        "business_unit",
        "criticality",
        "data_sensitivity",
        "risk_category",
        "risk_title",
        "risk_owner",
        "inherent_score",
        "inherent_rating",
        "residual_score",
        "residual_rating",
        "risk_status",
        "treatment_status",
        "target_treatment_date",
        recommendation.alias("recommended_management_action"),
        *extra_columns,
    )


def recompute_risks_as_of(report_df: DataFrame, as_of: Day) -> DataFrame:
    """Recompute date-dependent columns of ``risk_base`` or ``high_residual_risks`` for a date."""
    date_exprs = _date_dependent_columns(as_of)
    return report_df.withColumns(
        {name: date_exprs[name] for name in report_df.columns if name in date_exprs}
    )


def _date_dependent_columns(as_of: Day) -> dict[str, Column]:
    target_date = col("target_treatment_date")
    status = col("risk_status")
    return {
        "risk_age_days": rules.risk_age_days(col("identified_date"), as_of),
        "treatment_status": rules.treatment_status(target_date, status, as_of),
    }
