"""The management worklist: high risks, weak controls and overdue actions in a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import Day
from riskloom.operators.reshape import union_by_name
from riskloom.plans.actions import overdue_actions
from riskloom.plans.controls import control_effectiveness
from riskloom.plans.links import attribute_actions
from riskloom.plans.risks import high_residual_risks
from riskloom.sources.tables import Tables

RISK_ITEM = "High Residual Risk"
CONTROL_ITEM = "Weak / Ineffective Control"
ACTION_ITEM = "Overdue Remediation"


def _to_attention_items(
    df: DataFrame,
    item_type: str,
    *,
    item_id: str,
    title: str,
    owner: str,
    priority: Column,
    severity: Column,
    advice: Column,
) -> DataFrame:
    """Project ``df`` to the worklist schema, keeping unit and application columns if present."""
    return df.select(
        lit(item_type).alias("item_type"),
        col(item_id).alias("item_id"),
        col(title).alias("item_title"),
        *(name for name in ("business_unit", "application_name") if name in df.columns),
        col(owner).alias("owner"),
        priority.cast("long").alias("priority_score"),
        severity.alias("severity"),
        advice.alias("recommended_action"),
    )


def attention_risks(risks: DataFrame) -> DataFrame:
    """Return a worklist item for each open high risk, prioritised by residual score."""
    score = col("residual_score")
    return _to_attention_items(
        risks.where(rules.is_high_risk()),
        RISK_ITEM,
        item_id="risk_id",
        title="risk_title",
        owner="risk_owner",
        priority=score,
        severity=rules.score_rating(score),
        advice=rules.risk_recommendation(score),
    )


def attention_controls(controls: DataFrame) -> DataFrame:
    """Return an item for each control not rated effective, prioritised by failed + partial tests."""
    rating = col("control_effectiveness")
    return _to_attention_items(
        controls.where(rating != policy.EFFECTIVE),
        CONTROL_ITEM,
        item_id="control_id",
        title="control_name",
        owner="control_owner",
        priority=col("failed_tests") + col("partial_tests"),
        severity=rating,
        advice=rules.control_recommendation(rating),
    )


def attention_actions(overdue: DataFrame) -> DataFrame:
    """Return a worklist item for each row of aged overdue actions, prioritised by days overdue."""
    return _to_attention_items(
        overdue,
        ACTION_ITEM,
        item_id="action_id",
        title="action_title",
        owner="action_owner",
        priority=col("days_overdue"),
        severity=col("severity"),
        advice=col("action_priority"),
    )


def build_worklist(
    risks: DataFrame, controls: DataFrame, overdue: DataFrame
) -> DataFrame:
    """Union the risk, control and action items into one worklist."""
    return union_by_name(
        [
            attention_risks(risks),
            attention_controls(controls),
            attention_actions(overdue),
        ]
    )


def attention_items(tables: Tables, as_of: Day) -> DataFrame:
    """Return all items that need management attention on the reporting date.

    Priority scores keep their own units (points, tests, days), and an action appears once for
    every linked record row that it matches.
    """
    overdue = attribute_actions(overdue_actions(tables.issues_actions, as_of), tables)
    return build_worklist(
        high_residual_risks(tables, as_of), control_effectiveness(tables), overdue
    )
