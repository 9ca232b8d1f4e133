"""Differences between the snapshot's report and the next one, after all updates are applied."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from riskloom import policy
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.operators.latest import apply_updates
from riskloom.operators.reshape import union_by_name
from riskloom.plans.actions import overdue_actions
from riskloom.plans.attention import attention_actions, attention_risks
from riskloom.plans.executive import executive_summary_ranked
from riskloom.plans.shared import with_filtered_scoring_logs
from riskloom.policy import ExposureWeights
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def apply_register_updates(tables: Tables) -> Tables:
    """Return the tables with all updates applied to the risk and action registers."""
    return tables.replace(
        risks=apply_updates(tables.risks, tables.risk_updates, "risk_id"),
        issues_actions=apply_updates(
            tables.issues_actions, tables.action_updates, "action_id"
        ),
    )


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame, *keys: str) -> DataFrame:
    """Full outer join on the keys into ``old`` and ``new`` structs, null on an unmatched side."""
    join_key = struct(*keys).alias("key")
    values = struct(*old_df.drop(*keys).columns)
    joined = old_df.select(join_key, values.alias("old")).join(
        new_df.select(join_key, values.alias("new")), "key", "full"
    )
    return joined.select("key.*", "old", "new")


def exposure_change_after_updates(
    tables: Tables,
    old_date: date,
    new_date: date,
    weights: ExposureWeights = policy.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compare each unit's score and RAG status before and after updates, with points by measure."""
    updated_tables = apply_register_updates(
        tables.replace(
            risks=tables.risks.drop("risk_title", "risk_owner"),
            issues_actions=tables.issues_actions.drop("action_title", "action_owner"),
        )
    )
    # The summary reads both registers several times; materialize them to apply updates only once.
    risks, actions = run_concurrently(
        tables.risks.sparkSession,
        materialized,
        [updated_tables.risks, updated_tables.issues_actions],
    )
    old_and_new_actions = union_by_name([tables.issues_actions, actions])
    tables = with_filtered_scoring_logs(
        tables, old_and_new_actions.where(rules.is_open_action())
    )

    def build_summary(source_tables: Tables, as_of: date) -> DataFrame:
        return executive_summary_ranked(source_tables, as_of, weights).select(
            "business_unit",
            "high_residual_risks",
            "failed_control_tests",
            "overdue_actions",
            "risk_exposure_score",
            "executive_rag",
        )

    def compute_points_change(measure: str) -> Column:
        return (col(f"new.{measure}") - col(f"old.{measure}")) * getattr(
            weights, measure
        )

    new_summary = build_summary(
        tables.replace(risks=risks, issues_actions=actions), new_date
    )
    return _join_old_and_new(
        build_summary(tables, old_date), new_summary, "business_unit"
    ).select(
        "business_unit",
        col("old.risk_exposure_score").alias("old_score"),
        col("new.risk_exposure_score").alias("new_score"),
        compute_points_change("high_residual_risks").alias("risk_points_change"),
        compute_points_change("failed_control_tests").alias("test_points_change"),
        compute_points_change("overdue_actions").alias("action_points_change"),
        col("old.executive_rag").alias("old_rag"),
        col("new.executive_rag").alias("new_rag"),
    )


def attention_worklist_changes(
    tables: Tables, old_date: date, new_date: date
) -> DataFrame:
    """Return worklist items added, removed, or changed in owner, severity or recommended action.

    Priority scores are not compared; otherwise every overdue action would show up as changed.
    """
    keys = ("item_type", "item_id")
    compared_columns = ("owner", "severity", "recommended_action")

    def build_worklist(source_tables: Tables, as_of: date) -> DataFrame:
        overdue = attention_actions(
            overdue_actions(source_tables.issues_actions, as_of)
        )
        return (
            attention_risks(source_tables.risks)
            .unionByName(overdue)
            .select(*keys, *compared_columns)
        )

    joined = _join_old_and_new(
        build_worklist(tables, old_date),
        build_worklist(apply_register_updates(tables), new_date),
        *keys,
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return joined.where(~col("old").eqNullSafe(col("new"))).select(
        *keys,
        change_type.alias("change_type"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in compared_columns
            for side in ("old", "new")
        ),
    )
