"""Ranked reports with 1-based row numbers. Ties are broken by id for deterministic results.

Top-k reports select their rows first, then join risks and applications for those rows only.
"""

from datetime import date
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from riskloom import policy
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.operators.joins import filter_by_top_keys
from riskloom.operators.ranking import (
    SortOrder,
    order_by_score_desc,
    add_row_number,
    add_row_number_small,
    get_top_k_per_group,
    get_top_k,
)
from riskloom.operators.reshape import union_by_name
from riskloom.plans.actions import overdue_actions
from riskloom.plans.attention import build_worklist
from riskloom.plans.checks import data_quality_checks
from riskloom.plans.controls import (
    control_effectiveness,
    rate_controls,
    with_risk_context,
)
from riskloom.plans.executive import executive_summary_ranked
from riskloom.plans.links import actions_by_unit, attribute_actions
from riskloom.plans.risks import high_residual_risks, risk_base
from riskloom.plans.themes import risk_themes
from riskloom.sources.tables import Tables


def top_risks(tables: Tables, as_of: date, count: int = 20) -> DataFrame:
    """Return the top risks by residual score, including closed risks."""
    order = order_by_score_desc("residual_score", "risk_id")
    top_df = get_top_k(tables.risks, order, count)
    return add_row_number_small(
        risk_base(_filter_tables_to_top_risks(tables, top_df), as_of), order
    )


def weakest_controls(tables: Tables, count: int = 20) -> DataFrame:
    """Return the top controls by failed test count, then by partial test count."""
    order = [desc("failed_tests"), desc("partial_tests"), "control_id"]
    return add_row_number_small(
        _top_controls(rate_controls(tables), tables, order, count), order
    )


def high_risks_by_score(tables: Tables, as_of: date) -> DataFrame:
    """Rank all open high risks by descending residual score."""
    order = order_by_score_desc("residual_score", "risk_id")
    return add_row_number(high_residual_risks(tables, as_of), order)


def overdue_by_age(tables: Tables, as_of: date) -> DataFrame:
    """Rank all overdue actions by descending days overdue, which also orders the ageing bands."""
    order = order_by_score_desc("days_overdue", "action_id")
    return add_row_number(overdue_actions(tables.issues_actions, as_of), order)


def themes_by_score(tables: Tables, as_of: date) -> DataFrame:
    """Rank all risk themes by descending score."""
    order = order_by_score_desc("theme_risk_score", "risk_category")
    return add_row_number_small(risk_themes(tables, as_of), order)


def units_by_exposure(tables: Tables, as_of: date) -> DataFrame:
    """Rank all business units by descending risk exposure score."""
    order = order_by_score_desc("risk_exposure_score", "business_unit")
    return add_row_number_small(executive_summary_ranked(tables, as_of), order)


def checks_by_count(tables: Tables, as_of: date) -> DataFrame:
    """Rank the data quality rules by descending violation count."""
    order = order_by_score_desc("issue_count", "issue_type")
    return add_row_number_small(data_quality_checks(tables, as_of), order)


def top_attention_items(tables: Tables, as_of: date, count: int = 50) -> DataFrame:
    """Return the top worklist rows by priority score. Duplicate rows count towards the limit."""
    high_risk_tables = tables.replace(risks=tables.risks.where(rules.is_high_risk()))
    weak_controls_df = rate_controls(tables).where(
        col("control_effectiveness") != policy.EFFECTIVE
    )
    control_order = [(col("failed_tests") + col("partial_tests")).desc(), "control_id"]
    overdue_df = overdue_actions(tables.issues_actions, as_of)
    action_order = order_by_score_desc("days_overdue", "action_id")
    top_k_queries = [
        lambda: top_risks(high_risk_tables, as_of, count),
        lambda: _top_controls(weak_controls_df, tables, control_order, count),
        lambda: attribute_actions(get_top_k(overdue_df, action_order, count), tables),
    ]
    candidates_df = build_worklist(
        *run_concurrently(overdue_df.sparkSession, call, top_k_queries)
    )
    tie_breakers = ("item_type", "item_id", "business_unit", "application_name")
    order = [desc("priority_score"), *map(asc_nulls_last, tie_breakers)]
    return add_row_number_small(candidates_df.orderBy(*order).limit(count), order)


def top_attention_per_unit(tables: Tables, as_of: date, count: int = 5) -> DataFrame:
    """Return the top items per business unit and item type, so old actions cannot dominate."""
    overdue_df = actions_by_unit(overdue_actions(tables.issues_actions, as_of), tables)
    items_df = build_worklist(
        high_residual_risks(tables, as_of), control_effectiveness(tables), overdue_df
    )
    group_keys = ["business_unit", "item_type"]
    order = order_by_score_desc("priority_score", "item_id")
    source_rows_df = union_by_name(
        tables[name].select() for name in ("risks", "controls", "issues_actions")
    )
    top_df = get_top_k_per_group(
        items_df,
        group_keys,
        order,
        count,
        spread_by="item_id",
        size=source_rows_df.count(),
    )
    return top_df.select(
        *group_keys,
        "position",
        "item_id",
        "owner",
        "priority_score",
        "recommended_action",
        col("group_size").alias("items_in_group"),
    )


def _top_controls(
    rated_df: DataFrame, tables: Tables, order: SortOrder, count: int
) -> DataFrame:
    top_df = get_top_k(rated_df, order, count)
    risks_df = filter_by_top_keys(tables.risks, top_df, "risk_id")
    return with_risk_context(top_df, _filter_tables_to_top_risks(tables, risks_df))


def _filter_tables_to_top_risks(tables: Tables, top_risks_df: DataFrame) -> Tables:
    """Restrict the tables to the given top-k risks and the applications they reference."""
    applications_df = filter_by_top_keys(
        tables.applications, top_risks_df, "application_id"
    )
    return tables.replace(risks=top_risks_df, applications=applications_df)
