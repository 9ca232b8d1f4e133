"""Ageing of remediation actions and their attribution to business units and applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions import rules
from riskloom.functions.dates import Day, days_since
from riskloom.plans.links import LINK_COLUMNS, attribute_actions
from riskloom.sources.tables import Tables


def with_action_ageing(actions: DataFrame, as_of: Day) -> DataFrame:
    """Add the days overdue, ageing band and priority to every action, whether overdue or not."""
    days_overdue = col("days_overdue")
    return actions.withColumn(
        "days_overdue", days_since("due_date", as_of)
    ).withColumns(
        {
            "ageing_band": rules.ageing_band(days_overdue),
            "ageing_band_sort": rules.ageing_band_sort(days_overdue),
            "action_priority": rules.action_priority(col("severity"), days_overdue),
        }
    )


def overdue_actions(actions: DataFrame, as_of: Day) -> DataFrame:
    """Return the open actions due before the reporting date, with ageing and priority columns."""
    return with_action_ageing(actions.where(rules.is_overdue_action(as_of)), as_of)


def action_attribution(tables: Tables) -> DataFrame:
    """Return actions of any status with their attributed business unit and application."""
    actions = tables.issues_actions.select(
        "action_id", *LINK_COLUMNS, "status", "due_date"
    )
    return attribute_actions(actions, tables)
