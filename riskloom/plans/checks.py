"""The five data quality rules that check ownership and control coverage for reporting."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from riskloom.functions import rules
from riskloom.functions.dates import Day
from riskloom.functions.text import is_blank
from riskloom.operators.reshape import union_by_name
from riskloom.sources.tables import Tables


def dq_risk_owner(tables: Tables) -> DataFrame:
    """Return the ids of risks, of any status, that have no owner."""
    return tables.risks.where(is_blank("risk_owner")).select("risk_id")


def dq_control_owner(tables: Tables) -> DataFrame:
    """Return the ids of controls, of any status, that have no owner."""
    return tables.controls.where(is_blank("control_owner")).select("control_id")


def dq_critical_app_owner(tables: Tables) -> DataFrame:
    """Return the ids of critical applications that have no technology owner."""
    critical_apps = tables.applications.where(rules.is_critical_application())
    return critical_apps.where(is_blank("technology_owner")).select("application_id")


def dq_uncontrolled_risks(tables: Tables) -> DataFrame:
    """Return the ids of open high risks with no linked control. Retired controls still count."""
    high_risks = tables.risks.where(rules.is_high_risk()).select("risk_id")
    return high_risks.join(
        tables.controls.select("risk_id").distinct(), "risk_id", "anti"
    )


def dq_overdue_action_owner(tables: Tables, as_of: Day) -> DataFrame:
    """Return the ids of overdue actions that have no owner."""
    overdue = tables.issues_actions.where(rules.is_overdue_action(as_of))
    return overdue.where(is_blank("action_owner")).select("action_id")


@dataclass(frozen=True)
class QualityRule:
    """A data quality rule: its report labels and a function that returns the violating ids."""

    issue_type: str
    source_table: str
    severity: str
    why_it_matters: str
    offenders: Callable[[Tables], DataFrame]
    is_dated: bool = False


def quality_rules(as_of: Day) -> list[QualityRule]:
    """Return the data quality rules for a reporting date."""
    return [
        QualityRule(
            issue_type="Risks missing owner",
            source_table="Risks",
            severity="High",
            why_it_matters="Nobody can be asked to treat or accept a risk that nobody owns.",
            offenders=dq_risk_owner,
        ),
        QualityRule(
            issue_type="Controls missing owner",
            source_table="Controls",
            severity="High",
            why_it_matters="An unowned control can stop running without anyone noticing.",
            offenders=dq_control_owner,
        ),
        QualityRule(
            issue_type="Critical applications missing technology owner",
            source_table="Applications",
            severity="High",
            why_it_matters="When such a system fails, there is no named person to restore it.",
            offenders=dq_critical_app_owner,
        ),
        QualityRule(
            issue_type="High residual risks without linked controls",
            source_table="Risks / Controls",
            severity="Critical",
            why_it_matters="Nothing on record stands between the business and these risks.",
            offenders=dq_uncontrolled_risks,
        ),
        QualityRule(
            issue_type="Overdue actions without owner",
            source_table="Issues_Actions",
            severity="High",
            why_it_matters="Late work cannot be chased until it has been given to someone.",
            offenders=partial(dq_overdue_action_owner, as_of=as_of),
            is_dated=True,
        ),
    ]


def data_quality_checks(
    tables: Tables, as_of: Day, dated: bool | None = None
) -> DataFrame:
    """Return one row per rule with its violation count, including rules with no violations.

    Set ``dated`` to True for only the date-dependent rules, or to False for only the others.
    """
    return union_by_name(
        rule.offenders(tables).select(
            lit(rule.issue_type).alias("issue_type"),
            lit(rule.source_table).alias("source_table"),
            count("*").alias("issue_count"),
            lit(rule.severity).alias("severity"),
            lit(rule.why_it_matters).alias("why_it_matters"),
        )
        for rule in quality_rules(as_of)
        if dated is None or rule.is_dated == dated
    )


def data_quality_offenders(tables: Tables, as_of: Day) -> DataFrame:
    """Return one row per rule and violating record: the detail for ``data_quality_checks``."""
    return union_by_name(
        rule.offenders(tables)
        .select(lit(rule.issue_type), "*", lit(rule.severity))
        .toDF("issue_type", "record_id", "severity")
        for rule in quality_rules(as_of)
    )
