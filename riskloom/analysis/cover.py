"""Control coverage and open remediation actions for each open high risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.scoring import null_as_false
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sequences import with_running_totals_and_lags
from riskloom.plans.controls import rate_controls
from riskloom.plans.links import filter_referenced_rows, with_control
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized


def _high_risks(tables: Tables) -> DataFrame:
    return tables.risks.where(rules.is_high_risk()).select("risk_id", "residual_score")


def high_risk_control_cover(tables: Tables) -> DataFrame:
    """Classify open high risks by control coverage: effective, not effective, retired or none."""
    is_effective = rules.is_live_control() & (
        col("control_effectiveness") == policy.EFFECTIVE
    )
    count_exprs = {
        "total_controls": count("*"),
        "live_controls": count_if(rules.is_live_control()),
        "effective_controls": count_if(is_effective),
    }
    controls_by_risk = rate_controls(tables).groupBy("risk_id")
    control_counts = controls_by_risk.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    coverage = (
        when(col("total_controls") == 0, "No control")
        .when(col("live_controls") == 0, "Retired only")
        .when(col("effective_controls") == 0, "No effective control")
        .otherwise("Covered")
    )
    risks = (
        _high_risks(tables)
        .join(control_counts, "risk_id", "left")
        .fillna(0, list(count_exprs))
    )
    return risks.withColumn("cover", coverage)


def risk_dossier(tables: Tables, as_of: date) -> DataFrame:
    """Return one review record per open high risk, with arrays of its controls and open actions.

    All entries for a risk are collected into a single row. Use ``risk_dossier_pages`` when a
    risk may have too many entries to fit in one row.
    """
    return _collect_controls_and_actions(
        _build_dossier_entries(tables, as_of), "risk_id", "residual_score"
    )


def risk_dossier_pages(tables: Tables, as_of: date, page_size: int = 100) -> DataFrame:
    """Paginate ``risk_dossier`` into pages of at most ``page_size`` entries, controls first.

    No task or row has to hold more than one page of a given risk.
    """
    is_entry = isnotnull("control") | isnotnull("action")
    entries = _build_dossier_entries(tables, as_of).withColumn(
        "is_entry", is_entry.cast("int")
    )
    numbered = with_running_totals_and_lags(
        entries, ["risk_id"], ["action", "control"], {"entry_no": "is_entry"}
    )
    page = greatest(ceil(col("entry_no") / page_size), lit(1))
    return _collect_controls_and_actions(
        numbered.withColumn("page", page), "risk_id", "page", "residual_score"
    )


def _build_dossier_entries(tables: Tables, as_of: date) -> DataFrame:
    """Return a row per ``control`` and ``action`` of each high risk, plus one for the risk."""
    verdict = col("control_effectiveness").alias("verdict")
    risks = _high_risks(tables)
    high_risk_controls = lookup_join(
        tables.controls.select("control_id", "risk_id"), risks, "risk_id", "semi"
    )
    tables = tables.replace(controls=materialized(high_risk_controls))
    controls = rate_controls(tables).select(
        "risk_id", struct("control_id", verdict, "failed_tests").alias("control")
    )
    open_actions = tables.issues_actions.where(rules.is_open_action())
    action = struct(
        "action_id", null_as_false(rules.is_overdue_action(as_of)).alias("overdue")
    )

    def get_linked_actions(source: str, id_column: str) -> DataFrame:
        linked = open_actions.where(rules.has_source(source))
        return linked.select(
            col("linked_record_id").alias(id_column), action.alias("action")
        )

    tests = filter_referenced_rows(
        tables.control_tests, "test_id", open_actions, policy.TEST_SOURCE
    )
    test_risks = (
        with_control(tests, tables, "risk_id").select("test_id", "risk_id").distinct()
    )
    test_actions = lookup_join(
        get_linked_actions(policy.TEST_SOURCE, "test_id"),
        test_risks,
        "test_id",
        "inner",
    )
    entries = union_by_name(
        [
            controls,
            get_linked_actions(policy.RISK_SOURCE, "risk_id"),
            test_actions.drop("test_id"),
        ]
    )
    return union_by_name([risks, lookup_join(entries, risks, "risk_id", "inner")])


def _collect_controls_and_actions(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        sort_array(collect_list("control")).alias("control_list"),
        sort_array(collect_list("action")).alias("action_list"),
    )
