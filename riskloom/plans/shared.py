"""Build multiple reports from shared stages to avoid recomputing common work."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom import policy
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.operators.joins import with_register_match
from riskloom.operators.reshape import sum_by_key, repeat_rows, union_by_name
from riskloom.plans import executive, themes
from riskloom.plans.actions import overdue_actions
from riskloom.plans.attention import build_worklist
from riskloom.plans.checks import data_quality_checks
from riskloom.plans.controls import control_effectiveness, control_test_summary
from riskloom.plans.links import actions_by_application
from riskloom.plans.risks import high_residual_risks, recompute_risks_as_of, risk_base
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

# Earliest reporting date on which an action is overdue, or null if there is none.
_LATE_FROM_COLUMN = "late_from"


def with_filtered_scoring_logs(tables: Tables, actions: DataFrame) -> Tables:
    """Return the tables with each log read once and filtered to rows relevant to exposure scores.

    Keeps failed tests, severe incidents, and every row referenced by ``actions``.
    """

    def filter_log(log: DataFrame, source: str, is_scored: Column) -> DataFrame:
        id_col = log.columns[0]
        referenced_ids = (
            actions.where(rules.has_source(source))
            .select("linked_record_id")
            .distinct()
        )
        flagged = with_register_match(log, referenced_ids.toDF(id_col), id_col)
        return flagged.where(is_scored | col("known")).drop("known")

    tests = tables.control_tests.select("test_id", "control_id", "test_result")
    incidents = tables.incidents.select(
        "incident_id", "application_id", "severity", "sla_breached"
    )
    filtered_logs = [
        filter_log(tests, policy.TEST_SOURCE, rules.has_result(policy.FAIL)),
        filter_log(incidents, policy.INCIDENT_SOURCE, rules.is_severe_incident()),
    ]
    tests, incidents = run_concurrently(
        actions.sparkSession, materialized, filtered_logs
    )
    return tables.replace(control_tests=tests, incidents=incidents)


def repeat_by_match_count(actions: DataFrame) -> DataFrame:
    """Repeat each materialized action ``matches`` times, shuffling only multi-match rows."""
    is_multi_match = col("matches") > 1
    repeated = repeat_rows(actions.where(is_multi_match), "matches")
    return union_by_name([actions.where(~is_multi_match).drop("matches"), repeated])


class LinkedStages(NamedTuple):
    """Materialized per-control test summary, rated controls, and open actions by application."""

    test_summary: DataFrame
    controls: DataFrame
    open_actions: DataFrame


def link(
    tables: Tables, open_actions: DataFrame, *test_measures: Column
) -> LinkedStages:
    """Materialize the stages that read the test log, adding any ``test_measures`` per control."""
    stages = [
        control_test_summary(tables.control_tests, *test_measures),
        actions_by_application(open_actions, tables),
    ]
    test_summary, linked_actions = run_concurrently(
        open_actions.sparkSession, materialized, stages
    )
    return LinkedStages(
        test_summary,
        materialized(control_effectiveness(tables, test_summary)),
        linked_actions,
    )


class SharedStages:
    """Intermediate results shared by the reports for a set of dates, computed on construction.

    The per-date reports then need no log scans and, when there are multiple dates, no joins.
    Pass ``linked_stages`` to reuse an existing result of ``link``.
    """

    def __init__(
        self,
        tables: Tables,
        dates: Collection[date],
        linked_stages: LinkedStages | None = None,
    ) -> None:
        actions = tables.issues_actions
        latest_date = max(dates)
        self._tables = tables
        self._dates = sorted(set(dates))
        self._linked = linked_stages or link(
            tables, actions.where(rules.is_open_action())
        )
        self._unit_rollups, *self._theme_rollups = self._stored_rollups()
        stages = [
            risk_base(tables, latest_date),
            high_residual_risks(tables, latest_date),
            actions.where(rules.is_overdue_action(latest_date)),
            data_quality_checks(tables, latest_date, dated=False),
        ]
        if len(self._dates) > 1:
            stages = run_concurrently(actions.sparkSession, materialized, stages)
        self._risks, self._high_risks, self._ever_overdue, self._undated_checks = stages

    def reports(self, as_of: date) -> dict[str, DataFrame]:
        """Return the nine reports for one of the precomputed dates, keyed by name."""
        if as_of not in self._dates:
            raise ValueError(
                f"{as_of} is not among the dates that the stages were computed for"
            )
        controls = self._linked.controls
        high_risks = recompute_risks_as_of(self._high_risks, as_of)
        overdue = repeat_by_match_count(self.overdue_actions(as_of))
        summary = self._executive_summary(as_of)
        return {
            "risk_base": recompute_risks_as_of(self._risks, as_of),
            "control_effectiveness": controls,
            "high_residual_risks": high_risks,
            "overdue_actions": overdue_actions(self._ever_overdue, as_of),
            "risk_themes": self._risk_themes(as_of),
            "executive_summary": summary,
            "executive_summary_ranked": executive.with_relative_rag(summary),
            "data_quality_checks": self._data_quality_checks(as_of),
            "attention_items": build_worklist(high_risks, controls, overdue),
        }

    def overdue_actions(self, as_of: date) -> DataFrame:
        """Return overdue actions with ageing and ``matches``, once per unit and application name."""
        return overdue_actions(self._linked.open_actions, as_of)

    def _stored_rollups(self) -> list[DataFrame]:
        """Materialize the unit and theme rollups, aggregating actions once for all dates."""
        tables = self._tables
        test_summary = self._linked.test_summary
        latest_date = self._dates[-1]
        first_overdue_date = coalesce(
            *(when(rules.is_overdue_action(day), day) for day in self._dates)
        )
        dated_tables = tables.replace(
            issues_actions=tables.issues_actions.withColumn(
                _LATE_FROM_COLUMN, first_overdue_date
            )
        )
        group_cols = ["action_id", "status", "due_date", "business_unit"]
        unit_actions = sum_by_key(
            group_cols, self._linked.open_actions.select(*group_cols, "matches")
        )
        action_rollup = executive.unit_action_rollup(
            unit_actions.withColumn(_LATE_FROM_COLUMN, first_overdue_date),
            latest_date,
            _LATE_FROM_COLUMN,
        )
        return materialize_together(
            union_by_name(
                [*executive.undated_unit_rollups(tables, test_summary), action_rollup]
            ),
            themes.theme_risk_rollup(tables),
            themes.theme_control_rollup(tables, test_summary),
            themes.theme_action_rollup(dated_tables, latest_date, _LATE_FROM_COLUMN),
        )

    def _risk_themes(self, as_of: date) -> DataFrame:
        risks, controls, actions = self._theme_rollups
        return themes.add_theme_priority(
            themes.compute_theme_scores(risks, controls, _rollup_as_of(actions, as_of))
        )

    def _executive_summary(self, as_of: date) -> DataFrame:
        scorecard = materialized(
            executive.unit_scorecard(_rollup_as_of(self._unit_rollups, as_of))
        )
        return executive.with_threshold_rag(executive.with_exposure_score(scorecard))

    def _data_quality_checks(self, as_of: date) -> DataFrame:
        tables = self._tables.replace(issues_actions=self._ever_overdue)
        return union_by_name(
            [self._undated_checks, data_quality_checks(tables, as_of, dated=True)]
        )


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize small DataFrames as one union, so Spark runs their shared shuffles only once."""
    parts = dict(enumerate(dfs))
    combined = materialized(
        union_by_name(df.withColumn("part", lit(i)) for i, df in parts.items())
    )
    return [
        combined.where(col("part") == i).select(*df.columns) for i, df in parts.items()
    ]


def _rollup_as_of(rollup: DataFrame, as_of: date) -> DataFrame:
    """Null out a materialized rollup's overdue counts for actions not yet overdue on ``as_of``."""
    overdue_count = when(col(_LATE_FROM_COLUMN) <= as_of, col("overdue_actions"))
    return rollup.withColumn("overdue_actions", overdue_count).drop(_LATE_FROM_COLUMN)
