"""Publish the nine reports as persistent views in a catalog database.

The catalog stores a view as SQL text, so the report joins and aggregations are written here in
Spark SQL. Business rules are not duplicated: they are rendered to SQL from the library's column
expressions, so policy changes take effect the next time the views are published.

The two expensive steps, aggregating tests per control and resolving open action links, use the same
SQL in every view. This lets a query over several views shuffle each step once and reuse the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import Day, days_since
from riskloom.functions.scoring import null_as_false, weighted_score
from riskloom.functions.text import is_blank
from riskloom.plans import attention, measures, themes
from riskloom.plans.checks import quality_rules
from riskloom.plans.controls import TEST_COUNT_COLUMNS, result_counts
from riskloom.plans.links import LINK_COLUMNS
from riskloom.plans.measures import ACTION_MEASURES, CONTROL_MEASURES
from riskloom.plans.views import VIEW_NAMES, build_standard_reports
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.sources.tables import load_catalog_tables

_RISK_COUNT_COLUMNS = ("total_risks", "high_residual_risks")
_INCIDENT_COUNT_COLUMNS = (
    "total_incidents",
    "high_severity_incidents",
    "sla_breached_incidents",
)


def publish_persistent_views(spark: SparkSession, database: str, as_of: Day) -> None:
    """Create or replace the nine report views over the six source tables in a database.

    The views are not materialized, so queries always read current data. Any session sharing the
    catalog can query them as ``<database>.<view>``, regardless of its current database. Pass
    ``utc_today()`` as ``as_of`` to evaluate the date at query time. A missing or mistyped source
    column raises ``SchemaError`` before any view is modified.
    """
    definitions = _ViewDefinitions(spark, database, as_of)
    statements = [definitions.statement(report_name) for report_name in VIEW_NAMES]
    for statement in statements:
        spark.sql(statement)


class _ViewDefinitions:
    """SQL builder with one method per report, each selecting at least that report's columns."""

    def __init__(self, spark: SparkSession, database: str, as_of: Day) -> None:
        self._database = "`" + database.replace("`", "``") + "`"
        self._as_of = as_of
        self._tables = load_catalog_tables(spark, self._database)
        self._reports = build_standard_reports(self._tables, as_of)
        dfs = [*map(self._tables.__getitem__, SOURCE_TABLES), *self._reports.values()]
        column_types = {"residual_points": "long", "scored_risks": "long"}
        column_types.update(field for df in dfs for field in df.dtypes)
        null_exprs = (
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        self._every_column = spark.range(0).selectExpr(*null_exprs)

    def statement(self, report_name: str) -> str:
        """Return the DDL for a report's view, selecting exactly the report's columns in order."""
        columns = ", ".join(self._reports[report_name].columns)
        query = getattr(self, report_name)()
        return f"CREATE OR REPLACE VIEW {self._view(report_name)} AS SELECT {columns} FROM ({query})"

    def risk_base(self) -> str:
        target_date = F.col("target_treatment_date")
        status = F.col("risk_status")
        derived_columns = self._sql(
            residual_rating=rules.score_rating(F.col("residual_score")),
            inherent_rating=rules.score_rating(F.col("inherent_score")),
            risk_age_days=rules.risk_age_days(F.col("identified_date"), self._as_of),
            treatment_status=rules.treatment_status(target_date, status, self._as_of),
        )
        return f"""
            SELECT *, {derived_columns}
            FROM {self._table("risks")}
            LEFT JOIN {self._table("applications")} USING (application_id)"""

    def control_effectiveness(self) -> str:
        total, passed, failed, partial = map(F.col, TEST_COUNT_COLUMNS)
        pass_rate = rules.pass_rate_pct(passed, total)
        effectiveness = rules.control_verdict(total, failed, partial, pass_rate)
        return f"""
            WITH tested AS ({self._tests_by_control()}),
            counted AS (
                SELECT controls.*, {_coalesce_zero_sql(*TEST_COUNT_COLUMNS, "failed_samples")}, latest_test_date
                FROM {self._table("controls")} AS controls LEFT JOIN tested USING (control_id)
            )
            SELECT *, {self._sql(pass_rate_pct=pass_rate, control_effectiveness=effectiveness)}
            FROM counted LEFT JOIN {self._view("risk_base")} USING (risk_id)"""

    def high_residual_risks(self) -> str:
        recommendation = rules.risk_recommendation(F.col("residual_score"))
        return f"""
            SELECT *, {self._sql(recommended_management_action=recommendation)}
            FROM {self._view("risk_base")} WHERE {self._value(rules.is_high_risk())}"""

    def overdue_actions(self) -> str:
        days_overdue = days_since("due_date", self._as_of)
        derived_columns = self._sql(
            days_overdue=days_overdue,
            ageing_band=rules.ageing_band(days_overdue),
            ageing_band_sort=rules.ageing_band_sort(days_overdue),
            action_priority=rules.action_priority(F.col("severity"), days_overdue),
        )
        overdue_sql = self._table(
            "issues_actions", rules.is_overdue_action(self._as_of)
        )
        return f"SELECT *, {derived_columns} FROM {overdue_sql}"

    def risk_themes(self) -> str:
        is_open_risk_action = rules.is_open_action() & rules.has_source(
            policy.RISK_SOURCE
        )
        score = weighted_score(policy.DEFAULT_WEIGHTS, themes.SCORED_MEASURES)
        priority = self._third(
            "theme_risk_score", "risk_category", policy.THEME_PRIORITIES
        )
        return f"""
            WITH chased AS (
                SELECT risk_category, {_sum_columns_sql(*ACTION_MEASURES)}
                FROM ({self._actions_by_link(is_open_risk_action)})
                JOIN {self._table("risks")} ON risk_id = linked_record_id GROUP BY ALL
            ), measured AS (
                SELECT
                    risk_category,
                    {_coalesce_zero_sql(*_RISK_COUNT_COLUMNS, *CONTROL_MEASURES, *ACTION_MEASURES)},
                    {self._sql(avg_residual_score=measures.mean_residual_score())}
                FROM ({self._open_risks_by("risk_category")})
                LEFT JOIN ({self._controls_by("risk_category")}) USING (risk_category)
                LEFT JOIN chased USING (risk_category)
            )
            SELECT *, {priority} AS theme_priority
            FROM (SELECT *, {self._sql(theme_risk_score=score)} FROM measured)"""

    def executive_summary(self) -> str:
        applications = self._table("applications")
        fallback_unit = self._value(policy.FALLBACK_UNIT)
        count_columns = (
            "applications_with_risks",
            *_RISK_COUNT_COLUMNS,
            *_INCIDENT_COUNT_COLUMNS,
        )
        mean_score = when(F.col("scored_risks") > 0, measures.mean_residual_score())
        score = weighted_score(policy.DEFAULT_WEIGHTS)
        score_columns = self._sql(
            risk_exposure_score=score, executive_rag=rules.absolute_rag(score)
        )
        return f"""
            WITH links AS ({self._actions_by_link(rules.is_open_action())}),
            destinations AS ({self._cited_units()}),
            chased AS (
                SELECT
                    coalesce(destinations.business_unit, {fallback_unit}) AS business_unit,
                    sum(open_actions) AS open_actions,
                    sum(overdue_actions * coalesce(matches, 1)) AS overdue_actions
                FROM links LEFT JOIN destinations USING (source_type, linked_record_id) GROUP BY ALL
            ), exposed AS (
                SELECT
                    business_unit,
                    count(*) AS applications_with_risks,
                    {_sum_columns_sql(*_RISK_COUNT_COLUMNS, "residual_points", "scored_risks")}
                FROM ({self._open_risks_by("application_id")})
                JOIN {applications} USING (application_id) GROUP BY ALL
            ), guarded AS (
                SELECT business_unit, {_sum_columns_sql(*CONTROL_MEASURES)}
                FROM ({self._controls_by("application_id")})
                JOIN {applications} USING (application_id) GROUP BY ALL
            ), disrupted AS (
                SELECT
                    business_unit,
                    count(DISTINCT incident_id) AS total_incidents,
                    count_if({self._value(rules.is_severe_incident())}) AS high_severity_incidents,
                    count_if(sla_breached) AS sla_breached_incidents
                FROM {self._table("incidents")}
                JOIN {applications} USING (application_id) GROUP BY ALL
            ), measured AS (
                SELECT
                    business_unit,
                    {_coalesce_zero_sql(*count_columns, *CONTROL_MEASURES, *ACTION_MEASURES)},
                    {self._sql(avg_residual_score=mean_score.otherwise(lit(0).cast("decimal(5,2)")))}
                FROM (SELECT business_unit FROM {applications} UNION SELECT {fallback_unit})
                LEFT JOIN exposed USING (business_unit)
                LEFT JOIN guarded USING (business_unit)
                LEFT JOIN disrupted USING (business_unit)
                LEFT JOIN chased USING (business_unit)
            )
            SELECT *, {score_columns} FROM measured"""

    def executive_summary_ranked(self) -> str:
        rag_status = self._third(
            "risk_exposure_score", "business_unit", policy.RAG_COLOURS
        )
        return f"""
            SELECT * EXCEPT (executive_rag), {rag_status} AS executive_rag
            FROM {self._view("executive_summary")}"""

    def data_quality_checks(self) -> str:
        is_critical = rules.is_critical_application()
        is_overdue = rules.is_overdue_action(self._as_of)
        risks_with_controls = (
            f"(SELECT DISTINCT risk_id FROM {self._table('controls')})"
        )
        violation_sources = [
            self._table("risks", is_blank("risk_owner")),
            self._table("controls", is_blank("control_owner")),
            self._table("applications", is_critical & is_blank("technology_owner")),
            f"{self._table('risks', rules.is_high_risk())} ANTI JOIN {risks_with_controls} USING (risk_id)",
            self._table("issues_actions", is_overdue & is_blank("action_owner")),
        ]
        count_queries = []
        for rule, source in zip(
            quality_rules(self._as_of), violation_sources, strict=True
        ):
            labels = {
                name: value
                for name, value in vars(rule).items()
                if isinstance(value, str)
            }
            count_queries.append(
                f"SELECT {self._sql(**labels)}, count(*) AS issue_count FROM {source}"
            )
        return " UNION ALL ".join(count_queries)

    def attention_items(self) -> str:
        effectiveness = F.col("control_effectiveness")
        overdue_view = self._view("overdue_actions")
        fallbacks = ", ".join(
            map(self._value, [policy.FALLBACK_UNIT, policy.FALLBACK_APPLICATION])
        )
        join_condition = " AND ".join(
            f"late.{name} <=> cited.{name}" for name in LINK_COLUMNS
        )
        return f"""
            WITH attributed AS (
                SELECT late.*, business_unit, application_name
                FROM {overdue_view} AS late JOIN ({self._cited_records()}) AS cited ON {join_condition}
                UNION ALL
                SELECT *, {fallbacks}
                FROM {overdue_view} AS late ANTI JOIN ({self._cited_units()}) AS cited ON {join_condition}
            )
            SELECT
                {self._value(attention.RISK_ITEM)} AS item_type,
                risk_id AS item_id,
                risk_title AS item_title,
                business_unit,
                application_name,
                risk_owner AS owner,
                residual_score AS priority_score,
                residual_rating AS severity,
                recommended_management_action AS recommended_action
            FROM {self._view("high_residual_risks")}
            UNION ALL
            SELECT
                {self._value(attention.CONTROL_ITEM)}, control_id, control_name,
                business_unit, application_name, control_owner, failed_tests + partial_tests,
                control_effectiveness, {self._value(rules.control_recommendation(effectiveness))}
            FROM {self._view("control_effectiveness")}
            WHERE {self._value(effectiveness != policy.EFFECTIVE)}
            UNION ALL
            SELECT
                {self._value(attention.ACTION_ITEM)}, action_id, action_title,
                business_unit, application_name, action_owner, days_overdue,
                severity, action_priority
            FROM attributed"""

    def _open_risks_by(self, group_column: str) -> str:
        return f"""
            SELECT {group_column}, {self._sql(*measures.risk_counts())}
            FROM {self._table("risks", rules.is_open_risk())} GROUP BY ALL"""

    def _tests_by_control(self) -> str:
        """Return SQL that aggregates test results per control.

        The total is derived from the per-result counts so all views need the same four counts.
        """
        _, *counts_by_result = result_counts()
        is_known_result = null_as_false(
            rules.has_result(policy.PASS, policy.FAIL, policy.PARTIAL)
        )
        return f"""
            SELECT *, passed_tests + failed_tests + partial_tests + other_tests AS total_tests
            FROM (
                SELECT
                    control_id,
                    {self._sql(*counts_by_result, other_tests=count_if(~is_known_result))},
                    sum(failed_samples) AS failed_samples,
                    max(test_date) AS latest_test_date
                FROM {self._table("control_tests")} GROUP BY ALL
            )"""

    def _controls_by(self, risk_column: str) -> str:
        """Return SQL that aggregates control measures by a column of the risks table.

        Pre-aggregating before each join reduces a skewed control or risk to a single row.
        """
        weak_tests_sql = f"""
            SELECT
                control_id,
                failed_tests AS failed_control_tests,
                partial_tests AS partial_control_tests
            FROM ({self._tests_by_control()}) WHERE passed_tests < total_tests"""
        return f"""
            SELECT {risk_column}, {_sum_columns_sql(*CONTROL_MEASURES)}
            FROM (
                SELECT risk_id, {_sum_columns_sql(*CONTROL_MEASURES)}
                FROM (SELECT *, 1 AS total_controls FROM {self._table("controls")})
                LEFT JOIN ({weak_tests_sql}) USING (control_id) GROUP BY ALL
            )
            JOIN {self._table("risks")} USING (risk_id) GROUP BY ALL"""

    def _actions_by_link(self, condition: Column) -> str:
        overdue_count = self._sql(
            overdue_actions=count_if(rules.is_overdue_action(self._as_of))
        )
        return f"""
            SELECT source_type, linked_record_id, count(*) AS open_actions, {overdue_count}
            FROM {self._table("issues_actions", condition)} GROUP BY ALL"""

    def _cited_units(self) -> str:
        return f"""
            SELECT source_type, linked_record_id, business_unit, count(*) AS matches
            FROM ({self._cited_records()}) GROUP BY ALL"""

    def _cited_records(self) -> str:
        """Return SQL for the link key, unit and application of rows referenced by open actions.

        Unreferenced rows are filtered out before the remaining joins. Both joins on the risks
        table reuse the same shuffle.
        """
        open_actions = self._table("issues_actions", rules.is_open_action())

        def select_referenced(table_name: str, source_type: str) -> str:
            id_col = self._tables[table_name].columns[0]
            return f"""
                SELECT {self._value(source_type)}, {id_col}, application_id FROM {self._table(table_name)}
                SEMI JOIN (SELECT DISTINCT linked_record_id FROM {open_actions})
                ON {_id_join_condition("linked_record_id", id_col)}"""

        return f"""
            SELECT
                source_type,
                linked_record_id,
                coalesce(business_unit, {self._value(policy.FALLBACK_UNIT)}) AS business_unit,
                coalesce(application_name, {self._value(policy.FALLBACK_APPLICATION)})
                    AS application_name
            FROM (
                {select_referenced("risks", policy.RISK_SOURCE)}
                UNION ALL {select_referenced("incidents", policy.INCIDENT_SOURCE)}
                UNION ALL {select_referenced("control_tests", policy.TEST_SOURCE)}
                LEFT JOIN {self._table("controls")} AS controls USING (control_id)
                LEFT JOIN {self._table("risks")} AS risks
                    ON {_id_join_condition("controls.risk_id", "risks.risk_id")}
            ) AS cited (source_type, linked_record_id, application_id)
            LEFT JOIN {self._table("applications")} USING (application_id)"""

    def _third(self, score_column: str, tie_breaker: str, labels: Sequence[str]) -> str:
        tertile = (
            f"ntile(3) OVER (ORDER BY {score_column} DESC, {tie_breaker} NULLS LAST)"
        )
        return f"elt({tertile}, {', '.join(map(self._value, labels))})"

    def _view(self, report_name: str) -> str:
        return f"{self._database}.{VIEW_NAMES[report_name]}"

    def _table(self, name: str, condition: Column | None = None) -> str:
        """Return a subquery that casts a table to its declared types and optionally filters it."""
        if condition is not None:
            return f"(SELECT * FROM {self._table(name)} WHERE {self._value(condition)})"
        casts = (
            f"cast({col} AS {dtype}) AS {col}"
            for col, dtype in self._tables[name].dtypes
        )
        return f"(SELECT {', '.join(casts)} FROM {self._database}.{name})"

    def _sql(self, *aliased_exprs: Column, **named_exprs: Column | str) -> str:
        """Render the expressions as a SQL select list."""
        columns = [
            *aliased_exprs,
            *(lit(value).alias(name) for name, value in named_exprs.items()),
        ]
        return ", ".join(f"{sql} AS {name}" for name, sql in self._printed(columns))

    def _value(self, value: Column | str) -> str:
        """Render a single expression or literal as SQL."""
        ((_, sql),) = self._printed([lit(value).alias("value")])
        return sql

    def _printed(self, columns: list[Column]) -> list[tuple[str, str]]:
        """Return each expression's alias and SQL text via the JVM, as PySpark has no API for it."""
        resolved = (
            self._every_column.select(columns)
            ._jdf.queryExecution()
            .analyzed()
            .expressions()
        )
        aliases = map(resolved.apply, range(len(columns)))
        return [(alias.name(), alias.child().sql()) for alias in aliases]


def _id_join_condition(left: str, right: str) -> str:
    """Prefix the join key with a hash, as in ``lookup_join``, so a skewed id can be split."""
    return f"xxhash64({left}) = xxhash64({right}) AND {left} = {right}"


def _sum_columns_sql(*columns: str) -> str:
    return ", ".join(f"sum({name}) AS {name}" for name in columns)


def _coalesce_zero_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)
