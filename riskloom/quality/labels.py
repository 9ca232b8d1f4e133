"""Reports with loose label matching, emulating a collation that ignores case and trailing spaces."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from riskloom import policy
from riskloom.concurrency import run_concurrently
from riskloom.functions import rules
from riskloom.functions.scoring import translate
from riskloom.functions.text import fold_label
from riskloom.operators.reshape import sum_by_key, repeat_rows, union_by_name
from riskloom.plans import executive
from riskloom.plans.actions import overdue_actions
from riskloom.plans.attention import build_worklist
from riskloom.plans.controls import with_effectiveness_rating
from riskloom.plans.risks import high_residual_risks, risk_base
from riskloom.plans.shared import (
    LinkedStages,
    SharedStages,
    link,
    repeat_by_match_count,
    materialize_together,
)
from riskloom.plans.views import VIEW_NAMES
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

# Label columns that the reports compare or group by, with the policy constants each must match.
_LABEL_CONSTANTS = {
    "applications": {
        "business_unit": (policy.FALLBACK_UNIT,),
        "criticality": (policy.CRITICAL_APPLICATION,),
    },
    "risks": {"risk_category": (), "risk_status": (policy.CLOSED,)},
    "control_tests": {"test_result": (policy.PASS, policy.FAIL, policy.PARTIAL)},
    "incidents": {"severity": policy.SEVERE_INCIDENT_LEVELS},
    "issues_actions": {
        "source_type": (policy.RISK_SOURCE, policy.TEST_SOURCE, policy.INCIDENT_SOURCE),
        "status": (policy.CLOSED,),
        "severity": policy.SEVERE_ACTION_LEVELS,
    },
}

# Detail reports display these labels without comparing them.
_DISPLAY_ONLY_COLUMNS = ("business_unit", "criticality", "risk_category")
_MATCH_MODES = ("exact", "loose")

# Id column of each record-level report. The other reports have one row per unit, theme or rule.
_DETAIL_REPORT_KEYS = {
    "risk_base": "risk_id",
    "control_effectiveness": "control_id",
    "high_residual_risks": "risk_id",
    "overdue_actions": "action_id",
    "attention_items": "item_id",
}
_TEST_RESULT_BY_COUNT_COLUMN = {
    "passed_tests": policy.PASS,
    "failed_tests": policy.FAIL,
    "partial_tests": policy.PARTIAL,
}
# Maximum 64-bit words in the broadcast bitmap that flags unmatched rows. Must be a power of two.
_BITMAP_WORDS = 1 << 19


def with_normalized_labels(tables: Tables, but: Collection[str] = ()) -> Tables:
    """Lowercase labels and strip trailing spaces, except in the columns listed in ``but``.

    A normalized label that matches a policy constant is mapped to that constant's spelling, so
    the exact comparisons in the standard reports work unchanged.
    """
    return Tables(
        lambda name: tables[name].withColumns(_normalized_label_exprs(name, but))
    )


def executive_summary_loose_text(tables: Tables, as_of: date) -> DataFrame:
    """Build the ranked executive summary with loose label matching and normalized unit names."""
    summary = executive.executive_summary(with_normalized_labels(tables), as_of)
    return executive.with_relative_rag(_lowercase_fallback_unit(summary))


def build_normalized_reports(
    tables: Tables,
    as_of: date,
    linked_stages: LinkedStages | None = None,
    exact_high_risks: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the nine reports with loose label matching, keyed by name.

    Aggregate reports show normalized labels, while detail reports keep the original ones. To reuse
    existing results, pass the output of ``build_shared_joins`` as ``linked_stages`` and the
    exact-match ``high_residual_risks`` as ``exact_high_risks``.
    """
    tests, controls, actions = linked_stages or build_shared_joins(tables)
    loose_counts = {
        name: coalesce(col("loose")[name], lit(0))
        for name in _TEST_RESULT_BY_COUNT_COLUMN
    }
    controls = with_effectiveness_rating(controls.withColumns(loose_counts)).drop(
        "loose"
    )
    actions = _normalize_rule_labels(actions.where("is_loose"), "issues_actions").where(
        rules.is_open_action()
    )
    unit_actions = actions.withColumn(
        "business_unit", _normalized_label_exprs("applications")["business_unit"]
    )
    loose_stages = LinkedStages(tests.withColumns(loose_counts), controls, unit_actions)
    reports = SharedStages(
        with_normalized_labels(tables), [as_of], loose_stages
    ).reports(as_of)

    detail_tables = tables.replace(risks=_normalize_rule_labels(tables.risks, "risks"))
    # Loose matching can close a risk but never reopen one, so filtering the exact result is enough.
    high_risks = (
        high_residual_risks(tables, as_of)
        if exact_high_risks is None
        else exact_high_risks
    )
    high_risks = _normalize_rule_labels(high_risks, "risks").where(rules.is_high_risk())
    overdue = overdue_actions(
        _normalize_rule_labels(tables.issues_actions, "issues_actions"), as_of
    )
    overdue_by_application = repeat_by_match_count(
        _restore_original_labels(overdue_actions(actions, as_of))
    )
    summary = _lowercase_fallback_unit(reports["executive_summary"])
    return reports | {
        "risk_base": _restore_original_labels(
            risk_base(detail_tables, as_of, "stored")
        ),
        "high_residual_risks": _restore_original_labels(high_risks),
        "overdue_actions": _restore_original_labels(overdue),
        "executive_summary": summary,
        "executive_summary_ranked": executive.with_relative_rag(summary),
        "attention_items": build_worklist(high_risks, controls, overdue_by_application),
    }


def build_shared_joins(tables: Tables) -> LinkedStages:
    """Join controls and open actions to their applications, materialized once for both match modes.

    The joins can be shared because ids always match exactly. Controls are rated with exact matching
    and also include their ``loose`` test counts. An action that is open in either mode is joined
    on both its original source type (``is_exact``) and its normalized one (``is_loose``), which
    are usually the same.
    """
    normalized_result = _normalized_label_exprs("control_tests")["test_result"]
    loose_counts = [
        count_if(normalized_result == label).alias(name)
        for name, label in _TEST_RESULT_BY_COUNT_COLUMN.items()
    ]

    source_type = col("source_type")
    actions = (
        tables.issues_actions.withColumn("open", rules.is_open_action())
        .transform(_normalize_rule_labels, "issues_actions")
        .where(col("open") | rules.is_open_action())
        .withColumn("sources", array("stored.source_type", source_type))
        .transform(_restore_original_labels)
        .withColumn("source_type", explode(array_distinct("sources")))
        .withColumn("is_exact", source_type.eqNullSafe(col("sources")[0]))
        .withColumn("is_loose", source_type.eqNullSafe(col("sources")[1]))
        .drop("open", "sources")
    )
    return link(tables, actions, struct(*loose_counts).alias("loose"))


def audit_label_matching(tables: Tables, output_dir: str, as_of: date) -> DataFrame:
    """Write the ``loose`` reports and their diff with the exact ones (``unpaired``); return counts."""
    spark = tables.risks.sparkSession
    exact, loose = _build_exact_and_normalized_reports(tables, as_of)
    loose = TableSet(spark, f"{output_dir}/loose").replace(loose)

    def diff_report(name: str) -> DataFrame:
        return _diff_reports(exact[name], loose[name], _DETAIL_REPORT_KEYS.get(name))

    diffs = dict(zip(loose, run_concurrently(spark, diff_report, loose)))
    unmatched = TableSet(spark, f"{output_dir}/unpaired").replace(diffs)

    only_exact, only_loose = (count_if(col("side") == side) for side in _MATCH_MODES)
    loose_rows = count_if(col("side") == "stored")
    tagged_dfs = (
        df.select(lit(view).alias("view_name"), "side")
        for name, view in VIEW_NAMES.items()
        for df in (loose[name].withColumn("side", lit("stored")), unmatched[name])
    )
    all_view_names = explode(lit(list(VIEW_NAMES.values()))).alias("view_name")
    return (
        union_by_name([spark.range(0, 1, 1, 1).select(all_view_names), *tagged_dfs])
        .groupBy("view_name")
        .agg(
            (loose_rows - only_loose + only_exact).alias("exact_rows"),
            loose_rows.alias("loose_rows"),
            only_exact.alias("only_exact"),
            only_loose.alias("only_loose"),
        )
    )


def _build_exact_and_normalized_reports(
    tables: Tables, as_of: date
) -> list[dict[str, DataFrame]]:
    """Build the exact and loose reports, each keyed by name, computing shared stages once."""
    tests, controls, actions = linked_stages = build_shared_joins(tables)
    high_risks = materialized(high_residual_risks(tables, as_of))
    loose = build_normalized_reports(tables, as_of, linked_stages, high_risks)

    controls = controls.drop("loose")
    open_actions = actions.where(col("is_exact") & rules.is_open_action())
    stages = SharedStages(tables, [as_of], LinkedStages(tests, controls, open_actions))
    overdue = repeat_by_match_count(stages.overdue_actions(as_of))
    exact = stages.reports(as_of) | {
        "high_residual_risks": high_risks,
        "attention_items": build_worklist(high_risks, controls, overdue),
    }
    checks_key = "data_quality_checks"
    exact[checks_key], loose[checks_key] = materialize_together(
        exact[checks_key], loose[checks_key]
    )
    return [exact, loose]


def _normalized_label_exprs(table: str, but: Collection[str] = ()) -> dict[str, Column]:
    def normalize(column: str, constants: tuple[str, ...]) -> Column:
        normalized = fold_label(column)
        canonical_labels = {constant.lower(): constant for constant in constants}
        return (
            coalesce(translate(normalized, canonical_labels), normalized)
            if constants
            else normalized
        )

    constants_by_column = _LABEL_CONSTANTS.get(table, {})
    return {
        column: normalize(column, constants_by_column[column])
        for column in constants_by_column
        if column not in but
    }


def _normalize_rule_labels(records: DataFrame, table: str) -> DataFrame:
    """Normalize the labels that rules compare, keeping the originals in a ``stored`` struct."""
    label_exprs = _normalized_label_exprs(table, but=_DISPLAY_ONLY_COLUMNS)
    return records.withColumn("stored", struct(*label_exprs)).withColumns(label_exprs)


def _restore_original_labels(report: DataFrame) -> DataFrame:
    label_cols = report.schema["stored"].dataType.names
    return report.withColumns({name: col("stored")[name] for name in label_cols}).drop(
        "stored"
    )


def _lowercase_fallback_unit(summary: DataFrame) -> DataFrame:
    return summary.replace(
        policy.FALLBACK_UNIT, policy.FALLBACK_UNIT.lower(), "business_unit"
    )


def _diff_reports(exact: DataFrame, loose: DataFrame, id_col: str | None) -> DataFrame:
    """Return the multiset symmetric difference, compared on normalized values, tagged by ``side``."""
    normalized_cols = [
        fold_label(name) if dtype == "string" else col(name)
        for name, dtype in exact.dtypes
    ]
    row = struct(*exact.columns)
    sign = col("sign")
    signed_rows = union_by_name(
        [exact.withColumn("sign", lit(1)), loose.withColumn("sign", lit(-1))]
    )
    net_count = F.sum(sign)
    unmatched = (
        (_find_diff_candidates(signed_rows, id_col) if id_col else signed_rows)
        .groupBy(*normalized_cols)
        .agg(
            F.abs(net_count).alias("copies"),
            when(net_count > 0, _MATCH_MODES[0])
            .otherwise(_MATCH_MODES[1])
            .alias("side"),
            when(net_count > 0, F.min(when(sign > 0, row)))
            .otherwise(F.min(when(sign < 0, row)))
            .alias("row"),
        )
        .where(col("copies") > 0)
    )
    return repeat_rows(unmatched.select("side", "row.*", "copies"), "copies")


def _find_diff_candidates(signed_rows: DataFrame, id_col: str) -> DataFrame:
    """Prefilter to the unmatched rows, plus a few false positives, by shuffling only digests.

    Both match modes keep a record's original labels, so signs are summed by a 128-bit digest of the
    raw values. Each digest with a nonzero sum sets the bit for its normalized id in a bounded-size
    bitmap. Rows that are equal after normalization share a bit, so they pass the filter together
    for the full comparison.
    """
    columns = signed_rows.drop("sign").columns
    # Spark's hash functions skip nulls, so include a null flag for each column.
    hash_inputs = [*columns, *map(isnull, columns)]
    digest_cols = {
        name: xxhash64(lit(name), *hash_inputs) for name in ("_high", "_low")
    }
    slot = F.hash(fold_label(id_col)).bitwiseAND(_BITMAP_WORDS * 64 - 1)
    with_slot = signed_rows.withColumn("_slot", slot)
    bit_position_cols = {
        "_word": shiftright("_slot", 6),
        "_bit": expr("shiftleft(1L, _slot & 63)"),
    }
    bitmap = (
        sum_by_key(
            ["_slot", *digest_cols], with_slot.withColumns(digest_cols).drop(*columns)
        )
        .where(col("sign") != 0)
        .withColumns(bit_position_cols)
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    is_bit_set = coalesce("_bits", lit(0)).bitwiseAND(col("_bit")) != 0
    candidates = (
        with_slot.withColumns(bit_position_cols)
        .join(broadcast(bitmap), "_word", "left")
        .where(is_bit_set)
    )
    # Materialize because Spark is very slow to plan the full comparison on top of the digests.
    return materialized(candidates.select(*signed_rows.columns))
