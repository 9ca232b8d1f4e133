"""Test queries using inputs or expected results computed in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from riskloom.analysis.queries import key_person_centrality
from riskloom.catalog import QUERIES
from riskloom.cross_checks import list_cross_checks, build_cross_check_sql
from riskloom.history.queries import exposure_change_after_updates
from riskloom.quality.queries import executive_summary_loose_text, near_duplicate_risks
from tests.brute_force import apply_updates, page_rank
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_table,
    run_sql,
    write_tables,
)

OVERVIEW_SQL = build_cross_check_sql("executive_summary_ranked")


def test_loose_text_summary_matches_sql_on_normalized_labels(
    spark, tmp_path, messy, messy_dir
):
    label_columns = {
        "business_unit",
        "risk_status",
        "test_result",
        "severity",
        "source_type",
        "status",
    }

    def normalize(row):
        return {
            k: v.rstrip(" ").lower() if k in label_columns and v else v
            for k, v in row.items()
        }

    normalized_dir = write_tables(
        tmp_path, **{name: map(normalize, rows) for name, rows in messy.items()}
    )
    rag_literals = ("'Red'", "'Amber'", "'Green'")
    sql = re.sub(
        "'.*?'", lambda m: m[0] if m[0] in rag_literals else m[0].lower(), OVERVIEW_SQL
    )
    assert_matches_sql(
        executive_summary_loose_text(spark, messy_dir), sql, normalized_dir
    )


def test_exposure_change_compares_summaries_before_and_after_updates(
    spark, tmp_path, messy, messy_dir
):
    def summarize_by_unit(data_dir, as_of):
        rows = run_sql(OVERVIEW_SQL.replace("2026-06-01", as_of), data_dir).to_pylist()
        return {row["business_unit"]: row for row in rows}

    def compute_change(before, after):
        weights = {
            "high_residual_risks": 5,
            "failed_control_tests": 1,
            "overdue_actions": 4,
        }
        deltas = [
            weight * (after[name] - before[name]) for name, weight in weights.items()
        ]
        scores = before["risk_exposure_score"], after["risk_exposure_score"]
        return *scores, *deltas, before["executive_rag"], after["executive_rag"]

    risks = apply_updates(messy["risks"], messy["risk_updates"], "risk_id")
    actions = apply_updates(
        messy["issues_actions"], messy["action_updates"], "action_id"
    )
    updated_dir = write_tables(
        tmp_path, **{**messy, "risks": risks, "issues_actions": actions}
    )
    old = summarize_by_unit(messy_dir, "2026-06-01")
    new = summarize_by_unit(updated_dir, "2026-09-01")
    report_df = exposure_change_after_updates(spark, messy_dir)
    assert collect_by_key(report_df, *report_df.columns) == {
        unit: compute_change(old[unit], new[unit]) for unit in old
    }


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir"])
def test_key_person_centrality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    applications = {
        row["application_id"]: row for row in read_table(data_dir, "applications")
    }
    owner_app_pairs = [
        (row[role], app_id)
        for app_id, row in applications.items()
        for role in ("business_owner", "technology_owner")
    ] + [
        (risk["risk_owner"], risk["application_id"])
        for risk in read_table(data_dir, "risks")
        if risk["risk_status"] not in (None, "Closed")
        and risk["application_id"] in applications
    ]
    edges = {
        (name.strip(" ").lower(), app_id)
        for name, app_id in owner_app_pairs
        if name and name.strip(" ")
    }
    degrees = Counter(owner for owner, _ in edges)
    report_df = key_person_centrality(spark, data_dir)
    assert collect_by_key(report_df, *report_df.columns) == {
        owner: (degrees[owner], pytest.approx(rank, rel=1e-9))
        for owner, rank in page_rank(edges, 20).items()
    }


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir"])
def test_near_duplicate_risks_matches_brute_force_jaccard(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tokens_by_app = defaultdict(dict)
    for risk in read_table(data_dir, "risks"):
        tokens = {
            token.lower() for token in re.findall(r"[^\W_]+", risk["risk_title"] or "")
        }
        if tokens and risk["application_id"] is not None:
            tokens_by_app[risk["application_id"]][risk["risk_id"]] = tokens
    similarities = {
        (risk_id, other_id): len(tokens & other_tokens) / len(tokens | other_tokens)
        for tokens_by_risk in tokens_by_app.values()
        for risk_id, tokens in tokens_by_risk.items()
        for other_id, other_tokens in tokens_by_risk.items()
        if other_id < risk_id
    }
    actual = collect_by_key(
        near_duplicate_risks(spark, data_dir), "risk_id", "match_risk_id", "similarity"
    )
    assert set(actual) == {
        risk_id for (risk_id, _), score in similarities.items() if score >= 0.8
    }
    assert all(
        0.8 <= score == similarities[risk_id, other_id]
        for risk_id, (other_id, score) in actual.items()
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_cross_checks())))
def test_empty_input_returns_only_fixed_rows(spark, empty_dir, name):
    expected_row_counts = {
        "csv_to_executive_summary": 1,
        "executive_summary_loose_text": 1,
        "exposure_change_after_updates": 1,
        "scheduled_report_refresh": 3,
        "lasting_database_views": 2 * 9,
        "dashboard_model_export": 11,
        "catalog_report_database": 2,
        "live_clock_views": 9,
        "label_matching_audit": 9,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
