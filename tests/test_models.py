"""Tests for model accuracy on held-out data, data leakage and handling of edge-case input."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from riskloom.cross_checks import build_cross_check_sql
from riskloom.models import queries
from tests.support import collect_by_key, read_table, rows_of, run_sql, write_tables

NEW_YEAR = date(2026, 1, 1)
MARCH = date(2026, 3, 1)
MAY = date(2026, 5, 4)

# Per binary classifier: ground-truth query name, minimum AUC and maximum calibration bias.
MODEL_EXPECTATIONS = {
    "predict_sla_breach": ("breach_outcomes", 0.65, 0.05),
    "predict_control_failure": ("failure_outcomes", 0.70, 0.04),
    "predict_action_closure": ("closure_outcomes", 0.68, 0.03),
}


def sql_by_key(name, data_dir):
    rows = (
        list(row.values())
        for row in run_sql(build_cross_check_sql(name), data_dir).to_pylist()
    )
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def collect_validated_predictions(spark, name, data_dir):
    """Validate the scored rows, then return probabilities and labels for the labelled ones."""
    report = getattr(queries, name)(spark, data_dir)
    rows = collect_by_key(report, *report.columns)
    labels = {key: label for key, (_, label) in rows.items()}
    assert labels == sql_by_key(MODEL_EXPECTATIONS[name][0], data_dir)
    assert all(0 <= probability <= 1 for probability, _ in rows.values())
    return np.array([row for row in rows.values() if row[1] is not None]).T


def assert_no_leakage(spark, name, column, data_dir, altered_dir):
    """Assert that the model's predictions match on the original and altered datasets."""
    reports = [getattr(queries, name)(spark, path) for path in (data_dir, altered_dir)]
    before, after = (
        collect_by_key(report, report.columns[0], column) for report in reports
    )
    assert before and after == pytest.approx(before, rel=1e-4)


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_classifiers_meet_auc_and_calibration_thresholds(spark, sample_dir, name):
    probabilities, labels = collect_validated_predictions(spark, name, sample_dir)
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = pd.Series(probabilities).rank() @ labels
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    _, min_auc, max_bias = MODEL_EXPECTATIONS[name]
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_classifiers_score_every_row_of_messy_input(spark, messy_dir, name):
    assert collect_validated_predictions(spark, name, messy_dir).size


def test_models_return_predictions_without_training_data(spark, tmp_path):
    timestamp = datetime(2026, 4, 1, tzinfo=UTC)
    data_dir = write_tables(
        tmp_path,
        applications=[{"application_id": "a", "business_unit": "North"}],
        risks=[{"risk_id": "r", "risk_title": "?", "identified_date": MARCH}],
        controls=[{"control_id": "c"}],
        incidents=[
            {"incident_id": "i", "opened_at": timestamp, "recorded_at": timestamp}
        ],
        issues_actions=[{"action_id": "x", "status": "Open"}],
    )
    for name in MODEL_EXPECTATIONS:
        assert 0 <= getattr(queries, name)(spark, data_dir).first()[1] <= 1
    assert (
        1
        <= queries.expected_residual_score(spark, data_dir).first().expected_score
        <= 25
    )
    assert queries.suggest_risk_category(spark, data_dir).collect() == [
        ("r", None, None, None)
    ]
    assert queries.application_risk_segments(spark, data_dir).collect() == [
        ("a", 0, 0, 0, 0, 1)
    ]
    forecast = queries.forecast_unit_incidents(spark, data_dir)
    assert [row.forecast_incidents for row in forecast.collect()] == [0] * 28


def test_breach_model_has_no_label_leakage(spark, tmp_path, messy):
    def alter_outcome(row):
        is_scored = row["opened_at"] and row["opened_at"].date() >= MARCH
        return {**row, "sla_breached": True, "resolved_at": None} if is_scored else row

    incidents = list({row["incident_id"]: row for row in messy["incidents"]}.values())
    data_dirs = [
        write_tables(tmp_path / name, **{**messy, "incidents": rows})
        for name, rows in [
            ("plain", incidents),
            ("altered", map(alter_outcome, incidents)),
        ]
    ]
    assert_no_leakage(spark, "predict_sla_breach", "breach_probability", *data_dirs)


def test_failure_model_ignores_post_cutoff_and_undated_tests(
    spark, tmp_path, messy, messy_dir
):
    pre_cutoff_rows = [
        row for row in messy["control_tests"] if (row["test_date"] or MARCH) < MARCH
    ]
    altered_dir = write_tables(tmp_path, **{**messy, "control_tests": pre_cutoff_rows})
    assert_no_leakage(
        spark, "predict_control_failure", "failure_probability", messy_dir, altered_dir
    )


def test_closure_model_has_no_label_leakage(spark, tmp_path, messy, messy_dir):
    def collect_predictions(data_dir):
        report = queries.predict_action_closure(spark, data_dir)
        return collect_by_key(report, *report.columns)

    before = collect_predictions(messy_dir)
    action_id = min(
        action_id for action_id, (_, closed) in before.items() if not closed
    )
    new_update = {
        **messy["action_updates"][0],
        "update_id": 10**6,
        "action_id": action_id,
    }
    updates = [
        *messy["action_updates"],
        {**new_update, "status": "Closed", "is_delete": False},
    ]
    after = collect_predictions(
        write_tables(tmp_path, **{**messy, "action_updates": updates})
    )
    assert after[action_id] == (pytest.approx(before[action_id][0], rel=1e-4), True)


def test_expected_scores_beat_mean_baseline(spark, sample_dir):
    training_scores = [
        risk["residual_score"]
        for risk in read_table(sample_dir, "risks")
        if (risk["identified_date"] or NEW_YEAR) < NEW_YEAR
        and 1 <= (risk["residual_score"] or 0) <= 25
    ]
    scored = queries.expected_residual_score(spark, sample_dir).toPandas()
    assert (
        scored.understated == (scored.expected_score - scored.residual_score >= 4)
    ).all()
    valid = scored[scored.residual_score.between(1, 25)]
    mae = (valid.residual_score - valid.expected_score).abs().mean()
    assert mae <= 0.6 * (valid.residual_score - np.mean(training_scores)).abs().mean()


def test_category_suggestions_meet_accuracy_threshold(spark, sample_dir):
    scored = queries.suggest_risk_category(spark, sample_dir).toPandas().dropna()
    assert (scored.risk_category == scored.suggested_category).mean() >= 0.8


def test_category_model_predicts_every_class_at_high_cardinality(spark, tmp_path):
    risks = [
        {
            "risk_id": f"{category}/{n}",
            "risk_category": f"Theme {category}",
            "risk_title": f"the subject{category} fails",
            "identified_date": date(2025, 1, 1) if n else MARCH,
        }
        for category in range(160)
        for n in range(2 + category % 9)
    ]
    scored = queries.suggest_risk_category(
        spark, write_tables(tmp_path, risks=risks)
    ).collect()
    assert sum(row.suggested_category == row.risk_category for row in scored) == 160


def test_score_and_category_models_ignore_labels_of_new_risks(
    spark, tmp_path, messy, messy_dir
):
    def is_new(risk):
        return risk["identified_date"] and risk["identified_date"] >= NEW_YEAR

    def write_altered_risks(dir_name, get_overrides):
        risks = [
            {**risk, **get_overrides(risk)} if is_new(risk) else risk
            for risk in messy["risks"]
        ]
        return write_tables(tmp_path / dir_name, risks=risks)

    def relabel_and_reformat(risk):
        title = risk["risk_title"]
        return {"risk_category": "Other", "risk_title": title and f" {title.upper()} "}

    rescored_dir = write_altered_risks("rescored", lambda risk: {"residual_score": 1})
    assert_no_leakage(
        spark, "expected_residual_score", "expected_score", messy_dir, rescored_dir
    )
    reworded_dir = write_altered_risks("reworded", relabel_and_reformat)
    assert_no_leakage(
        spark, "suggest_risk_category", "confidence", messy_dir, reworded_dir
    )

    report = queries.expected_residual_score(spark, messy_dir)
    predictions = collect_by_key(report, "risk_id", "expected_score")
    assert set(predictions) == {
        risk["risk_id"] for risk in messy["risks"] if is_new(risk)
    }
    assert all(1 <= score <= 25 for score in predictions.values())


def test_titled_risks_outside_training_set_get_known_category(spark, messy, messy_dir):
    titled_risks = [
        risk for risk in messy["risks"] if (risk["risk_title"] or "").strip(" ")
    ]
    train_labels = {
        risk["risk_id"]: risk["risk_category"]
        for risk in titled_risks
        if risk["risk_category"] and (risk["identified_date"] or NEW_YEAR) < NEW_YEAR
    }
    report = queries.suggest_risk_category(spark, messy_dir)
    suggestions = collect_by_key(report, "risk_id", "suggested_category", "confidence")
    assert set(suggestions) == {risk["risk_id"] for risk in titled_risks} - set(
        train_labels
    )
    assert all(
        label in train_labels.values() and 0 <= prob <= 1
        for label, prob in suggestions.values()
    )


def test_segments_are_compact_clusters_with_correct_counts(spark, sample_dir):
    rows = queries.application_risk_segments(spark, sample_dir).toPandas()
    counts = rows.iloc[:, 1:5].to_numpy()
    segment = rows.segment.to_numpy() - 1
    expected_counts = sql_by_key("application_counts", sample_dir)
    assert dict(zip(rows.application_id, map(tuple, counts))) == expected_counts
    log_counts = np.log1p(counts)
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert distances[np.arange(len(rows)), segment].sum() <= 0.5 * (features**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_counts = run_sql(
        build_cross_check_sql("daily_unit_incidents"), sample_dir
    ).to_pylist()
    actual = {
        (row["business_unit"], row["day"]): row["incidents"] for row in daily_counts
    }
    units = {row["business_unit"] for row in read_table(sample_dir, "applications")} - {
        None
    }
    rows = queries.forecast_unit_incidents(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 28 * len(units)
    assert all(row.actual_incidents == actual.get(row[:2], 0) for row in rows)
    y_true = [row.actual_incidents for row in rows]
    baseline = [
        actual.get((row[0], MAY + timedelta(row.day.weekday() - 7)), 0) for row in rows
    ]
    assert math.dist([row.forecast_incidents for row in rows], y_true) <= math.dist(
        baseline, y_true
    )


def test_forecast_fits_trend_and_weekly_seasonality_on_noiseless_data(spark, tmp_path):
    start = datetime(2026, 5, 4, 9, tzinfo=UTC)
    incidents = []
    for day in range(-210, 28):
        volume = (60 + day // 7) * (1 if day % 7 >= 5 else 3)
        common_fields = {"application_id": "a", "opened_at": start + timedelta(day)}
        incidents += [
            {"incident_id": f"{day}/{n}", **common_fields} for n in range(volume)
        ]
    applications = [{"application_id": "a", "business_unit": "North"}]
    data_dir = write_tables(tmp_path, applications=applications, incidents=incidents)
    for row in queries.forecast_unit_incidents(spark, data_dir).collect():
        assert row.forecast_incidents == pytest.approx(row.actual_incidents, rel=0.005)


@pytest.mark.parametrize("days_on_record", [10, 365])
def test_forecast_is_robust_to_old_outlier_incident(spark, tmp_path, days_on_record):
    start = datetime(2026, 5, 4, 9, tzinfo=UTC)
    counts = np.random.default_rng(1).poisson(100, days_on_record + 28)
    days = np.repeat(np.arange(-days_on_record, 28), counts).tolist()

    def run_forecast(*outlier_days):
        incidents = [
            {
                "incident_id": str(n),
                "application_id": "a",
                "opened_at": start + timedelta(day),
            }
            for n, day in enumerate([*days, *outlier_days])
        ]
        applications = [{"application_id": "a", "business_unit": "North"}]
        data_dir = write_tables(
            tmp_path / str(sum(outlier_days)),
            applications=applications,
            incidents=incidents,
        )
        return [
            row.forecast_incidents
            for row in sorted(
                queries.forecast_unit_incidents(spark, data_dir).collect()
            )
        ]

    clean_forecast = run_forecast()
    y_true = counts[-28:]
    assert math.dist(clean_forecast, y_true) <= math.dist(
        np.tile(counts[-35:-28], 4), y_true
    )
    for weeks_old in (60, 150, 500):
        assert run_forecast(-7 * weeks_old) == pytest.approx(clean_forecast, rel=0.02)


def test_forecast_ignores_post_cutoff_incidents(spark, tmp_path, messy, messy_dir):
    def collect_forecasts(data_dir):
        rows = queries.forecast_unit_incidents(spark, data_dir).collect()
        return {row[:2]: row.forecast_incidents for row in rows}

    dated_rows = [row for row in messy["incidents"] if row["opened_at"]]
    pre_cutoff_rows = [row for row in dated_rows if row["opened_at"].date() < MAY]
    altered_dir = write_tables(tmp_path, **{**messy, "incidents": pre_cutoff_rows})
    assert collect_forecasts(altered_dir) == pytest.approx(collect_forecasts(messy_dir))


def test_topics_detect_injected_phrases_and_trends(spark, tmp_path):
    rng = random.Random(5)
    weights = {
        "lacks a second approver": (1, 8),
        "kept on paper": (8, 1),
        "never rehearsed": (5, 5),
    }
    subjects = {
        "Cyber": "Signing key",
        "Privacy": "Cookie banner",
        "Vendor": "Exit clause",
    }
    risks = []
    for n in range(900):
        is_recent, category = n % 2, rng.choice(list(subjects))
        (phrase,) = rng.choices(
            list(weights), [pair[is_recent] for pair in weights.values()]
        )
        risks.append(
            {
                "risk_id": f"r{n}",
                "risk_category": category,
                "risk_title": f"{subjects[category]} no{n} {phrase}",
                "identified_date": MAY if is_recent else date(2025, 5, 4),
            }
        )
    report = queries.emerging_risk_topics(spark, write_tables(tmp_path, risks=risks))
    topics = {row["topic"]: row for row in rows_of(report)}
    assert {topic: row["trend"] for topic, row in topics.items()} == {
        "lacks a second approver": "Growing",
        "kept on paper": "Fading",
        "never rehearsed": "Steady",
    }
    for topic, row in topics.items():
        assert row["risk_count"] == sum(topic in risk["risk_title"] for risk in risks)


def test_long_phrase_in_few_recent_risks_forms_single_topic(spark, tmp_path):
    phrase = "supplier access keys never rotated after staff leave"
    long_phrase = " ".join(f"word{n}" for n in range(60))
    titles = [(f"{phrase.split()[n % 8]} no{n}", date(2025, 1, 1)) for n in range(5000)]
    titles += [(f"no{n} {phrase}", MAY) for n in range(8)]
    titles += [(f"{long_phrase} no{n}", MAY) for n in range(30)]
    risks = [
        {
            "risk_id": str(n),
            "risk_category": str(n % 3),
            "risk_title": title,
            "identified_date": day,
        }
        for n, (title, day) in enumerate(titles)
    ]
    report = queries.emerging_risk_topics(spark, write_tables(tmp_path, risks=risks))
    assert collect_by_key(report, "topic", "risk_count", "trend") == {
        phrase: (8, "Growing"),
        long_phrase: (30, "Growing"),
    }
