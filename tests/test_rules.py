"""Boundary tests for each business rule threshold."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from riskloom import RagThresholds
from riskloom.functions import dates, rules, text
from riskloom.functions.scoring import exact_ratio


def evaluate_rule(spark, rule, *cases):
    """Return the rule's result for each case, given as one argument or a tuple of arguments."""
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    return list(
        spark.range(1).select(*(rule(*map(lit, case)) for case in arguments)).first()
    )


def assert_rule_results(spark, rule, expected):
    assert dict(zip(expected, evaluate_rule(spark, rule, *expected))) == expected


def test_score_rating(spark):
    ratings = {None: "Low", 7: "Low", 8: "Medium", 14: "Medium", 15: "High", 19: "High"}
    assert_rule_results(
        spark, rules.score_rating, {**ratings, 20: "Critical", 99: "Critical"}
    )


def test_risk_recommendation(spark):
    recommendations = {
        14: "Monitor",
        15: "Prioritise remediation",
        20: "Immediate executive attention",
    }
    assert_rule_results(
        spark, rules.risk_recommendation, {**recommendations, None: "Monitor"}
    )


def test_ageing_band_labels_and_sort_key(spark):
    days = [None, 0, 1, 29, 30, 59, 60, 89, 90]
    assert evaluate_rule(spark, rules.ageing_band_sort, *days) == [
        5,
        5,
        4,
        4,
        3,
        3,
        2,
        2,
        1,
    ]
    labels = ["Not overdue", "1-29 days", "30-59 days", "60-89 days", "90+ days"]
    assert evaluate_rule(spark, rules.ageing_band, *days) == [
        labels[n // 2] for n in range(9)
    ]


def test_only_severe_actions_are_escalated(spark):
    priorities = {
        ("Critical", 29): "Monitor",
        ("Critical", 30): "Management attention",
        ("Critical", 59): "Management attention",
        ("Critical", 60): "Escalate",
        ("High", 60): "Escalate",
        ("high", 60): "Management attention",
        (None, 400): "Management attention",
        ("High", None): "Monitor",
    }
    assert_rule_results(spark, rules.action_priority, priorities)


def test_control_verdict_uses_rounded_pass_rate(spark):
    def compute_verdict(total, passed, failed, partial):
        return rules.control_verdict(
            total, failed, partial, rules.pass_rate_pct(passed, total)
        )

    verdicts = {
        (0, 0, 0, 0): "Not Tested",
        (20_000, 17_999, 0, 0): "Effective",
        (20_000, 17_998, 0, 0): "Needs Attention",
        (10, 9, 0, 1): "Effective",
        (100, 98, 0, 2): "Needs Attention",
        (100, 99, 1, 0): "Needs Attention",
        (100, 98, 2, 0): "Ineffective",
    }
    assert_rule_results(spark, compute_verdict, verdicts)


def test_effective_control_recommendation_is_monitor(spark):
    assert_rule_results(spark, rules.control_recommendation, {"Effective": "Monitor"})


def test_absolute_rag(spark):
    assert_rule_results(
        spark, rules.absolute_rag, {34: "Green", 35: "Amber", 54: "Amber", 55: "Red"}
    )
    no_amber = RagThresholds(red=9, amber=9)
    assert_rule_results(
        spark, lambda score: rules.absolute_rag(score, no_amber), {8: "Green", 9: "Red"}
    )
    with pytest.raises(ValueError, match="amber"):
        RagThresholds(red=1, amber=2)


def test_exact_ratio_rounds_ties_away_from_zero_and_overflows_to_null(spark):
    ratios = {
        (201, 200): Decimal("1.01"),
        (-201, 200): Decimal("-1.01"),
        (2, 3): Decimal("0.67"),
    }
    assert_rule_results(
        spark, exact_ratio, {**ratios, (1, 0): None, (199_999, 200): None}
    )


def test_is_blank_treats_only_spaces_as_whitespace(spark):
    assert_rule_results(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\xa0": False},
    )


def test_owner_and_label_normalization(spark):
    assert_rule_results(spark, text.owner_key, {" ÅSA ": "åsa", "  ": None, "\t": "\t"})
    assert_rule_results(spark, text.fold_label, {" Closed  ": " closed", None: None})


def test_words_extracts_alphanumeric_tokens(spark):
    assert_rule_results(
        spark, text.words, {"Größe, 2x_再確認!": ["größe", "2x", "再確認"], "?!": []}
    )


def test_date_functions_use_utc(spark):
    month_end = datetime(2026, 5, 31, 23, 59, 59, 999_999, UTC)
    pre_epoch = datetime(1969, 12, 31, tzinfo=UTC)
    assert_rule_results(
        spark,
        dates.utc_date,
        {month_end: date(2026, 5, 31), pre_epoch: date(1969, 12, 31)},
    )
    assert_rule_results(spark, dates.utc_month, {month_end: date(2026, 5, 1)})
    assert_rule_results(spark, dates.utc_hour, {month_end: 23, pre_epoch: 0})
