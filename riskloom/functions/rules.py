"""Row-level business rules for classifying risks, controls, incidents, actions and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom import policy
from riskloom.functions.dates import Day, days_since
from riskloom.functions.scoring import label_by_threshold, exact_ratio, translate
from riskloom.policy import RagThresholds

MONITOR = "Monitor"

# Recommended management action for a control, keyed by verdict.
CONTROL_RECOMMENDATIONS = {
    policy.INEFFECTIVE: "Escalate control remediation and retesting",
    policy.NEEDS_ATTENTION: "Review control design and recent test failures",
    policy.NOT_TESTED: "Confirm testing schedule and control ownership",
}

# Recommended management action for a risk, keyed by minimum residual score.
RISK_RECOMMENDATIONS = {
    policy.CRITICAL_SCORE: "Immediate executive attention",
    policy.HIGH_SCORE: "Prioritise remediation",
}

# Ratings above Low, keyed by minimum score.
RATINGS = {
    policy.CRITICAL_SCORE: "Critical",
    policy.HIGH_SCORE: "High",
    policy.MEDIUM_SCORE: "Medium",
}


def is_open_risk() -> Column:
    """Check whether the risk status is non-null and not Closed."""
    return col("risk_status") != policy.CLOSED


def is_high_risk() -> Column:
    """Check whether the risk is open with a residual score rated High or Critical."""
    return is_open_risk() & (col("residual_score") >= policy.HIGH_SCORE)


def is_open_action() -> Column:
    """Check whether the action status is non-null and not Closed."""
    return col("status") != policy.CLOSED


def is_overdue_action(as_of: Day) -> Column:
    """Check whether the action is open and past due, regardless of a stored Overdue status."""
    return is_open_action() & (col("due_date") < lit(as_of))


def is_critical_application() -> Column:
    """Check whether the application's criticality is Critical."""
    return col("criticality") == policy.CRITICAL_APPLICATION


def is_live_control() -> Column:
    """Check whether the control is not retired. A null status counts as live."""
    return ~col("control_status").eqNullSafe(policy.RETIRED)


def is_severe_incident() -> Column:
    """Check whether the incident's severity is High, Major or Critical."""
    return col("severity").isin(*policy.SEVERE_INCIDENT_LEVELS)


def has_result(*results: str) -> Column:
    """Check whether the test result is one of ``results``."""
    return col("test_result").isin(*results)


def has_source(source_type: str) -> Column:
    """Check whether the action has the given source type."""
    return col("source_type") == source_type


def score_rating(score: Column) -> Column:
    """Rate a score as Critical, High, Medium or Low. A null score is rated Low."""
    return label_by_threshold(score, RATINGS, "Low")


def risk_age_days(identified_date: Column, as_of: Day) -> Column:
    """Return the days since the risk was identified. The age keeps increasing after closure."""
    return days_since(identified_date, as_of)


def treatment_status(target_date: Column, status: Column, as_of: Day) -> Column:
    """Label a risk by whether it is still open after its target treatment date."""
    is_overdue = (status != policy.CLOSED) & (target_date < lit(as_of))
    return when(is_overdue, "Treatment Overdue").otherwise("On Track / Closed")


def risk_recommendation(residual: Column) -> Column:
    """Return the recommended management action for a residual score."""
    return label_by_threshold(residual, RISK_RECOMMENDATIONS, MONITOR)


def pass_rate_pct(passed: Column, total: Column) -> Column:
    """Return the percentage of tests passed, to two decimals, or null if there are no tests."""
    return exact_ratio(passed * 100, total)


def control_verdict(
    total: Column, failed: Column, partial: Column, pass_rate: Column
) -> Column:
    """Classify a control's effectiveness. Any failed test, however old, rules out Effective."""
    has_clean_record = (failed == 0) & (partial < policy.ATTENTION_PARTIALS)
    return (
        when(total == 0, policy.NOT_TESTED)
        .when(failed >= policy.INEFFECTIVE_FAILURES, policy.INEFFECTIVE)
        .when(
            has_clean_record & (pass_rate >= policy.EFFECTIVE_PASS_RATE),
            policy.EFFECTIVE,
        )
        .otherwise(policy.NEEDS_ATTENTION)
    )


def control_recommendation(verdict: Column) -> Column:
    """Return the recommended management action for a control verdict."""
    return coalesce(translate(verdict, CONTROL_RECOMMENDATIONS), lit(MONITOR))


def ageing_band(days: Column) -> Column:
    """Return the ageing band for the given number of days overdue."""
    return label_by_threshold(days, policy.AGEING_BANDS, policy.NOT_OVERDUE)


def ageing_band_sort(days: Column) -> Column:
    """Return a 1-based sort key that orders the ageing bands oldest first."""
    sort_keys = {
        min_days: rank for rank, min_days in enumerate(policy.AGEING_BANDS, start=1)
    }
    return label_by_threshold(days, sort_keys, len(sort_keys) + 1)


def action_priority(severity: Column, days: Column) -> Column:
    """Return the follow-up priority of an overdue action. Only severe actions are escalated."""
    should_escalate = severity.isin(*policy.SEVERE_ACTION_LEVELS) & (
        days >= policy.ESCALATION_DAYS
    )
    age_priority = label_by_threshold(
        days, {policy.MANAGEMENT_ATTENTION_DAYS: "Management attention"}, MONITOR
    )
    return when(should_escalate, policy.ESCALATE).otherwise(age_priority)


def absolute_rag(
    score: Column, thresholds: RagThresholds = policy.DEFAULT_THRESHOLDS
) -> Column:
    """Classify an exposure score as Red, Amber or Green using fixed thresholds."""
    red, amber, green = policy.RAG_COLOURS
    return label_by_threshold(
        score, {thresholds.amber: amber, thresholds.red: red}, green
    )
