"""Reporting policy: dates, labels, thresholds and weights shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# Default reporting dates: the register snapshot date and the next quarterly report date.
REPORTING_DATE = date(2026, 6, 1)
NEXT_REPORTING_DATE = date(2026, 9, 1)

# Source table labels used by the business rules. They are matched exactly.
CLOSED = "Closed"
RETIRED = "Retired"
RISK_STATUSES = ("Open", "Treatment in progress", CLOSED)
PASS, FAIL, PARTIAL = "Pass", "Fail", "Partial"
RISK_SOURCE = "Risk"
TEST_SOURCE = "Control Test"
INCIDENT_SOURCE = "Incident PIR"
SEVERE_INCIDENT_LEVELS = ("High", "Major", "Critical")
SEVERE_ACTION_LEVELS = ("High", "Critical")
CRITICAL_APPLICATION = "Critical"

# Fallback labels for actions that cannot be mapped to a business unit or an application.
FALLBACK_UNIT = "Enterprise / Audit"
FALLBACK_APPLICATION = "Not application-specific"

# Valid ranges for likelihood and impact values, and for risk scores.
SCALE_RANGE = (1, 5)
SCORE_RANGE = (1, 25)

# Minimum risk score for each rating above Low.
CRITICAL_SCORE = 20
HIGH_SCORE = 15
MEDIUM_SCORE = 8

# Control effectiveness ratings, and their test count and pass rate (percent) thresholds.
EFFECTIVE = "Effective"
NEEDS_ATTENTION = "Needs Attention"
INEFFECTIVE = "Ineffective"
NOT_TESTED = "Not Tested"
INEFFECTIVE_FAILURES = 2
ATTENTION_PARTIALS = 2
EFFECTIVE_PASS_RATE = 90

# Ageing bands keyed by minimum days overdue (descending), and priority thresholds in days.
AGEING_BANDS = {90: "90+ days", 60: "60-89 days", 30: "30-59 days", 1: "1-29 days"}
NOT_OVERDUE = "Not overdue"
ESCALATE = "Escalate"
ESCALATION_DAYS = 60
MANAGEMENT_ATTENTION_DAYS = 30

# Labels for the top, middle and bottom tiers of business units and themes.
RAG_COLOURS = ("Red", "Amber", "Green")
THEME_PRIORITIES = ("Priority 1", "Priority 2", "Monitor")

# Maximum days allowed between consecutive tests of a control, by its stated frequency.
TEST_INTERVAL_DAYS = {
    "Daily": 1,
    "Weekly": 7,
    "Monthly": 31,
    "Quarterly": 92,
    "Annually": 366,
}


@dataclass(frozen=True)
class ExposureWeights:
    """Weight of each scored measure in the exposure score."""

    high_residual_risks: int = 5
    failed_control_tests: int = 1
    overdue_actions: int = 4
    high_severity_incidents: int = 3


@dataclass(frozen=True)
class RagThresholds:
    """Minimum exposure scores for a red or amber RAG status.

    Scores are weighted counts, so a large register needs higher thresholds than the defaults.
    """

    red: int = 55
    amber: int = 35

    def __post_init__(self) -> None:
        if self.amber > self.red:
            raise ValueError(
                f"amber ({self.amber}) must not lie above red ({self.red})"
            )


DEFAULT_WEIGHTS = ExposureWeights()
DEFAULT_THRESHOLDS = RagThresholds()
