"""Boundary tests for drill-down reports, using small inputs and hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.worked import HIGH_RISK_DEFAULTS, FALLBACK_UNIT, ago, moment, table

NORTH_APPLICATION = table("application_id business_unit", ("A", "North"))
ONE_SECOND = timedelta(seconds=1)


def test_open_action_ageing(worked):
    actions = table(
        "action_id status severity due_date",
        ("a", "Overdue", "High", ago(0)),
        ("b", "Overdue", "High", ago(59)),
        ("c", "closed", "High", ago(60)),
        ("d", "Open", "high", ago(90)),
        ("e", "Open", None, None),
        ("f", "Closed", "High", ago(90)),
        ("g", None, "High", ago(90)),
    )
    assert [
        row[4:] for row in worked("open_action_ageing", issues_actions=actions)
    ] == [
        (0, "Not overdue", 5, "Monitor", True),
        (59, "30-59 days", 3, "Management attention", False),
        (60, "60-89 days", 2, "Escalate", False),
        (90, "90+ days", 1, "Management attention", False),
        (None, "Not overdue", 5, "Monitor", False),
    ]


def test_overdue_ageing_by_unit_and_backlog_by_day(worked):
    tables = {
        "applications": NORTH_APPLICATION,
        "incidents": table(
            "incident_id application_id", ("I", "A"), ("I", "A"), ("I", None)
        ),
        "issues_actions": table(
            "action_id source_type linked_record_id due_date",
            ("a", "Incident PIR", "I", ago(29)),
            ("b", "Incident PIR", "I", ago(60)),
            ("c", None, "I", ago(900)),
            ("d", None, "I", None),
            status="Open",
            severity="Critical",
        ),
    }
    assert worked("overdue_ageing_by_unit", **tables) == [
        (FALLBACK_UNIT, "Incident PIR", 2, 1, 0, 1, 0, 1, 60),
        (FALLBACK_UNIT, None, 1, 0, 0, 0, 1, 1, 900),
        ("North", "Incident PIR", 2, 1, 0, 1, 0, 1, 60),
    ]
    backlog = {row[:2]: row[2:] for row in worked("overdue_backlog_by_day", **tables)}
    assert len(backlog) == 2 * 243 and backlog[FALLBACK_UNIT, date(2026, 1, 1)] == (
        1,
        0,
        1,
    )
    daily_counts = [backlog["North", ago(days)] for days in (60, 59, 28, -29, -30)]
    assert daily_counts == [(0, 0, 0), (1, 1, 0), (2, 1, 0), (2, 0, 0), (2, 0, 1)]


def test_link_repair_and_its_effect_on_exposure(worked):
    tables = {
        "applications": NORTH_APPLICATION,
        "risks": table("risk_id application_id", ("R", "A")),
        "controls": table("control_id risk_id", ("C", "R"), ("D", None), ("T1", "R")),
        "control_tests": table(
            "test_id test_result test_date",
            ("T1", "Fail", ago(10)),
            ("T2", "Partial", ago(10)),
            ("T3", "Pass", ago(10)),
            ("T4", "Partial", ago(9)),
            control_id="C",
        ),
        "issues_actions": table(
            "action_id linked_record_id due_date",
            ("a", "C", ago(10)),
            ("b", "C", None),
            ("c", "D", ago(-5)),
            ("d", "T1", ago(-5)),
            source_type="Control Test",
            status="Open",
        ),
    }
    assert worked("control_action_link_repair", **tables) == [
        ("a", "C", "T2", ago(10), "North"),
        ("b", "C", None, None, "North"),
        ("c", "D", None, None, FALLBACK_UNIT),
    ]
    assert worked("exposure_after_link_repair", **tables) == [
        (FALLBACK_UNIT, -1, 4, "Red", 0, "Amber"),
        ("North", 1, 1, "Amber", 5, "Red"),
    ]


def test_findings_without_action(worked):
    control_tests = table(
        "test_id test_result test_date",
        ("T1", "Fail", ago(3)),
        ("T1", "Fail", ago(5)),
        ("T1", "Pass", ago(9)),
        ("T2", "Fail", ago(1)),
        ("T3", "Fail", None),
    )
    incidents = table(
        "incident_id severity", ("I1", "Major"), ("I2", "Low"), opened_at=moment(2)
    )
    actions = table(
        "action_id source_type linked_record_id",
        ("a", "Control Test", "T2"),
        ("b", "Audit Finding", "I1"),
        status="Closed",
    )
    actual = worked(
        "findings_without_action",
        control_tests=control_tests,
        incidents=incidents,
        issues_actions=actions,
    )
    assert actual == [
        ("Failed test", "T1", ago(5), 5),
        ("Failed test", "T3", None, None),
        ("Severe incident", "I1", ago(-2), -2),
    ]


def test_application_scorecard_and_ledger(worked):
    tables = {
        "applications": [*NORTH_APPLICATION, {"application_id": "B"}],
        "risks": table(
            "risk_id application_id", ("R", "A"), ("S", "B"), **HIGH_RISK_DEFAULTS
        ),
        "controls": table("control_id risk_id", ("C", "R")),
        "control_tests": table(
            "test_id", *[("T",)] * 6, control_id="C", test_result="Fail"
        ),
        "incidents": table("incident_id application_id severity", ("I", "B", "High")),
        "issues_actions": table(
            "action_id source_type linked_record_id",
            ("a", "Control Test", "T"),
            ("b", "Risk", "S"),
            status="Open",
            due_date=ago(1),
        ),
    }
    assert worked("application_scorecard", **tables) == [
        ("A", "North", None, 1, 6, 6, 0, 35, "Amber"),
        ("B", None, None, 1, 0, 1, 1, 12, "Green"),
    ]
    assert worked("exposure_ledger", **tables) == [
        (FALLBACK_UNIT, "overdue_actions", "b", 1, 4),
        ("North", "failed_control_tests", "T", 6, 6),
        ("North", "high_residual_risks", "R", 1, 5),
        ("North", "overdue_actions", "a", 6, 24),
    ]


def test_exposure_concentration_cuts_off_at_exactly_eighty_percent(worked):
    applications = table("application_id", *zip("ABCD"))
    risks = table(
        "risk_id application_id", *zip("12345", "DDDBA"), **HIGH_RISK_DEFAULTS
    )
    assert worked("exposure_concentration", applications=applications, risks=risks) == [
        ("A", 5, 2, 20, 0.8, True),
        ("B", 5, 3, 25, 1.0, False),
        ("C", 0, 4, 25, 1.0, False),
        ("D", 15, 1, 15, 0.6, True),
    ]


def test_exposure_weight_sensitivity(worked):
    # North scores 4, 5 or 6 and South 4, 6 or 8. North wins ties, so it ranks first in four of
    # the nine combinations.
    assert worked(
        "exposure_weight_sensitivity",
        applications=[
            *NORTH_APPLICATION,
            {"application_id": "B", "business_unit": "South"},
        ],
        risks=table("risk_id application_id", ("R", "A"), **HIGH_RISK_DEFAULTS),
        incidents=table("incident_id", *zip("12"), application_id="B", severity="High"),
    ) == [
        (FALLBACK_UNIT, 3, 3, 3, 0, 0, 81),
        ("North", 2, 1, 2, 36, 45, 0),
        ("South", 1, 1, 2, 45, 36, 0),
    ]


def test_unit_theme_matrix_and_heatmap(worked):
    risks = table(
        "risk_id application_id risk_category inherent_impact residual_score target_treatment_date",
        ("1", "A", "Cyber", 5, 15, ago(1)),
        ("2", "A", None, 5, 14, ago(0)),
        ("3", "gone", "Cyber", 5, None, None),
        ("4", "A", "Cyber", 6, 19, None),
        risk_status="Open",
        inherent_score=20,
        inherent_likelihood=1,
    )
    assert worked("unit_theme_matrix", applications=NORTH_APPLICATION, risks=risks) == [
        ("all", None, None, 4, 1, 2, 1, 4.0),
        ("cell", "North", "Cyber", 2, 1, 2, 1, 3.0),
        ("cell", "North", None, 1, 1, 0, 0, 6.0),
        ("cell", None, "Cyber", 1, 0, 0, 0, None),
        ("theme", None, "Cyber", 3, 1, 2, 1, 3.0),
        ("theme", None, None, 1, 1, 0, 0, 6.0),
        ("unit", "North", None, 3, 1, 2, 1, 4.0),
        ("unit", None, None, 1, 0, 0, 0, None),
    ]
    cells = worked(
        "likelihood_impact_heatmap", applications=NORTH_APPLICATION, risks=risks
    )
    assert cells.pop(4) == ("North", 1, 5, 2, 1, 14.5)
    assert [cell[3:] for cell in cells] == [(0, 0, None)] * 24


def test_theme_cooccurrence(worked):
    risk_rows = zip("12345678", "AAABBBCD", "xxyxyzxz")
    risks = table(
        "risk_id application_id risk_category", *risk_rows, risk_status="Open"
    )
    assert worked("theme_cooccurrence", risks=risks) == [
        (["x", "y"], 2, 0.5, pytest.approx(4 / 3))
    ]


def test_control_coverage_and_verdict_breakdown(worked):
    tables = {
        "risks": table(
            "risk_id", *zip("1234"), risk_category="Cyber", **HIGH_RISK_DEFAULTS
        ),
        "controls": table(
            "control_id risk_id control_status",
            ("a", "2", "Retired"),
            ("b", "3", "retired"),
            ("c", "4", None),
            ("d", "gone", None),
        ),
        "control_tests": table(
            "control_id test_result failed_samples",
            ("a", "Pass", None),
            ("b", "Fail", 3),
            ("c", "Pass", 0),
        ),
    }
    assert worked("high_risk_control_cover", **tables) == [
        ("1", 15, 0, 0, 0, "No control"),
        ("2", 15, 1, 0, 0, "Retired only"),
        ("3", 15, 1, 1, 0, "No effective control"),
        ("4", 15, 1, 1, 1, "Covered"),
    ]
    assert worked("control_verdict_breakdown", **tables) == [
        ("Cyber", None, None, 3, 2, 1, 0, 0, 3, Decimal("66.67")),
        (None, None, None, 1, 0, 0, 0, 1, 0, None),
    ]


def test_risk_dossier_and_pagination(worked):
    tables = {
        "risks": table("risk_id", *zip("RS"), **HIGH_RISK_DEFAULTS),
        "controls": table(
            "control_id", *((f"C{i:02}",) for i in range(99)), risk_id="R"
        ),
        "control_tests": table(
            "test_id", *zip("TT"), control_id="C00", test_result="Fail"
        ),
        "issues_actions": table(
            "action_id source_type linked_record_id due_date",
            ("a", "Control Test", "T", ago(1)),
            ("b", "Risk", "R", None),
            ("c", "Control Test", "C00", None),
            status="Open",
        ),
    }
    expected_actions = [
        {"action_id": "a", "overdue": True},
        {"action_id": "b", "overdue": False},
    ]
    (_, _, controls, actual_actions), empty_dossier = worked("risk_dossier", **tables)
    assert controls[0] == {
        "control_id": "C00",
        "verdict": "Ineffective",
        "failed_tests": 2,
    }
    assert (len(controls), actual_actions, empty_dossier) == (
        99,
        expected_actions,
        ("S", 15, [], []),
    )
    assert worked("risk_dossier_pages", **tables) == [
        ("R", 1, 15, controls, expected_actions[:1]),
        ("R", 2, 15, [], expected_actions[1:]),
        ("S", 1, 15, [], []),
    ]


def test_recent_effectiveness_and_schedule_gaps(worked):
    controls = table(
        "control_id frequency", ("a", "Weekly"), ("b", "Daily"), ("c", "daily")
    )
    control_tests = table(
        "test_result test_date",
        ("Fail", ago(366)),
        ("Pass", ago(365)),
        ("Pass", ago(7)),
        ("Pass", ago(7)),
        ("Fail", ago(0)),
        ("Pass", ago(-30)),
        control_id="a",
    )
    assert worked(
        "recent_control_effectiveness", controls=controls, control_tests=control_tests
    )[:2] == [
        ("a", 3, 0, 0, "Effective", "Ineffective", True),
        ("b", 0, 0, 0, "Not Tested", "Not Tested", False),
    ]
    assert worked(
        "control_test_schedule_gaps", controls=controls, control_tests=control_tests
    ) == [
        ("a", 7, 4, 358, 1, 0, False),
        ("b", 1, 0, None, 0, None, True),
    ]


def test_control_failure_episodes(worked):
    results = ["Fail", "Pass", "Partial", "Fail", "Pass", "Pass", "Fail"]
    control_tests = table(
        "test_result test_date",
        *zip(results, map(ago, [9, 9, 8, 7, 5, 4, 2])),
        control_id="a",
    )
    assert worked("control_failure_episodes", control_tests=control_tests) == [
        ("a", ago(9), ago(7), 2, ago(5), 4),
        ("a", ago(2), ago(2), 1, None, None),
    ]


def test_monthly_pass_rate_trend(worked):
    test_dates = [
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 2, 9),
        date(2026, 2, 9),
        date(2026, 4, 1),
    ]
    control_tests = table(
        "test_result test_date",
        *zip(["Pass", "Pass", "Fail", None, "Fail"], test_dates),
    )
    assert worked("monthly_pass_rate_trend", control_tests=control_tests) == [
        (None, date(2026, 1, 1), 1, 1, 0, 1.0, 1.0, None),
        (None, date(2026, 2, 1), 3, 1, 1, 1 / 3, 0.5, 1.0),
        (None, date(2026, 4, 1), 1, 0, 1, 0.0, 0.25, None),
    ]


def test_incident_sla_by_month(worked):
    opened_at = moment(0) - ONE_SECOND
    incidents = table(
        "incident_id severity sla_breached resolved_at recorded_at",
        ("1", "High", True, opened_at + 900 * ONE_SECOND, moment(1)),
        ("1", "Low", False, opened_at + 10 * ONE_SECOND, moment(2)),
        ("2", "Major", True, opened_at + 21 * ONE_SECOND, moment(1)),
        ("3", "Low", None, opened_at - ONE_SECOND, moment(1)),
        application_id="A",
        opened_at=opened_at,
    )
    actual = worked(
        "incident_sla_by_month", applications=NORTH_APPLICATION, incidents=incidents
    )
    assert actual == [("North", date(2026, 5, 1), 3, 1, 1, 0.5, 15.5)]


def test_incident_recurrence_lookback_is_exactly_thirty_days(worked):
    just_past_window = moment(30) + timedelta(microseconds=1)
    opened_times = [
        moment(0),
        moment(0),
        moment(1),
        moment(30),
        just_past_window,
        moment(40),
    ]
    incidents = table(
        "incident_id opened_at", *zip("123451", opened_times), application_id="A"
    )
    assert [row[3:] for row in worked("incident_recurrence", incidents=incidents)] == [
        (0, None, False),
        (0, None, False),
        (2, moment(0), False),
        (3, moment(1), True),
        (2, moment(30), False),
    ]


def test_incidents_match_failed_tests_one_to_thirty_days_earlier(worked):
    test_rows = zip("ababb", map(ago, [0, 1, 31, 30, 30]))
    assert worked(
        "incidents_after_failed_tests",
        risks=table("risk_id application_id", ("R", "A")),
        controls=table("control_id", *zip("ab"), risk_id="R"),
        control_tests=table("control_id test_date", *test_rows, test_result="Fail"),
        incidents=table(
            "incident_id application_id",
            *zip("12", "AB"),
            severity="High",
            opened_at=moment(0),
        ),
    ) == [("A", "1", ago(0), 3, 1, ago(1)), ("B", "2", ago(0), 0, 0, None)]


def test_incident_spike_must_exceed_three_standard_deviations(worked):
    # Counts that alternate between 1 and 3 have a mean of 2 and a standard deviation of 1.
    counts_by_app = {"A": [1, 3] * 14 + [5], "B": [1, 3] * 14 + [6], "C": [4], "D": [5]}
    incidents = [
        {
            "incident_id": f"{day}/{i}",
            "application_id": app_id,
            "opened_at": moment(day),
        }
        for app_id, daily_counts in counts_by_app.items()
        for day, count in enumerate(daily_counts)
        for i in range(count)
    ]
    actual = worked("incident_spike_days", incidents=incidents * 2)
    assert actual == [("B", ago(-28), 6, 2.0, 1.0), ("D", ago(0), 5, 0.0, 0.0)]


def test_owner_workload(worked):
    assert worked(
        "owner_workload",
        risks=table(
            "risk_id risk_owner", ("1", " ÅSA"), ("2", "  "), **HIGH_RISK_DEFAULTS
        ),
        controls=table("control_id control_owner", ("a", "åsa "), ("b", "\t")),
        issues_actions=table(
            "action_id due_date",
            ("a", ago(0)),
            ("b", ago(4)),
            action_owner="Åsa",
            status="Open",
        ),
    ) == [
        ("\t", 0, 0, 1, 1, 0, 0, None),
        ("åsa", 1, 1, 1, 1, 2, 1, 4),
        (None, 1, 1, 0, 0, 0, 0, None),
    ]


def test_ownership_clusters(worked):
    applications = table(
        "application_id business_owner technology_owner criticality",
        ("A", "kim", "", "Critical"),
        ("B", "Lee", " KIM", "critical"),
        ("C", None, "lee", "Critical"),
        ("D", "", None, None),
    )
    actual = worked("ownership_clusters", applications=applications)
    assert actual == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
    ]


def test_top_attention_per_unit(worked):
    risks = table(
        "risk_id residual_score",
        *zip("abcdef", [15, 15, 15, 20, 15, 15]),
        risk_status="Open",
    )
    assert [
        row[:4] + row[-1:] for row in worked("top_attention_per_unit", risks=risks)
    ] == [
        (None, "High Residual Risk", position, risk_id, 6)
        for position, risk_id in enumerate("dabce", 1)
    ]
