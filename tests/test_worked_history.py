"""Tests for history reports and audits, using small inputs and hand-calculated results."""

from datetime import date

from tests.worked import HIGH_RISK_DEFAULTS, FALLBACK_UNIT, ago, moment, table

UNIT_APPLICATIONS = table(
    "application_id business_unit", ("A", "North"), ("B", "South")
)


def test_risk_history_version_numbers_continue_after_delete(worked):
    updates = table(
        "update_id changed_at is_delete residual_score",
        (1, moment(1), False, 15),
        (3, moment(2), False, 9),
        (2, moment(2), False, 20),
        (4, moment(3), True, None),
        (5, moment(4), False, 9),
        (5, moment(4), False, 9),
        risk_id="R",
        risk_status="Open",
    )
    risks = table("risk_id", ("R",), **HIGH_RISK_DEFAULTS)
    assert worked("risk_history_versions", risks=risks, risk_updates=updates) == [
        ("R", 1, 15, "Open", None, None, moment(2), False),
        ("R", 2, 9, "Open", None, moment(2), moment(3), False),
        ("R", 3, 9, "Open", None, moment(4), None, True),
    ]


def test_high_risks_point_in_time(worked):
    updates = table(
        "update_id changed_at recorded_at is_delete",
        (1, moment(29), moment(30), False),
        (2, moment(61), moment(61), True),
        risk_id="R",
        application_id="B",
        **HIGH_RISK_DEFAULTS,
    )
    risks = table("risk_id application_id", ("R", "A"), **HIGH_RISK_DEFAULTS)
    assert worked(
        "high_risks_point_in_time",
        applications=UNIT_APPLICATIONS,
        risks=risks,
        risk_updates=updates,
    ) == [
        (date(2026, 7, 1), "North", 0, 1),
        (date(2026, 7, 1), "South", 1, 0),
        (date(2026, 8, 1), "South", 1, 1),
    ]


def test_daily_exposure_tracks_risk_reassignment_and_deletion(worked):
    history = worked(
        "daily_exposure_history",
        applications=UNIT_APPLICATIONS,
        risks=table("risk_id application_id", ("R", "A"), **HIGH_RISK_DEFAULTS),
        risk_updates=table(
            "update_id changed_at is_delete",
            (1, moment(2), False),
            (2, moment(3), True),
            risk_id="R",
            application_id="B",
            **HIGH_RISK_DEFAULTS,
        ),
        controls=table("control_id risk_id", ("C", "R")),
        control_tests=table(
            "recorded_at",
            (moment(0),),
            (moment(1),),
            test_id="T",
            control_id="C",
            test_result="Fail",
        ),
        issues_actions=table(
            "action_id source_type linked_record_id status due_date",
            ("a", "Control Test", "T", "Open", ago(1)),
        ),
    )
    assert len(history) == 93 * 3
    assert [row for row in history[:15] if row[6]] == [
        (ago(0), FALLBACK_UNIT, 0, 0, 1, 0, 4, "Amber"),
        (ago(0), "North", 1, 0, 0, 0, 5, "Red"),
        (ago(-1), "North", 1, 1, 1, 0, 10, "Red"),
        (ago(-2), "North", 1, 2, 2, 0, 15, "Red"),
        (ago(-3), "South", 1, 2, 2, 0, 15, "Red"),
        (ago(-4), FALLBACK_UNIT, 0, 0, 2, 0, 8, "Red"),
    ]


def test_rating_migration_and_worklist_changes(worked):
    tables = {
        "risks": table("risk_id", *zip("1234"), **HIGH_RISK_DEFAULTS),
        "risk_updates": table(
            "update_id risk_id is_delete risk_status residual_score",
            (1, "1", False, "Open", 20),
            (2, "2", False, "Open", 19),
            (3, "3", False, None, 15),
            (4, "5", True, None, None),
            changed_at=moment(1),
        ),
        "issues_actions": table(
            "action_id status due_date", ("a", "Open", date(2026, 8, 31))
        ),
    }
    assert worked("risk_rating_migration", **tables) == [
        ("Absent", "Absent", 1, 1.0),
        ("High", "Closed", 1, 0.25),
        ("High", "Critical", 1, 0.25),
        ("High", "High", 2, 0.5),
    ]
    item_type = "High Residual Risk"
    default_action = "Prioritise remediation"
    urgent_action = "Immediate executive attention"
    assert worked("attention_worklist_changes", **tables) == [
        (
            item_type,
            "1",
            "changed",
            None,
            None,
            "High",
            "Critical",
            default_action,
            urgent_action,
        ),
        (item_type, "3", "removed", None, None, "High", None, default_action, None),
        ("Overdue Remediation", "a", "added", None, None, None, None, None, "Monitor"),
    ]


def test_due_date_slippage_and_burn_down(worked):
    tables = {
        "issues_actions": table("action_id status due_date", ("a", "Open", ago(0))),
        "action_updates": table(
            "update_id changed_at is_delete status due_date",
            (1, moment(0.5), False, "Closed", ago(-5)),
            (2, moment(7), False, "Open", ago(-2)),
            (3, moment(8), True, None, None),
            (4, moment(14), False, "Open", None),
            (5, moment(15), False, "Open", ago(-12)),
            (5, moment(15), False, "Open", ago(-12)),
            action_id="a",
        ),
    }
    assert worked("action_due_date_slippage", **tables) == [
        ("a", ago(0), ago(-12), 2, 15, 1)
    ]
    assert worked("remediation_burn_down", **tables) == [
        (ago(0), 0, 0, 1, 0, 0),
        (ago(-7), 0, 1, 0, 1, 0),
        (ago(-14), 1, 0, 0, 0, 1),
    ]


def test_referential_integrity_duplicate_and_reconciliation_audits(worked):
    tables = {
        "applications": UNIT_APPLICATIONS,
        "risks": table(
            "risk_id application_id",
            *zip("1234", ["A", "A ", "A ", None]),
            **HIGH_RISK_DEFAULTS,
        ),
        "control_tests": table("test_id test_result", ("T", "Fail"), ("T", "Fail")),
        "incidents": table(
            "application_id", ("A",), (None,), incident_id="I", severity="High"
        ),
        "issues_actions": table(
            "action_id source_type linked_record_id status due_date",
            ("a", "Incident PIR", "I", "Open", ago(1)),
        ),
    }
    assert worked("broken_link_audit", **tables) == [
        ("control_tests", "controls", 2, 2, 0, 0, 0),
        ("controls", "risks", 0, 0, 0, 0, 0),
        ("incidents", "applications", 2, 1, 1, 0, 0),
        ("issues_actions", "control_tests", 0, 0, 0, 0, 0),
        ("issues_actions", "incidents", 1, 0, 1, 0, 0),
        ("issues_actions", "risks", 0, 0, 0, 0, 0),
        ("risks", "applications", 4, 1, 1, 2, 1),
    ]
    assert worked("repeated_record_audit", **tables) == [
        ("control_tests", "T", 2, 1, []),
        ("incidents", "I", 2, 2, ["application_id"]),
    ]
    assert worked("unit_report_reconciliation", **tables) == [
        ("failed_control_tests", 2, 0, 2, 0, 0),
        ("high_residual_risks", 4, 1, 3, 0, 0),
        ("high_severity_incidents", 2, 1, 1, 0, 0),
        ("overdue_actions", 1, 2, 0, 1, 1),
    ]


def test_register_column_profile(worked):
    tiers = ["É", " é", "É", " é", "   ", None, "😀"]
    applications = table("application_id tier", *zip("ABCDEFG", tiers))
    profile = {
        row[:2]: row[2:]
        for row in worked("register_column_profile", applications=applications)
    }
    assert profile["applications", "tier"] == (7, 1, 1, 4, 3, 3, " é", 2)
    assert profile["applications", "criticality"] == (7, 7, 0, 0, 0, None, None, 0)


def test_data_quality_offenders(worked):
    assert worked(
        "data_quality_offenders",
        applications=table(
            "application_id criticality", ("A", "Critical"), ("B", "critical")
        ),
        risks=table(
            "risk_id risk_owner", ("1", " "), ("2", "\t"), **HIGH_RISK_DEFAULTS
        ),
        controls=table("control_id risk_id control_status", ("C", "2", "Retired")),
        issues_actions=table(
            "action_id due_date", ("a", ago(1)), ("b", ago(0)), status="Open"
        ),
    ) == [
        ("Controls missing owner", "C", "High"),
        ("Critical applications missing technology owner", "A", "High"),
        ("High residual risks without linked controls", "1", "Critical"),
        ("Overdue actions without owner", "a", "High"),
        ("Risks missing owner", "1", "High"),
    ]


def test_quality_gate_releases_unit_at_exact_threshold(worked):
    risks = [
        {
            "risk_id": f"{app_id}{i}",
            "application_id": app_id,
            "risk_owner": "kim" if i else "",
        }
        for app_id, count in (("A", 20), ("B", 19))
        for i in range(count)
    ]
    assert worked(
        "quality_gated_release", applications=UNIT_APPLICATIONS, risks=risks
    ) == [
        (FALLBACK_UNIT, 0, 0, True, 0, "Red"),
        ("North", 20, 1, True, 0, "Amber"),
        ("South", 19, 1, False, 0, "Green"),
    ]


def test_retention_archives_only_fully_expired_unreferenced_ids(worked):
    test_dates = [ago(366), ago(366), ago(365), ago(366), None, ago(366), ago(366)]
    assert worked(
        "log_retention_archive",
        applications=UNIT_APPLICATIONS[:1],
        risks=table("risk_id application_id", ("R", "A")),
        controls=table("control_id risk_id", ("C", "R")),
        control_tests=table(
            "test_id test_date",
            *zip("1123345", test_dates),
            control_id="C",
            test_result="Fail",
        ),
        incidents=table(
            "incident_id severity opened_at", ("I", "High", moment(-365.5))
        ),
        issues_actions=table(
            "action_id linked_record_id status",
            ("a", "4", "Open"),
            ("b", "5", "Closed"),
            source_type="Control Test",
            due_date=ago(1),
        ),
    ) == [
        (FALLBACK_UNIT, 0, 0, 0, 0, 0),
        ("North", 4, 3, 0, 0, 11),
        (None, 0, 0, 0, 1, 0),
    ]


def test_high_risk_exit_review_uses_only_strictly_earlier_evidence(worked):
    risk_updates = table(
        "update_id changed_at is_delete risk_status residual_score",
        (1, moment(1), False, "Open", None),
        (2, moment(2), False, "Open", 20),
        (3, moment(2), False, None, 20),
        (3, moment(2), False, None, 20),
        (4, moment(3), True, None, None),
        (5, moment(4), False, "closed", 16),
        (6, moment(5), True, "Open", 25),
        risk_id="R",
    )
    control_tests = table(
        "test_id control_id test_result recorded_at",
        ("T1", "C", "Fail", moment(1)),
        ("T1", "C", "Fail", moment(1)),
        ("T2", "C", "Pass", moment(3)),
        ("T3", "D", "Fail", moment(0)),
        ("T4", "D", "Fail", moment(4)),
    )
    action_defaults = {"action_id": "X", "source_type": "Risk", "status": "Open"}
    action_updates = table(
        "update_id changed_at linked_record_id",
        (1, moment(1), "Other"),
        (2, moment(2), "R"),
        (4, moment(4), "Other"),
        (3, moment(4), "R"),
        is_delete=False,
        **action_defaults,
    )
    closure_update = table(
        "update_id risk_id changed_at is_delete", (7, "S", moment(1), False)
    )
    assert worked(
        "high_risk_exit_review",
        risks=table("risk_id", ("R",), ("S",), **HIGH_RISK_DEFAULTS),
        risk_updates=risk_updates + closure_update,
        controls=table("control_id", ("C",), ("D",), risk_id="R"),
        control_tests=control_tests,
        issues_actions=table("linked_record_id", ("R",), **action_defaults),
        action_updates=action_updates,
    ) == [
        (1, "R", moment(1), "rescored", 15, 0, 1, True),
        (3, "R", moment(2), "closed", 20, 1, 0, True),
        (6, "R", moment(5), "deleted", 16, 2, 0, True),
        (7, "S", moment(1), "closed", 15, 0, 0, False),
    ]


def test_time_to_close_censors_deleted_and_still_open_intervals(worked):
    updates = table(
        "update_id action_id changed_at is_delete status severity",
        (1, "A", moment(0.9), False, "Open", "High"),
        (2, "A", moment(1.1), False, "Closed", "Low"),
        (3, "A", moment(2), False, "Open", "High"),
        (4, "A", moment(3), False, "Closed", "High"),
        (5, "B", moment(0), False, "Open", "High"),
        (6, "B", moment(1), True, None, None),
        (7, "B", moment(2), False, "Open", "High"),
        (8, "B", moment(5), False, None, "High"),
        (9, "C", moment(0), False, "Open", "High"),
        (9, "C", moment(0), False, "Open", "High"),
        (10, "D", moment(9), False, "Open", None),
        (11, "Old", moment(4), False, "Closed", "High"),
    )
    existing_actions = table("action_id status severity", ("Old", "Open", "High"))
    assert worked(
        "remediation_time_to_close",
        issues_actions=existing_actions,
        action_updates=updates,
    ) == [
        ("High", 1, 4, 1, 1, 0.75),
        ("High", 3, 2, 1, 0, 0.375),
        ("High", 9, 1, 0, 1, 0.375),
        (None, 0, 1, 0, 1, 1.0),
    ]
