"""Helpers for building synthetic input rows for tests with hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

from tests.support import records

FALLBACK_UNIT = "Enterprise / Audit"
HIGH_RISK_DEFAULTS = {"risk_status": "Open", "residual_score": 15}


def table(columns, *rows, **shared_values):
    """Build row dicts from space-separated column names, value tuples and shared column values."""
    return [row | shared_values for row in records(columns, *rows)]


def ago(days):
    """Return the date `days` days before the reporting date."""
    return date(2026, 6, 1) - timedelta(days)


def moment(days):
    """Return the UTC timestamp `days` days after the start of the reporting date."""
    return datetime(2026, 6, 1, tzinfo=UTC) + timedelta(days)
