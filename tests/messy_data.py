"""Generate small random tables that satisfy key constraints but otherwise contain dirty data.

All names, titles and malformed CSV lines here are synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import product

from riskloom.sources.schemas import DATE, INT, SCHEMAS, SOURCE_TABLES, TIME

UNITS = [
    "North",
    "north",
    "North ",
    "South",
    "",
    " ",
    "Enterprise / Audit",
    "Fjärd, Land & Sea",
    "\U0001f3ed works",
    "Ａ wide",
    "007",
]
CATEGORIES = ["Cyber", "Privacy", "Vendor", "Legacy", "cyber", "", "Élan"]
OWNERS = [
    "",
    "  ",
    "\t",
    " ",
    "Desk",
    " desk ",
    "ÅSA",
    "åsa",
    *(f"P{n}" for n in range(40)),
]
TITLES = [
    "",
    " ",
    "  padded  ",
    'say "so"',
    "a,b",
    "back\\slash\\",
    'mixed\\"quote',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    '"',
    '""',
    "null",
    "\\N",
    "#note",
    "再確認 проверка",
    "Größe",
    "nul\x00inside",
    "\ufeffmarked",
    "\ttab\u2028",
    "backup tape lost in depot",
    "Backup tape LOST in depot!",
    "long " * 3000,
]
SCORES = [*range(1, 26), 7, 8, 14, 15, 19, 20, 0, -4, 31]
SNAPSHOT_TIME = datetime(2026, 6, 1, tzinfo=UTC)


class _RandomValueGenerator(random.Random):
    def pick(self, values):
        """Return a random value or None, skewed so about a third of draws are the first value."""
        draw = self.random()
        return (
            None if draw < 0.08 else values[0] if draw < 0.38 else self.choice(values)
        )

    def link(self, prefix, count):
        return self.pick(
            [*(f"{prefix}{n}" for n in range(count + 2)), f"{prefix}1 ", ""]
        )

    def day(self, min_days, max_days):
        offsets = [
            self.randint(min_days, max_days),
            0,
            -1,
            -29,
            -30,
            -59,
            -60,
            -89,
            -90,
            -365,
            -366,
        ]
        offset = self.pick(offsets[:1] * 10 + offsets)
        return None if offset is None else SNAPSHOT_TIME.date() + timedelta(offset)

    def moment(self, min_days, max_days):
        """Return a coarse-grained timestamp, so ties and exact window boundaries are common."""
        days = self.choice(
            [self.randint(min_days, max_days), min_days, min_days + 7, min_days + 30]
        )
        micros = self.choice([0, 0, 0, 1, 999_999])
        return SNAPSHOT_TIME + timedelta(
            days, minutes=30 * self.randrange(9), microseconds=micros
        )


def generate_messy_rows(seed):
    """Generate rows for all nine tables, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    tables = {
        "applications": [_make_application(rng, f"A{n}") for n in range(40)],
        "risks": [_make_risk(rng, f"R{n}") for n in range(150)],
        "controls": [_make_control(rng, f"C{n}") for n in range(120)],
        "issues_actions": [_make_action(rng, f"X{n}") for n in range(300)],
        "control_tests": _with_duplicates(
            rng, [_make_control_test(rng) for _ in range(600)]
        ),
        "incidents": _with_duplicates(rng, [_make_incident(rng) for _ in range(500)]),
        "risk_updates": _make_updates(rng, _make_risk, "R", 170),
        "action_updates": _make_updates(rng, _make_action, "X", 320),
    }
    return {**tables, "export_lines": _make_export_lines(rng, tables)}


def generate_extreme_rows(seed):
    """Generate messy rows with some integers, dates and timestamps set to boundary values."""
    dates = [
        date(1500, 1, 1),
        date(1582, 10, 10),
        date(1969, 12, 31),
        date(9998, 12, 31),
    ]
    extremes = {
        INT: [2**31 - 1, -(2**31), 1000, -1000],
        DATE: [date.min, *dates, date.max],
        TIME: [datetime.combine(day, time.max, UTC) for day in dates],
    }
    rng = _RandomValueGenerator(seed)
    tables = generate_messy_rows(seed)
    for name in (*SOURCE_TABLES, "risk_updates", "action_updates"):
        for row, field in product(tables[name], SCHEMAS[name]):
            if field.dataType in extremes and rng.random() < 0.04:
                row[field.name] = rng.choice(extremes[field.dataType])
    return tables


def _make_application(dice, application_id):
    return {
        "application_id": application_id,
        "application_name": dice.pick(["Ledger", "Portal", "", "Ledger "]),
        "business_unit": dice.pick(UNITS),
        "criticality": dice.pick(["Critical", "High", "Low", "critical"]),
        "business_owner": dice.pick(OWNERS),
        "technology_owner": dice.pick(OWNERS),
        "hosting_model": dice.pick(["Cloud", "On site"]),
        "data_sensitivity": dice.pick(["Public", "Restricted"]),
        "tier": dice.pick(["T1", "T2"]),
    }


def _make_risk(dice, risk_id):
    return {
        "risk_id": risk_id,
        "application_id": dice.link("A", 40),
        "risk_category": dice.pick(CATEGORIES),
        "risk_title": dice.pick(TITLES),
        "risk_owner": dice.pick(OWNERS),
        "inherent_likelihood": dice.pick([3, 1, 2, 4, 5, 0, 6]),
        "inherent_impact": dice.pick([5, 1, 2, 3, 4, -1]),
        "inherent_score": dice.pick([25, *SCORES]),
        "residual_score": dice.pick([15, *SCORES]),
        "risk_status": dice.pick(
            ["Open", "Treatment in progress", "Closed", "closed", "Closed "]
        ),
        "identified_date": dice.day(-500, 20),
        "target_treatment_date": dice.day(-100, 100),
    }


def _make_control(dice, control_id):
    return {
        "control_id": control_id,
        "risk_id": dice.link("R", 150),
        "control_name": dice.pick(TITLES),
        "control_type": dice.pick(["Preventive", "Detective"]),
        "frequency": dice.pick(
            ["Daily", "Weekly", "Monthly", "Quarterly", "Annually", "daily"]
        ),
        "control_owner": dice.pick(OWNERS),
        "control_status": dice.pick(["Active", "Retired", "retired", "Design gap"]),
        "key_control": dice.pick(["Y", "N"]),
    }


def _make_action(dice, action_id):
    link_targets = [
        ("Risk", "R", 150),
        ("Control Test", "T", 500),
        ("Incident PIR", "I", 400),
        ("Control Test", "C", 120),
        ("Audit Finding", "I", 400),
        ("RISK ", "R", 150),
    ]
    source_type, prefix, count = dice.pick(link_targets) or (None, "R", 150)
    return {
        "action_id": action_id,
        "source_type": source_type,
        "linked_record_id": dice.link(prefix, count),
        "action_title": dice.pick(TITLES),
        "action_owner": dice.pick(OWNERS),
        "due_date": dice.day(-260, 120),
        "status": dice.pick(["Open", "In progress", "Overdue", "Closed", "CLOSED"]),
        "severity": dice.pick(["High", "Critical", "Medium", "Low", "high"]),
    }


def _make_control_test(dice):
    return {
        "test_id": f"T{dice.randrange(500) if dice.random() < 0.97 else 0}",
        "control_id": dice.link("C", 120),
        "test_result": dice.pick(
            ["Pass"] * 4 + ["Fail", "Fail", "Partial", "fail", "Skipped"]
        ),
        "failed_samples": dice.pick([0, 1, 5, -2, 2**31 - 1]),
        "test_date": dice.day(-400, 10),
        "recorded_at": dice.moment(-70, 20),
    }


def _make_incident(dice):
    opened_at = dice.pick([dice.moment(-120, -1)])
    duration = timedelta(seconds=dice.choice([0, -5, 0.5, dice.randrange(90_000)]))
    return {
        "incident_id": f"I{dice.randrange(400) if dice.random() < 0.97 else 0}",
        "application_id": dice.link("A", 40),
        "severity": dice.pick(["Low", "Medium", "High", "Major", "Critical", "MAJOR "]),
        "sla_breached": dice.pick([False, True]),
        "opened_at": opened_at,
        "resolved_at": dice.pick([(opened_at or SNAPSHOT_TIME) + duration]),
        "recorded_at": dice.moment(-60, 10),
    }


def _with_duplicates(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 8)
    dice.shuffle(rows)
    return rows


def _make_updates(dice, make_record, prefix, count):
    updates = [
        {
            "update_id": update_id,
            "is_delete": dice.random() < 0.12,
            "changed_at": dice.moment(0, 100),
            "recorded_at": dice.moment(0, 100),
            **make_record(dice, f"{prefix}{dice.pick(range(count)) or 0}"),
        }
        for update_id in dice.sample(range(-50, 1000), 400)
    ]
    return _with_duplicates(dice, updates)


def format_csv_line(values, quoting=csv.QUOTE_MINIMAL):
    """Format values as one CSV record, without a line terminator."""

    def format_field(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%dT%H:%M:%SZ")
        return int(value) if isinstance(value, bool) else value

    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(map(format_field, values))
    return buffer.getvalue().removesuffix("\r\n")


def _make_malformed_line(dice, row):
    edge_case_values = [
        "x",
        " 3",
        "3 ",
        "1.0",
        "2147483648",
        "-7",
        "٣",
        "2",
        "true",
        "2026-02-30",
        "2026-2-03",
        "2026-03-01T24:00:00Z",
        "2026-03-01 09:00:00",
        "2026-03-01T09:00:60Z",
        date(2024, 2, 29),
    ]
    values = list(row.values())
    if dice.random() < 0.15:
        values[dice.randrange(len(values))] = dice.choice([None, *edge_case_values])
    line = format_csv_line(values, dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    if dice.random() < 0.15:
        rest = line.partition(",")[2]
        line = dice.choice(
            ["", " ", f"{line},", rest, f",{rest}", f'"{line}', f'"a"b,{rest}']
        )
    return line + dice.choice(["", "\r", "\r"])


def _make_export_lines(dice, tables):
    files = {("ledger", "ledger.csv"): {1: "a,b", 2: "1,2"}}
    for table in SOURCE_TABLES:
        header = ",".join(SCHEMAS[table].names)
        rows = tables[table]
        duplicate_id_rows = [
            {**dice.choice(rows), **dict([next(iter(row.items()))])}
            for row in rows[:15]
        ]
        body = [_make_malformed_line(dice, row) for row in rows + duplicate_id_rows]
        files[table, "main.csv"] = dict(enumerate([header + "\r", *body], start=1))
        files[table, f"{table}_renamed.csv"] = dict(
            enumerate([header.upper(), *body[:4]], start=1)
        )
        files[table, f"{table}_headless.csv"] = dict(
            enumerate([header, *body[:4]], start=2)
        )
        files[table, f"{table}_bare.csv"] = {1: header}
        quoted_header = format_csv_line(SCHEMAS[table].names, csv.QUOTE_ALL)
        files[table, f"{table}_quoted.csv"] = dict(
            enumerate([quoted_header, *body[:4]], start=1)
        )
    lines = [
        {
            "file_name": file_name,
            "table_name": table,
            "line_no": line_no,
            "line_text": text,
        }
        for (table, file_name), file_lines in files.items()
        for line_no, text in file_lines.items()
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
