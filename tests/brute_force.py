"""Pure Python reference implementations for results that are hard to express in SQL."""

import re
from collections import defaultdict
from datetime import UTC, datetime

from riskloom.sources.schemas import DATE, FLAG, INT, SCHEMAS, SOURCE_TABLES, TEXT


def page_rank(edges, iterations):
    """Return the PageRank of a bipartite graph's left nodes, updating both sides each iteration."""
    neighbors = defaultdict(set)
    for left, right in edges:
        neighbors["left", left].add(("right", right))
        neighbors["right", right].add(("left", left))
    ranks = dict.fromkeys(neighbors, 1 / len(neighbors))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85 * sum(ranks[n] / len(neighbors[n]) for n in adjacent)
            for node, adjacent in neighbors.items()
        }
    return {name: rank for (side, name), rank in ranks.items() if side == "left"}


def apply_updates(rows, updates, key):
    """Apply upserts and deletes to a register in change order and return the resulting rows."""
    rows_by_key = {row[key]: row for row in rows}
    for update in sorted(
        updates, key=lambda update: (update["changed_at"], update["update_id"])
    ):
        rows_by_key[update[key]] = update
    return [row for row in rows_by_key.values() if not row.get("is_delete")]


def parse_export_lines(lines):
    """Yield ``(line, outcome, record)`` for each data line; the record is None if it is rejected."""
    headers = {
        (line["table_name"], line["file_name"]): _split_fields(
            line["line_text"].removesuffix("\r")
        )
        for line in lines
        if line["line_no"] == 1
    }
    for line in lines:
        table = line["table_name"]
        text = line["line_text"].removesuffix("\r")
        if line["line_no"] == 1 or not text:
            continue
        header = headers.get((table, line["file_name"]))
        if table not in SOURCE_TABLES or header != SCHEMAS[table].names:
            yield line, "bad_header", None
        else:
            yield line, *_parse_record(text, SCHEMAS[table])


def _parse_record(text, schema):
    fields = _split_fields(text)
    if fields is None or len(fields) != len(schema):
        return "bad_shape", None
    if not fields[0]:
        return "missing_id", None
    try:
        return "loaded", {
            f.name: _parse_value(value, f.dataType) for f, value in zip(schema, fields)
        }
    except ValueError:
        return "bad_value", None


def _split_fields(text):
    fields, state = [""], "start"
    for char in text:
        if char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def _parse_value(value, data_type):
    if not value or data_type == TEXT:
        return value or None
    if data_type == FLAG:
        return bool(["0", "1"].index(value))
    if data_type == INT:
        if not re.fullmatch("[+-]?[0-9]+", value) or not -(2**31) <= int(value) < 2**31:
            raise ValueError(value)
        return int(value)
    date_format = "%Y-%m-%d" if data_type == DATE else "%Y-%m-%dT%H:%M:%SZ"
    parsed = datetime.strptime(value, date_format).replace(tzinfo=UTC)
    if parsed.strftime(date_format) != value:
        raise ValueError(value)
    return parsed.date() if data_type == DATE else parsed
