"""Expressions for normalising and tokenising free text and manually entered labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rtrim,
    transform,
    trim,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def is_blank(text: Column | str) -> Column:
    """Check for null, empty or space-only text. Tabs and non-breaking spaces count as content."""
    return coalesce(trim(text), lit("")) == ""


def fold_label(label: Column | str) -> Column:
    """Lowercase a label and strip trailing spaces, to match a case-insensitive SQL collation."""
    return lower(rtrim(label))


def owner_key(name: Column | str) -> Column:
    """Normalise an owner name to a trimmed, lowercase key, or null if the name is blank."""
    return lower(nullif(trim(name), lit("")))


def words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits, preserving their order."""
    tokens = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return transform(tokens, lambda token: lower(token))
