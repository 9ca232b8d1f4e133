"""Rules that detect personal and account identifiers (PII) by format alone.

The patterns use Java regex syntax. Their possessive quantifiers and lookbehinds do not change what
matches. They keep matching linear and avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    rpad,
    sequence,
    split_part,
    substring,
    translate,
    when,
)

_MAX_CARD_DIGITS = 19


class IdentifierRule(NamedTuple):
    """An identifier type: the leftmost non-overlapping regex matches that pass a validator."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = (split_part(value, lit("."), lit(position)) for position in range(1, 5))
    return (
        greatest(*(coalesce(octet.try_cast("int"), lit(256)) for octet in octets))
        <= 255
    )


def _is_card_number(value: Column) -> Column:
    """Validate length and Luhn checksum (double every second digit from the right, sum the digits)."""
    reversed_digits = rpad(reverse(_extract_digits(value)), _MAX_CARD_DIGITS, "0")
    doubled_digits = translate(reversed_digits, "0123456789", "0246813579")
    checksum = aggregate(
        sequence(lit(1), lit(_MAX_CARD_DIGITS)),
        lit(0),
        lambda acc, pos: acc
        + substring(
            when(pos % 2 == 0, doubled_digits).otherwise(reversed_digits), pos, 1
        ).cast("int"),
    )
    return length(_extract_digits(value)).between(16, _MAX_CARD_DIGITS) & (
        checksum % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_secret(value: Column) -> Column:
    return value.rlike("[a-f]") & value.rlike("[0-9]")


# Every identifier contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"

EMAIL = IdentifierRule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
)
IP = IdentifierRule(
    "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
)
CARD = IdentifierRule("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number)
PHONE = IdentifierRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone)
# A quoted access token of 40 hexadecimal digits.
SECRET = IdentifierRule("secret", r"""(?<=["'])[0-9a-f]{40}(?=["'])""", _is_secret)

CONTACT_RULES = (EMAIL, IP, CARD, PHONE)
SEED_RULES = (*CONTACT_RULES, SECRET)

# A candidate for context-based detection: a run of letters, digits and internal punctuation, of any
# length, that contains a digit or "@", plus any space-separated digit groups that continue it.
CANDIDATE = IdentifierRule(
    "identifier",
    r"(?<![\w.@+/-])[A-Za-z_.+/-]*+(?:[0-9]|@(?=[.@+/-]*+\w))"
    r"(?:[.@+/-]*+\w++|(?<=[0-9])\x20[0-9]++)*+",
)
