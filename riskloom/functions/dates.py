"""Date and time expressions. Timestamps are read in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# A reporting date: either a literal date or an expression such as ``utc_today()``.
Day = date | Column


def days_since(day: Column | str, as_of: Day) -> Column:
    """Return the days from ``day`` to ``as_of``: negative if ``day`` is later, null if null."""
    return datediff(lit(as_of), day)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(moment) / bucket_seconds)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(moment, SECONDS_PER_DAY).cast("int"))


def utc_today() -> Column:
    """Return the current UTC date, evaluated once per query and constant within it."""
    return utc_date(current_timestamp())


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(moment, SECONDS_PER_HOUR), lit(24))


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return lit(datetime.combine(day, time.min, UTC))
