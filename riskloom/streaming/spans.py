"""Time range filters that prune stored history to the period a batch can affect."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from riskloom.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND


class TimeSpan(NamedTuple):
    """An inclusive time range in epoch microseconds. Literal bounds let scans skip files outside it."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, start: str, end: str | None = None) -> "TimeSpan":
        """Return the span from the minimum ``start`` to the maximum ``end`` (default: ``start``)."""
        bounds = df.select(unix_micros(F.min(start)), unix_micros(F.max(end or start)))
        return cls(*(bound or 0 for bound in bounds.first()))

    def covers(
        self, column: str, hours_before: int = 0, hours_after: int = 0
    ) -> Column:
        """Return whether the timestamp column is within the span, extended by the given hours."""
        return col(column).between(
            timestamp_micros(lit(self.first - hours_before * MICROS_PER_HOUR)),
            timestamp_micros(lit(self.last + hours_after * MICROS_PER_HOUR)),
        )

    def meets(self, start: str, end: str, gap_seconds: int) -> Column:
        """Return whether [``start``, ``end``] overlaps the span or is within ``gap_seconds`` of it."""
        gap_micros = gap_seconds * MICROS_PER_SECOND
        starts_by_upper_bound = col(start) <= timestamp_micros(
            lit(self.last + gap_micros)
        )
        return starts_by_upper_bound & (
            col(end) >= timestamp_micros(lit(self.first - gap_micros))
        )

    def has_begun_by(self, column: str) -> Column:
        """Return whether the timestamp column is at or after the start of the span."""
        return col(column) >= timestamp_micros(lit(self.first))


def filter_new_entries(entries: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Return the distinct log entries that are not already stored.

    A redelivered entry keeps its original ``recorded_at``, so only that time range is scanned.
    """
    candidates = stored_entries.where(
        TimeSpan.of(entries, "recorded_at").covers("recorded_at")
    )
    return entries.subtract(candidates.select(*entries.columns))
