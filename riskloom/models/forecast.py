"""Forecast daily incident counts for each business unit."""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    when,
)

from riskloom.functions.dates import explode_date_range, utc_date
from riskloom.operators.reshape import sum_by_key
from riskloom.plans.links import map_to_business_units
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

# Weekly exponential decay factors. All history contributes, but the level mostly reflects the
# last two months, and the trend the last six months.
_LEVEL_DECAY = 0.92
_TREND_DECAY = 0.97

# Treat a week or more without incidents as missing data if at least this many were expected.
_GAP_MIN_EXPECTED_INCIDENTS = 10

# Incident count at which a unit's own weekday seasonality has the same weight as the global one.
_WEEKDAY_PRIOR_WEIGHT = 500
_FIT_ITERATIONS = 20


class _Weeks(NamedTuple):
    """Weekly history: week offset from the cut-off, incident count and fraction observed."""

    number: np.ndarray
    incidents: np.ndarray
    observed: np.ndarray

    def weights(self, decay: float) -> np.ndarray:
        return decay ** (self.number.max() - self.number) * self.observed

    def level(self) -> float:
        return np.average(
            self.incidents / self.observed, weights=self.weights(_LEVEL_DECAY)
        )

    def rise(self, future_weeks: np.ndarray) -> np.ndarray:
        """Return the linear trend's offset from the level, shrunk towards 0 to allow for noise."""
        # Downweight weeks far below the level: incomplete data is more likely than real growth.
        credibility = np.minimum(
            1, 2 * (self.incidents + 1) / (self.level() * self.observed + 1)
        )
        weights = self.weights(_TREND_DECAY) * credibility**2
        centred_weeks = self.number - np.average(self.number, weights=weights)
        cross_moment = weights @ (centred_weeks * self.incidents / self.observed)
        noise_variance = (
            self.level() * ((weights * centred_weeks) ** 2 / self.observed).sum()
        )
        if not noise_variance:
            return np.zeros(len(future_weeks))
        slope = (
            cross_moment
            / (weights @ centred_weeks**2)
            * cross_moment**2
            / (cross_moment**2 + noise_variance)
        )
        return slope * (
            future_weeks - np.average(self.number, weights=self.weights(_LEVEL_DECAY))
        )

    def where(self, mask: np.ndarray) -> "_Weeks":
        return _Weeks(*(column[mask] for column in self))


def forecast_unit_incidents(
    tables: Tables, cut_off: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual distinct incident counts per unit and day from ``cut_off``.

    The forecast is the unit's exponentially smoothed weekly level, scaled by the global trend and
    distributed over weekdays by a blend of unit and global seasonality. Incidents are first
    aggregated to one row per unit and day, so the date range bounds every window partition.
    """
    daily_df = materialized(
        map_to_business_units(tables.incidents.where(isnotnull("opened_at")), tables)
        .groupBy("business_unit", utc_date("opened_at").alias("day"))
        .agg(count_distinct("incident_id").alias("actual_incidents"))
    )
    day_offset = datediff("day", lit(cut_off))
    week = floor(day_offset / 7).cast("int")
    weekday = pmod(day_offset, lit(7))
    is_before_cut_off = day_offset < 0
    counts, is_observed = _build_daily_count_matrix(
        daily_df.where(is_before_cut_off).groupBy(day_offset).sum("actual_incidents")
    )
    seasonality = _fit_weekday_seasonality(counts, is_observed)
    observed_share = _normalize(counts.sum(axis=0) + 1)
    history = _Weeks(
        np.arange(-len(counts), 0), counts.sum(axis=1), is_observed @ seasonality
    )
    history = history.where(history.observed > 0)

    past_incidents = when(is_before_cut_off, col("actual_incidents")).otherwise(0)
    unit_window = Window.partitionBy("business_unit")
    weight = F.pow(_LEVEL_DECAY, F.abs(int(history.number.max()) - week))
    level = F.sum(past_incidents * weight).over(unit_window) / float(
        history.weights(_LEVEL_DECAY).sum()
    )
    trend = get(lit(_trend_factors(history, horizon_weeks)), week)

    prior = lit((_WEEKDAY_PRIOR_WEIGHT * observed_share).tolist())
    weekday_count = (
        F.sum(past_incidents).over(Window.partitionBy("business_unit", weekday))
        + prior[weekday]
    )
    weekday_share = weekday_count / (
        F.sum(past_incidents).over(unit_window) + _WEEKDAY_PRIOR_WEIGHT
    )
    # Correct for some weekdays having been observed more often than others.
    weekday_share *= lit((seasonality / observed_share).tolist())[weekday]

    end_date = cut_off + timedelta(weeks=horizon_weeks, days=-1)
    units_df = tables.applications.select("business_unit").dropna().distinct()
    horizon_df = units_df.withColumn("day", explode_date_range(cut_off, end_date))
    return (
        sum_by_key(["business_unit", "day"], daily_df, horizon_df)
        .withColumn("forecast_incidents", level * trend * weekday_share)
        .where(col("day").between(cut_off, end_date))
        .select("business_unit", "day", "forecast_incidents", "actual_incidents")
    )


def _build_daily_count_matrix(
    daily_totals_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily incident totals across units and a mask of observed days, one row per week.

    Days before the first incident or within data gaps are treated as missing rather than zero.
    Otherwise, a single old outlier would make the whole period since then look like growth.
    """
    days, incidents = np.array(sorted(daily_totals_df.collect()) or [(-1, 0)]).T
    start = days[0] // 7 * 7
    counts = np.zeros(-start)
    is_observed = np.arange(start, 0) >= days[0]
    counts[days - start] = incidents
    typical_daily_count = (
        np.median(counts.reshape(-1, 7).sum(axis=1)[(days - start) // 7] - 1) / 7
    )
    for day, next_day in zip(days, [*days[1:], 0]):
        gap_days = next_day - day - 1
        if (
            gap_days >= 7
            and gap_days * typical_daily_count >= _GAP_MIN_EXPECTED_INCIDENTS
        ):
            is_observed[day + 1 - start : next_day - start] = False
    return counts.reshape(-1, 7), is_observed.reshape(-1, 7)


def _fit_weekday_seasonality(counts: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    """Estimate each weekday's share of the weekly total by iterative proportional fitting."""
    seasonality = _normalize(np.ones(7))
    has_incidents = counts.any(axis=1)
    counts = counts[has_incidents]
    is_observed = is_observed[has_incidents]
    for _ in range(_FIT_ITERATIONS):
        weekly_totals = counts.sum(axis=1) / (is_observed @ seasonality)
        seasonality = _normalize(
            (counts.sum(axis=0) + 1) / (weekly_totals @ is_observed + 7)
        )
    return seasonality


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum()


def _trend_factors(history: _Weeks, horizon_weeks: int) -> list[float]:
    """Return the multiplier to apply to the level for each forecast week.

    The trend is weighted by how well it predicts a holdout of the most recent weeks. The weight is
    shrunk towards 0 when the weeks before the holdout give little evidence of a trend.
    """
    level = history.level()
    is_holdout = history.number > history.number.max() - horizon_weeks
    if is_holdout.all():
        return [1.0] * horizon_weeks
    train = history.where(~is_holdout)
    holdout = history.where(is_holdout)
    predicted_change = train.rise(holdout.number) * holdout.observed
    actual_change = holdout.incidents - train.level() * holdout.observed
    trend_weight = np.clip(
        predicted_change
        @ actual_change
        / (predicted_change @ predicted_change + level),
        0,
        1,
    )
    return np.maximum(
        1 + trend_weight * history.rise(np.arange(horizon_weeks)) / level, 0
    ).tolist()
