"""The wide daily feature table and the per-target feature registry.

``feature_table`` computes every series family in one projection over the
series window and joins a date-level table (calendar, holiday and market
columns, one row per calendar date) by date. The date-level table is bounded
by the calendar, so broadcasting it is safe at any ledger size; the series
side stays partitioned by its keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.config import TARGETS, FeatureSpec
from flowcast.functions.dates import CALENDAR_COLUMNS
from flowcast.operators import series
from flowcast.operators.asof import market_features
from flowcast.operators.dates import calendar_features, holiday_features
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import MARKET_FEATURE_RATES, MARKET_FEATURE_YIELDS

HOLIDAY_COLUMNS = ("is_holiday", "days_to_next_holiday", "days_since_holiday")
MARKET_COLUMNS = MARKET_FEATURE_YIELDS + MARKET_FEATURE_RATES
STRUCTURE_COLUMNS = series.STRUCTURE_RATIO_NAMES + series.CATEGORY_SUMS


def _family_names(spec: FeatureSpec = FeatureSpec()) -> dict[str, tuple[str, ...]]:
    lag = tuple(f"{t}_lag_{n}" for t, _ in TARGETS for n in spec.lags)
    rolling = tuple(
        name
        for t, _ in TARGETS
        for name in (
            [f"{t}_mean_{n}" for n in spec.mean_sizes]
            + [f"{t}_std_{n}" for n in spec.std_sizes]
            + [f"{t}_max_{spec.extrema_size}", f"{t}_min_{spec.extrema_size}"]
        )
    )
    weekday = tuple(
        name
        for t, _ in TARGETS
        for name in [f"{t}_weekday_{k}w" for k in range(1, spec.weekday_weeks + 1)] + [f"{t}_weekday_mean"]
    )
    trend = tuple(f"{t}_change_{n}d" for t, _ in TARGETS for n in spec.change_offsets) + ("flow_ratio",)
    return {
        "calendar": CALENDAR_COLUMNS,
        "holiday": HOLIDAY_COLUMNS,
        "lag": lag,
        "rolling": rolling,
        "same_weekday": weekday,
        "market": MARKET_COLUMNS,
        "structure": STRUCTURE_COLUMNS,
        "trend": trend,
    }


FAMILIES = _family_names()
LABELS = ("total_purchase", "total_redeem")
WIDE_COLUMNS = ("report_date",) + LABELS + tuple(c for cols in FAMILIES.values() for c in cols)


def target_features(target: str, families: dict[str, tuple[str, ...]] = FAMILIES) -> list[str]:
    """A target's model inputs: every feature except the other target's own series columns.

    Structure columns and ``flow_ratio`` belong to both targets.
    """
    other = [t for t, _ in TARGETS if t != target][0]
    own_series = ("lag", "rolling", "same_weekday", "trend")
    out = []
    for fam, cols in families.items():
        for c in cols:
            if fam in own_series and c.startswith(f"{other}_"):
                continue
            out.append(c)
    return out


def date_features(
    spark,
    holidays: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Calendar, holiday and market columns for every date of ``start..end``."""
    dates = date_spine(spark, start, end)
    cal = calendar_features(dates, spec.paydays)
    hol = holiday_features(dates, holidays)
    mkt = market_features(dates, yields, rates, MARKET_FEATURE_YIELDS, MARKET_FEATURE_RATES)
    return cal.join(hol, "report_date").join(mkt, "report_date")


def series_columns(keys: tuple[str, ...], spec: FeatureSpec = FeatureSpec(), causal: bool = False):
    w = series.series_window(keys)
    trend = series.causal_trend_columns(w) if causal else series.trend_columns(w, spec)
    if causal:
        structure = series.causal_structure_columns(w) + [F.lag(c, 1).over(w).alias(c) for c in series.CATEGORY_SUMS]
    else:
        structure = series.structure_columns()
    return (
        series.lag_columns(w, spec)
        + series.rolling_columns(w, spec)
        + series.same_weekday_columns(w, spec, positive_only=causal)
        + structure
        + trend
    )


def feature_table(
    daily: DataFrame,
    dates: DataFrame,
    keys: tuple[str, ...] = (),
    spec: FeatureSpec = FeatureSpec(),
    causal: bool = False,
) -> DataFrame:
    """The 80-column wide table (plus ``keys``), one row per series and day.

    ``causal=True`` replaces the same-day trend and structure columns with
    their leak-free forms computed from earlier days only, and takes
    same-weekday means as a recursive forecast does.
    """
    per_series = daily.select(*keys, "report_date", *LABELS, *series_columns(keys, spec, causal))
    # One row per calendar date: bounded by the period, safe to broadcast.
    wide = per_series.join(F.broadcast(dates), "report_date")
    return wide.select(*keys, *WIDE_COLUMNS)


