"""Dates and constants of the modelling period.

Every operator takes these as parameters; ``DEFAULT`` holds the standard
run: a fund ledger from 2013-07-01 to 2014-08-31, a validation month of
August 2014 and a 30-day forecast of September 2014.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Period:
    """The calendar of one modelling run."""

    start: dt.date = dt.date(2013, 7, 1)  # first observed day
    cutoff: dt.date = dt.date(2014, 8, 31)  # last observed day
    spine_end: dt.date = dt.date(2014, 9, 30)  # last day of the date spine
    warmup_end: dt.date = dt.date(2013, 8, 1)  # first day kept for modelling
    valid_start: dt.date = dt.date(2014, 8, 1)  # first validation day
    horizon: int = 30  # forecast length in days

    @property
    def observed_days(self) -> int:
        return (self.cutoff - self.start).days + 1

    @property
    def forecast_start(self) -> dt.date:
        return self.cutoff + dt.timedelta(days=1)

    @property
    def forecast_end(self) -> dt.date:
        return self.cutoff + dt.timedelta(days=self.horizon)


@dataclass(frozen=True)
class FeatureSpec:
    """Offsets and window sizes of the series features."""

    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 21, 28, 30)
    mean_sizes: tuple[int, ...] = (7, 14, 30)
    std_sizes: tuple[int, ...] = (7, 30)
    extrema_size: int = 7
    weekday_weeks: int = 4
    change_offsets: tuple[int, ...] = (1, 7)
    paydays: tuple[int, ...] = (10, 15, 25)
    history_depth: int = 30


@dataclass(frozen=True)
class ScoreSpec:
    """The tolerance score: each day earns ``top * (1 - err / tol)``, at least 0."""

    tol: float = 0.3
    top: float = 10.0
    purchase_weight: float = 0.45
    redeem_weight: float = 0.55


@dataclass(frozen=True)
class Settings:
    period: Period = field(default_factory=Period)
    features: FeatureSpec = field(default_factory=FeatureSpec)
    score: ScoreSpec = field(default_factory=ScoreSpec)


DEFAULT = Settings()

# The two forecast targets: short name and daily-table column.
TARGETS = (("purchase", "total_purchase"), ("redeem", "total_redeem"))
