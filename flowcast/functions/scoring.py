"""The tolerance score used to judge daily forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.config import ScoreSpec


def relative_error(y: Column, p: Column) -> Column:
    """``|y - p| / y``, or ``|y - p|`` when y is 0. y is not made absolute."""
    y = y.cast("double")
    p = p.cast("double")
    return F.abs(y - p) / F.when(y == 0, F.lit(1.0)).otherwise(y)


def daily_score(y: Column, p: Column, spec: ScoreSpec = ScoreSpec()) -> Column:
    """``max(0, top * (1 - err / tol))``: top for a hit, 0 from an error of tol."""
    err = relative_error(y, p)
    return F.greatest(F.lit(0.0), F.lit(spec.top) * (F.lit(1.0) - err / F.lit(spec.tol)))


def weighted_total(purchase: Column, redeem: Column, spec: ScoreSpec = ScoreSpec()) -> Column:
    return F.lit(spec.purchase_weight) * purchase + F.lit(spec.redeem_weight) * redeem
