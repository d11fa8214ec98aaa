"""Guarded arithmetic. Sessions run with ANSI on, so every division is guarded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_if_positive(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double when ``den > 0``, else 0 (a NULL denominator gives 0)."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


def ratio_floor_one(num: str | Column, den: str | Column) -> Column:
    """``num / max(den, 1)`` in double, the forecast-time guard."""
    return col_of(num).cast("double") / F.greatest(col_of(den).cast("double"), F.lit(1.0))


def mean_of_positive(values: list[Column]) -> Column:
    """Mean of the positive values; 0 when there are none."""
    total = sum((F.when(v > 0, v.cast("double")).otherwise(F.lit(0.0)) for v in values), F.lit(0.0))
    count = sum((F.coalesce((v > 0).cast("int"), F.lit(0)) for v in values), F.lit(0))
    return F.when(count > 0, total / count).otherwise(F.lit(0.0))


def mean_of_present(values: list[Column]) -> Column:
    """Mean of the non-NULL values (zeros counted); NULL when all are NULL."""
    total = sum((F.coalesce(v.cast("double"), F.lit(0.0)) for v in values), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
    return F.when(count > 0, total / count.cast("double"))
