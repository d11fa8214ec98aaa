"""As-of join: attach the latest right-hand row at or before each left date.

The right row is taken whole: a NULL value in that row stays NULL rather than
falling back to an older value, and rows dated before the first left date
count. Implemented as a union of both sides ordered by date (right rows
first on a tie) and a running ``last`` over a struct of the right values,
partitioned by ``keys`` so many series run at once. No inequality join and no
pairs are formed; the work is one sort per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    cols: tuple[str, ...],
    keys: tuple[str, ...] = (),
    on: str = "report_date",
) -> DataFrame:
    """One row per ``left`` (keys, on) with ``cols`` of the latest ``right`` row at or before it.

    ``right`` must hold at most one row per (keys, on); ``left`` contributes
    only its key and date columns.
    """
    values = F.struct(*[F.col(c) for c in cols]).alias("_v")
    r_side = right.select(*keys, on, F.lit(0).alias("_side"), values)
    l_side = left.select(*keys, on, F.lit(1).alias("_side"), F.lit(None).cast(r_side.schema["_v"].dataType).alias("_v"))
    order = Window.partitionBy(*keys) if keys else Window
    w = order.orderBy(on, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("_v", ignorenulls=True).over(w).alias("_m")
    both = l_side.unionByName(r_side).select(*keys, on, "_side", latest)
    return both.where(F.col("_side") == 1).select(*keys, on, *[F.col(f"_m.{c}").alias(c) for c in cols])


def market_features(dates: DataFrame, yields: DataFrame, rates: DataFrame, yield_cols, rate_cols) -> DataFrame:
    """The latest fund yields and interbank rates known on each date."""
    y = asof_join(dates, yields, tuple(yield_cols))
    r = asof_join(dates, rates, tuple(rate_cols))
    return y.join(r, "report_date")
