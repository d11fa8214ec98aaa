"""The daily roll-up: one gap-free row per series and day.

The input is the current ledger, which holds one row per (user, day); a
day's distinct users are therefore plain row counts, so every aggregate here
is partial (map-side) and only one small row per series-day crosses the
shuffle. Densifying generates each series' idle days between its active days, so a
NULL key is a series of its own.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flowcast.operators.ingest import in_span
from flowcast.functions.dates import date_lit
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import DAILY_SUM_COLUMNS

SUM_TYPE = DecimalType(30, 2)
COUNT_COLUMNS = ("active_users", "purchase_users", "redeem_users")
DAILY_COLUMNS = ("report_date",) + DAILY_SUM_COLUMNS + ("total_balance",) + COUNT_COLUMNS


def _sum(col: str, alias: str | None = None) -> Column:
    return F.sum(F.col(col)).cast(SUM_TYPE).alias(alias or col)


def daily_aggregates(ledger: DataFrame, keys: tuple[str, ...] = (), sums=DAILY_SUM_COLUMNS, balance: bool = True) -> DataFrame:
    """Sums and user counts per (keys, day) over the days that have rows."""
    aggs = [_sum(c) for c in sums]
    if balance:
        aggs.append(_sum("today_balance", "total_balance"))
    aggs += [
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("total_purchase") > 0).alias("purchase_users"),
        F.count_if(F.col("total_redeem") > 0).alias("redeem_users"),
    ]
    return ledger.groupBy(*keys, "report_date").agg(*aggs)


def densify(
    agg: DataFrame,
    start: dt.date,
    end: dt.date,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per series and date of the period; idle days get zeros.

    Series are the key tuples with at least one row in ``agg`` (NULL keys
    included). Sums are filled with 0 and keep their type; counts are filled
    with 0.

    With keys, idle days are generated between each series' active days
    (``fill_gaps``), so the aggregate is computed once and never joined back.
    """
    value_cols = [c for c in agg.columns if c not in keys and c != "report_date"]
    zeros = {c: F.lit(0).cast(agg.schema[c].dataType) for c in value_cols}
    if keys:
        return fill_gaps(agg, start, end, keys, value_cols, zeros)
    a = agg.alias("a")
    grid = date_spine(agg.sparkSession, start, end).alias("g")
    # The aggregate has at most one row per day of the period: bounded.
    joined = grid.join(F.broadcast(a), F.col("g.report_date") == F.col("a.report_date"), "left")
    return joined.select(F.col("g.report_date").alias("report_date"), *[F.coalesce(F.col(f"a.{c}"), zeros[c]).alias(c) for c in value_cols])


def fill_gaps(agg: DataFrame, start: dt.date, end: dt.date, keys: tuple[str, ...], value_cols, zeros) -> DataFrame:
    """Dense days of every series from its active days alone.

    Within each series, ordered by day, every active day emits the idle days
    since the previous active day (or the period start) and itself; the last
    active day also emits the idle days up to the period end. One window and
    one generator: linear in the output, with no join and no lookup.
    """
    w = Window.partitionBy(*keys).orderBy("report_date")
    bounds = agg.select(
        *keys,
        "report_date",
        *value_cols,
        F.coalesce(F.date_add(F.lag("report_date").over(w), 1), date_lit(start)).alias("_first_idle"),
        F.lead("report_date").over(w).isNull().alias("_is_last"),
    )
    tail = F.when(F.col("_is_last") & (F.col("report_date") < date_lit(end)), F.sequence(F.date_add("report_date", 1), date_lit(end)))
    days = F.concat(F.sequence(F.col("_first_idle"), F.col("report_date")), F.coalesce(tail, F.array().cast("array<date>")))
    exploded = bounds.select(*keys, "report_date", *value_cols, F.explode(days).alias("_day"))
    active = F.col("_day") == F.col("report_date")
    return exploded.select(
        *keys, F.col("_day").alias("report_date"), *[F.when(active, F.col(c)).otherwise(zeros[c]).alias(c) for c in value_cols]
    )


def daily_totals(
    ledger: DataFrame,
    start: dt.date,
    end: dt.date,
    keys: tuple[str, ...] = (),
    sums=DAILY_SUM_COLUMNS,
    balance: bool = True,
) -> DataFrame:
    """Gap-free daily totals of the current ledger, per series when ``keys`` are given.

    Ledger days outside ``start..end`` are ignored; series are the key tuples
    with at least one row in the period.
    """
    agg = daily_aggregates(in_span(ledger, start, end), keys, sums, balance)
    return densify(agg, start, end, keys)


def with_profile(ledger: DataFrame, profiles: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Adds profile attributes to ledger rows; users without a profile get NULLs.

    The profile table has one row per user. The join is left to the planner:
    it broadcasts the profiles when their measured size is under the
    broadcast threshold and shuffles both sides otherwise, and adaptive
    execution splits a skewed user partition.
    """
    return ledger.join(profiles.select("user_id", *cols), "user_id", "left")
