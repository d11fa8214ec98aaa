"""Forecasts of parts that add up to the forecast of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def squared_error(forecast: DataFrame, actual: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per series and target: the ``uncertainty``, 1 plus the mean squared error of a forecast.

    Both tables have a row per series, ``report_date`` and ``target`` with an ``amount``.
    """
    on = F.col("f.report_date") == F.col("a.report_date")
    for k in (*keys, "target"):
        on &= F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}"))
    errors = forecast.alias("f").join(actual.alias("a"), on).select(*[F.col(f"f.{k}") for k in keys], "f.target", (F.col("f.amount") - F.col("a.amount")).alias("error"))
    return errors.groupBy(*keys, "target").agg((1 + F.avg(F.col("error") * F.col("error"))).alias("uncertainty"))


def reconciled(parts: DataFrame, whole: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Adds ``forecast`` and ``whole_forecast``, its sum over all parts, to the parts' own forecasts.

    Both tables have ``amount`` and ``uncertainty`` per ``report_date`` and
    ``target``, the first for each part. The new amounts are at least 0 and
    minimise the squared changes, each divided by its uncertainty, of all parts
    and of the whole.

    Each part gives up its uncertainty times one rate, until nothing is left of
    it. If the parts with the most amount per uncertainty share the whole gap, the
    rate is that gap over their joint uncertainty; the largest such rate is right.
    """
    group = ["report_date", "target"]
    both = parts.join(whole.select(*group, F.col("amount").alias("total"), F.col("uncertainty").alias("total_uncertainty")), group)
    ratio = F.col("amount") / F.col("uncertainty")
    first = Window.partitionBy(*group).orderBy(ratio.desc(), *keys).rowsBetween(Window.unboundedPreceding, 0)
    rate = (F.sum("amount").over(first) - F.col("total")) / (F.sum("uncertainty").over(first) + F.col("total_uncertainty"))
    rates = both.select(*keys, *group, "amount", "uncertainty", rate.alias("rate"))
    each = Window.partitionBy(*group)
    moved = rates.withColumn("forecast", F.greatest(F.col("amount") - F.max("rate").over(each) * F.col("uncertainty"), F.lit(0.0)))
    return moved.select(*keys, *group, "amount", "forecast", F.sum("forecast").over(each).alias("whole_forecast"))
