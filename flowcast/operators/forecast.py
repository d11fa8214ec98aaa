"""Recursive forecasting over per-series history arrays.

Each series is one row holding its recent history of both targets as
``array<double>``, oldest first. Forecast-time features are array
expressions over that history (``history_features``). Rule-based forecasts
(the same-weekday rule, fixed linear coefficients) advance all days inside a
single ``aggregate`` higher-order function per row: every series is forecast
in one projection, in parallel across partitions, with no job per step and
no state on the driver. Forecasts of stored models do the same with the
models as columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.config import TARGETS, FeatureSpec
from flowcast.functions.arith import mean_of_positive
from flowcast.functions.dates import date_lit


def history_state(
    daily: DataFrame, cutoff: dt.date, depth: int = 30, keys: tuple[str, ...] = (), carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per series: the last ``depth`` daily totals up to ``cutoff``, oldest first, as double.

    Each series contributes at most ``depth`` rows, so the collected arrays
    are bounded. ``carry`` columns are taken from the series' latest row, to
    hold fixed over the horizon.
    """
    first = cutoff - dt.timedelta(days=depth - 1)
    recent = daily.where(F.col("report_date").between(date_lit(first), date_lit(cutoff)))
    pairs = F.array_sort(
        F.collect_list(F.struct("report_date", *[F.col(c).cast("double").alias(t) for t, c in TARGETS]))
    )
    aggs = [pairs.alias("h")]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), "report_date").alias("c"))
    state = recent.groupBy(*keys).agg(*aggs)
    return state.select(
        *keys,
        date_lit(cutoff).alias("last_date"),
        *[F.col("h").getField(t).alias(f"{t}_history") for t, _ in TARGETS],
        *[F.col(f"c.{c}").alias(c) for c in carry],
    )


def back(h: Column, n: int) -> Column:
    """The n-th last value of a history, 0 when the history is shorter."""
    return F.coalesce(F.try_element_at(h, F.lit(-n)), F.lit(0.0))


def last_values(h: Column, n: int) -> Column:
    """The last n values (fewer if the history is shorter)."""
    k = F.least(F.size(h), F.lit(n))
    return F.when(k > 0, F.slice(h, -k, k)).otherwise(F.array().cast("array<double>"))


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(a: Column) -> Column:
    """Mean of an array; 0 when empty."""
    return F.when(F.size(a) > 0, array_sum(a) / F.size(a)).otherwise(F.lit(0.0))


def array_std(a: Column) -> Column:
    """Population deviation of an array; 0 below two values."""
    mean = array_mean(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(F.size(a) > 1, F.sqrt(ss / F.size(a))).otherwise(F.lit(0.0))


def weekday_rule(h: Column, weeks: int = 4) -> Column:
    """Mean of the positive same-weekday values 7, 14, ... days back (0 if none)."""
    return mean_of_positive([back(h, 7 * k) for k in range(1, weeks + 1)])


def history_features(hp: Column, hr: Column, spec: FeatureSpec = FeatureSpec()) -> dict[str, Column]:
    """The 45 history-based features of the next day, by forecast-time rules.

    Lags and same-weekday values are 0 when absent; rolling statistics use
    the values available; change rates divide by ``max(x, 1)``; the
    same-weekday mean skips non-positive values.
    """
    out: dict[str, Column] = {}
    for t, h in (("purchase", hp), ("redeem", hr)):
        for n in spec.lags:
            out[f"{t}_lag_{n}"] = back(h, n)
        for n in spec.mean_sizes:
            out[f"{t}_mean_{n}"] = array_mean(last_values(h, n))
        for n in spec.std_sizes:
            out[f"{t}_std_{n}"] = array_std(last_values(h, n))
        last_x = last_values(h, spec.extrema_size)
        out[f"{t}_max_{spec.extrema_size}"] = F.coalesce(F.array_max(last_x), F.lit(0.0))
        out[f"{t}_min_{spec.extrema_size}"] = F.coalesce(F.array_min(last_x), F.lit(0.0))
        weeks = [back(h, 7 * k) for k in range(1, spec.weekday_weeks + 1)]
        for k, v in enumerate(weeks, start=1):
            out[f"{t}_weekday_{k}w"] = v
        out[f"{t}_weekday_mean"] = mean_of_positive(weeks)
        out[f"{t}_change_1d"] = (back(h, 1) - back(h, 2)) / F.greatest(back(h, 2), F.lit(1.0))
        out[f"{t}_change_7d"] = (back(h, 1) - back(h, 7)) / F.greatest(back(h, 7), F.lit(1.0))
    out["flow_ratio"] = back(hp, 1) / F.greatest(back(hr, 1), F.lit(1.0))
    return out


def _advance(state: DataFrame, step, horizon: int) -> Column:
    """Runs ``step(p_history, r_history) -> (p, r)`` ``horizon`` times, appending each day."""
    init = F.struct(F.col("purchase_history").alias("p"), F.col("redeem_history").alias("r"))

    def merge(acc: Column, _i: Column) -> Column:
        p, r = step(acc["p"], acc["r"])
        return F.struct(F.concat(acc["p"], F.array(p)).alias("p"), F.concat(acc["r"], F.array(r)).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, merge)


def with_once(x: Column, use: Callable[[Column], Column]) -> Column:
    """``use(x)``, where ``x`` is computed once, however often it is used."""
    return F.get(F.transform(F.array(x), use), F.lit(0))


def linear_value(start: Column, weights: Column, x: Column) -> Column:
    """``start`` plus the ``weights`` times the features ``x``. Without weights, it is ``start``."""
    return F.aggregate(F.zip_with(weights, x, lambda w, v: F.coalesce(w * v, F.lit(0.0))), start, lambda a, b: a + b)


def advance_days(predict: Callable[[Column, Column, Column], dict[str, Column]]) -> Column:
    """Both histories (``p`` and ``r``) after all entries of the column ``days``.

    ``predict`` gives each target's total on a day from the two histories before it and its entry.
    """

    def add(done: Column, day: Column) -> Column:
        new = predict(done["p"], done["r"], day)
        return F.struct(F.concat(done["p"], F.array(new["purchase"])).alias("p"), F.concat(done["r"], F.array(new["redeem"])).alias("r"))

    return F.aggregate("days", F.struct(F.col("purchase_history").alias("p"), F.col("redeem_history").alias("r")), add)


def explode_forecast(state: DataFrame, advanced: Column, start: dt.date, horizon: int, keys) -> DataFrame:
    fc = state.select(
        *keys,
        F.arrays_zip(
            F.slice(advanced["p"], -horizon, horizon).alias("purchase"),
            F.slice(advanced["r"], -horizon, horizon).alias("redeem"),
        ).alias("z"),
    )
    rows = fc.select(*keys, F.posexplode("z").alias("i", "v"))
    return rows.select(*keys, F.date_add(date_lit(start), F.col("i")).alias("report_date"), F.col("v.purchase").alias("purchase"), F.col("v.redeem").alias("redeem"))


def seasonal_forecast(state: DataFrame, start: dt.date, horizon: int = 30, keys: tuple[str, ...] = (), weeks: int = 4) -> DataFrame:
    """Each day: the mean of the positive same-weekday values of the growing history, floored at 0."""

    def step(hp, hr):
        return F.greatest(weekday_rule(hp, weeks), F.lit(0.0)), F.greatest(weekday_rule(hr, weeks), F.lit(0.0))

    return explode_forecast(state, _advance(state, step, horizon), start, horizon, keys)


def seasonal_bands(daily: DataFrame, cutoff: dt.date, horizon: int = 30, depth: int = 30, percents: tuple[int, int] = (5, 95)) -> DataFrame:
    """The same-weekday forecast after ``cutoff`` with the range that its past errors suggest.

    The rule is applied at every day of a gap-free daily series that has
    ``depth`` days of history. The errors it made ``h`` days ahead, at the
    given percentiles (nearest rank), bound the forecast ``h`` days ahead.
    Bounds are floored at 0.
    """
    recent = Window.orderBy("report_date").rowsBetween(1 - depth, 0)
    totals = daily.where(F.col("report_date") <= date_lit(cutoff)).select("report_date", *[F.col(c).cast("double").alias(t) for t, c in TARGETS])
    histories = totals.select(F.col("report_date").alias("made_on"), *[F.collect_list(t).over(recent).alias(f"{t}_history") for t, _ in TARGETS])
    first = cutoff + dt.timedelta(days=1)
    made = seasonal_forecast(histories.where(F.size("purchase_history") == depth), first, horizon, ("made_on",))
    ahead = F.datediff("report_date", date_lit(cutoff))
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t, _ in TARGETS])
    made = made.select("made_on", ahead.alias("horizon"), F.inline(pairs)).withColumnRenamed("value", "forecast")
    made = made.withColumn("report_date", F.date_add("made_on", F.col("horizon")))
    actual = totals.select("report_date", F.inline(pairs)).withColumnRenamed("value", "actual")
    # At most one error per day of the series and horizon.
    errors = made.join(actual, ["report_date", "target"]).groupBy("target", "horizon").agg(F.array_sort(F.collect_list(F.col("actual") - F.col("forecast"))).alias("errors"))

    def bound(percent: int) -> Column:
        rank = F.floor((F.size("errors") * percent + 99) / 100).cast("int")
        return F.greatest(F.col("forecast") + F.element_at("errors", rank), F.lit(0.0))

    return (
        made.where(F.col("made_on") == date_lit(cutoff))
        .join(errors, ["target", "horizon"])
        .select("report_date", "target", "horizon", "forecast", bound(percents[0]).alias("lower"), bound(percents[1]).alias("upper"))
    )


def linear_forecast(
    state: DataFrame,
    coefficients: dict[str, dict[str, float]],
    start: dt.date,
    horizon: int = 30,
    keys: tuple[str, ...] = (),
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Each day: a fixed linear function of the forecast-time features, floored at 0.

    ``coefficients`` maps each target to {feature: weight}, with optional
    ``"intercept"``. Both targets use features of the same histories, then
    both advance together.
    """

    def predict(feats: dict[str, Column], coefs: dict[str, float]) -> Column:
        terms = [F.lit(float(coefs.get("intercept", 0.0)))] + [F.lit(float(w)) * feats[f] for f, w in coefs.items() if f != "intercept"]
        return F.greatest(F.lit(0.0), reduce(lambda a, b: a + b, terms))

    def step(hp, hr):
        feats = history_features(hp, hr, spec)
        return predict(feats, coefficients["purchase"]), predict(feats, coefficients["redeem"])

    return explode_forecast(state, _advance(state, step, horizon), start, horizon, keys)


def carry_forward(dated: DataFrame, cols: tuple[str, ...], as_of: dt.date, keys: tuple[str, ...] = ()) -> DataFrame:
    """The values of ``cols`` on ``as_of``, one row per series, to hold fixed over the horizon."""
    return dated.where(F.col("report_date") == date_lit(as_of)).select(*keys, F.col("report_date").alias("as_of"), *cols)


def format_forecast(forecast: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Submission form: ``yyyyMMdd`` date text and amounts rounded half to even."""
    return forecast.select(
        *keys,
        F.date_format("report_date", "yyyyMMdd").alias("report_date"),
        F.bround("purchase").cast("long").alias("purchase"),
        F.bround("redeem").cast("long").alias("redeem"),
    )
