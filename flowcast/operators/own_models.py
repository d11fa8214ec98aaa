"""A linear model of its own for every series, fitted anew at the end of any month.

A series has one row per day, so all of its days fit one row, and each series is
fitted where that row is. The number of Spark jobs depends neither on the number
of series nor on the number of cutoffs.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.config import TARGETS, FeatureSpec
from flowcast.functions.dates import date_lit
from flowcast.operators.dates import CALENDAR_COLUMNS, calendar_features, holiday_features
from flowcast.operators.features import HOLIDAY_COLUMNS
from flowcast.operators.forecast import advance_days, history_features, linear_value

DATED = CALENDAR_COLUMNS + HOLIDAY_COLUMNS
EPOCH = dt.date(1970, 1, 1)


def model_features(target: str, spec: FeatureSpec = FeatureSpec()) -> list[str]:
    """Names of a target's features: those of the date, of its own past totals, and the ratio of both flows."""
    past = history_features(F.lit(0), F.lit(0), spec)
    return [*DATED, *[f for f in past if f.startswith(target) or f == "flow_ratio"]]


def dated_features(dates: DataFrame, holidays: DataFrame, paydays=(10, 15, 25)) -> DataFrame:
    """Calendar and holiday features of each date as doubles; a missing holiday distance is 0."""
    joined = calendar_features(dates, paydays).join(holiday_features(dates, holidays, fill=0), "report_date")
    return joined.select("report_date", *[F.col(c).cast("double").alias(c) for c in DATED])


def histories(daily: DataFrame, keys: tuple[str, ...] = (), depth: int = 30) -> DataFrame:
    """For each day of a gap-free series: both histories and greatest totals up to it, and the next day's totals."""
    totals = daily.select(*keys, F.col("report_date").alias("cutoff"), *[F.col(c).cast("double").alias(t) for t, c in TARGETS])
    ordered = Window.partitionBy(*keys).orderBy("cutoff")
    columns = [
        column
        for t, _ in TARGETS
        for column in (
            F.collect_list(t).over(ordered.rowsBetween(1 - depth, 0)).alias(f"{t}_history"),
            F.max(t).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{t}_most"),
            F.lead(t).over(ordered).alias(f"{t}_next"),
        )
    ]
    return totals.select(*keys, "cutoff", *columns)


def _features(target: str, purchases: Column, redemptions: Column, day: Column, spec: FeatureSpec) -> Column:
    known = {c: day[c] for c in DATED} | history_features(purchases, redemptions, spec)
    return F.array(*[known[f].cast("double") for f in model_features(target, spec)])


MODEL = pa.struct(
    [("cutoff", pa.date32()), ("intercept", pa.float64())]
    + [(name, pa.list_(pa.float64())) for name in ("coefficients", "means", "scales")]
    + [("start", pa.float64()), ("weights", pa.list_(pa.float64()))]
)
MODELS = """array<struct<cutoff:date,intercept:double,coefficients:array<double>,means:array<double>,scales:array<double>,
    start:double,weights:array<double>>>"""


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> dict:
    """The linear model of standardised features with least squared errors plus ``alpha`` times its squared coefficients.

    ``start`` and ``weights`` are the same model for features as they are.
    """
    means, scales = x.mean(axis=0), x.std(axis=0)
    # A constant feature may differ from its mean in the last digit.
    scales[scales <= 1e-12 * np.abs(means)] = 1.0
    z = (x - means) / scales
    b = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return {"intercept": y.mean(), "coefficients": b, "means": means, "scales": scales, "start": y.mean() - b @ (means / scales), "weights": b / scales}


def fit_series(past: DataFrame, dated: DataFrame, first_day: dt.date, cutoffs: list[dt.date], keys: tuple[str, ...], alpha: float, spec: FeatureSpec) -> DataFrame:
    """One row per series, cutoff and target: the model fitted on the days from ``first_day`` to the cutoff.

    ``past`` comes from ``histories`` and ``dated`` from ``dated_features``.
    """
    days = dated.select("report_date", F.struct(*DATED).alias("day"))
    rows = past.where(F.col("purchase_next").isNotNull()).withColumn("report_date", F.date_add("cutoff", 1)).where(F.col("report_date") >= date_lit(first_day))
    known = rows.join(F.broadcast(days), "report_date").select(
        *keys,
        "report_date",
        *[_features(t, F.col("purchase_history"), F.col("redeem_history"), F.col("day"), spec).alias(f"{t}_x") for t, _ in TARGETS],
        *[F.col(f"{t}_next").alias(f"{t}_y") for t, _ in TARGETS],
    )
    # One entry per day, so their number is bounded by the calendar.
    whole = known.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("report_date", *[f"{t}_{v}" for t, _ in TARGETS for v in "xy"]))).alias("days"))
    width = len(model_features("purchase", spec))

    def fit(dates: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for day, features, totals in zip(dates, x, y):
            at = day.values.cast(pa.int32()).to_numpy()
            table, labels = features.values.to_numpy().reshape(-1, width), totals.values.to_numpy()
            known_by = [(c, int(np.searchsorted(at, (c - EPOCH).days, side="right"))) for c in cutoffs]
            out.append([{"cutoff": c} | ridge(table[:n], labels[:n], alpha) for c, n in known_by if n])
        return pa.array(out, pa.list_(MODEL))

    fitted = F.arrow_udf(fit, MODELS)
    models = [
        F.transform(fitted(F.col("days.report_date"), F.flatten(f"days.{t}_x"), F.col(f"days.{t}_y")), lambda m: F.struct(F.lit(t).alias("target"), m.alias("m")))
        for t, _ in TARGETS
    ]
    return whole.select(*keys, F.explode(F.concat(*models)).alias("f")).select(*keys, "f.target", "f.m.*")


def own_forecasts(past: DataFrame, models: DataFrame, dated: DataFrame, keys: tuple[str, ...] = (), spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Each series forecast day by day through the month after each cutoff, by its own models of that cutoff.

    A total is at least 0 and at most twice the greatest one up to the cutoff.
    """
    month = dated.groupBy(F.date_sub(F.trunc("report_date", "month"), 1).alias("cutoff")).agg(F.array_sort(F.collect_list(F.struct("report_date", *DATED))).alias("days"))
    both = models.groupBy(*keys, "cutoff").agg(*[F.first(F.when(F.col("target") == t, F.struct("start", "weights")), ignorenulls=True).alias(f"{t}_model") for t, _ in TARGETS])
    on = F.col("s.cutoff") == F.col("m.cutoff")
    for k in keys:
        on &= F.col(f"s.{k}").eqNullSafe(F.col(f"m.{k}"))
    state = past.alias("s").join(both.alias("m"), on).select("s.*", *[f"m.{t}_model" for t, _ in TARGETS]).join(F.broadcast(month), "cutoff")

    def predict(purchases: Column, redemptions: Column, day: Column) -> dict[str, Column]:
        out = {}
        for t, _ in TARGETS:
            model = F.col(f"{t}_model")
            value = linear_value(model["start"], model["weights"], _features(t, purchases, redemptions, day, spec))
            out[t] = F.least(F.greatest(value, F.lit(0.0)), 2 * F.col(f"{t}_most"))
        return out

    done = state.select(*keys, "cutoff", "days", advance_days(predict).alias("done"))
    ahead = [F.slice(F.col("done")[k], -F.size("days"), F.size("days")).alias(t) for k, t in (("p", "purchase"), ("r", "redeem"))]
    rows = done.select(*keys, "cutoff", F.explode(F.arrays_zip(F.col("days.report_date").alias("report_date"), *ahead)).alias("z"))
    return rows.select(*keys, "cutoff", "z.*")
