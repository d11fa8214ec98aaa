"""Linear models of single series against a plain version. The totals are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.functions.dates import calendar_columns
from flowcast.operators import own_models as own
from flowcast.sources.calendar import date_spine

START, END, FIRST = dt.date(2013, 7, 1), dt.date(2013, 12, 31), dt.date(2013, 8, 1)
CUTOFFS = [dt.date(2013, 10, 31), dt.date(2013, 11, 30)]
HOLIDAYS = [dt.date(2013, 9, 19), dt.date(2013, 10, 1), dt.date(2013, 12, 25)]


@pytest.fixture(scope="module")
def totals():
    """Purchases and redemptions per city and day until November; one city is idle, another has one huge day."""
    rng = np.random.default_rng(2)
    days = (CUTOFFS[-1] - START).days + 1
    out = {c: rng.gamma(2.0, 50.0, (days, 2)).round(2) for c in (None, 1, 2, 3)}
    out[2][:] = 0
    out[3][40, 0] = 1e12
    return out


def forecasts(spark, totals):
    rows = [(c, START + dt.timedelta(days=k), float(p), float(r)) for c, table in totals.items() for k, (p, r) in enumerate(table)]
    daily = spark.createDataFrame(rows, "city int, report_date date, total_purchase double, total_redeem double")
    holidays = spark.createDataFrame([(h,) for h in HOLIDAYS], "holiday_date date")
    dated = own.dated_features(date_spine(spark, START, END), holidays)
    past = own.histories(daily, ("city",))
    models = own.fit_series(past, dated, FIRST, CUTOFFS, ("city",), 100.0, own.FeatureSpec())
    found = own.own_forecasts(past, models, dated, ("city",)).collect()
    return {(r["city"], r["cutoff"], r["report_date"]): (r["purchase"], r["redeem"]) for r in found}


def plain_features(mine: list[float], purchases: list[float], redemptions: list[float]) -> list[float]:
    def mean(v):
        return sum(v) / len(v)

    weeks = [mine[-7 * k] for k in range(1, 5)]
    positive = [w for w in weeks if w > 0]
    return [
        *[mine[-n] for n in (1, 2, 3, 7, 14, 21, 28, 30)],
        *[mean(mine[-n:]) for n in (7, 14, 30)],
        *[float(np.std(mine[-n:])) for n in (7, 30)],
        max(mine[-7:]),
        min(mine[-7:]),
        *weeks,
        mean(positive) if positive else 0.0,
        (mine[-1] - mine[-2]) / max(mine[-2], 1),
        (mine[-1] - mine[-7]) / max(mine[-7], 1),
        purchases[-1] / max(redemptions[-1], 1),
    ]


def plain_forecast(calendar, table, cutoff) -> dict[dt.date, list[float]]:
    known = (cutoff - START).days + 1
    series = [table[:known, k].tolist() for k in (0, 1)]
    first = (FIRST - START).days

    def holiday(day):
        ahead, past = [(h - day).days for h in HOLIDAYS if h >= day], [(day - h).days for h in HOLIDAYS if h <= day]
        return [float(day in HOLIDAYS), min(ahead, default=0), min(past, default=0)]

    def x(k, at):
        day = START + dt.timedelta(days=at)
        past = [s[:at] for s in series]
        return [*calendar[day], *holiday(day), *plain_features(past[k], *past)]

    models = []
    for k in (0, 1):
        rows, y = np.array([x(k, at) for at in range(first, known)]), np.array(series[k][first:])
        mean, scale = rows.mean(axis=0), rows.std(axis=0)
        scale[scale < 1e-9] = 1
        design = np.hstack([np.ones((len(y), 1)), (rows - mean) / scale])
        penalty = np.diag([0.0] + [100.0] * rows.shape[1])
        models.append((np.linalg.solve(design.T @ design + penalty, design.T @ y), mean, scale, 2 * max(series[k])))
    out = {}
    for at in range(known, known + 31):
        day = START + dt.timedelta(days=at)
        if day.month != (cutoff + dt.timedelta(days=1)).month:
            break
        new = [min(max(b[0] + b[1:] @ ((np.array(x(k, at)) - mean) / scale), 0), most) for k, (b, mean, scale, most) in enumerate(models)]
        for s, v in zip(series, new):
            s.append(float(v))
        out[day] = new
    return out


def test_own_models_match_plain_version(spark, totals):
    found = forecasts(spark, totals)
    names = calendar_columns("report_date")
    calendar = {r[0]: [float(v) for v in r[1:]] for r in date_spine(spark, START, END).select("report_date", *names).collect()}
    assert len(found) == 4 * (30 + 31)
    for city, table in totals.items():
        for cutoff in CUTOFFS:
            for day, want in plain_forecast(calendar, table, cutoff).items():
                assert np.allclose(found[city, cutoff, day], want, rtol=1e-6, atol=1e-6), (city, cutoff, day)
    assert all(v == (0.0, 0.0) for (city, _, _), v in found.items() if city == 2)


def test_later_days_and_other_cities_change_nothing(spark, totals):
    changed = {c: table.copy() for c, table in totals.items()}
    changed[1][(CUTOFFS[0] - START).days + 1 :] *= 3
    before, after = forecasts(spark, totals), forecasts(spark, changed)
    same = {k for k in before if np.allclose(before[k], after[k], rtol=1e-12)}
    assert {k for k in before if k[0] != 1 or k[1] == CUTOFFS[0]} <= same != set(before)
