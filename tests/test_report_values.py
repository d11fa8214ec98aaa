"""Reports whose values SQL states badly, recomputed from the tables that they start from."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.operators import propensity
from flowcast.plans import features, modelling, reports
from flowcast.plans.context import Inputs
from flowcast.plans.features import wide_table

TARGETS = ("purchase", "redeem")


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return wide_table(Inputs(spark, sf001)).toPandas().sort_values("report_date").reset_index(drop=True)


@pytest.fixture(scope="module")
def daily(spark, sf001):
    rows = Inputs(spark, sf001).daily().orderBy("report_date").collect()
    return {t: [float(r[f"total_{t}"]) for r in rows] for t in TARGETS}


def _inputs(wide, target):
    """Feature names, training rows, validation rows and their labels of one target."""
    other = "redeem_" if target == "purchase" else "purchase_"
    own_family = ("lag", "mean", "std", "max", "min", "weekday", "change")
    names = [
        c for c in wide.columns
        if c not in ("report_date", "total_purchase", "total_redeem") and not (c.startswith(other) and c[len(other):].split("_")[0] in own_family)
    ]
    days = np.array([str(d)[:10] for d in wide["report_date"]])
    train, valid = (days >= "2013-08-01") & (days < "2014-08-01"), days >= "2014-08-01"
    x = wide[names].astype(float).fillna(0.0).to_numpy()
    y = wide[f"total_{target}"].astype(float).to_numpy()
    return names, x[train], x[valid], y[train], y[valid]


def _ridge(x, y):
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    z = (x - mean) / scale
    weights = np.linalg.solve(z.T @ z + 100.0 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return mean, scale, y.mean(), weights


def test_standardisation_and_ridge(spark, sf001, wide):
    stats = {(r["target"], r["feature"]): r for r in modelling.feature_standardization(spark, sf001).collect()}
    fitted = {(r["target"], r["feature"]): r["coefficient"] for r in modelling.ridge_fit(spark, sf001).collect()}
    scores = {r["target"]: r for r in modelling.ridge_r2(spark, sf001).collect()}
    assert len(stats) == 110 and len(fitted) == 112
    for t in TARGETS:
        names, x, x_valid, y, y_valid = _inputs(wide, t)
        assert (len(names), len(x), len(x_valid)) == (55, 365, 31)
        mean, scale, intercept, weights = _ridge(x, y)
        assert np.allclose([stats[t, f]["mean"] for f in names], mean, rtol=1e-9)
        assert np.allclose([stats[t, f]["scale"] for f in names], scale, rtol=1e-6)
        assert math.isclose(fitted[t, "intercept"], intercept, rel_tol=1e-6)
        assert np.allclose([fitted[t, f] for f in names], weights, rtol=1e-5, atol=1e-6 * np.abs(weights).max())
        rest = y - intercept - (x - mean) / scale @ weights
        assert math.isclose(scores[t]["r2_train"], 1 - (rest**2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-6)
        off = np.abs(y_valid - intercept - (x_valid - mean) / scale @ weights) / np.where(y_valid == 0, 1, y_valid)
        assert math.isclose(scores[t]["score_valid"], np.maximum(0, 10 * (1 - off / 0.3)).sum(), rel_tol=1e-5, abs_tol=1e-5)


def test_carried_state_is_that_of_the_last_day(spark, sf001):
    state = reports.carry_forward_state(spark, sf001).collect()
    assert len(state) == 1 and state[0]["as_of"] == dt.date(2014, 8, 31)
    for table in (features.market_table, features.structure_table):
        last = table(spark, sf001).where("report_date = '2014-08-31'").first().asDict()
        del last["report_date"]
        assert last == {c: state[0][c] for c in last}


def test_features_of_the_first_forecast_day(spark, sf001, daily):
    got = {r["feature"]: r["value"] for r in reports.forecast_step_features(spark, sf001).collect()}
    want = {"flow_ratio": daily["purchase"][-1] / max(daily["redeem"][-1], 1)}
    for t in TARGETS:
        h = daily[t][-30:]
        want |= {f"{t}_lag_{n}": h[-n] for n in (1, 2, 3, 7, 14, 21, 28, 30)}
        want |= {f"{t}_mean_{n}": np.mean(h[-n:]) for n in (7, 14, 30)} | {f"{t}_std_{n}": np.std(h[-n:]) for n in (7, 30)}
        want |= {f"{t}_max_7": max(h[-7:]), f"{t}_min_7": min(h[-7:])} | {f"{t}_weekday_{k}w": h[-7 * k] for k in (1, 2, 3, 4)}
        want[f"{t}_weekday_mean"] = _same_weekday(h)
        want |= {f"{t}_change_{n}d": (h[-1] - h[-b]) / max(h[-b], 1) for n, b in ((1, 2), (7, 7))}
    assert got.keys() == want.keys() and len(got) == 45
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def _same_weekday(h):
    positive = [h[-7 * k] for k in (1, 2, 3, 4) if h[-7 * k] > 0]
    return sum(positive) / len(positive) if positive else 0.0


def test_bands_hold_the_past_errors(spark, sf001, daily):
    got = {(r["target"], r["horizon"]): r for r in reports.forecast_bands(spark, sf001).collect()}
    assert len(got) == 60 and got["redeem", 30]["report_date"] == dt.date(2014, 9, 30)
    for t in TARGETS:
        errors = {h: [] for h in range(1, 31)}
        for end in range(30, len(daily[t]) + 1):
            history = daily[t][end - 30 : end]
            for h in range(1, 31):
                history.append(_same_weekday(history))
                if end + h <= len(daily[t]):
                    errors[h].append(daily[t][end + h - 1] - history[-1])
        for h, found in errors.items():
            row, forecast = got[t, h], history[29 + h]
            found.sort()
            assert len(found) == 398 - h
            bounds = [max(0.0, forecast + found[-(-len(found) * p // 100) - 1]) for p in (5, 95)]
            assert np.allclose([row["forecast"], row["lower"], row["upper"]], [forecast, *bounds], rtol=1e-9, atol=1e-3)


def test_estimates_keep_their_error_bounds(spark, sf001):
    inp = Inputs(spark, sf001)
    exact = {r["report_date"]: r["active_users"] for r in inp.daily().where("active_users > 0").collect()}
    users = {r["report_date"]: r["active_users_est"] for r in reports.approx_daily_active_users(spark, sf001).collect()}
    assert users.keys() == exact.keys() and all(abs(users[d] - n) <= 0.05 * n for d, n in exact.items())

    per_city = inp.ledger_with(("city",)).groupBy("city").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("n"))
    exact = {r["city"]: (r["users"], r["n"]) for r in per_city.collect()}
    cities = {r["city"]: r for r in reports.approx_city_users(spark, sf001).collect()}
    assert cities.keys() == exact.keys()
    assert all(abs(cities[c]["users_est"] - n) <= 0.05 * n and cities[c]["user_days"] == rows for c, (n, rows) in exact.items())

    amounts = inp.span_ledger().where("total_purchase > 0").select(F.trunc("report_date", "month").alias("month"), F.col("total_purchase").cast("double").alias("x"))
    months = {m: np.sort(rows["x"].to_numpy()) for m, rows in amounts.toPandas().groupby("month")}
    for r in reports.approx_purchase_quantiles(spark, sf001).collect():
        x = months.pop(r["month"])
        assert r["rows"] == len(x)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            low, high = (min(max(rank, 1), len(x)) for rank in (math.floor((q - 0.01) * len(x)), math.ceil((q + 0.01) * len(x))))
            assert x[low - 1] <= value <= x[high - 1] and value in x
    assert not months


def test_propensity_ranks_users_and_ignores_later_rows(spark, sf001):
    rows = modelling.user_redeem_propensity(spark, sf001).toPandas()
    ledger = Inputs(spark, sf001).span_ledger()
    assert sorted(rows["user_id"]) == sorted(r[0] for r in ledger.where("report_date <= '2014-07-31'").select("user_id").distinct().collect())
    redeemers = {r[0] for r in ledger.where("report_date > '2014-07-31' and total_redeem > 0").select("user_id").distinct().collect()}
    assert (rows["redeemed"] == rows["user_id"].isin(redeemers)).all()
    ranks, did = rows["probability"].rank(), rows["redeemed"]
    right = (ranks[did].sum() - did.sum() * (did.sum() + 1) / 2) / (did.sum() * (~did).sum())
    assert right >= 0.7

    cutoff = dt.date(2014, 7, 31)
    before = propensity.user_histories(ledger.where(F.col("report_date") <= cutoff), propensity.month_ends(cutoff, 4))
    alone = propensity.redeem_propensity(before, cutoff).toPandas()
    both = rows.merge(alone, on="user_id")
    assert len(both) == len(rows) and np.allclose(both["probability_x"], both["probability_y"], rtol=1e-6) and not alone["redeemed"].any()
