"""Operators on small inputs built here, including odd rows.

All ledger, profile and market rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.config import FeatureSpec
from flowcast.functions.dates import calendar_columns, parse_yyyymmdd, utc_day
from flowcast.functions.scoring import daily_score
from flowcast.functions.signs import normalise_sign
from flowcast.operators import daily as daily_ops
from flowcast.operators import forecast as fc
from flowcast.operators import ingest, quality, scoring, series
from flowcast.operators.asof import asof_join
from flowcast.operators.dates import future_calendar, holiday_features
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import LEDGER_RAW, MONEY_COLUMNS
from flowcast.streaming import ledger_store

D = dt.date
UTC = dt.timezone.utc


def ledger_row(user, day, loaded, **money):
    vals = {c: None for c in MONEY_COLUMNS}
    vals.update({k: (Decimal(str(v)) if v is not None else None) for k, v in money.items()})
    return (user, day, *[vals[c] for c in MONEY_COLUMNS], loaded)


def series_df(spark, values, start=D(2013, 7, 1), keys=None):
    rows = []
    for i, v in enumerate(values):
        rows.append(((keys,) if keys is not None else ()) + (start + dt.timedelta(days=i), Decimal(str(v)), Decimal(str(v))))
    cols = (["k"] if keys is not None else []) + ["report_date", "total_purchase", "total_redeem"]
    schema = ", ".join(
        (["k string"] if keys is not None else []) + ["report_date date", "total_purchase decimal(30,2)", "total_redeem decimal(30,2)"]
    )
    return spark.createDataFrame(rows, schema).select(*cols)


def test_yyyymmdd_validation(spark):
    raw = [20140231, 20131301, 2014083, 0, 99999999, 20121231, 20140831, None]
    df = spark.createDataFrame([(v,) for v in raw], "d int")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [None, None, None, None, None, D(2012, 12, 31), D(2014, 8, 31), None]


def test_utc_day_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        ts = dt.datetime(2014, 6, 1, 20, 0, tzinfo=UTC)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_day("t")).first()[0] == D(2014, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_flags(spark):
    days = [D(2014, 8, 31), D(2014, 9, 28), D(2014, 2, 25), D(2014, 2, 26)]
    df = spark.createDataFrame([(d,) for d in days], "report_date date").select("report_date", *calendar_columns())
    rows = {r.report_date: r for r in df.collect()}
    a = rows[D(2014, 8, 31)]
    assert (a.day_of_week, a.week_of_month, a.is_weekend, a.is_month_end, a.is_quarter_end) == (1, 5, 1, 1, 0)
    b = rows[D(2014, 9, 28)]
    assert (b.week_of_month, b.is_month_end, b.is_quarter_end) == (4, 1, 1)
    assert (rows[D(2014, 2, 25)].is_payday, rows[D(2014, 2, 25)].is_month_end) == (1, 0)
    assert rows[D(2014, 2, 26)].is_month_end == 1


def test_holiday_distances_and_forecast_convention(spark):
    hol = spark.createDataFrame([(D(2014, 9, 6), "x"), (D(2014, 9, 7), "x"), (D(2014, 9, 8), "x"), (D(2013, 10, 1), "y")], "holiday_date date, holiday_name string")
    dates = date_spine(spark, D(2013, 7, 1), D(2014, 9, 30))
    rows = {r.report_date: r for r in holiday_features(dates, hol).collect()}
    assert (rows[D(2013, 7, 1)].days_to_next_holiday, rows[D(2013, 7, 1)].days_since_holiday) == (92, None)
    assert (rows[D(2014, 9, 7)].days_to_next_holiday, rows[D(2014, 9, 7)].days_since_holiday, rows[D(2014, 9, 7)].is_holiday) == (0, 0, 1)
    assert (rows[D(2014, 9, 9)].days_to_next_holiday, rows[D(2014, 9, 9)].days_since_holiday) == (None, 1)
    fut = {r.report_date: r for r in future_calendar(spark, hol, D(2014, 9, 1), 30).collect()}
    assert len(fut) == 30
    assert (fut[D(2014, 9, 1)].days_to_next_holiday, fut[D(2014, 9, 1)].days_since_holiday) == (5, 30)
    assert (fut[D(2014, 9, 9)].days_to_next_holiday, fut[D(2014, 9, 9)].days_since_holiday) == (30, 1)


def test_window_examples(spark):
    daily = series_df(spark, [10, 20, 0, 40])
    w = series.series_window()
    out = daily.select("report_date", *series.lag_columns(w), *series.rolling_columns(w), *series.trend_columns(w)).orderBy("report_date").collect()
    assert [r.purchase_lag_1 for r in out] == [None, Decimal("10.00"), Decimal("20.00"), Decimal("0.00")]
    assert [r.purchase_mean_7 for r in out] == [None, 10.0, 15.0, 10.0]
    stds = [r.purchase_std_7 for r in out]
    assert stds[0] is None and stds[1] == 0.0 and stds[2] == 5.0 and math.isclose(stds[3], 8.164966, rel_tol=1e-6)
    assert [r.purchase_change_1d for r in out] == [0.0, 1.0, -1.0, 0.0]


def test_same_weekday_mean_counts_zeros_but_forecast_skips_them(spark):
    values = [60] + [1] * 6 + [0] + [1] * 6 + [30] + [1] * 6
    daily = series_df(spark, values + [5])
    w = series.series_window()
    last = daily.select("report_date", *series.same_weekday_columns(w)).orderBy(F.col("report_date").desc()).first()
    # lookbacks 30, 0, 60 and absent
    assert (last.purchase_weekday_1w, last.purchase_weekday_2w, last.purchase_weekday_3w, last.purchase_weekday_4w) == (
        Decimal("30.00"), Decimal("0.00"), Decimal("60.00"), None)
    assert last.purchase_weekday_mean == 30.0
    h = spark.createDataFrame([([float(v) for v in values],)], "h array<double>")
    assert h.select(fc.weekday_rule(F.col("h"))).first()[0] == 45.0


def test_asof_keeps_the_nulls_of_the_latest_row(spark):
    dates = date_spine(spark, D(2014, 1, 1), D(2014, 1, 5))
    right = spark.createDataFrame([(D(2014, 1, 2), 1.0), (D(2014, 1, 4), None)], "report_date date, v double")
    got = [r.v for r in asof_join(dates, right, ("v",)).orderBy("report_date").collect()]
    assert got == [None, 1.0, 1.0, None, None]
    early = spark.createDataFrame([(D(2013, 12, 1), 7.0)], "report_date date, v double")
    assert [r.v for r in asof_join(dates, early, ("v",)).collect()] == [7.0] * 5


def test_causal_trend_example(spark):
    daily = series_df(spark, [10, 20, 30, 40, 50, 60, 70, 0])
    w = series.series_window()
    last = daily.select("report_date", *series.causal_trend_columns(w)).orderBy(F.col("report_date").desc()).first()
    assert math.isclose(last.purchase_change_1d, 1 / 6) and last.purchase_change_7d == 6.0
    h = spark.createDataFrame([([10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0],)], "h array<double>")
    feats = fc.history_features(F.col("h"), F.col("h"))
    row = h.select(feats["purchase_change_1d"].alias("a"), feats["purchase_change_7d"].alias("b")).first()
    assert math.isclose(row.a, 1 / 6) and row.b == 6.0


def test_tolerance_score_examples(spark):
    df = spark.createDataFrame([(100.0, 100.0), (100.0, 115.0), (100.0, 130.0), (0.0, 0.15)], "y double, p double")
    got = [r[0] for r in df.select(daily_score(F.col("y"), F.col("p"))).collect()]
    assert [round(x, 9) for x in got] == [10.0, 5.0, 0.0, 5.0]
    assert scoring.weighted_total(F.lit(100.0), F.lit(200.0)) is not None
    assert spark.range(1).select(scoring.weighted_total(F.lit(100.0), F.lit(200.0))).first()[0] == pytest.approx(155.0)


def test_blend_grid_and_tie_break(spark):
    grid = scoring.blend_grid()
    assert len(grid) == 30 and grid[0] == (1, 1, 8) and grid[-1] == (7, 1, 2)
    assert grid.index((5, 4, 1)) == grid.index((5, 3, 2)) + 1 and grid.index((6, 3, 1)) == grid.index((6, 2, 2)) + 1
    # Every prediction misses by far more than the tolerance: all triples score 0.
    rows = spark.createDataFrame([(Decimal("100"), Decimal("100"), 1e6, 1e6, 1e6, 1e6, 1e6, 1e6)],
                                 "total_purchase decimal(30,2), total_redeem decimal(30,2), a double, b double, c double, d double, e double, f double")
    out = scoring.blend_search(rows, ("a", "b"), ("c", "d"), ("e", "f")).where("chosen").first()
    assert (out.w1, out.w2, out.w3) == (0.1, 0.1, 0.8)


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(D(2014, 9, 1), 2.5, 3.5)], "report_date date, purchase double, redeem double")
    row = fc.format_forecast(df).first()
    assert (row.report_date, row.purchase, row.redeem) == ("20140901", 2, 4)


def test_version_choice_ties_and_defaults(spark):
    t1 = dt.datetime(2014, 1, 2, 8, tzinfo=UTC)
    t2 = dt.datetime(2014, 1, 3, 8, tzinfo=UTC)
    rows = [
        ledger_row(1, 20140101, t1, total_purchase=5),
        ledger_row(1, 20140101, t2, total_purchase=7, category1=None),
        ledger_row(1, 20140101, t2, total_purchase=None, today_balance=9),  # tie on loaded_at; NULL purchase is lowest
        ledger_row(1, 20140101, t2, total_purchase=7, today_balance=9),  # the winner
        ledger_row(1, 20140101, t2, total_purchase=7, today_balance=9),  # exact copy
        ledger_row(2, 20140231, t1, total_purchase=1),  # impossible date
        ledger_row(2, 2014083, t1, total_purchase=1),  # seven digits
        ledger_row(3, 20140101, t1, consume=4, category2=4),
    ]
    raw = spark.createDataFrame(rows, LEDGER_RAW)
    cur = {(r.user_id, r.report_date): r for r in ingest.current_ledger(raw).collect()}
    assert len(cur) == 2
    win = cur[(1, D(2014, 1, 1))]
    assert (win.total_purchase, win.today_balance, win.loaded_at.astimezone(UTC)) == (Decimal("7.00"), Decimal("9.00"), t2)
    assert win.total_redeem == Decimal("0.00") and win.category1 is None
    assert cur[(3, D(2014, 1, 1))].category2 == Decimal("4.00")
    assert ingest.ledger_quarantine(raw).count() == 2


def test_profiles_normalised_and_conflicts_held_back(spark):
    # Made-up profile rows with padded, mixed-case and junk signs.
    rows = [
        (1, 0, 100, "　狮子座 "), (1, 0, 100, "　狮子座 "),
        (2, 1, 200, "  LEO"), (3, None, None, "Not-a-sign-xyz"), (4, 0, 100, None),
        (5, 0, 100, "Aries"), (5, 0, 300, "Aries"),
    ]
    raw = spark.createDataFrame(rows, "user_id long, sex tinyint, city int, zodiac string")
    got = {r.user_id: r.sign for r in ingest.stored_profiles(raw).collect()}
    assert got == {1: "leo", 2: "leo", 3: None, 4: None}
    assert spark.range(1).select(normalise_sign(F.lit("ｐisces"))).first()[0] is None


def test_keyed_run_equals_separate_runs_and_conserves_sums(spark):
    t = dt.datetime(2013, 7, 3, tzinfo=UTC)
    rows = [ledger_row(u, 20130701 + (u * 3 + i) % 9, t, total_purchase=u * 10 + i, total_redeem=i) for u in range(1, 6) for i in range(4)]
    ledger = ingest.current_ledger(spark.createDataFrame(rows, LEDGER_RAW)).withColumn("grp", F.when(F.col("user_id") <= 2, F.lit("a")))
    start, end = D(2013, 7, 1), D(2013, 7, 12)
    keyed = daily_ops.daily_totals(ledger, start, end, keys=("grp",), sums=("total_purchase", "total_redeem"), balance=False)
    assert keyed.count() == 2 * 12
    for key in ("a", None):
        part = ledger.where(F.col("grp").eqNullSafe(F.lit(key)))
        alone = daily_ops.daily_totals(part, start, end, sums=("total_purchase", "total_redeem"), balance=False)
        mine = keyed.where(F.col("grp").eqNullSafe(F.lit(key))).drop("grp")
        assert sorted(mine.collect()) == sorted(alone.collect())
    total = ledger.agg(F.sum("total_purchase")).first()[0]
    assert keyed.agg(F.sum("total_purchase")).first()[0] == total


def _brute_seasonal(h, horizon):
    h = list(h)
    out = []
    for _ in range(horizon):
        vals = [h[-7 * k] for k in range(1, 5) if len(h) >= 7 * k and h[-7 * k] > 0]
        p = sum(vals) / len(vals) if vals else 0.0
        h.append(max(p, 0.0))
        out.append(h[-1])
    return out


def test_seasonal_recursion_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    hp = [float(x) for x in rng.integers(-5, 100, 30)]
    hr = [float(x) for x in rng.integers(0, 3, 30)]
    state = spark.createDataFrame([(hp, hr)], "purchase_history array<double>, redeem_history array<double>")
    got = fc.seasonal_forecast(state, D(2014, 9, 1), 30).orderBy("report_date").collect()
    assert [r.purchase for r in got] == pytest.approx(_brute_seasonal(hp, 30))
    assert [r.redeem for r in got] == pytest.approx(_brute_seasonal(hr, 30))
    assert got[0].report_date == D(2014, 9, 1) and got[-1].report_date == D(2014, 9, 30)


def _mean7(h):
    return sum(h[-7:]) / len(h[-7:])


def _brute_linear(hp, hr, horizon):
    hp, hr = list(hp), list(hr)
    mean7 = _mean7
    for _ in range(horizon):
        ratio = hp[-1] / max(hr[-1], 1.0)
        p = max(0.0, 0.2 * hp[-1] - 0.2 * hp[-2] + 0.5 * hp[-7] + 0.5 * mean7(hp))
        r = max(0.0, 0.2 * hr[-1] - 0.2 * hr[-2] + 0.5 * hr[-7] + 0.5 * mean7(hr) + 1000 * ratio)
        hp.append(p)
        hr.append(r)
    return hp[-horizon:], hr[-horizon:]


def test_linear_recursion_matches_brute_force(spark):
    from flowcast.plans.reports import LINEAR_COEFFICIENTS

    rng = np.random.default_rng(3)
    hp = [float(x) for x in rng.normal(1000, 300, 30)]
    hr = [float(x) for x in rng.normal(900, 200, 30)]
    state = spark.createDataFrame([(hp, hr)], "purchase_history array<double>, redeem_history array<double>")
    got = fc.linear_forecast(state, LINEAR_COEFFICIENTS, D(2014, 9, 1), 30).orderBy("report_date").collect()
    want_p, want_r = _brute_linear(hp, hr, 30)
    assert [r.purchase for r in got] == pytest.approx(want_p, rel=1e-9)
    assert [r.redeem for r in got] == pytest.approx(want_r, rel=1e-9)


def test_history_features_short_history(spark):
    state = spark.createDataFrame([([5.0, 1.0],), ([],)], "h array<double>")
    feats = fc.history_features(F.col("h"), F.col("h"), FeatureSpec())
    rows = state.select(*[v.alias(k) for k, v in feats.items()]).collect()
    assert len(feats) == 45
    a, empty = rows
    assert (a.purchase_lag_1, a.purchase_lag_2, a.purchase_lag_7) == (1.0, 5.0, 0.0)
    assert (a.purchase_mean_7, a.purchase_std_7, a.purchase_max_7, a.purchase_min_7) == (3.0, 2.0, 5.0, 1.0)
    assert (empty.purchase_mean_30, empty.purchase_std_30, empty.purchase_max_7, empty.flow_ratio) == (0.0, 0.0, 0.0, 0.0)


def test_causal_features_ignore_the_day_itself(spark):
    from flowcast.operators import features as feat

    rng = np.random.default_rng(11)
    n = 60
    start = D(2013, 7, 1)
    cols = list(daily_ops.DAILY_COLUMNS[1:])

    def daily_with(day_value):
        rows = []
        for i in range(n):
            vals = [Decimal(int(x)) for x in rng.integers(1, 1000, len(cols) - 3)] + [int(x) for x in rng.integers(1, 50, 3)]
            if i == 40:
                vals = [Decimal(day_value)] * (len(cols) - 3) + [day_value] * 3
            rows.append((start + dt.timedelta(days=i), *vals))
        schema = "report_date date, " + ", ".join(
            f"{c} decimal(30,2)" if c not in daily_ops.COUNT_COLUMNS else f"{c} bigint" for c in cols
        )
        return spark.createDataFrame(rows, schema)

    dates = date_spine(spark, start, start + dt.timedelta(days=n - 1)).select(
        "report_date", *[F.lit(0).alias(c) for c in feat.CALENDAR_COLUMNS + feat.HOLIDAY_COLUMNS], *[F.lit(1.0).alias(c) for c in feat.MARKET_COLUMNS]
    )
    a = rng.bit_generator.state
    first = feat.feature_table(daily_with(5), dates, causal=True)
    rng.bit_generator.state = a
    second = feat.feature_table(daily_with(900), dates, causal=True)
    day = start + dt.timedelta(days=40)
    r1 = first.where(F.col("report_date") == F.lit(day)).drop("total_purchase", "total_redeem").first()
    r2 = second.where(F.col("report_date") == F.lit(day)).drop("total_purchase", "total_redeem").first()
    assert r1 == r2
    nxt = start + dt.timedelta(days=41)
    assert first.where(F.col("report_date") == F.lit(nxt)).first() != second.where(F.col("report_date") == F.lit(nxt)).first()


def T(day):
    return dt.datetime(2014, 1, day, 8, tzinfo=UTC)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_rows_are_gathered_by_key_before_they_are_sorted(spark):
    raw = spark.createDataFrame([ledger_row(1, 20140101, T(1))], LEDGER_RAW)
    below = _plan(ingest.current_ledger(raw)).split("Exchange hashpartitioning(user_id", 1)[1]
    assert "Sort" not in below and "Exchange" not in below


def test_merged_rows_are_gathered_by_key_before_they_are_sorted(spark):
    raw = spark.createDataFrame([ledger_row(1, 20140101, T(1))], LEDGER_RAW)
    below = _plan(ledger_store._winners(ingest.valid_ledger_rows(raw))).split("Exchange hashpartitioning(user_id", 1)[1]
    assert "Sort" not in below and "Exchange" not in below


def test_merged_rows_of_a_day_stay_together_and_large_days_are_split(spark, monkeypatch):
    """One shuffle is enough to choose the versions and to write them by day."""
    raw = spark.createDataFrame([ledger_row(u, 20140101 + d, T(v)) for u in range(20) for d in range(3) for v in (1, 2)], LEDGER_RAW)

    def places():
        rows = ledger_store._winners(ingest.valid_ledger_rows(raw)).select("day_key", "loaded_at", F.spark_partition_id()).collect()
        assert len(rows) == 60 and {r["loaded_at"].day for r in rows} == {2}
        return len({(r[0], r[2]) for r in rows})

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert places() == 3
        monkeypatch.setattr(ledger_store, "DAY_ROWS", 10)
        assert places() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_restatements_take_one_shuffle_of_the_ledger(spark):
    rows = [
        ledger_row(1, 20140101, T(1), total_purchase=5),
        ledger_row(1, 20140101, T(1), total_purchase=5),  # a repeat
        ledger_row(1, 20140101, T(1)),  # another version, but none came earlier
        ledger_row(1, 20140101, T(2), total_purchase=5),  # restates the version without a purchase
        ledger_row(2, 20140101, T(1)),
        ledger_row(2, 20140101, T(2)),  # sent again, with no other version
        ledger_row(2, 20140101, T(3), consume=1),
    ]
    found = quality.restatements(spark.createDataFrame(rows, LEDGER_RAW))
    assert _plan(found).count("Exchange hashpartitioning(user_id") == 1
    assert sorted((r["arrival_date"].day, r["raw_rows"], r["repeats"], r["restatements"]) for r in found.collect()) == [(1, 4, 1, 0), (2, 2, 0, 1), (3, 1, 0, 1)]
