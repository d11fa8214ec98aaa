"""Models, exports and incremental merges.

Ledger rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.operators import forecast as fc
from flowcast.operators import ingest
from flowcast.operators import models as M
from flowcast.sources.export import write_forecast_csv
from flowcast.sources.schemas import LEDGER_RAW, MONEY_COLUMNS
from flowcast.sources.store import Store
from flowcast.streaming.ledger_store import LedgerStore

UTC = dt.timezone.utc


def _xy(spark, n=80, p=5, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * np.array([1, 10, 0.1, 5, 2])
    y = 3 + x @ np.array([1.0, -0.5, 20.0, 0.3, 0.0]) + rng.normal(scale=0.5, size=n)
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    cols = [f"f{i}" for i in range(p)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double"), cols, x, y


def test_ridge_matches_closed_form(spark):
    df, cols, x, y = _xy(spark)
    stats = M.standardization_stats(df, cols)
    model = M.fit_ridge(M.standardized(df, stats), "y", alpha=100.0)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / scale
    design = np.hstack([np.ones((len(y), 1)), z])
    penalty = np.eye(len(cols) + 1) * 100.0
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    assert np.allclose(model.intercept, beta[0], rtol=1e-9)
    assert np.allclose(model.coefficients.toArray(), beta[1:], rtol=1e-8, atol=1e-10)


def _raw_rows(spark):
    rows = []
    for u in range(1, 8):
        for d in range(1, 6):
            for v in range(1 + (u + d) % 3):
                loaded = dt.datetime(2014, 5, 20, 9, tzinfo=UTC) + dt.timedelta(days=d + v * 2)
                money = {c: None for c in MONEY_COLUMNS}
                money.update(total_purchase=Decimal(u * 100 + d + v), today_balance=Decimal(v))
                if v == 1 and u % 2:
                    money["total_redeem"] = None
                rows.append((u, 20140500 + d, *[money[c] for c in MONEY_COLUMNS], loaded))
    rows.append((9, 20140231, *[None] * 16, dt.datetime(2014, 6, 3, tzinfo=UTC)))
    rows.append(rows[3])  # an exact re-delivery
    return spark.createDataFrame(rows, LEDGER_RAW)


def test_merge_equals_full_ingest_for_any_split_and_is_idempotent(spark, tmp_path):
    raw = _raw_rows(spark)
    want = sorted(ingest.current_ledger(raw).collect())
    for i, cut in enumerate([dt.datetime(2014, 5, 28, tzinfo=UTC), dt.datetime(2014, 6, 1, tzinfo=UTC)]):
        ledger = LedgerStore(Store(spark, str(tmp_path / f"split{i}")))
        micros = F.unix_micros("loaded_at")
        base = raw.where(micros < F.lit(int(cut.timestamp() * 1_000_000)))
        inc = raw.where(micros >= F.lit(int(cut.timestamp() * 1_000_000)))
        ledger.load(base)
        ledger.upsert(inc, tag="inc")
        assert sorted(ledger.current().collect()) == want
        ledger.upsert(inc, tag="inc")
        assert sorted(ledger.current().collect()) == want
        assert ledger.quarantine().count() == 1


def test_interrupted_merge_is_finished_by_the_next(spark, tmp_path):
    """The stop is made up: the merge is staged and noted, and a day's old rows are gone, but its new ones aren't there."""
    raw = _raw_rows(spark)
    want = sorted(ingest.current_ledger(raw).collect())
    ledger = LedgerStore(Store(spark, str(tmp_path / "stopped")))
    ledger.load(raw)
    staged = spark.read.parquet(ledger.store.path("current_ledger"))
    ledger.store.stage(staged, "merged")
    ledger.store.note("unfinished", "merged")
    day = glob.glob(ledger.store.path("current_ledger") + "/day_key=*")[0]
    for part in glob.glob(day + "/*"):
        os.remove(part)
    ledger.upsert(raw.limit(1), tag="next")
    assert sorted(ledger.current().collect()) == want


def test_merge_reads_its_input_once(spark, tmp_path):
    raw, read = _raw_rows(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ledger = LedgerStore(Store(spark, str(tmp_path / "once")))
    days = ledger.upsert(raw.mapInArrow(counted, raw.schema))
    assert read.value == raw.count()
    assert days == sorted(r[0] for r in ledger.current().select("report_date").distinct().collect())


def test_failing_read_is_not_taken_for_a_missing_table(spark, tmp_path):
    store = Store(spark, str(tmp_path / "broken"))
    assert not store.has_partitioned("t") and not store.exists("t")
    os.makedirs(store.path("t"))
    with open(store.path("t") + "/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="part-0.parquet"):
        store.has_partitioned("t")


def test_export_has_bom_header_and_date_order(spark, tmp_path):
    df = spark.createDataFrame(
        [(dt.date(2014, 9, 2), 2.5, 1.0), (dt.date(2014, 9, 1), 3.5, 2.0)], "report_date date, purchase double, redeem double"
    )
    out = str(tmp_path / "fc")
    write_forecast_csv(fc.format_forecast(df), out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfreport_date,purchase,redeem")
    assert raw.decode("utf-8-sig").splitlines()[1:] == ["20140901,4,2", "20140902,2,1"]


def test_raw_scale_coefficients_reproduce_the_model(spark):
    df, cols, x, _ = _xy(spark)
    stats = M.standardization_stats(df, cols)
    model = M.fit_ridge(M.standardized(df, stats), "y")
    want = [r.prediction for r in model.transform(M.standardized(df, stats)).select("prediction").collect()]
    raw = M.raw_scale_coefficients(model, stats)
    got = raw["intercept"] + x @ np.array([raw[c] for c in cols])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_learned_forecast_stays_near_the_history(spark, sf001, monkeypatch):
    from flowcast.operators.models import RoundBudget
    from flowcast.plans import modelling

    # Trees never leave the range of their labels, so the linear model, which could, forecasts alone.
    monkeypatch.setattr(modelling, "choose_blend", lambda predictions, inp: ((0.0, 0.0, 1.0), None))
    rows = modelling.blend_backtest(spark, sf001, RoundBudget(max_rounds=2)).collect()
    daily = modelling.Inputs(spark, sf001).daily().where("report_date < '2014-08-01'")
    most = daily.agg(F.max("total_purchase").cast("double").alias("purchase"), F.max("total_redeem").cast("double").alias("redeem")).first()
    assert len({(r["report_date"], r["target"]) for r in rows}) == 62
    assert all(0 < r["predicted"] <= 2 * most[r["target"]] for r in rows)


def test_causal_weekday_means_match_the_recursion(spark):
    from flowcast.operators import forecast as fc, series

    totals = [0, 5, 0, 0, 9, 0, 0] * 3 + [4, 0, 2, 0, 0, 0, 1] * 3
    start = dt.date(2014, 1, 1)
    rows = [(start + dt.timedelta(days=k), float(v), float(v)) for k, v in enumerate(totals)]
    daily = spark.createDataFrame(rows, "report_date date, total_purchase double, total_redeem double")
    means = daily.select("report_date", *series.same_weekday_columns(series.series_window(), positive_only=True))
    got = [r["purchase_weekday_mean"] for r in means.orderBy("report_date").collect()]
    histories = spark.createDataFrame([(k, [float(v) for v in totals[:k]]) for k in range(len(totals))], "k int, h array<double>")
    assert got == [r["m"] for r in histories.select("k", fc.weekday_rule(F.col("h")).alias("m")).orderBy("k").collect()]


def test_mean_days_of_both_tables(spark):
    from flowcast.operators.scoring import mean_days

    observed = spark.createDataFrame([(Decimal(2), Decimal(0)), (Decimal(4), Decimal(1))], "total_purchase decimal(30,2), total_redeem decimal(30,2)")
    forecast = spark.createDataFrame([("20140901", 7, 1), ("20140902", 8, 1), ("20140903", 9, 4)], "report_date string, purchase long, redeem long")
    assert sorted(map(tuple, mean_days(observed, forecast).collect())) == [("purchase", 3.0, 8.0), ("redeem", 0.5, 2.0)]
