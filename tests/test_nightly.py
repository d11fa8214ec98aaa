"""The nightly job: models are trained once, and repeated runs change nothing."""

from __future__ import annotations

from flowcast.operators.models import RoundBudget
from flowcast.plans import modelling
from flowcast.plans.context import Inputs
from flowcast.sources.store import Store
from flowcast.streaming import nightly
from flowcast.streaming.jobs import split_by_arrival


def test_nightly_job(spark, sf0001, monkeypatch):
    trained = []
    train = modelling.train_bundle
    monkeypatch.setattr(modelling, "train_bundle", lambda *args: trained.append(1) or train(*args))
    rows = nightly.nightly_forecast_job(spark, sf0001, RoundBudget(3, 3)).collect()
    assert len({r["report_date"] for r in rows}) == 30 and trained == [1]

    inp = Inputs(spark, sf0001)
    job = nightly.NightlyJob(inp, Store(spark, inp.store().path("nightly")))
    daily = inp.daily()
    stored = job.ledger.daily().select(daily.columns)
    assert stored.exceptAll(daily).isEmpty() and stored.count() == daily.count()
    most = daily.selectExpr("max(total_purchase) p", "max(total_redeem) r").first()
    assert all(0 <= r[f"{run}_purchase"] <= 2 * most["p"] and 0 <= r[f"{run}_redeem"] <= 2 * most["r"] for r in rows for run in ("old", "new"))

    version = job.store.current_version(nightly.FORECAST)
    again = job.take_in(split_by_arrival(inp.raw("ledger"), nightly.FIRST_RUN)[1], "later")
    assert job.store.current_version(nightly.FORECAST) == version and trained == [1]
    assert {(r["report_date"], r["purchase"]) for r in again.collect()} == {(r["report_date"], r["new_purchase"]) for r in rows}
