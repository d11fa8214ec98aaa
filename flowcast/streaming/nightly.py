"""The nightly run: take in what has landed, forecast again with the stored models, and publish."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.config import TARGETS
from flowcast.operators.daily import daily_totals
from flowcast.operators.forecast import format_forecast
from flowcast.plans import modelling
from flowcast.plans.context import Inputs
from flowcast.plans.features import wide_table
from flowcast.sources.store import Store, reliable_checkpoint
from flowcast.streaming.jobs import days_touched, split_by_arrival
from flowcast.streaming.ledger_store import LedgerStore

MODELS, FEATURES, FORECAST = "models", "features", "forecast"
#: Rows loaded from then on come in the second run of ``nightly_forecast_job``.
FIRST_RUN = dt.datetime(2014, 9, 2, tzinfo=dt.timezone.utc)


@dataclass
class NightlyJob:
    """The stored ledger, daily totals, features, models and forecast of one fund.

    Every step can be repeated: merging rows again changes nothing, and each
    table is replaced as a whole or day by day.
    """

    inp: Inputs
    store: Store

    def __post_init__(self) -> None:
        self.ledger = LedgerStore(self.store)

    def start(self, raw: DataFrame, budget=modelling.BUDGET) -> DataFrame:
        """Loads the first ledger rows, trains and stores the models, and publishes the first forecast."""
        p = self.inp.period
        self.ledger.load(raw)
        self.ledger.write_daily(daily_totals(self.ledger.current(), p.start, p.cutoff), full=True)
        daily = reliable_checkpoint(self.ledger.daily())
        self.store.write(modelling.train_bundle(self.inp, daily, p, budget), MODELS)
        return self._publish(daily)

    def take_in(self, raw: DataFrame, tag: str) -> DataFrame:
        """Merges newly landed rows and publishes a new forecast of the stored models, if any day has changed."""
        p = self.inp.period
        days = days_touched(raw, p)
        before = reliable_checkpoint(self.ledger.daily())
        self.ledger.upsert(raw, tag)
        changed = reliable_checkpoint(self.ledger.daily_for(days, p.start, p.cutoff).subtract(before)) if days else before.limit(0)
        if changed.isEmpty():
            return self.store.read(FORECAST)
        self.ledger.write_daily(changed)
        return self._publish(reliable_checkpoint(self.ledger.daily()))

    def _publish(self, daily: DataFrame) -> DataFrame:
        self.store.write(wide_table(self.inp, daily), FEATURES)
        forecast = modelling.bundle_forecast(self.inp, daily, self.store.read(MODELS), self.inp.period)
        return self.store.write(format_forecast(forecast).withColumn("report_date", F.to_date("report_date", "yyyyMMdd")), FORECAST)


def nightly_forecast_job(spark: SparkSession, data_dir: str, budget=modelling.BUDGET) -> DataFrame:
    """How the forecast moves when the rows of later nights are taken in, by models trained before."""
    inp = Inputs(spark, data_dir)
    job = NightlyJob(inp, Store(spark, inp.store().path("nightly")))
    landed, later = split_by_arrival(inp.raw("ledger"), FIRST_RUN)
    old = job.start(landed, budget).alias("old")
    new = job.take_in(later, "later").alias("new")
    moved = [F.col(f"{run}.{t}").alias(f"{run}_{t}") for t, _ in TARGETS for run in ("old", "new")]
    return old.join(new, "report_date").select("report_date", *moved)
