"""Long series in ranges give what one sort of the whole series gives. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowcast.operators import series
from flowcast.operators.asof import asof_join
from flowcast.operators.long_series import long_asof_join, long_windows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [(), ("city",)])
def test_asof_join_in_ranges(spark, keys):
    r = random.Random(6)
    start = dt.datetime(2014, 1, 1)
    times = [start + dt.timedelta(minutes=k) for k in r.sample(range(40_000), 900)]
    right = spark.createDataFrame([(r.choice([None, 1]), t, k if k % 4 else None) for k, t in enumerate(times[:60])], "city int, at timestamp, v int")
    left = spark.createDataFrame([(r.choice([None, 1, 2]), t) for t in times + times[:40]], "city int, at timestamp")
    want = asof_join(left, right, ("v",), keys, "at")
    got = long_asof_join(left, right, ("v",), lambda t: F.date_trunc("day", t), keys, "at")
    assert got.count() == 940 and got.exceptAll(want).isEmpty()
    # A range without rows of the right side takes the value from the one before, and none before the first.
    assert got.where("v is not null").count() > 300 and long_asof_join(left.limit(0), right, ("v",), lambda t: F.date_trunc("day", t), keys, "at").isEmpty()


@pytest.mark.parametrize("keys", [(), ("city",)])
def test_windows_in_ranges(spark, keys):
    r = random.Random(8)
    days = [dt.date(2012, 1, 1) + dt.timedelta(days=k) for k in range(500)]
    rows = [(city, d, Decimal(r.randrange(1000)), Decimal(r.randrange(1000))) for city in ((None, 1) if keys else (1,)) for d in days]
    daily = spark.createDataFrame(rows, "city int, report_date date, total_purchase decimal(20,2), total_redeem decimal(20,2)")

    def columns(w):
        return [*series.lag_columns(w), *series.rolling_columns(w), *series.same_weekday_columns(w), *series.trend_columns(w)]

    whole = daily.select(*keys, "report_date", *columns(series.series_window(keys)))
    ranged = long_windows(daily, columns, before=30, days=60, keys=keys)
    rounded = [F.round(F.col(c).cast("double"), 6).alias(c) if c not in ("city", "report_date") else F.col(c) for c in whole.columns]
    assert ranged.count() == len(rows) and ranged.select(rounded).exceptAll(whole.select(rounded)).isEmpty()
    assert "SinglePartition" not in plan_of(ranged)
    assert keys or "SinglePartition" in plan_of(whole)
