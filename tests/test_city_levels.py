"""User changes, reconciled forecasts and damaged lines against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructField, StructType

from flowcast.operators import audience, reconcile
from flowcast.sources.delimited import load_lines
from flowcast.sources.store import Store


def test_user_changes_of_small_groups_are_exact(spark):
    r = random.Random(4)
    rows = [(r.choice([None, 1, 2]), dt.date(2014, r.choice([1, 2, 4]), r.randrange(1, 28)), r.randrange(80)) for _ in range(400)]
    stored = audience.daily_users(spark.createDataFrame(rows + rows[:50], "city int, report_date date, user_id long"), ("city",))
    months = audience.users_by(F.trunc("report_date", "month"), stored, ("city",))
    users = defaultdict(set)
    for city, day, user in rows:
        users[city, day.month].add(user)
    want = set()
    for city in (None, 1, 2):
        for month in range(1, 6):
            now, before = users.get((city, month), set()), users.get((city, month - 1), set())
            if now or before:
                want.add((city, dt.date(2014, month, 1), len(now & before), len(now - before), len(before - now)))
    assert {tuple(x) for x in audience.user_changes(months, F.add_months("period", 1), ("city",)).collect()} == want


def test_reconciled_amounts_are_the_least_change(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2014, 9, k) for k in range(1, 9)]
    own = {d: rng.gamma(1.0, 10.0, 7).round(3) * (rng.random(7) > 0.2) for d in days}
    spread = rng.gamma(1.0, 30.0, 7) + 1
    fund = {d: float(own[d].sum() * f) for d, f in zip(days, (0, 0.01, 0.3, 0.8, 1, 1.3, 4, 9))}
    parts = [(c or None, d, "redeem", float(own[d][c]), float(spread[c])) for d in days for c in range(7)]
    whole = [(d, "redeem", fund[d], 20.0) for d in days]
    got = reconcile.reconciled(
        spark.createDataFrame(parts, "city int, report_date date, target string, amount double, uncertainty double"),
        spark.createDataFrame(whole, "report_date date, target string, amount double, uncertainty double"),
        ("city",),
    ).collect()
    assert len(got) == 56
    for d in days:
        x = np.zeros(7)
        # Coordinate descent finds the same minimum step by step.
        for _ in range(20_000):
            last = x.copy()
            for c in range(7):
                rest = x.sum() - x[c]
                x[c] = max(0.0, (own[d][c] / spread[c] + (fund[d] - rest) / 20) / (1 / spread[c] + 1 / 20))
            if np.abs(x - last).max() < 1e-13:
                break
        mine = {r["city"] or 0: r for r in got if r["report_date"] == d}
        assert np.allclose([mine[c]["forecast"] for c in range(7)], x, atol=1e-6)
        assert np.isclose(mine[0]["whole_forecast"], x.sum(), atol=1e-5)


def test_unreadable_lines_are_kept_aside(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("day", IntegerType()), StructField("money", DecimalType(20, 2))])
    (tmp_path / "in").mkdir()
    lines = ["1,20140101,12.50", '"2","0",""', "3,,", "4,5", '5,6,7,"x"', "6,n/a,1.00", '"7","8","a,b"', "8,9,-0.01", "4,5"]
    (tmp_path / "in" / "a.csv").write_bytes("\r\n".join(["id,day,money", *lines[:5], ""]).encode())
    (tmp_path / "in" / "b.csv").write_bytes("\n".join(["id,day,money", *lines[5:]]).encode())
    good, bad = load_lines(spark, str(tmp_path / "in"), schema, Store(spark, str(tmp_path / "store")), "lines")
    assert good.schema == schema
    assert sorted(map(tuple, good.collect())) == [(1, 20140101, Decimal("12.50")), (2, 0, None), (3, None, None), (8, 9, Decimal("-0.01"))]
    assert sorted(map(tuple, bad.collect())) == sorted([("4,5", "fields"), ("4,5", "fields"), (lines[4], "fields"), (lines[5], "value"), (lines[6], "value")])
