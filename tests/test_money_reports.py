"""Holder concentration, credited yields and monthly bookings against plain versions over the whole ledger."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from flowcast.plans import reports
from flowcast.plans.context import Inputs

POOLED = 88888888


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf0001, odd):
    return {"sf0.001": sf0001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return Inputs(spark, folder).span_ledger().collect()


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def test_holder_concentration(spark, folder, ledger):
    users = defaultdict(list)
    for r in ledger:
        if r["user_id"] != POOLED:
            users[r["user_id"]].append((r["report_date"], r["today_balance"]))
    rows = reports.holder_concentration(spark, folder).collect()
    assert len(rows) == 14
    for r in rows:
        known = [max(x for x in days if x[0] <= r["month_end"])[1] for days in users.values() if min(days)[0] <= r["month_end"]]
        held = sorted((b for b in known if b > 0), reverse=True)
        total, upto, half = sum(held), Decimal(0), 0
        while held and 2 * upto < total:
            upto += held[half]
            half += 1
        assert r["month_end"] == month_end(r["month_end"])
        assert (r["holders"], r["held"], r["half_holders"]) == (len(held), total, half)
        if held:
            gini = sum((len(held) - 1 - 2 * k) * b for k, b in enumerate(held)) / len(held) / total
            assert r["top_10_share"] == pytest.approx(float(sum(held[:10]) / total)) and r["gini"] == pytest.approx(float(gini), abs=1e-9)


def test_yield_credits(spark, folder, ledger):
    published = sorted((r["report_date"], r["yield_per_10k"]) for r in Inputs(spark, folder).fund_yields().collect())
    want = defaultdict(lambda: [0, Decimal(0), 0.0])
    for r in ledger:
        rate = max((x for x in published if x[0] <= r["report_date"]), key=lambda x: x[0], default=(None, None))[1]
        if rate is not None:
            user = want[r["user_id"]]
            user[0] += 1
            user[1] += r["share_amount"]
            user[2] += max(float(r["yesterday_balance"]), 0.0) * rate / 10000
    got = {r["user_id"]: r for r in reports.yield_credit_check(spark, folder).collect()}
    assert got.keys() == want.keys()
    for user, (days, credited, due) in want.items():
        r = got[user]
        assert (r["days"], r["credited"]) == (days, credited) and r["due"] == pytest.approx(due) and r["difference"] == pytest.approx(float(credited) - due, abs=1e-6 * (1 + abs(due)))


def test_monthly_bookings(spark, folder, ledger):
    first = {tuple(r) for r in reports.monthly_close_job(spark, folder).collect()}
    booked = defaultdict(lambda: [0, 0])
    for _, month, purchase, redeem in first:
        booked[month][0] += purchase
        booked[month][1] += redeem
    totals = defaultdict(lambda: [0, 0])
    for r in ledger:
        totals[r["report_date"].replace(day=1)][0] += r["total_purchase"]
        totals[r["report_date"].replace(day=1)][1] += r["total_redeem"]
    assert booked == totals
    # The first close knows only what was loaded before it.
    raw = Inputs(spark, folder).raw("ledger").where("loaded_at < timestamp'2013-08-02 00:00:00' and report_date between 20130701 and 20130731").collect()
    latest = {}
    for r in sorted(raw, key=lambda r: r["loaded_at"]):
        latest[r["user_id"], r["report_date"]] = r["total_purchase"] or 0
    july = dt.date(2013, 7, 1)
    assert [x[2] for x in first if x[:2] == (july, july)] == [sum(latest.values())]
    assert {tuple(r) for r in reports.monthly_close_job(spark, folder).collect()} == first


def test_money_holding_time(spark, folder, ledger):
    users = defaultdict(list)
    for r in ledger:
        users[r["user_id"]].append(r)
    want = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for rows in users.values():
        rows.sort(key=lambda r: r["report_date"])
        held = [[None, max(rows[0]["yesterday_balance"], Decimal(0))]]
        for r in rows:
            held.append([r["report_date"], max(r["total_purchase"], Decimal(0))])
            leaving = max(r["total_redeem"], Decimal(0))
            while leaving and held:
                came, amount = held[0]
                taken = min(amount, leaving)
                leaving -= taken
                held[0][1] -= taken
                if came and taken:
                    group = want[came.replace(day=1), r["report_date"].replace(day=1)]
                    group[0] += taken
                    group[1] += taken * (r["report_date"] - came).days
                if not held[0][1]:
                    held.pop(0)
        for came, amount in held:
            if came and amount:
                want[came.replace(day=1), None][0] += amount
    got = {(r["bought_month"], r["left_month"]): r for r in reports.money_holding_time(spark, folder).collect()}
    assert {k: r["amount"] for k, r in got.items()} == {k: amount for k, (amount, _) in want.items()}
    for (month, left), (amount, days) in want.items():
        mean = got[month, left]["mean_days"]
        assert mean is None if left is None else mean == pytest.approx(float(days / amount))
