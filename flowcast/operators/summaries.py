"""Summaries of the ledger and the daily series.

Ledger summaries group the current ledger (one row per user-day) with
partial aggregates; summaries of the daily table work on one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flowcast.config import TARGETS
from flowcast.functions.dates import date_lit
from flowcast.operators.daily import SUM_TYPE, densify
from flowcast.sources.schemas import MONEY_COLUMNS

NET_TYPE = DecimalType(31, 2)
RUNNING_TYPE = DecimalType(38, 2)


def monthly_totals(ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per calendar month of the period: exact sums, distinct users of the month and days with rows; 0 in idle months.

    The ledger is unique per (user, day): a month's users are counted from a
    (month, user) de-duplication, which aggregates partially.
    """
    rows = ledger.withColumn("month", F.trunc("report_date", "month"))
    sums = rows.groupBy("month").agg(
        F.sum("total_purchase").cast(SUM_TYPE).alias("total_purchase"),
        F.sum("total_redeem").cast(SUM_TYPE).alias("total_redeem"),
        F.count_distinct("report_date").alias("active_days"),
    )
    users = rows.select("month", "user_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("active_users"))
    found = sums.join(users, "month")
    each = F.sequence(F.trunc(date_lit(start), "month"), date_lit(end), F.expr("interval 1 month"))
    months = ledger.sparkSession.range(1).select(F.explode(each).alias("month"))
    columns = ("total_purchase", "total_redeem", "active_users", "active_days")
    return months.join(found, "month", "left").select("month", *[F.coalesce(c, F.lit(0).cast(found.schema[c].dataType)).alias(c) for c in columns])


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean daily purchase and redemption per day of week (Sunday = 1)."""
    return daily.groupBy(F.dayofweek("report_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("total_purchase").cast("double") / F.count(F.lit(1))).alias("mean_purchase"),
        (F.sum("total_redeem").cast("double") / F.count(F.lit(1))).alias("mean_redeem"),
    )


def holiday_effect(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean flows and active users on holidays, weekends and workdays."""
    hol = holidays.select(F.col("holiday_date").alias("report_date"), F.lit(True).alias("is_h")).distinct()
    typed = daily.join(F.broadcast(hol), "report_date", "left").withColumn(
        "day_type",
        F.when(F.col("is_h"), F.lit("holiday"))
        .when(F.dayofweek("report_date").isin(1, 7), F.lit("weekend"))
        .otherwise(F.lit("workday")),
    )
    n = F.count(F.lit(1))
    return typed.groupBy("day_type").agg(
        n.alias("days"),
        (F.sum("total_purchase").cast("double") / n).alias("mean_purchase"),
        (F.sum("total_redeem").cast("double") / n).alias("mean_redeem"),
        (F.sum("active_users").cast("double") / n).alias("mean_active_users"),
    )


def idle_days(series_daily: DataFrame, keys: tuple[str, ...], start: dt.date, end: dt.date) -> DataFrame:
    """Per series: active and idle days, the longest idle stretch and the first active day.

    Works on the dense daily series (one row per series and day). Idle runs,
    including those touching either end of the period, are the gaps between
    consecutive active days, found with one ``lag`` per series.
    """
    days = (end - start).days + 1
    active = series_daily.where(F.col("active_users") > 0)
    w = Window.partitionBy(*keys).orderBy("report_date")
    gaps = active.select(
        *keys,
        "report_date",
        (F.datediff("report_date", F.coalesce(F.lag("report_date").over(w), F.date_sub(F.lit(start).cast("date"), 1))) - 1).alias("gap_before"),
    )
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_days"),
        (F.lit(days) - F.count(F.lit(1))).cast("long").alias("idle_days"),
        F.greatest(F.max("gap_before"), F.datediff(F.lit(end).cast("date"), F.max("report_date"))).cast("int").alias("longest_idle_run"),
        F.min("report_date").alias("first_active"),
    )


def user_activity(ledger: DataFrame) -> DataFrame:
    """Per user: days active, first and last day, exact sums, flow days and last balance."""
    return ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.sum("total_purchase").cast(SUM_TYPE).alias("total_purchase"),
        F.sum("total_redeem").cast(SUM_TYPE).alias("total_redeem"),
        F.count_if(F.col("total_purchase") > 0).alias("purchase_days"),
        F.count_if(F.col("total_redeem") > 0).alias("redeem_days"),
        F.max_by("today_balance", "report_date").alias("last_balance"),
    )


def cumulative_net_flow(daily: DataFrame) -> DataFrame:
    """Daily net inflow, its running total, the total balance and its daily change."""
    w = Window.orderBy("report_date")
    net = (F.col("total_purchase") - F.col("total_redeem")).cast(NET_TYPE)
    return daily.select(
        "report_date",
        net.alias("net_flow"),
        F.sum(net).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(RUNNING_TYPE).alias("cumulative_net_flow"),
        "total_balance",
        (F.col("total_balance") - F.lag("total_balance").over(w)).cast(NET_TYPE).alias("balance_change"),
    )


def city_user_counts(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored profiles per city, how many have current ledger rows, and the city's share."""
    active_users = ledger.select("user_id").distinct().withColumn("active", F.lit(True))
    joined = profiles.select("user_id", "city").join(active_users, "user_id", "left")
    per_city = joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("active").isNotNull()).alias("active_users")
    )
    total = F.sum("users").over(Window.partitionBy())
    return per_city.select("city", "users", "active_users", (F.col("users").cast("double") / total.cast("double")).alias("share"))


def sign_distribution(profiles: DataFrame) -> DataFrame:
    """Users per normalised sign and the number of distinct raw spellings behind it."""
    return profiles.groupBy("sign").agg(F.count(F.lit(1)).alias("users"), F.count_distinct("zodiac").alias("raw_forms"))


def approx_daily_users(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (mergeable, partial)."""
    return ledger.groupBy("report_date").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users_est"))


def approx_users_by(ledger: DataFrame, keys: tuple[str, ...], rsd: float = 0.01) -> DataFrame:
    """Distinct-user estimate and exact row count per key.

    The sketch is built partially in every task and only sketches are
    shuffled, so a key holding a large share of users costs no more than any
    other.
    """
    return ledger.groupBy(*keys).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_est"), F.count(F.lit(1)).alias("user_days")
    )


def approx_monthly_quantiles(ledger: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Monthly quantiles of positive per-user daily purchases (rank error about 1/accuracy)."""
    rows = ledger.where(F.col("total_purchase") > 0).select(
        F.trunc("report_date", "month").alias("month"), F.col("total_purchase").cast("double").alias("amount")
    )
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    names = [f"p{round(x * 100):d}" for x in quantiles]
    return agg.select("month", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def balance_history(ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of the period: the sum of all users' last known balances, the users known by then and those with money.

    A user's balance holds until their next row, so each row adds what it
    changes. Changes are summed per day, and the days are summed up in order.
    """
    before = F.lag("today_balance").over(Window.partitionBy("user_id").orderBy("report_date"))
    had_money = F.coalesce(F.col("before") > 0, F.lit(False))
    changes = (
        ledger.select("report_date", "today_balance", before.alias("before"))
        .groupBy("report_date")
        .agg(
            F.sum(F.col("today_balance") - F.coalesce("before", F.lit(0))).cast(RUNNING_TYPE).alias("fund_balance"),
            F.count_if(F.col("before").isNull()).alias("users"),
            F.sum((F.col("today_balance") > 0).cast("long") - had_money.cast("long")).alias("holders"),
        )
    )
    upto = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return densify(changes, start, end).select(
        "report_date",
        F.sum("fund_balance").over(upto).cast(SUM_TYPE).alias("fund_balance"),
        F.sum("users").over(upto).alias("users"),
        F.sum("holders").over(upto).alias("holders"),
    )


def cohort_retention(ledger: DataFrame, end: dt.date) -> DataFrame:
    """Per month of first appearance and month since: users still active and the money they moved.

    The ledger is reduced to one row per user and month before cohorts are
    known. Months without an active user of the cohort get zeros.
    """
    sums = [F.sum(c).cast(SUM_TYPE).alias(c) for _, c in TARGETS]
    user_months = ledger.groupBy("user_id", F.trunc("report_date", "month").alias("month")).agg(*sums)
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort").cast("int")
    months = user_months.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"), *sums)
    values = F.struct("active_users", *[c for _, c in TARGETS])
    # One entry per month of the period.
    cohorts = months.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("months_since", values))).alias("by_month"))
    age = F.months_between(F.trunc(date_lit(end), "month"), "cohort").cast("int")
    rows = cohorts.select("cohort", F.explode(F.sequence(F.lit(0), age)).alias("months_since"), "by_month")
    found, users = F.try_element_at("by_month", F.col("months_since")), F.col("by_month")[0]["active_users"]
    active = F.coalesce(found["active_users"], F.lit(0))
    return rows.select(
        "cohort",
        "months_since",
        users.alias("cohort_users"),
        active.alias("active_users"),
        (active / users).alias("retention"),
        *[F.coalesce(found[c], F.lit(0)).cast(SUM_TYPE).alias(c) for _, c in TARGETS],
    )


def flow_spikes(ledger: DataFrame, start: dt.date, end: dt.date, days: int = 28, factor: int = 2) -> DataFrame:
    """Days whose total is over ``factor`` times the median of the ``days`` days before, with the user who moved most.

    Totals and top users come from one aggregation of the ledger; the rest
    works on one row per day. ``days`` is even, so a median is the mean of two
    totals, and the comparison with it is exact.
    """
    per_day = ledger.groupBy("report_date").agg(
        *[F.sum(c).cast(SUM_TYPE).alias(f"{t}_total") for t, c in TARGETS],
        *[F.max(F.struct(F.col(c).alias("amount"), (-F.col("user_id")).alias("user"))).alias(f"{t}_top") for t, c in TARGETS],
    )
    flat = per_day.select(
        "report_date",
        *[F.col(f"{t}_total") for t, _ in TARGETS],
        *[(-F.col(f"{t}_top.user")).alias(f"{t}_user") for t, _ in TARGETS],
        *[F.col(f"{t}_top.amount").alias(f"{t}_amount") for t, _ in TARGETS],
    )
    preceding = Window.orderBy("report_date").rowsBetween(-days, -1)
    targets = [
        F.struct(
            F.lit(t).alias("target"),
            F.col(f"{t}_total").alias("total"),
            F.array_sort(F.collect_list(f"{t}_total").over(preceding)).alias("before"),
            F.col(f"{t}_user").alias("top_user"),
            F.col(f"{t}_amount").alias("top_amount"),
        )
        for t, _ in TARGETS
    ]
    rows = densify(flat, start, end).select("report_date", F.array(*targets).alias("targets")).select("report_date", F.inline("targets"))
    middle = F.col("before")[days // 2 - 1] + F.col("before")[days // 2]
    return rows.where(F.size("before") == days).where((F.col("total") > 0) & (F.col("total") * 2 > middle * factor)).select(
        "report_date",
        "target",
        "total",
        (middle.cast("double") / 2).alias("usual"),
        "top_user",
        "top_amount",
        (F.col("top_amount").cast("double") / F.col("total").cast("double")).alias("top_share"),
    )


def yield_credits(ledger: DataFrame, yields: DataFrame) -> DataFrame:
    """Per user: the yield credited, and what the fund's yield grants on the balances, over the days with both.

    ``yields`` has the latest known ``yield_per_10k`` of each date.
    """
    known = ledger.join(F.broadcast(yields.where("yield_per_10k is not null")), "report_date")
    due = F.greatest(F.col("yesterday_balance"), F.lit(0)).cast("double") * F.col("yield_per_10k") / 10000
    sums = known.groupBy("user_id").agg(F.count("*").alias("days"), F.sum("share_amount").cast(SUM_TYPE).alias("credited"), F.sum(due).alias("due"))
    return sums.withColumn("difference", F.col("credited").cast("double") - F.col("due"))


def monthly_bookings(rows: DataFrame, first_close: dt.date) -> DataFrame:
    """What each monthly close books for each business month: the change of its totals since the close before.

    ``rows`` are all versions of the ledger's rows, with ``close_month`` for the
    close that first knows them. Each (user, day) is reduced to its latest
    version per close, and a version books its difference from the last one.
    """
    flows = [c for _, c in TARGETS]
    close = F.greatest("close_month", date_lit(first_close)).alias("close_month")
    latest = F.max(F.struct("loaded_at", *MONEY_COLUMNS)).alias("v")
    versions = rows.groupBy("user_id", "report_date", close).agg(latest)
    before = Window.partitionBy("user_id", "report_date").orderBy("close_month")

    def amount(c: str) -> Column:
        return F.coalesce(F.col(f"v.{c}"), F.lit(0))

    changes = versions.select("close_month", F.trunc("report_date", "month").alias("business_month"), *[(amount(c) - F.coalesce(F.lag(amount(c)).over(before), F.lit(0))).alias(c) for c in flows])
    booked = changes.groupBy("close_month", "business_month").agg(*[F.sum(c).cast(SUM_TYPE).alias(f"booked_{t}") for t, c in TARGETS])
    return booked.where("booked_purchase != 0 or booked_redeem != 0")
