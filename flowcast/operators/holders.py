"""How much of the customers' money the largest holders own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.dates import date_lit

#: The account that settles flows for many users. It is no customer.
POOLED_ACCOUNT = 88888888
#: Balances are sorted within steps of about 3%, not as a whole.
STEPS = 32


def month_end_balances(ledger: DataFrame, end: dt.date) -> DataFrame:
    """``month_end``, ``balance`` and the number ``n`` of customers with it, for balances above 0.

    A balance holds until the customer's next row. Each customer is first reduced to one row per month.
    """
    month = F.trunc("report_date", "month")
    last = ledger.where(F.col("user_id") != POOLED_ACCOUNT).groupBy("user_id", month.alias("month")).agg(F.max_by("today_balance", "report_date").alias("balance"))
    following = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.trunc(date_lit(end), "month"))
    held = last.withColumn("until", until).where("balance > 0")
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return held.select("balance", months.alias("month")).groupBy(F.last_day("month").alias("month_end"), "balance").agg(F.count("*").alias("n"))


def concentration(balances: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per month's end: the holders, their money, the share of the ten largest, how few own half, and the Gini coefficient.

    ``above`` and ``richer`` are the money and number of those with a greater
    balance. They are counted from step to step first, then within each step.
    """
    stepped = balances.withColumn("step", F.floor(F.log(F.col("balance").cast("double")) * STEPS))
    money = F.col("balance") * F.col("n")
    higher = Window.partitionBy("month_end").orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("month_end")
    steps = stepped.groupBy("month_end", "step").agg(F.sum("n").alias("count"), F.sum(money).cast("decimal(38,2)").alias("money"))
    steps = steps.select(
        "month_end",
        "step",
        F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("richer_steps"),
        F.coalesce(F.sum("money").over(higher), F.lit(0)).alias("above_steps"),
        F.sum("count").over(whole).alias("holders"),
        F.sum("money").over(whole).alias("held"),
    )
    greater = Window.partitionBy("month_end", "step").orderBy(F.col("balance").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = stepped.join(F.broadcast(steps), ["month_end", "step"]).select(
        "month_end",
        "balance",
        "n",
        "holders",
        "held",
        (F.col("richer_steps") + F.coalesce(F.sum("n").over(greater), F.lit(0))).alias("richer"),
        (F.col("above_steps") + F.coalesce(F.sum(money).over(greater), F.lit(0))).cast("decimal(36,2)").alias("above"),
    )
    # The holders needed for half: those above, and as many of this balance as fill the gap, rounded up.
    gap = F.expr("held - 2 * above")
    reached = F.when(gap > 0, F.col("richer") + F.expr("(held - 2 * above + 2 * balance - 0.01) div (2 * balance)"))
    found = ranked.groupBy("month_end").agg(
        F.first("holders").alias("holders"),
        F.first("held").cast("decimal(30,2)").alias("held"),
        F.sum(F.col("balance") * F.greatest(F.least(F.col("n"), 10 - F.col("richer")), F.lit(0))).cast("double").alias("top"),
        F.min(F.when(reached <= F.col("richer") + F.col("n"), reached)).alias("half_holders"),
        F.sum(F.col("balance").cast("double") * F.col("n") * (F.col("holders") - 2 * F.col("richer") - F.col("n"))).alias("spread"),
    )
    months = F.explode(F.sequence(F.trunc(date_lit(start), "month"), date_lit(end), F.expr("interval 1 month")))
    ends = balances.sparkSession.range(1).select(months.alias("month")).select(F.last_day("month").alias("month_end"))
    held = F.col("held").cast("double")
    return ends.join(found, "month_end", "left").select(
        "month_end",
        F.coalesce("holders", F.lit(0)).alias("holders"),
        F.coalesce("held", F.lit(0).cast("decimal(30,2)")).alias("held"),
        (F.col("top") / held).alias("top_10_share"),
        F.coalesce("half_holders", F.lit(0)).cast("bigint").alias("half_holders"),
        (F.col("spread") / F.col("holders") / held).alias("gini"),
    )
