"""How long money stays: each user's purchases followed until they are redeemed, oldest money first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.dates import date_lit

#: Stands for the day on which the opening balance came.
OPENING = dt.date(1900, 1, 1)


def holding_times(ledger: DataFrame) -> DataFrame:
    """Amounts by the month in which they were bought and the one in which they left, with their mean days in between.

    A user's money is numbered in the order in which it comes, which is also the
    order in which it leaves. So each purchase and each redemption covers a
    stretch of numbers, and between two neighbouring ends of such stretches, all
    money came on one day and left on another. A redemption takes no more than
    the user holds then.
    """
    user = Window.partitionBy("user_id")
    upto = user.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    money = "decimal(38,2)"

    def positive(c: str):
        return F.greatest(F.col(c), F.lit(0))

    flows = ledger.select(
        "user_id",
        "report_date",
        F.first(positive("yesterday_balance")).over(upto).cast(money).alias("opening"),
        F.sum(positive("total_purchase")).over(upto).cast(money).alias("bought"),
        F.sum(positive("total_redeem")).over(upto).cast(money).alias("asked"),
    )
    flows = flows.withColumn("come", (F.col("opening") + F.col("bought")).cast(money))
    # What was asked for in vain is the most by which redemptions ever exceeded all money that had come.
    vain = F.greatest(F.max(F.col("asked") - F.col("come")).over(upto), F.lit(0))
    flows = flows.withColumn("gone", (F.col("asked") - vain).cast(money))
    ends = F.array(
        F.struct(F.col("opening").alias("end"), date_lit(OPENING).alias("came"), F.lit(None).cast("date").alias("went")),
        F.struct(F.col("come").alias("end"), F.col("report_date").alias("came"), F.lit(None).cast("date").alias("went")),
        F.struct(F.col("gone").alias("end"), F.lit(None).cast("date").alias("came"), F.col("report_date").alias("went")),
    )
    stretches = flows.select("user_id", F.inline(ends)).groupBy("user_id", "end").agg(F.min("came").alias("came"), F.min("went").alias("went"))
    ordered = user.orderBy("end")
    ahead = ordered.rowsBetween(0, Window.unboundedFollowing)
    parts = stretches.select(
        (F.col("end") - F.coalesce(F.lag("end").over(ordered), F.lit(0))).alias("amount"),
        F.first("came", ignorenulls=True).over(ahead).alias("came"),
        F.first("went", ignorenulls=True).over(ahead).alias("went"),
    ).where((F.col("amount") > 0) & (F.col("came") != date_lit(OPENING)))
    days = F.col("amount").cast("double") * F.datediff("went", "came")
    months = [F.trunc("came", "month").alias("bought_month"), F.trunc("went", "month").alias("left_month")]
    return parts.groupBy(*months).agg(F.sum("amount").cast("decimal(30,2)").alias("amount"), (F.sum(days) / F.sum(F.col("amount").cast("double"))).alias("mean_days"))
