"""Users of any period, from small stored summaries instead of the ledger.

Each day's users are kept as a theta sketch, which holds a bounded number of
hashes. Sketches of any days can be united, and two periods compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches keep up to 2^14 hashes: estimates are off by about 0.8% of the users in either period.
SIZE = 14


def daily_users(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``users`` of each series and day as a sketch. Repeated rows of a user count once."""
    return rows.groupBy(*keys, "report_date").agg(F.theta_sketch_agg("user_id", SIZE).alias("users"))


def users_by(period: Column, stored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``users`` of each series and ``period``, an expression of ``report_date``, as a sketch."""
    return stored.groupBy(*keys, period.alias("period")).agg(F.theta_union_agg("users", SIZE).alias("users"))


def user_changes(periods: DataFrame, following: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Estimates of the users that each series kept, won and lost from the period before.

    ``following`` gives the period after ``period``. There is a row for each
    period in which a series has users, and for the one after.
    """
    none = F.lit(None).cast("binary")
    now = periods.select(*keys, "period", F.col("users").alias("now"), none.alias("before"))
    before = periods.select(*keys, following.alias("period"), none.alias("now"), F.col("users").alias("before"))
    pairs = now.unionByName(before).groupBy(*keys, "period").agg(F.max("now").alias("now"), F.max("before").alias("before"))

    def only(a: str, b: str) -> Column:
        rest = F.when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_difference(a, b))
        return F.coalesce(F.theta_sketch_estimate(rest), F.lit(0)).cast("bigint")

    return pairs.select(
        *keys,
        "period",
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("bigint").alias("kept_est"),
        only("now", "before").alias("won_est"),
        only("before", "now").alias("lost_est"),
    )
