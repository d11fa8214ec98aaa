"""How likely each user is to take money out in the month after a day.

Users are described by their ledger rows up to a month's end, and a logistic
model learns from earlier months which of them redeemed in the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.dates import date_lit


def month_ends(last: dt.date, count: int) -> list[dt.date]:
    """The last days of ``count`` months, latest first, starting with ``last``."""
    ends = [last]
    while len(ends) < count:
        ends.append(ends[-1].replace(day=1) - dt.timedelta(days=1))
    return ends


def _closeness(day: str, cutoff: Column) -> Column:
    """1 for the cutoff itself, less for earlier days, 0 for never."""
    return F.coalesce(1 / (1 + F.datediff(cutoff, F.col(day))), F.lit(0.0))


def user_histories(ledger: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """One row per cutoff and user known by then: ``features`` up to the cutoff, and ``redeemed`` in the month after it.

    All cutoffs are aggregated in one pass over the ledger.
    """
    day, redeems = F.col("report_date"), F.col("total_redeem") > 0
    aggs, histories = [], []
    for k, end in enumerate(cutoffs):
        cutoff, next_end = date_lit(end), F.last_day(F.date_add(date_lit(end), 1))
        seen = day <= cutoff
        parts = {
            "last_row": F.max(F.when(seen, day)),
            "last_redeem": F.max(F.when(seen & redeems, day)),
            "days": F.count_if(seen),
            "month_days": F.count_if(seen & (day > F.date_sub(cutoff, 30))),
            "redeem_days": F.count_if(seen & redeems),
            "quarter_redeems": F.count_if(seen & redeems & (day > F.date_sub(cutoff, 90))),
            "month_redeems": F.count_if(seen & redeems & (day > F.date_sub(cutoff, 30))),
            "balance": F.max_by(F.col("today_balance"), F.when(seen, day)),
            "redeemed": F.count_if(~seen & redeems & (day <= next_end)) > 0,
        }
        aggs += [v.alias(f"{name}_{k}") for name, v in parts.items()]
        counts = [F.log1p(F.col(f"{c}_{k}").cast("double")) for c in ("days", "month_days", "redeem_days", "quarter_redeems", "month_redeems")]
        features = F.array(
            _closeness(f"last_row_{k}", cutoff),
            _closeness(f"last_redeem_{k}", cutoff),
            F.col(f"redeem_days_{k}") / F.greatest(F.col(f"days_{k}"), F.lit(1)),
            F.log1p(F.greatest(F.coalesce(F.col(f"balance_{k}").cast("double"), F.lit(0.0)), F.lit(0.0))),
            *counts,
        )
        histories.append(F.struct(cutoff.alias("cutoff"), F.col(f"days_{k}").alias("days"), features.alias("features"), F.col(f"redeemed_{k}").alias("redeemed")))
    return ledger.groupBy("user_id").agg(*aggs).select("user_id", F.inline(F.array(*histories))).where("days > 0").drop("days")


def redeem_propensity(histories: DataFrame, cutoff: dt.date) -> DataFrame:
    """``probability`` of each user known at ``cutoff``, by a model of the histories before it, and what happened."""
    rows = histories.select("user_id", "cutoff", array_to_vector("features").alias("features"), "redeemed", F.col("redeemed").cast("double").alias("label"))
    learner = LogisticRegression(family="binomial", regParam=1e-3, maxIter=50)
    model = learner.fit(rows.where(F.col("cutoff") < date_lit(cutoff)))
    scored = model.transform(rows.where(F.col("cutoff") == date_lit(cutoff)))
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"), "redeemed")
