"""Scoring predictors over a validation window with the tolerance score.

Predictions are columns of a daily table, so scoring many predictors, many
blend weights or many series is one aggregation. Predictor and weight sets
are expanded with generators on each row rather than joins, and their size is
fixed by the caller (a handful of models, 30 weight triples).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.config import TARGETS, ScoreSpec
from flowcast.functions.scoring import daily_score, relative_error, weighted_total

# The blend grid in tenths, in search order: w1 from 1 to 7; for each, w2
# from 1 while w1 + w2 <= 8; w3 = 10 - w1 - w2. The grid also holds two
# triples with w3 = 1, placed right after (5, 3, 2) and (6, 2, 2): 30 in all.
BLEND_EXTRA_AFTER = {(5, 3, 2): (5, 4, 1), (6, 2, 2): (6, 3, 1)}


def blend_grid() -> list[tuple[int, int, int]]:
    out = []
    for w1 in range(1, 8):
        for w2 in range(1, 9 - w1):
            out.append((w1, w2, 10 - w1 - w2))
            extra = BLEND_EXTRA_AFTER.get((w1, w2, 10 - w1 - w2))
            if extra:
                out.append(extra)
    return out


def validation_rows(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def mean_days(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per target: the mean of the observed daily totals and of the forecast's rows."""
    last = observed.select(*[F.col(c).alias(f"last_{t}") for t, c in TARGETS])
    ahead = forecast.select(*[F.col(t).alias(f"ahead_{t}") for t, _ in TARGETS])
    both = last.unionByName(ahead, allowMissingColumns=True)

    def mean(c: str) -> Column:
        return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))

    rows = [F.struct(F.lit(t).alias("target"), mean(f"last_{t}").alias("last_month_mean"), mean(f"ahead_{t}").alias("forecast_mean")) for t, _ in TARGETS]
    return both.agg(F.array(*rows).alias("means")).select(F.inline("means"))


def daily_errors(df: DataFrame, predictions: dict[str, str], spec: ScoreSpec = ScoreSpec(), keys=()) -> DataFrame:
    """One row per (keys, date, target): actual, prediction, relative error and daily score.

    ``predictions`` maps each target name to the column holding its prediction.
    """
    rows = [
        F.struct(
            F.lit(t).alias("target"),
            F.col(col).cast("double").alias("actual"),
            F.col(predictions[t]).cast("double").alias("predicted"),
        )
        for t, col in TARGETS
    ]
    long = df.select(*keys, "report_date", F.explode(F.array(*rows)).alias("r")).select(*keys, "report_date", "r.*")
    return long.select(
        "*",
        relative_error(F.col("actual"), F.col("predicted")).alias("relative_error"),
        daily_score(F.col("actual"), F.col("predicted"), spec).alias("daily_score"),
    )


def with_total(df: DataFrame, spec: ScoreSpec = ScoreSpec()) -> DataFrame:
    return df.withColumn("total_score", weighted_total(F.col("purchase_score"), F.col("redeem_score"), spec))


def model_scores(df: DataFrame, models: dict[str, tuple[str, str]], spec: ScoreSpec = ScoreSpec(), keys=()) -> DataFrame:
    """Per (keys, model): summed daily scores of both targets and the weighted total.

    ``models`` maps a model name to its (purchase, redeem) prediction columns.
    """
    per_model = [
        F.struct(
            F.lit(name).alias("model"),
            daily_score(F.col("total_purchase"), F.col(p), spec).alias("ps"),
            daily_score(F.col("total_redeem"), F.col(r), spec).alias("rs"),
        )
        for name, (p, r) in models.items()
    ]
    long = df.select(*keys, F.explode(F.array(*per_model)).alias("m")).select(*keys, "m.*")
    sums = long.groupBy(*keys, "model").agg(F.sum("ps").alias("purchase_score"), F.sum("rs").alias("redeem_score"))
    return with_total(sums, spec)


def blend_search(df: DataFrame, m1: tuple[str, str], m2: tuple[str, str], m3: tuple[str, str], spec: ScoreSpec = ScoreSpec(), keys=()) -> DataFrame:
    """Scores every triple of the blend grid; ``chosen`` marks the best, earliest on ties.

    ``m1..m3`` are (purchase, redeem) prediction columns; one triple is shared
    by both targets.
    """
    grid = [
        F.struct(F.lit(i).alias("idx"), F.lit(a / 10).alias("w1"), F.lit(b / 10).alias("w2"), F.lit(c / 10).alias("w3"))
        for i, (a, b, c) in enumerate(blend_grid())
    ]
    rows = df.select(*keys, "total_purchase", "total_redeem", *{*m1, *m2, *m3}, F.explode(F.array(*grid)).alias("g"))

    def blended(j: int) -> Column:
        cols = [m1[j], m2[j], m3[j]]
        ws = [F.col("g.w1"), F.col("g.w2"), F.col("g.w3")]
        return reduce(lambda a, b: a + b, [w * F.col(c).cast("double") for w, c in zip(ws, cols)])

    scored = rows.select(
        *keys,
        "g.*",
        daily_score(F.col("total_purchase"), blended(0), spec).alias("ps"),
        daily_score(F.col("total_redeem"), blended(1), spec).alias("rs"),
    )
    sums = with_total(
        scored.groupBy(*keys, "idx", "w1", "w2", "w3").agg(F.sum("ps").alias("purchase_score"), F.sum("rs").alias("redeem_score")),
        spec,
    )
    best = Window.partitionBy(*keys).orderBy(F.col("total_score").desc(), F.col("idx").asc()) if keys else Window.orderBy(
        F.col("total_score").desc(), F.col("idx").asc()
    )
    return sums.select(*keys, "idx", "w1", "w2", "w3", "purchase_score", "redeem_score", "total_score", (F.row_number().over(best) == 1).alias("chosen"))
