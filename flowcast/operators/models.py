"""Models of the daily targets: ridge and two boosted-tree presets.

Training data is the wide feature table (one row per series and day), so one
global model per target trains across any number of series. Ridge is an MLlib
estimator, boosted trees are those of ``flowcast.operators.boosting``. Only
model parameters, per-feature statistics and validation curves (bounded by the
feature count and the round budget) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.dates import date_lit
from flowcast.operators.boosting import Boosted, BoostPreset, fit_boosted
from flowcast.parallel import in_parallel

RIDGE_ALPHA = 100.0

# Both presets sample 0.8 of the features for each tree.
PRESET_A = BoostPreset("boosted_a", max_leaves=31, l2=0.1)
PRESET_B = BoostPreset("boosted_b", row_share=0.8, l2=1.0)


@dataclass(frozen=True)
class RoundBudget:
    """Boosting rounds: train up to ``max_rounds``; stop after ``patience`` rounds without gain."""

    max_rounds: int = 2000
    patience: int = 100


def standardization_stats(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per feature (NULL as 0; a zero deviation becomes 1).

    One aggregation; the result has one pair per feature.
    """
    aggs = []
    for c in features:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in features:
        scale = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if scale is None or scale == 0 else scale)
    return out


def z_vector_column(stats: dict[str, tuple[float, float]]) -> Column:
    """A dense vector of z-scores ``(x - mean) / scale`` (NULL as 0)."""
    return array_to_vector(
        F.array(*[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()])
    )


def standardized(df: DataFrame, stats: dict[str, tuple[float, float]], out_col: str = "z") -> DataFrame:
    """Adds a vector of z-scores ``(x - mean) / scale`` (NULL as 0)."""
    return df.select("*", z_vector_column(stats).alias(out_col))


def fit_ridge(train_z: DataFrame, label: str, alpha: float = RIDGE_ALPHA, n_rows: int | None = None, label_std: float | None = None) -> LinearRegressionModel:
    """L2 regression with an unpenalised intercept on standardised features.

    Minimises ``sum (y - b0 - z.b)^2 + alpha * |b|^2``. MLlib's normal-equation
    solver scales its objective by ``1 / (2n)`` and divides the penalty by
    the label's population deviation, so ``regParam = alpha * sd(y) / n``
    gives exactly this minimiser.
    """
    if n_rows is None or label_std is None:
        row = train_z.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col(label).cast("double")).alias("s")).first()
        n_rows, label_std = row["n"], row["s"] or 0.0
    reg = alpha * label_std / n_rows if n_rows else 0.0
    lr = LinearRegression(
        featuresCol="z",
        labelCol=label,
        solver="normal",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return lr.fit(train_z.withColumn(label, F.col(label).cast("double")))


def raw_scale_coefficients(model: LinearRegressionModel, stats: dict[str, tuple[float, float]]) -> dict[str, float]:
    """A model fitted on z-scores, rewritten as weights of the raw features plus an intercept.

    ``b0 + sum b_j (x_j - m_j) / s_j`` equals ``(b0 - sum b_j m_j / s_j) + sum (b_j / s_j) x_j``,
    so the model can be evaluated inside any expression of the raw values.
    """
    coefs = model.coefficients.toArray().tolist()
    names = list(stats)
    raw = {f: c / stats[f][1] for f, c in zip(names, coefs)}
    raw["intercept"] = float(model.intercept) - sum(c * stats[f][0] / stats[f][1] for f, c in zip(names, coefs))
    return raw


@dataclass
class TargetModels:
    """The three models of one target. ``ridge`` holds a weight for each raw feature and the intercept."""

    target: str
    features: list[str]
    ridge: dict[str, float]
    boosted: dict[str, Boosted]
    scorer: tuple[Column, list[Column]] | None = field(default=None, repr=False)

    def _score(self, x: pd.Series) -> pd.DataFrame:
        rows = np.stack(x.to_numpy()) if len(x) else np.empty((0, len(self.features)))
        out = {name: model.predict(rows) for name, model in self.boosted.items()}
        out["ridge"] = rows @ np.array([self.ridge[f] for f in self.features]) + self.ridge["intercept"]
        return pd.DataFrame(out)

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``{target}_{model}`` prediction columns; missing features count as 0.

        The scoring expression is built once per model set, so a loop does not rebuild it.
        """
        if self.scorer is None:
            names = [*self.boosted, "ridge"]
            plain = TargetModels(self.target, self.features, self.ridge, self.boosted)
            score = F.pandas_udf(lambda x: plain._score(x), ", ".join(f"{n} double" for n in names))
            x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features])
            self.scorer = score(x).alias("_scores"), [F.col(f"_scores.{n}").alias(f"{self.target}_{n}") for n in names]
        scores, named = self.scorer
        return df.select("*", scores).select(*[F.col(c) for c in df.columns], *named)


def fit_target(
    data: DataFrame,
    target: str,
    label: str,
    features: list[str],
    budget: RoundBudget,
    presets=(PRESET_A, PRESET_B),
    valid: Column | None = None,
    rounds: dict[str, int] | None = None,
) -> TargetModels:
    """Fits ridge and the boosted presets of one target on the rows that aren't ``valid``.

    The valid rows choose each boosted model's number of rounds. With ``rounds``,
    the boosted models train exactly those counts (the refit).
    """

    def ridge() -> dict[str, float]:
        train = data if valid is None else data.where(~valid)
        stats = standardization_stats(train, features)
        return raw_scale_coefficients(fit_ridge(standardized(train, stats), label), stats)

    def trees(p: BoostPreset) -> Boosted:
        if rounds is not None:
            return fit_boosted(data, features, label, p, rounds[p.name])
        return fit_boosted(data, features, label, p, budget.max_rounds, budget.patience, valid)

    done = in_parallel({"ridge": ridge} | {p.name: (lambda p=p: trees(p)) for p in presets})
    return TargetModels(target, features, done["ridge"], {p.name: done[p.name] for p in presets})


def split_by_date(df: DataFrame, warmup_end: dt.date, valid_start: dt.date) -> DataFrame:
    """Drops the warm-up days and labels each remaining day 'train' or 'valid' by date only."""
    kept = df.where(F.col("report_date") >= date_lit(warmup_end))
    return kept.withColumn("split", F.when(F.col("report_date") < date_lit(valid_start), F.lit("train")).otherwise(F.lit("valid")))


def blend(cols: list[Column], weights: tuple[float, float, float], floor: bool = False) -> Column:
    expr = sum((F.lit(float(w)) * c for w, c in zip(weights, cols)), F.lit(0.0))
    return F.greatest(F.lit(0.0), expr) if floor else expr
