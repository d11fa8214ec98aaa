"""Boosted trees against a plain version, and stored models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.operators import models as M
from flowcast.operators.boosting import BoostPreset, fit_boosted
from flowcast.plans.bundles import bundle_rows, model_value, models_by_name

PLAIN = BoostPreset("plain", max_depth=3, max_leaves=6, column_share=1.0, l1=0.5, l2=2.0, rate=0.3, least_rows=4)
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    """Few distinct values, so that every cut between two of them has its own bin; c is null at times."""
    rng = np.random.default_rng(7)
    a, b, c = rng.integers(0, 12, 300), rng.integers(-5, 5, 300), rng.integers(0, 3, 300)
    y = 10.0 * (a > 6) + b * b + 3.0 * c * (b > 0) + rng.normal(0, 4, 300)
    rows = [(k, int(a[k]), float(b[k]), int(c[k]) if c[k] else None, float(y[k])) for k in range(300)]
    return spark.createDataFrame(rows, "k int, a int, b double, c int, y double").repartition(4).cache(), np.stack([a, b, c], axis=1).astype(float), y


def plain_tree(x, gradient, p: BoostPreset) -> np.ndarray:
    """The values of a tree for each row: all cuts are tried, and the best leaf is split first."""

    def shrunk(g):
        return np.sign(g) * max(abs(g) - p.l1, 0)

    def score(rows):
        return shrunk(gradient[rows].sum()) ** 2 / (len(rows) + p.l2)

    def best_cut(rows, depth):
        options = [(0.0, None, None)]
        for f in range(x.shape[1]) if depth < p.max_depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(left), len(right)) >= p.least_rows:
                    options.append((score(left) + score(right) - score(rows), left, right))
        return max(options, key=lambda o: o[0])

    leaves = [(np.arange(len(x)), 0)]
    while len(leaves) < p.max_leaves:
        cuts = [best_cut(*leaf) for leaf in leaves]
        k = max(range(len(leaves)), key=lambda i: cuts[i][0])
        if cuts[k][1] is None:
            break
        depth = leaves.pop(k)[1] + 1
        leaves += [(cuts[k][1], depth), (cuts[k][2], depth)]
    out = np.zeros(len(x))
    for rows, _ in leaves:
        out[rows] = -shrunk(gradient[rows].sum()) / (len(rows) + p.l2) * p.rate
    return out


def test_trees_match_plain_version(table):
    df, x, y = table
    want = np.full(len(y), y.mean())
    for _ in range(5):
        want += plain_tree(x, want - y, PLAIN)
    model = fit_boosted(df, FEATURES, "y", PLAIN, max_rounds=5)
    assert len(model.trees) == 5 and np.allclose(model.predict(x), want, rtol=1e-9)


def test_blocks_on_executors_give_the_same_trees(table):
    df, x, _ = table
    drawn = replace(PLAIN, row_share=0.7, column_share=0.7)
    valid = F.col("k") % 5 == 0
    here = fit_boosted(df, FEATURES, "y", drawn, 22, patience=50, valid=valid)
    spread = fit_boosted(df, FEATURES, "y", drawn, 22, patience=50, valid=valid, block_rows=1)
    assert np.allclose(here.errors, spread.errors) and np.allclose(here.predict(x), spread.predict(x))


def test_training_stops_by_itself_and_keeps_the_best_round(table):
    df, x, y = table
    valid = F.col("k") >= 200
    model = fit_boosted(df, FEATURES, "y", replace(PLAIN, rate=0.9, l2=0.0), 500, patience=7, valid=valid)
    best = int(np.argmin(model.errors)) + 1
    assert len(model.trees) == best and len(model.errors) == best + 7 < 500
    later = np.arange(len(y)) >= 200
    error = np.mean(np.abs(model.predict(x[later]) - y[later]) / np.maximum(np.abs(y[later]), 1))
    assert np.isclose(error, min(model.errors))


def test_no_rows_and_constant_labels(spark, table):
    df, x, _ = table
    assert fit_boosted(df.limit(0), FEATURES, "y", PLAIN, 3).predict(x).tolist() == [0.0] * len(x)
    assert np.allclose(fit_boosted(df.withColumn("y", F.lit(4)), FEATURES, "y", PLAIN, 3).predict(x), 4.0)


def test_stored_models_predict_the_same(spark, table, tmp_path):
    df, _, _ = table
    models = {t: M.fit_target(df.withColumn("y", F.col("y") * k), t, "y", FEATURES, M.RoundBudget(20, 5), valid=F.col("k") > 250) for k, t in enumerate(("purchase", "redeem"), 1)}
    bundle_rows(spark, models, {"boosted_a": 0.2, "boosted_b": 0.3, "ridge": 0.5}).write.parquet(str(tmp_path / "models"))
    stored = df.crossJoin(models_by_name(spark.read.parquet(str(tmp_path / "models"))))
    x = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES])
    for t, model in models.items():
        names = [f"{t}_{m}" for m in ("boosted_a", "boosted_b", "ridge")]
        want = model.predict(df).select("k", *names).orderBy("k").toPandas()
        got = stored.select("k", *[model_value(F.col("models")[n], x).alias(n) for n in names]).orderBy("k").toPandas()
        assert np.allclose(got, want, rtol=1e-9)
