"""The models of a forecast as a stored table, and their predictions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators.forecast import linear_value
from flowcast.operators.models import PRESET_A, PRESET_B, TargetModels

SCHEMA = """target string, model string, blend_weight double, start double, weights array<double>,
    trees array<struct<feature:array<int>,cut:array<double>,left:array<int>,value:array<double>>>"""
DEPTH = max(PRESET_A.max_depth, PRESET_B.max_depth)


def bundle_rows(spark: SparkSession, models: dict[str, TargetModels], blend: dict[str, float]) -> DataFrame:
    """One row per target and model; ``blend`` gives the weight of each model.

    A prediction is ``start``, plus the ``weights`` times the features, plus the
    value of the leaf that they reach in each of ``trees``.
    """
    rows = []
    for target, tm in models.items():
        rows.append((target, "ridge", float(blend["ridge"]), tm.ridge["intercept"], [tm.ridge[f] for f in tm.features], []))
        for name, m in tm.boosted.items():
            rows.append((target, name, float(blend[name]), float(m.start), [], [tuple(part.tolist() for part in t) for t in m.trees]))
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def models_by_name(bundle: DataFrame) -> DataFrame:
    """A single row with the map ``models`` from ``{target}_{model}`` to that model."""
    model = F.struct("blend_weight", "start", "weights", "trees")
    return bundle.agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("_", "target", "model"), model))).alias("models"))


def model_value(model: Column, x: Column) -> Column:
    """What a stored model predicts for an array of features."""

    def value(tree: Column) -> Column:
        def below(node: Column, _: Column) -> Column:
            feature = F.get(tree["feature"], node)
            right = (F.get(x, feature) > F.get(tree["cut"], node)).cast("int")
            return F.when(feature < 0, node).otherwise(F.get(tree["left"], node) + right)

        return F.get(tree["value"], F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.lit(0), below))

    return F.aggregate(model["trees"], linear_value(model["start"], model["weights"], x), lambda total, tree: total + value(tree))
