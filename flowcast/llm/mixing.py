"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is taken as many whole times
as its source's target goes into the source; the rest of the target is drawn
without replacement: documents are ranked by their random odds divided by their
inclusion odds, and taken in that order until the words are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowcast.llm.staging import staged

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts of the order in which words are summed before the place of the cut is looked for.
PARTS = 1 << 16


def drawn_by() -> list[Column]:
    """What decides about a document besides its size: ``doc_id``, ``source``, ``key`` and ``weight``.

    The ``key``, a hash of id and text, stands for the document in the draw, so
    that documents without ids, or with the same one, are drawn apart. By its
    ``weight`` a long text is preferred to a short one, as it teaches more
    context: each doubling of its bytes adds one.
    """
    return [
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("key"),
        F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 2).alias("weight"),
    ]


def word_counts(docs: DataFrame) -> DataFrame:
    """The columns of ``drawn_by`` and ``size``, the words of the whole text; a null text has none."""
    return docs.select(
        *drawn_by(),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words.

    Sources in order of their code points, null last, take the ``weights`` in
    turn and share ``share`` times all words by them. No target exceeds
    ``most`` times its source; what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    # In order of size for their weight, sources reach their limit first; `level` is what a unit of weight
    # gets when all sources before this one are at their limit, and it is largest where the limits end.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    limit = F.col("source_size") * float(most)
    level = (share * F.sum("source_size").over(whole) - (F.sum(limit).over(order) - limit)) / (F.sum("weight").over(whole) - F.sum("weight").over(order) + F.col("weight"))
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def pareto_order(inclusion: Column, key: Column, seed: int, preference: Column | None = None) -> Column:
    """A document's place between 0 and 1: its random odds over its inclusion odds, as a probability."""
    # 52 bits of a hash of the key, never exactly 0 or 1.
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12).cast("double") + 0.5) / float(1 << 52)
    odds = inclusion / (1 - inclusion)
    if preference is not None:
        odds = odds * preference
    ratio = draw / (1 - draw) / odds
    return ratio / (1 + ratio)


def _placed(sizes: DataFrame, plan: DataFrame, seed: int, preference: str | None) -> DataFrame:
    """``sizes`` with the plan of its source and the ``place`` of each document in the order."""
    sources = plan.withColumnRenamed("source", "_source")
    return (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source")
        .withColumn("place", F.when(F.col("inclusion") > 0, pareto_order(F.col("inclusion"), F.col("key"), seed, F.col(preference) if preference else None)))
    )


def plan_mixture(sizes: DataFrame, targets: DataFrame, seed: int = 42, preference: str | None = None) -> DataFrame:
    """One row per source that decides for each of its documents how often it is taken.

    ``whole`` copies go to every document. Of the rest, documents up to
    (``cut``, ``cut_key``) in the order are taken once more, and so is
    ``last_key``, the one whose size comes nearest to what is then missing.
    ``preference`` names a column of positive numbers by which inclusion odds
    are multiplied.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = staged(targets.withColumn("whole", F.floor(rate).cast("bigint")).withColumn("inclusion", rate - F.floor(rate)))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    placed = _placed(sizes.where("size > 0"), plan, seed, preference).where("inclusion > 0").withColumn("wanted", wanted)
    placed = placed.withColumn("part", F.floor(F.col("place") * PARTS)).select("source", "key", "size", "place", "part", "wanted")

    # The part of the order in which each source's words are reached.
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    reached = staged(
        parts.withColumn("before", upto - F.col("size"))
        .where("before <= wanted")
        .groupBy("source")
        .agg(F.max("part").alias("last_part"), F.max("before").alias("before"))
        .withColumnRenamed("source", "_source")
    )
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    inside = placed.join(reached, same_source & (F.col("part") == F.col("last_part")))
    # Rows with equal keys are taken together, so each one's total has them all.
    total = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place", "key"))
    edge = (
        inside.withColumn("total", total)
        .where("total <= wanted")
        .groupBy("source")
        .agg(F.max(F.struct("place", "key")).alias("edge"), F.max("total").alias("total"))
        .withColumnRenamed("source", "_edge_source")
    )
    # If no document of that part fits, the cut lies before it.
    cuts = staged(
        reached.join(edge, F.col("_source").eqNullSafe(F.col("_edge_source")), "left").select(
            "_source",
            F.coalesce("edge.place", F.col("last_part") / PARTS).alias("cut"),
            F.col("edge.key").alias("cut_key"),
            F.coalesce("total", "before").alias("total"),
        )
    )
    missing = F.col("wanted") - F.col("total")
    nearest = F.min(F.struct(F.abs(F.col("size") - missing).alias("off"), F.col("place").alias("place"), F.col("key").alias("key")))
    last = (
        placed.join(cuts, same_source)
        .where(~_before_cut() & (F.col("size") < 2 * missing))
        .groupBy("source", "place", "key", "wanted", "total")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") < 2 * missing)
        .groupBy("source")
        .agg(nearest.alias("last"))
        .select(F.col("source").alias("_last_source"), F.col("last.key").alias("last_key"))
    )
    return staged(
        plan.join(cuts.drop("total"), same_source, "left")
        .drop("_source")
        .join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left")
        .drop("_last_source")
    )


def _before_cut() -> Column:
    at_cut = (F.col("place") == F.col("cut")) & (F.col("key") <= F.col("cut_key"))
    return F.coalesce((F.col("place") < F.col("cut")) | at_cut, F.lit(False))


def mix_sources(sizes: DataFrame, plan: DataFrame, seed: int = 42, preference: str | None = None) -> DataFrame:
    """``sizes`` with ``source_size``, ``target``, ``copies`` of each document and the words ``taken``.

    Only the plan, one row per source, is sent around. The draw depends on the
    ``key`` alone, so reruns agree, and rows equal in id and text share their fate. All
    columns of ``sizes`` are kept. Texts without words take nothing from a
    target; a source without words has target zero. An empty table gives an
    empty result.
    """
    drawn = _before_cut() | F.coalesce(F.col("key") == F.col("last_key"), F.lit(False))
    placed = _placed(sizes, plan, seed, preference)
    return (
        placed.withColumn("copies", (F.coalesce("whole", F.lit(0)) + drawn.cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("place", "whole", "inclusion", "cut", "cut_key", "last_key")
    )
