"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flowcast.llm.staging import staged


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.select(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the smallest node around it."""
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = staged(around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")))
    # Only neighbours above the node move, and those are the links stored with the node as their low end.
    return (
        edges.join(least, edges["low"] == least["node"])
        .select("high", F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links the smaller neighbours of a node, and the node, to the smallest of them."""
    least = staged(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")))
    moved = edges.join(least, edges["high"] == least["node"]).where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the bigint columns ``a`` and ``b``. The result has one row
    (``node``, ``component``) per node that has a smaller one in reach; any
    other node is its own component. Self-links, repeated links and links with
    a null end add nothing. A node with very many links is never gathered in
    one task: minima are aggregated before the shuffle and the joins can split
    its rows.
    """
    edges = staged(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = staged(_small_star(staged(_large_star(edges))))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
