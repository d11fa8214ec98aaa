"""Comparing the rows of a bucket with each other, whatever its size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.staging import staged


def split_buckets(rows: DataFrame, key: list[str], spread: Column, size: int) -> DataFrame:
    """Adds the columns ``shard``, ``left`` and ``right`` that deal large buckets out to many tasks.

    A bucket of more than ``size`` rows is cut into shards, and there is a
    group (``key``, ``left``, ``right``) for each pair of its shards and for
    each shard by itself; a row is copied into the groups of its ``shard``. So
    every two rows of a bucket meet in exactly one group where ``left`` and
    ``right`` are their shards, and no group holds more than about two shards.
    Buckets within ``size`` stay one group. ``spread`` decides a row's shard.
    """
    large = staged(rows.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > size).withColumn("shards", F.ceil(F.col("n") / size).cast("int")).drop("n"))
    dealt = (
        rows.join(large, key, "left")
        .withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("shard", F.pmod(spread, F.col("shards")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    return dealt.withColumn("left", F.least("shard", "other")).withColumn("right", F.greatest("shard", "other")).drop("shards", "other")


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str], least: int) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows, but for the last, that end where a group ends. The input is sorted by ``key``."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) < least:
            continue
        table = pa.concat_tables(held).combine_chunks()
        columns = [table.column(k).to_numpy() for k in key]
        last = np.logical_and.reduce([c == c[-1] for c in columns])
        end = len(table) - int(np.argmin(last[::-1])) if not last.all() else 0
        if end:
            yield table.slice(0, end)
        held = [table.slice(end)]
    if held and sum(map(len, held)):
        yield pa.concat_tables(held).combine_chunks()


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unites the sets of the linked rows ``a`` and ``b``; ``parent`` names each row's smallest known row."""
    while len(a):
        a, b = parent[a], parent[b]
        differ = a != b
        a, b = a[differ], b[differ]
        if not len(a):
            return
        pairs = np.unique(np.maximum(a, b) * len(parent) + np.minimum(a, b))
        a, b = pairs // len(parent), pairs % len(parent)
        np.minimum.at(parent, a, b)
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent[:] = above
