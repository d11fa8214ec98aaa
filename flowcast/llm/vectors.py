"""Near-duplicate vectors by Euclidean p-stable hashing.

A vector of length one is projected on random Gaussian directions, and the
projections are cut into steps of one width. Vectors that share all steps of a
table are compared by their exact cosine. Near vectors miss each other only if
they are cut apart in every table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.buckets import split_buckets, unite, whole_groups
from flowcast.llm.components import components
from flowcast.llm.staging import staged

#: With these, two vectors at cosine 0.98 share a table's bucket with probability 0.31, so 24 tables miss one pair in
#: about 8,000; unrelated vectors share one in 25,000 buckets.
TABLES, STEPS, WIDTH = 24, 14, 2.0
#: Rows of a bucket that are compared in one task.
SHARD = 1024


@lru_cache(4)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng([42, size])
    return random.standard_normal((size, TABLES * STEPS)), random.uniform(0, WIDTH, TABLES * STEPS), random.integers(1, 1 << 62, STEPS) | 1


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """The bucket of each row of ``unit`` in each table."""
    directions, shift, factors = _directions(unit.shape[1])
    steps = np.floor((unit @ directions + shift) / WIDTH).astype(np.int64).reshape(len(unit), TABLES, STEPS)
    return (steps * factors).sum(axis=2)


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["node", "copies", "label", "size", "vector", "hash_table", "bucket"]
    for batch in batches:
        lists = batch.column("embedding")
        sizes = lists.value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            raw = part.column("embedding").flatten().to_numpy().astype("<f8").reshape(-1, size)
            # Scaling by a power of two is exact, and keeps squares of extreme values finite.
            raw = np.ldexp(raw, -np.frexp(np.abs(raw).max(axis=1))[1][:, None])
            keys = bucket_keys(raw / np.linalg.norm(raw, axis=1, keepdims=True))
            vectors = pa.array([x.tobytes() for x in raw], pa.binary())
            rows = pa.array(np.repeat(np.arange(len(part)), TABLES))
            columns = [part.column("node"), part.column("copies"), part.column("label"), pa.array(np.full(len(part), size, np.int32)), vectors]
            tables = pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(part)))
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in columns), tables, pa.array(keys.ravel())], names=names)


KEY = ["label", "size", "hash_table", "bucket"]
GROUP = [*KEY, "left", "right"]


def links_of(classes: DataFrame, cosine: float) -> DataFrame:
    """(``node``, ``links``, ``other``): vectors that a node was found to link with, and a node that it is connected to.

    ``classes`` has one row per distinct vector with the number of its
    ``copies``. A pair is counted in the first table that it shares, so counts
    of all buckets can be summed; of its links, a bucket yields one per node.
    """
    hashed = staged(classes.mapInArrow(_hashed, "node bigint, copies bigint, label int, size int, vector binary, hash_table int, bucket bigint"))
    dealt = split_buckets(hashed, KEY, F.xxhash64("node"), SHARD)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, 20_000):
            node, copies, shard = (table.column(c).to_numpy() for c in ("node", "copies", "shard"))
            keys = [table.column(c).to_numpy() for c in GROUP]
            starts = np.flatnonzero(np.logical_or.reduce([np.diff(k, prepend=k[:1] - 1) != 0 for k in keys]))
            out = []
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                if end - start < 2:
                    continue
                unit = _unit(table.column("vector").slice(start, end - start).combine_chunks(), int(keys[1][start]))
                near = np.triu(unit @ unit.T >= cosine, 1)
                if keys[4][start] != keys[5][start]:
                    near &= shard[start:end, None] != shard[None, start:end]
                a, b = np.nonzero(near)
                if not len(a):
                    continue
                buckets = bucket_keys(unit)
                first = np.concatenate([(buckets[a[k : k + 65536]] == buckets[b[k : k + 65536]]).argmax(axis=1) for k in range(0, len(a), 65536)])
                a, b = a[first == keys[2][start]], b[first == keys[2][start]]
                weight = copies[start:end]
                links = np.bincount(a, weight[b], end - start) + np.bincount(b, weight[a], end - start)
                parent = np.arange(end - start)
                unite(parent, a, b)
                some = np.flatnonzero(links)
                out.append((node[start:end][some], links[some].astype(np.int64), node[start:end][parent[some]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["node", "links", "other"])

    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(compare, "node bigint, links bigint, other bigint")


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: its ``n_links``, the smallest id that links lead to, and whether it is that one (``kept``).

    Vectors are compared if their labels are equal and not null and they have
    the same number of components. Null and zero vectors and those with null or
    non-finite components link with nothing. Equal vectors form a class that is
    compared once. Extra columns are ignored; an empty table gives an empty result.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), "embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    comparable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = staged(rows.where(comparable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    found = staged(links_of(classes, cosine))
    reached = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = staged(
        classes.join(counts, "node", "left")
        .join(reached, "node", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.join(named, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
