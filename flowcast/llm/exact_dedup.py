"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, each chunk gets an identifier, and
texts are equal when their ordered identifier lists are. Texts are read once
and never shuffled: only identifiers move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.staging import staged
from flowcast.llm.workers import frugal

#: White space that doesn't count when texts are compared.
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A chunk ends where a hash of eight bytes has this many leading zero bits: every 2 KB on average.
CUT_BITS = 11
LEAST_CHUNK, MOST_CHUNK = 256, 16384

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``; they depend on nearby bytes alone."""
    n = len(data)
    if n <= LEAST_CHUNK:
        return [n] if n else []
    windows = np.ndarray((n - 7,), "<u8", data, strides=(1,))
    cuts = np.flatnonzero((windows * _MULTIPLIER) >> np.uint64(64 - CUT_BITS) == 0) + 8
    ends, last = [], 0
    while n - last > LEAST_CHUNK:
        i = np.searchsorted(cuts, last + LEAST_CHUNK)
        last = min(int(cuts[i]) if i < len(cuts) else n, last + MOST_CHUNK, n)
        ends.append(last)
    if last < n:
        ends.append(n)
    return ends


RECIPE_SCHEMA = "doc_id bigint, n_points bigint, text_sha256 string, recipe array<bigint>, proof array<bigint>"


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, digests, offsets = [], [], [0]
        for text in batch.column("data"):
            data = text.as_py().translate(None, SPACE)
            digests.append(hashlib.sha256(data).hexdigest())
            start = 0
            for end in chunk_ends(data):
                ids.append(hashlib.sha256(data[start:end]).digest()[:16])
                start = end
            offsets.append(len(ids))
        halves = np.frombuffer(b"".join(ids), "<i8").reshape(-1, 2)
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(halves[:, k]))) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_points"), pa.array(digests, pa.string()), *lists],
            names=["doc_id", "n_points", "text_sha256", "recipe", "proof"],
        )


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """The ordered chunk identifiers of each text without its white space.

    ``proof`` holds a second, independent half of each chunk's SHA-256, by
    which ``exact_duplicates`` verifies that an identifier stands for one
    content only.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.length(text).cast("bigint").alias("n_points"), text.cast("binary").alias("data"))
    return rows.mapInArrow(frugal(_recipes), RECIPE_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when identical without white space; a null text counts as
    empty. Of equal texts the one with the most code points stays, then the one
    with the smallest ``doc_id`` (a null id comes last). Rows that repeat an id
    are reported each, and count in ``group_size``. Other columns are ignored;
    an empty table gives an empty result.
    """
    recipes = staged(chunk_recipes(docs))
    chunks = recipes.select(F.explode(F.arrays_zip("recipe", "proof")).alias("chunk"))
    unsafe = staged(
        chunks.groupBy(F.col("chunk.recipe").alias("id"))
        .agg(F.min("chunk.proof").alias("one"), F.max("chunk.proof").alias("two"))
        .where("one != two")
        .select("id")
    )
    if not unsafe.isEmpty():
        # Two contents share an identifier: recipes are compared with both halves of each digest.
        recipes = recipes.withColumn("recipe", F.concat("recipe", "proof"))
    order = F.struct((-F.col("n_points")).alias("points"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"))
    groups = staged(
        recipes.groupBy("recipe")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("recipe", F.col("first.doc_id").alias("keep_id"), "group_size")
    )
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
