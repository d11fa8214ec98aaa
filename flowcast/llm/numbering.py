"""Gapless numbers for rows, without sorting a whole group in one task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm.staging import staged


def numbered(rows: DataFrame, within: list[str], name: str) -> DataFrame:
    """Adds ``name``: numbers from 0 without gaps within each value of ``within``.

    Rows of a group are dealt by a hash of ``doc_id`` into about as many parts as
    a part then has rows; parts are counted, and rows are numbered within
    theirs. ``rows`` should be stored, as they are read three times.
    """
    parts = isqrt(rows.count()) + 1
    ties = [c for c in rows.columns if c != "doc_id"]
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy(*within).orderBy("_part")
    offsets = staged(
        dealt.groupBy(*within, "_part").agg(F.count("*").alias("_n")).withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(*within, "_part").orderBy("doc_id", *ties)) - 1
    return dealt.join(offsets, [*within, "_part"]).withColumn(name, F.col("_before") + place).drop("_part", "_before")
