"""Applying the decisions of an operator to whole documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from flowcast.llm.staging import staged


def selected(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps, with all their columns.

    ``decide`` gets the documents and returns a row (``doc_id``, ``kept``) for
    each. Every row is decided on its own: if ids repeat or are missing,
    ``decide`` sees numbers in their place, in the order of the ids. Texts move
    only then, or if the list of dropped ids is too long to be sent to every
    executor.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    if ids.where("n > 1 or id is null").isEmpty():
        return docs.join(_dropped(decide(docs)), F.col("doc_id").cast("bigint") == F.col("_id"), "left_anti")
    # Numbers of the rows as they are read keep many rows of one id from being sorted in one task.
    ordered = docs.withColumn("_read", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_read").drop("_read")
    rows = staged(ordered.withColumn("_row", F.monotonically_increasing_id()))
    dropped = _dropped(decide(rows.withColumn("doc_id", F.col("_row")).drop("_row")))
    return rows.join(dropped, F.col("_row") == F.col("_id"), "left_anti").drop("_row")


def _dropped(decisions: DataFrame) -> DataFrame:
    return staged(decisions.where("not kept").select(F.col("doc_id").alias("_id")))
