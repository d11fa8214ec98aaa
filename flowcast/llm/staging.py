"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from flowcast.sources.store import shared_root


def staged(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to a new folder under ``spark.checkpoint.dir`` and reads it back.

    Later steps start from the stored rows, so a lost executor costs only its
    running tasks, and the optimizer knows the size of what it joins.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/flowcast-llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
