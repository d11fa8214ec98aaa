"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; ``run`` writes each result as Parquet before the next step
reads it. All steps but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowcast.llm import exact_dedup, mixing, packing, quality, simhash
from flowcast.llm.queries import tokenizer_file
from flowcast.llm.selection import selected
from flowcast.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return selected(docs, quality.quality_scores)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return selected(docs, exact_dedup.exact_duplicates)


def keep_different(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""

    def first_of_group(rows: DataFrame) -> DataFrame:
        groups = simhash.simhash_components(rows, shingle=3, radius=3)
        return groups.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

    return selected(docs, first_of_group)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source comes near its share of the mix."""
    sizes = staged(mixing.word_counts(docs))
    plan = mixing.plan_mixture(sizes, mixing.source_targets(sizes), preference="weight")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), *mixing.drawn_by(), F.lit(0).alias("size"))
    copies = mixing.mix_sources(rows, plan, preference="weight").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies"))))
    return copies.where("copy > 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of a document and its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicate removal", keep_different),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all steps to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, step in STAGES:
        docs = staged(step(spark, docs, data_dir))
    return docs
