"""The operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns the whole result for its
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowcast.llm import credentials, exact_dedup, html_text, language_model, mixing, packing, quality, sharding, simhash, vectors
from flowcast.llm.staging import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document: one and a half times the corpus, by source weights."""
    sizes = staged(mixing.word_counts(_table(spark, data_dir, "documents")))
    plan = mixing.plan_mixture(sizes, mixing.source_targets(sizes), preference="weight")
    return mixing.mix_sources(sizes, plan, preference="weight").select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being junk, and whether it is kept."""
    return quality.quality_scores(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that they link."""
    return simhash.simhash_components(_table(spark, data_dir, "documents"), shingle=3, radius=3)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in forty even shards, equal texts together."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "link")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between vectors of one label at a cosine of 0.98 or more, and the groups that they make."""
    return vectors.linked_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a model learned from six sevenths of them."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, and the credentials that their parts make."""
    return credentials.credential_counts(_table(spark, data_dir, "documents"))
