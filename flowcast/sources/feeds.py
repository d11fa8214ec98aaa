"""Typed readers of the raw feeds.

Each feed lives at ``<data_dir>/<name>.parquet`` (or ``.csv`` for the
delimited form of the same feed). Readers always pass an explicit schema.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from flowcast.sources import schemas


def feed_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its declared schema.

    Parquet columns are selected and cast to the declared types, so a file
    whose physical types differ slightly (for example a timestamp stored with
    or without time zone) still reads with the same logical schema.
    """
    schema = schemas.FEEDS[name]
    path = feed_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_options(reader: DataFrameReader) -> DataFrameReader:
    """Comma-separated with one header row, optional quotes and any line ends; empty fields become NULL."""
    return (
        reader.option("header", True)
        .option("quote", '"')
        .option("emptyValue", None)
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]")
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A comma-separated feed. A malformed line fails the read; ``flowcast.sources.delimited`` keeps such lines aside."""
    return csv_options(spark.read.schema(schema)).option("mode", "FAILFAST").csv(path)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "ledger")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "profiles")


def read_fund_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "fund_yields")


def read_interbank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "interbank_rates")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "holidays")


def fingerprint(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Identity of a feed's files: a hash of their paths, sizes and modification times.

    Listed through the ``binaryFile`` source with only its metadata columns
    selected, so no file content is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(feed_path(data_dir, name, fmt))
        .select("path", "length", "modificationTime")
        .collect()
    )
    listing = "|".join(sorted(f"{r.path}:{r.length}:{r.modificationTime}" for r in files))
    return hashlib.sha1(listing.encode()).hexdigest()


def try_read_feed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """The feed, or None when its file does not exist."""
    try:
        df = read_feed(spark, data_dir, name, fmt)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
