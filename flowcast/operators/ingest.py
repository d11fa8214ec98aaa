"""Cleaning the raw feeds into keyed, typed tables.

* ``current_ledger``: one row per (user, day), the latest delivered version.
* ``ledger_quarantine``: raw rows whose ``report_date`` is not a real date.
* ``stored_profiles``: one row per user with a normalised star sign.
* ``market_feed``: one row per date of a market series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.dates import parse_yyyymmdd
from flowcast.functions.signs import normalise_sign
from flowcast.sources.schemas import BALANCE_AND_FLOW_COLUMNS, CATEGORY_COLUMNS, MONEY_COLUMNS

LEDGER_COLUMNS = ("user_id", "report_date") + MONEY_COLUMNS + ("loaded_at",)


def with_parsed_date(raw: DataFrame, col: str = "report_date") -> DataFrame:
    """Adds ``day``, the parsed date of the raw integer (NULL when invalid)."""
    return raw.withColumn("day", parse_yyyymmdd(col))


def valid_ledger_rows(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with a real ``report_date``, which becomes a date.

    Repeats and restatements are kept; money NULLs are kept.
    """
    return (
        with_parsed_date(raw)
        .where(F.col("day").isNotNull())
        .select("user_id", F.col("day").alias("report_date"), *MONEY_COLUMNS, "loaded_at")
    )


def fill_money_defaults(df: DataFrame) -> DataFrame:
    """An empty balance or flow field means 0, the source's default; categories stay NULL."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in BALANCE_AND_FLOW_COLUMNS else F.col(c)
            for c in df.columns
        ]
    )


def latest_version(rows: DataFrame, key: tuple[str, ...] = ("user_id", "report_date")) -> DataFrame:
    """Keeps, per key, the row with the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the row that is greatest comparing the other
    columns in table order, NULL lowest; exact copies collapse. Rows are
    brought together by key before they are sorted: the wide rows of a whole
    input split would take far more memory than those of a shuffle partition.
    """
    rest = [c for c in rows.columns if c not in key and c != "loaded_at"]
    order = [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.repartition(*key).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def raw_day_between(raw: DataFrame, start, end, col: str = "report_date") -> DataFrame:
    """Raw rows whose ``yyyyMMdd`` integer lies in ``start..end``.

    Real dates order like their ``yyyyMMdd`` integers, so this plain range on
    the stored column keeps every valid date of the span; it is pushed down
    to the Parquet scan and skips row groups outside the span.
    """
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    return raw.where(F.col(col).between(lo, hi))


def current_ledger(raw: DataFrame) -> DataFrame:
    """The typed current ledger: valid dates only, one row per (user, day).

    The version choice runs on the raw values (NULL lowest); NULL balance and
    flow fields then become 0.
    """
    return fill_money_defaults(latest_version(valid_ledger_rows(raw))).select(*LEDGER_COLUMNS)


def ledger_quarantine(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with an invalid ``report_date``, one output row each."""
    return (
        with_parsed_date(raw)
        .where(F.col("day").isNull())
        .select("user_id", "report_date", "loaded_at", F.lit("invalid_date").alias("reason"))
    )


def in_span(df: DataFrame, start, end, col: str = "report_date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def stored_profiles(raw: DataFrame) -> DataFrame:
    """One row per user with ``sign``; users with conflicting rows are held back.

    Identical rows collapse; a user with two or more distinct rows (NULL
    equal to NULL) is left out entirely.
    """
    # One shuffle by user: both aggregations below are clustered on it.
    distinct_rows = raw.select("user_id", "sex", "city", "zodiac").repartition("user_id").distinct()
    one_version = (
        distinct_rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct("sex", "city", "zodiac")).alias("p"))
        .where(F.col("versions") == 1)
    )
    return one_version.select(
        "user_id",
        F.col("p.sex").alias("sex"),
        F.col("p.city").alias("city"),
        F.col("p.zodiac").alias("zodiac"),
        normalise_sign(F.col("p.zodiac")).alias("sign"),
    )


def market_feed(raw: DataFrame, value_columns: tuple[str, ...]) -> DataFrame:
    """One row per real date of a market feed; NULL values stay NULL.

    Rows sharing a date are copies of each other, so any one represents it;
    the greatest is taken to keep the choice deterministic.
    """
    rows = with_parsed_date(raw).where(F.col("day").isNotNull())
    latest = F.max(F.struct(*[F.col(c) for c in value_columns])).alias("v")
    return rows.groupBy(F.col("day").alias("report_date")).agg(latest).select(
        "report_date", *[F.col(f"v.{c}").alias(c) for c in value_columns]
    )


__all__ = [
    "CATEGORY_COLUMNS",
    "LEDGER_COLUMNS",
    "current_ledger",
    "fill_money_defaults",
    "in_span",
    "latest_version",
    "raw_day_between",
    "ledger_quarantine",
    "market_feed",
    "stored_profiles",
    "valid_ledger_rows",
    "with_parsed_date",
]
