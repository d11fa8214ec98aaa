"""The ingest job: load the four feeds and the calendar into stored tables.

Each ``ingest_*`` function reads a feed with its explicit schema, cleans it,
replaces the stored table (so reruns are idempotent) and returns the stored
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import ingest as ops
from flowcast.plans.context import Inputs
from flowcast.sources import feeds
from flowcast.sources.calendar import clean_holidays, spine_with_holidays
from flowcast.sources.schemas import HOLIDAYS, RATE_COLUMNS, YIELD_COLUMNS

STORED_TABLES = ("ledger", "profiles", "fund_yields", "interbank_rates", "spine", "holidays")


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current ledger: valid dates, latest version per (user, day), money defaults."""
    inp = Inputs(spark, data_dir)
    raw = inp.raw("ledger")
    store = inp.store()
    store.write(ops.ledger_quarantine(raw), "ledger_quarantine")
    return store_ledger(store, raw, feeds.fingerprint(spark, data_dir, "ledger"))


def store_ledger(store, raw: DataFrame, source: str) -> DataFrame:
    """Writes the current ledger, each file sorted by day so day filters skip row groups."""
    current = ops.current_ledger(raw).sortWithinPartitions("report_date")
    return store.write(current, "ledger", source=source)


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows whose report_date is not a real yyyyMMdd date, stored apart."""
    inp = Inputs(spark, data_dir)
    return inp.store().write(ops.ledger_quarantine(inp.raw("ledger")), "ledger_quarantine")


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles: one row per user with a normalised sign; conflicting users held back."""
    inp = Inputs(spark, data_dir)
    return inp.store().write(inp.profiles(), "profiles")


def ingest_fund_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.store().write(inp.fund_yields(), "fund_yields")


def ingest_interbank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.store().write(inp.interbank_rates(), "interbank_rates")


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spine of the modelling period with each date's holiday name."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return inp.store().write(spine_with_holidays(spark, inp.raw("holidays"), p.start, p.spine_end), "spine")


def _report_row(spark, name, df, date_col, user_col):
    aggs = [F.count(F.lit(1)).cast("long").alias("stored_rows")]
    aggs += [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")] if date_col else [
        F.lit(None).cast("date").alias("first_date"),
        F.lit(None).cast("date").alias("last_date"),
    ]
    aggs.append(F.count_distinct(user_col).cast("long").alias("users") if user_col else F.lit(None).cast("long").alias("users"))
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), "stored_rows", "first_date", "last_date", "users")


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed that exists, store six tables and the quarantine, report them.

    A missing feed is reported on standard output and skipped; the others
    still load. The report has one row per stored table.
    """
    inp = Inputs(spark, data_dir)
    store = inp.store()
    p = inp.period
    present = {name: feeds.try_read_feed(spark, data_dir, name) for name in ("ledger", "profiles", "fund_yields", "interbank_rates", "holidays")}
    for name, df in present.items():
        if df is None:
            print(f"ingest: feed {name} is missing under {data_dir}; skipped")
    rows = []
    if present["ledger"] is not None:
        raw = present["ledger"]
        store.write(ops.ledger_quarantine(raw), "ledger_quarantine")
        stored = store_ledger(store, raw, feeds.fingerprint(spark, data_dir, "ledger"))
        rows.append(_report_row(spark, "ledger", stored, "report_date", "user_id"))
    if present["profiles"] is not None:
        rows.append(_report_row(spark, "profiles", store.write(ops.stored_profiles(present["profiles"]), "profiles"), None, "user_id"))
    if present["fund_yields"] is not None:
        stored = store.write(ops.market_feed(present["fund_yields"], YIELD_COLUMNS), "fund_yields")
        rows.append(_report_row(spark, "fund_yields", stored, "report_date", None))
    if present["interbank_rates"] is not None:
        stored = store.write(ops.market_feed(present["interbank_rates"], RATE_COLUMNS), "interbank_rates")
        rows.append(_report_row(spark, "interbank_rates", stored, "report_date", None))
    holidays = present["holidays"]
    if holidays is None:
        holidays = spark.createDataFrame([], HOLIDAYS)
    spine = store.write(spine_with_holidays(spark, holidays, p.start, p.spine_end), "spine")
    rows.append(_report_row(spark, "spine", spine, "report_date", None))
    if present["holidays"] is not None:
        hol = store.write(clean_holidays(holidays), "holidays")
        rows.append(_report_row(spark, "holidays", hol, "holiday_date", None))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
