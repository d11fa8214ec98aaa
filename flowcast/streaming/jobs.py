"""Streaming ingest, monitors and incremental merges of the ledger feed.

Streams read the landing folder of raw ledger files with the feed's explicit
schema. Each micro-batch goes through ``foreachBatch`` into idempotent
sinks: the key-wise ledger upsert, a daily table that recomputes only the
days the batch touched, and per-batch partial aggregates stored under the
batch id. The streaming checkpoint records progress durably; a batch that
is replayed after a restart rewrites the same partitions with the same
content, so nothing is applied twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.config import DEFAULT, Period
from flowcast.functions.dates import date_lit, parse_yyyymmdd, utc_day, utc_micros
from flowcast.operators.daily import DAILY_COLUMNS, daily_totals
from flowcast.plans.context import Inputs
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import LEDGER_RAW
from flowcast.sources.store import Store, reliable_checkpoint
from flowcast.streaming.ledger_store import LedgerStore

MONITOR_COUNTS = "arrival_counts"
MONITOR_USERS = "arrival_users"


@dataclass
class StreamSettings:
    landing: str  # folder the raw ledger files land in
    checkpoint: str  # streaming checkpoint folder (progress log)
    max_files_per_trigger: int = 1


def ledger_stream(spark: SparkSession, s: StreamSettings) -> DataFrame:
    return spark.readStream.schema(LEDGER_RAW).option("maxFilesPerTrigger", s.max_files_per_trigger).parquet(s.landing)


def days_touched(batch: DataFrame, period: Period) -> list[dt.date]:
    """Valid in-span days present in a batch (bounded by the period's length)."""
    days = batch.select(parse_yyyymmdd("report_date").alias("d")).where(
        F.col("d").between(date_lit(period.start), date_lit(period.cutoff))
    )
    return sorted(r[0] for r in days.distinct().collect())


def run_ledger_stream(spark: SparkSession, s: StreamSettings, ledger: LedgerStore, period: Period = DEFAULT.period, daily: bool = False) -> None:
    """Runs the ingest stream over everything landed so far, then stops.

    Each batch is upserted into the stored ledger (invalid dates go to the
    quarantine log); with ``daily``, the days it touched are recomputed and
    rewritten in the stored daily table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = ledger.upsert(batch, tag=f"batch_{batch_id}")
        if daily:
            days = [d for d in touched if period.start <= d <= period.cutoff]
            if days:
                ledger.write_daily(ledger.daily_for(days, period.start, period.cutoff))

    query = ledger_stream(spark, s).writeStream.foreachBatch(apply).option("checkpointLocation", s.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


DAILY_SCHEMA = (
    "report_date date, "
    + ", ".join(f"{c} decimal(30,2)" for c in DAILY_COLUMNS[1:-3])
    + ", active_users bigint, purchase_users bigint, redeem_users bigint"
)


def dense_daily(spark: SparkSession, ledger: LedgerStore, period: Period) -> DataFrame:
    """The stored daily table over the whole span; days never touched are 0."""
    spine = date_spine(spark, period.start, period.cutoff)
    stored = ledger.daily() if ledger.store.has_partitioned("daily_by_date") else spark.createDataFrame([], DAILY_SCHEMA)
    joined = spine.join(stored, "report_date", "left")
    return joined.select(
        "report_date", *[F.coalesce(F.col(c), F.lit(0).cast(stored.schema[c].dataType)).alias(c) for c in DAILY_COLUMNS[1:]]
    )


def run_arrival_monitor(spark: SparkSession, s: StreamSettings, store: Store) -> None:
    """Runs the arrival monitor stream over everything landed so far.

    Each batch stores its partial counts per arrival day, and its distinct
    (arrival day, user) pairs, under its batch id; a replayed batch replaces
    its own partitions.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = parse_yyyymmdd("report_date")
        arrival = utc_day("loaded_at")
        rows = batch.select(arrival.alias("arrival_date"), day.alias("day"), "user_id")
        counts = rows.groupBy("arrival_date").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("day").isNull()).alias("invalid_date_rows"),
            F.count_if(F.col("day").isNotNull() & (F.datediff("arrival_date", "day") > 1)).alias("late_rows"),
        )
        tag = F.lit(f"batch_{batch_id}").alias("batch")
        store.overwrite_partitions(counts.select("*", tag), MONITOR_COUNTS, ("batch",))
        store.overwrite_partitions(rows.select("arrival_date", "user_id").distinct().select("*", tag), MONITOR_USERS, ("batch",))

    query = ledger_stream(spark, s).writeStream.foreachBatch(apply).option("checkpointLocation", s.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def arrival_report(store: Store) -> DataFrame:
    """Per arrival day: summed batch counts and exact distinct users over all batches."""
    counts = store.read_partitioned(MONITOR_COUNTS).groupBy("arrival_date").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"),
        F.sum("invalid_date_rows").cast("long").alias("invalid_date_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )
    users = store.read_partitioned(MONITOR_USERS).select("arrival_date", "user_id").distinct().groupBy("arrival_date").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(users, "arrival_date").select("arrival_date", "raw_rows", "invalid_date_rows", "late_rows", "users")


# ------------------------------------------------------------------ incremental merge

SPLIT_AT = dt.datetime(2014, 6, 1, tzinfo=dt.timezone.utc)


def split_by_arrival(raw: DataFrame, at: dt.datetime = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before ``at`` (the base) and from ``at`` on (the increment)."""
    micros = F.unix_micros("loaded_at")
    cut = F.lit(utc_micros(at))
    return raw.where(micros < cut), raw.where(micros >= cut)


def incremental_ledger_merge(spark: SparkSession, data_dir: str, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Loads the base ledger, merges the late increment in place and returns the merged ledger.

    Each call works in a folder of its own, so a result returned earlier is
    never rewritten under its reader.
    """
    inp = Inputs(spark, data_dir)
    ledger = LedgerStore(Store(spark, inp.store().path(f"incremental/{uuid.uuid4().hex[:12]}")))
    base, increment = split_by_arrival(inp.raw("ledger"), at)
    ledger.load(base)
    ledger.upsert(increment, tag="increment")
    return ledger.current().select("user_id", "report_date", "total_purchase", "total_redeem", "today_balance", "loaded_at")


def daily_refresh_changes(spark: SparkSession, data_dir: str, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Daily totals that change when the increment is merged, with old and new values.

    Only the days the increment touches are recomputed, and only those that
    differ in any column are rewritten in the stored daily table.
    """
    inp = Inputs(spark, data_dir)
    p = inp.period
    ledger = LedgerStore(Store(spark, inp.store().path(f"refresh/{uuid.uuid4().hex[:12]}")))
    base, increment = split_by_arrival(inp.raw("ledger"), at)
    ledger.load(base)
    ledger.write_daily(daily_totals(ledger.current(), p.start, p.cutoff), full=True)
    days = days_touched(increment, p)
    if not days:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    old = reliable_checkpoint(ledger.daily().where(F.col("report_date").isin(days)))
    ledger.upsert(increment, tag="increment")
    new = reliable_checkpoint(ledger.daily_for(days, p.start, p.cutoff))
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, "report_date")
    changed = joined.where(
        (F.col("o.total_purchase") != F.col("n.total_purchase"))
        | (F.col("o.total_redeem") != F.col("n.total_redeem"))
        | (F.col("o.active_users") != F.col("n.active_users"))
    )
    # A balance or a category may change while these totals don't: such days are rewritten too.
    ledger.write_daily(new.join(new.subtract(old).select("report_date"), "report_date", "left_semi"))
    return changed.select(
        "report_date",
        F.col("o.total_purchase").alias("old_purchase"),
        F.col("n.total_purchase").alias("new_purchase"),
        F.col("o.total_redeem").alias("old_redeem"),
        F.col("n.total_redeem").alias("new_redeem"),
        F.col("o.active_users").alias("old_active_users"),
        F.col("n.active_users").alias("new_active_users"),
    )


CHANGES_SCHEMA = (
    "report_date date, old_purchase decimal(30,2), new_purchase decimal(30,2), old_redeem decimal(30,2), "
    "new_redeem decimal(30,2), old_active_users bigint, new_active_users bigint"
)

__all__ = [
    "StreamSettings",
    "arrival_report",
    "daily_refresh_changes",
    "days_touched",
    "dense_daily",
    "incremental_ledger_merge",
    "run_arrival_monitor",
    "run_ledger_stream",
    "split_by_arrival",
]
