"""The stored current ledger, kept up to date by key-wise upserts.

The table is partitioned by report day. An upsert touches only the days
present in the incoming rows (mostly the previous day, plus the days of late
rows): it stages the stored and incoming rows of those days in the shared
folder (one fixed staging path, replaced by the next batch), keeps the
winning version per (user, day) among them and replaces exactly those
partitions (dynamic partition overwrite). Version choice is a ``max`` over (loaded_at, raw
values), so applying the same rows twice, in any batch split or order,
gives the same table: a batch replayed after a restart changes nothing.

Stored money columns hold the filled values (an empty balance or flow field
is 0); ``null_mask`` remembers which fields arrived empty, so later
comparisons of tied versions still see the raw values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.operators.daily import DAILY_COLUMNS, daily_totals
from flowcast.operators.ingest import LEDGER_COLUMNS, fill_money_defaults, ledger_quarantine, valid_ledger_rows
from flowcast.sources.schemas import BALANCE_AND_FLOW_COLUMNS, MONEY_COLUMNS
from flowcast.sources.store import Store

LEDGER_TABLE = "current_ledger"
QUARANTINE_TABLE = "ledger_quarantine_log"
DAILY_TABLE = "daily_by_date"
PARTITION = "day_key"
#: Rows of one day that are sorted and written by one task.
DAY_ROWS = 1 << 19
#: The staged parts of a merge, stored rows of its days and raw incoming ones, and the note that they still have to be written.
MERGED, INCOMING, UNFINISHED = "merged", "incoming", "unfinished"


def day_key(date: Column) -> Column:
    """Partition value of a report day: ``d`` and ``yyyyMMdd`` (text, never inferred as a date)."""
    return F.date_format(date, "'d'yyyyMMdd")


def _null_mask() -> Column:
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(BALANCE_AND_FLOW_COLUMNS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).alias("null_mask")


def _raw_values(df: DataFrame) -> DataFrame:
    """Stored rows back in raw form: fields that arrived empty are NULL again."""
    cols = []
    for c in df.columns:
        if c in BALANCE_AND_FLOW_COLUMNS:
            i = BALANCE_AND_FLOW_COLUMNS.index(c)
            cols.append(F.when((F.col("null_mask").bitwiseAND(F.lit(1 << i))) != 0, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        elif c not in ("null_mask", PARTITION):
            cols.append(F.col(c))
    return df.select(*cols)


def _winners(rows: DataFrame) -> DataFrame:
    """Latest version per (user, day) over raw-valued rows, with the stored layout.

    The rows of a day come together for a write partitioned by day; large days
    are split by user over several tasks and files. Sorting a key's wide rows
    takes less memory in a shuffle partition than in a whole input split.
    """
    largest = rows.groupBy("report_date").count().agg(F.max("count")).first()[0] or 0
    keyed = rows.withColumns({"user_id_group": F.pmod(F.hash("user_id"), F.lit(1 + largest // DAY_ROWS)), PARTITION: F.coalesce(day_key(F.col("report_date")), F.lit(""))})
    rest = [c for c in MONEY_COLUMNS]
    latest = F.max(F.struct("loaded_at", *rest)).alias("v")
    # Grouped by the partition value first, so the sorted groups need no other sort to be written.
    best = keyed.repartition("user_id_group", PARTITION).groupBy(PARTITION, "user_id_group", "report_date", "user_id").agg(latest)
    best = best.select("user_id", "report_date", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.loaded_at").alias("loaded_at"), PARTITION)
    return fill_money_defaults(best.select("*", _null_mask())).select(*LEDGER_COLUMNS, "null_mask", PARTITION)


class LedgerStore:
    """The stored current ledger, its quarantine and its daily table under one ``Store``."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark

    def exists(self) -> bool:
        return self.store.has_partitioned(LEDGER_TABLE)

    def current(self) -> DataFrame:
        """The current ledger with the columns of the ingest output."""
        return self.store.read_partitioned(LEDGER_TABLE).select(*LEDGER_COLUMNS)

    def upsert(self, raw_rows: DataFrame, tag: str | None = None) -> list[dt.date]:
        """Merges raw ledger rows; returns the days that they touch.

        Invalid dates are appended to the quarantine log under ``tag`` (one
        partition per tag, replaced on replay, so a replayed batch is not
        logged twice).
        """
        self.finish_merge()
        tag = tag or uuid.uuid4().hex
        # A stream's batch reads all columns of its files at each use, the staged rows only those that are asked for.
        raw_rows = self.store.stage(raw_rows, INCOMING)
        q = ledger_quarantine(raw_rows).withColumn("batch", F.lit(tag))
        self.store.overwrite_partitions(q, QUARANTINE_TABLE, ("batch",))
        incoming = valid_ledger_rows(raw_rows)
        touched = [r[0] for r in incoming.select("report_date").distinct().select(day_key(F.col("report_date"))).collect()]
        if not touched:
            return []
        parts = INCOMING
        if self.exists():
            self.store.stage(self.store.read_partitioned(LEDGER_TABLE).where(F.col(PARTITION).isin(touched)), MERGED)
            parts = f"{MERGED} {INCOMING}"
        self.store.note(UNFINISHED, parts)
        self.finish_merge()
        return sorted(dt.datetime.strptime(d, "d%Y%m%d").date() for d in touched)

    def finish_merge(self) -> None:
        """Writes the days of a staged merge that was noted but not finished.

        Overwriting a day removes its old rows before the new ones are in
        place. The staged parts hold all rows of their days, so after a stop
        in between the next merge first chooses and writes them again.
        """
        parts = self.store.noted(UNFINISHED).split()
        if parts:
            rows = [valid_ledger_rows(self.store.read_staged(p)) if p == INCOMING else _raw_values(self.store.read_staged(p)) for p in parts]
            self.store.overwrite_partitions(_winners(reduce(DataFrame.unionByName, rows)), LEDGER_TABLE, (PARTITION,))
            self.store.note(UNFINISHED, "")

    def load(self, raw: DataFrame, tag: str = "initial") -> None:
        """Replaces the stored ledger with the current version of ``raw``."""
        q = ledger_quarantine(raw).withColumn("batch", F.lit(tag))
        self.store.replace_partitioned(q, QUARANTINE_TABLE, ("batch",))
        self.store.replace_partitioned(_winners(valid_ledger_rows(raw)), LEDGER_TABLE, (PARTITION,))

    def quarantine(self) -> DataFrame:
        return self.store.read_partitioned(QUARANTINE_TABLE).select("user_id", "report_date", "loaded_at", "reason")

    # daily table, partitioned by day so a refresh rewrites only changed days
    def daily_for(self, days: list[dt.date], start: dt.date, end: dt.date) -> DataFrame:
        """Daily totals of the given days, recomputed from the stored ledger."""
        touched = sorted({d.strftime("d%Y%m%d") for d in days})
        ledger = self.store.read_partitioned(LEDGER_TABLE).where(F.col(PARTITION).isin(touched)).select(*LEDGER_COLUMNS)
        dense = daily_totals(ledger, start, end)
        return dense.where(F.col("report_date").isin(days))

    def write_daily(self, daily: DataFrame, full: bool = False) -> None:
        # One row per day: gathered into one task, one file per day.
        if full:
            self.store.replace_partitioned(daily.coalesce(1), DAILY_TABLE, ("report_date",))
        else:
            self.store.overwrite_partitions(daily.coalesce(1), DAILY_TABLE, ("report_date",))

    def daily(self) -> DataFrame:
        return self.store.read_partitioned(DAILY_TABLE).select(*DAILY_COLUMNS)
