"""Stored tables: versions, pointers and freshness against the raw feed.

Ledger rows written here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from flowcast.plans import ingest, reports
from flowcast.plans.context import Inputs
from flowcast.sources.schemas import LEDGER_RAW, MONEY_COLUMNS
from flowcast.sources.store import Store


def _ledger(spark, folder, amount):
    money = {c: None for c in MONEY_COLUMNS}
    money["total_purchase"] = Decimal(amount)
    row = (1, 20140105, *[money[c] for c in MONEY_COLUMNS], dt.datetime(2014, 1, 6, tzinfo=dt.timezone.utc))
    spark.createDataFrame([row], LEDGER_RAW).write.mode("overwrite").parquet(f"{folder}/ledger.parquet")


def _only_month(spark, folder) -> Decimal:
    """The purchases of January 2014; the 13 other months have none, and are reported too."""
    totals = {r["month"]: r["total_purchase"] for r in reports.monthly_totals(spark, folder).collect()}
    assert len(totals) == 14 and sum(v == 0 for v in totals.values()) == 13
    return totals[dt.date(2014, 1, 1)]


def test_earlier_result_stays_readable_after_rewrite(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    first = store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    assert first.count() == 3 and second.count() == 5 and store.read("t").count() == 5


def test_reports_use_the_stored_ledger_only_while_the_feed_is_unchanged(spark, tmp_path):
    folder = str(tmp_path / "feeds")
    _ledger(spark, folder, "10")
    ingest.ingest_ledger(spark, folder)
    inp = Inputs(spark, folder)
    assert inp.stored_ledger() is not None
    assert _only_month(spark, folder) == Decimal("10.00")
    _ledger(spark, folder, "25")
    assert inp.stored_ledger() is None
    assert _only_month(spark, folder) == Decimal("25.00")


def test_ingest_job_skips_a_missing_feed(spark, sf0001, tmp_path, capsys):
    import shutil

    folder = tmp_path / "feeds"
    folder.mkdir()
    for name in ("ledger", "profiles", "interbank_rates", "holidays"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    report = {r.table_name: r for r in ingest.ingest_job(spark, str(folder)).collect()}
    assert set(report) == {"ledger", "profiles", "interbank_rates", "spine", "holidays"}
    assert "fund_yields is missing" in capsys.readouterr().out
    assert report["spine"].stored_rows == 457 and report["profiles"].first_date is None
    assert report["ledger"].users > 0
