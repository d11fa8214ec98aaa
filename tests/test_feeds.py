"""Reading the feeds from delimited files with their explicit schemas.

The CSV content below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from flowcast.operators import ingest
from flowcast.sources import feeds
from flowcast.sources.schemas import LEDGER_RAW, MONEY_COLUMNS

HEADER = "user_id,report_date," + ",".join(MONEY_COLUMNS) + ",loaded_at"


def _line(*fields):
    return ",".join(fields)


def test_ledger_csv_with_crlf_quotes_and_empty_fields(spark, tmp_path):
    money = ["100.50", '"1000.00"', "", "7", "3", "4", "2", "1", "1", "0.5", "0.5", "0"]
    cats_empty = ["", '""', "", ""]
    cats_full = ["1", "0", "0", "1"]
    rows = [
        _line("11", "20140105", *money, *cats_empty, "2014-01-06 08:00:00"),
        _line("12", "20140231", *money, *cats_full, "2014-01-06 09:30:00.250000"),
        _line("13", '"20140107"', *money, *cats_full, "2014-01-08 00:00:00"),
    ]
    path = tmp_path / "ledger.csv"
    path.write_bytes(("\r\n".join([HEADER] + rows) + "\r\n").encode("utf-8"))
    df = feeds.read_feed(spark, str(tmp_path), "ledger", fmt="csv")
    assert df.schema == LEDGER_RAW
    got = {r.user_id: r for r in df.collect()}
    assert got[11].today_balance == Decimal("100.50") and got[11].total_purchase is None
    assert [got[11][c] for c in ("category1", "category2", "category3", "category4")] == [None, None, None, None]
    assert got[12].category1 == Decimal("1.00")
    assert got[13].report_date == 20140107
    assert got[12].loaded_at == dt.datetime(2014, 1, 6, 9, 30, 0, 250000)
    current = ingest.current_ledger(df)
    assert current.count() == 2 and ingest.ledger_quarantine(df).count() == 1


def test_missing_feed_is_reported_as_none(spark, tmp_path):
    assert feeds.try_read_feed(spark, str(tmp_path), "profiles") is None


def test_malformed_line_fails_the_read(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text("user_id,sex,city,zodiac\r\n1,0,not-a-city,Leo\r\n")
    with pytest.raises(Exception):
        feeds.read_feed(spark, str(tmp_path), "profiles", fmt="csv").collect()
