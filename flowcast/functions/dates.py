"""Date expressions: parsing the feeds' ``yyyyMMdd`` integers and UTC days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_yyyymmdd(col: str | Column) -> Column:
    """The date an 8-digit ``yyyyMMdd`` integer names, or NULL.

    Values outside 10000101..99991231, impossible days (``20140231``) and
    short values (``2014083``) give NULL. Pure integer arithmetic: the day
    is checked against the length of its month before any date is built,
    so nothing is parsed from text and nothing can raise under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    year = (c / 10000).cast("int")
    month = ((c / 100).cast("int") % 100).cast("int")
    day = (c % 100).cast("int")
    month_ok = c.between(10000101, 99991231) & month.between(1, 12)
    valid = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.when(valid, F.make_date(year, month, day))


def utc_day(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of a UTC wall-clock time."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def calendar_columns(date_col: str = "report_date", paydays=(10, 15, 25)) -> list[Column]:
    """The ten calendar features of a date column.

    Day of week counts Sunday as 1; week of month is ``ceil(day / 7)``; month
    end is any of the last three days; quarter end is a month end in March,
    June, September or December.
    """
    d = F.col(date_col)
    dom = F.dayofmonth(d)
    last_dom = F.dayofmonth(F.last_day(d))
    month_end = dom >= last_dom - 2
    return [
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
        dom.alias("day_of_month"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.ceil(dom / F.lit(7.0)).cast("int").alias("week_of_month"),
        (dom <= 3).cast("int").alias("is_month_start"),
        month_end.cast("int").alias("is_month_end"),
        (F.month(d).isin(3, 6, 9, 12) & month_end).cast("int").alias("is_quarter_end"),
        dom.isin(*paydays).cast("int").alias("is_payday"),
    ]


CALENDAR_COLUMNS = (
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "quarter",
    "week_of_month",
    "is_month_start",
    "is_month_end",
    "is_quarter_end",
    "is_payday",
)
