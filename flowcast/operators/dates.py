"""Date-level features: calendar parts, holiday flags and distances.

Holiday distances are as-of lookups: for each date, the nearest holiday on or
after it and on or before it. They are computed with running ``min``/``max``
windows over the union of spine dates and holiday dates, so no correlated
subquery or inequality join is needed. The inputs are date tables whose size
is bounded by the calendar, not by the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.dates import CALENDAR_COLUMNS, calendar_columns, date_lit
from flowcast.sources.calendar import date_spine


def calendar_features(dates: DataFrame, paydays=(10, 15, 25)) -> DataFrame:
    return dates.select("report_date", *calendar_columns("report_date", paydays))


def holiday_features(dates: DataFrame, holidays: DataFrame, fill: int | None = None) -> DataFrame:
    """``is_holiday``, ``days_to_next_holiday`` and ``days_since_holiday`` per date.

    Distances are 0 on a holiday and NULL (or ``fill``) when no holiday lies
    on that side. All holiday rows count, including those outside ``dates``.
    """
    hol = holidays.select(F.col("holiday_date").alias("report_date")).where(F.col("report_date").isNotNull()).distinct()
    marked = dates.select("report_date", F.lit(False).alias("is_h")).unionByName(
        hol.select("report_date", F.lit(True).alias("is_h"))
    )
    hdate = F.when(F.col("is_h"), F.col("report_date"))
    # The date union is bounded by the calendar, so one ordered window suffices.
    upto = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(F.col("report_date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flags = (
        marked.groupBy("report_date")
        .agg(F.max("is_h").alias("is_h"))
        .select(
            "report_date",
            "is_h",
            F.max(hdate).over(upto).alias("prev_h"),
            F.min(hdate).over(after).alias("next_h"),
        )
    )
    to_next = F.datediff("next_h", "report_date")
    since = F.datediff("report_date", "prev_h")
    if fill is not None:
        to_next = F.coalesce(to_next, F.lit(fill))
        since = F.coalesce(since, F.lit(fill))
    out = dates.select("report_date").join(flags, "report_date", "left")
    return out.select(
        "report_date",
        F.col("is_h").cast("int").alias("is_holiday"),
        to_next.cast("int").alias("days_to_next_holiday"),
        since.cast("int").alias("days_since_holiday"),
    )


def future_calendar(spark, holidays: DataFrame, start: dt.date, horizon: int, paydays=(10, 15, 25)) -> DataFrame:
    """Calendar and holiday features of the forecast days.

    Only holidays inside the horizon count, and a missing distance is the
    horizon length (30 for a 30-day forecast): the forecast-time convention.
    """
    end = start + dt.timedelta(days=horizon - 1)
    dates = date_spine(spark, start, end)
    inside = holidays.where(F.col("holiday_date").between(date_lit(start), date_lit(end)))
    cal = calendar_features(dates, paydays)
    hol = holiday_features(dates, inside, fill=horizon)
    return cal.join(hol, "report_date").select("report_date", *CALENDAR_COLUMNS, "is_holiday", "days_to_next_holiday", "days_since_holiday")
