"""The date spine and the holiday calendar.

The spine has one row per calendar day of a period; its size is bounded by
the period (457 days for the default spine), never by the data, which is why
operators may broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.dates import date_lit
from flowcast.functions.signs import EDGE_SPACE


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "report_date") -> DataFrame:
    """One row per date from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name))


def clean_holidays(holidays: DataFrame) -> DataFrame:
    """Holiday dates with trimmed names, one row per date."""
    return (
        holidays.where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.min(F.regexp_replace(F.col("holiday_name"), EDGE_SPACE, "")).alias("holiday_name"))
    )


def spine_with_holidays(spark: SparkSession, holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The stored spine: each date and its holiday name (NULL on other days)."""
    spine = date_spine(spark, start, end)
    names = clean_holidays(holidays).withColumnRenamed("holiday_date", "report_date")
    return spine.join(F.broadcast(names), "report_date", "left").select("report_date", "holiday_name")
