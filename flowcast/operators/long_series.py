"""Windows and as-of joins for a series of more rows than one task should sort.

Time is cut into ranges, which are sorted apart from each other. What a range
needs from earlier ones is handed to it: the rows just before it, or the last
value known before it. The results equal those of ``series`` and ``asof``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def long_asof_join(left: DataFrame, right: DataFrame, cols: tuple[str, ...], cut: Callable[[Column], Column], keys: tuple[str, ...] = (), on: str = "report_date") -> DataFrame:
    """``asof.asof_join`` for series of any length.

    ``cut`` gives the range of a time, such as its day or hour; later times have
    equal or later ranges. Each range passes only its last row on, so the one
    window over a whole series has a row per range.
    """
    values = F.struct(*[F.col(c) for c in cols])
    known = right.select(*keys, on, F.lit(0).alias("_side"), values.alias("_v"))
    asked = left.select(*keys, on, F.lit(1).alias("_side"), F.lit(None).cast(known.schema["_v"].dataType).alias("_v"))
    rows = asked.unionByName(known).withColumn("_range", cut(F.col(on)))
    lasts = rows.groupBy(*keys, "_range").agg(F.max_by("_v", F.when(F.col("_side") == 0, F.col(on))).alias("_last"))
    # Keys may be null, so ranges are handed on as rows instead of being joined.
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = lasts.select(*keys, F.lit(None).cast(rows.schema[on].dataType).alias(on), F.lit(-1).alias("_side"), F.last("_last", ignorenulls=True).over(earlier).alias("_v"), "_range")
    ordered = Window.partitionBy(*keys, "_range").orderBy(F.asc_nulls_first(on), "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(handed).select(*keys, on, "_side", F.last("_v", ignorenulls=True).over(ordered).alias("_m"))
    return found.where("_side = 1").select(*keys, on, *[F.col(f"_m.{c}").alias(c) for c in cols])


def long_windows(daily: DataFrame, columns: Callable[[WindowSpec], list[Column]], before: int, days: int = 366, keys: tuple[str, ...] = ()) -> DataFrame:
    """Window columns of a gap-free daily series, such as ``series.rolling_columns``, for series of any length.

    ``columns`` takes the window and looks back at most ``before`` days, which is
    at most ``days``, the length of a range. Each range also gets the ``before``
    rows that precede it.
    """
    day = F.datediff("report_date", F.lit("1970-01-01").cast("date"))
    own = F.floor(day / days)
    leads = day >= (own + 1) * days - before
    copied = daily.withColumn("_range", F.explode(F.when(leads, F.array(own, own + 1)).otherwise(F.array(own))))
    window = Window.partitionBy(*keys, "_range").orderBy("report_date")
    kept = copied.select(*keys, "report_date", *columns(window), (F.col("_range") == own).alias("_own"))
    return kept.where("_own").drop("_own")
