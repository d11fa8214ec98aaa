"""Window features of dense daily series.

All functions take a dense daily table (one row per series and day, see
``daily.daily_totals``) and ``keys``, the series key columns; ``()`` is the
single fund-wide series. Every feature is a column expression over the one
window ``w = partitionBy(keys).orderBy(report_date)``, so all families of a
table share one sort. Row offsets equal day offsets because the series are
dense. Never apply these to the ledger itself: with ``keys=()`` the window
runs in one partition, which is right only for one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowcast.config import TARGETS, FeatureSpec
from flowcast.functions.arith import mean_of_positive, mean_of_present, ratio_floor_one, ratio_if_positive


def series_window(keys: tuple[str, ...] = ()) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("report_date") if keys else Window.orderBy("report_date")


def lag_columns(w: WindowSpec, spec: FeatureSpec = FeatureSpec(), offsets=None) -> list[Column]:
    """``{t}_lag_{n}``: the total n days earlier; NULL before the first day."""
    offsets = offsets or spec.lags
    return [F.lag(col, n).over(w).alias(f"{t}_lag_{n}") for t, col in TARGETS for n in offsets]


def frame_mean(col: str, w: WindowSpec, n: int) -> Column:
    frame = w.rowsBetween(-n, -1)
    total = F.sum(F.col(col)).over(frame).cast("double")
    count = F.count(F.col(col)).over(frame)
    return F.when(count > 0, total / count.cast("double"))


def rolling_columns(w: WindowSpec, spec: FeatureSpec = FeatureSpec(), targets=TARGETS) -> list[Column]:
    """Trailing means, population deviations and extremes of the n days before each day.

    The day itself is excluded; near the first day the frame is shorter, and
    on the first day it is empty, giving NULL.
    """
    out = []
    for t, col in targets:
        out += [frame_mean(col, w, n).alias(f"{t}_mean_{n}") for n in spec.mean_sizes]
        out += [F.stddev_pop(F.col(col)).over(w.rowsBetween(-n, -1)).alias(f"{t}_std_{n}") for n in spec.std_sizes]
        n = spec.extrema_size
        out += [
            F.max(F.col(col)).over(w.rowsBetween(-n, -1)).alias(f"{t}_max_{n}"),
            F.min(F.col(col)).over(w.rowsBetween(-n, -1)).alias(f"{t}_min_{n}"),
        ]
    return out


def weekday_mean(col: str, w: WindowSpec, spec: FeatureSpec = FeatureSpec()) -> Column:
    """Mean of the present same-weekday values one to four weeks back (zeros counted)."""
    return mean_of_present([F.lag(col, 7 * k).over(w) for k in range(1, spec.weekday_weeks + 1)])


def same_weekday_columns(w: WindowSpec, spec: FeatureSpec = FeatureSpec(), positive_only: bool = False) -> list[Column]:
    """The same weekday one to four weeks back, and the mean of those present (zeros counted).

    With ``positive_only`` the mean skips idle days, as a recursive forecast does.
    """
    mean = mean_of_positive if positive_only else mean_of_present
    out = []
    for t, col in TARGETS:
        back = [F.lag(col, 7 * k).over(w) for k in range(1, spec.weekday_weeks + 1)]
        out += [b.alias(f"{t}_weekday_{k}w") for k, b in enumerate(back, start=1)]
        out.append(mean(back).alias(f"{t}_weekday_mean"))
    return out


def trend_columns(w: WindowSpec, spec: FeatureSpec = FeatureSpec()) -> list[Column]:
    """Same-day change rates and purchase-to-redeem ratio (they use the day's own totals)."""
    out = []
    for t, col in TARGETS:
        for n in spec.change_offsets:
            prev = F.lag(col, n).over(w).cast("double")
            x = F.col(col).cast("double")
            out.append(F.when(prev > 0, (x - prev) / prev).otherwise(F.lit(0.0)).alias(f"{t}_change_{n}d"))
    out.append(ratio_if_positive("total_purchase", "total_redeem").alias("flow_ratio"))
    return out


def causal_trend_columns(w: WindowSpec) -> list[Column]:
    """Trend features from earlier days only: the forecast-time definitions.

    y1, y2, y7 are the totals 1, 2 and 7 days back (0 before the first day).
    """
    out = []
    ys = {}
    for t, col in TARGETS:
        y = {n: F.coalesce(F.lag(col, n).over(w).cast("double"), F.lit(0.0)) for n in (1, 2, 7)}
        ys[t] = y
        out.append(ratio_floor_one(y[1] - y[2], y[2]).alias(f"{t}_change_1d"))
        out.append(ratio_floor_one(y[1] - y[7], y[7]).alias(f"{t}_change_7d"))
    out.append(ratio_floor_one(ys["purchase"][1], ys["redeem"][1]).alias("flow_ratio"))
    return out


STRUCTURE_RATIOS = (
    ("direct_purchase_share", "direct_purchase", "total_purchase"),
    ("bank_purchase_share", "bank_purchase", "total_purchase"),
    ("consume_share", "consume", "total_redeem"),
    ("to_card_share", "transfer_to_card", "total_redeem"),
    ("to_wallet_share", "transfer_to_wallet", "total_redeem"),
    ("purchase_per_user", "total_purchase", "purchase_users"),
    ("redeem_per_user", "total_redeem", "redeem_users"),
    ("purchase_user_share", "purchase_users", "active_users"),
    ("redeem_user_share", "redeem_users", "active_users"),
)
STRUCTURE_RATIO_NAMES = tuple(name for name, _, _ in STRUCTURE_RATIOS)
CATEGORY_SUMS = ("category1", "category2", "category3", "category4")


def structure_columns() -> list[Column]:
    """Channel shares, amounts per user and participation rates of the same day."""
    ratios = [ratio_if_positive(num, den).alias(name) for name, num, den in STRUCTURE_RATIOS]
    return ratios + [F.col(c) for c in CATEGORY_SUMS]


def causal_structure_columns(w: WindowSpec) -> list[Column]:
    """The previous day's structure ratios; NULL on the first day."""
    return [F.lag(ratio_if_positive(num, den), 1).over(w).alias(name) for name, num, den in STRUCTURE_RATIOS]


