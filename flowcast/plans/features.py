"""The feature job and its per-family tables.

``build_daily_table`` and ``feature_job`` store their results; the family
functions return one family each for the fund-wide series, keyed by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import features as feat
from flowcast.operators import series
from flowcast.operators.asof import market_features
from flowcast.operators.dates import calendar_features, holiday_features
from flowcast.plans.context import Inputs
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import MARKET_FEATURE_RATES, MARKET_FEATURE_YIELDS
from flowcast.sources.store import Store


def build_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free fund-wide daily totals of the current ledger, stored."""
    inp = Inputs(spark, data_dir)
    return inp.store().write(inp.daily(), "daily")


def _family(inp: Inputs, cols) -> DataFrame:
    return inp.daily().select("report_date", *cols)


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten calendar columns of every spine date."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return calendar_features(date_spine(spark, p.start, p.spine_end), inp.settings.features.paydays)


def holiday_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag and distances to the next and previous holiday for every spine date."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return holiday_features(date_spine(spark, p.start, p.spine_end), inp.raw("holidays"))


def lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.lag_columns(series.series_window(), inp.settings.features))


def rolling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.rolling_columns(series.series_window(), inp.settings.features))


def same_weekday_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.same_weekday_columns(series.series_window(), inp.settings.features))


def market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fund yields and interbank rates known on each spine date."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    dates = date_spine(spark, p.start, p.spine_end)
    return market_features(dates, inp.fund_yields(), inp.interbank_rates(), MARKET_FEATURE_YIELDS, MARKET_FEATURE_RATES)


def structure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.structure_columns())


def trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.trend_columns(series.series_window(), inp.settings.features))


def causal_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.causal_trend_columns(series.series_window()))


def causal_structure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _family(inp, series.causal_structure_columns(series.series_window()))


def date_level_table(inp: Inputs) -> DataFrame:
    p = inp.period
    return feat.date_features(
        inp.spark, inp.raw("holidays"), inp.fund_yields(), inp.interbank_rates(), p.start, p.spine_end, inp.settings.features
    )


def wide_table(inp: Inputs, daily: DataFrame | None = None, causal: bool = False) -> DataFrame:
    daily = inp.daily() if daily is None else daily
    return feat.feature_table(daily, date_level_table(inp), (), inp.settings.features, causal)


FEATURE_FEEDS = ("ledger", "holidays", "fund_yields", "interbank_rates")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 80-column daily training table."""
    inp = Inputs(spark, data_dir)
    return inp.store().write(wide_table(inp), "features", source=inp.fingerprint(FEATURE_FEEDS))


def stored_features(inp: Inputs, causal: bool = False) -> DataFrame:
    """The stored feature table, or its leak-free form, if it was built from the current feeds; otherwise it is rebuilt."""
    source, table = inp.fingerprint(FEATURE_FEEDS), "causal_features" if causal else "features"
    stored = inp.store().read_fresh(table, source)
    return stored if stored is not None else inp.store().write(wide_table(inp, causal=causal), table, source=source)


def audit(features: DataFrame) -> DataFrame:
    """Row count, NULL 7-day purchase lags, column count and date range of a wide table."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("purchase_lag_7").isNull()).alias("null_purchase_lag_7"),
        F.lit(len(features.columns)).cast("int").alias("columns"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest ``n`` days of the stored feature table: date, labels, first lags and day flags."""
    stored = stored_features(Inputs(spark, data_dir))
    cols = ["report_date", "total_purchase", "total_redeem", "purchase_lag_1", "redeem_lag_1", "is_weekend", "is_holiday"]
    return stored.select(*cols).orderBy("report_date").limit(n)


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stored feature table (rebuilt first when missing or made from other feeds)."""
    return audit(stored_features(Inputs(spark, data_dir)))


def feature_job(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """The whole feature entry point.

    Rolls up the current ledger into the stored daily table, derives and
    stores each feature family from it, stores the wide table and returns its
    audit. Later families read the stored daily table, so the roll-up runs
    once.
    """
    inp = Inputs(spark, data_dir)
    store = store or inp.store()
    daily = store.write(inp.daily(), "daily")
    spec = inp.settings.features
    w = series.series_window()
    p = inp.period
    dates = date_spine(spark, p.start, p.spine_end)
    families = {
        "calendar_features": calendar_features(dates, spec.paydays),
        "holiday_features": holiday_features(dates, inp.raw("holidays")),
        "lag_features": daily.select("report_date", *series.lag_columns(w, spec)),
        "rolling_features": daily.select("report_date", *series.rolling_columns(w, spec)),
        "same_weekday_features": daily.select("report_date", *series.same_weekday_columns(w, spec)),
        "market_features": market_features(dates, inp.fund_yields(), inp.interbank_rates(), MARKET_FEATURE_YIELDS, MARKET_FEATURE_RATES),
        "structure_features": daily.select("report_date", *series.structure_columns()),
        "trend_features": daily.select("report_date", *series.trend_columns(w, spec)),
    }
    stored = {name: store.write(df, name) for name, df in families.items()}
    date_level = (
        stored["calendar_features"].join(stored["holiday_features"], "report_date").join(stored["market_features"], "report_date")
    )
    per_series = (
        daily.select("report_date", *feat.LABELS)
        .join(stored["lag_features"], "report_date")
        .join(stored["rolling_features"], "report_date")
        .join(stored["same_weekday_features"], "report_date")
        .join(stored["structure_features"], "report_date")
        .join(stored["trend_features"], "report_date")
    )
    wide = per_series.join(F.broadcast(date_level), "report_date").select(*feat.WIDE_COLUMNS)
    return audit(store.write(wide, "features", source=inp.fingerprint(FEATURE_FEEDS)))
