"""Named reports over one input folder; each takes ``(spark, data_dir)``.

Each report plans lazily from the raw feeds (see ``Inputs``) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.config import TARGETS
from flowcast.functions.dates import date_lit, utc_day
from flowcast.operators import audience, holders, holding, quality, reconcile, series, summaries
from flowcast.operators import forecast as fc
from flowcast.operators import scoring as sc
from flowcast.operators.asof import asof_join, market_features
from flowcast.operators.daily import daily_aggregates, densify
from flowcast.operators.dates import calendar_features, future_calendar as future_calendar_op
from flowcast.operators.features import MARKET_COLUMNS
from flowcast.operators.ingest import current_ledger, raw_day_between, stored_profiles, valid_ledger_rows, with_parsed_date
from flowcast.plans.context import Inputs
from flowcast.sources.calendar import date_spine
from flowcast.sources.schemas import MARKET_FEATURE_RATES, MARKET_FEATURE_YIELDS, RATE_COLUMNS, YIELD_COLUMNS
from flowcast.sources.store import reliable_checkpoint

# ---------------------------------------------------------------- series


def city_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily purchase and redemption series per city (NULL city is a series)."""
    return Inputs(spark, data_dir).city_daily()


def segment_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per (sex, star sign) segment of the stored profiles."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    rows = inp.ledger_with(("sex", "sign"))
    agg = daily_aggregates(rows, ("sex", "sign"), sums=("total_purchase", "total_redeem"), balance=False)
    dense = densify(agg.drop("purchase_users", "redeem_users"), p.start, p.cutoff, ("sex", "sign"))
    return dense.select("sex", "sign", "report_date", "total_purchase", "total_redeem", "active_users")


def city_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1 and 7 and the trailing 7-day mean per city series; values never cross cities."""
    daily = Inputs(spark, data_dir).city_daily()
    w = series.series_window(("city",))
    cols = []
    for t, col in TARGETS:
        cols += [F.lag(col, 1).over(w).alias(f"{t}_lag_1"), F.lag(col, 7).over(w).alias(f"{t}_lag_7"), series.frame_mean(col, w, 7).alias(f"{t}_mean_7")]
    return daily.select("city", "report_date", *cols)


def city_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: active days, idle days, the longest idle stretch and the first active day."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return summaries.idle_days(inp.city_daily(), ("city",), p.start, p.cutoff)


# ---------------------------------------------------------------- summaries


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return summaries.monthly_totals(inp.span_ledger(), inp.period.start, inp.period.cutoff)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_profile(Inputs(spark, data_dir).daily())


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return summaries.holiday_effect(inp.daily(), inp.raw("holidays"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_activity(Inputs(spark, data_dir).span_ledger())


def cumulative_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cumulative_net_flow(Inputs(spark, data_dir).daily())


def fund_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund's whole balance per day; users without a row that day count with their last known balance."""
    inp = Inputs(spark, data_dir)
    return summaries.balance_history(inp.span_ledger(), inp.period.start, inp.period.cutoff)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the month they first appear: how many stay active, and what they pay in and take out."""
    inp = Inputs(spark, data_dir)
    return summaries.cohort_retention(inp.span_ledger(), inp.period.cutoff)


def flow_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose purchases or redemptions leap above the preceding four weeks, and who moved most."""
    inp = Inputs(spark, data_dir)
    return summaries.flow_spikes(inp.span_ledger(), inp.period.start, inp.period.cutoff)


def city_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return summaries.city_user_counts(inp.profiles(), inp.current_ledger())


def sign_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sign_distribution(Inputs(spark, data_dir).profiles())


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day from every delivered row: repeated and restated rows name the same user, so no version is chosen."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    delivered = with_parsed_date(raw_day_between(inp.raw("ledger"), p.start, p.cutoff)).where(F.col("day").isNotNull())
    return summaries.approx_daily_users(delivered.select("user_id", F.col("day").alias("report_date")))


def approx_city_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_users_by(Inputs(spark, data_dir).ledger_with(("city",)), ("city",))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_monthly_quantiles(Inputs(spark, data_dir).span_ledger())


# ---------------------------------------------------------------- quality


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and stored row counts of every feed and base table."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    stored = {
        "ledger": current_ledger(inp.raw("ledger")),
        "profiles": stored_profiles(inp.raw("profiles")),
        "fund_yields": inp.fund_yields(),
        "interbank_rates": inp.interbank_rates(),
        "holidays": inp.holidays(),
    }
    parts = [_count_pair(inp.raw(name), df, name) for name, df in stored.items()]
    spine = date_spine(spark, p.start, p.spine_end).agg(F.count(F.lit(1)).alias("n"))
    parts.append(spine.select(F.lit("spine").alias("table_name"), F.col("n").alias("raw_rows"), F.col("n").alias("stored_rows")))
    return reduce(DataFrame.unionByName, parts)


def _count_pair(raw: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    both = raw.select(F.lit(1).alias("r"), F.lit(0).alias("s")).unionByName(stored.select(F.lit(0).alias("r"), F.lit(1).alias("s")))
    return both.agg(F.sum("r").cast("long").alias("raw_rows"), F.sum("s").cast("long").alias("stored_rows")).select(
        F.lit(name).alias("table_name"), "raw_rows", "stored_rows"
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    parts = [quality.first_last_dates(inp.raw(n), n) for n in ("ledger", "fund_yields", "interbank_rates")]
    return reduce(DataFrame.unionByName, parts)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(Inputs(spark, data_dir).raw("ledger"))


def ledger_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_key_violations(Inputs(spark, data_dir).raw("ledger"))


def profile_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_key_violations(Inputs(spark, data_dir).raw("profiles"))


def market_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.market_key_violations(inp.raw("fund_yields"), "fund_yields", YIELD_COLUMNS).unionByName(
        quality.market_key_violations(inp.raw("interbank_rates"), "interbank_rates", RATE_COLUMNS)
    )


def ledger_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.component_violations(Inputs(spark, data_dir).current_ledger())


def balance_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_identity_violations(Inputs(spark, data_dir).current_ledger())


def balance_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_continuity_breaks(Inputs(spark, data_dir).span_ledger())


def orphan_ledger_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.orphan_users(inp.current_ledger(), inp.raw("profiles"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.late_arrivals(inp.raw("ledger"), inp.period.start, inp.period.cutoff)


def ledger_restatement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatements(Inputs(spark, data_dir).raw("ledger"))


def daily_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's totals as they stood 1, 7, 30 and 60 days later: how incomplete recent days are."""
    inp = Inputs(spark, data_dir)
    return quality.totals_as_known(inp.raw("ledger"), inp.period.start, inp.period.cutoff)


# ---------------------------------------------------------------- scoring


def _validation_daily(inp: Inputs) -> DataFrame:
    """Daily totals with the lag, rolling and same-weekday predictors, validation days only."""
    w = series.series_window()
    spec = inp.settings.features
    feats = inp.daily().select(
        "report_date",
        "total_purchase",
        "total_redeem",
        *series.lag_columns(w, spec, offsets=(1, 7)),
        *[series.frame_mean(c, w, 7).alias(f"{t}_mean_7") for t, c in TARGETS],
        *[series.weekday_mean(c, w, spec).alias(f"{t}_weekday_mean") for t, c in TARGETS],
    )
    p = inp.period
    return sc.validation_rows(feats, p.valid_start, p.cutoff)


BASELINES = {
    "lag_1": ("purchase_lag_1", "redeem_lag_1"),
    "lag_7": ("purchase_lag_7", "redeem_lag_7"),
    "mean_7": ("purchase_mean_7", "redeem_mean_7"),
    "weekday_mean": ("purchase_weekday_mean", "redeem_weekday_mean"),
}


def daily_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day tolerance score of the same-weekday-last-week predictor over the validation month."""
    inp = Inputs(spark, data_dir)
    rows = _validation_daily(inp)
    return sc.daily_errors(rows, {"purchase": "purchase_lag_7", "redeem": "redeem_lag_7"}, inp.settings.score)


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sc.model_scores(_validation_daily(inp), BASELINES, inp.settings.score)


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend grid over lag_7, mean_7 and lag_1, with the best triple marked."""
    inp = Inputs(spark, data_dir)
    out = sc.blend_search(_validation_daily(inp), BASELINES["lag_7"], BASELINES["mean_7"], BASELINES["lag_1"], inp.settings.score)
    return out.drop("idx")


def city_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-weekday-last-week score per city series over the validation month."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    w = series.series_window(("city",))
    lagged = inp.city_daily().select(
        "city", "report_date", "total_purchase", "total_redeem", *[F.lag(c, 7).over(w).alias(f"{t}_lag_7") for t, c in TARGETS]
    )
    rows = sc.validation_rows(lagged, p.valid_start, p.cutoff)
    scores = sc.model_scores(rows, {"lag_7": BASELINES["lag_7"]}, inp.settings.score, keys=("city",))
    return scores.select("city", "purchase_score", "redeem_score", "total_score")


# ---------------------------------------------------------------- forecasting


def history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.period
    return fc.history_state(inp.daily(), p.cutoff, inp.settings.features.history_depth)


def carry_forward_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market and structure columns of the last observed day, held fixed over the horizon."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    dates = date_spine(spark, p.start, p.spine_end)
    market = market_features(dates, inp.fund_yields(), inp.interbank_rates(), MARKET_FEATURE_YIELDS, MARKET_FEATURE_RATES)
    structure = inp.daily().select("report_date", *series.structure_columns())
    last = fc.carry_forward(market.join(structure, "report_date"), MARKET_COLUMNS + series.STRUCTURE_RATIO_NAMES + series.CATEGORY_SUMS, p.cutoff)
    return last


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.period
    return future_calendar_op(spark, inp.holidays(), p.forecast_start, p.horizon, inp.settings.features.paydays)


def forecast_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 history-based features of the first forecast day, one row per feature."""
    state = history_state(spark, data_dir)
    feats = fc.history_features(F.col("purchase_history"), F.col("redeem_history"))
    pairs = F.array(*[F.struct(F.lit(k).alias("feature"), v.cast("double").alias("value")) for k, v in feats.items()])
    return state.select(F.explode(pairs).alias("f")).select("f.feature", "f.value")


def recursive_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.period
    return fc.seasonal_forecast(history_state(spark, data_dir), p.forecast_start, p.horizon)


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day forecast with the range that holds 90% of the rule's past errors."""
    inp = Inputs(spark, data_dir)
    return fc.seasonal_bands(inp.daily(), inp.period.cutoff, inp.period.horizon, inp.settings.features.history_depth)


# Fixed coefficients of the linear recursion, on forecast-time features.
LINEAR_COEFFICIENTS = {
    "purchase": {"purchase_lag_1": 0.2, "purchase_lag_2": -0.2, "purchase_lag_7": 0.5, "purchase_mean_7": 0.5},
    "redeem": {"redeem_lag_1": 0.2, "redeem_lag_2": -0.2, "redeem_lag_7": 0.5, "redeem_mean_7": 0.5, "flow_ratio": 1000.0},
}


def recursive_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.period
    return fc.linear_forecast(history_state(spark, data_dir), LINEAR_COEFFICIENTS, p.forecast_start, p.horizon)


def city_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city series forecast 30 days ahead at once by the same-weekday rule."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    state = fc.history_state(inp.city_daily(), p.cutoff, inp.settings.features.history_depth, keys=("city",))
    return fc.seasonal_forecast(state, p.forecast_start, p.horizon, keys=("city",))


def export_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal forecast in submission form, also written as one CSV file with a BOM."""
    from flowcast.sources.export import write_forecast_csv

    inp = Inputs(spark, data_dir)
    formatted = fc.format_forecast(recursive_seasonal_forecast(spark, data_dir))
    write_forecast_csv(formatted, inp.store().path("forecast_csv"))
    return formatted


def forecast_vs_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.period
    last = sc.validation_rows(inp.daily(), p.valid_start, p.cutoff)
    return sc.mean_days(last, fc.format_forecast(recursive_seasonal_forecast(spark, data_dir)))


def seasonal_backtest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the validation month from the day before it and score it against actuals."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    daily = inp.daily()
    cutoff = p.valid_start - dt.timedelta(days=1)
    horizon = (p.cutoff - p.valid_start).days + 1
    state = fc.history_state(daily, cutoff, inp.settings.features.history_depth)
    fcst = fc.seasonal_forecast(state, p.valid_start, horizon)
    actual = sc.validation_rows(daily, p.valid_start, p.cutoff).select("report_date", "total_purchase", "total_redeem")
    joined = actual.join(fcst, "report_date", "left")
    scores = sc.model_scores(joined, {"seasonal": ("purchase", "redeem")}, inp.settings.score)
    return scores.select("purchase_score", "redeem_score", "total_score")


def active_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users that each city kept, won and lost from month to month, from stored daily summaries."""
    inp = Inputs(spark, data_dir)
    source = inp.fingerprint(("ledger", "profiles"))
    stored = inp.store().read_fresh("daily_users", source)
    if stored is None:
        stored = inp.store().write(audience.daily_users(inp.ledger_with(("city",)), ("city",)), "daily_users", source=source)
    months = audience.users_by(F.trunc("report_date", "month"), stored, ("city",))
    changes = audience.user_changes(months, F.add_months("period", 1), ("city",))
    p = inp.period
    return changes.where(F.col("period").between(date_lit(p.warmup_end), date_lit(p.cutoff))).withColumnRenamed("period", "month")


def reconciled_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """City forecasts that add up to the fund's; the least reliable series move most."""
    inp = Inputs(spark, data_dir)
    p, depth = inp.period, inp.settings.features.history_depth
    eve = p.valid_start - dt.timedelta(days=1)

    def by_target(df: DataFrame, columns: dict[str, str], keys: tuple[str, ...]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(c).cast("double").alias("amount")) for t, c in columns.items()])
        return df.select(*keys, "report_date", F.inline(pairs))

    def own_forecasts(daily: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        daily = reliable_checkpoint(daily.select(*keys, "report_date", *[c for _, c in TARGETS]))
        same = {t: t for t, _ in TARGETS}
        past = by_target(fc.seasonal_forecast(fc.history_state(daily, eve, depth, keys), p.valid_start, (p.cutoff - eve).days, keys), same, keys)
        errors = reconcile.squared_error(past, by_target(daily, dict(TARGETS), keys), keys)
        ahead = by_target(fc.seasonal_forecast(fc.history_state(daily, p.cutoff, depth, keys), p.forecast_start, p.horizon, keys), same, keys)
        on = F.col("x.target") == F.col("e.target")
        for k in keys:
            on &= F.col(f"x.{k}").eqNullSafe(F.col(f"e.{k}"))
        return ahead.alias("x").join(errors.alias("e"), on).select("x.*", "e.uncertainty")

    both = reconcile.reconciled(own_forecasts(inp.city_daily(), ("city",)), own_forecasts(inp.daily(), ()), ("city",))
    return both.withColumnsRenamed({"amount": "own_forecast", "whole_forecast": "fund_forecast"})


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each month's end, how much of the customers' money the largest holders own."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return holders.concentration(reliable_checkpoint(holders.month_end_balances(inp.span_ledger(), p.cutoff)), p.start, p.cutoff)


def yield_credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yield credited to each user against what the published fund yield grants."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return summaries.yield_credits(inp.span_ledger(), asof_join(date_spine(spark, p.start, p.cutoff), inp.fund_yields(), ("yield_per_10k",)))


def monthly_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books each month's flows once, and late or restated amounts as corrections in the next close.

    A month closes on the second of the next, at 00:00 UTC. Bookings are stored
    per close; closes that are stored already are left as they are.
    """
    inp = Inputs(spark, data_dir)
    p, store = inp.period, inp.store()
    rows = valid_ledger_rows(raw_day_between(inp.raw("ledger"), p.start, p.cutoff)).where(F.col("report_date").between(date_lit(p.start), date_lit(p.cutoff)))
    closed_by = F.trunc(F.date_sub(utc_day("loaded_at"), 1), "month")
    bookings = summaries.monthly_bookings(rows.withColumn("close_month", closed_by), p.start)
    books = f"books_{hashlib.sha1(inp.fingerprint(('ledger',)).encode()).hexdigest()[:12]}"
    if store.has_partitioned(books):
        bookings = bookings.join(F.broadcast(store.read_partitioned(books).select("close_month").distinct()), "close_month", "left_anti")
    store.overwrite_partitions(bookings.coalesce(1), books, ("close_month",))
    return store.read_partitioned(books).select("close_month", "business_month", "booked_purchase", "booked_redeem")


def money_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each month's purchases stay in the fund, oldest money first."""
    return holding.holding_times(Inputs(spark, data_dir).span_ledger())
