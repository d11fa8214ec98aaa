"""The modelling job: split, standardise, fit, blend, refit and forecast.

Training reads the stored feature table, and builds it only when a feed has
changed since. Boosted models train until 100 rounds bring no gain, at most 2000.
The models of the forecast are stored with their blend weights, so reports and
later runs that need the same ones load them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.config import TARGETS, Period
from flowcast.functions.arith import col_of
from flowcast.functions.dates import date_lit
from flowcast.functions.scoring import daily_score
from flowcast.operators import features as feat
from flowcast.operators import forecast as fc
from flowcast.operators import models as M
from flowcast.operators import own_models as own
from flowcast.operators import propensity
from flowcast.operators import scoring as sc
from flowcast.operators.daily import daily_aggregates, densify
from flowcast.operators.dates import future_calendar
from flowcast.plans.bundles import bundle_rows, model_value, models_by_name
from flowcast.plans.context import Inputs
from flowcast.plans.features import FEATURE_FEEDS, date_level_table, stored_features, wide_table
from flowcast.sources.calendar import date_spine
from flowcast.sources.export import write_forecast_csv
from flowcast.sources.schemas import DAILY_SUM_COLUMNS
from flowcast.sources.store import reliable_checkpoint
from flowcast.parallel import in_parallel

BUDGET = M.RoundBudget()  # up to 2000 rounds, stopping after 100 without gain
BLEND_MODELS = ("boosted_a", "boosted_b", "ridge")
#: Features made of amounts, which the forecasting models see on a log scale.
LOGGED = tuple(c for family in ("lag", "rolling", "same_weekday", "structure", "trend") for c in feat.FAMILIES[family])


def on_log_scale(x: str | Column) -> Column:
    """asinh, which is 0 at 0 and ln(2x) for large x; ``sinh`` undoes it.

    Amounts and their ratios are hardly ever negative, and Spark's asinh is
    infinite far below zero, so it stops at -1000.
    """
    return F.asinh(F.greatest(col_of(x).cast("double"), F.lit(-1000.0)))


def _labelled(inp: Inputs) -> DataFrame:
    p = inp.period
    return M.split_by_date(stored_features(inp), p.warmup_end, p.valid_start)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling dates after the warm-up month, each marked 'train' or 'valid' by date."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    split = M.split_by_date(inp.daily(), p.warmup_end, p.valid_start)
    return split.select("report_date", "split", "total_purchase", "total_redeem")


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and feature: training mean and population scale (1 when 0), NULL as 0."""
    inp = Inputs(spark, data_dir)
    train = _labelled(inp).where(F.col("split") == "train")
    all_features = sorted({f for t, _ in TARGETS for f in feat.target_features(t)}, key=feat.WIDE_COLUMNS.index)
    aggs = []
    for c in all_features:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = train.agg(*aggs)
    rows = [
        F.struct(
            F.lit(t).alias("target"),
            F.lit(c).alias("feature"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"),
        )
        for t, _ in TARGETS
        for c in feat.target_features(t)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _ridge_models(inp: Inputs):
    labelled = _labelled(inp)
    train = labelled.where(F.col("split") == "train")

    def fit(t: str, label: str):
        fs = feat.target_features(t)
        stats = M.standardization_stats(train, fs)
        z = M.standardized(train, stats).withColumn(label, F.col(label).cast("double"))
        return fs, stats, M.fit_ridge(z, label)

    return labelled, in_parallel({t: (lambda t=t, label=label: fit(t, label)) for t, label in TARGETS})


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients per target on the standardised scale, intercept included."""
    inp = Inputs(spark, data_dir)
    _, fitted = _ridge_models(inp)
    rows = []
    for t, (fs, _, model) in fitted.items():
        rows.append((t, "intercept", float(model.intercept)))
        rows += [(t, f, float(c)) for f, c in zip(fs, model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "target string, feature string, coefficient double")


def ridge_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training R squared and validation tolerance score of each target's ridge model."""
    inp = Inputs(spark, data_dir)
    labelled, fitted = _ridge_models(inp)
    parts = []
    is_train = F.col("split") == "train"
    for t, label in TARGETS:
        _, stats, model = fitted[t]
        scored = model.copy().setPredictionCol("p").transform(M.standardized(labelled, stats))
        rows = scored.select("split", F.col(label).cast("double").alias("y"), "p")
        mean_y = rows.where(is_train).agg(F.avg("y")).first()[0]
        parts.append(
            rows.agg(
                F.lit(t).alias("target"),
                (
                    F.lit(1.0)
                    - F.sum(F.when(is_train, (F.col("y") - F.col("p")) ** 2))
                    / F.sum(F.when(is_train, (F.col("y") - F.lit(mean_y)) ** 2))
                ).alias("r2_train"),
                F.sum(F.when(~is_train, daily_score(F.col("y"), F.col("p"), inp.settings.score))).alias("score_valid"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fit_split(labelled: DataFrame, budget: M.RoundBudget = BUDGET, presets=(M.PRESET_A, M.PRESET_B)) -> dict[str, M.TargetModels]:
    """The models of both targets, fitted on the training days and stopped by the validation days."""
    valid = F.col("split") == "valid"
    return in_parallel({t: (lambda t=t, label=label: M.fit_target(labelled, t, label, feat.target_features(t), budget, presets, valid)) for t, label in TARGETS})


def on_model_scale(features: DataFrame, period: Period) -> DataFrame:
    """Modelling days up to ``period.cutoff``, each in its split, with amounts on a log scale."""
    days = M.split_by_date(features.where(F.col("report_date") <= date_lit(period.cutoff)), period.warmup_end, period.valid_start)
    return days.withColumns({c: on_log_scale(c) for c in LOGGED + feat.LABELS})


def in_amounts(predicted: DataFrame) -> DataFrame:
    """Labels and predictions back as amounts."""
    return predicted.withColumns({c: F.sinh(c) for c in feat.LABELS + tuple(f"{t}_{m}" for t, _ in TARGETS for m in BLEND_MODELS)})


def fit_models(inp: Inputs, budget: M.RoundBudget = BUDGET, presets=(M.PRESET_A, M.PRESET_B)) -> tuple[DataFrame, dict[str, M.TargetModels]]:
    """Models of the stored features that are known before each day, and the rows that they were fitted on."""
    labelled = reliable_checkpoint(on_model_scale(stored_features(inp, causal=True), inp.period))
    return labelled, fit_split(labelled, budget, presets)


def _curve_rows(spark, models: dict[str, M.TargetModels]) -> DataFrame:
    rows = [
        (t, name, i, error, i == len(model.trees))
        for t, tm in models.items()
        for name, model in tm.boosted.items()
        for i, error in enumerate(model.errors, start=1)
    ]
    return spark.createDataFrame(rows, "target string, model string, round int, valid_error double, chosen boolean")


def _boosted_report(spark: SparkSession, data_dir: str, preset: M.BoostPreset) -> DataFrame:
    inp = Inputs(spark, data_dir)
    labelled, models = fit_models(inp, presets=(preset,))
    valid = labelled.where(F.col("split") == "valid")
    parts = []
    for t, label in TARGETS:
        model = models[t].boosted[preset.name]
        scored = models[t].predict(valid)
        p = F.col(f"{t}_{preset.name}")
        parts.append(
            scored.agg(
                F.lit(t).alias("target"),
                F.lit(preset.name).alias("model"),
                F.lit(len(model.errors)).alias("rounds_trained"),
                F.lit(len(model.trees)).alias("best_round"),
                F.lit(min(model.errors)).alias("best_valid_error"),
                F.sum(daily_score(F.sinh(label), F.sinh(p), inp.settings.score)).alias("valid_score"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def boosted_trees_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, preset a, per target: rounds trained, round kept, validation error and score."""
    return _boosted_report(spark, data_dir, M.PRESET_A)


def boosted_trees_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, preset b (row and column sampling), per target."""
    return _boosted_report(spark, data_dir, M.PRESET_B)


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error curve of every tree model with the round early stopping keeps."""
    inp = Inputs(spark, data_dir)
    _, models = fit_models(inp)
    return _curve_rows(spark, models)


def _validation_predictions(labelled: DataFrame, models: dict[str, M.TargetModels]) -> DataFrame:
    valid = labelled.where(F.col("split") == "valid")
    out = valid
    for t, _ in TARGETS:
        out = models[t].predict(out)
    return in_amounts(out)


def choose_blend(preds: DataFrame, inp: Inputs) -> tuple[tuple[float, float, float], DataFrame]:
    cols = [(f"purchase_{m}", f"redeem_{m}") for m in BLEND_MODELS]
    table = sc.blend_search(preds, *cols, spec=inp.settings.score)
    best = table.where("chosen").select("w1", "w2", "w3").first()
    return (best["w1"], best["w2"], best["w3"]), table


def refit(labelled: DataFrame, models: dict[str, M.TargetModels], budget: M.RoundBudget = BUDGET) -> dict[str, M.TargetModels]:
    """All models again on training plus validation days, with the chosen round counts."""
    rounds = {t: {name: len(model.trees) for name, model in models[t].boosted.items()} for t, _ in TARGETS}
    return in_parallel({t: (lambda t=t, label=label: M.fit_target(labelled, t, label, feat.target_features(t), budget, rounds=rounds[t])) for t, label in TARGETS})


def model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (target, model): the round count used and the refit's fit on all modelling days."""
    inp = Inputs(spark, data_dir)
    labelled, models = fit_models(inp)
    final = refit(labelled, models)
    parts = []
    for t, label in TARGETS:
        scored = final[t].predict(labelled)
        for m in BLEND_MODELS:
            parts.append(
                scored.agg(
                    F.lit(t).alias("target"),
                    F.lit(m).alias("model"),
                    F.lit(len(final[t].boosted[m].trees) if m in final[t].boosted else 0).alias("rounds"),
                    F.count(F.lit(1)).alias("rows"),
                    F.sum(daily_score(F.sinh(label), F.sinh(f"{t}_{m}"), inp.settings.score)).alias("fit_score"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ forecasting with models


def forecast_with_models(inp: Inputs, observed: DataFrame, bundle: DataFrame, p: Period, keys: tuple[str, ...] = ()) -> DataFrame:
    """Recursive forecast by the blended models of a stored ``bundle``, which learned on a log scale.

    Each series is one row with both histories, the models and its frozen market
    and structure values, and advances through all days in one projection. A day's
    forecast is at least 0 and at most twice the greatest day of its series.
    """
    spec = inp.settings.features
    caps = tuple(f"{t}_cap" for t, _ in TARGETS)
    frozen = feat.MARKET_COLUMNS + feat.STRUCTURE_COLUMNS
    # Series are short: one row per day.
    whole = Window.partitionBy(*keys)
    observed = observed.withColumns({f"{t}_cap": 2 * F.max(label).over(whole).cast("double") for t, label in TARGETS})
    state = fc.history_state(observed, p.cutoff, spec.history_depth, keys, carry=frozen + caps)
    state = state.withColumns({c: on_log_scale(c) for c in feat.STRUCTURE_COLUMNS})
    dated = feat.CALENDAR_COLUMNS + feat.HOLIDAY_COLUMNS
    horizon = future_calendar(inp.spark, inp.holidays(), p.forecast_start, p.horizon, spec.paydays)
    days = horizon.agg(F.array_sort(F.collect_list(F.struct("report_date", *dated))).alias("days"))
    # The models and the calendar are one row each.
    state = reliable_checkpoint(state.crossJoin(F.broadcast(models_by_name(bundle))).crossJoin(F.broadcast(days)))

    def step(purchases: Column, redemptions: Column, day: Column) -> dict[str, Column]:
        known = {c: F.col(c) for c in frozen} | {c: day[c] for c in dated}
        known |= {k: on_log_scale(v) for k, v in fc.history_features(purchases, redemptions, spec).items()}

        def blended(target: str, x: Column) -> Column:
            models = [F.col("models")[f"{target}_{m}"] for m in BLEND_MODELS]
            return sum((m["blend_weight"] * F.sinh(model_value(m, x)) for m in models), F.lit(0.0))

        out = {}
        for t, _ in TARGETS:
            x = F.array(*[F.coalesce(known[f].cast("double"), F.lit(0.0)) for f in feat.target_features(t)])
            out[t] = F.least(F.greatest(fc.with_once(x, lambda v: blended(t, v)), F.lit(0.0)), f"{t}_cap")
        return out

    advanced = state.select(*keys, fc.advance_days(step).alias("done"))
    return fc.explode_forecast(advanced, F.col("done"), p.forecast_start, p.horizon, keys)


def train_bundle(inp: Inputs, daily: DataFrame, period: Period, budget: M.RoundBudget = BUDGET) -> DataFrame:
    """The forecasting models and their blend weights as a table. They saw nothing after ``period.cutoff``.

    Models learn from features that are known before the day, as a recursive
    forecast has no others, and on a log scale, so a few extreme days can't
    drive the recursion away from the history. The days from
    ``period.valid_start`` on choose round counts and blend weights; the refit
    then learns from them too.
    """
    logged = reliable_checkpoint(on_model_scale(wide_table(inp, daily, causal=True), period))
    models = fit_split(logged, budget)
    weights, _ = choose_blend(_validation_predictions(logged, models), inp)
    return bundle_rows(inp.spark, refit(logged, models, budget), dict(zip(BLEND_MODELS, weights)))


def stored_bundle(inp: Inputs, daily: DataFrame, period: Period, budget: M.RoundBudget = BUDGET) -> DataFrame:
    """The stored models of a period if they were trained on the current feeds; otherwise they are trained and stored."""
    feeds = inp.fingerprint(FEATURE_FEEDS)
    source = f"{feeds}+{period}+{budget}" if feeds else ""
    table = f"models_{period.cutoff:%Y%m%d}"
    stored = inp.store().read_fresh(table, source)
    if stored is not None:
        return stored
    return inp.store().write(train_bundle(inp, daily, period, budget), table, source=source)


def bundle_forecast(inp: Inputs, daily: DataFrame, bundle: DataFrame, period: Period) -> DataFrame:
    """The days after ``period.cutoff``, forecast from the daily totals up to then."""
    # In this form of the table, structure columns hold the last known day's own values.
    observed = wide_table(inp, daily).where(F.col("report_date") <= date_lit(period.cutoff))
    return forecast_with_models(inp, observed, bundle, period)


def learned_forecast(inp: Inputs, period: Period, budget: M.RoundBudget = BUDGET) -> DataFrame:
    """The days after ``period.cutoff``, forecast by the blended models of that period."""
    daily = reliable_checkpoint(inp.daily())
    return bundle_forecast(inp, daily, stored_bundle(inp, daily, period, budget), period)


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job; returns the exported 30-day forecast in whole amounts."""
    inp = Inputs(spark, data_dir)
    formatted = reliable_checkpoint(fc.format_forecast(learned_forecast(inp, inp.period)))
    write_forecast_csv(formatted, inp.store().path("model_forecast_csv"))
    return formatted


def learned_forecast_vs_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: the mean day of the last observed month and of the learned forecast."""
    inp = Inputs(spark, data_dir)
    p = inp.period
    return sc.mean_days(sc.validation_rows(inp.daily(), p.valid_start, p.cutoff), train_and_forecast(spark, data_dir))


def blend_backtest(spark: SparkSession, data_dir: str, budget: M.RoundBudget = BUDGET) -> DataFrame:
    """Honest accuracy of the blended models: the last month forecast from the day before it, against what happened.

    The modelling job moved back by a month: the month before the forecast one
    chooses round counts and blend weights.
    """
    inp = Inputs(spark, data_dir)
    p = inp.period
    cutoff = p.valid_start - dt.timedelta(days=1)
    earlier = replace(p, valid_start=cutoff.replace(day=1), cutoff=cutoff, horizon=(p.cutoff - cutoff).days)
    forecast = learned_forecast(inp, earlier, budget)
    actual = sc.validation_rows(inp.daily(), p.valid_start, p.cutoff).select("report_date", *feat.LABELS)
    errors = sc.daily_errors(actual.join(forecast, "report_date"), {t: t for t, _ in TARGETS}, inp.settings.score)
    return errors.withColumn("actual", F.col("actual").cast("double"))


# ------------------------------------------------------------------ many series


def city_daily_full(inp: Inputs) -> DataFrame:
    """Every daily column per city series (NULL city is a series)."""
    p = inp.period
    agg = daily_aggregates(inp.ledger_with(("city",)), ("city",), sums=DAILY_SUM_COLUMNS, balance=True)
    return densify(agg, p.start, p.cutoff, ("city",))


def city_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80-column feature table of every city series, built in one pass."""
    inp = Inputs(spark, data_dir)
    return feat.feature_table(city_daily_full(inp), date_level_table(inp), ("city",), inp.settings.features)


def history_ridge(labelled: DataFrame, spec, alpha: float = M.RIDGE_ALPHA) -> dict[str, dict[str, float]]:
    """Ridge coefficients, on the raw feature scale, over the history-based features only.

    Those are the features a recursive forecast can rebuild from its own
    output, so the fitted model can be folded into the recursion.
    """
    hist_features = list(fc.history_features(F.col("a"), F.col("b"), spec).keys())
    coefficients = {}
    for t, label in TARGETS:
        fs = [f for f in feat.target_features(t) if f in hist_features]
        stats = M.standardization_stats(labelled, fs)
        model = M.fit_ridge(M.standardized(labelled, stats).withColumn(label, F.col(label).cast("double")), label, alpha)
        coefficients[t] = M.raw_scale_coefficients(model, stats)
    return coefficients


def global_model_many_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge model per target across all city series; every city forecast 30 days ahead.

    Training uses the causal feature table (no same-day columns), so the
    forecast-time features match what the model saw. The linear model is
    folded into the recursion itself: each city advances through all 30
    days inside one projection.
    """
    inp = Inputs(spark, data_dir)
    p = inp.period
    spec = inp.settings.features
    daily = city_daily_full(inp)
    wide = reliable_checkpoint(feat.feature_table(daily, date_level_table(inp), ("city",), spec, causal=True))
    labelled = M.split_by_date(wide, p.warmup_end, p.valid_start)
    coefficients = history_ridge(labelled, spec)
    state = fc.history_state(daily, p.cutoff, spec.history_depth, ("city",))
    return fc.linear_forecast(state, coefficients, p.forecast_start, p.horizon, ("city",), spec)


def _own_models(inp: Inputs, daily: DataFrame, cutoffs: list[dt.date], keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Past totals of each series, its own linear models at each cutoff, and their forecasts of the month after it."""
    p, spec = inp.period, inp.settings.features
    dated = own.dated_features(date_spine(inp.spark, p.start, p.spine_end), inp.holidays(), spec.paydays)
    past = reliable_checkpoint(own.histories(daily, keys, spec.history_depth))
    models = reliable_checkpoint(own.fit_series(past, dated, p.warmup_end, cutoffs, keys, M.RIDGE_ALPHA, spec))
    return past, models, own.own_forecasts(past, models, dated, keys, spec)


def rolling_origin_backtest(spark: SparkSession, data_dir: str, months: int = 10) -> DataFrame:
    """Scores of the last ``months`` observed months, each forecast from its eve by a linear model fitted then and by the seasonal rule."""
    inp = Inputs(spark, data_dir)
    cutoffs = propensity.month_ends(inp.period.valid_start - dt.timedelta(days=1), months)
    daily = inp.daily()
    past, _, ridge = _own_models(inp, daily, cutoffs)
    start = inp.period.forecast_start
    rule = fc.seasonal_forecast(past.where(F.col("cutoff").isin(cutoffs)), start, 31, ("cutoff",))
    rule = rule.withColumn("report_date", F.date_add("cutoff", F.datediff("report_date", date_lit(start)) + 1))
    both = ridge.join(rule.withColumnsRenamed({t: f"{t}_rule" for t, _ in TARGETS}), ["cutoff", "report_date"])
    names = {"ridge": ("purchase", "redeem"), "seasonal": ("purchase_rule", "redeem_rule")}
    return sc.model_scores(both.join(daily.select("report_date", *feat.LABELS), "report_date"), names, inp.settings.score, keys=("cutoff",))


def city_own_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city forecast 30 days ahead by linear models of its own, which are stored."""
    inp = Inputs(spark, data_dir)
    _, models, forecast = _own_models(inp, inp.city_daily(), [inp.period.cutoff], ("city",))
    names = F.when(F.col("target") == "purchase", F.lit(own.model_features("purchase"))).otherwise(F.lit(own.model_features("redeem")))
    inp.store().write(models.withColumn("features", names), "city_models")
    return forecast.select("city", "report_date", "purchase", "redeem")


def causal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80-column table with trend and structure columns computed from earlier days only."""
    inp = Inputs(spark, data_dir)
    return wide_table(inp, causal=True)


def ridge_backtest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest accuracy of the learned path on the validation month.

    A ridge model on the causal history features is fitted on the days
    before the validation month only, the month is forecast recursively from
    the day before it, and each day is scored against the actual totals.
    Nothing from the validation month enters the fit or the forecast.
    """
    inp = Inputs(spark, data_dir)
    p = inp.period
    spec = inp.settings.features
    daily = inp.daily()
    wide = reliable_checkpoint(wide_table(inp, daily, causal=True))
    train = M.split_by_date(wide, p.warmup_end, p.valid_start).where(F.col("split") == "train")
    coefficients = history_ridge(train, spec)
    cutoff = p.valid_start - dt.timedelta(days=1)
    horizon = (p.cutoff - p.valid_start).days + 1
    state = fc.history_state(daily, cutoff, spec.history_depth)
    forecast = fc.linear_forecast(state, coefficients, p.valid_start, horizon, (), spec)
    actual = sc.validation_rows(daily, p.valid_start, p.cutoff).select("report_date", "total_purchase", "total_redeem")
    scores = sc.model_scores(actual.join(forecast, "report_date", "left"), {"ridge": ("purchase", "redeem")}, inp.settings.score)
    return scores.select("purchase_score", "redeem_score", "total_score")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation score of each learned model alone and of the chosen blend."""
    inp = Inputs(spark, data_dir)
    labelled, models = fit_models(inp)
    preds = _validation_predictions(labelled, models)
    weights, _ = choose_blend(preds, inp)
    blended = preds.select(
        "*", *[M.blend([F.col(f"{t}_{m}") for m in BLEND_MODELS], weights).alias(f"{t}_blend") for t, _ in TARGETS]
    )
    names = {m: (f"purchase_{m}", f"redeem_{m}") for m in BLEND_MODELS + ("blend",)}
    return sc.model_scores(blended, names, inp.settings.score)


def user_redeem_propensity(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """How likely each user is to take money out in the last observed month, learned from the ``months`` before it."""
    inp = Inputs(spark, data_dir)
    cutoff = inp.period.valid_start - dt.timedelta(days=1)
    histories = propensity.user_histories(inp.span_ledger(), propensity.month_ends(cutoff, months + 1))
    return propensity.redeem_propensity(reliable_checkpoint(histories), cutoff)


def city_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest accuracy of one global model per target for every city series.

    A ridge model on the causal history features of all cities is fitted on
    the days before the validation month; each city's month is then forecast
    recursively from the day before it (all cities in one projection) and
    scored against that city's actual totals.
    """
    inp = Inputs(spark, data_dir)
    p = inp.period
    spec = inp.settings.features
    keys = ("city",)
    daily = reliable_checkpoint(city_daily_full(inp))
    wide = reliable_checkpoint(feat.feature_table(daily, date_level_table(inp), keys, spec, causal=True))
    train = M.split_by_date(wide, p.warmup_end, p.valid_start).where(F.col("split") == "train")
    coefficients = history_ridge(train, spec)
    cutoff = p.valid_start - dt.timedelta(days=1)
    horizon = (p.cutoff - p.valid_start).days + 1
    state = fc.history_state(daily, cutoff, spec.history_depth, keys)
    forecast = fc.linear_forecast(state, coefficients, p.valid_start, horizon, keys, spec).alias("f")
    actual = sc.validation_rows(daily, p.valid_start, p.cutoff).alias("a")
    on = F.col("a.city").eqNullSafe(F.col("f.city")) & (F.col("a.report_date") == F.col("f.report_date"))
    joined = actual.join(forecast, on, "left").select(
        F.col("a.city").alias("city"), "a.total_purchase", "a.total_redeem", F.col("f.purchase").alias("purchase"), F.col("f.redeem").alias("redeem")
    )
    scores = sc.model_scores(joined, {"ridge": ("purchase", "redeem")}, inp.settings.score, keys=keys)
    return scores.select("city", "purchase_score", "redeem_score", "total_score")
