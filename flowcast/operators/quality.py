"""Data-quality checks of the feeds and the current ledger.

Key checks replace the primary keys and NOT NULL constraints that files
cannot enforce. Checks over raw ledger rows group by the (user, day) key; a
pooled account re-sent many times a day still spreads over one group per
day, and every aggregate here is partial, so no group is gathered whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flowcast.functions.dates import utc_day
from flowcast.operators.daily import densify
from flowcast.operators.ingest import fill_money_defaults, in_span, latest_version, raw_day_between, valid_ledger_rows, with_parsed_date
from flowcast.sources.schemas import CATEGORY_COLUMNS, MONEY_COLUMNS

WIDE = DecimalType(30, 2)


def ledger_key_violations(raw: DataFrame) -> DataFrame:
    """(user, day) keys delivered more than once, with their number of distinct money versions."""
    # Copies are counted before any shuffle, so a key that is delivered very often stays spread over its versions.
    rows = with_parsed_date(raw).where(F.col("day").isNotNull())
    per_version = rows.groupBy("user_id", "day", *MONEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")
    )
    return (
        per_version.groupBy("user_id", "day")
        .agg(
            F.sum("n").cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_loaded"),
            F.max("hi").alias("last_loaded"),
        )
        .where(F.col("raw_rows") > 1)
        .select("user_id", F.col("day").alias("report_date"), "raw_rows", "versions", "first_loaded", "last_loaded")
    )


def profile_key_violations(raw: DataFrame) -> DataFrame:
    """Users with two or more profile rows; conflicting when the rows differ."""
    per_version = raw.groupBy("user_id", "sex", "city", "zodiac").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("user_id")
        .agg(F.sum("n").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("raw_rows") > 1)
        .select("user_id", "raw_rows", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def market_key_violations(raw: DataFrame, table_name: str, value_cols: tuple[str, ...]) -> DataFrame:
    """Raw dates that appear more than once in a market feed."""
    per_version = raw.groupBy("report_date", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("report_date")
        .agg(F.sum("n").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("raw_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "report_date", "raw_rows", "versions")
    )


def _sum_cols(cols) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


# Component rules: name, stated column, components summed.
COMPONENT_RULES = (
    ("purchase", "total_purchase", ("direct_purchase", "share_amount")),
    ("direct", "direct_purchase", ("balance_purchase", "bank_purchase")),
    ("redeem", "total_redeem", ("consume", "transfer")),
    ("transfer", "transfer", ("transfer_to_wallet", "transfer_to_card")),
)


def component_violations(ledger: DataFrame) -> DataFrame:
    """Current ledger rows whose totals disagree with their components, one row per failed rule.

    The category rule (consume = sum of the non-NULL categories) applies only
    when at least one category is present. Comparisons are exact decimals.
    """
    checks = [
        F.struct(F.lit(name).alias("rule"), F.col(stated).cast(WIDE).alias("stated"), _sum_cols(parts).cast(WIDE).alias("computed"))
        for name, stated, parts in COMPONENT_RULES
    ]
    any_category = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CATEGORY_COLUMNS])
    category_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0).cast(ledger.schema[c].dataType)) for c in CATEGORY_COLUMNS])
    checks.append(
        F.struct(
            F.lit("category").alias("rule"),
            F.col("consume").cast(WIDE).alias("stated"),
            F.when(any_category, category_sum).cast(WIDE).alias("computed"),
        )
    )
    exploded = ledger.select("user_id", "report_date", F.explode(F.array(*checks)).alias("c"))
    return exploded.where(F.col("c.computed").isNotNull() & (F.col("c.stated") != F.col("c.computed"))).select(
        "user_id", "report_date", "c.rule", "c.stated", "c.computed"
    )


def balance_identity_violations(ledger: DataFrame) -> DataFrame:
    """Rows whose closing balance is not opening balance plus purchases minus redemptions."""
    expected = (F.col("yesterday_balance") + F.col("total_purchase") - F.col("total_redeem")).cast(WIDE)
    return (
        ledger.select("user_id", "report_date", "today_balance", expected.alias("expected"))
        .where(F.col("today_balance") != F.col("expected"))
        .select("user_id", "report_date", "today_balance", "expected", (F.col("today_balance") - F.col("expected")).cast(WIDE).alias("difference"))
    )


def balance_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Days whose opening balance differs from the closing balance of the user's previous ledger day.

    One window per user ordered by day; a user holds at most one row per day.
    """
    w = Window.partitionBy("user_id").orderBy("report_date")
    prev = ledger.select(
        "user_id",
        "report_date",
        "yesterday_balance",
        F.lag("report_date").over(w).alias("previous_date"),
        F.lag("today_balance").over(w).alias("previous_today_balance"),
    )
    return prev.where(F.col("previous_date").isNotNull() & (F.col("yesterday_balance") != F.col("previous_today_balance"))).select(
        "user_id",
        "report_date",
        "previous_date",
        "previous_today_balance",
        "yesterday_balance",
        F.datediff("report_date", "previous_date").alias("gap_days"),
    )


def orphan_users(ledger: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Current-ledger users with no profile row at all (anti join on user)."""
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_days"), F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date")
    )
    return per_user.join(raw_profiles.select("user_id"), "user_id", "left_anti")


def late_arrivals(raw: DataFrame, start, end) -> DataFrame:
    """Per business day: raw rows, rows on time (at most 1 day late), late rows, worst lateness."""
    rows = with_parsed_date(raw).where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    late = F.datediff(utc_day("loaded_at"), F.col("day"))
    return (
        rows.select(F.col("day").alias("report_date"), late.alias("lateness"))
        .groupBy("report_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("lateness") <= 1).alias("on_time_rows"),
            F.count_if(F.col("lateness") > 1).alias("late_rows"),
            F.max("lateness").cast("int").alias("max_lateness_days"),
        )
    )


def restatements(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: raw rows, repeats and restatements.

    A repeat is a row identical in every column to one that came before it
    (all but one copy of a group). A restatement is a non-repeat row for
    which some earlier-loaded row of its (user, day) carries other money
    values.

    The rows are shuffled once, by user and day, and sorted once: copies are
    then neighbours, and the least and the greatest version loaded before a
    row tell whether any other was.
    """
    rows = with_parsed_date(raw).where(F.col("day").isNotNull()).select("user_id", "day", "loaded_at", *MONEY_COLUMNS)
    version = F.struct(*MONEY_COLUMNS)
    key = Window.partitionBy("user_id", "day")
    in_order = key.orderBy("micros", *MONEY_COLUMNS)
    before = key.orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    compared = (
        rows.repartition("user_id", "day")
        .withColumn("micros", F.unix_micros("loaded_at"))
        .withColumn("repeat", F.coalesce(F.lag(F.struct("micros", version)).over(in_order).eqNullSafe(F.struct("micros", version)), F.lit(False)))
        .withColumn("least", F.min(version).over(before))
        .withColumn("greatest", F.max(version).over(before))
    )
    other = F.col("least").isNotNull() & ~(F.col("least").eqNullSafe(version) & F.col("greatest").eqNullSafe(version))
    return compared.groupBy(utc_day("loaded_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("repeat").alias("repeats"),
        F.count_if(~F.col("repeat") & other).alias("restatements"),
    )


def totals_as_known(raw: DataFrame, start, end, ages: tuple[int, ...] = (1, 7, 30, 60)) -> DataFrame:
    """Each day's totals from the rows that had arrived ``ages`` days later, next to its final totals.

    A user-day keeps its latest version of each age range; a version counts
    until the next one replaces it, so every age is summed in the same pass.
    """
    valid = in_span(valid_ledger_rows(raw_day_between(raw, start, end)), start, end)
    lateness = F.datediff(utc_day("loaded_at"), F.col("report_date"))
    # Range k holds what arrived after the k-th age; the last one counts in the final totals only.
    arrived = valid.withColumn("age_range", reduce(lambda a, b: a + b, [(lateness > a).cast("int") for a in ages]))
    versions = fill_money_defaults(latest_version(arrived, ("user_id", "report_date", "age_range")))
    replaced = F.lead("age_range").over(Window.partitionBy("user_id", "report_date").orderBy("age_range"))
    versions = versions.select("report_date", "total_purchase", "total_redeem", "age_range", F.coalesce(replaced, F.lit(len(ages) + 1)).alias("replaced"))
    sums = []
    for k in range(len(ages) + 1):
        counts = (F.col("age_range") <= k) & (F.col("replaced") > k)
        sums += [F.coalesce(F.sum(F.when(counts, F.col(c))), F.lit(0)).cast(WIDE).alias(f"{c}_{k}") for c in ("total_purchase", "total_redeem")]
        sums.append(F.count_if(counts).alias(f"active_users_{k}"))
    daily = densify(versions.groupBy("report_date").agg(*sums), start, end)
    known = [
        F.struct(F.lit(age).alias("age_days"), *[F.col(f"{c}_{k}").alias(c) for c in ("total_purchase", "total_redeem", "active_users")])
        for k, age in enumerate(ages)
    ]
    last = len(ages)
    return daily.select(
        "report_date", F.inline(F.array(*known)), F.col(f"total_purchase_{last}").alias("final_purchase"), F.col(f"total_redeem_{last}").alias("final_redeem")
    )


def first_last_dates(raw: DataFrame, table_name: str) -> DataFrame:
    """First and last valid date of a feed and its number of distinct valid dates."""
    rows = with_parsed_date(raw).where(F.col("day").isNotNull())
    return rows.agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count_distinct("day").alias("days")
    ).select(F.lit(table_name).alias("table_name"), "first_date", "last_date", "days")


def distinct_counts(raw_ledger: DataFrame) -> DataFrame:
    """Exact distinct users, user-days and days over valid ledger rows.

    Each count is computed from its own de-duplicated projection, which
    aggregates partially before the shuffle.
    """
    rows = with_parsed_date(raw_ledger).where(F.col("day").isNotNull()).select("user_id", "day")
    user_days = rows.distinct()
    parts = [
        user_days.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("users").alias("k"), "n"),
        user_days.agg(F.count(F.lit(1)).alias("n")).select(F.lit("user_days").alias("k"), "n"),
        user_days.select("day").distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("days").alias("k"), "n"),
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.agg(*[F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).alias(k) for k in ("users", "user_days", "days")])
