"""Explicit schemas of the raw feeds and names of their column groups.

Feeds are always read with these schemas, never inferred, so a drifted file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(20, 2)

# Money columns of the ledger, in table order. The first twelve default to 0
# when empty; the four spending categories stay NULL.
BALANCE_AND_FLOW_COLUMNS = (
    "today_balance",
    "yesterday_balance",
    "total_purchase",
    "direct_purchase",
    "balance_purchase",
    "bank_purchase",
    "total_redeem",
    "consume",
    "transfer",
    "transfer_to_wallet",
    "transfer_to_card",
    "share_amount",
)
CATEGORY_COLUMNS = ("category1", "category2", "category3", "category4")
MONEY_COLUMNS = BALANCE_AND_FLOW_COLUMNS + CATEGORY_COLUMNS

# Sums kept by the daily roll-up (``today_balance`` becomes ``total_balance``).
DAILY_SUM_COLUMNS = (
    "total_purchase",
    "total_redeem",
    "direct_purchase",
    "balance_purchase",
    "bank_purchase",
    "consume",
    "transfer",
    "transfer_to_wallet",
    "transfer_to_card",
    "share_amount",
) + CATEGORY_COLUMNS

LEDGER_RAW = StructType(
    [StructField("user_id", LongType()), StructField("report_date", IntegerType())]
    + [StructField(c, MONEY) for c in MONEY_COLUMNS]
    + [StructField("loaded_at", TimestampType())]
)

PROFILES_RAW = StructType(
    [
        StructField("user_id", LongType()),
        StructField("sex", ByteType()),
        StructField("city", IntegerType()),
        StructField("zodiac", StringType()),
    ]
)

YIELD_COLUMNS = ("yield_per_10k", "yield_7d")
FUND_YIELDS_RAW = StructType(
    [StructField("report_date", IntegerType())] + [StructField(c, DoubleType()) for c in YIELD_COLUMNS]
)

RATE_COLUMNS = ("rate_on", "rate_1w", "rate_2w", "rate_1m", "rate_3m", "rate_6m", "rate_9m", "rate_1y")
INTERBANK_RATES_RAW = StructType(
    [StructField("report_date", IntegerType())] + [StructField(c, DoubleType()) for c in RATE_COLUMNS]
)

HOLIDAYS = StructType([StructField("holiday_date", DateType()), StructField("holiday_name", StringType())])

FEEDS = {
    "ledger": LEDGER_RAW,
    "profiles": PROFILES_RAW,
    "fund_yields": FUND_YIELDS_RAW,
    "interbank_rates": INTERBANK_RATES_RAW,
    "holidays": HOLIDAYS,
}

# Market columns used as features: two yields and four interbank tenors.
MARKET_FEATURE_YIELDS = ("yield_per_10k", "yield_7d")
MARKET_FEATURE_RATES = ("rate_on", "rate_1w", "rate_1m", "rate_3m")
