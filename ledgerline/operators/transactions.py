"""Cleaning, validation and per-transaction risk features for the card feed.

The feed is dirty by design of its upstream systems: resent copies, money as
text, mixed-case categories, three date formats and impossible ages. These
operators are pure projections (plus one distinct), so they pipeline inside a
single stage, push down into the scan and work on streaming DataFrames too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C

AGE_RANGE = (18, 100)
LONG_GAP_DAYS = 30
HIGH_AMOUNT = 1000.0
HIGH_VALUE = 5000.0
UNUSUAL_RATIO = 5.0

# Output columns of the cleaned feature table, in order.
FEATURE_COLUMNS = [
    "txn_id", "customer_id", "amount", "merchant_category", "card_type", "location",
    "is_international", "customer_age", "event_time", "hour_of_day", "day_of_week",
    "amount_ratio", "amount_deviation", "is_night", "long_gap", "high_amount", "is_fraud",
]


def drop_exact_repeats(feed: DataFrame) -> DataFrame:
    """Remove resent copies: whole-row distinct, NULL equal to NULL, before any cleaning.

    Spark plans this as a hash aggregate with a map-side partial step, so each
    copy is dropped before the shuffle where possible.
    """
    return feed.dropDuplicates()


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean every raw column and derive the risk features; all input columns survive.

    Raw text columns keep their names with a ``raw_`` prefix so validation can
    report the stored value next to the cleaned one.
    """
    amount = C.clean_amount("amount")
    event_time = C.parse_timestamp_ntz("txn_time")
    cleaned = feed.select(
        *[F.col(c) for c in feed.columns if c not in (
            "amount", "merchant_category", "card_type", "location", "is_international",
            "customer_age")],
        F.col("amount").alias("raw_amount"),
        F.col("txn_time").alias("raw_time"),
        F.col("is_international").alias("raw_international"),
        F.col("customer_age").alias("raw_age"),
        amount.alias("amount"),
        C.clean_category("merchant_category").alias("merchant_category"),
        C.normalize_category("card_type").alias("card_type"),
        C.normalize_category(C.empty_to_null("location")).alias("location"),
        C.parse_flag("is_international").alias("is_international"),
        C.range_to_null("customer_age", *AGE_RANGE).alias("customer_age"),
        event_time.alias("event_time"),
    )
    return cleaned.withColumns({
        "hour_of_day": C.hour_of_day("event_time"),
        "day_of_week": C.day_of_week("event_time"),
        "amount_ratio": F.try_divide(F.col("amount"), F.col("customer_avg_txn")),
        "amount_deviation": F.col("amount") - F.col("customer_avg_txn"),
        "is_night": C.is_night("hour_of_day"),
        "long_gap": C.flag(F.col("days_since_last_txn") > LONG_GAP_DAYS),
        "high_amount": C.flag(F.col("amount") > HIGH_AMOUNT),
    })


def add_fraud_rule_features(df: DataFrame) -> DataFrame:
    """Fraud-rule flags on cleaned rows: ``high_value`` and ``international_high_value``."""
    return df.withColumns({
        "high_value": C.flag(F.col("amount") > HIGH_VALUE),
        "international_high_value": C.flag(
            F.coalesce(F.col("is_international") & (F.col("amount") > HIGH_VALUE), F.lit(False))),
    })


def prepare_transactions(feed: DataFrame) -> DataFrame:
    """Distinct rows of the raw feed, cleaned, with the per-transaction risk features."""
    return clean_feed(drop_exact_repeats(feed)).select(*FEATURE_COLUMNS)


def validation_failures() -> Column:
    """Sorted, distinct reasons a cleaned row failed parsing or range checks.

    A NULL raw value is missing, not bad; an empty text that cannot be parsed is bad.
    """
    reasons = F.array(
        F.when(F.col("raw_amount").isNotNull() & F.col("amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("raw_time").isNotNull() & F.col("event_time").isNull(), F.lit("bad_time")),
        F.when(F.col("raw_age").isNotNull() & F.col("customer_age").isNull(), F.lit("bad_age")),
        F.when(F.col("raw_international").isNotNull() & F.col("is_international").isNull(),
               F.lit("bad_flag")),
    )
    return F.array_sort(F.array_compact(reasons))


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct feed rows into (clean rows, rejected rows with reasons).

    Both come from one cleaned projection; together they account for every row.
    """
    cleaned = clean_feed(drop_exact_repeats(feed))
    cleaned = cleaned.withColumn("reasons", validation_failures())
    passing = cleaned.filter(F.size("reasons") == 0)
    rejected = cleaned.filter(F.size("reasons") > 0)
    return passing, rejected
