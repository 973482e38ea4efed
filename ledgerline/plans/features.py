"""Jobs that turn the cleaned card feed into model inputs: spending history and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.encoding import encode, fit_encoder
from ledgerline.operators.history import customer_history
from ledgerline.plans.transactions import cleaned_features
from ledgerline.session import output_dir
from ledgerline.sources.store import staged, write_table

NUMBERS = ["amount", "customer_avg_txn", "days_since_last_txn", "customer_age", "hour_of_day", "day_of_week",
           "amount_ratio", "is_night"]
CATEGORIES = ["merchant_category", "card_type", "location"]


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's spending before it, derived from the feed itself."""
    rows = cleaned_features(spark, data_dir).select("txn_id", "customer_id", "event_time", "amount")
    return customer_history(staged(rows)).select(
        "txn_id", "customer_id", "event_time", "customer_avg_txn", "avg_txn_amount_30d", "frequency_last_7d", "days_since_last_txn")


def transaction_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               encoder_dir: str | None = None) -> DataFrame:
    """One feature vector per transaction; the fitted encoder is stored beside the vectors.

    With ``encoder_dir``, the ``encoder`` folder of an earlier run, nothing is
    fitted and the feed is encoded as it was then.
    """
    base = output_dir(spark, "feature_matrix", out_dir)
    rows = staged(cleaned_features(spark, data_dir).select("txn_id", *NUMBERS, *CATEGORIES, "is_fraud"))
    encoder = spark.read.parquet(encoder_dir) if encoder_dir else write_table(
        fit_encoder(rows, NUMBERS, CATEGORIES), f"{base}/encoder")
    return write_table(encode(rows, encoder, NUMBERS, CATEGORIES).select("txn_id", "features", "is_fraud"), f"{base}/features")
