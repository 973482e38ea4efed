"""Declared schemas and readers for the stored tables.

Every table is read with an explicit schema, never inferred: a new or renamed
column in a drop fails loudly instead of silently changing a job's types.
Column pruning and filter pushdown reach the Parquet scan because readers
return plain scans and callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import table_path

SCHEMAS: dict[str, str] = {
    "card_txns": (
        "txn_id string, customer_id string, account_id string, merchant string, "
        "merchant_category string, amount string, txn_time string, is_international string, "
        "customer_age int, card_type string, location string, customer_avg_txn double, "
        "days_since_last_txn int, frequency_last_7d int, distance_from_home_km double, "
        "flag_reason string, is_fraud int, received_at timestamp_ntz"),
    "bank_customers": (
        "customer_id string, full_name string, email string, age int, province string, "
        "income_bracket string, channel_preference string, account_type string, "
        "account_age_months int, num_products int, avg_monthly_balance double, "
        "num_transactions_last_90d int, num_support_calls int, has_mortgage int, "
        "has_credit_card int, salary_estimate double, churned int, updated_at timestamp_ntz"),
    "bank_accounts": (
        "account_id string, customer_id string, account_type string, balance string, "
        "card_last4 string, status string, opened_at timestamp_ntz"),
    "loan_apps": (
        "application_id bigint, customer_id string, income double, credit_score int, "
        "employment_years double, debt_to_income_ratio double, loan_amount double, "
        "property_value double, num_existing_loans int, province string, "
        "employment_type string, age int, applied_at timestamp_ntz, defaulted int"),
    "doc_sources": (
        "source string, doc_type string, access_groups array<string>, title string, "
        "n_pages int, uploaded_at timestamp_ntz"),
    "doc_pages": "page_id bigint, source string, page int, text string, extracted_at timestamp_ntz",
    "support_msgs": (
        "msg_id bigint, customer_id string, channel string, sent_at timestamp_ntz, text string, "
        "user_groups array<string>, intent string, split string, gold_source string, "
        "gold_page int, gold_quote string"),
    "call_turns": "call_id bigint, turn int, speaker string, text string, spoken_at timestamp_ntz",
    "model_replies": (
        "reply_id bigint, task string, request_key string, model string, raw_reply string, "
        "error string, created_at timestamp_ntz"),
    "tool_calls": (
        "call_id string, conv_id bigint, name string, arguments string, requested_at timestamp_ntz"),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"),
}

# Columns of the card feed that arrive as numbers in a typed store but as text in a CSV drop.
_CARD_NUMERIC = {
    "customer_age": "int", "customer_avg_txn": "double", "days_since_last_txn": "int",
    "frequency_last_7d": "int", "distance_from_home_km": "double", "is_fraud": "int",
    "received_at": "timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def card_feed_text_schema() -> str:
    """The card feed's columns, all declared as text, for CSV drops."""
    cols = [c.strip().split(" ")[0] for c in SCHEMAS["card_txns"].split(",")]
    return ", ".join(f"{c} string" for c in cols)


#: How feed files are written: quotes are doubled and white space and line breaks are part of the text.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}


def read_card_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw card feed.

    ``fmt='parquet'`` reads a typed store with the declared schema.
    ``fmt='csv'`` reads a header CSV drop with every column declared as text and
    converts the numeric columns with ``try_cast``, so a malformed number becomes
    NULL instead of failing the scan.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS["card_txns"]).parquet(path)
    raw = (spark.read.schema(card_feed_text_schema())
           .options(**CSV_OPTIONS).csv(path))
    return raw.select([
        F.expr(f"try_cast({c} as {_CARD_NUMERIC[c]})").alias(c) if c in _CARD_NUMERIC else F.col(c)
        for c in raw.columns])
