"""Jobs over customer and loan records: imputation, scaling and simple regressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import normalize_category
from ledgerline.operators.features import impute_median_values, minmax_scaled
from ledgerline.operators.snapshots import activity_snapshots
from ledgerline.plans.transactions import cleaned_features
from ledgerline.sources.tables import read_table

#: The months at whose start customers are looked at.
SNAPSHOT_DAYS = [date(2026, month, 1) for month in range(2, 8)]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer ages and salary estimates filled with the interpolated column median."""
    customers = read_table(spark, data_dir, "bank_customers")
    filled = impute_median_values(customers, ["age", "salary_estimate"])
    return filled.select("customer_id", F.col("age").cast("double"),
                         F.col("salary_estimate").cast("double"))


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel preference filled with its most frequent value, province with 'unknown'."""
    customers = read_table(spark, data_dir, "bank_customers").withColumn(
        "channel_preference", normalize_category("channel_preference"))
    mode = customers.agg(F.mode("channel_preference", deterministic=True).alias("__mode"))
    return customers.crossJoin(mode).select(
        "customer_id", F.coalesce("channel_preference", "__mode").alias("channel_preference"),
        F.coalesce("province", F.lit("unknown")).alias("province"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan income, amount and debt-to-income ratio scaled into 0..1."""
    loans = read_table(spark, data_dir, "loan_apps")
    cols = ["income", "loan_amount", "debt_to_income_ratio"]
    return minmax_scaled(loans, cols).select("application_id", *cols)


def linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of property value on loan amount for secured loans, with R^2.

    The closed-form regression aggregates are one distributed pass with
    map-side partial sums.
    """
    loans = read_table(spark, data_dir, "loan_apps").filter(
        (F.col("property_value") > 0) & F.col("loan_amount").isNotNull())
    fit = loans.agg(F.regr_intercept("property_value", "loan_amount").alias("intercept"),
                    F.regr_slope("property_value", "loan_amount").alias("slope"),
                    F.regr_r2("property_value", "loan_amount").alias("r2"))
    return fit.select(F.inline(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"),
                 F.col("r2").alias("r2")),
        F.struct(F.lit("loan_amount").alias("term"), F.col("slope").alias("coefficient"),
                 F.col("r2").alias("r2")))))


def customer_monthly_snapshots(spark: SparkSession, data_dir: str, days: Sequence[date] = SNAPSHOT_DAYS) -> DataFrame:
    """Every customer's recent spending, support calls and accounts as known at the start of each month."""
    spending = cleaned_features(spark, data_dir).select("customer_id", "event_time", "received_at", "amount")
    return activity_snapshots(read_table(spark, data_dir, "bank_customers"), spending,
                              read_table(spark, data_dir, "support_msgs"), read_table(spark, data_dir, "bank_accounts"), days)
