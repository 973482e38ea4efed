"""A per-customer spending profile maintained by merging batches into a stored table.

The profile holds only mergeable aggregates (counts, sums, extremes and the
latest (event_time, txn_id) pair), so a batch is folded in with one full outer
join on customer_id. A ledger of applied txn_ids makes the merge idempotent: a
batch applied twice, or a transaction resent in a later batch, finds its ids
in the ledger and adds nothing. Every merge writes a new profile version and
a new ledger slice, so a failed merge never leaves a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["customer_id", "n_txns", "n_amount", "total_amount", "max_amount",
                   "first_event", "last_event", "last_txn_id"]


def batch_profile(rows: DataFrame) -> DataFrame:
    """Profile aggregates of one batch of cleaned transactions, keyed by customer_id."""
    latest = F.max(F.when(F.col("event_time").isNotNull(), F.struct("event_time", "txn_id")))
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_txns"), F.count("amount").alias("n_amount"),
        F.sum("amount").alias("total_amount"), F.max("amount").alias("max_amount"),
        F.min("event_time").alias("first_event"), latest.alias("__last"))


def merge_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold batch aggregates ``new`` into profile ``old`` (both with a ``__last`` struct)."""
    o, n = old.alias("o"), new.alias("n")

    def add(c):
        return F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))

    total = F.when(F.col("o.total_amount").isNull() & F.col("n.total_amount").isNull(),
                   F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("o.total_amount"), F.lit(0.0)) + F.coalesce(F.col("n.total_amount"), F.lit(0.0)))
    return o.join(n, F.col("o.customer_id") == F.col("n.customer_id"), "full_outer").select(
        F.coalesce(F.col("o.customer_id"), F.col("n.customer_id")).alias("customer_id"),
        add("n_txns").alias("n_txns"), add("n_amount").alias("n_amount"), total.alias("total_amount"),
        F.greatest(F.col("o.max_amount"), F.col("n.max_amount")).alias("max_amount"),
        F.least(F.col("o.first_event"), F.col("n.first_event")).alias("first_event"),
        F.greatest(F.col("o.__last"), F.col("n.__last")).alias("__last"))


def empty_profile(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "customer_id string, n_txns bigint, n_amount bigint, total_amount double, "
        "max_amount double, first_event timestamp_ntz, "
        "__last struct<event_time:timestamp_ntz,txn_id:string>"))


def upsert_batch(spark: SparkSession, store: str, version: int, batch: DataFrame) -> int:
    """Merge ``batch`` into the stored profile version ``version``; returns the new version.

    Two jobs: the batch's not-yet-applied rows are written as a new ledger
    slice, then the previous profile and the slice's aggregates are merged into
    the next profile version.
    """
    ledger_path = f"{store}/ledger"
    rows = batch.select("txn_id", "customer_id", "amount", "event_time").dropDuplicates(["txn_id"])
    if version > 0:
        applied = spark.read.schema(rows.schema).parquet(f"{ledger_path}/*").select("txn_id")
        rows = rows.join(applied, "txn_id", "left_anti")
    nxt = version + 1
    slice_path = f"{ledger_path}/apply-{nxt:06d}"
    rows.write.mode("errorifexists").parquet(slice_path)
    empty = empty_profile(spark)
    current = empty if version == 0 else spark.read.schema(empty.schema).parquet(
        f"{store}/profile/v{version:06d}")
    merged = merge_profiles(current, batch_profile(spark.read.schema(rows.schema).parquet(slice_path)))
    merged.write.mode("errorifexists").parquet(f"{store}/profile/v{nxt:06d}")
    return nxt


def read_profile(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The stored profile at ``version`` with its public columns."""
    prof = empty_profile(spark) if version == 0 else spark.read.parquet(
        f"{store}/profile/v{version:06d}")
    return prof.select("customer_id", F.col("n_txns").cast("bigint"),
                       F.col("n_amount").cast("bigint"), "total_amount", "max_amount",
                       "first_event", F.col("__last.event_time").alias("last_event"),
                       F.col("__last.txn_id").alias("last_txn_id"))
