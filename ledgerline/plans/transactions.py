"""Jobs over the raw card feed: profiling, cleaning, validation and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import hash_split_is_train
from ledgerline.operators import profile
from ledgerline.operators import transactions as tx
from ledgerline.operators.ordering import gapless_index
from ledgerline.session import output_dir, table_path
from ledgerline.sources.store import write_table
from ledgerline.sources.tables import read_card_feed, read_table

FEED = "card_txns"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_card_feed(spark, table_path(data_dir, FEED))


def cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows cleaned, with every raw and derived column kept."""
    return tx.clean_feed(tx.drop_exact_repeats(_feed(spark, data_dir)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw feed, repeats included."""
    return profile.null_counts(_feed(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feed that repeat an earlier row exactly."""
    return profile.duplicate_count(_feed(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw merchant category and per fraud class, largest first."""
    return profile.value_counts(_feed(spark, data_dir), ["merchant_category", "is_fraud"])


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and non-null counts of the raw feed."""
    return profile.table_info(_feed(spark, data_dir))


DESCRIBED = ["customer_age", "customer_avg_txn", "days_since_last_txn", "frequency_last_7d",
             "distance_from_home_km", "is_fraud"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the feed's numeric columns."""
    return profile.describe_numeric(_feed(spark, data_dir), DESCRIBED)


def feed_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in arrival order, for a quick look."""
    feed = _feed(spark, data_dir)
    rest = [F.col(c).asc_nulls_first() for c in feed.columns if c not in ("received_at", "txn_id")]
    order = [F.col("received_at").asc_nulls_first(), F.col("txn_id").asc_nulls_first(), *rest]
    return profile.head(feed, n, order).select(
        F.col("position").cast("int"), "txn_id", "customer_id", "amount", "txn_time",
        "merchant_category", "received_at")


def prepare_transactions(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed and derive per-transaction risk features; store the table."""
    features = tx.prepare_transactions(_feed(spark, data_dir))
    return write_table(features, output_dir(spark, "transaction_features", out_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time, high-value and unusually large transactions per cleaned category."""
    feats = tx.prepare_transactions(_feed(spark, data_dir))
    return feats.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(F.col("is_night") == 1).alias("night_txns"),
        F.count_if(F.col("amount") > tx.HIGH_AMOUNT).alias("high_value_txns"),
        F.count_if(F.col("amount_ratio") >= tx.UNUSUAL_RATIO).alias("unusual_txns"),
        F.sum("amount").alias("total_amount"),
    )


def validate_transaction_feed(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Quarantine rows that fail parsing or range checks, with their reasons.

    Passing rows go to the clean table and rejects to the quarantine table,
    both from one cleaned projection, so together they hold every distinct row.
    """
    base = output_dir(spark, "feed_validation", out_dir)
    cleaned = cleaned_features(spark, data_dir).withColumn("reasons", tx.validation_failures())
    staged = write_table(cleaned, f"{base}/staged")
    write_table(staged.filter(F.size("reasons") == 0).select(*tx.FEATURE_COLUMNS),
                f"{base}/clean")
    rejects = write_table(
        staged.filter(F.size("reasons") > 0).select("txn_id", "reasons", "raw_amount", "raw_time"),
        f"{base}/quarantine")
    return rejects


def daily_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's daily spend and the trailing seven-day total.

    Rows are first reduced to one per (customer, day) with map-side partial
    aggregation, so a customer with a huge share of the feed still yields at
    most one row per day before the window runs.
    """
    feats = tx.prepare_transactions(_feed(spark, data_dir)).filter(F.col("event_time").isNotNull())
    daily = feats.groupBy("customer_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("customer_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("spend_7d", F.sum("spend").over(week))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct merchants per customer (HyperLogLog++, 1% standard error)."""
    return _feed(spark, data_dir).groupBy("customer_id").agg(
        F.approx_count_distinct("merchant", rsd=0.01).cast("bigint").alias("n_merchants"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 99th-percentile amount per cleaned category, exact counts.

    The quantile sketch merges map-side, so a hot category never sends all its
    amounts to one task.
    """
    feats = tx.prepare_transactions(_feed(spark, data_dir)).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], 10000)
    return feats.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "merchant_category", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p99"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per arrival date that reached the feed more than 24 hours after they happened."""
    feats = cleaned_features(spark, data_dir).filter(F.col("event_time").isNotNull())
    delay_us = F.unix_micros(F.col("received_at").cast("timestamp")) - \
        F.unix_micros(F.col("event_time").cast("timestamp"))
    return feats.groupBy(F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us > 24 * 3600 * 1_000_000).alias("n_late"),
        F.max(delay_us / 3.6e9).alias("max_delay_hours"))


def _latest(rows: DataFrame, cols: list[str]) -> F.Column:
    return F.max_by(F.struct(*cols), F.struct("event_time", "txn_id"))


def latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent dated transaction (ties to the greatest txn_id).

    ``max_by`` is a partial aggregate, so a customer with millions of rows is
    reduced on every task before the shuffle.
    """
    feats = cleaned_features(spark, data_dir).filter(F.col("event_time").isNotNull())
    cols = ["txn_id", "event_time", "amount", "merchant_category", "flag_reason"]
    return feats.groupBy("customer_id").agg(_latest(feats, cols).alias("r")).select(
        "customer_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest dated transaction of the whole feed."""
    feats = tx.prepare_transactions(_feed(spark, data_dir)).filter(F.col("event_time").isNotNull())
    cols = ["txn_id", "customer_id", "event_time", "amount"]
    return feats.agg(_latest(feats, cols).alias("r")).filter(F.col("r").isNotNull()) \
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the rule engine's flags (flag_reason set) against the fraud label."""
    rows = tx.drop_exact_repeats(_feed(spark, data_dir))
    pred = F.col("flag_reason").isNotNull()
    label = F.col("is_fraud") == 1
    counts = rows.agg(F.count_if(pred & label).alias("tp"), F.count_if(pred & ~label).alias("fp"),
                      F.count_if(~pred & label).alias("fn"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.select("tp", "fp", "fn", F.when(denom > 0, 2 * F.col("tp") / denom)
                         .otherwise(F.lit(0.0)).alias("f1"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud class and a weight of negatives / positives for the positive class."""
    rows = tx.drop_exact_repeats(_feed(spark, data_dir))
    counts = rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum(F.when(F.col("is_fraud") == 0, F.col("n"))).alias("__neg"),
                        F.sum(F.when(F.col("is_fraud") == 1, F.col("n"))).alias("__pos"))
    return counts.crossJoin(totals).select(
        "is_fraud", "n",
        F.when(F.col("is_fraud") == 1, F.try_divide(F.col("__neg"), F.col("__pos")))
        .otherwise(F.lit(1.0)).alias("weight"))


def target_encode(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each merchant's fraud rate over training rows, the global rate when it has none."""
    rows = tx.drop_exact_repeats(_feed(spark, data_dir)) \
        .withColumn("__train", hash_split_is_train("txn_id", seed))
    per = rows.groupBy("merchant").agg(
        F.count_if("__train").alias("n_train"),
        F.avg(F.when(F.col("__train"), F.col("is_fraud"))).alias("__rate"))
    overall = rows.filter("__train").agg(F.avg("is_fraud").alias("__global"))
    return per.crossJoin(overall).select(
        "merchant", "n_train", F.coalesce("__rate", "__global").alias("encoding"))


def random_resample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Copy fraud rows until both classes hold exactly as many rows as the majority.

    With M majority and m minority rows each minority row gets ``M // m`` copies
    and the first ``M % m`` rows in a seeded hash order get one more; the order
    is numbered by a range-partitioned index, never a single-task window.
    """
    feats = tx.prepare_transactions(_feed(spark, data_dir)).select("txn_id", "is_fraud")
    counts = feats.agg(F.count_if(F.col("is_fraud") == 0).alias("__maj"),
                       F.count_if(F.col("is_fraud") == 1).alias("__min"))
    majority = feats.filter(F.col("is_fraud") == 0).select(
        "txn_id", F.lit(0).alias("copy_no"), "is_fraud")
    minority = feats.filter(F.col("is_fraud") == 1).withColumn(
        "__h", F.xxhash64(F.lit(seed), "txn_id"))
    numbered = gapless_index(minority, [F.col("__h"), F.col("txn_id")], "__i")
    copies = numbered.crossJoin(counts).withColumn(
        "__copies", F.floor(F.col("__maj") / F.col("__min")).cast("int") +
        F.when(F.col("__i") < F.col("__maj") % F.col("__min"), 1).otherwise(0))
    minority_out = copies.filter("__copies > 0").select(
        "txn_id", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("copy_no"),
        "is_fraud")
    return majority.unionByName(minority_out)


def recall_threshold(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """The highest spend-ratio cut-off whose recall of fraud is at least ``target``.

    Recall only moves at fraud rows' scores, so the cut-off is the k-th largest
    fraud score with ``k = ceil(target * frauds)``; it is found with a
    distributed index over fraud rows, then one pass measures the cut-off.
    """
    feats = tx.prepare_transactions(_feed(spark, data_dir)).select("amount_ratio", "is_fraud")
    frauds = feats.filter(F.col("is_fraud") == 1)
    n_fraud = frauds.agg(F.count(F.lit(1)).alias("__F"))
    need = F.ceil(F.col("__F") * F.lit(target) - F.lit(1e-9)).cast("bigint")
    scored = frauds.filter(F.col("amount_ratio").isNotNull())
    ranked = gapless_index(scored, [F.col("amount_ratio").desc()], "__i")
    cut = ranked.crossJoin(n_fraud).filter(F.col("__i") == need - 1) \
        .select(F.col("amount_ratio").alias("threshold")).limit(1)
    cut_row = n_fraud.join(cut, how="left")
    flagged = feats.crossJoin(cut_row).filter(F.col("amount_ratio") >= F.col("threshold"))
    stats = flagged.agg(F.count(F.lit(1)).alias("flagged"),
                        F.count_if(F.col("is_fraud") == 1).alias("__tp"))
    return cut_row.crossJoin(stats).select(
        "threshold",
        F.when(F.col("threshold").isNotNull(), F.try_divide(F.col("__tp"), F.col("__F")))
        .alias("recall"),
        F.when(F.col("threshold").isNotNull(), F.try_divide(F.col("__tp"), F.col("flagged")))
        .alias("precision"),
        F.when(F.col("threshold").isNotNull(), F.col("flagged")).otherwise(F.lit(0))
        .cast("bigint").alias("flagged"))


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions joined to their account and the account's owner.

    Plain equi-joins: the optimizer broadcasts the dimension tables while their
    measured size is under the broadcast threshold and otherwise shuffles; the
    adaptive skew-join split handles hot accounts.
    """
    txns = tx.drop_exact_repeats(_feed(spark, data_dir)).select(
        "txn_id", "account_id", F.col("customer_id").alias("txn_customer_id"), "amount",
        "received_at")
    accounts = read_table(spark, data_dir, "bank_accounts").select(
        "account_id", F.col("customer_id").alias("account_customer_id"), "account_type")
    customers = read_table(spark, data_dir, "bank_customers").select(
        F.col("customer_id").alias("account_customer_id"), "full_name")
    return (txns.join(accounts, "account_id").join(customers, "account_customer_id")
            .select("txn_id", "account_id", "account_customer_id", "txn_customer_id",
                    "account_type", "full_name", "amount", "received_at"))


def customer_profile_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            period: str = "month") -> DataFrame:
    """Maintain per-customer spending profiles by merging batches into a stored table.

    A batch is the cleaned rows that arrived in one ``period``, a day for a
    daily feed or a longer one to catch up on history; the table is the same.
    Batches are merged in order of arrival, rows without an arrival time last,
    and the first batch is applied a second time, which changes nothing.
    """
    from ledgerline.operators.profiles import read_profile, upsert_batch
    store = output_dir(spark, "customer_profiles", out_dir)
    rows = write_table(tx.prepare_transactions(_feed(spark, data_dir)).join(
        tx.drop_exact_repeats(_feed(spark, data_dir)).select("txn_id", "received_at"), "txn_id")
        .withColumn("batch", F.to_date(F.date_trunc(period, "received_at"))), f"{store}/input", partition_by=["batch"])
    batches = [r["batch"] for r in rows.select("batch").distinct().orderBy(F.col("batch").asc_nulls_last()).collect()]
    version = 0
    for batch in batches + batches[:1]:
        version = upsert_batch(spark, store, version, rows.filter(F.col("batch").eqNullSafe(F.lit(batch))))
    return read_profile(spark, store, version)
