"""Streaming jobs over the card feed and call transcripts.

Rows may arrive late by any time and may be sent again. No watermark is used,
because it would drop what comes after it. Instead every job appends to a table
that also holds a key of each source row, and skips rows whose key is there
already. The checkpoint keeps the progress, the table keeps the rest, so the
memory a job needs doesn't grow with the feed.

If a micro-batch runs again after a failure, its rows can be stored twice;
``stored_rows`` reads each once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import transactions as tx
from ledgerline.operators.pii import mask_pii
from ledgerline.sources.tables import SCHEMAS

FEATURE_STREAM_COLUMNS = ["txn_id", "customer_id", "amount", "merchant_category", "event_time",
                          "hour_of_day", "amount_ratio", "is_night", "long_gap", "high_amount",
                          "is_fraud"]

# Columns that every stored row has besides its own: the key of the source row, the part
# of the table in which copies of that row would be, and the micro-batch that stored it.
ROW_COLUMNS = ["row_key", "part", "batch_id"]
WINDOW = "10 minutes"


def read_stream(spark: SparkSession, landing_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows landing in ``landing_dir``, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _keyed(rows: DataFrame, key: list[str], part: Column) -> DataFrame:
    """Add ``row_key``, equal for rows equal in ``key`` (null equals null), and ``part``."""
    return rows.withColumns({"row_key": F.sha2(F.to_json(F.struct(*key)), 256),
                             "part": F.coalesce(part.cast("string"), F.lit("none"))})


def _month(column: str) -> Column:
    return F.trunc(column, "month")


def _unseen(batch: DataFrame, batch_id: int, store_dir: str) -> DataFrame:
    """The rows of a micro-batch that no earlier one has stored, each once."""
    batch = batch.dropDuplicates(["row_key"])
    if batch_id == 0:
        return batch
    parts = [row["part"] for row in batch.select("part").distinct().collect()]  # calendar months
    stored = (batch.sparkSession.read.schema("row_key string, batch_id bigint, part string").parquet(store_dir)
              .filter(F.col("part").isin(parts) & (F.col("batch_id") < batch_id)))
    return batch.join(stored.select("row_key"), "row_key", "left_anti")


def _store(rows: DataFrame, batch_id: int, store_dir: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy("part").parquet(store_dir))


def stored_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """The table that a job has written, with each row once."""
    return spark.read.parquet(store_dir).dropDuplicates(["row_key"]).drop(*ROW_COLUMNS)


def _run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
         available_now: bool) -> StreamingQuery:
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for its parts, then for its rows
        on_batch(batch, batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def start_transaction_features(spark: SparkSession, landing_dir: str, out_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean arriving feed rows and append their risk features to ``out_dir``."""
    feed = read_stream(spark, landing_dir, "card_txns", max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        new = tx.clean_feed(_unseen(batch, batch_id, out_dir))
        _store(new.select(*FEATURE_STREAM_COLUMNS, "row_key", "part"), batch_id, out_dir)

    return _run(_keyed(feed, feed.columns, _month("received_at")), append, checkpoint_dir, available_now)


def start_customer_velocity(spark: SparkSession, landing_dir: str, out_dir: str,
                            checkpoint_dir: str, min_txns: int = 5,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count purchases per customer in tumbling ten-minute event-time windows; record bursts.

    ``out_dir/purchases`` holds the purchases by month of their window. Each
    micro-batch counts the windows it touches again and appends those with
    ``min_txns`` or more rows to ``out_dir/alerts``; ``velocity_alerts`` reads
    the latest count of each.
    """
    purchases, alerts = f"{out_dir}/purchases", f"{out_dir}/alerts"
    feed = read_stream(spark, landing_dir, "card_txns", max_files_per_trigger)
    keyed = tx.clean_feed(_keyed(feed, feed.columns, F.lit(None))).filter(F.col("event_time").isNotNull())
    start = F.window(F.col("event_time"), WINDOW)["start"].cast("timestamp_ntz")
    rows = keyed.select("customer_id", "amount", start.alias("window_start"), "row_key").withColumn(
        "part", _month("window_start").cast("string"))

    def append(batch: DataFrame, batch_id: int) -> None:
        _store(_unseen(batch, batch_id, purchases), batch_id, purchases)
        window = ["customer_id", "window_start"]
        parts = [row["part"] for row in batch.select("part").distinct().collect()]
        touched = batch.select(*(F.col(name).alias(f"touched_{name}") for name in window)).distinct()
        stored = batch.sparkSession.read.schema(rows.schema).parquet(purchases)
        same = [F.col(name).eqNullSafe(F.col(f"touched_{name}")) for name in window]
        counts = (stored.filter(F.col("part").isin(parts)).join(touched, same, "left_semi")
                  .dropDuplicates(["row_key"]).groupBy(*window)
                  .agg(F.count("*").alias("n_txns"), F.sum("amount").alias("total_amount")))
        (counts.filter(F.col("n_txns") >= min_txns).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(alerts))

    return _run(rows, append, checkpoint_dir, available_now)


def velocity_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The burst table: the latest, so largest, count and the amount of each (customer, window)."""
    latest = F.max_by(F.struct("n_txns", "total_amount"), F.struct("n_txns", "batch_id"))
    return (spark.read.parquet(f"{out_dir}/alerts").groupBy("customer_id", "window_start")
            .agg(latest.alias("latest")).select("customer_id", "window_start", "latest.*"))


def start_call_masking(spark: SparkSession, landing_dir: str, names: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mask personal data in arriving call turns and append them to ``out_dir``.

    Each micro-batch is masked with the batch operator against the customer
    name table. A turn can be sent again at any time, so its key is compared
    with those of all stored turns.
    """
    key = ["call_id", "turn"]
    turns = _keyed(read_stream(spark, landing_dir, "call_turns", max_files_per_trigger), key, F.lit("all"))

    def append(batch: DataFrame, batch_id: int) -> None:
        masked = mask_pii(_unseen(batch, batch_id, out_dir), key, "text", names)
        _store(masked.select(*key, "masked_text", "n_card", "n_email", "n_phone", "n_name", "row_key", "part"),
               batch_id, out_dir)

    return _run(turns, append, checkpoint_dir, available_now)


def start_fraud_scoring(spark: SparkSession, landing_dir: str, model: PipelineModel,
                        out_dir: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving transactions with a fitted fraud model and append the scores to ``out_dir``.

    The caller loads the model once; every micro-batch uses it.
    """
    feed = read_stream(spark, landing_dir, "card_txns", max_files_per_trigger)
    p = vector_to_array("probability")[1]

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = tx.add_fraud_rule_features(tx.clean_feed(_unseen(batch, batch_id, out_dir))) \
            .withColumn("international", F.col("is_international").cast("int"))
        scores = model.transform(rows).select(
            "txn_id", p.alias("fraud_probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction"),
            "row_key", "part")
        _store(scores, batch_id, out_dir)

    return _run(_keyed(feed, feed.columns, _month("received_at")), append, checkpoint_dir, available_now)
