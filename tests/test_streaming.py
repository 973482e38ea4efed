"""Streaming jobs on rows that arrive very late, twice, or without a time."""

from datetime import datetime, timedelta

from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming import jobs

START = datetime(2025, 6, 1, 12)


def feed(spark, *rows):
    """Card rows made up for the test: (id, minutes after noon, days until they arrive)."""
    names = [column.split()[0] for column in SCHEMAS["card_txns"].split(",")]
    values = []
    for txn_id, minute, delay in rows:
        at = START + timedelta(minutes=minute)
        known = {"txn_id": txn_id, "customer_id": "c1", "amount": "10.0", "merchant_category": "food",
                 "txn_time": at.strftime("%Y-%m-%d %H:%M:%S"),
                 "received_at": None if delay is None else at + timedelta(days=delay)}
        values.append(tuple(known.get(name) for name in names))
    return spark.createDataFrame(values, SCHEMAS["card_txns"])


def arrive(spark, folder, batches, start_job):
    """Each batch lands and is read by a job started anew."""
    for i, rows in enumerate(batches):
        feed(spark, *rows).write.parquet(f"{folder}/landing/{i}")
        start_job(spark, f"{folder}/landing/*", f"{folder}/out", f"{folder}/progress").awaitTermination()
    return f"{folder}/out"


BATCHES = [
    [("t1", 0, 0), ("t2", 1, 0), ("t2", 1, 0), ("t3", 2, 0), ("far", 500_000, 0)],  # the last is a year ahead
    [("t4", 3, 60), ("t1", 0, 0), ("none", 4, None)],
    [("t5", 5, 400), ("none", 4, None), ("t4", 3, 60)],
]


def test_features_keep_late_rows_and_drop_repeats(spark, tmp_path):
    out = arrive(spark, str(tmp_path), BATCHES, jobs.start_transaction_features)
    rows = jobs.stored_rows(spark, out)
    assert rows.columns == jobs.FEATURE_STREAM_COLUMNS
    assert sorted(row.txn_id for row in rows.collect()) == ["far", "none", "t1", "t2", "t3", "t4", "t5"]
    assert spark.read.parquet(out).count() == 7


def test_velocity_counts_rows_that_arrive_a_year_late(spark, tmp_path):
    out = arrive(spark, str(tmp_path), BATCHES, jobs.start_customer_velocity)
    assert [tuple(row) for row in jobs.velocity_alerts(spark, out).collect()] == [("c1", START, 6, 60.0)]
