"""Call notes merged in any order, and customer snapshots that late arrivals don't change."""

import datetime as dt
import json

from ledgerline.operators import snapshots

REPLIES = "reply_id bigint, task string, request_key string, created_at timestamp_ntz, raw_reply string"


def test_snapshots_hold_what_was_known(spark):
    at = dt.datetime.fromisoformat
    customers = spark.createDataFrame([("a",), ("idle",)], "customer_id string")
    txns = spark.createDataFrame([
        ("a", at("2026-01-01"), at("2026-01-01"), 1.0), ("a", at("2025-12-31T23:59:59"), at("2026-01-01"), 2.0),
        ("a", at("2026-03-30T12:00:00"), at("2026-04-01"), 4.0),  # arrived on the day of a snapshot
        ("a", at("2026-03-01"), at("2026-03-02"), None), ("a", None, at("2026-03-02"), 8.0), ("b", at("2026-03-01"), at("2026-03-01"), 16.0)],
        "customer_id string, event_time timestamp_ntz, received_at timestamp_ntz, amount double")
    calls = spark.createDataFrame([(1, "a", "phone", at("2026-03-31T23:00:00"))] * 2 + [(2, "a", "Phone", at("2026-03-01")), (3, "a", "phone", at("2026-04-01"))],
                                  "msg_id bigint, customer_id string, channel string, sent_at timestamp_ntz")
    accounts = spark.createDataFrame([("a", at("2026-02-01")), ("a", at("2026-04-01T00:00:01"))], "customer_id string, opened_at timestamp_ntz")
    days = [dt.date(2026, 4, 1), dt.date(2026, 5, 1)]
    rows = snapshots.activity_snapshots(customers, txns, calls, accounts, days).orderBy("customer_id", "snapshot_date").collect()
    assert [tuple(row) for row in rows] == [
        ("a", days[0], 2, 1.0, 31, 1, 1, 2), ("a", days[1], 2, 4.0, 31, 2, 2, 3),
        ("idle", days[0], 0, 0.0, None, 0, 0, None), ("idle", days[1], 0, 0.0, None, 0, 0, None)]
    assert snapshots.activity_snapshots(customers.limit(0), txns, calls, accounts, days).count() == 0
