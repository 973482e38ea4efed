"""Spending history and feature vectors: independent SQL, brute force and the promises to later batches."""

import os
import random
from datetime import datetime, timedelta

import pytest

from ledgerline.operators.encoding import encode, fit_encoder
from ledgerline.operators.history import customer_history
from ledgerline.plans import features, reference_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["customer_history_features", "transaction_feature_matrix"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(features, name)(spark, data_dir), reference_sql.load(name), data_dir)


def test_history_of_one_busy_customer(spark):
    draw = random.Random(3)
    start = datetime(2026, 3, 1)
    rows = [(i, "busy" if i % 5 else f"c{i % 3}", start + timedelta(minutes=30 * draw.randint(0, 4000)),
             draw.choice([None, 0.1, 19.99, 1e12]), "old") for i in range(900)]
    rows += [(9000, "busy", None, 5.0, "old"), (9001, "alone", start, 5.0, "old")]
    rows += [(9002 + i, "edge", start + timedelta(days=days), 7.0, "old") for i, days in enumerate([0, 7, 30, 37.00001])]
    df = spark.createDataFrame(rows, "txn_id int, customer_id string, event_time timestamp_ntz, amount double, customer_avg_txn string")
    found = {row.txn_id: row for row in customer_history(df).collect()}
    assert len(found) == len(rows)
    for key, customer, at, _, _ in rows:
        past = [(t, a) for _, c, t, a, _ in rows if c == customer and t and at and t < at]
        amounts = [a for _, a in past if a is not None]
        recent = [a for t, a in past if a is not None and t >= at - timedelta(days=30)]
        row = found[key]
        assert row.customer_avg_txn == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
        assert row.avg_txn_amount_30d == (pytest.approx(sum(recent) / len(recent)) if recent else None)
        assert row.frequency_last_7d == sum(t >= at - timedelta(days=7) for t, _ in past)
        assert row.days_since_last_txn == ((at - max(t for t, _ in past)).days if past else None)


def test_later_rows_change_no_history(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = features.cleaned_features(spark, data_dir).select("txn_id", "customer_id", "event_time", "amount")
    early = rows.filter("event_time < '2026-03-01'")
    before = {row.txn_id: tuple(row) for row in customer_history(early).collect()}
    after = {row.txn_id: tuple(row) for row in customer_history(rows).collect()}
    assert before and all(after[key] == row for key, row in before.items())


SCHEMA = "id int, x double, flat int, empty double, kind string, features string"


def test_a_second_batch_is_encoded_alike(spark, tmp_path):
    first = spark.createDataFrame([(1, 1.0, 4, None, "b", ""), (2, 3.0, 4, None, None, ""), (3, None, 4, None, "", ""),
                                   (4, float("nan"), None, None, "é", "")], SCHEMA)
    columns = ["x", "flat", "empty"], ["kind"]
    fit_encoder(first, *columns).write.parquet(str(tmp_path / "encoder"))
    encoder = spark.read.parquet(str(tmp_path / "encoder"))
    vectors = {row.id: row.features for row in encode(first, encoder, *columns).collect()}
    deviation = 0.5 ** 0.5
    assert vectors[1] == pytest.approx([-1 / deviation, 0, 0, 0, 1, 0, 0])  # '', 'b', 'unknown', 'é'
    assert vectors[3] == pytest.approx([0, 0, 0, 1, 0, 0, 0]) and vectors[2][3:] == [0, 0, 1, 0] and vectors[4][3:] == [0, 0, 0, 1]
    later = spark.createDataFrame([(5, 1.0, 9, 8.0, "b", ""), (6, None, None, None, "new", "")], SCHEMA)
    vectors |= {row.id: row.features for row in encode(later, encoder, *columns).collect()}
    assert vectors[5] == vectors[1] and vectors[6] == pytest.approx([0] * 7)


def test_stored_encoder_encodes_the_feed_again(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    first = features.transaction_feature_matrix(spark, data_dir, str(tmp_path / "a"))
    again = features.transaction_feature_matrix(spark, data_dir, str(tmp_path / "b"), str(tmp_path / "a/encoder"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    sizes = {(len(row.features), sum(row.features[8:])) for row in first.collect()}
    assert len(sizes) == 1 and sizes.pop()[1] == 3
