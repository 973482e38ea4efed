"""Model and metric rules on small made-up tables: edge cases and how names, weights and counts line up."""

import os

import numpy as np
import pytest

from ledgerline.operators import metrics
from ledgerline.operators.ordering import exact_quantiles


def test_rand_index_of_one_pair_is_one(spark):
    pair = spark.createDataFrame([("a", "x")], "label string, cluster string")
    assert metrics.adjusted_rand_index(pair, "label", "cluster").first().ari == 1.0


def test_quantiles_of_a_value_that_most_rows_have(spark):
    rows = [("a", 0.0)] * 980 + [("a", float(i)) for i in range(1, 21)] + [("b", 1.0), ("b", 2.0), ("b", None)]
    probs = {"low": 0.25, "high": 0.99}
    got = exact_quantiles(spark.createDataFrame(rows, "kind string, value double"), "kind", "value", probs, 4)
    for row in got.collect():
        values = [value for kind, value in rows if kind == row.kind and value is not None]
        assert row.n == len(values)
        assert np.allclose([row.low, row.high], np.quantile(values, list(probs.values())))
    assert got.count() == 2
