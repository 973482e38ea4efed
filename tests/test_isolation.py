"""The isolation forest: its samples, and the alerts it gives."""

import os
from collections import Counter

import numpy as np
from pyspark.ml.functions import array_to_vector

from ledgerline.operators import isolation


def test_samples_are_uniform_and_repeatable(spark):
    rows = spark.range(400).selectExpr("concat('t', id) as id")
    drawn = [tuple(row) for row in isolation.draw_samples(rows, "id", 400, 200, 50, seed=1).collect()]
    again = [tuple(row) for row in isolation.draw_samples(rows.repartition(7), "id", 400, 200, 50, seed=1).collect()]
    assert sorted(drawn) == sorted(again) and len(set(drawn)) == 200 * 50
    assert set(Counter(tree for _, tree in drawn).values()) == {50}
    times = np.array([Counter(key for key, _ in drawn)[f"t{i}"] for i in range(400)])
    # Each row is due in 25 of the 200 samples, with a variance of 200 * 1/8 * 7/8.
    assert ((times - 25) ** 2).sum() / (200 / 8 * 7 / 8) < 400 + 5 * (2 * 400) ** 0.5


def test_far_points_are_strangest(spark):
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(size=(600, 3)), draw.normal(size=(5, 3)) + 12])
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "id int, x array<double>")
    rows = rows.select("id", array_to_vector("x").alias("features"))
    forest, m = isolation.fit_forest(rows, "id", "features")
    scores = {row.id: row.score for row in isolation.score_forest(rows, "id", "features", forest, m).collect()}
    assert m == 256 and forest["tree"].nunique() == 100
    assert set(sorted(scores, key=scores.get)[:5]) == set(range(600, 605))
    assert isolation.fit_forest(rows.limit(0), "id", "features")[1] == 0
