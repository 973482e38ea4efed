"""Model-backed jobs: distinct prompts, error rows, salted top-k, history and tree summaries."""

import json
import os
import random
from datetime import datetime

from pyspark.sql import functions as F
from ledgerline.operators.ordering import top_k_per_key


def test_top_k_per_key_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        rows.append((key, f"t{i:05d}", rnd.randrange(50)))
    df = spark.createDataFrame(rows, "key string, tid string, v int")
    got = top_k_per_key(df, "key", [F.desc("v")], 5, "tid", n_salts=16)
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[2], r[1]))[:5]
        for rank, r in enumerate(ordered, 1):
            want[(key, rank)] = r[1]
    assert {(r.key, r["rank"]): r.tid for r in got.collect()} == want
