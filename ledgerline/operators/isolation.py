"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Each tree is grown from its own sample of ``min(256, n)`` rows. Rows are
numbered once, and the trees draw their numbers, so no row is hashed for every
tree and only the drawn rows are moved. Trees are fitted in parallel with ``applyInPandas`` (one
group per tree, a few hundred rows each), gathered as small node tables
(at most 2 * 256 nodes per tree, a proven bound) and broadcast to score every
row in Arrow-batched ``mapInPandas`` tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import gapless_index
from ledgerline.session import ship_package

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, depth int")


def average_path(n):
    """c(n): the average path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return node_id
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][0:4] = [f, t, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _fit_trees(seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("id")  # rows arrive in any order
        x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vec"]])
        m = len(x)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(x, rng, max(1, math.ceil(math.log2(max(m, 2)))))
        rows = [(tree, i, f, t, le, ri, size, depth)
                for i, (f, t, le, ri, size, depth) in enumerate(nodes)]
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left",
                                           "right", "size", "depth"])
    return run


def draw_samples(rows: DataFrame, id_col: str, n: int, n_trees: int, m: int, seed: int) -> DataFrame:
    """``(id, tree)``: ``m`` of the ``n`` rows for each tree, every choice of ``m`` rows equally likely.

    Rows are numbered in the order of one hash, and each tree draws its numbers.
    What a tree gets depends on the ids and the seed alone. The result has
    ``n_trees * m`` rows, whatever the size of the table.
    """
    rng = np.random.default_rng(seed)
    drawn = [(tree, int(place)) for tree in range(n_trees) for place in rng.choice(n, m, replace=False)]
    drawn = rows.sparkSession.createDataFrame(drawn, "tree int, place bigint")
    ids = rows.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), id_col).alias("__h"))
    numbered = gapless_index(ids, [F.col("__h"), F.col("id")], "place")
    return numbered.join(F.broadcast(drawn), "place").select("id", "tree")


def fit_forest(rows: DataFrame, id_col: str, features_col: str, n_trees: int = 100,
               sample_size: int = 256, seed: int = 42) -> tuple[pd.DataFrame, int]:
    """Fit ``n_trees`` isolation trees; returns the node table and the per-tree sample size m.

    ``id_col`` must be unique.
    """
    ship_package(rows.sparkSession)
    n = rows.count()
    m = min(sample_size, n)
    if m == 0:
        return pd.DataFrame(columns=NODE_SCHEMA.replace(" int", "").split(", ")), 0
    samples = draw_samples(rows, id_col, n, n_trees, m, seed)
    vecs = rows.select(F.col(id_col).alias("id"), vector_to_array(features_col).alias("vec"))
    picked = vecs.join(F.broadcast(samples), "id")
    nodes = picked.groupBy("tree").applyInPandas(_fit_trees(seed), NODE_SCHEMA)
    return nodes.toPandas(), m


def _scorer(forest: pd.DataFrame, m: int, id_type: str):
    trees = []
    for _, t in forest.groupby("tree"):
        t = t.sort_values("node")
        trees.append((t["feature"].to_numpy(), t["threshold"].to_numpy(), t["left"].to_numpy(),
                      t["right"].to_numpy(), t["size"].to_numpy(), t["depth"].to_numpy()))
    cm = float(average_path([m])[0]) if m > 1 else 1.0

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vec"]])
            total = np.zeros(len(x))
            for feat, thr, left, right, size, depth in trees:
                node = np.zeros(len(x), dtype=np.int64)
                active = feat[node] >= 0
                while active.any():
                    idx = np.nonzero(active)[0]
                    f = feat[node[idx]]
                    go_left = x[idx, f] < thr[node[idx]]
                    node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
                    active = feat[node] >= 0
                total += depth[node] + average_path(size[node])
            mean_path = total / max(len(trees), 1)
            yield pd.DataFrame({"id": pdf["id"], "score": -np.power(2.0, -mean_path / cm)})
    return run


def score_forest(rows: DataFrame, id_col: str, features_col: str, forest: pd.DataFrame,
                 m: int) -> DataFrame:
    """(id, score) with score = -2^(-mean path / c(m)); lower is stranger."""
    ship_package(rows.sparkSession)
    id_type = rows.schema[id_col].dataType.simpleString()
    vecs = rows.select(F.col(id_col).alias("id"), vector_to_array(features_col).alias("vec"))
    return vecs.mapInPandas(_scorer(forest, m, id_type), f"id {id_type}, score double")
