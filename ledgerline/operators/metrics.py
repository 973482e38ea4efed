"""Evaluation aggregates over tables of (label, prediction) pairs.

Everything starts from one grouped count of (label, prediction) pairs, a
table with at most classes^2 rows, so the heavy pass is a single aggregation
with map-side combine whatever the number of predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def contingency(pairs: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts per (label, prediction) as columns ``label``, ``pred``, ``n``."""
    return pairs.groupBy(F.col(label).alias("label"), F.col(pred).alias("pred")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _safe_ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_scores(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class seen as label or prediction; 0/0 is 0."""
    label_side = cells.groupBy(F.col("label").alias("class")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(0)).alias("tp"))
    pred_side = cells.groupBy(F.col("pred").alias("class")).agg(F.sum("n").alias("predicted"))
    joined = label_side.join(pred_side, "class", "full_outer").na.fill(
        0, ["support", "tp", "predicted"])
    p = _safe_ratio(F.col("tp"), F.col("predicted"))
    r = _safe_ratio(F.col("tp"), F.col("support"))
    return joined.select(
        F.col("class").cast("string").alias("class"), p.alias("precision"), r.alias("recall"),
        _safe_ratio(2 * p * r, p + r).alias("f1"), F.col("support").cast("bigint").alias("support"),
        F.col("tp"))


def classification_report(pairs: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class rows (by code point), then accuracy, macro avg and weighted avg rows."""
    scores = per_class_scores(contingency(pairs, label, pred))
    totals = scores.agg(F.sum("support").alias("N"), F.sum("tp").alias("TP"),
                        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                        F.avg("f1").alias("mf"),
                        F.sum(F.col("precision") * F.col("support")).alias("wp"),
                        F.sum(F.col("recall") * F.col("support")).alias("wr"),
                        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("N")
    def row(name, p, r, f, order):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        n.alias("support"), F.lit(order).alias("__order"))

    summary = totals.select(F.inline(F.array(
        row("accuracy", F.lit(None), F.lit(None), _safe_ratio(F.col("TP"), n), 1),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 2),
        row("weighted avg", _safe_ratio(F.col("wp"), n), _safe_ratio(F.col("wr"), n),
            _safe_ratio(F.col("wf"), n), 3),
    )))
    per_class = scores.select("class", "precision", "recall", "f1", "support",
                              F.lit(0).alias("__order"))
    return (per_class.unionByName(summary.select(
        "class", "precision", "recall", "f1", F.col("support").cast("bigint"), "__order"))
        .orderBy("__order", "class").drop("__order"))


def accuracy_macro_f1(pairs: DataFrame, label: str, pred: str) -> DataFrame:
    """Pairs, accuracy and the unweighted mean of per-class F1, in one row."""
    scores = per_class_scores(contingency(pairs, label, pred))
    return scores.agg(F.sum("support").cast("bigint").alias("n"),
                      _safe_ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
                      F.avg("f1").alias("macro_f1"))


def adjusted_rand_index(pairs: DataFrame, label: str, cluster: str) -> DataFrame:
    """Chance-corrected agreement of two labellings (Hubert and Arabie), in doubles."""
    cells = contingency(pairs, label, cluster)

    def c2(x):
        return x.cast("double") * (x.cast("double") - 1) / 2

    rows = cells.groupBy("label").agg(F.sum("n").alias("m"))
    cols = cells.groupBy("pred").agg(F.sum("n").alias("m"))
    i_sum = cells.agg(F.sum(c2(F.col("n"))).alias("I"), F.sum("n").alias("N"))
    a_sum = rows.agg(F.sum(c2(F.col("m"))).alias("A"))
    b_sum = cols.agg(F.sum(c2(F.col("m"))).alias("B"))
    stats = i_sum.crossJoin(a_sum).crossJoin(b_sum)
    expected = F.coalesce(F.try_divide(F.col("A") * F.col("B"), c2(F.col("N"))), F.lit(0.0))
    num = F.col("I") - expected
    den = (F.col("A") + F.col("B")) / 2 - expected
    return stats.select(F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n"),
                        F.when(den == 0, F.lit(1.0)).otherwise(F.try_divide(num, den)).alias("ari"))


def binary_report(pairs: DataFrame, label: str, pred: str) -> DataFrame:
    """classification_report for 0/1 labels, with class names '0' and '1'."""
    return classification_report(
        pairs.select(F.col(label).cast("string").alias("__l"),
                     F.col(pred).cast("string").alias("__p")), "__l", "__p")


def regression_metrics(pairs: DataFrame, label: str, pred: str) -> DataFrame:
    """MSE, RMSE and R^2 (1 - SSE / sum of squares about the mean label), one row."""
    err = F.col(label) - F.col(pred)
    stats = pairs.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("__var"))
    return stats.select("mse", F.sqrt("mse").alias("rmse"),
                        (1 - F.col("mse") / F.col("__var")).alias("r2"))


def rank_metrics(hits: DataFrame, query: str, rank: str, is_gold: str,
                 queries: DataFrame, k: int = 3) -> DataFrame:
    """Hit rate at ``k`` and mean reciprocal rank of the first gold hit; misses count 0."""
    first = hits.filter(F.col(is_gold)).groupBy(query).agg(F.min(rank).alias("__first"))
    per_q = queries.select(query).distinct().join(first, query, "left")
    return per_q.agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg(F.when(F.col("__first") <= k, 1.0).otherwise(0.0)).alias(f"hit_at_{k}"),
        F.avg(F.coalesce(1.0 / F.col("__first"), F.lit(0.0))).alias("mrr"))


def renumber(df: DataFrame, partition: str, order: list, out: str = "rank") -> DataFrame:
    """Dense 1.. numbering within each ``partition`` in ``order``."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(partition).orderBy(*order)))
