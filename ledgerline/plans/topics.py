"""Unsupervised views of support messages: intent clusters and discovered topics.

Messages are embedded (hashed term counts by default), clustered with
MLlib's distributed k-means and, for topics, first reduced with PCA. Topic
words come from class-based TF-IDF, and messages far from every centre form
an outlier topic. All steps are distributed fits or partial aggregates.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators import metrics
from ledgerline.operators.embeddings import EmbedderFactory, embed
from ledgerline.operators.text_features import class_tfidf_top_terms
from ledgerline.sources.tables import read_table

SEED = 42
OUTLIER_TOPIC = -1


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_table(spark, data_dir, "support_msgs").dropDuplicates(["msg_id"]) \
        .filter(F.col("text").isNotNull())
    body = T.strip_boilerplate("text")
    return msgs.select("msg_id", "intent", F.when(F.trim(body) != "", body).otherwise(F.col("text"))
                       .alias("body"))


def _vectors(bodies: DataFrame, embedder: EmbedderFactory | None) -> DataFrame:
    vecs = embed(bodies, "msg_id", "body", embedder).select(
        F.col("id").alias("msg_id"), array_to_vector("vec").alias("features"))
    return bodies.join(vecs, "msg_id")


def intent_discovery(spark: SparkSession, data_dir: str, k: int | None = None,
                     embedder: EmbedderFactory | None = None) -> DataFrame:
    """Clusters of message meaning set against the known intents.

    ``k`` defaults to the number of known intents. One row per cluster: its
    size, its most common known intent, that intent's share (purity), and the
    adjusted Rand index of all labelled messages, the same on every row.
    """
    bodies = _bodies(spark, data_dir)
    if k is None:
        k = max(2, bodies.agg(F.count_distinct("intent")).first()[0])
    data = _vectors(bodies, embedder).cache()
    # The vectors have unit length, so Euclidean assignment equals cosine assignment,
    # and a message without any token (a zero vector) is still placed.
    model = KMeans(k=k, seed=SEED, maxIter=50).fit(data)
    clustered = model.transform(data).select("msg_id", "intent", F.col("prediction").alias("cluster"))
    labelled = clustered.filter(F.col("intent").isNotNull())
    ari = metrics.adjusted_rand_index(labelled, "intent", "cluster").select("ari")
    per = labelled.groupBy("cluster", "intent").agg(F.count(F.lit(1)).alias("n"))
    top = per.withColumn("__r", F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc("n"), "intent"))).filter("__r = 1")
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                             F.count("intent").alias("labelled"))
    out = sizes.join(top.select("cluster", F.col("intent").alias("top_intent"), "n"), "cluster", "left") \
        .crossJoin(ari)
    return out.select("cluster", "size", "labelled", "top_intent",
                      F.when(F.col("labelled") > 0, F.col("n") / F.col("labelled")).alias("purity"),
                      "ari")


def discover_topics(spark: SparkSession, data_dir: str, n_topics: int = 8, n_components: int = 16,
                    outlier_share: float = 0.05, n_words: int = 8,
                    embedder: EmbedderFactory | None = None) -> DataFrame:
    """Topics of support messages: embed, reduce with PCA, cluster, name by class TF-IDF.

    A message whose distance to its centre is above its cluster's
    ``1 - outlier_share`` quantile joins topic -1. One row per topic with its
    size, its highest-weighted words and an example message id.
    """
    bodies = _bodies(spark, data_dir)
    data = _vectors(bodies, embedder)
    pca = PCA(k=n_components, inputCol="features", outputCol="reduced").fit(data)
    reduced = pca.transform(data).select("msg_id", "body", "reduced").cache()
    model = KMeans(k=n_topics, seed=SEED, maxIter=50, featuresCol="reduced").fit(reduced)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    assigned = model.transform(reduced).select(
        "msg_id", "body", F.col("prediction").alias("cluster"), vector_to_array("reduced").alias("__v"))
    dist = assigned.join(F.broadcast(centres), "cluster").withColumn("distance", F.sqrt(F.aggregate(
        F.zip_with("__v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)))
    cut = dist.groupBy("cluster").agg(
        F.percentile_approx("distance", 1 - outlier_share, 10000).alias("__cut"))
    topics = dist.join(F.broadcast(cut), "cluster").withColumn(
        "topic", F.when(F.col("distance") > F.col("__cut"), F.lit(OUTLIER_TOPIC))
        .otherwise(F.col("cluster"))).select("msg_id", "body", "topic", "distance")
    words = class_tfidf_top_terms(topics, "topic", "body", n_words)
    named = words.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("rank", "term"))), lambda x: x["term"]).alias("words"))
    summary = topics.groupBy("topic").agg(
        F.count(F.lit(1)).alias("size"),
        F.min_by("msg_id", F.when(F.col("topic") == OUTLIER_TOPIC, -F.col("distance"))
                 .otherwise(F.col("distance"))).alias("example_msg_id"))
    return summary.join(named, "topic", "left").select(
        F.col("topic").cast("int"), "size", F.coalesce("words", F.array().cast("array<string>"))
        .alias("words"), "example_msg_id")
