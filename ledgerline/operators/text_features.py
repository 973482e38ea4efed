"""Term weighting over token tables: TF-IDF and class-based TF-IDF.

Documents become a long table of (document, term, count) rows; document
frequencies and topic totals are grouped aggregates over it, and per-document
normalisation is a window partitioned by document, bounded by its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import tokens


def term_counts(docs: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """(doc, term, count) for every token occurrence of each document."""
    return (docs.select(doc_col, F.explode(tokens(text_col)).alias("term"))
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("count")))


def fit_idf(train_docs: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """Smoothed IDF per training term: ``ln((1 + N) / (1 + df)) + 1``."""
    n_docs = train_docs.agg(F.count(F.lit(1)).alias("__N"))
    df = (train_docs.select(doc_col, F.explode(F.array_distinct(tokens(text_col))).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.crossJoin(n_docs).select(
        "term", "df", (F.log((1 + F.col("__N")) / (1 + F.col("df"))) + 1).alias("idf"))


def tfidf(docs: DataFrame, idf: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """Unit-length TF-IDF rows (doc, term, weight); terms outside the vocabulary are dropped."""
    weighted = term_counts(docs, doc_col, text_col).join(idf, "term") \
        .withColumn("__w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(doc_col)))
    return weighted.select(doc_col, "term", (F.col("__w") / norm).alias("weight"))


def class_tfidf_top_terms(docs: DataFrame, topic_col: str, text_col: str,
                          top: int = 10) -> DataFrame:
    """The ``top`` terms of each topic by class-based TF-IDF.

    weight = (count of the term in the topic / tokens of the topic) * ln(1 + A / f),
    with A the mean tokens per topic and f the term's count over all topics.
    """
    counts = term_counts(docs, topic_col, text_col)
    topic_tot = counts.groupBy(topic_col).agg(F.sum("count").alias("__tt"))
    term_tot = counts.groupBy("term").agg(F.sum("count").alias("__f"))
    mean_tokens = topic_tot.agg(F.avg("__tt").alias("__A"))
    weighted = (counts.join(topic_tot, topic_col).join(term_tot, "term").crossJoin(mean_tokens)
                .withColumn("weight", (F.col("count") / F.col("__tt")) *
                            F.log(1 + F.col("__A") / F.col("__f"))))
    order = Window.partitionBy(topic_col).orderBy(F.desc("weight"), F.asc("term"))
    return (weighted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select(F.col(topic_col).alias("topic"), F.col("rank").cast("int"), "term", "weight"))
