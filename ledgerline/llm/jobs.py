"""The corpus operators applied to the stored tables, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, exact_dedup, fingerprints, mixing, neighbours, personal_data, quality, secret_scan, simhash, token_counts,
    url_filter)
from ledgerline.llm.common import digest_of_list, read, stage, text_of

#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 1024
#: Score from which on a document counts as good.
GOOD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode the ids again: token count and digests of both."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, "text", ranks), "token_ids", ranks)
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        digest_of_list(F.col("token_ids")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, "text", vocabulary).select(
        "doc_id", F.octet_length(text_of("text")).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and digest of the base spans, and the list of all spans."""
    def listed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter(spans, lambda span: span["base"])
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col(spans)).alias("spans"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, also inside encoded layers."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(secret_scan.scan_secrets(docs, "text"), "secrets", secret_scan.KINDS)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    trees = personal_data.train_trees(docs, "text")
    return _span_report(personal_data.scan_personal(docs, "text", trees), "personal", personal_data.KINDS)


def held_out(key: str) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, data_dir: str) -> quality.AttentionModel:
    labels = read(docs.sparkSession, data_dir, "labels").filter(~held_out("doc_id"))
    return quality.train_quality(docs, "doc_id", "text", labels, "quality")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a document is good, for all documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, "text", quality_model(docs, data_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the number of equal documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exact_dedup.normalised("text"), 256))
    return exact_dedup.mark_duplicates(docs, "doc_id", "text", carry=["doc_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its SimHash and the smallest id among its near-duplicates."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, "doc_id", "text", carry=["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes from it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    queued = mixing.fair_queue(stage(docs, "document-sizes"), "doc_id", "source", "size", SOURCE_WEIGHTS)
    in_order = queued.orderBy(F.get("finish_times", F.lit(0)).asc_nulls_last(), "doc_id")
    return in_order.select("doc_id", "size", "source_size", "target",
                         (F.size("finish_times") * F.col("size")).cast("bigint").alias("taken"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare it with that and with the next document."""
    docs = read(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    paired = fingerprints.with_next(docs, "doc_id", "text", "print")
    paired = paired.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "print",
                           fingerprints.edited("text", F.col("next.text")).alias("edited"),
                           F.col("next.fingerprint").alias("next_print"))
    return fingerprints.add_fingerprint(paired, "edited", "edited_print").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("print").alias("fingerprint"),
        fingerprints.as_text("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness("print", "edited_print").alias("near_edited"),
        fingerprints.likeness("print", "next_print").alias("near_next"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("neighbour_id").alias("vec_id"), F.col("distance").alias("score"))
