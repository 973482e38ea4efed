"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder with the tables; each but the last returns
documents with their columns as they came. ``run`` writes every step's result
to the shared folder and continues from there, so a lost executor never sets
the job back by more than a step.

A step's result must be stored before the next step is called: a step begins by
deleting the tables that the one before it staged on its way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, exact_dedup, jobs, mixing, quality, simhash
from ledgerline.llm.common import listing_staged, read, remove_staged, stage

Step = Callable[[SparkSession, DataFrame, str], DataFrame]
_LEFT: list[str] = []  # folders that the last step staged


def _tidy(step: Step) -> Step:
    """Free what the step before staged; remember what this one stages."""
    @wraps(step)
    def tidied(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_staged(spark, _LEFT)
        with listing_staged() as folders:
            result = step(spark, docs, data_dir)
        _LEFT.extend(folders)
        return result

    return tidied


@_tidy
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, "text", jobs.quality_model(docs, data_dir), "__score")
    return scored.filter(F.col("__score") >= jobs.GOOD).drop("__score")


def _kept(docs: DataFrame, mark: Callable[..., DataFrame]) -> DataFrame:
    """The documents that ``mark`` keeps. Only row numbers go through its joins, not texts."""
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    marked = mark(numbered.select("row", "doc.doc_id", "doc.text"), "doc_id", "text", carry=["row"])
    dropped = stage(marked.filter(~F.col("kept")).select("row"), "dropped")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


@_tidy
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return _kept(docs, exact_dedup.mark_duplicates)


@_tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept(docs, simhash.near_duplicates)


@_tidy
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target sizes; a document taken twice gives two rows."""
    sized = docs.withColumn("__size", mixing.word_count("text"))
    queued = mixing.fair_queue(sized, "doc_id", "source", "__size", jobs.SOURCE_WEIGHTS)
    return mixing.mixed_rows(queued).select(docs.columns)


@_tidy
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, in training order."""
    ranks = bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, "text", ranks).select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    remove_staged(spark, _LEFT)
    return docs
