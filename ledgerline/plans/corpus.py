"""Corpus preparation: lemmatised messages and subword ids for a transformer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.lemmas import candidates, irregular_lemma
from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

# Special tokens of a BERT-style vocabulary, in id order.
SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
MAX_TOKENS = 128
VOCAB_SIZE = 8000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_msgs").dropDuplicates(["msg_id"]) \
        .filter(F.col("text").isNotNull()).select("msg_id", "text")


def lemma_table(words: DataFrame) -> DataFrame:
    """(word, lemma) for every distinct lower-cased word of ``words.word``.

    Irregular forms map through a fixed list; other words take the first rule
    candidate that is itself a corpus word (payments -> payment only when
    'payment' occurs), else stay as they are. Work is per distinct word, and
    candidate checks are one join against the corpus vocabulary.
    """
    vocab = words.select("word").distinct()
    cands = vocab.select("word", F.explode(candidates(F.col("word"))).alias("c")).select(
        "word", F.col("c.priority").alias("priority"), F.col("c.lemma").alias("lemma"))
    known = cands.join(vocab.withColumnRenamed("word", "lemma"), "lemma", "left_semi")
    best = known.groupBy("word").agg(F.min(F.struct("priority", "lemma")).getField("lemma").alias("ruled"))
    return vocab.join(best, "word", "left").select(
        "word", F.coalesce(irregular_lemma(F.col("word")), F.col("ruled"), F.col("word")).alias("lemma"))


def lemmatize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, lemmatized): each word replaced by its lemma, punctuation and order kept."""
    pieces = docs.select(id_col, F.posexplode(F.split(F.col(text_col), r"\s+")).alias("pos", "piece")) \
        .filter(F.col("piece") != "")
    parts = pieces.select(
        id_col, "pos", F.regexp_extract("piece", r"^([^A-Za-z]*)", 1).alias("__pre"),
        F.regexp_extract("piece", r"^[^A-Za-z]*(.*?)[^A-Za-z]*$", 1).alias("__core"),
        F.regexp_extract("piece", r"^[^A-Za-z]*.*?([^A-Za-z]*)$", 1).alias("__post"),
        "piece").withColumn("word", F.lower("__core"))
    lemmas = lemma_table(parts.filter(F.col("word").rlike("^[a-z][a-z'-]*$")).select("word"))
    joined = parts.join(lemmas, "word", "left").withColumn(
        "out", F.when(F.col("lemma").isNull(), F.col("piece"))
        .otherwise(F.concat("__pre", "lemma", "__post")))
    return joined.groupBy(id_col).agg(F.array_join(F.transform(F.array_sort(
        F.collect_list(F.struct("pos", "out"))), lambda x: x["out"]), " ").alias("lemmatized"))


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support messages with every word replaced by its lemma, word order kept."""
    msgs = _messages(spark, data_dir)
    return msgs.join(lemmatize(msgs, "msg_id", "text"), "msg_id", "left").select(
        "msg_id", "text", F.coalesce("lemmatized", F.lit("")).alias("lemmatized"))


def _basic_words(text) -> F.Column:
    """Lower-cased words and single punctuation marks, as a BERT pre-tokenizer splits them."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\w+|[^\w\s])"), 1)


def corpus_vocabulary(docs: DataFrame, text_col: str, vocab_size: int = VOCAB_SIZE) -> list[str]:
    """A WordPiece vocabulary learnt from ``docs``: special tokens, characters, frequent words.

    Every character seen is present both as a word start and as a '##'
    continuation, so every word can be spelled; the remaining slots go to the
    most frequent whole words (ties by word). Its size is at most
    ``vocab_size`` plus the character set, a bound fixed by the caller.
    """
    words = docs.select(F.explode(_basic_words(text_col)).alias("w")).groupBy("w").count()
    chars = words.select(F.explode(F.split("w", "")).alias("c")).filter(F.col("c") != "").distinct()
    char_list = sorted(r["c"] for r in chars.collect())
    pieces = SPECIAL_TOKENS + char_list + [f"##{c}" for c in char_list]
    room = max(0, vocab_size - len(pieces))
    top = words.filter(F.length("w") > 1).orderBy(F.desc("count"), "w").limit(room)
    return pieces + [r["w"] for r in top.collect()]


def _encoder(vocab: list[str], max_tokens: int):
    def run(batches):
        from tokenizers import Tokenizer
        from tokenizers.models import WordPiece
        from tokenizers.normalizers import BertNormalizer
        from tokenizers.pre_tokenizers import BertPreTokenizer
        from tokenizers.processors import TemplateProcessing
        ids = {t: i for i, t in enumerate(vocab)}
        tok = Tokenizer(WordPiece(ids, unk_token="[UNK]"))
        tok.normalizer = BertNormalizer(lowercase=True, strip_accents=False)
        tok.pre_tokenizer = BertPreTokenizer()
        tok.post_processor = TemplateProcessing(
            single="[CLS] $A [SEP]", special_tokens=[("[CLS]", ids["[CLS]"]), ("[SEP]", ids["[SEP]"])])
        tok.enable_truncation(max_length=max_tokens)
        for pdf in batches:
            enc = tok.encode_batch([t or "" for t in pdf["text"]])
            yield pd.DataFrame({"msg_id": pdf["msg_id"], "input_ids": [e.ids for e in enc],
                                "attention_mask": [e.attention_mask for e in enc],
                                "truncated": [len(e.overflowing) > 0 for e in enc]})
    return run


def tokenize(docs: DataFrame, vocab: list[str], max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(msg_id, input_ids, attention_mask, truncated, n_tokens), one Arrow batch per call."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["msg_id"].dataType.simpleString()
    out = docs.select("msg_id", "text").mapInPandas(
        _encoder(vocab, max_tokens),
        f"msg_id {id_type}, input_ids array<int>, attention_mask array<int>, truncated boolean")
    return out.withColumn("n_tokens", F.size("input_ids"))


def tokenize_corpus(spark: SparkSession, data_dir: str, vocab: list[str] | None = None,
                    max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Support messages as subword ids cut at ``max_tokens``, [CLS] and [SEP] included.

    A pretrained vocabulary can be passed in; without one, a vocabulary is
    learnt from the messages themselves.
    """
    msgs = _messages(spark, data_dir)
    return tokenize(msgs, vocab or corpus_vocabulary(msgs, "text"), max_tokens)
