"""Every pipeline step on small tables with nulls, ties and repeated rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, kept string"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen".split()


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS * 8)
    rows = [(1, long, "en", "a", 5, "r", "k"), (2, long, None, None, None, None, None), (2, long, None, None, None, None, None),
            (3, long + " more", "en", "a", 5, "r", "k"), (4, None, None, "b", None, None, None), (5, "", "de", "b", 0, "", ""),
            (6, "short and unlike", "fr", "é", 9, "", ""), (7, " ".join(WORDS[::-1] * 5), None, "b", 1, "", ""),
            (None, "no id at all", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted((row.doc_id for row in df.collect()), key=lambda one: (one is None, one))


def test_copies_go(spark, docs):
    out = corpus_pipeline.drop_copies(spark, docs, "")
    assert out.columns == docs.columns and ids(out) == [1, 3, 4, 6, 7, None]
    kept = {row.doc_id: row for row in out.collect()}
    assert (kept[1].row, kept[1].kept, kept[1].source) == ("r", "k", "a")


def test_near_copies_go(spark, docs):
    out = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert out.columns == docs.columns and ids(out) == [1, 4, 6, 7, None]


def test_mix_holds_all_sources(spark, docs):
    out = corpus_pipeline.mix_sources(spark, docs, "")
    assert out.columns == docs.columns and {row.source for row in out.collect()} >= {"a", "b", None}


def test_encoding(spark, docs):
    out = {row.doc_id: row for row in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert out[5].n_tokens == out[4].n_tokens == 0 and out[6].n_tokens == len(out[6].token_ids) > 0


def test_quality_step_keeps_good_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.keep_good(spark, docs, data_dir)
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    kept = set(ids(out))
    agreed = [(key in kept) == bool(good) for key, good in labels.items()]
    assert out.columns == docs.columns and sum(agreed) / len(agreed) > 0.9


@pytest.mark.parametrize("step", ["drop_copies", "drop_near_copies", "mix_sources", "encode_texts"])
def test_empty_table(spark, docs, step):
    assert getattr(corpus_pipeline, step)(spark, docs.limit(0), "").count() == 0


def test_staged_tables_go_with_the_next_step(spark, docs):
    import os

    corpus_pipeline.drop_copies(spark, docs, "").collect()
    staged = list(corpus_pipeline._LEFT)
    assert staged and all(map(os.path.isdir, staged))
    corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert not any(map(os.path.exists, staged))
