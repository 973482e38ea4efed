"""Lemmas, subword ids, topics and retrieval jobs against hand-made rows and invariants."""

import os
from ledgerline.plans import corpus, topics


def test_lemmas_need_a_corpus_word(spark):
    # Made-up support messages for this test.
    rows = [(1, "My payments were stopped, and the fees keep rising!"),
            (2, "one payment; stop the morning charges"),
            (3, "Cities   and  boxes..."), (4, ""), (5, "city box")]
    docs = spark.createDataFrame(rows, "msg_id int, text string")
    got = {r.msg_id: r.lemmatized for r in corpus.lemmatize(docs, "msg_id", "text").collect()}
    assert got[1] == "my payment be stop, and the fee keep rising!"
    assert got[2] == "one payment; stop the morning charges"  # "charge" is not a corpus word
    assert got[3] == "city and box..."
    assert 4 not in got or got[4] == ""


def test_tokenize_wraps_and_cuts(spark):
    rows = [(1, "card blocked abroad"), (2, " ".join(["card"] * 400)), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "msg_id int, text string")
    vocab = corpus.corpus_vocabulary(docs, "text", 200)
    assert vocab[:5] == corpus.SPECIAL_TOKENS and "card" in vocab
    got = {r.msg_id: r for r in corpus.tokenize(docs, vocab, 16).collect()}
    cls, sep = vocab.index("[CLS]"), vocab.index("[SEP]")
    for r in got.values():
        assert r.input_ids[0] == cls and r.input_ids[-1] == sep
        assert r.n_tokens <= 16 and len(r.attention_mask) == r.n_tokens
    assert got[1].input_ids[1:-1] == [vocab.index("card"), vocab.index("blocked"), vocab.index("abroad")]
    assert got[2].truncated and got[2].n_tokens == 16
    assert got[3].input_ids == [cls, sep] and not got[3].truncated


def test_topics_cover_every_message(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    n = spark.read.parquet(os.path.join(data_dir, "support_msgs.parquet")) \
        .filter("text is not null").select("msg_id").distinct().count()
    found = topics.discover_topics(spark, data_dir, n_topics=3, n_components=4).collect()
    assert sum(r.size for r in found) == n
    clusters = topics.intent_discovery(spark, data_dir, k=3).collect()
    assert sum(r.size for r in clusters) == n
    assert all(r.purity is None or 0 < r.purity <= 1 for r in clusters)
