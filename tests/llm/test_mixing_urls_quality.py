"""Source mixing, URL judgement and the quality classifier on small made-up tables."""

import random

import numpy as np

from ledgerline.llm import mixing, quality, url_filter


def brute_targets(sizes, weights, share, repeats):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: repeats * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def test_mix_reaches_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", "c", "c", "é", None]), draw.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:2], "doc_id int, source string, size bigint")
    out = mixing.fair_queue(df, "doc_id", "source", "size", (3, 1, 2)).collect()
    sizes, taken = {}, {}
    for row in out:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.size * len(row.finish_times)
        assert len(row.finish_times) <= 2 and row.source_size >= row.size
    want = brute_targets(sizes, (3, 1, 2), 1.5, 2)
    for row in out:
        assert abs(row.target - want[row.source]) < 1e-6 * want[row.source] + 1e-6
    assert all(abs(taken[source] - want[source]) <= 30 for source in sizes)
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 15
    again = mixing.fair_queue(df.repartition(7), "doc_id", "source", "size", (3, 1, 2)).collect()
    assert sorted((r.doc_id, r.finish_times) for r in again) == sorted((r.doc_id, r.finish_times) for r in out)
    assert mixing.fair_queue(df.limit(0), "doc_id", "source", "size", (3, 1, 2)).count() == 0


def test_the_mix_ends_where_its_words_run_out(spark):
    draw = random.Random(5)
    rows = [(draw.choice([0.5, draw.random(), 1 + draw.random() / 1e9]), draw.randint(0, 9)) for _ in range(4000)]
    times = spark.createDataFrame(rows, "time double, size bigint").cache()
    total = sum(size for _, size in rows)
    for budget in (0, 1, total // 3, total // 2, total - 7, total, 2 * total):
        want, words = -1.0, 0
        for time in sorted({time for time, _ in rows}):
            size = sum(size for at, size in rows if at == time)
            if words + size > budget:
                want = time if words + size / 2 <= budget else want
                break
            want, words = time, words + size
        assert mixing.end_of_mix(times, budget) == want
    assert mixing.end_of_mix(times.limit(0), 5.0) == -1.0


RULES = (url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/"))


def test_urls(spark):
    urls = [None, "", "no host", "http://A.Bad.COM/x/1?q#f", "http://bad.com/y", "ftp://notbad.com/x/", "http://com", "x://u?a://b/c"]
    rows = [(i, url, "old") for i, url in enumerate(urls)] + [(50 + i, f"http://site{i}.com/page", "") for i in range(40)]
    rows += [(100 + i, f"http://bad.com/x/{i}", "") for i in range(40)] + [(200, "http://www.bad.org/x/1", "")]
    out = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id int, url string, host string"), "url", RULES).collect()}
    assert len(out) == len(rows)
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.bad.com", "/x/1", "bad.com/x/"), ("bad.com", "/y", "com/"),
        ("notbad.com", "/x/", "com/"), ("com", "", None), ("u", "", None)]
    assert out[3].verdict == "block" and out[4].verdict == "allow" and out[200].verdict == "block"
    assert all(r.verdict in ("allow", "block") for r in out.values())


def test_whole_urls_are_scored(spark):
    rows = [(i, f"http://site{i}.com/page?ref=friend#top") for i in range(60)]
    rows += [(100 + i, f"http://bad.com/x/{i}?buy=pills#now") for i in range(60)]
    asked = ["site7.org/page", "bad.org/x/7", "http://a.org/1?ref=friend#top", "http://a.org/1?buy=pills#now"]
    rows += [(200 + i, url) for i, url in enumerate(asked)]
    out = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id int, url string"), "url", RULES).collect()}
    assert out[200].score > out[201].score and out[202].score > out[203].score


def test_quality_on_held_out_rows(spark):
    draw = random.Random(3)

    def text(good):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 400))]
        if not good:  # one bad stretch among good ones
            words[5:15] = ["$$$ ||| %%%"] * 60
        return " ".join(words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows + [(700, None, None), (701, "", None)], "doc_id int, text string, good int")
    model = quality.train_quality(df, "doc_id", "text", df.filter("doc_id < 400"), "good")
    out = {r.doc_id: r.score for r in quality.score_quality(df, "text", model).collect()}
    assert np.mean([(out[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert 0 <= out[700] == out[701] <= 1
    untrained = quality.train_quality(df, "doc_id", "text", df.limit(0), "good")
    assert {r.score for r in quality.score_quality(df, "text", untrained).collect()} == {1.0}


def test_quality_gradients_are_numerically_right():
    draw = np.random.default_rng(4)
    shapes = {"encode": (quality.FEATURES, 5), "encode_bias": (5,), "content": (5, 3), "gate": (5, 3), "attend": (3,),
              "score": (5,), "score_bias": (1,)}
    model = quality.AttentionModel({name: draw.normal(size=shape) for name, shape in shapes.items()}, 0.5)
    rows, starts, good = draw.random((9, quality.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.forward(rows, starts)["score"]
        return -np.mean(good * np.log(score) + (1 - good) * np.log(1 - score))

    for name, gradient in model.gradients(rows, starts, good).items():
        for at in [tuple(draw.integers(0, size) for size in shapes[name]) for _ in range(4)]:
            before = model.weights[name][at]
            model.weights[name][at] = before + 1e-6
            above = loss()
            model.weights[name][at] = before - 1e-6
            assert abs((above - loss()) / 2e-6 - gradient[at]) < 1e-6
            model.weights[name][at] = before


def test_training_takes_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAIN_PASSAGES", 40)
    seen = []
    monkeypatch.setattr(quality, "fit", lambda documents, good: seen.append(([len(one) for one in documents], good.tolist())))
    texts = [(i, "word " * 2000, "") for i in range(6)] + [(10, "tiny", ""), (11, "x" * 200_000, ""), (12, None, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in [*range(6), 10, 11, 12]], "doc_id int, quality int")
    quality.train_quality(spark.createDataFrame(texts, "doc_id int, text string, quality string"), "doc_id", "text", labels, "quality")
    lengths, _ = seen[0]
    assert set(lengths) <= {1, 10} and lengths.count(10) == 3 and sum(lengths) <= 40
