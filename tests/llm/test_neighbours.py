"""Approximate search against all distances, and how its buckets are visited."""

import math

import numpy as np
import pytest

from ledgerline.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<double>, rank string"  # rank: a name that the result uses too


def brute(rows, query, k):
    own = dict(rows)[query]
    far = sorted({(math.dist(own, vector), key) for key, vector in rows if key != query})
    return far[:k]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    spread = draw.normal(size=(1500, 16))
    close = draw.normal(size=16) + 0.01 * draw.normal(size=(700, 16))  # a dense group
    vectors = np.concatenate([spread, close, np.repeat(spread[:1], 40, axis=0)])
    return [(i, vector.tolist()) for i, vector in enumerate(vectors)]


def test_neighbours_found(spark, rows):
    odd = [(None, rows[0][1]), (9001, None), (9002, [0.0] * 16), (9003, [1.0, None] + [0.0] * 14),
           (9004, [float("nan")] + [1.0] * 15), (9005, [float("inf")] + [1.0] * 15), (9006, [1.0]), (9007, []), rows[50], rows[50]]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    asked = df.filter("vec_id % 50 = 0 or vec_id > 9000")
    found = {}
    for row in neighbours.nearest_neighbours(df, asked, "vec_id", "embedding").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.distance, row.neighbour_id))
    assert sorted(found) == [i for i in range(len(rows)) if i % 50 == 0]
    hits = 0
    vectors = dict(rows)
    for query, answers in found.items():
        answers.sort()
        assert [one[0] for one in answers] == list(range(1, len(answers) + 1)) and len(answers) <= 10
        assert answers == sorted(answers, key=lambda one: one[1:])
        for _, distance, other in answers:
            assert other != query and math.isclose(distance, math.dist(vectors[query], vectors[other]), abs_tol=1e-12)
        want = brute(rows, query, 10)
        hits += len({one[1] for one in want} & {one[2] for one in answers})
    assert hits >= 0.9 * 10 * len(found)
    assert [one[2] for one in found[0]] == list(range(2200, 2210))  # equal vectors: smaller ids first


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 0.0], ""), (3, [0.0, 1.0], "")], SCHEMA)
    found = neighbours.nearest_neighbours(df, df, "vec_id", "embedding", found=0.999).collect()
    assert {(row.query_id, row.rank): row.neighbour_id for row in found} == {
        (1, 1): 2, (1, 2): 3, (2, 1): 1, (2, 2): 3, (3, 1): 1, (3, 2): 2}
    for vectors, queries in [(df.limit(0), df), (df, df.limit(0)), (df.limit(0), df.limit(0))]:
        assert neighbours.nearest_neighbours(vectors, queries, "vec_id", "embedding").count() == 0


def test_buckets_are_visited_in_order_of_chance():
    draw = np.random.default_rng(5)
    sample = draw.normal(size=(400, 12))
    tables = neighbours.make_tables(sample, 1.5, 50_000, n_tables=1)
    hits = []
    for query in sample[:60]:
        step = draw.normal(size=(200, 12))
        near = query + 1.5 * step / np.linalg.norm(step, axis=1)[:, None]
        numbers = tables.buckets(near)[:, 0]
        visited = tables.visits(query, 0.9)
        assert len(set(visited.tolist())) == len(visited)
        hits.append([np.isin(numbers, visited[:n]).mean() for n in (len(visited) // 2, len(visited))])
    half, all_ = np.mean(hits, axis=0)
    assert 0.88 <= all_ <= 0.98 and half > 0.75  # the first half holds most of them


def test_slot_search_equals_brute_force():
    draw = np.random.default_rng(6)
    vectors = draw.integers(0, 4, size=(300, 3)).astype(float)  # many ties
    ids, buckets = draw.permutation(300), draw.integers(0, 7, size=300)
    slot = neighbours.Slot(ids, vectors, buckets)
    queries = draw.normal(size=(20, 3))
    visits = [draw.choice(9, size=draw.integers(1, 5), replace=False) for _ in queries]
    row, found, distance = slot.search(queries, visits, 4)
    for i, query in enumerate(queries):
        inside = np.flatnonzero(np.isin(buckets, visits[i]))
        want = sorted((math.dist(query, vectors[j]), int(ids[j])) for j in inside)[:4]
        assert found[row == i].tolist() == [one[1] for one in want]
        assert np.allclose(distance[row == i], [one[0] for one in want])
