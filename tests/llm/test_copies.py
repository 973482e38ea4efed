"""Exact and near copies against brute force over small made-up tables."""

import random

import numpy as np
import pytest

from ledgerline.llm import exact_dedup, fingerprints, simhash

SCHEMA = "doc_id int, text string, kept string"  # a column whose name the operators use too


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    base = [draw.choices(words, k=draw.randint(0, 120)) for _ in range(40)]
    texts = [" ".join(one) for one in base] * 2 + ["  ".join(one) for one in base[:10]]
    for one in base:
        edited = list(one)
        if edited:
            edited[draw.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    found = [(i, text, "x") for i, text in enumerate(texts)]
    return found + [(500, None, None), (501, "", None), (None, "alone here", None), (3, texts[3], "y"), (3, texts[3], "y")]


def test_exact_copies(spark, rows):
    out = exact_dedup.mark_duplicates(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert len(out) == len(rows)
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(" ".join((text or "").split()) if text else "", []).append(key)
    for row in out:
        group = groups[" ".join((row.text or "").split())]
        assert row.group_size == len(group)
        assert row.keep_id == min((key for key in group if key is not None), default=None)
    assert sum(row.kept for row in out) == len(groups)


def test_near_copies(spark, rows):
    out = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    bits = np.array([row.fingerprint for row in out]).view(np.uint64)
    group = list(range(len(out)))
    for i in range(len(out)):
        for j in range(i):
            if int(bits[i] ^ bits[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if one == old else one for one in group]
    for i, row in enumerate(out):
        keys = [out[j].doc_id for j in range(len(out)) if group[j] == group[i] and out[j].doc_id is not None]
        assert row.component_id == min(keys, default=None)
    assert sum(row.kept for row in out) == len(set(group))


def test_crowded_group_is_connected_completely():
    draw = np.random.default_rng(1)
    values = [int(draw.integers(1 << 62))]
    for _ in range(1500):  # a chain of single-bit steps
        values.append(values[-1] ^ (1 << int(draw.integers(64))))
    group = np.unique(np.array(values, np.uint64))
    pivots = draw.integers(0, 1 << 62, 8).astype(np.uint64)
    linked = sum(len(members) for members, _ in simhash.connect(group, pivots, 4))
    assert linked == len(group) - 1


@pytest.mark.parametrize("n", [1, 10_000, 10_000_000, 10 ** 11])
def test_masks_cover_every_pair(n):
    draw = random.Random(n)
    masks = simhash.block_masks(n, 4)
    for _ in range(500):
        difference = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & difference for mask in masks)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(empty, "doc_id", "text").count() == 0
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0


def test_fingerprints_estimate_jaccard_and_successors(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).fillna("", ["text"])
    out = fingerprints.with_next(df, "doc_id", "text", "print")
    out = out.withColumn("next_print", out["next.fingerprint"]).withColumn("near", fingerprints.likeness("print", "next_print")).collect()
    assert len(out) == len(rows)

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    errors, after = [], {}
    for row in out:
        a, b = shingles(row.text), shingles(row.next.text)
        errors.append(row.near - (len(a & b) / len(a | b) if a | b else 1.0))
        after[row.doc_id] = row.next.text
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.25
    assert after[501] == "" and after[10] == rows[9][1]
