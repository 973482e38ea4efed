"""The manifest against a tree built and folded in plain Python."""

from hashlib import sha256

import pytest

from ledgerline.llm import merkle

SCHEMA = "doc_id bigint, source string, text string, root string"  # root: a name that the result uses too


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def brute_proof(nodes, place):
    siblings = ""
    while len(nodes) > 1:
        run = place - place % 3
        siblings += "".join(node for i, node in enumerate(nodes[run:run + 3], run) if i != place)
        nodes, place = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return siblings


def framed(*values):
    return "".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values)


def check(spark, rows, levels=merkle.BLOCK_LEVELS):
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.withColumn("leaf", merkle.row_digest(["doc_id", "source", "text"]))
    df = df.selectExpr("*", "case when doc_id % 2 = 0 then sha2(text, 256) else leaf end as present")
    out = merkle.fold(merkle.build_manifest(df, "doc_id", "source", "leaf", levels), "present").collect()
    assert len(out) == len(rows)
    groups = {}
    for doc_id, source, text, _ in rows:
        leaf = digest(framed(doc_id, source, text))
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, text))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [one[2] for one in sorted(groups[name], key=lambda one: one[:3])] for name in names}
    subroots = [brute_root(leaves[name]) for name in names]
    root = brute_root(subroots)
    for row in out:
        assert row.leaf == digest(framed(row.doc_id, row.source, row.text))
        nodes = leaves[row.source]
        places = [i for i, node in enumerate(nodes) if node == row.leaf]
        top = names.index(row.source)
        proofs = {brute_proof(nodes, i) + brute_proof(subroots, top): i for i in places}
        assert (row.subroot, row.root) == (subroots[top], root) and row.proof in proofs
        if row.present is None:
            assert row.folded_root is None
            continue
        changed = nodes[:proofs[row.proof]] + [row.present] + nodes[proofs[row.proof] + 1:]
        folded = brute_root(subroots[:top] + [brute_root(changed)] + subroots[top + 1:])
        assert row.folded_root == folded and (folded == root) == (row.present == row.leaf)


def test_manifest_with_odd_rows(spark):
    rows = [(i, ["a", "b", "é", None, ""][i % 5], f"text {i}\n", "x") for i in range(60)]
    rows += [(None, "a", "no id", None), (7, "b", None, None), (7, "b", None, None), (99, "alone", "long " * 100_000, "")]
    rows += [(100, None, None, None), (101, "12:3", "", None)]
    check(spark, rows)


@pytest.mark.parametrize("levels", [1, 2])
def test_groups_of_many_blocks(spark, levels):
    check(spark, [(i, "big" if i % 3 else f"s{i % 17}", f"{i}", "") for i in range(120)], levels)
    check(spark, [(i, "one", "", "") for i in range(28)], levels)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.row_digest(["text"]))
    manifest = merkle.build_manifest(df, "doc_id", "source", "leaf")
    assert merkle.fold(manifest, "leaf").collect() == []
