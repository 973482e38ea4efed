"""The prefix trie against one built in plain Python. The conversations are made up for the tests."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerline.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"  # node: a name that the result uses too


def brute(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = {}
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in below if other}
        ends = sorted(conv for conv in convs if len(conversations[conv]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(other[:-1] == node for other in members if other),
            sum(other not in inner for other in below), sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
            sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


def check(spark, rows, more=None):
    df = spark.createDataFrame(rows, SCHEMA)
    turns = prefix_trie.number_turns(df, "conv_id", "turn", "role", "text")
    extra = spark.createDataFrame([(one,) for one in more or []], "conversation bigint") if more else None
    trie = prefix_trie.build_trie(turns, extra)
    empty = sha256(b"").hexdigest()
    out = trie.nodes.join(prefix_trie.digest_ends(trie.ends), "node", "left").withColumn("sha256", F.coalesce("sha256", F.lit(empty)))
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, r.sha256) for r in out.collect()}
    order = {(r.conversation, r.place): r for r in turns.collect()}
    conversations = {one: [] for one in more or []}
    for conv, turn, role, text, _ in sorted((row for row in rows if row[0] is not None),
                                            key=lambda row: (row[0], row[1] is not None, row[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    assert all(order[conv, i].size == len(turn[1]) for conv, turns in conversations.items() for i, turn in enumerate(turns))
    assert found == brute(conversations)


def test_shared_prefixes(spark):
    draw = random.Random(7)
    rows = []
    for conv in range(-3, 80):
        for turn in range(draw.randint(1, 7)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["yes", "no é"]) if turn < 4 else f"{conv}", "x"))
    rows += [(200, None, "user", "yes", "x"), (200, 1, None, None, "x"), (201, 0, "user", None, "x"), (None, 0, "user", "yes", "x")]
    rows += [(202, 0, "user", "yes", "x")] * 3 + [(203, 0, "user", "long " * 50_000, None)]
    check(spark, rows, more=[300, 301])


def test_long_chain_of_turns(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SLICE", 16)  # one conversation in many slices
    rows = [(conv, turn, "user", f"turn {turn}" if turn != conv * 37 else "branch", "") for conv in (1, 2) for turn in range(90)]
    check(spark, rows)


def test_many_copies_of_a_conversation(spark):
    rows = [(conv, turn, "user", f"{turn}", "") for conv in range(3000) for turn in range(2)]
    check(spark, rows)


def test_empty_table(spark):
    turns = prefix_trie.number_turns(spark.createDataFrame([], SCHEMA), "conv_id", "turn", "role", "text")
    trie = prefix_trie.build_trie(turns)
    assert trie.nodes.count() == 0 and prefix_trie.digest_ends(trie.ends).count() == 0
