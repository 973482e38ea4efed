"""The trie of conversation prefixes, and totals over all of its subtrees.

A node is a distinct sequence of first turns. A prefix is identified by a sum
of one hash for each turn and its place, so prefixes of a conversation of any
length come from running sums over slices of it.

Subtree totals come from parallel tree contraction. Each round removes all
leaves, which hand their totals to their parents, and about a quarter of the
nodes with one child, which hand what they have gathered to their parents and
their child to its new parent. A tree of any shape, also one long chain, is
gone after a number of rounds that grows with the logarithm of its size. The
nodes taken out of chains then get their totals back, last round first. Every
step is a join of keys that are unique on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stage
from ledgerline.operators.ordering import gapless_index
from ledgerline.session import ship_package

#: Turns of one conversation that a task sums up at once.
SLICE = 4096
#: Consecutive ids that are joined to one text before they are hashed.
IDS = 1024


class Trie(NamedTuple):
    """``nodes``: one row for each prefix. ``ends``: each conversation with the node of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _root() -> Column:
    """The prefix without turns: a sum of no hashes."""
    return F.lit(0).cast("decimal(38,0)")


def number_turns(df: DataFrame, conversation: str, order: str, speaker: str, text: str) -> DataFrame:
    """``(conversation, place, turn, size)``: the turns of each conversation in order, from place 0.

    ``turn`` is a digest of speaker and text, where null counts as empty, and
    ``size`` the text's length in code points. Turns are ordered by ``order``,
    nulls first, and by their digest where that is equal; repeated rows are
    turns of their own. Rows without a conversation take no part.
    """
    who, what = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (speaker, text))
    turns = df.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("bigint").alias("conversation"), F.col(order).alias("order"),
        F.unhex(F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, what))).alias("turn"),
        F.length(what).cast("bigint").alias("size"))
    placed = gapless_index(stage(turns, "turns"), [F.col("order").asc_nulls_first(), F.col("turn")], "place", ["conversation"])
    return placed.select("conversation", "place", "turn", "size")


def _turn_hash() -> Column:
    """96 bits for a turn at its place, as one number; sums of 2**28 of them still fit."""
    high = F.xxhash64(F.lit(1), "place", "turn").cast("decimal(26,0)")
    low = F.xxhash64(F.lit(2), "place", "turn").bitwiseAND(F.lit((1 << 32) - 1)).cast("decimal(20,0)")
    return (high * F.lit(1 << 32).cast("decimal(11,0)") + low).cast("decimal(38,0)")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the prefix that ends before it (``parent``) and the one that ends with it (``node``)."""
    turns = turns.select("conversation", "place", "size", _turn_hash().alias("hash"), F.expr(f"place div {SLICE}").alias("slice"))
    slices = turns.groupBy("conversation", "slice").agg(F.sum("hash").alias("sum"))
    earlier = Window.partitionBy("conversation").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("conversation", "slice", F.coalesce(F.sum("sum").over(earlier), _root()).alias("offset"))
    before = Window.partitionBy("conversation", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    summed = turns.withColumn("parent", F.coalesce(F.sum("hash").over(before), _root())).join(offsets, ["conversation", "slice"])
    parent = (F.col("parent") + F.col("offset")).cast("decimal(38,0)")
    return summed.select("conversation", "size", (F.col("place") + 1).alias("depth"), parent.alias("parent"),
                         (parent + F.col("hash")).cast("decimal(38,0)").alias("node"))


def _drawn(node: str, number: int) -> Column:
    return F.coalesce(F.xxhash64(F.lit(number), node).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def _contract(live: DataFrame, number: int) -> DataFrame:
    """One round over ``(node, parent, n_children, sums...)``: ``state`` tells what became of each node.

    Raked nodes have their final sums. Spliced ones lack what lies below their ``child``.
    """
    leaf = F.col("n_children") == 0
    gathered = live.groupBy(F.col("parent").alias("node")).agg(
        F.sum(F.when(leaf, F.col("leaves"))).alias("add_leaves"), F.sum(F.when(leaf, F.col("saved"))).alias("add_saved"),
        F.count_if(~leaf).alias("still"), F.min(F.when(~leaf, F.col("node"))).alias("child"))
    unary = (F.col("still") == 1) & F.col("parent").isNotNull()
    raked = live.join(gathered, "node", "left").select(
        "node", "parent", "child", F.coalesce("still", F.lit(0)).cast("bigint").alias("n_children"),
        (F.col("leaves") + F.coalesce("add_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("add_saved", F.lit(0))).alias("saved"),
        F.when(leaf, "raked").when(unary & _drawn("node", number) & ~_drawn("parent", number), "spliced")
        .otherwise("live").alias("state"))
    spliced = raked.filter("state = 'spliced'")
    none = F.lit(0).cast("bigint")
    moved = spliced.select(F.col("parent").alias("node"), F.col("leaves").alias("add_leaves"), F.col("saved").alias("add_saved"),
                           F.lit(None).cast("decimal(38,0)").alias("moved_to")).unionByName(
        spliced.select(F.col("child").alias("node"), none.alias("add_leaves"), none.alias("add_saved"),
                       F.col("parent").alias("moved_to")))
    moved = moved.groupBy("node").agg(F.sum("add_leaves").alias("add_leaves"), F.sum("add_saved").alias("add_saved"),
                                      F.max("moved_to").alias("moved_to"))
    return raked.join(moved, "node", "left").select(
        "node", F.coalesce("moved_to", "parent").alias("parent"), "child", "n_children",
        (F.col("leaves") + F.coalesce("add_leaves", none)).alias("leaves"),
        (F.col("saved") + F.coalesce("add_saved", none)).alias("saved"), "state")


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``(node, leaves, saved)``: both columns summed over the subtree below and including each node.

    ``nodes`` has a unique ``node``, its ``parent`` (null for a root),
    ``n_children``, and the node's own ``leaves`` and ``saved``.
    """
    rounds, live = [], nodes
    while True:
        after = stage(_contract(live, len(rounds)), "contraction")
        rounds.append(after)
        live = after.filter("state = 'live'").select("node", "parent", "n_children", "leaves", "saved")
        if live.isEmpty():
            break
    sums = None
    for after in reversed(rounds):
        found = after.filter("state = 'raked'").select("node", "leaves", "saved")
        if sums is None:
            sums = found
            continue
        spliced = after.filter("state = 'spliced'")
        below = sums.select(F.col("node").alias("child"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        restored = spliced.join(below, "child").select(
            "node", (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"))
        sums = sums.unionByName(found).unionByName(stage(restored, "expansion"))
    return sums


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of all prefixes of numbered turns, from the root without turns down.

    ``turns`` is as ``number_turns`` returns it: places run from 0 without gaps.
    ``conversations`` may list more ids in a column ``conversation``, for those
    without any turn. A node is named by its depth and ``conv_id``, the smallest
    of the conversations that begin with it. Its other columns: ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, and for the subtree
    ``n_leaves`` and ``saved``: how much text its nodes spare by being stored
    once, where a node's text is that of its last turn. Empty tables give an empty trie.
    """
    steps = stage(_prefixes(turns), "prefixes")
    last = steps.groupBy("conversation").agg(F.max_by("node", "depth").alias("node"))
    ids = steps.select("conversation").unionByName(conversations.select("conversation")) if conversations else steps
    ends = stage(ids.select("conversation").distinct().join(last, "conversation", "left")
                 .select("conversation", F.coalesce("node", _root()).alias("node")), "ends")

    nodes = steps.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("size").alias("size"),
                                      F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs"))
    root = ends.agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(0).cast("bigint").alias("size"), "conv_id", "n_convs")
    nodes = nodes.unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    sums = subtree_sums(nodes.select("node", "parent", "n_children", (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                                     ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, "node").join(parents, "parent", "left")
    return Trie(whole.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                             F.col("leaves").alias("n_leaves"), "saved"), ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """``(node, sha256)``: the digest of the ids of all conversations that end at a node, ascending, joined by commas.

    Any number of conversations may end at one node: their ids are joined in
    pieces first, and one hash state takes the pieces in order.
    """
    ship_package(ends.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for one, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if one == node:
                    state.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = one, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.decimal128(38, 0)), pa.array(digests, pa.string())], ["node", "sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.decimal128(38, 0)), pa.array([state.hexdigest()])], ["node", "sha256"])

    pieces = ends.groupBy("node", F.floor(F.col("conversation") / IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conversation")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(digest, "node decimal(38,0), sha256 string"))
