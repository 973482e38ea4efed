"""A hash manifest of a data set: one root for all rows, and a proof for each.

The rows of a group are leaves in order; every ``ARITY`` consecutive nodes are
hashed into their parent until one is left, and the roots of the groups are
hashed up to a single root in the same way. Anyone who holds the root can check
one row with the siblings on its way up.

Leaves are handled in blocks of a fixed size, each a complete subtree that one
task can hold. A parent in a block keeps copies of its running SHA-256 state,
one before each child. To see what another leaf would make of the root, the
state before its place is resumed and takes only the new digest and the
siblings to its right; nothing to its left is hashed again.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.common import stage
from ledgerline.operators.ordering import gapless_index
from ledgerline.session import ship_package

ARITY = 3
#: Levels of the tree that one block spans: 2,187 leaves.
BLOCK_LEVELS = 7
ADDED = ["subroot", "root", "proof", "folded_root"]
_STEPS = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """``rows``: the input with each leaf's place. ``blocks``: what lies above each block of leaves."""

    rows: DataFrame
    blocks: DataFrame
    block_levels: int


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; null is ``-``.

    The lengths keep apart rows whose values run together to the same text.
    """
    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


class Parent:
    """An inner node with copies of its hash state, one before each child."""

    def __init__(self, children: list[bytes]):
        self.children = children
        self.before = []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, place: int, digest: bytes) -> bytes:
        """The node's digest if the child at ``place`` had this one."""
        state = self.before[place].copy()
        state.update(digest)
        for sibling in self.children[place + 1:]:
            state.update(sibling)
        return state.hexdigest().encode()

    def siblings(self, place: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:place]), b"".join(self.children[place + 1:])


def grow(nodes: list[bytes], most: int, alone: bool) -> list[list[Parent]]:
    """The up to ``most`` levels over a block of nodes, lowest first.

    A block ``alone`` in its group ends at one node. Any other has all levels,
    even where its last runs hold one node.
    """
    levels: list[list[Parent]] = []
    while len(levels) < most and (len(nodes) > 1 or not alone):
        levels.append([Parent(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def _levels(table: pa.Table, most: int) -> list[list[Parent]]:
    """The levels above a block whose nodes stand in order. A first block that isn't full is its group's only one."""
    nodes = [digest.encode() for digest in table["__digest"].to_pylist()]
    return grow(nodes, most, table["__block"][0].as_py() == 0 and len(nodes) < ARITY ** most)


def _summary(table: pa.Table, most: int) -> pa.Table:
    table = table.sort_by("__position")
    levels = _levels(table, most)
    top = levels[-1][0].digest if levels else table["__digest"][0].as_py().encode()
    return pa.table({"__group": table["__group"][:1], "__position": table["__block"][:1], "__digest": [top.decode()]})


def _way_up(levels: list[list[Parent]], position: int) -> list[tuple[Parent, int]]:
    """The parents above the node at ``position`` of a block, with the place of each step's child."""
    way = []
    for level in levels:
        position, place = divmod(position, ARITY)
        way.append((level[position], place))
    return way


def _extend(items: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Every node of a block with the siblings up to the root, from those above the block."""
    items = items.sort_by("__position")
    levels = _levels(items, most)
    upper = above["__path"][0].as_py()
    paths = []
    for i in range(len(items)):
        steps = [parent.siblings(place) for parent, place in _way_up(levels, i)]
        paths.append([{"left": left.decode(), "right": right.decode()} for left, right in steps] + upper)
    steps_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"__group": items["__group"], "__block": items["__position"], "__path": pa.array(paths, steps_type),
                     **{name: pa.repeat(above[name][0], len(items)) for name in ("subroot", "root")}})


_BLOCKS = f"__group string, __block bigint, __path {_STEPS}, subroot string, root string"


def _climb(items: DataFrame, most: int) -> list[DataFrame]:
    """``items`` and the tables of block digests above them, up to one node for each group."""
    tables = [items]
    while (tables[-1].agg(F.max("__position")).first()[0] or 0) > 0:
        blocks = tables[-1].groupBy("__group", "__block").applyInArrow(
            lambda table: _summary(table, most), "__group string, __position bigint, __digest string")
        tables.append(stage(_with_block(blocks, most), "manifest-nodes"))
    return tables


def _with_block(items: DataFrame, most: int) -> DataFrame:
    return items.withColumn("__block", F.expr(f"__position div {ARITY ** most}"))


def _descend(tables: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The siblings above each node of ``tables[0]``, given those above the nodes of the last table's blocks."""
    for items in reversed(tables):
        above = stage(items.groupBy("__group", "__block").cogroup(above.groupBy("__group", "__block"))
                      .applyInArrow(lambda nodes, above: _extend(nodes, above, most), _BLOCKS), "manifest-paths")
    return above


def build_manifest(df: DataFrame, key: str, group: str, leaf: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the tree over the digests in column ``leaf`` and stage what checking needs.

    Leaves stand in the order of ``key`` within their ``group``, and groups in
    the order of their UTF-8 bytes. Nulls come first in both, and a null group is
    a group of its own. Rows with equal keys stand in the order of their digests,
    so repeated rows are separate leaves. Keep ``df`` narrow: all its columns stay
    beside the leaves. An empty table gives an empty manifest.
    """
    ship_package(df.sparkSession)
    name = F.col(group).cast("string")
    grouped = df.withColumns({"__group": F.coalesce(F.concat(F.lit("="), name), F.lit("")), "__digest": F.col(leaf)})
    order = [F.col(key).asc_nulls_first(), F.col("__digest")]
    rows = stage(_with_block(gapless_index(stage(grouped, "manifest-digests"), order, "__position", ["__group"]),
                             block_levels), "manifest-leaves")
    trees = _climb(rows.select("__group", "__position", "__block", "__digest"), block_levels)

    subroots = trees[-1].filter("__position = 0").select(F.col("__group").alias("__name"), "__digest")
    top = stage(_with_block(gapless_index(subroots, [F.col("__name")], "__position").withColumn("__group", F.lit("")),
                            block_levels), "manifest-groups")
    crown = _climb(top, block_levels)
    root = crown[-1].select("__group", "__block", F.expr(f"cast(array() as {_STEPS})").alias("__path"),
                            F.lit("").alias("subroot"), F.col("__digest").alias("root"))
    above = _descend(crown[:-1], root, block_levels).select(F.col("__block").alias("__position"), "__path", "root")
    above = top.join(above, "__position").select(
        F.col("__name").alias("__group"), F.lit(0).cast("bigint").alias("__block"), "__path",
        F.col("__digest").alias("subroot"), "root")
    return Manifest(rows, _descend(trees[1:-1], stage(above, "manifest-paths"), block_levels), block_levels)


def fold(manifest: Manifest, digest: str) -> DataFrame:
    """What each row's present digest makes of the root, all other rows being as recorded.

    ``digest`` is a column of the manifest's rows. Adds ``subroot`` and ``root``
    as recorded, ``proof``, the siblings from the leaf up, left to right, and
    ``folded_root``; columns of the input with these names are replaced. A null
    digest gives a null ``folded_root``.
    """
    names = [name for name in manifest.rows.columns if name not in ADDED]
    most = manifest.block_levels
    rows = manifest.rows.select(*names, F.col(digest).alias("__present"))
    kept = [name for name in names if name not in ("__group", "__position", "__block", "__digest")]
    schema = StructType([*(rows.schema[name] for name in kept), *(StructField(name, StringType()) for name in ADDED)])

    def check(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("__position")
        levels = _levels(leaves, most)
        upper = []
        for step in above["__path"][0].as_py():  # the same for the whole block: one state before it at each level
            state = hashlib.sha256(step["left"].encode())
            upper.append((state, step["right"].encode()))
        upper_siblings = "".join(step["left"] + step["right"] for step in above["__path"][0].as_py())
        proofs, roots = [], []
        for i, present in enumerate(leaves["__present"].to_pylist()):
            way = _way_up(levels, i)
            proofs.append(b"".join(b"".join(parent.siblings(place)) for parent, place in way).decode() + upper_siblings)
            if present is None:
                roots.append(None)
                continue
            node = present.encode()
            for parent, place in way:
                node = parent.folded(place, node)
            for before, right in upper:
                state = before.copy()
                state.update(node + right)
                node = state.hexdigest().encode()
            roots.append(node.decode())
        found = leaves.select(kept)
        added = [pa.repeat(above["subroot"][0], len(leaves)), pa.repeat(above["root"][0], len(leaves)),
                 pa.array(proofs, pa.string()), pa.array(roots, pa.string())]
        for name, values in zip(ADDED, added):
            found = found.append_column(name, values)
        return found

    return (rows.groupBy("__group", "__block").cogroup(manifest.blocks.groupBy("__group", "__block"))
            .applyInArrow(check, schema))
