"""Near-duplicates by SimHash fingerprints and pivot distance tables.

Each text gets a 64-bit fingerprint; near-duplicates differ in few bits.
Fingerprints that differ in at most ``d`` of 64 bits agree entirely on some of
any ``d + k`` blocks of bits, so grouping by every choice of ``k`` blocks brings
all linked pairs together. Inside a group, the Hamming distances of every
fingerprint to fixed reference fingerprints (pivots) are laid out as a table.
The distance of two fingerprints is at least the largest difference of their
rows in it, which discards almost all pairs; the rest are compared bit by bit.

A group yields one link per fingerprint, to the first of those it is connected
to, never all pairs. Equal fingerprints are one node, however many rows have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import keyed, stage
from ledgerline.llm.components import components
from ledgerline.session import ship_package

SEED = 42
N_PIVOTS = 16
#: Fingerprints that share a group by chance, at most on average.
CROWD = 64
#: Pairs compared at once.
PAIRS = 1 << 20


def fingerprint(text: str, n_words: int) -> int:
    """Signed 64-bit SimHash over the text's word shingles; 0 without words."""
    words = text.encode().translate(LOWER).split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    n = min(n_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end - 1], SEED) for start, end in zip(starts, starts[n:])], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))


def add_fingerprint(df: DataFrame, text: str, n_words: int, out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the SimHash of the whole text as a long. Null counts as empty and gives 0."""
    ship_package(df.sparkSession)

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py() or "", n_words) for value in texts], pa.int64())

    return df.withColumn(out, of(F.col(text)))


def block_masks(n: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them.

    More rows get longer keys, so groups stay small at every size.
    """
    for n_blocks in range(distance + 1, 65):
        edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
        blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        same = n_blocks - distance
        if n <= CROWD << (64 * same // n_blocks) or n_blocks == distance + 5:
            return [sum(chosen) for chosen in combinations(blocks, same)]
    raise ValueError("distance must be below 64")


def _near(left: np.ndarray, right: np.ndarray, pivots: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``left`` (rows) and ``right`` (columns) differ in at most ``distance`` bits."""
    rows = np.bitwise_count(left[:, None] ^ pivots).astype(np.int8)
    columns = np.bitwise_count(right[:, None] ^ pivots).astype(np.int8)
    close = np.ones((len(left), len(right)), bool)
    for i in range(len(pivots)):
        close &= np.abs(rows[:, i, None] - columns[None, :, i]) <= distance
    i, j = np.nonzero(close)
    close[i, j] = np.bitwise_count(left[i] ^ right[j]) <= distance
    return close


def connect(group: np.ndarray, pivots: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Members of ``group`` that are connected, each with the one that reached them first."""
    if len(group) ** 2 <= PAIRS:  # most groups hold no link at all
        group = group[_near(group, group, pivots, distance).sum(axis=1) > 1]
    while len(group) > 1:
        first, frontier, group = group[0], group[:1], group[1:]
        while len(frontier) and len(group):
            step = max(1, PAIRS // len(group))
            reached = _near(frontier[:step], group, pivots, distance).any(axis=0)
            found, group = group[reached], group[~reached]
            frontier = np.concatenate([frontier[step:], found])
            if len(found):
                yield found, first


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within ``distance`` bits."""
    ship_package(fingerprints.sparkSession)
    masks = block_masks(fingerprints.count(), distance)
    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(masks))))
    pivots = np.array([xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(N_PIVOTS)], np.uint64)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # of the group that may go on in the next batch
        last = None
        for batch in batches:
            choice, bits, values = (batch.column(i).to_numpy() for i in range(3))
            if not len(values):
                continue
            cuts = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1
            parts = np.split(values.view(np.uint64), cuts)
            if last != (choice[0], bits[0]) and held:
                yield from _as_batch([held])
                held = []
            held.append(parts[0])
            if len(parts) > 1:
                yield from _as_batch([held, *([part] for part in parts[1:-1])])
                held = [parts[-1]]
            last = choice[-1], bits[-1]
        if held:
            yield from _as_batch([held])

    def _as_batch(groups: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        found = [pair for parts in groups if sum(map(len, parts)) > 1
                 for pair in connect(np.concatenate(parts), pivots, distance)]
        if found:
            a = np.concatenate([members for members, _ in found])
            b = np.repeat(np.array([first for _, first in found], np.uint64), [len(members) for members, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    grouped = (fingerprints.select(keys.alias("key"), "fingerprint").select("key.*", "fingerprint")
               .repartition("choice", "bits").sortWithinPartitions("choice", "bits"))
    return grouped.mapInArrow(links, "a bigint, b bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(df: DataFrame, key: str, text: str, n_words: int = 4, distance: int = 4,
                    carry: list[str] | None = None) -> DataFrame:
    """Return the columns in ``carry`` (all, if None) with ``fingerprint``, ``component_id`` and ``kept``.

    Rows belong together if a chain of links of at most ``distance`` differing
    bits joins them. ``component_id`` is the smallest ``key`` among them (null
    keys come last) and the row that has it is kept, just one if rows repeat.
    Texts shorter than ``n_words`` words are one shingle; texts without words,
    and null, have fingerprint 0. Columns of the input with a new name are replaced.
    """
    carry = [name for name in carry or df.columns if name not in ("fingerprint", "component_id", "kept")]
    marked = add_fingerprint(df, text, n_words, "__bits")
    rows = keyed(marked, key, carry, fingerprint=F.col("__bits"))
    nodes = stage(rows.groupBy("fingerprint").agg(F.min("__order").alias("first")), "fingerprints")
    roots = components(link_fingerprints(nodes.select("fingerprint"), distance))
    rooted = (nodes.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("b", "fingerprint")).drop("b"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("__first"))
    labels = stage(rooted.join(firsts, "root").select("fingerprint", "__first"), "near-copies")
    return rows.join(labels, "fingerprint").select(
        "__row.*", "fingerprint", F.col("__first.key").alias("component_id"),
        (F.col("__first.n") == F.col("__order.n")).alias("kept"))
