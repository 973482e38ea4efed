"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects a vector on a few random directions (normal components, so
that the projections of two vectors differ by a normal amount that grows with
their distance) and cuts every projection into cells. A bucket is one choice of
cells. For a query, the chance that a neighbour at the usual distance lies in a
bucket follows from how far the query is from the cell borders. Buckets are
visited in the order of that chance until it adds up to the wanted share, and
the candidates of all tables are ranked by their exact distance.

The usual distance and the number of directions are fitted on a bounded sample
of vectors; every vector is indexed and every visited bucket is read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stage
from ledgerline.session import ship_package

N_TABLES = 2
#: Width of a cell in usual neighbour distances.
CELL = 2.0
#: Candidates that take as much work as one more bucket to visit.
PER_VISIT = 64
#: Chance with which the visited buckets of all tables together hold a neighbour.
FOUND = 0.95
#: Vectors to fit on: all, those whose neighbours are measured, and those that try numbers of directions.
SAMPLE, MEASURED, TRIED = 2000, 64, 16
#: Indexed vectors that a task holds at once, and distances that it holds for them.
SLOT, PAIRS = 8192, 1 << 21
MOST_DIRECTIONS = 24
SEED = 42


class Tables(NamedTuple):
    planes: np.ndarray  # tables x directions x components
    shifts: np.ndarray  # tables x directions
    codes: np.ndarray  # tables x directions: odd multipliers that turn cells into a bucket number
    width: float
    distance: float

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        """Where the vectors lie, in cells: vectors x tables x directions."""
        return np.einsum("nd,lkd->nlk", vectors, self.planes) / self.width + self.shifts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number for each vector and table."""
        return (np.floor(self.projected(vectors)).astype(np.int64) * self.codes).sum(axis=2)

    def visits(self, vector: np.ndarray, found: float) -> np.ndarray:
        """The bucket numbers to visit, over all tables, likeliest first in each."""
        share = 1 - (1 - found) ** (1 / len(self.planes))
        around = math.ceil(3.5 * self.distance / self.width)
        steps = np.arange(-around, around + 2)
        places = self.projected(vector[None])[0]
        borders = np.floor(places)[..., None] + steps
        below = _normal((borders - places[..., None]) * (self.width / self.distance))
        chances = np.diff(below, axis=2)
        return np.concatenate([_likeliest(borders[i, :, :-1].astype(np.int64) * self.codes[i][:, None], chances[i], share)
                               for i in range(len(places))])


def _normal(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


def _likeliest(cells: np.ndarray, chances: np.ndarray, share: float) -> np.ndarray:
    """Bucket numbers in falling order of chance, until the chances add up to ``share``.

    Directions are joined one by one. Combinations that no visited bucket needs
    are left out on the way: in all they hold half of what may be missed.
    """
    numbers, joint = np.zeros(1, np.int64), np.ones(1)
    spare = (1 - share) / 2 / len(cells)
    for cell, chance in zip(cells, chances):
        numbers, joint = np.add.outer(numbers, cell).ravel(), np.outer(joint, chance).ravel()
        order = np.argsort(-joint, kind="stable")
        total = np.cumsum(joint[order])
        order = order[:np.searchsorted(total, total[-1] - spare) + 1]
        numbers, joint = numbers[order], joint[order]
    return numbers[:np.searchsorted(np.cumsum(joint), share) + 1]


def make_tables(sample: np.ndarray, distance: float, n: int, found: float = FOUND, n_tables: int = N_TABLES) -> Tables:
    """Draw the directions, as many as give the least work for ``n`` vectors like these.

    More directions leave fewer candidates but more buckets to visit. Both are
    measured on the sample, adding directions until the visits alone take more
    work than the best choice so far.
    """
    draw = np.random.default_rng(SEED)
    planes = draw.normal(size=(n_tables, MOST_DIRECTIONS, sample.shape[1]))
    shifts = draw.uniform(size=(n_tables, MOST_DIRECTIONS))
    codes = draw.integers(-1 << 62, 1 << 62, size=(n_tables, MOST_DIRECTIONS)) * 2 + 1
    best, least = None, math.inf
    for directions in range(1, MOST_DIRECTIONS + 1):
        tables = Tables(planes[:, :directions], shifts[:, :directions], codes[:, :directions], CELL * distance, distance)
        numbers = tables.buckets(sample)
        visits = [tables.visits(one, found) for one in sample[:TRIED]]
        visited = np.mean([len(one) for one in visits])
        work = PER_VISIT * visited + n * np.mean([np.isin(numbers, one).any(axis=1).mean() for one in visits])
        if work < least:
            best, least = tables, work
        if PER_VISIT * visited > least:
            break
    return best


def usable(vector: str) -> Column:
    """Whether a vector can be searched: not null or zero, all components finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column whose rows are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _kth_distance(vectors: DataFrame, sample: np.ndarray, k: int) -> float:
    """The mean distance from the vectors in ``sample`` to their ``k``-th neighbours in the whole table."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(sample), k + 1), np.inf)
        for batch in batches:
            if batch.num_rows:
                found = _squares(sample, _matrix(batch.column(0)))
                best = np.sort(np.concatenate([best, found], axis=1), axis=1)[:, :k + 1]
        i, _ = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(best[np.isfinite(best)])], ["i", "square"])

    near = vectors.select("vector").mapInArrow(nearest, "i bigint, square double")
    ranked = near.withColumn("r", F.row_number().over(Window.partitionBy("i").orderBy("square"))).filter(F.col("r") <= k + 1)
    mean = ranked.groupBy("i").agg(F.max("square").alias("square")).agg(F.avg(F.sqrt("square"))).first()[0]
    return mean or 1.0


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between rows, right up to rounding."""
    return np.maximum((left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T, 0)


class Slot:
    """Indexed vectors sorted by bucket, and the search in the buckets that queries visit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((ids, buckets))
        ids, vectors, buckets = ids[order], vectors[order], buckets[order]
        again = (np.diff(ids) == 0) & (np.diff(buckets) == 0) & (vectors[1:] == vectors[:-1]).all(axis=1)
        kept = np.r_[True, ~again]
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.numbers, self.starts = np.unique(buckets[kept], return_index=True)
        self.ends = np.r_[self.starts[1:], len(self.ids)]

    def search(self, queries: np.ndarray, visits: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors of each query: query row, id and distance."""
        asked = np.repeat(np.arange(len(queries)), [len(one) for one in visits])
        places = np.searchsorted(self.numbers, numbers := np.concatenate(visits))
        here = self.numbers[np.minimum(places, len(self.numbers) - 1)] == numbers
        asked, places = asked[here], places[here]
        order = np.argsort(places, kind="stable")
        asked, places = asked[order], places[order]
        limit = np.full(len(queries), np.inf)  # no neighbour is farther, as found so far
        rows, columns = [], []
        for group in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places)) + 1):
            if not len(group):
                continue
            who, start, end = asked[group], self.starts[places[group[0]]], self.ends[places[group[0]]]
            squares = _squares(queries[who], self.vectors[start:end])
            if end - start >= k:
                limit[who] = np.minimum(limit[who], np.partition(squares, k - 1, axis=1)[:, k - 1] * (1 + 1e-9) + 1e-12)
            i, j = np.nonzero(squares <= limit[who][:, None])
            rows.append(who[i])
            columns.append(start + j)
        if not rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        row, column = np.concatenate(rows), np.concatenate(columns)
        distance = np.concatenate([np.sqrt(((queries[row[i:i + 65536]] - self.vectors[column[i:i + 65536]]) ** 2).sum(axis=1))
                                   for i in range(0, len(row), 65536)])
        order = np.lexsort((self.ids[column], distance, row))
        row, found, distance = row[order], self.ids[column[order]], distance[order]
        new = np.r_[True, (np.diff(row) != 0) | (np.diff(found) != 0)]  # both tables may hold a vector here
        row, found, distance = row[new], found[new], distance[new]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[first], found[first], distance[first]


def _search_slots(k: int):
    """Rows arrive sorted by slot, the indexed vectors first: they are held, the queries pass by."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, slot = None, [], None
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip(np.r_[0, edges], np.r_[edges, len(numbers)]):
                if start == end:
                    continue
                if numbers[start] != at:
                    at, held, slot = numbers[start], [], None
                part = batch.slice(start, end - start)
                ids, vectors = part.column(2).to_numpy(), _matrix(part.column(3))
                if not asks[start]:
                    held.append((ids, vectors, part.column(4).flatten().to_numpy()))
                    continue
                if slot is None and held:
                    slot = Slot(*(np.concatenate(one) for one in zip(*held)))
                    held = []
                if slot is None:
                    continue
                visits = [np.asarray(one) for one in np.split(part.column(4).flatten().to_numpy(),
                                                              np.cumsum([len(one) for one in part.column(4)])[:-1])]
                step = max(1, PAIRS // len(slot.ids))
                for i in range(0, len(ids), step):
                    row, found, distance = slot.search(vectors[i:i + step], visits[i:i + step], k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i:i + step][row]), pa.array(found), pa.array(distance)],
                                                     ["asked", "id", "distance"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10,
                       found: float = FOUND) -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: about the ``k`` nearest of ``vectors`` to each of ``queries``.

    Both tables have an integer ``key`` and an array ``vector``; a query never
    finds the row with its own key. Distances are exact and Euclidean, in double
    precision; ties go to the smaller key. A true neighbour is among the
    candidates with a chance of about ``found``.

    Null keys and vectors that are null, zero, not finite or not as long as most
    take no part. Repeated rows count once. Equal query vectors are searched once
    and share what is found. If fewer than ``k`` candidates exist, all are found
    that lie in visited buckets. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable(vector) & F.col(key).isNotNull()).select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    points, asked = clean(vectors), clean(queries)
    length, = points.agg(F.mode(F.size("vector"), deterministic=True)).first()
    points, asked = (df.filter(F.size("vector") == F.lit(length)) for df in (points, asked))
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    distinct = stage(asked.groupBy("vector").agg(F.min("id").alias("asked")), "query-vectors")

    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample or distinct.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, neighbour_id bigint, distance double")
    sample = np.array([row.vector for row in sample])
    n = points.count()
    tables = make_tables(sample, _kth_distance(points, sample[:MEASURED], k), n, found)

    @F.arrow_udf("array<bigint>")
    def buckets(values: pa.Array) -> pa.Array:
        return pa.array(list(tables.buckets(_matrix(values))), pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def visits(values: pa.Array) -> pa.Array:
        return pa.array([tables.visits(one, found) for one in _matrix(values)], pa.list_(pa.int64()))

    crowded = (points.select(F.explode(buckets("vector")).alias("bucket")).groupBy("bucket").count()
               .filter(F.col("count") > SLOT).select("bucket", F.ceil(F.col("count") / SLOT).alias("parts")))
    crowded = stage(crowded, "crowded-buckets")
    n_slots = math.ceil(n * N_TABLES / SLOT)
    parts = F.coalesce("parts", F.lit(1))

    def slot_of(part: Column) -> Column:
        return F.pmod(F.xxhash64("bucket", part), F.lit(n_slots)).alias("slot")

    indexed = points.select("id", "vector", F.explode(buckets("vector")).alias("bucket")).join(crowded, "bucket", "left")
    indexed = indexed.select(slot_of(F.floor(F.rand(SEED) * parts)), F.lit(False).alias("asks"), "id", "vector",
                             F.array("bucket").alias("buckets"))
    visited = distinct.select("asked", F.explode(visits("vector")).alias("bucket")).join(crowded, "bucket", "left")
    visited = visited.select("asked", "bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    visited = visited.select("asked", "bucket", slot_of(F.col("part"))).groupBy("asked", "slot").agg(
        F.collect_set("bucket").alias("buckets")).join(distinct, "asked")
    rows = indexed.unionByName(visited.select("slot", F.lit(True).alias("asks"), F.col("asked").alias("id"), "vector", "buckets"))
    hits = (rows.repartition("slot").sortWithinPartitions("slot", "asks")
            .mapInArrow(_search_slots(k + 1), "asked bigint, id bigint, distance double"))
    # one more than k, since each of the equal queries leaves out its own row
    hits = hits.groupBy("asked", "id").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("asked").orderBy("distance", "id")
    hits = stage(hits.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1).drop("n"), "near-vectors")

    answers = asked.join(distinct, "vector").select(F.col("id").alias("query_id"), "asked").join(hits, "asked")
    ranked = answers.filter(F.col("id") != F.col("query_id")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")
