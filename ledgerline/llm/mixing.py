"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, run through more
than once if its target is larger than the source. A document's virtual finish
time is the source's words up to its end, divided by the source's target. In
order of virtual time the sources advance in proportion to their targets. All
queues together are cut where they have given the words of the whole mix, which
is near time 1, when every source reaches its target.

Running sums are taken per source and slice of the shuffled order, so a source
that holds most documents is spread over many tasks. The cut is found from sums
over ranges of time, so the order of all documents never has to be in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORDS, stage, text_of

#: Documents of a source that one task puts in order.
SLICE_ROWS = 2_000
SEED = 11
#: Ranges of time whose sums are compared at once in the search for the end of the mix.
RANGES = 1_000


def word_count(text: str) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORDS)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn. They split
    ``share`` times the words of all sources by weight, but none gets more than
    ``repeats`` times its own; what it can't use goes to the others by weight.
    """
    everything = Window.partitionBy()  # one row per source
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights) + 1).cast("int")))
            .withColumns({"most": F.col("source_size") * float(repeats),
                          "budget": F.sum("source_size").over(everything) * share})
            .withColumn("level", level)
            # The first source that its share at this level doesn't fill sets the level for all.
            .withColumn("level", F.min(F.when(F.col("most") > F.col("weight") * F.col("level"), F.struct(
                F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("most", F.col("weight") * F.col("level")), "most"))
            .drop("weight", "most", "budget", "level"))


def end_of_mix(times: DataFrame, budget: float) -> float:
    """The last ``time`` that belongs to the mix when rows in order of time are cut at ``budget`` words.

    ``times`` has ``time`` and ``size``. Rows of one time go together; the last
    ones are taken if at least half of their words fit. The range in which the
    budget runs out is split again until it holds a single time.
    """
    low, high = times.agg(F.min("time"), F.max("time")).first()
    end, words = -1.0, 0
    while low is not None:
        place = F.least(F.floor((F.col("time") - low) / ((high - low) or 1.0) * RANGES), F.lit(RANGES - 1))
        ranges = (times.filter(F.col("time").between(low, high)).groupBy(place.alias("place"))
                  .agg(F.sum("size").alias("size"), F.min("time").alias("low"), F.max("time").alias("high")).orderBy("place").collect())
        low = None
        for found in ranges:
            if words + found["size"] > budget:
                if found["low"] < found["high"]:
                    low, high = found["low"], found["high"]
                elif words + found["size"] / 2 <= budget:
                    end = found["high"]
                break
            end, words = found["high"], words + found["size"]
    return end


def fair_queue(df: DataFrame, key: str, source: str, size: str, weights: Sequence[float],
               share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``finish_times``.

    ``finish_times`` has the virtual time of each copy of the document that the
    mix takes, so its length is the number of copies, 0 to ``repeats``. Documents
    stand in the queue by the time at which half of their words are given, so a
    source misses its target by half a long document, not a whole one. The shuffled
    order depends on ``key`` and ``size`` alone: reruns agree, and rows equal in
    both are interchangeable. Null sources are one source. Documents without
    words take no part in the budget and are taken with their neighbours.
    """
    df = df.drop("source_size", "target", "finish_times")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key, size), 11) / F.lit(2.0 ** 53)
    sizes = stage(df.groupBy(F.col(source).alias("source")).agg(
        F.sum(size).alias("source_size"), F.ceil(F.count("*") / SLICE_ROWS).alias("slices")), "sources")
    targets = stage(source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "__source"), "source-targets")
    placed = (df.join(targets, F.col(source).eqNullSafe(F.col("__source")))
              .withColumn("__draw", draw)
              .withColumn("__slice", F.floor(F.col("__draw") * F.col("slices"))))
    offsets = (placed.groupBy("__source", "__slice").agg(F.sum(size).alias("__words"))
               .withColumn("__offset", F.sum("__words").over(Window.partitionBy("__source").orderBy("__slice")) - F.col("__words"))
               .select(F.col("__source").alias("__of"), F.col("__slice").alias("__at"), "__offset"))
    within = Window.partitionBy("__source", "__slice").orderBy("__draw", key, size).rowsBetween(Window.unboundedPreceding, 0)
    summed = (placed.withColumn("__sum", F.sum(size).over(within))
              .join(stage(offsets, "slice-offsets"), F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__slice") == F.col("__at"))))
    turns = F.array(*map(F.lit, range(repeats)))
    end = F.col("__offset") + F.col("__sum")

    def place(turn):
        return F.try_divide(end + F.col("source_size") * turn - F.col(size) / 2, F.col("target"))

    times = stage(summed.select(F.explode(F.transform(turns, place)).alias("time"), F.col(size).alias("size"))
                  .filter("time IS NOT NULL"), "virtual-times")
    budget = targets.agg(F.sum("target")).first()[0]
    last = end_of_mix(times, budget or 0.0)
    taken = F.filter(turns, lambda turn: F.coalesce(place(turn) <= last, F.lit(False)))
    finish = F.transform(taken, lambda turn: (end + F.col("source_size") * turn) / F.col("target"))
    return summed.withColumn("finish_times", finish).select(*df.columns, "source_size", "target", "finish_times")


def mixed_rows(queued: DataFrame) -> DataFrame:
    """The mix itself: a row for each copy taken, in the order in which training reads them."""
    return (queued.withColumn("__time", F.explode("finish_times")).orderBy("__time")
            .drop("__time", "source_size", "target", "finish_times"))
