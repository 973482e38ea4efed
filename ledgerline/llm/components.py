"""Connected components of a link table, without gathering it anywhere.

Two steps alternate: every node hands its larger neighbours to its smallest
one, then its smaller neighbours. Each round at least halves the long paths,
and when nothing changes every node is linked to the smallest of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stage


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` must lead from the larger node ``a`` to the smaller node ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(a, b)``: each linked node ``a`` but the smallest of its component, which is ``b``.

    ``links`` holds pairs ``a``, ``b`` of different nodes in any order; pairs may repeat.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
        links = stage(_smaller_to_smallest(_larger_to_smallest(links)), "links")
