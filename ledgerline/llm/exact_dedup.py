"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then only if their first
characters are. One scan groups the texts by length and, within a length, by a
hash of the beginning. Only rows that still have a possible partner get a hash
of their whole text. What is compared is the text with each run of white space
replaced by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, keyed, stage, text_of

#: Characters of the normalised text that the second grouping reads.
PREFIX_CHARS = 256


def normalised(text: str) -> Column:
    return F.regexp_replace(text_of(text), SPACES, " ")


def mark_duplicates(df: DataFrame, key: str, text: str, carry: list[str] | None = None) -> DataFrame:
    """Return the columns in ``carry`` (all, if None) with ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the smallest ``key`` among the rows with an equal text, and
    the row that has it is kept. Null counts as the empty text, and a null key
    comes after all others. Where rows repeat both key and text, exactly one of
    them is kept. An empty table gives an empty table. A column of the input
    with one of the three new names is replaced.
    """
    carry = [name for name in carry or df.columns if name not in ("keep_id", "group_size", "kept")]
    rows = (df.withColumn("__norm", normalised(text))
            .withColumns({"__length": F.length("__norm"),
                          "__prefix": F.xxhash64(F.substring("__norm", 1, PREFIX_CHARS))})
            .drop("__norm"))
    open_groups = stage(rows.groupBy("__length", "__prefix").agg(F.count("*").alias("__n"))
                        .filter("__n > 1"), "equal-beginnings")
    whole = F.when(F.col("__n").isNotNull(), F.sha2(normalised(text), 256))
    hashed = keyed(rows.join(open_groups, ["__length", "__prefix"], "left"), key, carry, __hash=whole)
    groups = stage(hashed.filter("__hash IS NOT NULL").groupBy("__hash")
                   .agg(F.min("__order").alias("__first"), F.count("*").alias("__size"))
                   .filter("__size > 1"), "equal-texts")
    # Rows without a hash match nothing; their row numbers keep them from meeting in one task.
    meet = F.coalesce("__hash", F.col("__order.n").cast("string"))
    single = F.col("__size").isNull()
    return (hashed.withColumn("__hash", meet).join(groups, "__hash", "left")
            .select("__row.*",
                    F.when(single, F.col("__order.key")).otherwise(F.col("__first.key")).alias("keep_id"),
                    F.coalesce("__size", F.lit(1)).cast("bigint").alias("group_size"),
                    (single | (F.col("__first.n") == F.col("__order.n"))).alias("kept")))
