"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The top bits of the hash choose one of
``BINS`` bins and each bin keeps its smallest value. A bin that stays empty
borrows from another: it tries bins in a random order of its own, the same for
every text, until one is full (optimal densification). Only the low byte of every value is
stored. Unequal values share it once in 256 times, which the likeness corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, stage, text_of

BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 64 - BIN_BITS
#: Value of an empty bin; no real hash is expected to have it.
EMPTY = (1 << VALUE_BITS) - 1
CHANCE = 1 / 256
#: Bins that an empty bin tries one by one before it compares all full ones.
TRIES = 8


def add_fingerprint(df: DataFrame, text: str, out: str, n_words: int = 5) -> DataFrame:
    """Add ``out``, the fingerprint of the whole text as an array of ``BINS`` bytes.

    Texts shorter than ``n_words`` words are one shingle. Texts without words,
    and null, have the fingerprint of zeros.
    """
    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, VALUE_BITS)

    def value_of(value: Column) -> Column:
        return value.bitwiseAND(F.lit(EMPTY))

    def borrowed(number: Column) -> Column:
        tried = [F.get("__bins", F.xxhash64(number, F.lit(turn)).bitwiseAND(F.lit(BINS - 1)).cast("int"))
                 for turn in range(TRIES)]
        lowest = F.array_min(F.transform("__full", lambda full: F.xxhash64(number, bin_of(full))
                                         .bitwiseAND(F.lit(-256)).bitwiseOR(full.bitwiseAND(F.lit(255)))))
        return F.coalesce(*(F.when(value_of(value) != EMPTY, value) for value in tried), lowest)

    words = F.array_remove(F.split(text_of(text), SPACES), "")
    placeholders = F.array(*(F.lit(_signed(number << VALUE_BITS | EMPTY)) for number in range(BINS)))
    shingles = (F.when(F.size("__words") >= n_words, F.transform(
        F.sequence(F.lit(0), F.size("__words") - n_words),
        lambda i: F.xxhash64(*(F.get("__words", i + shift) for shift in range(n_words)))))
        .when(F.size("__words") > 0, F.array(F.xxhash64("__words")))
        .otherwise(F.array().cast("array<bigint>")))
    # Each step is a column of its own, so that it is computed once per row.
    return (df
            .withColumn("__words", F.transform(words, lambda word: F.xxhash64(word)))
            .withColumn("__sorted", F.sort_array(F.concat(shingles, placeholders)))
            .withColumn("__bins", F.filter("__sorted", lambda value, i: (i == 0) | (
                bin_of(value) != bin_of(F.get("__sorted", i - 1)))))
            .withColumn("__full", F.filter("__bins", lambda value: value_of(value) != EMPTY))
            .withColumn(out, F.when(F.size("__full") == 0, F.array_repeat(F.lit(0).cast("short"), BINS)).otherwise(F.transform("__bins", lambda value: F.coalesce(
                F.when(value_of(value) != EMPTY, value), borrowed(bin_of(value)))
                .bitwiseAND(F.lit(255)).cast("short"))))
            .drop("__words", "__sorted", "__bins", "__full"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def likeness(left: str, right: str) -> Column:
    """Estimated share of common shingles (Jaccard), 0 to 1; null if a fingerprint is missing."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / BINS
    return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(),
                  F.greatest(F.lit(0.0), (equal - CHANCE) / (1 - CHANCE)))


def as_text(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda byte: F.lpad(F.hex(byte), 2, "0")), "")


def with_next(df: DataFrame, key: str, text: str, fingerprint: str, out: str = "next") -> DataFrame:
    """Add ``fingerprint`` and ``out``, the next document's ``text`` and ``fingerprint``.

    Next is the document with the next smaller ``key``; after the last comes the
    first. Null keys come last, and documents with equal keys follow each other
    by the hash of their text. A single document is its own successor. The rows
    are put in order within ranges of the key, so the texts move once.
    """
    n_ranges = min(4096, max(16, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    cuts = df.agg(F.percentile_approx(key, [i / n_ranges for i in range(1, n_ranges)], 20_000)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>")
    place = F.when(F.col(key).isNull(), -1).otherwise(F.size(F.filter(cuts, lambda cut: cut <= F.col(key))))
    ranged = df.withColumns({"__range": place, "__tie": F.xxhash64(text)})

    def marked(rows: DataFrame) -> DataFrame:
        found = F.struct(F.col(text).alias("text"), F.col(fingerprint).alias("fingerprint"))
        return add_fingerprint(rows, text, fingerprint).withColumn("__self", found)

    # The last document of a range is followed by the first of the next range that has any.
    first = ranged.groupBy("__range").agg(F.min(F.struct((-F.col(key)).alias("down"), F.col("__tie").alias("tie"))).alias("__first"))
    down = Window.orderBy(F.col("__range").desc())  # one row per range
    ends = stage(first.select(F.col("__range").alias("__after"), F.coalesce(
        F.lead("__first").over(down), F.first("__first").over(down)).alias("__first")), "range-ends")
    starts = ranged.join(F.broadcast(ends), (-F.col(key)).eqNullSafe(F.col("__first.down")) & (F.col("__tie") == F.col("__first.tie")))
    starts = stage(marked(starts.dropDuplicates(["__after"])).select(
        F.col("__after").alias("__range"), F.col("__self").alias("__start")), "range-starts")

    order = Window.partitionBy("__range").orderBy(F.col(key).desc_nulls_last(), "__tie")
    return (marked(ranged).withColumn(out, F.lead("__self").over(order))
            .join(starts, "__range").withColumn(out, F.coalesce(out, "__start"))
            .drop("__range", "__tie", "__self", "__start"))


def edited(text: str, following: Column) -> Column:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))
