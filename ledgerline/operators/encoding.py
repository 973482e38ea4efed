"""Rows as numeric vectors: gaps filled, numbers standardized, categories one-hot encoded.

``fit_encoder`` returns what it learned as a small table, which can be stored
and read again, so that later batches are encoded as the first one was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.features import column_medians
from ledgerline.operators.ordering import gapless_index
from ledgerline.sources.store import staged

MISSING = "unknown"


def _number(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING))


def fit_encoder(rows: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """Learn medians, means, deviations and category values from ``rows``.

    One row per number (``median``, ``mean``, ``deviation``) and per value of a
    category (``value``), each with its ``field`` and its ``place`` in the vector.
    The median is that of the values present, 0 if there are none; mean and
    population deviation are taken after filling. Values are in code-point order.
    """
    filled = rows.select(*[_number(name).alias(name) for name in numbers])
    medians = column_medians(filled, numbers).first()
    medians = {name: (medians[name] if medians else None) or 0.0 for name in numbers}
    filled = filled.fillna(medians)
    spread = [F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0) for name in numbers]
    stats = filled.agg(*[F.struct(F.coalesce(F.avg(name), F.lit(0.0)).alias("mean"), dev.alias("deviation")).alias(name)
                         for name, dev in zip(numbers, spread)])
    numeric = stats.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.lit(i).cast("bigint").alias("place"), F.lit(None).cast("string").alias("value"),
                 F.lit(medians[name]).alias("median"), F.col(name)["mean"].alias("mean"), F.col(name)["deviation"].alias("deviation"))
        for i, name in enumerate(numbers)])))
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("n"), F.lit(name).alias("field"), _category(name).alias("value"))
                                            for i, name in enumerate(categories)]))).distinct()
    placed = gapless_index(values, [F.col("n"), F.col("value")], "place")
    missing = [F.lit(None).cast("double").alias(name) for name in ("median", "mean", "deviation")]
    return numeric.unionByName(placed.select("field", (F.col("place") + len(numbers)).alias("place"), "value", *missing))


def encode(rows: DataFrame, encoder: DataFrame, numbers: list[str], categories: list[str], out: str = "features") -> DataFrame:
    """Add ``out``: the standardized numbers, then one 0/1 entry per known value of each category.

    A missing number is its median, a missing category ``unknown``. A number that
    was constant in fitting gives 0; a value not seen then leaves its category all 0.
    """
    encoder = staged(encoder)
    fitted = {row.field: row for row in encoder.filter("value is null").collect()}  # one row per number
    sizes = {row.field: (row.first, row.n) for row in encoder.filter("value is not null").groupBy("field").agg(
        F.min("place").alias("first"), F.count("*").alias("n")).collect()}  # one row per category

    def standardized(name: str) -> Column:
        one = fitted[name]
        if not one.deviation:
            return F.lit(0.0)
        return (F.coalesce(_number(name), F.lit(one.median)) - one.mean) / one.deviation

    parts = [F.array(*map(standardized, numbers))] if numbers else []
    for i, name in enumerate(c for c in categories if c in sizes):
        first, n = sizes[name]
        known = encoder.filter((F.col("field") == name) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"__value_{i}"), (F.col("place") - first).cast("int").alias(f"__at_{i}"))
        rows = rows.join(known, _category(name) == F.col(f"__value_{i}"), "left")
        at, zero = F.col(f"__at_{i}"), F.lit(0.0)
        hot = F.concat(F.array_repeat(zero, at), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(n - 1) - at))
        parts.append(F.coalesce(hot, F.array_repeat(zero, n)))
    helpers = [name for name in rows.columns if name.startswith(("__value_", "__at_"))]
    whole = reduce(lambda a, b: F.concat(a, b), parts, F.array().cast("array<double>"))
    return rows.withColumn(out, whole).drop(*helpers)
