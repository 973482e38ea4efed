"""Table profiles: shape, types, missing values, repeats, class counts, summaries.

Each profile is one or two aggregate passes over the table with map-side
partial aggregation; per-column results are unpivoted into long tables so the
output has a fixed schema whatever the input columns are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordering import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _schema_table(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) from the schema, a row per column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string")


def _unpivot_counts(agg_row: DataFrame, names: list[str], value: str) -> DataFrame:
    stacked = ", ".join(f"'{n}', `__{i}`" for i, n in enumerate(names))
    return agg_row.selectExpr(f"stack({len(names)}, {stacked}) as (column_name, {value})")


def table_info(df: DataFrame) -> DataFrame:
    """Row count and, per column in table order, its DDL type name and non-null count."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__{i}") for i, c in enumerate(names)])
    per_col = _unpivot_counts(counts, names, "non_null").crossJoin(counts.select("__n"))
    return (_schema_table(df).join(per_col, "column_name")
            .select("position", "column_name", "data_type",
                    F.col("non_null").cast("bigint").alias("non_null"),
                    F.col("__n").cast("bigint").alias("n_rows")))


def null_counts(df: DataFrame) -> DataFrame:
    """SQL NULLs per column; empty or blank strings are values, not missing."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__{i}")
                      for i, c in enumerate(names)])
    return _unpivot_counts(counts, names, "nulls").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and their difference, in one row."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.sum("__n").cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("n_distinct")) \
        .select("n_rows", "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("duplicates")) \
        .na.fill(0)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per non-null value of each listed column (values as text), largest first.

    One pass: each row emits one (column, value) pair per listed column, then a
    single grouped count with map-side combine.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    exploded = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    return (exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate; quartiles from a distributed sort of the
    unpivoted values, so no task ever holds a whole column.
    """
    cols = columns or numeric_columns(df)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols]))).filter(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, "column_name", "value",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(quart.drop("n"), "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def head(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n.

    Planned as a top-k (each task keeps its own best ``n`` before the merge),
    so no full sort or shuffle of the table.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
