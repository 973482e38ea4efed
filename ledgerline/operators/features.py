"""Fitted column transforms whose formulas must match the statistics textbooks.

MLlib's Imputer, StandardScaler and MinMaxScaler use slightly different
definitions (low median, sample deviation, 0.5 for a constant column), so
these are plain aggregates joined back as one broadcast row per fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import exact_quantiles


def column_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the exact interpolated median of each column (NULLs ignored)."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v")) for c in cols])))
    med = exact_quantiles(long, "__col", "__v", {"median": 0.5})
    return med.groupBy().pivot("__col", cols).agg(F.first("median"))


def impute_median_values(df: DataFrame, cols: list[str], medians: DataFrame | None = None
                         ) -> DataFrame:
    """Fill NULLs of ``cols`` with the column medians (fitted on ``df`` unless given)."""
    fitted = medians if medians is not None else column_medians(df, cols)
    renamed = fitted.select(*[F.col(c).alias(f"__med_{c}") for c in cols])
    out = df.crossJoin(renamed)
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}")))
    return out.drop(*[f"__med_{c}" for c in cols])


def minmax_scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(x - min) / (max - min)`` per column; a constant column gives 0; NULL stays NULL."""
    stats = df.agg(*[F.min(c).alias(f"__lo_{c}") for c in cols],
                   *[F.max(c).alias(f"__hi_{c}") for c in cols])
    out = df.crossJoin(stats)
    for c in cols:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                             .when(hi == lo, F.lit(0.0))
                             .otherwise((F.col(c) - lo) / (hi - lo)))
    return out.drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])
