"""Order-dependent numbering without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
These helpers range-partition the rows instead, count each range, turn the
counts into offsets (one small row per range, a proven broadcast bound) and
number rows within their range. A hot group is spread over several ranges,
so one key holding a third of the rows still splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import staged

_BUCKET = "__bucket"


def _n_buckets(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _staged(df: DataFrame, keys: list[Column], n_buckets: int | None) -> DataFrame:
    """Range-partition on ``keys`` and pin each row's range id in a column.

    The pinned table is checkpointed, so the count pass and the numbering pass
    see the same ranges even if a task is retried on another executor.
    """
    ranged = df.repartitionByRange(_n_buckets(df, n_buckets), *keys)
    return staged(ranged.withColumn(_BUCKET, F.spark_partition_id()))


#: How the total of earlier ranges and that of earlier rows in the range add up; null is no row.
_COMBINE = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": F.greatest}


def running_totals(df: DataFrame, order_by: list[Column], totals: dict[str, tuple[str, Column]],
                   group_by: list[str] | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add one column per entry of ``totals``: a ``"sum"`` or ``"max"`` over rows strictly before each row.

    Rows are ordered by ``order_by`` (which must make the order total) within
    each ``group_by`` group; without groups the totals run over the whole table.
    A total over no rows is null.
    """
    groups = list(group_by or [])
    placed = _staged(df.withColumns({f"__in_{name}": value for name, (_, value) in totals.items()}),
                     [F.col(g) for g in groups] + order_by, n_buckets)
    whole = placed.groupBy(_BUCKET, *groups).agg(*[
        getattr(F, kind)(f"__in_{name}").alias(f"__all_{name}") for name, (kind, _) in totals.items()])
    earlier = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select(_BUCKET, *groups, *[
        getattr(F, kind)(f"__all_{name}").over(earlier).alias(f"__before_{name}") for name, (kind, _) in totals.items()])
    within = Window.partitionBy(_BUCKET, *groups).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    inner = placed.withColumns({
        f"__in_{name}": getattr(F, kind)(f"__in_{name}").over(within) for name, (kind, _) in totals.items()})
    added = {name: _COMBINE[kind](F.col(f"__before_{name}"), F.col(f"__in_{name}")) for name, (kind, _) in totals.items()}
    return inner.join(offsets, [_BUCKET, *groups], "inner").withColumns(added).drop(
        _BUCKET, *[f"__{part}_{name}" for part in ("in", "before") for name in totals])


def running_sum(df: DataFrame, order_by: list[Column], weight: Column, out: str,
                group_by: list[str] | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows strictly before each row, 0 before the first."""
    summed = running_totals(df, order_by, {out: ("sum", weight)}, group_by, n_buckets)
    return summed.withColumn(out, F.coalesce(out, F.lit(0)))


def gapless_index(df: DataFrame, order_by: list[Column], out: str,
                  group_by: list[str] | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: a 0-based position in ``order_by`` order, gapless within each group."""
    return running_sum(df, order_by, F.lit(1).cast("bigint"), out, group_by, n_buckets)


def exact_quantiles(values: DataFrame, group_col: str, value_col: str,
                    probs: dict[str, float], n_buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, exact.

    ``values`` holds ``(group_col, value_col)`` rows; NULL values are ignored.
    For each probability p the result is ``v[lo] + (v[hi] - v[lo]) * frac`` with
    ``pos = p * (n - 1)``, ``lo = floor(pos)`` and ``hi = ceil(pos)``. Returns one
    row per group with ``n`` and one column per name in ``probs``.

    Equal values are counted before anything is sorted, so a value that most
    rows have is one row of the sort.
    """
    counted = (values.select(group_col, F.col(value_col).cast("double").alias("__v"))
               .filter(F.col("__v").isNotNull())
               .groupBy(group_col, "__v").agg(F.count("*").alias("__c")))
    ranked = running_sum(counted, [F.col("__v")], F.col("__c"), "__before", [group_col], n_buckets)
    sizes = ranked.groupBy(group_col).agg(F.sum("__c").alias("n"))

    def value_at(position: Column) -> Column:
        inside = (F.col("__before") <= position) & (position < F.col("__before") + F.col("__c"))
        return F.max(F.when(inside, F.col("__v")))

    found, quantiles = [], []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        found += [value_at(F.floor(pos)).alias(f"__lo_{name}"), value_at(F.ceil(pos)).alias(f"__hi_{name}")]
        low, high = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        quantiles.append((low + (high - low) * (pos - F.floor(pos))).alias(name))
    return ranked.join(sizes, group_col).groupBy(group_col, "n").agg(*found).select(group_col, "n", *quantiles)


def top_k_per_key(df: DataFrame, key: str, order_by: list[Column], k: int, tie_col: str,
                  n_salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``key`` in ``order_by`` order, as ``rank`` 1..k.

    Rows are first ranked inside (key, salt) groups, where the salt is a hash of
    ``tie_col``; only each group's first ``k`` survive to the final per-key
    ranking. A key holding a third of all rows is therefore sorted in
    ``n_salts`` pieces, and the last step sees at most ``n_salts * k`` rows per key.
    The result is exact: a row outside its salt group's first ``k`` has ``k``
    better rows of the same key and cannot be in the key's first ``k``.
    """
    order = [*order_by, F.col(tie_col)]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(tie_col)), F.lit(n_salts)))
    local = salted.withColumn("__r", F.row_number().over(
        Window.partitionBy(key, "__salt").orderBy(*order))).filter(F.col("__r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).drop("__salt", "__r")
