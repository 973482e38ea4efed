"""What each customer's earlier spending looked like at every transaction.

A window over the last 30 days is the difference of two running totals: the one
at the transaction and the one 30 days before it. Running totals are computed
over ranges of the sorted feed, so a customer with a large part of all rows is
spread over many tasks. Amounts are summed as whole numbers, which makes the
difference exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import running_totals

#: Amounts are summed in these parts of one.
UNIT = 10 ** 9
WINDOWS = {"now": 0, "week": 7 * 24, "month": 30 * 24}  # hours before the transaction
TOTALS = ("amount", "n_amounts", "n_rows")


def _moments(rows: DataFrame) -> DataFrame:
    """One row per customer and time, since transactions at one time share their history."""
    whole = F.round(F.col("amount") * UNIT).try_cast("decimal(38,0)")
    return rows.filter("event_time is not null").groupBy("customer_id", "event_time").agg(
        F.sum(whole).alias("amount"), F.count(whole).alias("n_amounts"), F.count("*").alias("n_rows"))


def _running(moments: DataFrame) -> DataFrame:
    """Per customer and time, the totals before that time and before the start of each window."""
    def point(window: str, hours: int) -> Column:
        """The transactions themselves count; the starts of windows only ask for the total so far."""
        at = F.col("event_time") - F.expr(f"interval '{hours}' hour")
        own = [F.when(F.lit(hours == 0), F.col(name)).alias(name) for name in TOTALS]
        return F.struct(at.alias("at"), F.lit(hours == 0).alias("counts"), F.lit(window).alias("window"), "event_time", *own)

    points = moments.select("customer_id", F.inline(F.array(*[point(*one) for one in WINDOWS.items()])))
    totals = {f"sum_{name}": ("sum", F.col(name)) for name in TOTALS}
    totals["last"] = "max", F.when(F.col("counts"), F.col("event_time"))
    # At equal times a window's start comes first: what happens right then belongs to the window.
    summed = running_totals(points, [F.col("at"), F.col("counts"), F.col("window")], totals, ["customer_id"])
    return summed.groupBy("customer_id", "event_time").agg(*[
        F.max(F.when(F.col("window") == window, F.col(f"sum_{name}"))).alias(f"{window}_{name}")
        for window in WINDOWS for name in TOTALS], F.max(F.when(F.col("counts"), F.col("last"))).alias("last"))


def customer_history(rows: DataFrame) -> DataFrame:
    """Add the customer's spending before each row's ``event_time`` to cleaned transactions.

    ``customer_avg_txn`` and ``avg_txn_amount_30d``: mean amount of all earlier
    transactions and of those at most 30 days back. ``frequency_last_7d``: number
    of transactions at most 7 days back. ``days_since_last_txn``: whole days since
    the latest earlier one. Rows at the same time aren't each other's history, and
    rows without a time are in no history and have none: frequency 0, others null.
    Columns of ``rows`` with these names are replaced. Amounts of 1e29 or more
    count as missing.
    """
    def since(window: str, name: str) -> Column:
        return F.coalesce(f"now_{name}", F.lit(0)) - F.coalesce(f"{window}_{name}", F.lit(0))

    def mean(amount: Column, n: Column) -> Column:
        return F.when(n > 0, amount.cast("double") / UNIT / n)

    found = _running(_moments(rows)).select(
        "customer_id", "event_time", mean(F.col("now_amount"), F.col("now_n_amounts")).alias("customer_avg_txn"),
        mean(since("month", "amount"), since("month", "n_amounts")).alias("avg_txn_amount_30d"),
        since("week", "n_rows").alias("frequency_last_7d"),
        F.extract(F.lit("DAY"), F.col("event_time") - F.col("last")).cast("int").alias("days_since_last_txn"))
    added = [name for name in found.columns if name not in ("customer_id", "event_time")]
    return rows.drop(*added).join(found, ["customer_id", "event_time"], "left").fillna(0, ["frequency_last_7d"])
