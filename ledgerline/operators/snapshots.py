"""Customer activity as it was known at given dates.

A model that predicts churn must learn from what was known on the day of the
prediction. Every source is read once: a row is counted for all dates in the
same pass, so a longer list of dates adds columns to the partial sums, not rows
to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the window that the recent counts cover.
RECENT_DAYS = 90


def _midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _recent(time: str, day: date) -> Column:
    start = _midnight(day) - F.make_dt_interval(F.lit(RECENT_DAYS))
    return (F.col(time) >= start) & (F.col(time) < _midnight(day))


def _months_between(opened: Column, day: date) -> Column:
    """Calendar months that lie wholly between ``opened`` and ``day``, the first of a month."""
    months = (day.year - F.year(opened)) * 12 + day.month - F.month(opened)
    on_first = (F.dayofmonth(opened) == 1) & (opened == F.to_date(opened).cast("timestamp_ntz"))
    return months - F.when(on_first, 0).otherwise(1)


def activity_snapshots(customers: DataFrame, transactions: DataFrame, messages: DataFrame,
                       accounts: DataFrame, days: Sequence[date]) -> DataFrame:
    """One row per customer and day of ``days``, each the first of a month, also without activity.

    ``transactions`` has customer_id, event_time, received_at and amount. One is
    known on a day if it both happened and arrived before it, so late arrivals
    never change an earlier snapshot; one without either time is never known.
    Repeated messages count once.
    """
    if any(day.day != 1 for day in days):
        raise ValueError("snapshots are taken on the first of a month")

    def spending(day):
        known = (F.col("received_at") < _midnight(day)) & (F.col("event_time") < _midnight(day))
        recent = known & _recent("event_time", day)
        return F.struct(F.count_if(recent).alias("n"), F.sum(F.when(recent, F.col("amount"))).alias("spent"),
                        F.max(F.when(known, F.col("event_time"))).alias("last"))

    def holdings(day):
        known = F.col("opened_at") < _midnight(day)
        return F.struct(F.count_if(known).alias("n"),
                        _months_between(F.min(F.when(known, F.col("opened_at"))), day).alias("months"))

    spent = transactions.groupBy("customer_id").agg(F.array(*map(spending, days)).alias("txns"))
    calls = (messages.filter("channel = 'phone'").select("msg_id", "customer_id", "sent_at").dropDuplicates(["msg_id"])
             .groupBy("customer_id").agg(F.array(*[F.count_if(_recent("sent_at", day)) for day in days]).alias("calls")))
    held = accounts.groupBy("customer_id").agg(F.array(*map(holdings, days)).alias("accounts"))
    known = (customers.select("customer_id").join(spent, "customer_id", "left").join(calls, "customer_id", "left")
             .join(held, "customer_id", "left")
             .select("*", F.posexplode(F.array(*map(F.lit, days))).alias("at", "snapshot_date")))
    txns, account = F.get("txns", F.col("at")), F.get("accounts", F.col("at"))
    idle = F.col("snapshot_date").cast("timestamp_ntz") - txns["last"]
    return known.select(
        "customer_id", "snapshot_date",
        F.coalesce(txns["n"], F.lit(0)).alias("num_transactions_last_90d"),
        F.coalesce(txns["spent"], F.lit(0.0)).alias("spend_last_90d"),
        F.extract(F.lit("DAY"), idle).cast("int").alias("days_since_last_txn"),
        F.coalesce(F.get("calls", F.col("at")), F.lit(0)).alias("num_support_calls_last_90d"),
        F.coalesce(account["n"], F.lit(0)).alias("num_accounts"),
        account["months"].cast("int").alias("account_age_months"))
