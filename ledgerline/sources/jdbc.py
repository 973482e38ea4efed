"""Parallel reads of the bank's relational tables over JDBC.

Each table is split into ``num_partitions`` ranges of a numeric or date key
(Spark's ``partitionColumn`` / ``lowerBound`` / ``upperBound``), so every
executor reads its own slice with its own connection. Bounds come from one
small MIN/MAX query; rows outside them still land in the first or last range,
so no row is skipped. Filters and column choices placed on the returned
frame are pushed into the database's WHERE and SELECT lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The bank tables and the key each is split on.
BANK_TABLES = {"customers": "customer_key", "accounts": "account_key", "transactions": "txn_key"}


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[object, object]:
    """(min, max) of ``key`` in ``table``, read with one single-row query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                properties: dict[str, str], fetch_size: int = 10000) -> DataFrame:
    """``table`` read in ``num_partitions`` parallel key ranges."""
    props = {"fetchsize": str(fetch_size), **properties}
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi,
                           numPartitions=max(1, num_partitions), properties=props)


def read_bank_tables(spark: SparkSession, url: str, properties: dict[str, str],
                     num_partitions: int = 64, tables: dict[str, str] | None = None
                     ) -> dict[str, DataFrame]:
    """Customers, accounts and transactions, each split on its key."""
    return {name: read_ranges(spark, url, name, key, num_partitions, properties)
            for name, key in (tables or BANK_TABLES).items()}
