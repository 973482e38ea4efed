"""What the corpus operators share: reading the tables and staging results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import output_dir, table_path
from ledgerline.sources.store import write_table

#: White space that separates words, as a Java and Python character class.
SPACES = r"[ \x09-\x0D]+"
WORDS = r"[^ \x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


_LISTS: list[list[str]] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the stored copy.

    A lost executor then costs a re-read, and Spark knows the real size of the
    table when it chooses how to join it.
    """
    folder = output_dir(df.sparkSession, name)
    for folders in _LISTS:
        folders.append(folder)
    return write_table(df, folder)


@contextmanager
def listing_staged() -> Iterator[list[str]]:
    """Give a list that receives every folder that ``stage`` makes meanwhile."""
    _LISTS.append(folders := [])
    try:
        yield folders
    finally:
        _LISTS.remove(folders)


def remove_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that ``stage`` made and nothing reads any more, and empty the list."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_of(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def digest_of_list(values: Column) -> Column:
    """SHA-256 in lower-case hex of the values joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def keyed(df: DataFrame, key: str, carry: list[str] | None, **more: Column) -> DataFrame:
    """``df`` with what choosing one row of a group needs, staged.

    The columns in ``carry`` (all, if None) move into one column ``__row``, so
    no name of the input can clash. ``__order`` sorts rows by ``key``, nulls
    last, and by a row number that tells repeated rows apart; it is stored, so
    later reads see the same numbers.
    """
    names = df.columns if carry is None else carry
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"),
                     F.monotonically_increasing_id().alias("n"))
    row = F.struct(*(F.col(f"`{name}`") for name in names))
    return stage(df.select(row.alias("__row"), order.alias("__order"),
                           *(value.alias(name) for name, value in more.items())), "keyed-rows")
