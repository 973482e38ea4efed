"""Writing result tables and reading them back.

Jobs write their results as Parquet and continue from the written copy: the
read-back cuts the lineage, so a lost executor recomputes from storage instead
of replaying the whole job, and the stored table is what later jobs consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import shared_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the stored table.

    It is read with the columns' own types: an empty partitioned table has no file that tells them.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, for a table that is read more than once."""
    shared_dir(df.sparkSession)  # names the checkpoint folder if the session has none yet
    return df.checkpoint()
