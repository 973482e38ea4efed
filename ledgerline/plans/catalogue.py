"""Jobs over the document catalogue and extracted pages: permissions and page versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table


def readable_by_groups(acl, groups: list[str]):
    """True when the access list shares an element with ``groups``; NULL or empty lists deny."""
    col = F.col(acl) if isinstance(acl, str) else acl
    return F.coalesce(F.arrays_overlap(col, F.array(*[F.lit(g) for g in groups])), F.lit(False))


def holds_role(acl, role: str):
    """True when the access list holds ``role`` exactly as an element."""
    col = F.col(acl) if isinstance(acl, str) else acl
    return F.coalesce(F.array_contains(col, F.lit(role)), F.lit(False))


def filter_by_groups(spark: SparkSession, data_dir: str, groups: tuple[str, ...] = ("support",)
                     ) -> DataFrame:
    """Document sources a user in ``groups`` may read (exact, case-sensitive matching)."""
    src = read_table(spark, data_dir, "doc_sources")
    return src.filter(readable_by_groups("access_groups", list(groups))) \
        .select("source", "doc_type", "access_groups")


def filter_by_role(spark: SparkSession, data_dir: str, role: str = "risk") -> DataFrame:
    """Document sources whose access list holds ``role``."""
    src = read_table(spark, data_dir, "doc_sources")
    return src.filter(holds_role("access_groups", role)).select("source", "doc_type")


def current_versions(pages: DataFrame) -> DataFrame:
    """The latest extraction of each (source, page), ties to the greatest page_id, with a version count."""
    latest = F.max_by(F.struct("page_id", "text", "extracted_at"), F.struct("extracted_at", "page_id"))
    return pages.groupBy("source", "page").agg(latest.alias("__r"),
                                               F.count(F.lit(1)).cast("int").alias("versions")) \
        .select("source", "page", "__r.page_id", "__r.text", "__r.extracted_at", "versions")


def current_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the current extraction of every document page."""
    return current_versions(read_table(spark, data_dir, "doc_pages"))
