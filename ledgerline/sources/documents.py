"""Reading a folder tree of text documents, one row per page.

A form feed ends a page. Spark splits the files at form feeds itself, so a
large file is read by many tasks and no task holds more than a page at once.

A document's name may hold any characters, also some that no file system
allows. ``document_path`` turns it into a path that is safe everywhere, with
the name's slashes as folders, and ``document_source`` turns it back: letters
and digits stay, any other byte is ``-`` and two hex digits, ``-n`` is an empty
part and a part that ends in ``-`` goes on in the next folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE_END = "\f"
BYTE_ORDER_MARK = "\ufeff"
#: Longest part of a path; file systems allow 255 bytes.
PART = 200


def document_path(source: Column) -> Column:
    """The relative path of the text file that holds document ``source``."""
    def part(name: Column) -> Column:
        safe = F.array_join(F.transform(F.split(name, ""), lambda c: F.when(c.rlike("^[A-Za-z0-9]$"), c).otherwise(
            F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "-$1"))), "")
        return F.when(name == "", "-n").otherwise(F.regexp_replace(safe, rf"((?:-..|[A-Za-z0-9]){{{PART // 3}}})(?=.)", "$1-/"))

    return F.concat(F.array_join(F.transform(F.split(source, "/"), part), "/"), F.lit(".txt"))


def document_source(path: Column) -> Column:
    """The name of the document in the file at this relative path."""
    joined = F.regexp_replace(F.regexp_replace(path, r"\.txt$", ""), "(^|/|-n)-n(?=/|$)|-/", "$1")
    signs = F.regexp_extract_all(joined, F.lit("(-[0-9A-F]{2}|[A-Za-z0-9/])"), F.lit(1))
    return F.decode(F.unhex(F.array_join(F.transform(signs, lambda s: F.when(F.length(s) == 3, F.substring(s, 2, 2)).otherwise(
        F.hex(s))), "")), "UTF-8")


def _below(spark: SparkSession, folder: str, path: Column) -> Column:
    """The part of a file's full path below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    depth = root.toUri().getPath().rstrip("/").count("/") + 1
    parts = F.split(F.regexp_replace(path, "^[A-Za-z0-9+.-]+:(//[^/]*)?(?=/)", ""), "/")
    return F.array_join(F.slice(parts, depth + 1, F.size(parts)), "/")


def read_documents(spark: SparkSession, folder: str,
                   source: Callable[[Column], Column] = document_source) -> DataFrame:
    """``(source, page, text)``: the pages of every file below ``folder``, numbered from 1 in each file.

    Each form feed ends a page, so a file with n of them has n + 1 pages, and an
    empty file is one empty page. Texts are otherwise as stored, white space and
    byte order marks included. ``source`` turns a file's path below ``folder``
    into the document's name; pass ``lambda path: path`` for a tree whose files
    have plain names. Files and folders that start with ``.`` or ``_`` are skipped.
    """
    scan = spark.read.options(recursiveFileLookup=True, lineSep=PAGE_END).text(folder)
    pages = scan.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("n"), "value")
    blocks = pages.groupBy("path", "block", "size").agg(F.count("*").alias("pages"), F.sum(F.octet_length("value")).alias("bytes"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    # The reader drops a byte order mark (three bytes) and the empty page after a last form feed (one).
    dropped = F.col("size") - F.sum("bytes").over(whole) - F.sum("pages").over(whole) + 1
    blocks = blocks.select("path", "block", F.coalesce(F.sum("pages").over(earlier), F.lit(0)).alias("before"),
                           F.sum("pages").over(whole).alias("in_file"), dropped.alias("dropped"))

    place = F.row_number().over(Window.partitionBy("path", "block").orderBy("n")) + F.col("before")
    numbered = pages.join(blocks, ["path", "block"]).select("path", place.alias("page"), "value", "dropped")
    marked = F.when((F.col("page") == 1) & (F.col("dropped") >= 3), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    last = blocks.filter("before = 0 and dropped in (1, 4)").select("path", (F.col("in_file") + 1).alias("page"), F.lit("").alias("text"))
    found = numbered.select("path", "page", marked.alias("text")).unionByName(last)
    found = found.select(_below(spark, folder, F.col("path")).alias("path"), "page", "text")

    # Files that are empty, or just a byte order mark, give the reader no rows. The file list has them all;
    # reading files as binary gives the sizes of those that aren't empty, and opens none.
    files = spark.createDataFrame([(path,) for path in scan.inputFiles()], "path string")
    sizes = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder).select("path", "length")
    files, sizes, seen = (df.withColumn("path", _below(spark, folder, F.col("path"))) for df in (files, sizes, blocks.select("path")))
    bare = files.join(seen, "path", "left_anti").join(sizes, "path", "left")
    found = found.unionByName(bare.select("path", F.lit(1).alias("page"), F.when(F.col("length") > 0, BYTE_ORDER_MARK)
                                          .otherwise("").alias("text")))
    return found.select(source(F.col("path")).alias("source"), F.col("page").cast("int").alias("page"), "text")
