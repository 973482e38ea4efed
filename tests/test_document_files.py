"""Folder trees of text documents, written by the tests byte for byte."""

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.documents import document_path, document_source, read_documents

NAMES = ["plain", "docs/a.pdf", "docs/a.pdf/b", "docs/a", "/lead//twice/", "", "/", "_hidden/.x", "..", "a/../b", "é ü%20+&?#",
         "ab-n", "-n", "n", "x" * 700, "ü" * 199 + "/" + "y" * 66, "line\nbreak\ttab\\", "日本/語😀", "-", "A", "a", "a.txt", "CON:*"]


@pytest.fixture(scope="module")
def paths(spark):
    df = spark.createDataFrame([(name,) for name in NAMES], "source string")
    df = df.withColumn("path", document_path(F.col("source"))).withColumn("back", document_source(F.col("path")))
    return {row.source: (row.path, row.back) for row in df.collect()}


def test_any_name_has_a_safe_path_and_comes_back(paths):
    assert all(paths[name][1] == name for name in NAMES)
    files = [path for path, _ in paths.values()]
    assert len(set(files)) == len(NAMES)
    folders = {path.rsplit("/", i)[0] for path in files for i in range(1, path.count("/") + 1)}
    assert not folders & set(files)  # no file is another's folder
    for path in files:
        parts = path.removesuffix(".txt").split("/")
        assert path.isascii() and all(0 < len(part) <= 250 and part[0] not in "._" for part in parts)


def test_pages_of_files(spark, tmp_path, paths):
    contents = ["", "one", "one\ftwo", "\f", "end\f", "\f\f\f", " keep \r\n white\n\n", "\ufeffmark\fsecond\f", "\ufeff", "É\fé 😀",
                "\ufeff\f", "x\f\ufeffinside"]
    expected = []
    for i, name in enumerate(NAMES):
        file = tmp_path / paths[name][0]
        file.parent.mkdir(parents=True, exist_ok=True)
        text = contents[i % len(contents)]
        file.write_bytes(text.encode())
        expected += [(name, number, page) for number, page in enumerate(text.split("\f"), 1)]
    assert sorted(map(tuple, read_documents(spark, str(tmp_path)).collect())) == sorted(expected)


def test_large_file_is_read_in_pieces(spark, tmp_path):
    folder = tmp_path / "some folder"
    folder.mkdir()
    pages = [f"page {i} " + "é" * (i % 50) for i in range(3000)]
    (folder / "long.txt").write_text("\f".join(pages) + "\f")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_documents(spark, str(folder), source=lambda path: path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row.page, row.text) for row in found) == list(enumerate([*pages, ""], 1))
    assert {row.source for row in found} == {"long.txt"}


def test_folder_with_empty_files_only(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"")
    assert [tuple(row) for row in read_documents(spark, str(tmp_path)).collect()] == [("a", 1, "")]
