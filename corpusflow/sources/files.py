"""Reading folders of files directly into the shapes of the input tables.

* ``file_tree`` lists a tree recursively (``binaryFile``): path, modified,
  length and, optionally, content, as in ``corpus_files`` and ``job_files``.
  Leaving the content out keeps a listing of job folders cheap.
* ``text_files`` reads whole text files matching a name pattern: path and
  content, as in ``job_logs``, ``job_results``, ``hocr_pages``,
  ``cuneiform_pages`` and ``token_files``.

Paths are returned without the ``file:`` scheme and with spaces as written
(folder names of journals contain spaces). Spark's file sources skip empty
files and names starting with ``_`` or ``.``; such files do not appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _plain_path(path: Column) -> Column:
    return F.regexp_replace(F.url_decode(path), r"^file:(//)?", "")


def file_tree(spark: SparkSession, root: str, with_content: bool = True, name_glob: str | None = None) -> DataFrame:
    """Every file under ``root``: path, modified (timestamp_ntz), length and optionally content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load(root)
    cols = [
        _plain_path(F.col("path")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("length").cast("bigint").alias("length"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)


def text_files(spark: SparkSession, root: str, name_glob: str) -> DataFrame:
    """Whole text files under ``root`` whose names match ``name_glob``: path and content."""
    texts = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(root, wholetext=True)
    )
    return texts.select(_plain_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("content"))
