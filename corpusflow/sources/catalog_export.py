"""The catalog's JSON-lines export: one article a line, with the database's own field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import STAGES

ENTRIES = "MAP<STRING, STRUCT<harvested: BOOLEAN, success: BOOLEAN, filename: ARRAY<STRING>, contents: ARRAY<STRING>>>"

#: Columns of the article table with the field that each comes from and its type.
FIELDS = {
    "sha1": ("sha1", "STRING"),
    "title": ("title", "STRING"),
    "pubname": ("pubname", "STRING"),
    "url": ("URL", "STRING"),
    "filepath": ("filepath", "STRING"),
    "source": ("source", "STRING"),
    "authors": ("authors", "STRING"),
    "keywords": ("authKeywords", "STRING"),
    "vol": ("vol", "INT"),
    "issue": ("issue", "INT"),
    "start_page": ("startingPage", "INT"),
    "end_page": ("endingPage", "INT"),
    **{f"{stage}_processing": (f"{stage}_processing", ENTRIES) for stage in STAGES},
}

BROKEN = "_broken"
LINE_SCHEMA = ", ".join(["_id STRUCT<`$oid`: STRING>", *(f"{field} {kind}" for field, kind in FIELDS.values()), f"{BROKEN} STRING"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an export as column ``value``. Only a line feed ends a line; other breaks can stand in titles."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The articles of an export, and the lines that hold none.

    The articles have ``article_id`` and the columns of FIELDS, which is the shape of the article
    catalog. Absent fields are null, unknown ones are ignored, and stage entries may be filed under any
    tag. A line that is no JSON object, has no id, or has a value of another type is broken; blank lines
    are passed over. ``lines`` is parsed for each of the two results.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    parsed = lines.where(F.trim("value") != "").select("value", F.from_json("value", LINE_SCHEMA, options).alias("a"))
    article_id: Column = F.col("a._id")["$oid"]
    whole = F.col("a").isNotNull() & F.col(f"a.{BROKEN}").isNull() & article_id.isNotNull()
    articles = parsed.where(whole).select(article_id.alias("article_id"), *[F.col(f"a.{field}").alias(c) for c, (field, _) in FIELDS.items()])
    return articles, parsed.where(~whole).select(F.col("value").alias("line"))
