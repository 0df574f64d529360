"""Plug-in stages and delivery: page recognition, token annotation and result export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import lower_suffix, parent_folder
from corpusflow.operators import catalog as C
from corpusflow.plans.catalog import EXPORT_JOURNAL, EXPORT_JOURNAL_SQL, job_file_contents
from corpusflow.plugins import annotate as A
from corpusflow.plugins import recognize as R
from corpusflow.plugins.shipping import ship_package
from corpusflow.sinks.export import deliver
from corpusflow.sinks.stage_output import write_token_files
from corpusflow.sinks.workspace import delivery_dir, new_run_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.tokens import explode_tokens, scan_token_files


def recognize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source document fanned out to pages, recognised page by page, rolled up per document.

    The text of every page is written as table ``pages`` beside the roll-up.
    """
    ship_package(spark)
    out = new_run_dir(spark, "recognized")
    docs = C.scan_corpus(read_table(spark, tables_dir, "corpus_files"), "content")
    R.recognize_pages(R.split_pages(docs)).write.parquet(f"{out}/pages")
    R.roll_up(spark.read.parquet(f"{out}/pages")).write.parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def recognize_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every scanned page image, or why it could not be read."""
    ship_package(spark)
    scans = read_table(spark, tables_dir, "page_scans")
    # One row for each character of the typeface.
    glyphs = {r["character"]: r["pixel_rows"] for r in read_table(spark, tables_dir, "typeface").collect()}
    docs = scans.select("path", lower_suffix(F.col("path")).alias("suffix"), parent_folder(F.col("path")).alias("folder"), "content")
    pages = R.recognize_pages(R.split_pages(docs), {"tif": ["typeface"]}, {"typeface": R.typeface_reader(glyphs)})
    return pages.select("document", "page_no", "path", "text", "error")


def annotate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part of speech, entity, lemma and dependency of every token; missing ones are learned from the others.

    The annotated tokens are written as a table and as one nine-column token
    file per job.
    """
    ship_package(spark)
    tokens = explode_tokens(scan_token_files(read_table(spark, tables_dir, "token_files")))
    out = new_run_dir(spark, "annotated")
    A.annotate(tokens, ["batch", "job_id"]).write.parquet(f"{out}/tokens")
    annotated = spark.read.parquet(f"{out}/tokens")
    write_token_files(annotated, f"{out}/files")
    return annotated


def annotate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of partly annotated articles with every missing annotation filled in."""
    return A.annotate(read_table(spark, tables_dir, "annotation_tokens"), ["article_id"])


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the export manifest's new and changed files to the delivery folder; rows written."""
    manifest = C.export_manifest(
        read_table(spark, tables_dir, "article_catalog"), read_table(spark, tables_dir, "job_files"), EXPORT_JOURNAL
    ).where(F.col("present"))
    return deliver(spark, manifest, job_file_contents(spark, tables_dir), delivery_dir(spark))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# On a fresh delivery folder every present target whose source has content is written.

EXPORT_RESULTS_SQL = EXPORT_JOURNAL_SQL.rstrip().replace(
    "SELECT t.*, EXISTS (SELECT 1 FROM job_files j WHERE j.path = t.source_path) AS present FROM t",
    """, m AS (SELECT t.* FROM t WHERE EXISTS (SELECT 1 FROM job_files j WHERE j.path = t.source_path)),
src AS (SELECT path, content FROM hocr_pages UNION ALL SELECT path, content FROM token_files)
SELECT m.target, m.source_path, sha1(s.content) AS sha1, CAST(strlen(s.content) AS BIGINT) AS length
FROM m JOIN src s ON s.path = m.source_path""",
)

REFERENCE_SQL = {"export_results": (export_results, EXPORT_RESULTS_SQL)}
