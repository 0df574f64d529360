"""The operators of this package applied to whole tables, each result keyed by document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.byte_pairs import with_token_ids
from corpusflow.llm.decontaminate import with_contamination
from corpusflow.llm.html_text import with_main_text
from corpusflow.llm.language_model import with_scores
from corpusflow.llm.lexical_search import ranked_documents
from corpusflow.llm.near_duplicates import near_duplicates
from corpusflow.llm.quality import with_quality
from corpusflow.llm.repeats import without_repeats
from corpusflow.llm.secrets import with_secrets
from corpusflow.llm.token_counts import with_token_counts
from corpusflow.llm.url_rules import with_url_verdict
from corpusflow.llm.warc import read_archives, write_archives
from corpusflow.sinks.workspace import new_run_dir
from corpusflow.sources.tables import read_table

#: Host, path and verdict of the URL rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
HELD_OUT_FOLDS = 10


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document inside 400-byte strings that also start elsewhere, and a digest of the rest."""
    return without_repeats(_documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = with_token_ids(_documents(spark, tables_dir), decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of each document, and whether it exceeds a context of 2048 tokens."""
    return with_token_counts(_documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: payload sizes, digests and which records revisit others."""
    folder = new_run_dir(spark, "warc")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(manifest, folder, payloads=False).drop("url")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    judged = with_quality(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return judged.drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under models trained on nine tenths of the documents."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS
    scored = with_scores(_documents(spark, tables_dir), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of the benchmark items."""
    found = with_contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that decides on each page."""
    rules = spark.sql("VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return with_url_verdict(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: four-word shingles, Jaccard index of 0.85 or more."""
    return near_duplicates(_documents(spark, tables_dir), words=4, percent=85)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page."""
    return with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark").select("item_id", "text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    return with_secrets(_documents(spark, tables_dir)).drop("text")
