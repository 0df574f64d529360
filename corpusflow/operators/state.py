"""Catalog state, ledger and per-journal totals: merges that replace touched keys only.

State is kept long (one row per article, stage and tag), so an upsert is an
anti join of the current rows against the update keys plus a union with the
updates. Totals are summed with a regular partial/final aggregation, so a
journal holding a large share of jobs never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.sources.catalog import STATE_COLUMNS

STATE_KEY = ["article_id", "stage", "tag"]
TOTALS_KEY = ["stage", "tag", "pubname"]
COUNTERS = ["success", "failure", "cpusuccess", "cpufailure"]


def latest_per_key(updates: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One update per key: the one greatest in ``order`` (nulls lose), as a partial aggregate."""
    payload = [c for c in updates.columns if c not in key]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return updates.groupBy(*key).agg(best.alias("u")).select(*key, *[F.col(f"u.{c}").alias(c) for c in payload])


def upsert_stage_state(current: DataFrame, updates: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace the entries named by ``updates``; keep every other row unchanged.

    ``updates`` has the state columns, one row per key. Updates for articles
    missing from ``articles`` are ignored, so an upsert never creates an article.
    Applying the same updates twice gives the same table.
    """
    known = updates.join(articles.select("article_id"), "article_id", "left_semi").select(*STATE_COLUMNS)
    kept = current.join(known.select(*STATE_KEY), STATE_KEY, "left_anti").select(*STATE_COLUMNS)
    return kept.unionByName(known)


def merge_ledger(ledger: DataFrame, examined: DataFrame) -> DataFrame:
    """The ledger with every stored job (status 0) recorded under its success; other jobs leave it unchanged."""
    rows = examined.where("status = 0").select("batch", "job_id", F.coalesce("success", F.lit(False)).alias("success"))
    kept = ledger.select("batch", "job_id", "success").join(rows.select("batch", "job_id"), ["batch", "job_id"], "left_anti")
    return kept.unionByName(rows)


def journal_counters(jobs: DataFrame, key: list[str]) -> DataFrame:
    """Success and failure counts and run-time sums per key; absent counters are 0.

    ``jobs`` has the key columns, ``success`` and ``run_time`` (seconds).
    """
    ok = F.coalesce(F.col("success"), F.lit(False))
    return jobs.groupBy(*key).agg(
        F.count_if(ok).cast("bigint").alias("success"),
        F.count_if(~ok).cast("bigint").alias("failure"),
        F.coalesce(F.sum(F.when(ok, F.col("run_time"))), F.lit(0)).cast("bigint").alias("cpusuccess"),
        F.coalesce(F.sum(F.when(~ok, F.col("run_time"))), F.lit(0)).cast("bigint").alias("cpufailure"),
    )


def accumulate_totals(stored: DataFrame, delta: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Stored totals plus a delta, key by key; keys in either side appear, absent counters count 0."""
    key = key or TOTALS_KEY
    both = stored.select(*key, *COUNTERS).unionByName(delta.select(*key, *COUNTERS))
    return both.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def preview_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of ``after`` that are new or whose harvested, success or files differ (nulls equal)."""
    b = before.select(
        *STATE_KEY,
        F.col("harvested").alias("old_harvested"),
        F.col("success").alias("old_success"),
        F.col("files").alias("old_files"),
        F.lit(True).alias("_was"),
    )
    a = after.select(
        *STATE_KEY,
        F.col("harvested").alias("new_harvested"),
        F.col("success").alias("new_success"),
        F.col("files").alias("new_files"),
    )
    j = a.join(b, STATE_KEY, "left")
    same = (
        F.col("_was").isNotNull()
        & F.col("old_harvested").eqNullSafe(F.col("new_harvested"))
        & F.col("old_success").eqNullSafe(F.col("new_success"))
        & F.col("old_files").eqNullSafe(F.col("new_files"))
    )
    return j.where(~same).select(
        *STATE_KEY, "old_harvested", "old_success", "old_files", "new_harvested", "new_success", "new_files"
    )
