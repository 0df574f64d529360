"""Harvest operators: from job logs, results and outputs to per-job decisions.

The inputs are the ``log_events`` rows of ``corpusflow.sources.joblogs`` (one row
per log with its events array), the job manifest, the catalog and the artifact
listing. Per-job work stays inside a row; joins are equi-joins on
``(batch, job_id)`` or ``article_id`` that Spark may broadcast when small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.logtime import ntz_literal
from corpusflow.functions.paths import ARTICLE_URL_PREFIX, file_stem, glob_regex, job_file_path, stage_of
from corpusflow.sources.joblogs import ending_events


def _ends(logs: DataFrame) -> DataFrame:
    ends = explode_rows(logs, ["tag", "batch", "job_id"], ending_events(F.col("events")), "e")
    return ends.select("tag", "batch", "job_id", "e.*")


def event_usage(logs: DataFrame) -> DataFrame:
    """Disk (KB) and memory (MB) usage of every 004 and 005 event."""
    return _ends(logs).select("batch", "job_id", "seq", "code", "disk_kb", "mem_mb")


def attempt_runtimes(logs: DataFrame) -> DataFrame:
    """Every ending event charged the seconds since the latest earlier 001 event."""
    return _ends(logs).select("batch", "job_id", "seq", "code", "started", "ended", "run_seconds")


def _last_ts(events: Column, code: str) -> Column:
    return F.try_element_at(F.filter(events, lambda e: e["code"] == code), F.lit(-1))["ts"]


def log_summaries(logs: DataFrame) -> DataFrame:
    """Every log (events or not) with its report fields, ``n_events`` and ``has_end``."""

    def from_ends(ends: Column) -> Column:
        last_end = F.try_element_at(ends, F.lit(-1))
        return F.struct(
            last_end["run_seconds"].alias("run_time"),
            last_end["disk_kb"].alias("disk_kb"),
            last_end["mem_mb"].alias("mem_mb"),
            (F.size(ends) > 0).alias("has_end"),
        )

    return logs.select(
        "tag",
        "batch",
        "job_id",
        F.size("events").alias("n_events"),
        _last_ts(F.col("events"), "000").alias("sub_time"),
        _last_ts(F.col("events"), "001").alias("exec_time"),
        _last_ts(F.col("events"), "004").alias("evict_time"),
        _last_ts(F.col("events"), "005").alias("term_time"),
        let(ending_events(F.col("events")), from_ends).alias("e"),
    ).select("tag", "batch", "job_id", "n_events", "sub_time", "exec_time", "evict_time", "term_time", "e.*")


REPORT_COLUMNS = ("batch", "job_id", "sub_time", "exec_time", "evict_time", "term_time", "run_time", "disk_kb", "mem_mb")


def job_reports(logs: DataFrame) -> DataFrame:
    """One report per log with at least one event.

    Times are those of the last 000, 001, 004 and 005 events in file order; run
    time and usage come from the last ending event, so a restart after it moves
    ``exec_time`` but not ``run_time``.
    """
    return log_summaries(logs).where(F.col("n_events") > 0).select(*REPORT_COLUMNS)


def result_success(content: Column) -> Column:
    """True when the last line (a final newline ends, not adds, a line) trims to '0'."""
    lines = F.split(content, "\n")
    n = F.size(lines)
    last = F.when((n > 1) & (F.element_at(lines, -1) == ""), F.element_at(lines, n - 1)).otherwise(
        F.element_at(lines, -1)
    )
    return F.coalesce(F.trim(last, F.lit(" \t")) == "0", F.lit(False))


def job_outcome(manifest: DataFrame, job_results: DataFrame, runs_root: str) -> DataFrame:
    """Per manifest job: whether its RESULT file was found and whether it says success."""
    jobs = manifest.select("batch", "job_id", job_file_path(runs_root, F.col("batch"), F.col("job_id"), "RESULT").alias("rpath"))
    results = job_results.select(F.col("path").alias("rpath"), F.col("content"))
    return jobs.join(results, "rpath", "left").select(
        "batch",
        "job_id",
        F.col("content").isNotNull().alias("result_found"),
        F.coalesce(result_success(F.col("content")), F.lit(False)).alias("success"),
    )


def articles_by_url(article_catalog: DataFrame) -> DataFrame:
    """One article per URL: the lowest article_id among those sharing it."""
    return article_catalog.groupBy("url").agg(F.min(F.struct("article_id", "pubname")).alias("a")).select(
        "url", F.col("a.article_id").alias("article_id"), F.col("a.pubname").alias("pubname")
    )


def match_jobs(manifest: DataFrame, article_catalog: DataFrame, url_prefix: str = ARTICLE_URL_PREFIX) -> DataFrame:
    """Each manifest job with the article whose URL is the prefix plus the file stem.

    Unmatched jobs keep NULL article fields.
    """
    jobs = manifest.select("batch", "job_id", "filepath", file_stem(F.col("filepath")).alias("stem"))
    jobs = jobs.withColumn("url", F.concat(F.lit(url_prefix), F.col("stem")))
    return jobs.join(articles_by_url(article_catalog), "url", "left").select(
        "batch", "job_id", "filepath", "stem", "article_id", "pubname"
    )


def unharvested_jobs(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest jobs that the ledger does not record as successes."""
    done = ledger.where(F.col("success")).select("batch", "job_id")
    return manifest.join(done, ["batch", "job_id"], "left_anti").select("batch", "job_id", "filepath")


@dataclass(frozen=True)
class StagePattern:
    stage: str
    upstream: str | None
    glob: str
    suffix: str


def stage_patterns(stage_globs: DataFrame) -> list[StagePattern]:
    """The stage-to-output-glob configuration, read once on the driver.

    It is a configuration table with one row per stage of the campaign.
    """
    rows = stage_globs.select("stage", "upstream", "glob", "suffix").collect()
    return [StagePattern(r["stage"], r["upstream"], r["glob"], r["suffix"]) for r in sorted(rows, key=lambda r: r["stage"])]


def _name_matches(regex: str):
    return lambda f: f["name"].rlike(regex)


def folder_outputs(artifacts: DataFrame, patterns: list[StagePattern]) -> DataFrame:
    """Per job folder (tag, batch, job_id): an array of (stage, sorted matching paths)."""
    matches_any = None
    for p in patterns:
        m = F.col("name").rlike(glob_regex(p.glob))
        matches_any = m if matches_any is None else (matches_any | m)
    keep = F.when(matches_any, F.struct("name", "path")) if matches_any is not None else F.lit(None)
    folders = artifacts.groupBy("tag", "batch", "job_id").agg(F.collect_list(keep).alias("cand"))
    per_stage = F.array(
        *[
            F.struct(
                F.lit(p.stage).alias("stage"),
                F.sort_array(F.transform(F.filter("cand", _name_matches(glob_regex(p.glob))), lambda f: f["path"])).alias(
                    "files"
                ),
            )
            for p in patterns
        ]
    )
    return folders.select("tag", "batch", "job_id", per_stage.alias("outputs"))


def collect_outputs(artifacts: DataFrame, patterns: list[StagePattern]) -> DataFrame:
    """One row per job folder and stage with the sorted files matching the stage's glob."""
    return folder_outputs(artifacts, patterns).select("tag", "batch", "job_id", F.inline("outputs"))


def harvested_stages(stage_state: DataFrame, tag: str) -> DataFrame:
    """Per article, the stages whose entry for ``tag`` has harvested true."""
    return (
        stage_state.where((F.col("tag") == tag) & F.col("harvested"))
        .groupBy("article_id")
        .agg(F.collect_set("stage").alias("harvested_stages"))
    )


def harvest_status(
    jobs: DataFrame,
    matched: DataFrame,
    stage_state: DataFrame,
    summaries: DataFrame,
    tag: str,
    update: bool,
) -> DataFrame:
    """Status per examined job: 1 no article, 2 already harvested, 3 no log, 4 no run time, else 0.

    ``jobs`` has batch and job_id; ``summaries`` are ``log_summaries`` rows.
    """
    j = jobs.select("batch", "job_id").withColumn("stage", stage_of(F.col("batch")))
    j = j.join(matched.select("batch", "job_id", "article_id"), ["batch", "job_id"], "left")
    done = stage_state.where((F.col("tag") == tag) & F.col("harvested")).select(
        "article_id", "stage", F.lit(True).alias("was_harvested")
    )
    j = j.join(done, ["article_id", "stage"], "left")
    logs = summaries.where(F.col("tag") == tag).select("batch", "job_id", F.lit(True).alias("has_log"), "run_time")
    j = j.join(logs, ["batch", "job_id"], "left")
    status = (
        F.when(F.col("article_id").isNull(), 1)
        .when(F.coalesce(F.col("was_harvested"), F.lit(False)) & F.lit(not update), 2)
        .when(F.col("has_log").isNull(), 3)
        .when(F.col("run_time").isNull(), 4)
        .otherwise(0)
    )
    return j.select("batch", "job_id", "article_id", "stage", status.cast("int").alias("status"), "run_time")


def compound_codes(outputs: Column, harvested: Column, update: bool) -> Column:
    """Per-stage codes of a folder: 1 no files, 2 already harvested (update off), else 0."""
    return F.transform(
        outputs,
        lambda o: F.struct(
            o["stage"].alias("stage"),
            F.when(F.size(o["files"]) == 0, 1)
            .when(F.lit(not update) & F.coalesce(F.array_contains(harvested, o["stage"]), F.lit(False)), 2)
            .otherwise(0)
            .cast("int")
            .alias("code"),
            o["files"].alias("files"),
        ),
    )


def compound_outcome(
    folders: DataFrame, matched: DataFrame, stage_state: DataFrame, tag: str, update: bool
) -> DataFrame:
    """Per job folder of ``tag``: the array ``codes`` of (stage, code, files) and ``ok``.

    ``folders`` are ``folder_outputs`` rows; the article comes from the manifest row
    of the folder's batch and job_id.
    """
    f = folders.where(F.col("tag") == tag).join(
        matched.select("batch", "job_id", "article_id"), ["batch", "job_id"], "left"
    )
    if not update:
        f = f.join(harvested_stages(stage_state, tag), "article_id", "left")
        harvested = F.col("harvested_stages")
    else:
        harvested = F.array().cast("array<string>")
    codes = compound_codes(F.col("outputs"), harvested, update)
    return f.select(
        "batch",
        "job_id",
        "article_id",
        codes.alias("codes"),
        F.exists(codes, lambda c: c["code"] == 0).alias("ok"),
    )


def recent_batches(artifacts: DataFrame, as_of: dt.datetime, max_age: int = 172800) -> DataFrame:
    """Batches whose newest file is at most ``max_age`` seconds older than ``as_of``."""
    per = artifacts.groupBy("tag", "batch", "stage").agg(
        F.max("modified").alias("newest"), F.count(F.lit(1)).alias("n_files")
    )
    oldest_kept = ntz_literal(as_of) - F.make_dt_interval(secs=F.lit(max_age))
    return per.where(F.col("newest") >= oldest_kept).select("tag", "batch", "stage", "newest", "n_files")
