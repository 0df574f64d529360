"""Harvest jobs: scheduler logs, results and outputs to job reports, catalog entries and totals.

Each public function takes a session and the folder holding the input tables
(one Parquet dataset per table) and returns a DataFrame. Functions whose job
stores results (stage-state snapshots, totals, ledger) write them under a fresh
run folder of ``corpusflow.sinks.workspace`` and return the table read back
from what they wrote, which also cuts the lineage of the following steps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.logtime import YearRule, ntz_literal
from corpusflow.functions.paths import batch_date_key, stage_of
from corpusflow.operators import harvest as H
from corpusflow.operators import state as S
from corpusflow.sinks.stage_state import read_stage_state, write_stage_state
from corpusflow.sinks.workspace import materialize, new_run_dir
from corpusflow.sources.artifacts import scan_job_outputs as _scan_job_outputs
from corpusflow.sources.catalog import STATE_COLUMNS, load_stage_state
from corpusflow.sources.joblogs import log_events
from corpusflow.sources.joblogs import scan_job_events as _scan_job_events
from corpusflow.sources.tables import read_table

# Campaign harvested by the periodic and per-attempt jobs, and the scheduler
# home under which job folders live as <home>/<tag>/runs/<batch><suffix>/<job_id>.
TAG = "run_2015"
RUNNER_HOME = "/home/runner"
AS_OF = dt.datetime(2015, 4, 1)
MAX_AGE_SECONDS = 172800


def runs_root(tag: str = TAG, home: str = RUNNER_HOME) -> str:
    return f"{home}/{tag}/runs"


@dataclass
class HarvestInputs:
    """Lazily read harvest tables of one folder."""

    spark: SparkSession
    tables_dir: str
    year_rule: YearRule = YearRule()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def logs(self, jobs: DataFrame | None = None) -> DataFrame:
        """Parsed logs, of every job or only of ``jobs``."""
        return log_events(self.table("job_logs"), self.year_rule, jobs)

    def artifacts(self) -> DataFrame:
        return _scan_job_outputs(self.table("job_files"))

    def patterns(self) -> list[H.StagePattern]:
        return H.stage_patterns(self.table("stage_globs"))

    def matched(self, jobs: DataFrame | None = None) -> DataFrame:
        return H.match_jobs(jobs if jobs is not None else self.table("job_manifest"), self.table("article_catalog"))


# ---------------------------------------------------------------- scans


def scan_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept event of every scheduler log, in file order per log."""
    return _scan_job_events(read_table(spark, tables_dir, "job_logs"))


def scan_job_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-folder files with tag, batch, stage, job id and name parsed from the path."""
    return _scan_job_outputs(read_table(spark, tables_dir, "job_files"))


# ---------------------------------------------------------------- per-job facts


def event_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk and memory usage read from each eviction or termination event."""
    return H.event_usage(HarvestInputs(spark, tables_dir).logs())


def attempt_runtimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ending event charged the seconds since the latest earlier start of execution."""
    return H.attempt_runtimes(HarvestInputs(spark, tables_dir).logs())


def job_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per log with events: last submit/execute/evict/terminate, run time, usage."""
    return H.job_reports(HarvestInputs(spark, tables_dir).logs())


def job_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest job, whether its RESULT file exists and says success."""
    t = HarvestInputs(spark, tables_dir)
    return H.job_outcome(t.table("job_manifest"), t.table("job_results"), runs_root())


def match_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest job with the catalog article whose URL ends in the job file's stem."""
    return HarvestInputs(spark, tables_dir).matched()


def unharvested_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest jobs the ledger does not record as successes."""
    t = HarvestInputs(spark, tables_dir)
    return H.unharvested_jobs(t.table("job_manifest"), t.table("harvest_ledger"))


def collect_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job folder and stage, the sorted files matching the stage's output glob."""
    t = HarvestInputs(spark, tables_dir)
    return H.collect_outputs(t.artifacts(), t.patterns())


def recent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose output folders changed within 48 hours of the harvest time."""
    return H.recent_batches(HarvestInputs(spark, tables_dir).artifacts(), AS_OF, MAX_AGE_SECONDS)


def harvest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code of every job the periodic harvest examines (0 means store it)."""
    t = HarvestInputs(spark, tables_dir)
    jobs = H.unharvested_jobs(t.table("job_manifest"), t.table("harvest_ledger"))
    status = H.harvest_status(
        jobs, t.matched(jobs), load_stage_state(t.table("article_catalog")), H.log_summaries(t.logs()), TAG, False
    )
    return status.select("batch", "job_id", "article_id", "stage", "status")


def compound_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job folder and stage, a code (0 stored, 1 no files, 2 skipped) and the folder's overall success."""
    t = HarvestInputs(spark, tables_dir)
    folders = H.folder_outputs(t.artifacts().where(F.col("tag") == TAG), t.patterns())
    out = H.compound_outcome(folders, t.matched(), load_stage_state(t.table("article_catalog")), TAG, True)
    return out.select("batch", "job_id", F.inline("codes"), "ok").select("batch", "job_id", "stage", "code", "ok")


# ---------------------------------------------------------------- reports and totals


def counted_jobs(t: HarvestInputs) -> DataFrame:
    """Manifest jobs with an article and a run time: stage, pubname, success, run_time."""
    matched = t.matched().where(F.col("article_id").isNotNull())
    reports = H.log_summaries(t.logs()).where(F.col("n_events") > 0).select("batch", "job_id", "run_time")
    outcome = H.job_outcome(t.table("job_manifest"), t.table("job_results"), runs_root())
    return (
        matched.join(reports, ["batch", "job_id"])
        .where(F.col("run_time").isNotNull())
        .join(outcome.select("batch", "job_id", "success"), ["batch", "job_id"], "left")
        .select("batch", "job_id", stage_of(F.col("batch")).alias("stage"), "pubname", "success", "run_time")
    )


def journal_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and journal: jobs that succeeded and failed and the run time each group used."""
    return S.journal_counters(counted_jobs(HarvestInputs(spark, tables_dir)), ["stage", "pubname"])


def _batch_before(batch_col: str, cutoff: dt.date, rule: YearRule) -> F.Column:
    key = batch_date_key(F.col(batch_col))
    month = F.substring(key, 1, 2).try_cast("int")
    day = F.substring(key, 3, 2).try_cast("int")
    date = F.try_make_timestamp_ntz(rule.year(month), month, day, F.lit(0), F.lit(0), F.lit(0))
    limit = ntz_literal(dt.datetime(cutoff.year, cutoff.month, cutoff.day))
    return F.coalesce(date < limit, F.lit(False))


def accumulate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-journal totals of the earlier batches plus the totals of the later ones.

    Batches dated before 1 March form the stored totals; the rest is the delta.
    The sum is written as a new totals snapshot and read back.
    """
    t = HarvestInputs(spark, tables_dir)
    jobs = counted_jobs(t).withColumn("tag", F.lit(TAG))
    early = _batch_before("batch", dt.date(2015, 3, 1), t.year_rule)
    stored = S.journal_counters(jobs.where(early), S.TOTALS_KEY)
    delta = S.journal_counters(jobs.where(~early), S.TOTALS_KEY)
    path = new_run_dir(spark, "totals") + "/pub_totals"
    S.accumulate_totals(stored, delta).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- periodic harvest


def examine_recent_jobs(t: HarvestInputs, tag: str = TAG, as_of: dt.datetime = AS_OF, update: bool = False, store: bool = True) -> DataFrame:
    """``examine_jobs`` for the jobs of recently changed batches, less ledger successes."""
    artifacts = t.artifacts().where(F.col("tag") == tag)
    recent = H.recent_batches(artifacts, as_of, MAX_AGE_SECONDS).select("batch").distinct()
    jobs = t.table("job_manifest").join(recent, "batch", "left_semi")
    jobs = H.unharvested_jobs(jobs, t.table("harvest_ledger"))
    return examine_jobs(t, jobs, artifacts.join(recent, "batch", "left_semi"), load_stage_state(t.table("article_catalog")), tag, update, store)


def examine_jobs(t: HarvestInputs, jobs: DataFrame, artifacts: DataFrame, state: DataFrame, tag: str, update: bool, store: bool = True) -> DataFrame:
    """``jobs`` with status, outcome and files.

    Columns: batch, job_id, stage, article_id, status, success, run_time, files,
    term_time (for ordering competing updates) and pubname.
    """
    matched = t.matched(jobs)
    summaries = H.log_summaries(t.logs(jobs)).drop("has_end")
    summaries = materialize(summaries) if store else summaries
    status = H.harvest_status(jobs, matched, state, summaries, tag, update)
    outcome = H.job_outcome(jobs, t.table("job_results"), runs_root(tag))
    outputs = H.collect_outputs(artifacts, t.patterns()).select("batch", "job_id", "stage", "files")
    terms = summaries.where(F.col("tag") == tag).select("batch", "job_id", "term_time")
    return (
        status.join(outcome.select("batch", "job_id", "success"), ["batch", "job_id"], "left")
        .join(outputs, ["batch", "job_id", "stage"], "left")
        .join(terms, ["batch", "job_id"], "left")
        .join(matched.select("batch", "job_id", "pubname"), ["batch", "job_id"], "left")
        .withColumn("files", F.coalesce("files", F.array().cast("array<string>")))
        .select("batch", "job_id", "stage", "article_id", "status", "success", "run_time", "files", "term_time", "pubname")
    )


EXAMINED_COLUMNS = ("batch", "job_id", "stage", "article_id", "status", "success", "run_time", "files")


def stage_updates(examined: DataFrame, tag: str = TAG) -> DataFrame:
    """Stage-state entries of status-0 jobs; the latest termination wins on a shared key."""
    rows = examined.where(F.col("status") == 0).select(
        "article_id",
        "stage",
        F.lit(tag).alias("tag"),
        F.lit(True).alias("harvested"),
        F.coalesce("success", F.lit(False)).alias("success"),
        F.coalesce("files", F.array().cast("array<string>")).alias("files"),
        "term_time",
        "batch",
        "job_id",
    )
    best = S.latest_per_key(rows, S.STATE_KEY, ["term_time", "batch", "job_id"])
    return best.select(*STATE_COLUMNS)


def periodic_harvest(
    t: HarvestInputs,
    out_dir: str | None,
    tag: str = TAG,
    as_of: dt.datetime = AS_OF,
    update: bool = False,
    stored_totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The whole periodic harvest.

    With ``out_dir`` it writes the examined jobs, the new stage-state snapshot
    (partitioned by stage), the totals (``stored_totals`` plus the
    status-0 jobs of this harvest) and the new ledger under it; with
    ``out_dir=None`` (dry run) it writes nothing. Returns the frames, read back
    from storage when written.
    """
    spark = t.spark
    examined = examine_recent_jobs(t, tag, as_of, update, store=out_dir is not None)
    if out_dir is not None:
        examined.write.parquet(f"{out_dir}/examined")
        examined = spark.read.parquet(f"{out_dir}/examined")
    current = load_stage_state(t.table("article_catalog"))
    state = S.upsert_stage_state(current, stage_updates(examined, tag), t.table("article_catalog"))
    totals = S.journal_counters(
        examined.where(F.col("status") == 0).withColumn("tag", F.lit(tag)), S.TOTALS_KEY
    )
    if stored_totals is not None:
        totals = S.accumulate_totals(stored_totals, totals)
    ledger = S.merge_ledger(t.table("harvest_ledger"), examined)
    result = {"examined": examined, "stage_state": state, "totals": totals, "ledger": ledger}
    if out_dir is None:
        return result
    write_stage_state(state, f"{out_dir}/stage_state")
    totals.write.parquet(f"{out_dir}/pub_totals")
    ledger.write.parquet(f"{out_dir}/ledger")
    result.update(
        stage_state=read_stage_state(spark, f"{out_dir}/stage_state"),
        totals=spark.read.parquet(f"{out_dir}/pub_totals"),
        ledger=spark.read.parquet(f"{out_dir}/ledger"),
    )
    return result


def harvest_recent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the periodic harvest for run_2015 and return every examined job with its decision."""
    out = periodic_harvest(HarvestInputs(spark, tables_dir), new_run_dir(spark, "periodic_harvest"))
    return out["examined"].select(*EXAMINED_COLUMNS)


def publication_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage, tag and journal: harvested successes and failures and their run time."""
    examined = examine_recent_jobs(HarvestInputs(spark, tables_dir))
    jobs = examined.where(F.col("status") == 0).withColumn("tag", F.lit(TAG))
    return S.journal_counters(jobs, S.TOTALS_KEY)


def upsert_stage_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage-state table after storing the periodic harvest, as a new snapshot."""
    t = HarvestInputs(spark, tables_dir)
    out_dir = new_run_dir(spark, "stage_state")
    examined = materialize(examine_recent_jobs(t))
    current = load_stage_state(t.table("article_catalog"))
    state = S.upsert_stage_state(current, stage_updates(examined), t.table("article_catalog"))
    write_stage_state(state, f"{out_dir}/stage_state")
    S.merge_ledger(t.table("harvest_ledger"), examined).write.parquet(f"{out_dir}/ledger")
    return read_stage_state(spark, f"{out_dir}/stage_state")


def preview_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the entries the periodic harvest would change, before and after; writes nothing."""
    t = HarvestInputs(spark, tables_dir)
    out = periodic_harvest(t, None)
    return S.preview_changes(load_stage_state(t.table("article_catalog")), out["stage_state"])


# ---------------------------------------------------------------- per-attempt harvest


def finished_job_outcomes(t: HarvestInputs, tag: str = TAG) -> DataFrame:
    """Matched jobs whose log has an ending event, with per-stage codes (update on)."""
    summaries = H.log_summaries(t.logs()).where(F.col("has_end")).select("batch", "job_id", "run_time")
    jobs = t.table("job_manifest").join(summaries.select("batch", "job_id"), ["batch", "job_id"], "left_semi")
    matched = t.matched(jobs).where(F.col("article_id").isNotNull())
    folders = H.folder_outputs(t.artifacts().where(F.col("tag") == tag), t.patterns())
    codes = H.compound_codes(F.col("outputs"), F.array().cast("array<string>"), True)
    per_job = folders.select("batch", "job_id", F.filter(codes, lambda c: c["code"] == 0).alias("stored"))
    return (
        matched.join(per_job, ["batch", "job_id"], "left")
        .join(summaries, ["batch", "job_id"], "left")
        .select(
            "batch",
            "job_id",
            "article_id",
            "pubname",
            F.coalesce(F.col("stored"), F.array().cast("array<struct<stage:string,code:int,files:array<string>>>")).alias(
                "stored"
            ),
            "run_time",
        )
    )


def harvest_finished_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-attempt harvest of run_2015: store every stage whose outputs exist; report each job.

    Writes the new stage-state snapshot (successful stages only) and the
    tag-and-journal totals (stage 'all', jobs with a run time) under a fresh run folder.
    """
    t = HarvestInputs(spark, tables_dir)
    out_dir = new_run_dir(spark, "attempt_harvest")
    jobs = finished_job_outcomes(t)
    jobs.write.parquet(f"{out_dir}/jobs")
    jobs = spark.read.parquet(f"{out_dir}/jobs")
    entries = jobs.select("article_id", F.inline("stored"), "batch", "job_id").select(
        "article_id",
        "stage",
        F.lit(TAG).alias("tag"),
        F.lit(True).alias("harvested"),
        F.lit(True).alias("success"),
        "files",
        "batch",
        "job_id",
    )
    updates = S.latest_per_key(entries, S.STATE_KEY, ["batch", "job_id"]).select(*STATE_COLUMNS)
    state = S.upsert_stage_state(load_stage_state(t.table("article_catalog")), updates, t.table("article_catalog"))
    write_stage_state(state, f"{out_dir}/stage_state")
    report = jobs.select(
        "batch",
        "job_id",
        "article_id",
        (F.size("stored") > 0).alias("success"),
        F.array_sort(F.transform("stored", lambda s: s["stage"])).alias("stored_stages"),
        "run_time",
        "pubname",
    )
    totals = S.journal_counters(
        report.where(F.col("run_time").isNotNull()).select(
            F.lit("all").alias("stage"), F.lit(TAG).alias("tag"), "pubname", "success", "run_time"
        ),
        S.TOTALS_KEY,
    )
    totals.write.parquet(f"{out_dir}/pub_totals")
    return report.drop("pubname")



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.

_STAGE_OF_SQL = (
    "CASE WHEN {c} LIKE '%NLP%' THEN 'nlp' WHEN {c} LIKE '%FontType%' THEN 'fonttype' "
    "WHEN {c} LIKE '%cuneiform%' THEN 'cuneiform' ELSE 'ocr' END"
)
_SUFFIX_OF_SQL = (
    "CASE WHEN {c} LIKE '%NLP%' THEN '_out_NLP' WHEN {c} LIKE '%FontType%' THEN '_out_FontType' ELSE '_out' END"
)
_PATH_RE_SQL = r"'^.*/([^/]+)/runs/([^/]+)/([^/]+)/([^/]+)$'"

ARTIFACTS_CTE_SQL = f"""
art0 AS (
  SELECT regexp_extract(path, {_PATH_RE_SQL}, 1) AS tag,
         regexp_extract(path, {_PATH_RE_SQL}, 2) AS folder,
         regexp_extract(path, {_PATH_RE_SQL}, 3) AS job_id,
         regexp_extract(path, {_PATH_RE_SQL}, 4) AS name,
         path, CAST(modified AS TIMESTAMP) AS modified, CAST(length AS BIGINT) AS length
  FROM job_files),
artifacts AS (
  SELECT tag, replace(folder, {_SUFFIX_OF_SQL.format(c="folder")}, '') AS batch,
         {_STAGE_OF_SQL.format(c="folder")} AS stage, job_id, name, path, modified, length
  FROM art0 WHERE folder LIKE '%out%' AND regexp_full_match(job_id, 'job[0-9]{{6}}'))
"""

SCAN_JOB_OUTPUTS_SQL = "WITH " + ARTIFACTS_CTE_SQL + "SELECT * FROM artifacts"

JOB_EVENTS_CTE_SQL = rf"""
lg AS (
  SELECT replace(regexp_extract(path, {_PATH_RE_SQL}, 2),
                 {_SUFFIX_OF_SQL.format(c=f"regexp_extract(path, {_PATH_RE_SQL}, 2)")}, '') AS batch,
         regexp_extract(path, {_PATH_RE_SQL}, 3) AS job_id,
         regexp_split_to_array(content, '(?m)^\.\.\.$') AS pieces
  FROM job_logs),
pc AS (
  SELECT batch, job_id, unnest(pieces[1:len(pieces) - 1]) AS piece,
         generate_subscripts(pieces[1:len(pieces) - 1], 1) AS i
  FROM lg),
tx AS (
  SELECT batch, job_id, i, regexp_replace(regexp_replace(piece, '^\n', ''), '\n$', '') AS t FROM pc),
hd AS (
  SELECT batch, job_id, i,
         CASE WHEN strpos(t, chr(10)) > 0 THEN substr(t, 1, strpos(t, chr(10)) - 1) ELSE t END AS first,
         CASE WHEN strpos(t, chr(10)) > 0 THEN substr(t, strpos(t, chr(10)) + 1) ELSE '' END AS body
  FROM tx),
ev0 AS (
  SELECT batch, job_id, i, body,
         regexp_extract(first, '^(\d{{3}}) \(([^)]*)\) (\d{{2}})/(\d{{2}}) (\d{{2}}):(\d{{2}}):(\d{{2}})(?: (.*))?$',
                        ['code', 'cluster', 'mo', 'dd', 'hh', 'mi', 'ss', 'msg']) AS g
  FROM hd
  WHERE regexp_full_match(first, '(\d{{3}}) \(([^)]*)\) (\d{{2}})/(\d{{2}}) (\d{{2}}):(\d{{2}}):(\d{{2}})(?: (.*))?')),
events AS (
  SELECT batch, job_id, CAST(row_number() OVER (PARTITION BY batch, job_id ORDER BY i) AS INTEGER) AS seq,
         g.code AS code, g.cluster AS cluster,
         try(make_timestamp(CASE WHEN CAST(g.mo AS INTEGER) = 12 THEN 2014 ELSE 2015 END, CAST(g.mo AS INTEGER),
             CAST(g.dd AS INTEGER), CAST(g.hh AS INTEGER), CAST(g.mi AS INTEGER), CAST(g.ss AS DOUBLE))) AS ts,
         g.msg AS message, body
  FROM ev0)
"""

SCAN_JOB_EVENTS_SQL = "WITH " + JOB_EVENTS_CTE_SQL + "SELECT * FROM events"

ENDINGS_CTE_SQL = JOB_EVENTS_CTE_SQL + r""",
ends0 AS (
  SELECT e.*,
         max(CASE WHEN code = '001' THEN seq END) OVER (
           PARTITION BY batch, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s001,
         list_filter(string_split(body, chr(10)), lambda x: contains(x, 'Disk')) AS dl,
         list_filter(string_split(body, chr(10)), lambda x: contains(x, 'Memory')) AS ml
  FROM events e),
endings AS (
  SELECT a.batch, a.job_id, a.seq, a.code, b.ts AS started, a.ts AS ended,
         CAST(epoch(a.ts) - epoch(b.ts) AS BIGINT) AS run_seconds,
         TRY_CAST(list_filter(regexp_split_to_array(a.dl[-1], '\s+'), lambda t: regexp_full_match(t, '[0-9]+'))[1] AS BIGINT) AS disk_kb,
         TRY_CAST(list_filter(regexp_split_to_array(a.ml[-1], '\s+'), lambda t: regexp_full_match(t, '[0-9]+'))[1] AS BIGINT) AS mem_mb
  FROM ends0 a LEFT JOIN events b ON a.batch = b.batch AND a.job_id = b.job_id AND b.seq = a.s001
  WHERE a.code IN ('004', '005'))
"""

EVENT_USAGE_SQL = "WITH " + ENDINGS_CTE_SQL + "SELECT batch, job_id, seq, code, disk_kb, mem_mb FROM endings"

ATTEMPT_RUNTIMES_SQL = (
    "WITH " + ENDINGS_CTE_SQL + "SELECT batch, job_id, seq, code, started, ended, run_seconds FROM endings"
)

REPORTS_CTE_SQL = ENDINGS_CTE_SQL + """,
last_end AS (
  SELECT batch, job_id, max_by(run_seconds, seq) AS run_time, max_by(disk_kb, seq) AS disk_kb,
         max_by(mem_mb, seq) AS mem_mb
  FROM endings GROUP BY batch, job_id),
reports AS (
  SELECT e.batch, e.job_id,
         max_by(ts, seq) FILTER (WHERE code = '000') AS sub_time,
         max_by(ts, seq) FILTER (WHERE code = '001') AS exec_time,
         max_by(ts, seq) FILTER (WHERE code = '004') AS evict_time,
         max_by(ts, seq) FILTER (WHERE code = '005') AS term_time,
         any_value(l.run_time) AS run_time, any_value(l.disk_kb) AS disk_kb, any_value(l.mem_mb) AS mem_mb
  FROM events e LEFT JOIN last_end l USING (batch, job_id)
  GROUP BY e.batch, e.job_id)
"""

JOB_REPORTS_SQL = "WITH " + REPORTS_CTE_SQL + "SELECT * FROM reports"

OUTCOME_CTE_SQL = f"""
outcome AS (
  SELECT m.batch, m.job_id, r.content IS NOT NULL AS result_found,
         coalesce(trim(CASE WHEN len(string_split(r.content, chr(10))) > 1
                             AND string_split(r.content, chr(10))[-1] = ''
                            THEN string_split(r.content, chr(10))[-2]
                            ELSE string_split(r.content, chr(10))[-1] END, ' ' || chr(9)) = '0', false) AS success
  FROM job_manifest m LEFT JOIN job_results r
    ON r.path = '/home/runner/run_2015/runs/' || m.batch || {_SUFFIX_OF_SQL.format(c="m.batch")} || '/' || m.job_id || '/RESULT')
"""

JOB_OUTCOME_SQL = "WITH " + OUTCOME_CTE_SQL + "SELECT * FROM outcome"

MATCH_CTE_SQL = """
by_url AS (
  SELECT url, min(article_id) AS article_id FROM article_catalog GROUP BY url),
matched AS (
  SELECT m.batch, m.job_id, m.filepath,
         split_part(regexp_extract(m.filepath, '[^/]*$'), '.', 1) AS stem,
         a.article_id, a.pubname
  FROM job_manifest m
  LEFT JOIN by_url u ON u.url = 'https://api.example.org/content/article/pii/'
                               || split_part(regexp_extract(m.filepath, '[^/]*$'), '.', 1)
  LEFT JOIN article_catalog a ON a.article_id = u.article_id)
"""

MATCH_JOBS_SQL = "WITH " + MATCH_CTE_SQL + "SELECT * FROM matched"

UNHARVESTED_JOBS_SQL = """
SELECT batch, job_id, filepath FROM job_manifest m
WHERE NOT EXISTS (SELECT 1 FROM harvest_ledger l WHERE l.batch = m.batch AND l.job_id = m.job_id AND l.success)
"""

RECENT_BATCHES_SQL = "WITH " + ARTIFACTS_CTE_SQL + """
SELECT tag, batch, stage, max(modified) AS newest, count(*) AS n_files
FROM artifacts GROUP BY tag, batch, stage
HAVING max(modified) >= TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 172800 SECOND
"""

COLLECT_OUTPUTS_SQL = "WITH " + ARTIFACTS_CTE_SQL + """,
folders AS (SELECT DISTINCT tag, batch, job_id FROM artifacts)
SELECT f.tag, f.batch, f.job_id, g.stage,
       coalesce((SELECT list(a.path ORDER BY a.path) FROM artifacts a
                 WHERE a.tag = f.tag AND a.batch = f.batch AND a.job_id = f.job_id AND a.name GLOB g.glob), []) AS files
FROM folders f CROSS JOIN stage_globs g
"""

JOURNAL_RUN_REPORT_SQL = "WITH " + REPORTS_CTE_SQL + "," + MATCH_CTE_SQL + "," + OUTCOME_CTE_SQL + f"""
SELECT {_STAGE_OF_SQL.format(c="m.batch")} AS stage, m.pubname,
       count(*) FILTER (WHERE o.success) AS success,
       count(*) FILTER (WHERE NOT o.success) AS failure,
       CAST(coalesce(sum(r.run_time) FILTER (WHERE o.success), 0) AS BIGINT) AS cpusuccess,
       CAST(coalesce(sum(r.run_time) FILTER (WHERE NOT o.success), 0) AS BIGINT) AS cpufailure
FROM matched m JOIN reports r USING (batch, job_id) JOIN outcome o USING (batch, job_id)
WHERE m.article_id IS NOT NULL AND r.run_time IS NOT NULL
GROUP BY 1, 2
"""

HARVEST_STATUS_SQL = "WITH " + REPORTS_CTE_SQL + "," + MATCH_CTE_SQL + f""",
jobs AS ({UNHARVESTED_JOBS_SQL}),
done AS (
  SELECT article_id, 'ocr' AS stage FROM article_catalog WHERE ocr_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'nlp' FROM article_catalog WHERE nlp_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'cuneiform' FROM article_catalog WHERE cuneiform_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'fonttype' FROM article_catalog WHERE fonttype_processing['run_2015'].harvested),
logs AS (
  SELECT DISTINCT replace(regexp_extract(path, {_PATH_RE_SQL}, 2),
                 {_SUFFIX_OF_SQL.format(c=f"regexp_extract(path, {_PATH_RE_SQL}, 2)")}, '') AS batch,
         regexp_extract(path, {_PATH_RE_SQL}, 3) AS job_id
  FROM job_logs WHERE regexp_extract(path, {_PATH_RE_SQL}, 1) = 'run_2015')
SELECT j.batch, j.job_id, m.article_id, {_STAGE_OF_SQL.format(c="j.batch")} AS stage,
       CAST(CASE WHEN m.article_id IS NULL THEN 1
                 WHEN EXISTS (SELECT 1 FROM done d WHERE d.article_id = m.article_id
                              AND d.stage = {_STAGE_OF_SQL.format(c="j.batch")}) THEN 2
                 WHEN NOT EXISTS (SELECT 1 FROM logs l WHERE l.batch = j.batch AND l.job_id = j.job_id) THEN 3
                 WHEN r.run_time IS NULL THEN 4 ELSE 0 END AS INTEGER) AS status
FROM jobs j JOIN matched m USING (batch, job_id) LEFT JOIN reports r USING (batch, job_id)
"""

COMPOUND_OUTCOME_SQL = "WITH " + ARTIFACTS_CTE_SQL + """,
folders AS (SELECT DISTINCT tag, batch, job_id FROM artifacts WHERE tag = 'run_2015'),
co AS (
  SELECT f.tag, f.batch, f.job_id, g.stage,
         (SELECT count(*) FROM artifacts a
          WHERE a.tag = f.tag AND a.batch = f.batch AND a.job_id = f.job_id AND a.name GLOB g.glob) AS n
  FROM folders f CROSS JOIN stage_globs g)
SELECT batch, job_id, stage, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS INTEGER) AS code,
       bool_or(n > 0) OVER (PARTITION BY tag, batch, job_id) AS ok
FROM co
"""

_DONE_CTE_SQL = """
done AS (
  SELECT article_id, 'ocr' AS stage FROM article_catalog WHERE ocr_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'nlp' FROM article_catalog WHERE nlp_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'cuneiform' FROM article_catalog WHERE cuneiform_processing['run_2015'].harvested
  UNION ALL SELECT article_id, 'fonttype' FROM article_catalog WHERE fonttype_processing['run_2015'].harvested)
"""

EXAMINED_CTE_SQL = (
    REPORTS_CTE_SQL + "," + MATCH_CTE_SQL + "," + OUTCOME_CTE_SQL + "," + ARTIFACTS_CTE_SQL + "," + _DONE_CTE_SQL
    + f""",
recent AS (
  SELECT DISTINCT batch FROM (
    SELECT batch FROM artifacts WHERE tag = 'run_2015' GROUP BY tag, batch, stage
    HAVING max(modified) >= TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 172800 SECOND)),
jobs AS (
  SELECT m.* FROM job_manifest m
  WHERE m.batch IN (SELECT batch FROM recent)
    AND NOT EXISTS (SELECT 1 FROM harvest_ledger l WHERE l.batch = m.batch AND l.job_id = m.job_id AND l.success)),
logs AS (
  SELECT DISTINCT replace(regexp_extract(path, {_PATH_RE_SQL}, 2),
                 {_SUFFIX_OF_SQL.format(c=f"regexp_extract(path, {_PATH_RE_SQL}, 2)")}, '') AS batch,
         regexp_extract(path, {_PATH_RE_SQL}, 3) AS job_id
  FROM job_logs WHERE regexp_extract(path, {_PATH_RE_SQL}, 1) = 'run_2015'),
examined AS (
  SELECT j.batch, j.job_id, {_STAGE_OF_SQL.format(c="j.batch")} AS stage, mt.article_id,
         CAST(CASE WHEN mt.article_id IS NULL THEN 1
                   WHEN EXISTS (SELECT 1 FROM done d WHERE d.article_id = mt.article_id
                                AND d.stage = {_STAGE_OF_SQL.format(c="j.batch")}) THEN 2
                   WHEN NOT EXISTS (SELECT 1 FROM logs l WHERE l.batch = j.batch AND l.job_id = j.job_id) THEN 3
                   WHEN r.run_time IS NULL THEN 4 ELSE 0 END AS INTEGER) AS status,
         o.success, r.run_time,
         CASE WHEN EXISTS (SELECT 1 FROM artifacts a WHERE a.tag = 'run_2015' AND a.batch = j.batch AND a.job_id = j.job_id)
              THEN coalesce((SELECT list(a.path ORDER BY a.path) FROM artifacts a JOIN stage_globs g ON a.name GLOB g.glob
                             WHERE a.tag = 'run_2015' AND a.batch = j.batch AND a.job_id = j.job_id
                               AND g.stage = {_STAGE_OF_SQL.format(c="j.batch")}), []) END AS files,
         r.term_time, mt.pubname
  FROM jobs j JOIN matched mt USING (batch, job_id) LEFT JOIN reports r USING (batch, job_id)
  LEFT JOIN outcome o USING (batch, job_id))
"""
)

HARVEST_RECENT_BATCHES_SQL = "WITH " + EXAMINED_CTE_SQL + """
SELECT batch, job_id, stage, article_id, status, success, run_time, coalesce(files, []) AS files FROM examined
"""

PUBLICATION_TOTALS_SQL = "WITH " + EXAMINED_CTE_SQL + """
SELECT stage, 'run_2015' AS tag, pubname,
       count(*) FILTER (WHERE coalesce(success, false)) AS success,
       count(*) FILTER (WHERE NOT coalesce(success, false)) AS failure,
       CAST(coalesce(sum(run_time) FILTER (WHERE coalesce(success, false)), 0) AS BIGINT) AS cpusuccess,
       CAST(coalesce(sum(run_time) FILTER (WHERE NOT coalesce(success, false)), 0) AS BIGINT) AS cpufailure
FROM examined WHERE status = 0 GROUP BY stage, pubname
"""

_STATE_CTE_SQL = """
state AS (
  SELECT article_id, 'ocr' AS stage, e.key AS tag, e.value.harvested AS harvested, e.value.success AS success,
         e.value.filename AS files
  FROM (SELECT article_id, unnest(map_entries(ocr_processing)) AS e FROM article_catalog)
  UNION ALL
  SELECT article_id, 'nlp', e.key, e.value.harvested, e.value.success, e.value.filename
  FROM (SELECT article_id, unnest(map_entries(nlp_processing)) AS e FROM article_catalog)
  UNION ALL
  SELECT article_id, 'cuneiform', e.key, e.value.harvested, e.value.success, e.value.filename
  FROM (SELECT article_id, unnest(map_entries(cuneiform_processing)) AS e FROM article_catalog)
  UNION ALL
  SELECT article_id, 'fonttype', e.key, e.value.harvested, e.value.success, e.value.filename
  FROM (SELECT article_id, unnest(map_entries(fonttype_processing)) AS e FROM article_catalog))
"""

UPSERTED_CTE_SQL = EXAMINED_CTE_SQL + "," + _STATE_CTE_SQL + """,
ranked AS (
  SELECT article_id, stage, 'run_2015' AS tag, true AS harvested, coalesce(success, false) AS success,
         coalesce(files, []) AS files,
         row_number() OVER (PARTITION BY article_id, stage
                            ORDER BY term_time DESC NULLS LAST, batch DESC, job_id DESC) AS rk
  FROM examined WHERE status = 0),
updates AS (SELECT article_id, stage, tag, harvested, success, files FROM ranked WHERE rk = 1),
after AS (
  SELECT s.* FROM state s
  WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.article_id = s.article_id AND u.stage = s.stage AND u.tag = s.tag)
  UNION ALL SELECT * FROM updates)
"""

UPSERT_STAGE_STATE_SQL = "WITH " + UPSERTED_CTE_SQL + "SELECT * FROM after"

PREVIEW_HARVEST_SQL = "WITH " + UPSERTED_CTE_SQL + """
SELECT a.article_id, a.stage, a.tag, b.harvested AS old_harvested, b.success AS old_success, b.files AS old_files,
       a.harvested AS new_harvested, a.success AS new_success, a.files AS new_files
FROM after a LEFT JOIN state b USING (article_id, stage, tag)
WHERE b.article_id IS NULL OR a.harvested IS DISTINCT FROM b.harvested OR a.success IS DISTINCT FROM b.success
   OR a.files IS DISTINCT FROM b.files
"""

ACCUMULATE_TOTALS_SQL = "WITH " + REPORTS_CTE_SQL + "," + MATCH_CTE_SQL + "," + OUTCOME_CTE_SQL + f"""
SELECT {_STAGE_OF_SQL.format(c="m.batch")} AS stage, 'run_2015' AS tag, m.pubname,
       count(*) FILTER (WHERE o.success) AS success,
       count(*) FILTER (WHERE NOT o.success) AS failure,
       CAST(coalesce(sum(r.run_time) FILTER (WHERE o.success), 0) AS BIGINT) AS cpusuccess,
       CAST(coalesce(sum(r.run_time) FILTER (WHERE NOT o.success), 0) AS BIGINT) AS cpufailure
FROM matched m JOIN reports r USING (batch, job_id) JOIN outcome o USING (batch, job_id)
WHERE m.article_id IS NOT NULL AND r.run_time IS NOT NULL
GROUP BY 1, 2, 3
"""

HARVEST_FINISHED_JOBS_SQL = "WITH " + REPORTS_CTE_SQL + "," + MATCH_CTE_SQL + "," + ARTIFACTS_CTE_SQL + """,
ended AS (SELECT DISTINCT batch, job_id FROM endings),
stored AS (
  SELECT a.batch, a.job_id, list(DISTINCT g.stage ORDER BY g.stage) AS stages
  FROM artifacts a JOIN stage_globs g ON a.name GLOB g.glob
  WHERE a.tag = 'run_2015' GROUP BY a.batch, a.job_id)
SELECT m.batch, m.job_id, m.article_id, coalesce(len(s.stages), 0) > 0 AS success,
       coalesce(s.stages, []) AS stored_stages, r.run_time
FROM matched m JOIN ended USING (batch, job_id) LEFT JOIN stored s USING (batch, job_id)
LEFT JOIN reports r USING (batch, job_id)
WHERE m.article_id IS NOT NULL
"""
