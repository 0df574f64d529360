"""Operational reports over scheduler logs. Each function takes a session and the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import harvest as H
from corpusflow.operators import reports as R
from corpusflow.plans.harvest import AS_OF, ENDINGS_CTE_SQL, MAX_AGE_SECONDS, OUTCOME_CTE_SQL, HarvestInputs, runs_root


def resource_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: approximate median, 90th and 99th percentile of run time and memory."""
    return R.resource_percentiles(H.job_reports(HarvestInputs(spark, tables_dir).logs()))


def stale_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs still running or idle in their logs with no event for over 48 hours."""
    return R.stale_jobs(HarvestInputs(spark, tables_dir).logs(), AS_OF, MAX_AGE_SECONDS)


def batch_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: first submit, last end, span and mean queue wait before first execution."""
    return R.batch_turnaround(HarvestInputs(spark, tables_dir).logs())


def termination_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminated job: the scheduler's return value against the success its RESULT file records."""
    t = HarvestInputs(spark, tables_dir)
    outcome = H.job_outcome(t.table("job_manifest"), t.table("job_results"), runs_root())
    return R.termination_check(t.logs(), outcome)


def daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and day: attempts that ended, evictions, jobs and the run seconds charged to them."""
    return R.daily_throughput(HarvestInputs(spark, tables_dir).logs())


def retry_cost_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: attempts, evictions and the seconds spent on attempts before the last."""
    return R.retry_cost(HarvestInputs(spark, tables_dir).logs())


# ---------------------------------------------------------------- reference SQL (DuckDB)

STALE_JOBS_SQL = "WITH " + ENDINGS_CTE_SQL + """,
per AS (
  SELECT batch, job_id, coalesce(max(seq) FILTER (WHERE code IN ('000', '001')), 0) AS ls,
         max(seq) FILTER (WHERE code IN ('004', '005')) AS le, max(ts) AS last_ts, arg_max(code, seq) AS last_code
  FROM events GROUP BY batch, job_id)
SELECT batch, job_id, last_code, last_ts,
       CAST(floor((epoch(TIMESTAMP '2015-04-01 00:00:00') - epoch(last_ts)) / 3600) AS BIGINT) AS idle_hours
FROM per
WHERE (le IS NULL OR le <= ls) AND epoch(TIMESTAMP '2015-04-01 00:00:00') - epoch(last_ts) > 172800
"""

BATCH_TURNAROUND_SQL = "WITH " + ENDINGS_CTE_SQL + """,
first_sub AS (
  SELECT batch, job_id, min(seq) FILTER (WHERE code = '000') AS s0 FROM events GROUP BY batch, job_id),
waits AS (
  SELECT f.batch, f.job_id, epoch(e1.ts) - epoch(e0.ts) AS wait
  FROM first_sub f
  JOIN events e0 ON e0.batch = f.batch AND e0.job_id = f.job_id AND e0.seq = f.s0
  JOIN events e1 ON e1.batch = f.batch AND e1.job_id = f.job_id
   AND e1.seq = (SELECT min(seq) FROM events e2
                 WHERE e2.batch = f.batch AND e2.job_id = f.job_id AND e2.code = '001' AND e2.seq > f.s0)),
per_batch AS (
  SELECT batch, count(DISTINCT job_id) AS jobs, min(ts) FILTER (WHERE code = '000') AS first_submit,
         max(ts) FILTER (WHERE code IN ('004', '005')) AS last_end
  FROM events GROUP BY batch),
batches AS (SELECT DISTINCT batch FROM lg)
SELECT b.batch, coalesce(p.jobs, 0) AS jobs, p.first_submit, p.last_end,
       CAST(epoch(p.last_end) - epoch(p.first_submit) AS BIGINT) AS span_seconds,
       (SELECT avg(wait) FROM waits w WHERE w.batch = b.batch) AS mean_wait
FROM batches b LEFT JOIN per_batch p USING (batch)
"""

RETRY_COST_BY_BATCH_SQL = "WITH " + ENDINGS_CTE_SQL + """,
marked AS (SELECT *, seq = max(seq) OVER (PARTITION BY batch, job_id) AS is_last FROM endings),
per_batch AS (
  SELECT batch, count(*) AS attempts, count(*) FILTER (WHERE code = '004') AS evictions,
         CAST(coalesce(sum(run_seconds), 0) AS BIGINT) AS total_seconds,
         CAST(coalesce(sum(run_seconds) FILTER (WHERE NOT is_last), 0) AS BIGINT) AS retry_seconds
  FROM marked GROUP BY batch),
jobs AS (SELECT batch, count(DISTINCT job_id) AS jobs FROM events GROUP BY batch),
batches AS (SELECT DISTINCT batch FROM lg)
SELECT b.batch, coalesce(j.jobs, 0) AS jobs, coalesce(p.attempts, 0) AS attempts, coalesce(p.evictions, 0) AS evictions,
       coalesce(p.total_seconds, 0) AS total_seconds, coalesce(p.retry_seconds, 0) AS retry_seconds
FROM batches b LEFT JOIN per_batch p USING (batch) LEFT JOIN jobs j USING (batch)
"""

TERMINATION_CHECK_SQL = "WITH " + ENDINGS_CTE_SQL + "," + OUTCOME_CTE_SQL + r""",
last_term AS (
  SELECT batch, job_id, arg_max(body, seq) AS body FROM events WHERE code = '005' GROUP BY batch, job_id)
SELECT t.batch, t.job_id,
       CASE WHEN t.batch LIKE '%NLP%' THEN 'nlp' WHEN t.batch LIKE '%FontType%' THEN 'fonttype'
            WHEN t.batch LIKE '%cuneiform%' THEN 'cuneiform' ELSE 'ocr' END AS stage,
       TRY_CAST(regexp_extract(t.body, '\(return value (-?\d+)\)', 1) AS INTEGER) AS return_value,
       TRY_CAST(regexp_extract(t.body, '\(signal (\d+)\)', 1) AS INTEGER) AS signal,
       o.result_found, o.success,
       coalesce(TRY_CAST(regexp_extract(t.body, '\(return value (-?\d+)\)', 1) AS INTEGER) = 0, false) = o.success
         AS agrees
FROM last_term t JOIN outcome o USING (batch, job_id)
"""

DAILY_THROUGHPUT_SQL = "WITH " + ENDINGS_CTE_SQL + """
SELECT CASE WHEN batch LIKE '%NLP%' THEN 'nlp' WHEN batch LIKE '%FontType%' THEN 'fonttype'
            WHEN batch LIKE '%cuneiform%' THEN 'cuneiform' ELSE 'ocr' END AS stage,
       CAST(ended AS DATE) AS day,
       count(*) FILTER (WHERE code = '005') AS terminations,
       count(*) FILTER (WHERE code = '004') AS evictions,
       count(DISTINCT batch || '/' || job_id) AS jobs,
       CAST(coalesce(sum(run_seconds), 0) AS BIGINT) AS run_seconds
FROM endings GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "daily_throughput": (daily_throughput, DAILY_THROUGHPUT_SQL),
    "termination_check": (termination_check, TERMINATION_CHECK_SQL),
    "stale_jobs": (stale_jobs, STALE_JOBS_SQL),
    "batch_turnaround": (batch_turnaround, BATCH_TURNAROUND_SQL),
    "retry_cost_by_batch": (retry_cost_by_batch, RETRY_COST_BY_BATCH_SQL),
}
