"""Streaming jobs over the finished-attempt records.

Each function starts its stream over the ``finished_attempts`` table folder
with an available-now trigger, waits for it, and returns the final table the
stream maintained. Checkpoints and outputs live in a fresh run folder; a
restart with the same folder continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import harvest as H
from corpusflow.plans.harvest import MATCH_CTE_SQL, TAG, runs_root
from corpusflow.plugins.shipping import ship_package
from corpusflow.sinks.workspace import Scratch, new_run_dir
from corpusflow.sources.catalog import load_stage_state
from corpusflow.sources.tables import read_table, table_path
from corpusflow.streaming import attempts as A


def attempt_source(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(tables_dir, "finished_attempts")
    return A.read_attempts(spark, path, spark.read.parquet(path).schema, files_per_trigger)


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.match_jobs(read_table(spark, tables_dir, "job_manifest"), read_table(spark, tables_dir, "article_catalog"))


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def run_harvest(spark: SparkSession, tables_dir: str, stream: DataFrame, out_dir: str) -> DataFrame:
    # Matched once for all micro-batches.
    with Scratch(spark, "matched") as scratch:
        _await(A.harvest_stream(stream, scratch.table(_matched(spark, tables_dir)), out_dir, runs_root(TAG), TAG))
    return A.stream_set_entries(spark, out_dir)


def current_stage_state(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The catalog's stage state with every entry the harvest stream in ``out_dir`` has set."""
    catalog = read_table(spark, tables_dir, "article_catalog")
    return A.stage_state_with_stream(load_stage_state(catalog), A.stream_set_entries(spark, out_dir), catalog)


def stream_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries set by the per-attempt stream: stages whose outputs exist, once per attempt."""
    return run_harvest(spark, tables_dir, attempt_source(spark, tables_dir), new_run_dir(spark, "stream_harvest"))


def run_totals(spark: SparkSession, tables_dir: str, stream: DataFrame, out_dir: str) -> DataFrame:
    ship_package(spark)
    with Scratch(spark, "matched") as scratch:
        _await([A.totals_stream(stream, scratch.table(_matched(spark, tables_dir)), out_dir, TAG)])
    totals = A.journal_totals(spark, out_dir).read()
    return spark.createDataFrame([], _TOTALS_DDL) if totals is None else totals


_TOTALS_DDL = "stage string, tag string, pubname string, success bigint, failure bigint, cpusuccess bigint, cpufailure bigint"


def stream_publication_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-journal success and failure counters and run-time sums kept current attempt by attempt."""
    return run_totals(spark, tables_dir, attempt_source(spark, tables_dir), new_run_dir(spark, "stream_totals"))


_STATUS_DDL = (
    "batch string, job_id string, stage string, attempts bigint, evictions bigint, last_attempt int, "
    "last_code string, last_ended_at timestamp_ntz, last_return_value int, ok boolean"
)


def run_status(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    ship_package(spark)
    _await([A.status_stream(stream, out_dir)])
    status = A.job_status(spark, out_dir).read()
    return spark.createDataFrame([], _STATUS_DDL) if status is None else status


def stream_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's latest attempt, attempt count and outcome, tracked as attempts stream in."""
    return run_status(spark, attempt_source(spark, tables_dir), new_run_dir(spark, "stream_status"))


def run_late(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    _await([A.late_stream(stream, out_dir)])
    return spark.read.schema(
        "batch string, job_id string, attempt int, stage string, ended_at timestamp_ntz, "
        "delivered_at timestamp_ntz, delay_seconds bigint"
    ).parquet(f"{out_dir}/quarantine").select(*A.LATE_COLUMNS)


def stream_late_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished-attempt records delivered over 48 hours after the attempt ended, quarantined once each."""
    return run_late(spark, attempt_source(spark, tables_dir), new_run_dir(spark, "stream_late"))



# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each stream holds once every record has been delivered: the same rules
# applied to the distinct records of the whole table.

_ON_TIME_SQL = "delivered_at <= ended_at + INTERVAL 172800 SECOND"

STREAM_LATE_ATTEMPTS_SQL = """
SELECT DISTINCT batch, job_id, attempt, stage, ended_at, delivered_at,
       CAST(trunc(epoch(delivered_at) - epoch(ended_at)) AS BIGINT) AS delay_seconds
FROM finished_attempts WHERE delivered_at > ended_at + INTERVAL 172800 SECOND
"""

STREAM_JOB_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM finished_attempts WHERE {_ON_TIME_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY batch, job_id ORDER BY attempt DESC) AS rk,
             count(*) OVER (PARTITION BY batch, job_id) AS attempts,
             count(*) FILTER (WHERE code = '004') OVER (PARTITION BY batch, job_id) AS evictions
      FROM r)
SELECT batch, job_id, stage, attempts, evictions, attempt AS last_attempt, code AS last_code,
       ended_at AS last_ended_at, return_value AS last_return_value, len(outputs) > 0 AS ok
FROM k WHERE rk = 1
"""

STREAM_PUBLICATION_TOTALS_SQL = "WITH " + MATCH_CTE_SQL + f""",
r AS (SELECT DISTINCT * FROM finished_attempts WHERE {_ON_TIME_SQL} AND exec_at IS NOT NULL)
SELECT 'all' AS stage, 'run_2015' AS tag, m.pubname,
       count(*) FILTER (WHERE len(r.outputs) > 0) AS success,
       count(*) FILTER (WHERE len(r.outputs) = 0) AS failure,
       CAST(coalesce(sum(trunc(epoch(r.ended_at) - epoch(r.exec_at))) FILTER (WHERE len(r.outputs) > 0), 0) AS BIGINT) AS cpusuccess,
       CAST(coalesce(sum(trunc(epoch(r.ended_at) - epoch(r.exec_at))) FILTER (WHERE len(r.outputs) = 0), 0) AS BIGINT) AS cpufailure
FROM r JOIN matched m USING (batch, job_id) WHERE m.article_id IS NOT NULL GROUP BY m.pubname
"""

STREAM_HARVEST_SQL = "WITH " + MATCH_CTE_SQL + f""",
r AS (SELECT DISTINCT * FROM finished_attempts WHERE {_ON_TIME_SQL} AND len(outputs) > 0),
c AS (
  SELECT m.article_id, r.stage, r.ended_at, r.batch, r.job_id,
         '/home/runner/run_2015/runs/' || r.batch
           || CASE r.stage WHEN 'nlp' THEN '_out_NLP' WHEN 'fonttype' THEN '_out_FontType' ELSE '_out' END
           || '/' || r.job_id || '/' AS folder, r.outputs
  FROM r JOIN matched m USING (batch, job_id) WHERE m.article_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY article_id, stage ORDER BY ended_at DESC, batch DESC, job_id DESC) AS rk
      FROM c)
SELECT article_id, stage, 'run_2015' AS tag, true AS harvested, true AS success,
       list_sort(list_transform(outputs, lambda n: folder || n)) AS files
FROM k WHERE rk = 1
"""

REFERENCE_SQL = {
    "stream_late_attempts": (stream_late_attempts, STREAM_LATE_ATTEMPTS_SQL),
    "stream_job_status": (stream_job_status, STREAM_JOB_STATUS_SQL),
    "stream_publication_totals": (stream_publication_totals, STREAM_PUBLICATION_TOTALS_SQL),
    "stream_harvest": (stream_harvest, STREAM_HARVEST_SQL),
}
