"""Catalog jobs: stage state, selection of the next batches, reconciliation and export lists.

Each public function takes a session and the folder holding the input tables.
Jobs that store a table (manifests, input listings, quarantine, stage state)
write it under a fresh run folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import batch_name, glob_regex
from corpusflow.operators import catalog as C
from corpusflow.plans.harvest import ARTIFACTS_CTE_SQL
from corpusflow.sinks.export import deliver
from corpusflow.sinks.stage_state import read_stage_state, write_stage_state
from corpusflow.sinks.workspace import delivery_dir, new_run_dir
from corpusflow.sources.artifacts import scan_job_outputs as _scan_job_outputs
from corpusflow.sources.catalog import load_stage_state as _load_stage_state
from corpusflow.sources.catalog_export import parse_export, read_export
from corpusflow.sources.tables import read_table

# Campaign whose backlog and batches are computed, the batch limit, the day
# new batches are named after, and each stage's batch-name suffix.
TAG = "run_2015"
BATCH_LIMIT = 1000
BATCH_DAY = dt.date(2015, 4, 1)
BATCH_SUFFIX = {"ocr": "", "cuneiform": "_cuneiform", "nlp": "_NLP", "fonttype": "_FontType"}
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Journal delivered by the export job.
EXPORT_JOURNAL = "Journal of Applied Stratigraphy"


def _batch(stage: str):
    return batch_name(BATCH_DAY, BATCH_SUFFIX[stage])


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_catalog")


def load_stage_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's four stage maps as one long table, written in one folder for each stage."""
    path = new_run_dir(spark, "stage_state") + "/stage_state"
    write_stage_state(_load_stage_state(_catalog(spark, tables_dir)), path)
    return read_stage_state(spark, path)


def import_export(spark: SparkSession, export: str) -> DataFrame:
    """Read the catalog's JSON-lines export into tables: the articles, with their number of stage entries.

    Also stores the stage entries as the long table of ``load_stage_state``, and broken lines in a quarantine.
    """
    out = new_run_dir(spark, "catalog_import")
    articles, broken = parse_export(read_export(spark, export))
    articles.write.parquet(f"{out}/article_catalog")
    broken.write.parquet(f"{out}/quarantine")
    stored = spark.read.schema(articles.schema).parquet(f"{out}/article_catalog")
    write_stage_state(_load_stage_state(stored), f"{out}/stage_state")
    maps = [c for c in stored.columns if c.endswith("_processing")]
    entries = sum((F.when(F.col(c).isNull(), 0).otherwise(F.size(c)) for c in maps), F.lit(0)).cast("long")
    return stored.select(*[c for c in stored.columns if c not in maps], entries.alias("entries"))


def pending_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with no ocr entry for run_2015 (a failure is an entry)."""
    return C.pending_documents(_catalog(spark, tables_dir), "ocr", TAG)


def ready_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose cuneiform output of run_2014 is harvested with files and that lack a fonttype entry."""
    return C.ready_documents(_catalog(spark, tables_dir), "fonttype", "run_2014", "cuneiform")


def take_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 cuneiform candidates of run_2015 by article id, then those without a path dropped."""
    cands = C.pending_documents(_catalog(spark, tables_dir), "cuneiform", TAG)
    return C.take_batch(cands, 100).select("article_id", "filepath", "rank")


def _write_batch(spark: SparkSession, batch: DataFrame, name: str, listing_cols: list[str]) -> DataFrame:
    out = new_run_dir(spark, name)
    batch.write.parquet(f"{out}/inputs")
    written = spark.read.parquet(f"{out}/inputs")
    written.select("batch", "job_id", "filepath").distinct().write.parquet(f"{out}/manifest")
    return written.select(*listing_cols)


FIRST_COLS = ["batch", "job_id", "article_id", "filepath", "input_name"]
CHAINED_COLS = ["batch", "job_id", "article_id", "filepath", "input_name", "input_path"]


def select_ocr_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next ocr batch of run_2015: up to 1000 pending articles, numbered, with their input names."""
    b = C.first_stage_batch(_catalog(spark, tables_dir), "ocr", TAG, BATCH_LIMIT, _batch("ocr"))
    return _write_batch(spark, b, "ocr_batch", FIRST_COLS)


def select_cuneiform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next cuneiform batch of run_2015, laid out like the ocr batch."""
    b = C.first_stage_batch(_catalog(spark, tables_dir), "cuneiform", TAG, BATCH_LIMIT, _batch("cuneiform"))
    return _write_batch(spark, b, "cuneiform_batch", FIRST_COLS)


def select_nlp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next nlp batch of run_2015: articles with harvested ocr files, one row per job and input file."""
    b = C.chained_stage_batch(_catalog(spark, tables_dir), "nlp", TAG, BATCH_LIMIT, _batch("nlp"))
    return _write_batch(spark, b, "nlp_batch", CHAINED_COLS)


def select_fonttype_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next fonttype batch of run_2015: articles with harvested cuneiform files, one row per job and input."""
    b = C.chained_stage_batch(_catalog(spark, tables_dir), "fonttype", TAG, BATCH_LIMIT, _batch("fonttype"))
    return _write_batch(spark, b, "fonttype_batch", CHAINED_COLS)


def lay_out_campaign(
    catalog: DataFrame, tag: str = TAG, stages: list[str] | None = None, journal: str | None = None, day: dt.date = BATCH_DAY, limit: int = BATCH_LIMIT
) -> DataFrame:
    """All batches of a campaign: its stages (by default all), one journal or all of them, ``limit`` jobs a batch.

    Writes the manifest and every job's inputs; returns one row per job.
    """
    stages = list(BATCH_SUFFIX) if stages is None else stages
    if unknown := set(stages) - set(BATCH_SUFFIX):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    spark = catalog.sparkSession
    out = new_run_dir(spark, "campaign")
    articles = catalog if journal is None else catalog.where(F.col("pubname") == journal)
    names = {s: ("submit_", f"{day.day:02d}{MONTHS[day.month - 1]}{BATCH_SUFFIX[s]}") for s in stages}
    C.plan_batches(articles, stages, tag, limit, names).write.parquet(f"{out}/jobs")
    jobs = spark.read.parquet(f"{out}/jobs")
    jobs.select("batch", "job_id", "filepath").write.parquet(f"{out}/manifest")
    jobs.select("batch", "job_id", F.inline("inputs").alias("input_name", "input_path")).write.parquet(f"{out}/inputs")
    return jobs.select("stage", "batch", "job_id", "article_id", "filepath", F.size("inputs").cast("bigint").alias("n_inputs"))


def plan_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article that some stage of run_2015 can process now, in numbered batches of 1000 jobs."""
    return lay_out_campaign(_catalog(spark, tables_dir))


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF files and TIFF pages of the source tree with suffix, size, SHA-1 and folder."""
    return C.scan_corpus(read_table(spark, tables_dir, "corpus_files"))


def number_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PDF of the source tree as a job of batch submit_01Apr, numbered in path order; writes the manifest."""
    docs = C.scan_corpus(read_table(spark, tables_dir, "corpus_files")).where(F.col("suffix") == "pdf")
    path = new_run_dir(spark, "number_jobs") + "/manifest"
    C.number_documents(docs, batch_name(BATCH_DAY)).write.parquet(path)
    return spark.read.parquet(path)


def _chain(spark: SparkSession, tables_dir: str, glob: str, suffix: str, from_stage: str, name: str) -> DataFrame:
    manifest = read_table(spark, tables_dir, "job_manifest")
    arts = _scan_job_outputs(read_table(spark, tables_dir, "job_files"))
    rows = C.chain_batch(manifest, arts, glob_regex(glob), suffix, from_stage)
    out = new_run_dir(spark, name)
    rows.write.parquet(f"{out}/inputs")
    written = spark.read.parquet(f"{out}/inputs")
    written.select("new_batch", "job_id", "filepath").distinct().write.parquet(f"{out}/manifest")
    return written


def chain_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nlp batches built from ocr batches' page files, without the catalog; writes the new manifest."""
    return _chain(spark, tables_dir, "page*.html", "_NLP", "ocr", "chain_batch")


def chain_fonttype_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fonttype batches built from cuneiform batches' page files, without the catalog; writes the new manifest."""
    return _chain(spark, tables_dir, "cune*html", "_FontType", "cuneiform", "chain_fonttype_batch")


def stage_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and tag, how many entries exist, are harvested, succeeded, failed, unknown, carry files."""
    return C.stage_progress(_load_stage_state(_catalog(spark, tables_dir)))


def stage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal, articles pending ocr or cuneiform and ready for nlp or fonttype in run_2015."""
    return C.stage_backlog(_catalog(spark, tables_dir), TAG)


def catalog_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that cannot be processed or matched cleanly; written to a quarantine table."""
    path = new_run_dir(spark, "quarantine") + "/articles"
    C.catalog_checks(_catalog(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_article_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles linked by a shared file hash or URL, transitively, with their group's smallest id."""
    return C.duplicate_groups(_catalog(spark, tables_dir))


def orphan_job_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job folders no manifest knows, and manifest jobs that left no folder."""
    arts = _scan_job_outputs(read_table(spark, tables_dir, "job_files"))
    return C.orphan_job_folders(arts, read_table(spark, tables_dir, "job_manifest"))


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog paths with no source file, and source documents no article points to."""
    docs = C.scan_corpus(read_table(spark, tables_dir, "corpus_files"))
    return C.missing_sources(_catalog(spark, tables_dir), docs)


def job_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of the job files whose contents are kept: hOCR pages and token files."""
    pages = read_table(spark, tables_dir, "hocr_pages").select("path", "content")
    tokens = read_table(spark, tables_dir, "token_files").select("path", "content")
    return pages.unionByName(tokens).select("path", F.encode("content", "UTF-8").alias("content"))


def export_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One journal's ocr and nlp files of all tags, addressed by stage, tag and article.

    The manifest is written as a table and its present files are delivered to the
    delivery folder (new or changed files only, nothing deleted).
    """
    out = new_run_dir(spark, "export_journal")
    manifest = C.export_manifest(_catalog(spark, tables_dir), read_table(spark, tables_dir, "job_files"), EXPORT_JOURNAL)
    manifest.write.parquet(f"{out}/manifest")
    written = spark.read.parquet(f"{out}/manifest")
    deliver(spark, written.where(F.col("present")), job_file_contents(spark, tables_dir), delivery_dir(spark))
    return written.select("target", "stage", "tag", "article_id", "source_path", "present")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the queries above return, over the input
# tables registered as views under their own names.

STAGE_STATE_CTE_SQL = """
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

LOAD_STAGE_STATE_SQL = "WITH " + STAGE_STATE_CTE_SQL + "SELECT * FROM state"


def _pending_sql(stage: str, tag: str) -> str:
    return f"({stage}_processing IS NULL OR NOT map_contains({stage}_processing, '{tag}'))"


def _ready_sql(stage: str, upstream: str, tag: str) -> str:
    up = f"{upstream}_processing['{tag}']"
    return f"(coalesce({up}.harvested AND len({up}.filename) > 0, false) AND {_pending_sql(stage, tag)})"


PENDING_DOCUMENTS_SQL = f"SELECT article_id, filepath, pubname FROM article_catalog WHERE {_pending_sql('ocr', 'run_2015')}"

READY_DOCUMENTS_SQL = f"""
SELECT article_id, cuneiform_processing['run_2014'].filename AS files
FROM article_catalog WHERE {_ready_sql('fonttype', 'cuneiform', 'run_2014')}
"""

TAKE_BATCH_SQL = f"""
WITH c AS (
  SELECT article_id, filepath, CAST(row_number() OVER (ORDER BY article_id) AS INTEGER) AS rank
  FROM article_catalog WHERE {_pending_sql('cuneiform', 'run_2015')})
SELECT * FROM c WHERE rank <= 100 AND filepath IS NOT NULL
"""


def _first_stage_batch_sql(stage: str, batch: str) -> str:
    return f"""
WITH c AS (
  SELECT article_id, filepath FROM article_catalog WHERE {_pending_sql(stage, 'run_2015')}
  ORDER BY article_id LIMIT 1000),
k AS (SELECT *, row_number() OVER (ORDER BY article_id) AS n FROM c WHERE filepath IS NOT NULL)
SELECT '{batch}' AS batch, printf('job%06d', n) AS job_id, article_id, filepath,
       CASE WHEN filepath LIKE '%/' THEN NULL
            ELSE 'input' || regexp_extract(regexp_extract(filepath, '[^/]*$'), '[.][^.]*$') END AS input_name
FROM k
"""


def _chained_batch_sql(stage: str, upstream: str, batch: str) -> str:
    return f"""
WITH c AS (
  SELECT article_id, filepath, {upstream}_processing['run_2015'].filename AS files
  FROM article_catalog WHERE {_ready_sql(stage, upstream, 'run_2015')}
  ORDER BY article_id LIMIT 1000),
k AS (SELECT *, printf('job%06d', row_number() OVER (ORDER BY article_id)) AS job_id FROM c),
f AS (
  SELECT job_id, article_id, filepath, unnest(files) AS input_path, generate_subscripts(files, 1) AS pos FROM k)
SELECT '{batch}' AS batch, job_id, article_id, filepath, regexp_extract(input_path, '[^/]*$') AS input_name,
       arg_min(input_path, pos) AS input_path
FROM f GROUP BY job_id, article_id, filepath, regexp_extract(input_path, '[^/]*$')
"""


PLAN_CAMPAIGN_SQL = f"""
WITH c AS (
  SELECT 'ocr' AS stage, '' AS ending, article_id, filepath, CAST(NULL AS VARCHAR[]) AS files
  FROM article_catalog WHERE filepath IS NOT NULL AND {_pending_sql('ocr', 'run_2015')}
  UNION ALL
  SELECT 'cuneiform', '_cuneiform', article_id, filepath, NULL
  FROM article_catalog WHERE filepath IS NOT NULL AND {_pending_sql('cuneiform', 'run_2015')}
  UNION ALL
  SELECT 'nlp', '_NLP', article_id, filepath, ocr_processing['run_2015'].filename
  FROM article_catalog WHERE {_ready_sql('nlp', 'ocr', 'run_2015')}
  UNION ALL
  SELECT 'fonttype', '_FontType', article_id, filepath, cuneiform_processing['run_2015'].filename
  FROM article_catalog WHERE {_ready_sql('fonttype', 'cuneiform', 'run_2015')}),
k AS (SELECT *, row_number() OVER (PARTITION BY stage ORDER BY article_id) - 1 AS n FROM c)
SELECT stage, 'submit_' || CASE WHEN n >= 1000 THEN (n // 1000) || '_' ELSE '' END || '01Apr' || ending AS batch,
       printf('job%06d', n % 1000 + 1) AS job_id, article_id, filepath,
       CASE WHEN files IS NULL THEN 1
            ELSE len(list_distinct(list_transform(files, lambda f: regexp_extract(f, '[^/]*$')))) END AS n_inputs
FROM k
"""

SELECT_OCR_BATCH_SQL = _first_stage_batch_sql("ocr", "submit_01Apr")
SELECT_CUNEIFORM_BATCH_SQL = _first_stage_batch_sql("cuneiform", "submit_01Apr_cuneiform")
SELECT_NLP_BATCH_SQL = _chained_batch_sql("nlp", "ocr", "submit_01Apr_NLP")
SELECT_FONTTYPE_BATCH_SQL = _chained_batch_sql("fonttype", "cuneiform", "submit_01Apr_FontType")

DOCUMENTS_CTE_SQL = """
docs0 AS (
  SELECT path, CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%.%'
                    THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) END AS suffix,
         CAST(length AS BIGINT) AS length, sha1(content) AS sha1, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM corpus_files),
docs AS (SELECT * FROM docs0 WHERE suffix = 'pdf' OR starts_with(suffix, 'tif'))
"""

SCAN_CORPUS_SQL = "WITH " + DOCUMENTS_CTE_SQL + "SELECT * FROM docs"

NUMBER_JOBS_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
SELECT 'submit_01Apr' AS batch, printf('job%06d', row_number() OVER (ORDER BY path)) AS job_id, path
FROM docs WHERE suffix = 'pdf'
"""

STAGE_PROGRESS_SQL = "WITH " + STAGE_STATE_CTE_SQL + """
SELECT stage, tag, count(*) AS entries, count(*) FILTER (WHERE harvested) AS harvested,
       count(*) FILTER (WHERE success) AS succeeded, count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE success IS NULL) AS unknown, count(*) FILTER (WHERE len(files) > 0) AS with_files,
       count(DISTINCT article_id) AS articles
FROM state GROUP BY stage, tag
"""

STAGE_BACKLOG_SQL = f"""
SELECT pubname, count(*) AS articles,
       count(*) FILTER (WHERE {_pending_sql('ocr', 'run_2015')}) AS pending_ocr,
       count(*) FILTER (WHERE {_pending_sql('cuneiform', 'run_2015')}) AS pending_cuneiform,
       count(*) FILTER (WHERE {_ready_sql('nlp', 'ocr', 'run_2015')}) AS ready_nlp,
       count(*) FILTER (WHERE {_ready_sql('fonttype', 'cuneiform', 'run_2015')}) AS ready_fonttype
FROM article_catalog GROUP BY pubname
"""

CATALOG_CHECKS_SQL = "WITH " + STAGE_STATE_CTE_SQL + r""",
flags AS (
  SELECT a.article_id,
         a.filepath IS NULL AS no_filepath,
         EXISTS (SELECT 1 FROM article_catalog b WHERE b.url = a.url AND b.article_id <> a.article_id) AS shared_url,
         EXISTS (SELECT 1 FROM article_catalog b WHERE b.sha1 = a.sha1 AND b.article_id <> a.article_id) AS shared_sha1,
         NOT regexp_full_match(a.url, 'https://api\.example\.org/content/article/pii/[^/\s]+') AS bad_url,
         EXISTS (SELECT 1 FROM state s WHERE s.article_id = a.article_id AND s.success IS NULL) AS open_success,
         EXISTS (SELECT 1 FROM state s WHERE s.article_id = a.article_id AND s.harvested = false) AS unharvested
  FROM article_catalog a)
SELECT * FROM flags
WHERE no_filepath OR shared_url OR shared_sha1 OR bad_url OR open_success OR unharvested
"""

ORPHAN_JOB_FOLDERS_SQL = "WITH " + ARTIFACTS_CTE_SQL + """,
folders AS (SELECT batch, job_id, count(*) AS n_files FROM artifacts GROUP BY batch, job_id)
SELECT f.batch, f.job_id, 'no_manifest' AS side, n_files FROM folders f
WHERE NOT EXISTS (SELECT 1 FROM job_manifest m WHERE m.batch = f.batch AND m.job_id = f.job_id)
UNION ALL
SELECT DISTINCT m.batch, m.job_id, 'no_folder', CAST(0 AS BIGINT) FROM job_manifest m
WHERE NOT EXISTS (SELECT 1 FROM folders f WHERE m.batch = f.batch AND m.job_id = f.job_id)
"""

MISSING_SOURCES_SQL = "WITH " + DOCUMENTS_CTE_SQL + """
SELECT a.filepath AS path, 'no_file' AS side, a.article_id FROM article_catalog a
WHERE a.filepath IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM docs d WHERE CASE WHEN a.filepath LIKE '%/' THEN starts_with(d.path, a.filepath) ELSE d.path = a.filepath END)
UNION ALL
SELECT d.path, 'no_article', NULL FROM docs d
WHERE NOT EXISTS (
  SELECT 1 FROM article_catalog a
  WHERE a.filepath IS NOT NULL
    AND CASE WHEN a.filepath LIKE '%/' THEN starts_with(d.path, a.filepath) ELSE d.path = a.filepath END)
"""

EXPORT_JOURNAL_SQL = """
WITH e AS (
  SELECT article_id, 'ocr' AS stage, unnest(map_entries(ocr_processing)) AS m FROM article_catalog
  WHERE pubname = 'Journal of Applied Stratigraphy'
  UNION ALL
  SELECT article_id, 'nlp', unnest(map_entries(nlp_processing)) FROM article_catalog
  WHERE pubname = 'Journal of Applied Stratigraphy'),
f AS (
  SELECT article_id, stage, m.key AS tag, unnest(m.value.filename) AS source_path,
         generate_subscripts(m.value.filename, 1) AS pos
  FROM e WHERE m.value.harvested IS NOT NULL),
t AS (
  SELECT stage || '_' || tag || '/' || article_id || '/' || regexp_extract(source_path, '[^/]*$') AS target,
         arg_min(stage, pos) AS stage, arg_min(tag, pos) AS tag, arg_min(article_id, pos) AS article_id,
         arg_min(source_path, pos) AS source_path
  FROM f GROUP BY 1)
SELECT t.*, EXISTS (SELECT 1 FROM job_files j WHERE j.path = t.source_path) AS present FROM t
"""

CHAIN_BATCH_SQL = "WITH " + ARTIFACTS_CTE_SQL + """
SELECT m.batch || '_NLP' AS new_batch, m.job_id, m.filepath, a.path AS input_path
FROM job_manifest m JOIN artifacts a ON a.batch = m.batch AND a.job_id = m.job_id
WHERE a.stage = 'ocr' AND a.name GLOB 'page*.html'
  AND NOT (m.batch LIKE '%NLP%' OR m.batch LIKE '%FontType%' OR m.batch LIKE '%cuneiform%')
"""

CHAIN_FONTTYPE_BATCH_SQL = "WITH " + ARTIFACTS_CTE_SQL + """
SELECT m.batch || '_FontType' AS new_batch, m.job_id, m.filepath, a.path AS input_path
FROM job_manifest m JOIN artifacts a ON a.batch = m.batch AND a.job_id = m.job_id
WHERE a.stage = 'cuneiform' AND a.name GLOB 'cune*html'
  AND NOT (m.batch LIKE '%NLP%' OR m.batch LIKE '%FontType%') AND m.batch LIKE '%cuneiform%'
"""

DUPLICATE_ARTICLE_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT a.article_id AS x, b.article_id AS y FROM article_catalog a JOIN article_catalog b
    ON (a.sha1 = b.sha1 OR a.url = b.url) AND a.article_id <> b.article_id),
reach(x, y) AS (
  SELECT x, y FROM edges
  UNION
  SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
g AS (SELECT x AS article_id, least(x, min(y)) AS group_id FROM reach GROUP BY x)
SELECT article_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

REFERENCE_SQL = {
    "load_stage_state": (load_stage_state, LOAD_STAGE_STATE_SQL),
    "pending_documents": (pending_documents, PENDING_DOCUMENTS_SQL),
    "ready_documents": (ready_documents, READY_DOCUMENTS_SQL),
    "take_batch": (take_batch, TAKE_BATCH_SQL),
    "select_ocr_batch": (select_ocr_batch, SELECT_OCR_BATCH_SQL),
    "select_cuneiform_batch": (select_cuneiform_batch, SELECT_CUNEIFORM_BATCH_SQL),
    "select_nlp_batch": (select_nlp_batch, SELECT_NLP_BATCH_SQL),
    "select_fonttype_batch": (select_fonttype_batch, SELECT_FONTTYPE_BATCH_SQL),
    "plan_campaign": (plan_campaign, PLAN_CAMPAIGN_SQL),
    "scan_corpus": (scan_corpus, SCAN_CORPUS_SQL),
    "number_jobs": (number_jobs, NUMBER_JOBS_SQL),
    "chain_batch": (chain_batch, CHAIN_BATCH_SQL),
    "chain_fonttype_batch": (chain_fonttype_batch, CHAIN_FONTTYPE_BATCH_SQL),
    "stage_progress": (stage_progress, STAGE_PROGRESS_SQL),
    "stage_backlog": (stage_backlog, STAGE_BACKLOG_SQL),
    "catalog_checks": (catalog_checks, CATALOG_CHECKS_SQL),
    "orphan_job_folders": (orphan_job_folders, ORPHAN_JOB_FOLDERS_SQL),
    "missing_sources": (missing_sources, MISSING_SOURCES_SQL),
    "export_journal": (export_journal, EXPORT_JOURNAL_SQL),
    "duplicate_article_groups": (duplicate_article_groups, DUPLICATE_ARTICLE_GROUPS_SQL),
}
