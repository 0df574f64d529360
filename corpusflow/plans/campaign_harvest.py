"""Harvests that build on each other: day by day over a stored campaign, and a review before storing.

A campaign's stage state, ledger and totals are kept as numbered versions in one folder.
A harvest starts from the last complete version, or from the catalog and ledger tables where
there is none, and adds the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import stage_of
from corpusflow.operators import harvest as H
from corpusflow.operators import state as S
from corpusflow.plans.harvest import MAX_AGE_SECONDS, TAG, UPSERTED_CTE_SQL, HarvestInputs, examine_jobs, examine_recent_jobs, stage_updates
from corpusflow.sinks.versions import VersionedStore
from corpusflow.sinks.workspace import Scratch, materialize, new_run_dir
from corpusflow.sources.catalog import load_stage_state

FIRST_DAY = dt.date(2014, 12, 2)
LAST_DAY = dt.date(2015, 4, 3)

NO_TOTALS = "stage string, tag string, pubname string, success long, failure long, cpusuccess long, cpufailure long"


def harvest_days(t: HarvestInputs, store: VersionedStore, first: dt.date, last: dt.date, tag: str = TAG) -> DataFrame:
    """One periodic harvest at 00:00 of each day from ``first`` to ``last``, stored together as the next version.

    A day sees the batches whose newest file is at most 48 hours old then, and not those that
    changed later. Since the first day on which any complete job of an article and stage is seen
    decides when their entry is stored, all days are worked out in one pass over the jobs. The
    result is the same as that of one run for each day. Returns a row per day and stage with the
    number of jobs for each decision and the run time stored.
    """
    before = store.latest()
    catalog = t.table("article_catalog")
    state = store.read(before, "stage_state") if before else load_stage_state(catalog)
    ledger = store.read(before, "ledger") if before else t.table("harvest_ledger").select("batch", "job_id", "success")
    totals = store.read(before, "totals") if before else t.spark.createDataFrame([], NO_TOTALS)
    with Scratch(t.spark, "harvest_days") as scratch:
        artifacts = t.artifacts().where(F.col("tag") == tag)
        seen = scratch.table(_days_seen(artifacts, first, last))
        jobs = H.unharvested_jobs(t.table("job_manifest").join(seen, "batch", "left_semi"), ledger)
        examined = scratch.table(examine_jobs(t, jobs, artifacts.join(seen, "batch", "left_semi"), state, tag, update=True).join(seen, "batch"))
        decided = scratch.table(_decided_by_day(examined, state.where((F.col("tag") == tag) & F.col("harvested"))))
        stored = decided.where("status = 0")
        changed = {"days": _day_report(decided)}
        if before is None or not stored.isEmpty():
            changed |= {
                "stage_state": S.upsert_stage_state(state, stage_updates(stored, tag), catalog),
                "ledger": S.merge_ledger(ledger, stored),
                "totals": S.accumulate_totals(totals, S.journal_counters(stored.withColumn("tag", F.lit(tag)), S.TOTALS_KEY)),
            }
        return store.read(store.commit(before, changed, {"tag": tag, "last_day": last.isoformat()}), "days")


def _days_seen(artifacts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``batch`` and the ``days`` in the range at whose start its newest file is there and at most 48 hours old."""
    newest = artifacts.groupBy("batch", "stage").agg(F.max("modified").cast("timestamp_ntz").alias("newest"))
    day = F.col("newest").cast("date")
    start = F.when(F.col("newest") > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)
    end = (F.col("newest") + F.make_dt_interval(secs=F.lit(MAX_AGE_SECONDS))).cast("date")
    days = F.filter(F.sequence(start, end), lambda d: d.between(F.lit(first), F.lit(last)))
    return newest.select("batch", F.explode(days).alias("day")).groupBy("batch").agg(F.sort_array(F.collect_set("day")).alias("days"))


def _decided_by_day(examined: DataFrame, harvested: DataFrame) -> DataFrame:
    """``examined`` once for each ``day`` on which the job is looked at, with that day's status.

    ``examined`` carries the status of a job whose article has no entry yet, and its ``days``.
    """
    key = ["article_id", "stage"]
    known = examined.join(harvested.select(*key, F.lit(True).alias("was_harvested")).distinct(), key, "left")
    complete = known.where("status = 0 and was_harvested is null")
    entries = complete.groupBy(*key).agg(F.min(F.get("days", 0)).alias("entered"))
    daily = known.join(entries, key, "left").withColumn("day", F.explode("days"))
    harvested_before = F.col("was_harvested").isNotNull() | (F.col("entered") < F.col("day"))
    # The ledger spares successes from being looked at again.
    spared = (F.col("status") == 0) & F.col("success") & (F.col("entered") < F.col("day")) & F.array_contains("days", F.col("entered"))
    status = F.when(F.col("article_id").isNotNull() & F.coalesce(harvested_before, F.lit(False)), 2).otherwise(F.col("status"))
    return daily.where(~F.coalesce(spared, F.lit(False))).withColumn("status", status).drop("was_harvested", "entered", "days")


def _day_report(decided: DataFrame) -> DataFrame:
    count = lambda status: F.count_if(F.col("status") == status)
    return decided.groupBy(F.col("day").cast("timestamp_ntz").alias("as_of"), "stage").agg(
        F.count("*").alias("examined"),
        count(0).alias("stored"),
        count(1).alias("unmatched"),
        count(2).alias("already_harvested"),
        count(3).alias("no_log"),
        count(4).alias("unfinished"),
        F.coalesce(F.sum(F.when(F.col("status") == 0, F.col("run_time"))), F.lit(0)).cast("long").alias("run_seconds"),
    )


def daily_harvests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest run_2015 day by day in a new store: per day and stage, what became of the jobs examined."""
    return harvest_days(HarvestInputs(spark, tables_dir), VersionedStore(spark, new_run_dir(spark, "daily_harvests")), FIRST_DAY, LAST_DAY)


# ---------------------------------------------------------------- review before storing


def _changes(rows: DataFrame, store: str, item: Column, fields: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row for each of ``fields`` (old and new value) that differs."""
    values = F.array(*[F.struct(F.lit(f).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")) for f, (old, new) in fields.items()])
    flat = rows.select(F.lit(store).alias("store"), "stage", item.alias("item"), F.inline(values))
    return flat.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def harvest_changes(examined: DataFrame, state: DataFrame, ledger: DataFrame, totals: DataFrame, tag: str = TAG) -> DataFrame:
    """Everything that storing the jobs of status 0 would change, value by value, in stage state, ledger and totals."""
    stored = examined.where("status = 0")
    old = lambda df, key, columns: df.select(*key, *[F.col(c).alias(f"old_{c}") for c in columns])
    both = lambda *columns: {c: (F.col(f"old_{c}"), F.col(c)) for c in columns}

    entries = stage_updates(stored, tag).join(old(state, S.STATE_KEY, ["harvested", "success", "files"]), S.STATE_KEY, "left")
    entries = entries.withColumn("files", F.array_join("files", "\n")).withColumn("old_files", F.array_join("old_files", "\n"))
    known = ledger.groupBy("batch", "job_id").agg(F.max("success").alias("old_success"))
    jobs = stored.select("batch", "job_id", stage_of(F.col("batch")).alias("stage"), F.coalesce("success", F.lit(False)).alias("success"))
    counters = S.journal_counters(stored.withColumn("tag", F.lit(tag)), S.TOTALS_KEY).join(old(totals, S.TOTALS_KEY, S.COUNTERS), S.TOTALS_KEY, "left")
    before = {c: F.coalesce(F.col(f"old_{c}"), F.lit(0)) for c in S.COUNTERS}
    return (
        _changes(entries, "state", F.col("article_id"), both("harvested", "success", "files"))
        .unionByName(_changes(jobs.join(known, ["batch", "job_id"], "left"), "ledger", F.concat_ws("/", "batch", "job_id"), both("success")))
        .unionByName(_changes(counters, "totals", F.col("pubname"), {c: (before[c], before[c] + F.col(c)) for c in S.COUNTERS}))
    )


def harvest_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a harvest at the time of the newest job file would store, beside what is stored now; only the review is written."""
    t = HarvestInputs(spark, tables_dir)
    newest = t.table("job_files").agg(F.max("modified").cast("timestamp_ntz")).first()[0]
    with Scratch(spark, "dry_run") as scratch:
        examined = scratch.table(examine_recent_jobs(t, as_of=newest or dt.datetime.combine(LAST_DAY, dt.time())))
        changes = harvest_changes(examined, load_stage_state(t.table("article_catalog")), t.table("harvest_ledger"), spark.createDataFrame([], NO_TOTALS))
        return materialize(changes)


HARVEST_DRY_RUN_SQL = "WITH " + UPSERTED_CTE_SQL.replace("TIMESTAMP '2015-04-01 00:00:00'", "(SELECT CAST(max(modified) AS TIMESTAMP) FROM job_files)") + """,
entries AS (
  SELECT u.stage, u.article_id AS item, s.harvested AS h0, u.harvested AS h1, s.success AS s0, u.success AS s1,
         array_to_string(s.files, chr(10)) AS f0, array_to_string(u.files, chr(10)) AS f1
  FROM updates u LEFT JOIN state s USING (article_id, stage, tag)),
stored AS (SELECT * FROM examined WHERE status = 0),
sums AS (
  SELECT stage, pubname, count(*) FILTER (WHERE success) AS a, count(*) FILTER (WHERE NOT success) AS b,
         coalesce(sum(run_time) FILTER (WHERE success), 0) AS c, coalesce(sum(run_time) FILTER (WHERE NOT success), 0) AS d
  FROM stored GROUP BY stage, pubname),
changes AS (
  SELECT 'state' AS store, stage, item, 'harvested' AS field, CAST(h0 AS VARCHAR) AS old_value, CAST(h1 AS VARCHAR) AS new_value FROM entries
  UNION ALL SELECT 'state', stage, item, 'success', CAST(s0 AS VARCHAR), CAST(s1 AS VARCHAR) FROM entries
  UNION ALL SELECT 'state', stage, item, 'files', f0, f1 FROM entries
  UNION ALL SELECT 'ledger', e.stage, e.batch || '/' || e.job_id, 'success',
                   CAST((SELECT bool_or(l.success) FROM harvest_ledger l WHERE l.batch = e.batch AND l.job_id = e.job_id) AS VARCHAR),
                   CAST(e.success AS VARCHAR) FROM stored e
  UNION ALL SELECT 'totals', stage, pubname, 'success', '0', CAST(a AS VARCHAR) FROM sums
  UNION ALL SELECT 'totals', stage, pubname, 'failure', '0', CAST(b AS VARCHAR) FROM sums
  UNION ALL SELECT 'totals', stage, pubname, 'cpusuccess', '0', CAST(c AS VARCHAR) FROM sums
  UNION ALL SELECT 'totals', stage, pubname, 'cpufailure', '0', CAST(d AS VARCHAR) FROM sums)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
"""

REFERENCE_SQL = {"harvest_dry_run": (harvest_dry_run, HARVEST_DRY_RUN_SQL)}
