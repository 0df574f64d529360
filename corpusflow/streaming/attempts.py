"""Streams of finished job attempts: harvest, totals, job status and late-arrival quarantine.

Each finished attempt is one immutable record. The streams

* count a redelivered copy once: per job, the state holds the attempts seen as ranges of
  their numbers, so it grows with the jobs and not with their attempts;
* treat a record delivered more than 48 hours after its attempt ended as late:
  it changes nothing and is quarantined;
* match records to articles through the matched manifest.

What a stream maintains is a ``ChangeLog``: a micro-batch writes only what it changes, and a
replayed one writes the same again. Results do not depend on how deliveries are grouped into
micro-batches, nor on their order.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusflow.functions.paths import stage_suffix
from corpusflow.operators import state as S
from corpusflow.sources.catalog import STATE_COLUMNS, STATE_SCHEMA
from corpusflow.streaming.changes import ChangeLog, file_system

LATE_SECONDS = 172800
ATTEMPT_KEY = ["batch", "job_id", "attempt"]
ORDER_COLUMNS = ["set_ended_at", "set_batch", "set_job_id", "set_attempt"]
#: Stands for a missing attempt number in the ranges.
NO_NUMBER = -(1 << 31)


def read_attempts(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The finished-attempt records at ``path`` (a folder of Parquet files, or one file) as a stream.

    New files landing in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, p = file_system(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def delay_seconds() -> Column:
    return F.timestamp_diff("SECOND", F.col("ended_at"), F.col("delivered_at"))


def is_late() -> Column:
    """Delivered more than the allowed delay after the attempt ended (exact, not truncated)."""
    return F.col("delivered_at") > F.col("ended_at") + F.make_dt_interval(secs=F.lit(LATE_SECONDS))


def add_number(bounds: list[int], number: int) -> bool:
    """Add a number to the ranges [first, end, first, end, ...] in place; whether it was missing."""
    at = bisect_right(bounds, number)
    if at % 2:
        return False
    joins_left, joins_right = at > 0 and bounds[at - 1] == number, at < len(bounds) and bounds[at] == number + 1
    bounds[at - joins_left : at + joins_right] = [number] * (not joins_left) + [number + 1] * (not joins_right)
    return True


def distinct_attempts(stream: DataFrame) -> DataFrame:
    """Records with redelivered copies dropped, however late a copy or another record arrives.

    The state of a job is the ranges of attempt numbers seen; attempts that follow one another are
    one range. Long streams should keep it on disk
    (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).
    """

    def unseen(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bounds = list(state.get[0]) if state.exists else []
        for part in parts:
            numbers = part["attempt"].fillna(NO_NUMBER).astype("int64").tolist()
            yield part[[add_number(bounds, number) for number in numbers]]
        state.update((bounds,))

    return stream.groupBy("batch", "job_id").applyInPandasWithState(
        unseen, stream.schema, "bounds array<long>", "append", GroupStateTimeout.NoTimeout
    )


def output_paths(runs_root: str) -> Column:
    """Sorted full paths of a record's output names in its job folder."""
    folder = F.concat(
        F.lit(runs_root.rstrip("/") + "/"), F.col("batch"), stage_suffix(F.col("stage")), F.lit("/"), F.col("job_id"), F.lit("/")
    )
    return F.array_sort(F.transform(F.col("outputs"), lambda n: F.concat(folder, n)))


# ---------------------------------------------------------------- harvest


def harvested_entries(spark: SparkSession, out_dir: str) -> ChangeLog:
    """The stage-state entries set by the stream, with the record that set each.

    Among records for one entry the latest ended_at wins, then the greater batch, job_id and attempt.
    """
    return ChangeLog(spark, f"{out_dir}/state", lambda entries: S.latest_per_key(entries, S.STATE_KEY, ORDER_COLUMNS))


def harvest_stream(stream: DataFrame, matched: DataFrame, out_dir: str, runs_root: str, tag: str) -> list[StreamingQuery]:
    """Keep the stream's stage-state entries current: each on-time, matched record with outputs sets its entry.

    A copy of a record sets the same entry again, so this needs no memory of the attempts seen.
    ``stage_state_with_stream`` applies the entries to a full stage-state table. Late records go
    to ``<out_dir>/late``, once each.
    """
    jobs = matched.where(F.col("article_id").isNotNull()).select("batch", "job_id", "article_id")
    entries = stream.where(~is_late() & (F.size("outputs") > 0)).join(jobs, ["batch", "job_id"]).select(
        "article_id",
        "stage",
        F.lit(tag).alias("tag"),
        F.lit(True).alias("harvested"),
        F.lit(True).alias("success"),
        output_paths(runs_root).alias("files"),
        F.col("ended_at").alias("set_ended_at"),
        F.col("batch").alias("set_batch"),
        F.col("job_id").alias("set_job_id"),
        F.col("attempt").alias("set_attempt"),
    )
    log = harvested_entries(stream.sparkSession, out_dir)
    return [start(entries, log.add, f"{out_dir}/checkpoints/state"), append_late(stream, f"{out_dir}/late", f"{out_dir}/checkpoints/late")]


def start(rows: DataFrame, apply, checkpoint: str) -> StreamingQuery:
    """Run ``apply(rows, batch id)`` on all that is available, from where the checkpoint ends."""
    return rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_set_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Entries the harvest stream has set so far."""
    entries = harvested_entries(spark, out_dir).read()
    return spark.createDataFrame([], STATE_SCHEMA) if entries is None else entries.select(*STATE_COLUMNS)


def stage_state_with_stream(base_state: DataFrame, entries: DataFrame, articles: DataFrame) -> DataFrame:
    """A full stage-state table: ``base_state`` with the stream's entries upserted."""
    return S.upsert_stage_state(base_state, entries.select(*STATE_COLUMNS), articles)


# ---------------------------------------------------------------- totals and status


def journal_totals(spark: SparkSession, out_dir: str) -> ChangeLog:
    """Counters per stage, tag and journal; a micro-batch adds to them."""
    return ChangeLog(
        spark, f"{out_dir}/totals", lambda rows: rows.groupBy(*S.TOTALS_KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in S.COUNTERS])
    )


def totals_stream(stream: DataFrame, matched: DataFrame, out_dir: str, tag: str) -> StreamingQuery:
    """Add each on-time record of a matched job that has a start time to the counters of its journal, once."""
    jobs = matched.where(F.col("article_id").isNotNull()).select("batch", "job_id", "pubname")
    run_time = F.timestamp_diff("SECOND", F.col("exec_at"), F.col("ended_at"))
    counted = stream.where(~is_late() & F.col("exec_at").isNotNull()).select(
        *ATTEMPT_KEY, (F.size("outputs") > 0).alias("success"), run_time.alias("run_time")
    )
    log = journal_totals(stream.sparkSession, out_dir)

    def apply(records: DataFrame, batch_id: int) -> None:
        journals = records.join(jobs, ["batch", "job_id"]).withColumns({"stage": F.lit("all"), "tag": F.lit(tag)})
        log.add(S.journal_counters(journals, S.TOTALS_KEY), batch_id)

    return start(distinct_attempts(counted), apply, f"{out_dir}/checkpoints/totals")


LAST_COLUMNS = ["last_attempt", "last_code", "last_ended_at", "last_return_value", "ok", "stage"]
STATUS_COLUMNS = ["batch", "job_id", "stage", "attempts", "evictions", *LAST_COLUMNS[:-1]]


def job_status(spark: SparkSession, out_dir: str) -> ChangeLog:
    """Per job: attempts, evictions and the outcome of its latest attempt."""

    def merge(rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*LAST_COLUMNS), "last_attempt").alias("last")
        counts = [F.sum(c).cast("bigint").alias(c) for c in ("attempts", "evictions")]
        return rows.groupBy("batch", "job_id").agg(*counts, last).select("batch", "job_id", "attempts", "evictions", "last.*").select(*STATUS_COLUMNS)

    return ChangeLog(spark, f"{out_dir}/status", merge)


def status_stream(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Add each on-time record to the status of its job, once."""
    records = stream.where(~is_late()).select(
        *ATTEMPT_KEY, "stage", "code", "ended_at", "return_value", (F.size("outputs") > 0).alias("ok")
    )
    log = job_status(stream.sparkSession, out_dir)

    def apply(new: DataFrame, batch_id: int) -> None:
        last = {f"last_{c}": F.col(c) for c in ("attempt", "code", "ended_at", "return_value")}
        log.add(new.withColumns({"attempts": F.lit(1), "evictions": F.coalesce(F.col("code") == "004", F.lit(False)).cast("int"), **last}), batch_id)

    return start(distinct_attempts(records), apply, f"{out_dir}/checkpoints/status")


LATE_COLUMNS = ["batch", "job_id", "attempt", "stage", "ended_at", "delivered_at", "delay_seconds"]


def append_late(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append late records to a table, once each. Only their keys are remembered."""
    late = stream.where(is_late()).withColumn("delay_seconds", delay_seconds()).select(*LATE_COLUMNS).dropDuplicates(ATTEMPT_KEY)
    return (
        late.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_stream(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Append distinct late records to the quarantine table ``<out_dir>/quarantine`` (exactly once)."""
    return append_late(stream, f"{out_dir}/quarantine", f"{out_dir}/checkpoints/quarantine")
