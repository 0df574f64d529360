"""Operational reports over scheduler logs: percentiles, stale jobs, turnaround and retry cost.

Per-log facts are computed inside the log's row (its events array); reports
then aggregate per batch or stage with partial aggregation, so a batch holding
a large share of the jobs is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.logtime import ntz_literal
from corpusflow.functions.paths import stage_of
from corpusflow.sources.joblogs import ENDING_CODES, ending_events

QUANTILES = (0.5, 0.9, 0.99)
# Percentile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10000


def resource_percentiles(reports: DataFrame) -> DataFrame:
    """Per stage and metric (run_time, mem_mb): n and approximate p50, p90, p99 of non-null values."""
    values = reports.select(
        stage_of(F.col("batch")).alias("stage"),
        F.explode(
            F.array(
                F.struct(F.lit("run_time").alias("metric"), F.col("run_time").cast("bigint").alias("v")),
                F.struct(F.lit("mem_mb").alias("metric"), F.col("mem_mb").cast("bigint").alias("v")),
            )
        ).alias("m"),
    ).select("stage", "m.metric", "m.v").where(F.col("v").isNotNull())
    q = F.percentile_approx("v", list(QUANTILES), ACCURACY)
    return values.groupBy("stage", "metric").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "stage", "metric", "n", *[F.col("q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]
    )


def _max_seq(events: Column, codes: tuple[str, ...]) -> Column:
    return F.array_max(F.transform(F.filter(events, lambda e: e["code"].isin(*codes)), lambda e: e["seq"]))


def stale_jobs(logs: DataFrame, as_of: dt.datetime, max_idle: int = 172800) -> DataFrame:
    """Open jobs (no ending after their last submit or execute) idle for more than ``max_idle`` seconds."""
    ev = F.col("events")
    last_start = F.coalesce(_max_seq(ev, ("000", "001")), F.lit(0))
    last_end = _max_seq(ev, ENDING_CODES)
    is_open = F.coalesce(last_end <= last_start, F.lit(True))
    last_ts = F.array_max(F.transform(ev, lambda e: e["ts"]))
    as_of_col = ntz_literal(as_of)
    idle = F.timestamp_diff("SECOND", F.col("last_ts"), as_of_col)
    return (
        logs.where(F.size(ev) > 0)
        .select(
            "batch",
            "job_id",
            is_open.alias("open"),
            F.try_element_at(ev, F.lit(-1))["code"].alias("last_code"),
            last_ts.alias("last_ts"),
        )
        .where(F.col("open") & (idle > max_idle))
        .select("batch", "job_id", "last_code", "last_ts", F.floor(idle / 3600).cast("bigint").alias("idle_hours"))
    )


def batch_turnaround(logs: DataFrame) -> DataFrame:
    """Per batch: first submit, last ending, span, jobs with events and mean wait before first execution."""
    ev = F.col("events")
    first_sub = F.try_element_at(F.filter(ev, lambda e: e["code"] == "000"), F.lit(1))

    def wait(sub: Column) -> Column:
        first_exec = F.try_element_at(F.filter(ev, lambda e: (e["code"] == "001") & (e["seq"] > sub["seq"])), F.lit(1))
        return F.timestamp_diff("SECOND", sub["ts"], first_exec["ts"])

    per_log = logs.select(
        "batch",
        (F.size(ev) > 0).alias("has_events"),
        F.array_min(F.transform(F.filter(ev, lambda e: e["code"] == "000"), lambda e: e["ts"])).alias("sub"),
        F.array_max(F.transform(F.filter(ev, lambda e: e["code"].isin(*ENDING_CODES)), lambda e: e["ts"])).alias("end"),
        let(first_sub, wait).alias("wait"),
    )
    agg = per_log.groupBy("batch").agg(
        F.count_if("has_events").cast("bigint").alias("jobs"),
        F.min("sub").alias("first_submit"),
        F.max("end").alias("last_end"),
        F.avg("wait").alias("mean_wait"),
    )
    return agg.select(
        "batch",
        "jobs",
        "first_submit",
        "last_end",
        F.timestamp_diff("SECOND", F.col("first_submit"), F.col("last_end")).alias("span_seconds"),
        "mean_wait",
    )


def retry_cost(logs: DataFrame) -> DataFrame:
    """Per batch: jobs, attempts, evictions, total charged seconds and seconds of attempts before the last."""
    ends = ending_events(F.col("events"))

    def total(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["run_seconds"], F.lit(0)))

    def facts(e: Column) -> Column:
        n = F.size(e)
        return F.struct(
            n.alias("attempts"),
            F.size(F.filter(e, lambda x: x["code"] == "004")).alias("evictions"),
            total(e).alias("total"),
            total(F.slice(e, F.lit(1), F.greatest(n - 1, F.lit(0)))).alias("retry"),
        )

    per_log = logs.select("batch", (F.size("events") > 0).alias("has_events"), let(ends, facts).alias("f")).select(
        "batch", "has_events", "f.*"
    )
    return per_log.groupBy("batch").agg(
        F.count_if("has_events").cast("bigint").alias("jobs"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("evictions").cast("bigint").alias("evictions"),
        F.sum("total").cast("bigint").alias("total_seconds"),
        F.sum("retry").cast("bigint").alias("retry_seconds"),
    )


def termination_check(logs: DataFrame, outcome: DataFrame) -> DataFrame:
    """Per job with a termination: the scheduler's last return value or signal against its RESULT file.

    ``agrees`` is true when a zero return value goes with a successful RESULT
    and any other termination with an unsuccessful one.
    """
    last = F.try_element_at(F.filter(F.col("events"), lambda e: e["code"] == "005"), F.lit(-1))
    body = last["body"]
    terms = logs.select(
        "batch",
        "job_id",
        F.regexp_extract(body, r"\(return value (-?\d+)\)", 1).try_cast("int").alias("return_value"),
        F.regexp_extract(body, r"\(signal (\d+)\)", 1).try_cast("int").alias("signal"),
        last.isNotNull().alias("terminated"),
    ).where(F.col("terminated"))
    joined = terms.join(outcome.select("batch", "job_id", "result_found", "success"), ["batch", "job_id"])
    return joined.select(
        "batch",
        "job_id",
        stage_of(F.col("batch")).alias("stage"),
        "return_value",
        "signal",
        "result_found",
        "success",
        (F.coalesce(F.col("return_value") == 0, F.lit(False)) == F.col("success")).alias("agrees"),
    )


def daily_throughput(logs: DataFrame) -> DataFrame:
    """Per stage and day an attempt ended: terminations, evictions, jobs and charged run seconds.

    Every eviction or termination counts on the day of its own event; the run
    seconds are those charged to it since the latest earlier start.
    """
    ends = explode_rows(logs, ["batch", "job_id"], ending_events(F.col("events")), "e")
    return ends.groupBy(stage_of(F.col("batch")).alias("stage"), F.to_date("e.ended").alias("day")).agg(
        F.count_if(F.col("e.code") == "005").cast("bigint").alias("terminations"),
        F.count_if(F.col("e.code") == "004").cast("bigint").alias("evictions"),
        F.count_distinct("batch", "job_id").alias("jobs"),
        F.coalesce(F.sum("e.run_seconds"), F.lit(0)).cast("bigint").alias("run_seconds"),
    )
