"""Scheduler event logs (``process.log``) as ordered events.

A log is kept as one row holding an array of its events, so that every per-job
computation (runtimes, usage, reports) stays inside the row: no shuffle is needed
until results are aggregated across jobs. ``scan_job_events`` explodes the array
when one row per event is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.logtime import YearRule, seconds_between, yearless_timestamp
from corpusflow.functions.paths import batch_of_folder, job_path_parts

# Events are separated by lines consisting of exactly three dots ('d' keeps '\n' the only line end).
EVENT_SEPARATOR = r"(?md)^\.\.\.$"
# First line of an event: code, cluster id, yearless time and message.
HEADER_RE = r"^(\d{3}) \(([^)]*)\) (\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})(?: (.*))?$"

ENDING_CODES = ("004", "005")


def _event(piece: Column, place: Column, rule: YearRule) -> Column:
    """One event; the line break after a separator belongs to no piece, so only the first keeps a leading one."""
    text = F.regexp_replace(F.when(place > 0, F.regexp_replace(piece, r"\A\n", "")).otherwise(piece), r"\n\z", "")
    nl = F.instr(text, "\n")
    first = F.when(nl > 0, F.substring(text, F.lit(1), nl - 1)).otherwise(text)
    body = F.when(nl > 0, F.substr(text, nl + 1)).otherwise(F.lit(""))

    def grp(i: int) -> Column:
        return F.regexp_extract(first, HEADER_RE, i)

    def num(i: int) -> Column:
        return grp(i).try_cast("int")

    return F.struct(
        first.rlike(HEADER_RE).alias("ok"),
        grp(1).alias("code"),
        grp(2).alias("cluster"),
        yearless_timestamp(num(3), num(4), num(5), num(6), num(7), rule).alias("ts"),
        grp(8).alias("message"),
        body.alias("body"),
    )


def events_array(content: Column, rule: YearRule) -> Column:
    """Kept events of a log in file order, each a struct with its 1-based ``seq``.

    Every piece before a separator line is an event; the piece after the last
    separator is unterminated and dropped, as are pieces whose first line is no header.
    """
    pieces = F.split(content, EVENT_SEPARATOR)
    closed = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    parsed = F.filter(F.transform(closed, lambda p, i: _event(p, i, rule)), lambda e: e["ok"])
    return F.transform(
        parsed,
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("seq"),
            e["code"].alias("code"),
            e["cluster"].alias("cluster"),
            e["ts"].alias("ts"),
            e["message"].alias("message"),
            e["body"].alias("body"),
        ),
    )


def usage_figure(body: Column, label: str) -> Column:
    """First all-digit token on the last body line containing ``label``, as BIGINT."""
    lines = F.filter(F.split(body, "\n"), lambda ln: ln.contains(label))
    last = F.try_element_at(lines, F.lit(-1))
    tokens = F.filter(F.split(last, r"\s+"), lambda t: t.rlike(r"^[0-9]+$"))
    return F.try_element_at(tokens, F.lit(1)).try_cast("bigint")


def ending_events(events: Column) -> Column:
    """The 004 and 005 events of a log with start, end, charged seconds and usage.

    ``started`` is the time of the latest earlier 001 event in file order; ties in
    time never reorder events. Each ending looks up the positions of the 001
    events, so the cost is endings x starts per log. ``events`` is bound once,
    so this holds even when the optimizer inlines the parsing expression in
    place of the column.
    """

    def per_log(evs: Column) -> Column:
        indexed = F.transform(evs, lambda e, i: F.struct(i.alias("i"), e.alias("e")))
        starts = F.transform(F.filter(indexed, lambda x: x["e"]["code"] == "001"), lambda x: x["i"])
        ends = F.filter(indexed, lambda x: x["e"]["code"].isin(*ENDING_CODES))

        def charge(found: Column) -> Column:
            def one(x: Column) -> Column:
                e = x["e"]
                before = F.array_max(F.filter(found, lambda p: p < x["i"]))
                started = F.get(evs, before)["ts"]
                return F.struct(
                    e["seq"].alias("seq"),
                    e["code"].alias("code"),
                    started.alias("started"),
                    e["ts"].alias("ended"),
                    seconds_between(started, e["ts"]).alias("run_seconds"),
                    usage_figure(e["body"], "Disk").alias("disk_kb"),
                    usage_figure(e["body"], "Memory").alias("mem_mb"),
                )

            return F.transform(ends, one)

        return let(starts, charge)

    return let(events, per_log)


def log_events(job_logs: DataFrame, rule: YearRule = YearRule(), jobs: DataFrame | None = None) -> DataFrame:
    """One row per log: tag, batch, job_id, path and its ``events`` array.

    With ``jobs`` (batch, job_id), only the logs of those jobs are read and parsed.
    """
    parts = job_path_parts(F.col("path"))
    named = job_logs.select(
        parts["tag"].alias("tag"),
        batch_of_folder(parts["folder"]).alias("batch"),
        parts["job_id"].alias("job_id"),
        F.col("path"),
        F.col("content"),
    )
    if jobs is not None:
        named = named.join(jobs.select("batch", "job_id").distinct(), ["batch", "job_id"], "left_semi")
    return named.select("tag", "batch", "job_id", "path", events_array(F.col("content"), rule).alias("events"))


def scan_job_events(job_logs: DataFrame, rule: YearRule = YearRule()) -> DataFrame:
    """One row per event: batch, job_id, seq, code, cluster, ts, message, body."""
    ev = explode_rows(log_events(job_logs, rule), ["batch", "job_id"], F.col("events"), "e")
    return ev.select("batch", "job_id", "e.seq", "e.code", "e.cluster", "e.ts", "e.message", "e.body")
