"""Made-up scheduler logs that reproduce known run times, retry costs and event-splitting rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from corpusflow.operators import harvest as H
from corpusflow.operators import reports as R
from corpusflow.plans import harvest as HP
from corpusflow.sources.joblogs import log_events, scan_job_events

RUNS = "/home/runner/run_2015/runs"
USAGE = (
    "\tPartitionable Resources :    Usage  Request Allocated\n"
    "\t   Disk (KB)            :   {disk}  1000000   3153624\n"
    "\t   Memory (MB)          :      {mem}     1000      1000\n"
)


def event(code: str, when: str, message: str, body: str = "") -> str:
    return f"{code} (7.000.000) {when} {message}\n{body}...\n"


def log_path(batch: str, job: str) -> str:
    return f"{RUNS}/{batch}_out/{job}/process.log"


def test_job_report_reproduces_549_seconds(spark):
    # Made-up log: submit, execute, terminate, then a trailing unterminated piece.
    content = (
        event("000", "05/02 15:10:43", "Job submitted from host: <192.0.2.1:1>")
        + event("001", "05/02 15:13:52", "Job executing on host: <192.0.2.2:1>")
        + event("006", "05/02 15:20:00", "Image size of job updated: 1")
        + event("005", "05/02 15:23:01", "Job terminated.", "\t(1) Normal termination (return value 0)\n" + USAGE.format(disk=678215, mem=220))
        + "001 (7.000.000) 05/02 15:30:00 Job executing on host: <192.0.2.2:1>\n"
    )
    logs = spark.createDataFrame([(log_path("submit_24Feb", "job000001"), content)], "path string, content string")
    report = H.job_reports(log_events(logs)).first()
    assert report["run_time"] == 549
    assert (report["disk_kb"], report["mem_mb"]) == (678215, 220)
    assert report["sub_time"] == dt.datetime(2015, 5, 2, 15, 10, 43)
    assert report["exec_time"] == dt.datetime(2015, 5, 2, 15, 13, 52)
    assert scan_job_events(logs).count() == 4


def test_eleven_attempts_cost_203_seconds_with_186_retried(spark):
    # Made-up log of a job retried ten times; every attempt is charged.
    runs = [18, 25, 26, 16, 22, 21, 12, 13, 12, 21, 17]
    content, start = "", dt.datetime(2015, 3, 1, 8, 0, 0)
    for i, secs in enumerate(runs):
        begin = start + dt.timedelta(minutes=10 * i)
        end = begin + dt.timedelta(seconds=secs)
        content += event("000", begin.strftime("%m/%d %H:%M:%S"), "Job submitted from host: <192.0.2.1:1>")
        content += event("001", begin.strftime("%m/%d %H:%M:%S"), "Job executing on host: <192.0.2.2:1>")
        code = "004" if i % 2 else "005"
        content += event(code, end.strftime("%m/%d %H:%M:%S"), "Job evicted." if code == "004" else "Job terminated.", USAGE.format(disk=1, mem=2))
    logs = log_events(spark.createDataFrame([(log_path("submit_9_01Mar", "job000009"), content)], "path string, content string"))
    attempts = H.attempt_runtimes(logs).orderBy("seq").collect()
    assert [a["run_seconds"] for a in attempts] == runs
    cost = R.retry_cost(logs).first()
    assert (cost["attempts"], cost["total_seconds"], cost["retry_seconds"]) == (11, 203, 186)
    assert cost["evictions"] == 5


def test_year_rule_impossible_date_and_blank_usage(spark):
    # Made-up log over New Year with an impossible date and a blank Usage cell.
    blank = "\tPartitionable Resources :    Usage  Request Allocated\n\t   Disk (KB)            :            5000      6000\n"
    content = (
        event("000", "12/31 23:59:00", "Job submitted from host: <192.0.2.1:1>")
        + event("001", "01/01 00:00:30", "Job executing on host: <192.0.2.2:1>")
        + event("005", "02/29 00:01:00", "Job terminated.", blank)
        + "not an event header\n...\n"
    )
    logs = spark.createDataFrame([(log_path("submit_1_31Dec", "job000001"), content)], "path string, content string")
    events = scan_job_events(logs).orderBy("seq").collect()
    assert [e["code"] for e in events] == ["000", "001", "005"]
    assert events[0]["ts"] == dt.datetime(2014, 12, 31, 23, 59, 0)
    assert events[1]["ts"] == dt.datetime(2015, 1, 1, 0, 0, 30)
    assert events[2]["ts"] is None
    usage = H.event_usage(log_events(logs)).first()
    assert (usage["disk_kb"], usage["mem_mb"]) == (5000, None)
    assert H.attempt_runtimes(log_events(logs)).first()["run_seconds"] is None


def test_journal_report_counts_a_43_second_success(spark):
    # Made-up tables for one matched job that succeeded and one that failed.
    root = tempfile.mkdtemp(prefix="golden-")
    stem_ok, stem_bad = "S100000000000010", "S100000000000020"
    spark.createDataFrame(
        [("a1", f"https://api.example.org/content/article/pii/{stem_ok}", "Quaternary Notes"),
         ("a2", f"https://api.example.org/content/article/pii/{stem_bad}", "Quaternary Notes")],
        "article_id string, url string, pubname string",
    ).write.parquet(os.path.join(root, "article_catalog.parquet"))
    spark.createDataFrame(
        [("submit_24Feb", "job000001", f"/corpus/QN/{stem_ok}.pdf"), ("submit_24Feb", "job000002", f"/corpus/QN/{stem_bad}.pdf")],
        "batch string, job_id string, filepath string",
    ).write.parquet(os.path.join(root, "job_manifest.parquet"))
    ok_log = event("001", "02/24 08:29:24", "Job executing on host: <192.0.2.2:1>") + event("005", "02/24 08:30:07", "Job terminated.")
    bad_log = event("001", "02/24 09:00:00", "Job executing on host: <192.0.2.2:1>") + event("005", "02/24 09:00:10", "Job terminated.")
    spark.createDataFrame(
        [(log_path("submit_24Feb", "job000001"), ok_log), (log_path("submit_24Feb", "job000002"), bad_log)],
        "path string, content string",
    ).write.parquet(os.path.join(root, "job_logs.parquet"))
    spark.createDataFrame(
        [(f"{RUNS}/submit_24Feb_out/job000001/RESULT", " 0\t\n"), (f"{RUNS}/submit_24Feb_out/job000002/RESULT", "137\n")],
        "path string, content string",
    ).write.parquet(os.path.join(root, "job_results.parquet"))
    row = HP.journal_run_report(spark, root).first()
    assert (row["stage"], row["pubname"], row["success"], row["failure"], row["cpusuccess"], row["cpufailure"]) == (
        "ocr", "Quaternary Notes", 1, 1, 43, 10,
    )
