"""Streams restarted from their checkpoints equal the same rules applied to the whole table at once."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.plans import harvest as HP
from corpusflow.plans import streams as SP
from corpusflow.sources.catalog import load_stage_state
from corpusflow.sources.tables import read_table
from corpusflow.streaming import attempts as A
from corpusflow.streaming.changes import ChangeLog

SUFFIX = {"ocr": "_out", "cuneiform": "_out", "nlp": "_out_NLP", "fonttype": "_out_FontType"}
LATE = dt.timedelta(seconds=172800)


@pytest.fixture(scope="module")
def split_source(data_dir):
    """The attempt table of sf0.01 as two files, cut at a delivery time, plus the folder to stream from."""
    table = os.path.join(data_dir, "sf0.01", "finished_attempts.parquet")
    work = tempfile.mkdtemp(prefix="attempts-")
    con = duckdb.connect()
    times = [r[0] for r in con.execute(f"SELECT DISTINCT delivered_at FROM '{table}' ORDER BY 1").fetchall()]
    cut = times[len(times) // 2]
    first, second = os.path.join(work, "first.parquet"), os.path.join(work, "second.parquet")
    con.execute(f"COPY (SELECT * FROM '{table}' WHERE delivered_at < TIMESTAMP '{cut}') TO '{first}' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM '{table}' WHERE delivered_at >= TIMESTAMP '{cut}') TO '{second}' (FORMAT parquet)")
    return table, first, second


def run_twice(spark, split_source, run):
    """Run a stream over the first file, then add the second file and restart from the checkpoint."""
    table, first, second = split_source
    schema = spark.read.parquet(table).schema
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    shutil.copy(first, os.path.join(src, "a.parquet"))
    run(A.read_attempts(spark, src, schema, files_per_trigger=1), out).collect()
    shutil.copy(second, os.path.join(src, "b.parquet"))
    return run(A.read_attempts(spark, src, schema, files_per_trigger=1), out).collect()


def distinct_records(spark, table):
    seen = {}
    for r in spark.read.parquet(table).collect():
        seen.setdefault((r["batch"], r["job_id"], r["attempt"]), r)
    return list(seen.values())


def matched_jobs(spark, tables):
    return {(r["batch"], r["job_id"]): (r["article_id"], r["pubname"]) for r in HP.match_jobs(spark, tables).collect() if r["article_id"]}


def test_harvest_stream_restart_equals_batch(spark, data_dir, split_source):
    tables = os.path.join(data_dir, "sf0.01")
    got = run_twice(spark, split_source, lambda s, out: SP.run_harvest(spark, tables, s, out))
    jobs = matched_jobs(spark, tables)
    best = {}
    for r in distinct_records(spark, split_source[0]):
        if r["delivered_at"] - r["ended_at"] > LATE or not r["outputs"] or (r["batch"], r["job_id"]) not in jobs:
            continue
        key = (jobs[(r["batch"], r["job_id"])][0], r["stage"], "run_2015")
        folder = f"/home/runner/run_2015/runs/{r['batch']}{SUFFIX[r['stage']]}/{r['job_id']}/"
        cand = ((r["ended_at"], r["batch"], r["job_id"]), sorted(folder + n for n in r["outputs"]))
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand
    expected = sorted((*k, True, True, files) for k, (_, files) in best.items())
    assert sorted((r["article_id"], r["stage"], r["tag"], r["harvested"], r["success"], list(r["files"])) for r in got) == expected


def test_totals_stream_restart_equals_batch(spark, data_dir, split_source):
    tables = os.path.join(data_dir, "sf0.01")
    got = run_twice(spark, split_source, lambda s, out: SP.run_totals(spark, tables, s, out))
    jobs = matched_jobs(spark, tables)
    totals = {}
    for r in distinct_records(spark, split_source[0]):
        if r["delivered_at"] - r["ended_at"] > LATE or r["exec_at"] is None or (r["batch"], r["job_id"]) not in jobs:
            continue
        t = totals.setdefault(jobs[(r["batch"], r["job_id"])][1], [0, 0, 0, 0])
        secs = int((r["ended_at"] - r["exec_at"]).total_seconds())
        ok = len(r["outputs"]) > 0
        t[0 if ok else 1] += 1
        t[2 if ok else 3] += secs
    expected = sorted(("all", "run_2015", p, *v) for p, v in totals.items())
    assert sorted(tuple(r) for r in got) == expected


def test_status_and_late_streams_restart_equal_batch(spark, data_dir, split_source):
    status = run_twice(spark, split_source, lambda s, out: SP.run_status(spark, s, out))
    late = run_twice(spark, split_source, lambda s, out: SP.run_late(spark, s, out))
    recs = distinct_records(spark, split_source[0])
    on_time = [r for r in recs if r["delivered_at"] - r["ended_at"] <= LATE]
    jobs = {}
    for r in on_time:
        jobs.setdefault((r["batch"], r["job_id"]), []).append(r)
    expected = []
    for (b, j), rs in jobs.items():
        last = max(rs, key=lambda r: r["attempt"])
        expected.append(
            (b, j, last["stage"], len(rs), sum(r["code"] == "004" for r in rs), last["attempt"], last["code"],
             last["ended_at"], last["return_value"], len(last["outputs"]) > 0)
        )
    assert sorted(tuple(r) for r in status) == sorted(expected)
    expected_late = sorted(
        (r["batch"], r["job_id"], r["attempt"], r["stage"], r["ended_at"], r["delivered_at"],
         int((r["delivered_at"] - r["ended_at"]).total_seconds()))
        for r in recs if r["delivered_at"] - r["ended_at"] > LATE
    )
    assert sorted(tuple(r) for r in late) == expected_late


def test_current_state_applies_stream_entries(spark, data_dir, split_source):
    tables = os.path.join(data_dir, "sf0.01")
    table = split_source[0]
    out = tempfile.mkdtemp(prefix="out-")
    src = tempfile.mkdtemp(prefix="src-")
    shutil.copy(table, os.path.join(src, "all.parquet"))
    entries = SP.run_harvest(spark, tables, A.read_attempts(spark, src, spark.read.parquet(table).schema), out).collect()
    state = {(r["article_id"], r["stage"], r["tag"]): tuple(r) for r in SP.current_stage_state(spark, tables, out).collect()}
    base_rows = load_stage_state(read_table(spark, tables, "article_catalog")).collect()
    base = {(r["article_id"], r["stage"], r["tag"]): tuple(r) for r in base_rows}
    set_keys = {(r["article_id"], r["stage"], r["tag"]) for r in entries}
    assert entries and set(state) == set(base) | set_keys
    for r in entries:
        assert state[(r["article_id"], r["stage"], r["tag"])] == tuple(r)
    assert all(state[k] == v for k, v in base.items() if k not in set_keys)


@given(st.lists(st.integers(-3, 12)))
def test_ranges_hold_the_numbers_added(numbers):
    bounds, seen = [], set()
    for number in numbers:
        assert A.add_number(bounds, number) == (number not in seen)
        seen.add(number)
        assert [n for a, b in zip(bounds[::2], bounds[1::2], strict=True) for n in range(a, b)] == sorted(seen)
        assert all(a < b for a, b in zip(bounds, bounds[1:], strict=False))


def test_change_log_merges_when_read_and_a_replay_changes_nothing(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), merge_every=3)
    assert log.read() is None
    written = [[("a", 1), ("b", 2)], [("a", 3)], [], [("c", 4), ("c", 5)], [("b", 6)]]
    total = Counter()
    for batch_id, rows in enumerate(written):
        for k, n in rows:
            total[k] += n
        changes = spark.createDataFrame(rows, "k string, n long")
        for _ in range(2):
            log.add(changes, batch_id)
            assert {r.k: r.n for r in log.read().collect()} == total
    assert log.versions("merged") == [2]
    assert spark.read.parquet(f"{tmp_path}/changes/v=4").count() == 1


def test_totals_and_status_do_not_depend_on_the_order_of_deliveries(spark, data_dir, split_source):
    tables = os.path.join(data_dir, "sf0.01")
    table, first, second = split_source
    forwards = [run_twice(spark, split_source, run) for run in (lambda s, o: SP.run_totals(spark, tables, s, o), lambda s, o: SP.run_status(spark, s, o))]
    # The older file is delivered last, and once more in full.
    src, outs = tempfile.mkdtemp(prefix="src-"), [tempfile.mkdtemp(prefix="out-") for _ in range(2)]
    for name, part in (("a", second), ("b", first), ("c", table)):
        shutil.copy(part, os.path.join(src, f"{name}.parquet"))
        stream = A.read_attempts(spark, src, spark.read.parquet(table).schema, files_per_trigger=1)
        backwards = [SP.run_totals(spark, tables, stream, outs[0]).collect(), SP.run_status(spark, stream, outs[1]).collect()]
    assert [sorted(rows) for rows in backwards] == [sorted(rows) for rows in forwards]
