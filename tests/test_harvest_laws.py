"""Merge laws of the harvest on made-up state, ledger and totals rows.

Every article id, path and counter below is made up for the test.
"""

from __future__ import annotations

import os

from corpusflow.operators import state as S
from corpusflow.plans import harvest as HP

STATE_DDL = "article_id string, stage string, tag string, harvested boolean, success boolean, files array<string>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_twice_equals_once_and_never_creates_articles(spark):
    current = spark.createDataFrame(
        [("a1", "ocr", "run_2015", False, None, []), ("a1", "nlp", "run_2015", True, True, ["x"]), ("a2", "ocr", "run_2014", True, False, [])],
        STATE_DDL,
    )
    updates = spark.createDataFrame(
        [("a1", "ocr", "run_2015", True, True, ["p1", "p2"]), ("a2", "ocr", "run_2015", True, False, []), ("zz", "ocr", "run_2015", True, True, [])],
        STATE_DDL,
    )
    articles = spark.createDataFrame([("a1",), ("a2",)], "article_id string")
    once = S.upsert_stage_state(current, updates, articles)
    twice = S.upsert_stage_state(once, updates, articles)
    assert rows(once) == rows(twice)
    got = {(r["article_id"], r["stage"], r["tag"]): r for r in once.collect()}
    assert ("zz", "ocr", "run_2015") not in got
    assert got[("a1", "ocr", "run_2015")]["files"] == ["p1", "p2"]
    assert got[("a1", "nlp", "run_2015")]["files"] == ["x"]
    assert len(got) == 4


def test_latest_update_wins_and_nulls_lose(spark):
    import datetime as dt

    ups = spark.createDataFrame(
        [
            ("a1", "ocr", "b1", "job000001", None, "first"),
            ("a1", "ocr", "b2", "job000001", dt.datetime(2015, 3, 1), "second"),
            ("a1", "ocr", "b1", "job000009", dt.datetime(2015, 3, 1), "third"),
        ],
        "article_id string, stage string, batch string, job_id string, term_time timestamp_ntz, v string",
    )
    best = S.latest_per_key(ups, ["article_id", "stage"], ["term_time", "batch", "job_id"]).first()
    assert best["v"] == "second"


def test_stored_plus_delta_equals_all_at_once(spark):
    jobs = spark.createDataFrame(
        [("ocr", "run_2015", "J", True, 10), ("ocr", "run_2015", "J", False, 5), ("nlp", "run_2015", "K", True, 7), ("ocr", "run_2015", "J", True, None)],
        "stage string, tag string, pubname string, success boolean, run_time bigint",
    )
    first, second = jobs.limit(2), jobs.subtract(jobs.limit(2))
    summed = S.accumulate_totals(S.journal_counters(first, S.TOTALS_KEY), S.journal_counters(second, S.TOTALS_KEY))
    assert rows(summed) == rows(S.journal_counters(jobs, S.TOTALS_KEY))


def test_ledger_successes_are_never_examined_and_preview_writes_nothing(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    examined = {(r["batch"], r["job_id"]) for r in HP.harvest_recent_batches(spark, tables).collect()}
    ledger = spark.read.parquet(os.path.join(tables, "harvest_ledger.parquet"))
    done = {(r["batch"], r["job_id"]) for r in ledger.where("success").collect()}
    assert examined and not (examined & done)
    root = spark.conf.get("spark.corpusflow.work.dir")
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}
    before = files()
    HP.preview_harvest(spark, tables).collect()
    assert files() == before
