"""Continued harvests against a plain simulation of one run after the other."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import duck, normalized

from corpusflow.plans import harvest
from corpusflow.plans.campaign_harvest import FIRST_DAY, LAST_DAY, harvest_days
from corpusflow.sinks.versions import VersionedStore
from corpusflow.sources.catalog import load_stage_state


def simulated(tables):
    """Each day's counts, and the final ledger and number of harvested entries, one day after the other."""
    con = duck(tables)
    rows = lambda sql: con.execute(sql).fetchall()
    matched = {(b, j): a for b, j, _, _, a, _ in rows(harvest.MATCH_JOBS_SQL)}
    run_time = {(r[0], r[1]): r[6] for r in rows(harvest.JOB_REPORTS_SQL)}
    success = {(b, j): ok for b, j, _, ok in rows(harvest.JOB_OUTCOME_SQL)}
    logged = {(p.split("/")[5], p.split("/")[6]) for (p,) in rows("SELECT path FROM job_logs") if p.split("/")[3] == harvest.TAG}
    folder = lambda b: b + ("_out_NLP" if "NLP" in b else "_out_FontType" if "FontType" in b else "_out")
    stage = lambda b: next((s for mark, s in (("NLP", "nlp"), ("FontType", "fonttype"), ("cuneiform", "cuneiform")) if mark in b), "ocr")
    newest = {}
    for tag, batch, own, _, _, _, modified, _ in rows(harvest.SCAN_JOB_OUTPUTS_SQL):
        if tag == harvest.TAG:
            newest[batch, own] = max(newest.get((batch, own), modified), modified)
    done = set()
    for name in ("ocr", "nlp", "cuneiform", "fonttype"):
        done |= {(a, name) for (a,) in rows(f"SELECT article_id FROM article_catalog WHERE {name}_processing['{harvest.TAG}'].harvested")}
    ledger = {(b, j): ok for b, j, ok in rows("SELECT batch, job_id, success FROM harvest_ledger ORDER BY success")}
    days, day = [], dt.datetime.combine(FIRST_DAY, dt.time())
    while day.date() <= LAST_DAY:
        recent = {b for (b, _), at in newest.items() if day - dt.timedelta(days=2) <= at <= day}
        counts, stored = {}, []
        for (batch, job), article in matched.items():
            if batch not in recent or ledger.get((batch, job)):
                continue
            own = stage(batch)
            seconds = run_time.get((batch, job))
            status = 1 if article is None else 2 if (article, own) in done else 3 if (folder(batch), job) not in logged else 4 if seconds is None else 0
            count = counts.setdefault(own, [0] * 7)
            count[0] += 1
            count[1 + status] += 1
            if status == 0:
                count[6] += seconds
                stored.append((batch, job, article, own))
        for batch, job, article, own in stored:
            done.add((article, own))
            ledger[batch, job] = success[batch, job]
        days += [(day, own, *count) for own, count in counts.items()]
        day += dt.timedelta(days=1)
    return days, ledger, len(done)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_days_in_one_pass_equal_days_one_by_one(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    days, ledger, entries = simulated(tables)
    t = harvest.HarvestInputs(spark, tables)
    whole = VersionedStore(spark, tempfile.mkdtemp())
    assert normalized(harvest_days(t, whole, FIRST_DAY, LAST_DAY).collect()) == normalized(days)

    # Stopped after a day in between and continued later, from the stored tables.
    parts, stop = VersionedStore(spark, tempfile.mkdtemp()), dt.date(2015, 2, 25)
    rows = harvest_days(t, parts, FIRST_DAY, stop).collect() + harvest_days(t, parts, stop + dt.timedelta(days=1), LAST_DAY).collect()
    assert normalized(rows) == normalized(days)
    for store in (whole, parts):
        latest = store.latest()
        assert {(r.batch, r.job_id): r.success for r in store.read(latest, "ledger").orderBy("success").collect()} == ledger
        state = store.read(latest, "stage_state")
        assert state.where(f"tag = '{harvest.TAG}' and harvested").count() == entries
        assert state.where(f"tag != '{harvest.TAG}'").count() == load_stage_state(t.table("article_catalog")).where(f"tag != '{harvest.TAG}'").count()
    assert normalized(whole.read(whole.latest(), "totals").collect()) == normalized(parts.read(parts.latest(), "totals").collect())

    # The last day once more stores nothing new.
    before = parts.latest()
    assert sum(r.stored for r in harvest_days(t, parts, LAST_DAY, LAST_DAY).collect()) == 0
    after = parts.latest()
    assert after.number == before.number + 1 and all(after.tables[n] == before.tables[n] for n in ("ledger", "stage_state", "totals"))


def test_readers_see_complete_versions_only(spark):
    store = VersionedStore(spark, tempfile.mkdtemp())
    assert store.latest() is None
    first = store.commit(None, {"a": spark.range(3), "b": spark.range(2)}, {})
    spark.range(9).write.parquet(f"{store.path}/data/00000002-stopped/a")
    assert store.latest() == first
    second = store.commit(first, {"a": spark.range(5)}, {"day": "2015-01-01"})
    assert store.latest() == second and store.read(second, "a").count() == 5 and store.read(second, "b").count() == 2
    with pytest.raises(RuntimeError):
        store.commit(first, {"a": spark.range(1)}, {})
    assert store.latest() == second
