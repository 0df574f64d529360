"""The command-line runner lists jobs and runs one into Parquet."""

from __future__ import annotations

import os
import tempfile

from corpusflow.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"journal_run_report", "layout_analysis", "stream_harvest", "recognize_corpus"} <= listed
    assert listed == set(jobs())


def test_runs_one_job_into_parquet(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    main(["job_reports", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_harvest_continues_from_its_store(spark, data_dir, tmp_path):
    tables, store = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    main(["harvest", tables, "--store", store, "--until", "2015-03-01", "--out", str(tmp_path / "first")])
    main(["harvest", tables, "--store", store, "--until", "2015-04-03", "--out", str(tmp_path / "second")])
    first, second = (spark.read.parquet(str(tmp_path / n)).selectExpr("min(as_of)", "max(as_of)").first() for n in ("first", "second"))
    assert first[1].isoformat()[:10] <= "2015-03-01" < second[0].isoformat()[:10]


def test_campaign_takes_options(spark, data_dir, tmp_path):
    out = str(tmp_path / "jobs")
    main(["campaign", os.path.join(data_dir, "sf0.001"), "--tag", "run_2016", "--stages", "ocr", "--limit", "7", "--day", "2016-01-05", "--out", out])
    batches = {r.batch: r["count"] for r in spark.read.parquet(out).groupBy("batch").count().collect()}
    assert max(batches.values()) == 7 and all("05Jan" in b for b in batches)
