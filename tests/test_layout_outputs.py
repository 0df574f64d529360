"""The layout job's written outputs and its funnel agree with the individual steps."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from corpusflow.plans import layout as LP
from corpusflow.sinks.stage_output import read_job_files, write_job_files
from corpusflow.sources.tables import read_table


def test_fonts_text_per_job_reads_back_in_seq_order(spark, data_dir):
    job = LP.LayoutJob(read_table(spark, os.path.join(data_dir, "sf0.01"), "cuneiform_pages"))
    out = tempfile.mkdtemp(prefix="layout-")
    written = LP.run_layout(job, out)
    rows = written.collect()
    by_job = {}
    for r in rows:
        by_job.setdefault((r["batch"], r["job_id"]), []).append(r)
    assert by_job
    for (batch, job_id), feats in by_job.items():
        feats.sort(key=lambda r: r["seq"])
        assert [r["seq"] for r in feats] == list(range(1, len(feats) + 1))
        files = glob.glob(os.path.join(out, "fonts", f"batch={batch}", f"job_id={job_id}", "*"))
        assert [os.path.basename(f) for f in files] == ["fonts.text"]
        with open(files[0], encoding="utf-8") as fh:
            lines = fh.read().split("\n")
        assert lines[-1] == ""
        back = [ln.split("\t", 6) for ln in lines[:-1]]
        expected = [[r["kind"], r["page_label"], str(r["x0"]), str(r["y0"]), str(r["x1"]), str(r["y1"]), r["text"]] for r in feats]
        assert back == expected
    read = sorted(tuple(r) for r in read_job_files(spark, os.path.join(out, "fonts")).collect())
    assert read == sorted((r["batch"], r["job_id"], r["kind"], r["page_label"], r["x0"], r["y0"], r["x1"], r["y1"], r["text"]) for r in rows)


def test_line_breaks_inside_text_survive_the_file(spark):
    # Made-up texts with line breaks and with text that looks like their references.
    texts = ["a\nb", "c\r\nd", "e&#10;f", "g&amp;#10;h", "i\tj", "k & l"]
    rows = spark.createDataFrame(
        [("b:1", "job000001", n, "JUSTWORD", "0001", 1, 2, 3, 4, t) for n, t in enumerate(texts, 1)],
        "batch string, job_id string, seq int, kind string, page_label string, x0 int, y0 int, x1 int, y1 int, text string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="breaks-"), "fonts")
    write_job_files(rows, out)
    assert sorted(r["text"] for r in read_job_files(spark, out).collect()) == sorted(texts)
    assert {r["batch"] for r in read_job_files(spark, out).collect()} == {"b:1"}


def test_funnel_counts_match_steps(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    funnel = {(r["batch"], r["job_id"]): r for r in LP.layout_line_funnel(spark, tables).collect()}

    def counts(df):
        return {(r["batch"], r["job_id"]): r["count"] for r in df.groupBy("batch", "job_id").count().collect()}

    raw = counts(LP.scan_layout_lines(spark, tables))
    kept = counts(LP.drop_running_headers(spark, tables))
    feats = LP.layout_analysis(spark, tables)
    words = counts(feats.where(F.col("kind") == "JUSTWORD"))
    for key, r in funnel.items():
        assert r["raw_lines"] == raw.get(key, 0)
        assert r["after_headers"] == kept.get(key, 0)
        assert r["words"] == words.get(key, 0)
        assert r["raw_lines"] >= r["after_overlap"] >= r["after_headers"]
    assert set(raw) <= set(funnel)


def test_token_files_round_trip(spark, data_dir):
    from corpusflow.sinks.stage_output import write_token_files
    from corpusflow.sources.tokens import explode_tokens, file_tokens, scan_token_files

    tokens = explode_tokens(scan_token_files(read_table(spark, os.path.join(data_dir, "sf0.01"), "token_files")))
    out = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    write_token_files(tokens, out)
    back = spark.read.text(out, wholetext=True).select("batch", "job_id", file_tokens(F.col("value")).alias("tokens"))
    assert back.count() == tokens.select("batch", "job_id").distinct().count()
    assert sorted(tuple(r) for r in explode_tokens(back).collect()) == sorted(tuple(r) for r in tokens.collect())
    files = glob.glob(os.path.join(out, "batch=*", "job_id=*", "input.text"))
    assert len(files) == tokens.select("batch", "job_id").distinct().count()
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert "\n\n" in text and text.endswith("\n\n")
