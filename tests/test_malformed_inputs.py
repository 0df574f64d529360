"""Malformed files become odd rows or no rows, never a failed job.

The contents below are made up for the test: fragments of layout lines, hOCR,
scheduler logs and token files glued together at random.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.operators import harvest as H
from corpusflow.operators import text as T
from corpusflow.plans.layout import LayoutJob
from corpusflow.sources.hocr import scan_pages
from corpusflow.sources.joblogs import log_events, scan_job_events
from corpusflow.sources.tokens import explode_tokens, scan_token_files, token_profile

BIG = "99999999999999999999"

LAYOUT_PIECES = [
    "<span class='ocr_line' id='line_1' title=\"bbox 10 20 300 60\">",
    f"<span class='ocr_line' id='x' title=\"bbox {BIG} -5 0 {BIG}\">",
    "<span class='ocr_cinfo' title=\"x_bboxes 1 2 3 4 -1 -1 -1 -1 5 6 7 \">",
    f"<span class='ocr_cinfo' title=\"x_bboxes {BIG} a b 1 2\">",
    "</span>", "<b>", "</i>", "<i>", "&amp;", "&#99999999;", "&zz;", "&", "<", ">", "ab c", "é", "\n", " ",
]
HOCR_PIECES = [
    "<div class='ocr_carea' id='b'>", "<p class='ocr_par'>", "<span class='ocr_line'>",
    "<span class='ocrx_word' title='bbox 1 2 3 4'>", f"<span class='ocrx_word' title='bbox {BIG} 2'>",
    "<span class='ocrx_word'>", "</span>", "<em>", "</em>", "word-", "12", "&#0;", "&#xD800;", "&quot;", " ", "\n",
]
LOG_PIECES = [
    "000 (1.0.0) 02/24 10:00:00 Job submitted\n", "001 (1.0.0) 13/45 99:99:99 Job executing\n",
    "005 (1.0.0) 02/30 10:00:00 Job terminated.\n", "004 (x) 02/24 10:00:05\n", "\tDisk (KB) : 12 34\n",
    f"\tMemory (MB) : {BIG} 3\n", "...\n", "...", "garbage\n", "\n",
]
TOKEN_PIECES = [
    "1\tword\tNN\tO\tword\t_\t0\tSENT_1\t[p1l1t2r3b4],\n", f"x\ty\tz\tO\tw\tdep\t{BIG}\tSENT_x\t[p{BIG}l1t2r3b4]\n",
    "2\t\"\tNN\tO\t\"\tpunct\t1\tSENT_1\t[p1l1t2r3b4, p2l5t6r7b8],\n", "a\tb\n", "\t\t\t\t\t\t\t\t\n", "\n", "\r\n",
]

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def contents(pieces):
    return st.lists(st.lists(st.sampled_from(pieces), max_size=30).map("".join), min_size=1, max_size=4)


def frame(spark, texts, folder, name):
    rows = [(f"/home/runner/run_2015/runs/{folder}/job{i:06d}/{name}", t) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "path string, content string")


@SETTINGS
@given(contents(LAYOUT_PIECES))
def test_layout_scanner_survives(spark, texts):
    job = LayoutJob(frame(spark, texts, "submit_1_01Jan_cuneiform_out", "cuneiform-page-0001.bmp.html"))
    job.analysed_raw.select(F.size("runs")).collect()
    job.features.collect()


@SETTINGS
@given(contents(HOCR_PIECES))
def test_hocr_scanner_survives(spark, texts):
    p = T.drop_junk(scan_pages(frame(spark, texts, "submit_1_01Jan_out", "page-1.html")))
    p.select(T.sentences(T.tokenize(T.dehyphenate(F.col("kept")))).alias("s")).collect()


@SETTINGS
@given(contents(LOG_PIECES))
def test_log_scanner_survives(spark, texts):
    logs = frame(spark, texts, "submit_1_01Jan_out", "process.log")
    scan_job_events(logs).collect()
    H.job_reports(log_events(logs)).collect()
    H.attempt_runtimes(log_events(logs)).collect()


@SETTINGS
@given(contents(TOKEN_PIECES))
def test_token_reader_survives(spark, texts):
    files = scan_token_files(frame(spark, texts, "submit_1_01Jan_NLP_out_NLP", "input.text"))
    explode_tokens(files).collect()
    token_profile(files).collect()
