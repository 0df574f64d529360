"""Inputs at the edges: very long text, odd line ends, repeated runs and late deliveries, all made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.markup import MARKUP_PIECE_RE, decode_entities
from corpusflow.plans import plugins
from corpusflow.sinks import workspace
from corpusflow.sources.cuneiform import scan_layout_lines
from corpusflow.streaming.attempts import distinct_attempts


def test_long_text_is_parsed(spark):
    long = "x & y < z " * 6000
    row = spark.createDataFrame([(f"<i>{long}</i>&amp;",)], "t string").select(
        F.size(F.regexp_extract_all("t", F.lit(MARKUP_PIECE_RE), 0)).alias("n"), decode_entities(F.col("t")).alias("d")
    )
    got = row.first()
    assert got["n"] == 4 and got["d"] == f"<i>{long}</i>&"


def test_second_span_after_a_unicode_line_end_is_ignored(spark):
    span = "<span class='ocr_line' id='line_{0}' title=\"bbox 1 2 3 4\">a<span class='ocr_cinfo' title=\"x_bboxes 1 2 3 4 \"></span></span>"
    path = "/home/runner/run_2015/runs/submit_cuneiform_out/job000001/cuneiform-page-0001.bmp.html"
    pages = spark.createDataFrame([(path, span.format(1) + "\x85" + span.format(2) + "\n" + span.format(3))], "path string, content string")
    assert [r.line_id for r in scan_layout_lines(pages).collect()] == ["line_1", "line_3"]


def test_late_and_repeated_deliveries_keep_every_attempt(spark, tmp_path):
    days = ["2015-03-20", "2015-01-02", "2015-03-21", "2015-02-01", "2015-01-02"]
    for k, day in enumerate(days):
        rows = spark.createDataFrame([("b", f"job{k % 4}", 1, day)], "batch string, job_id string, attempt int, day string")
        rows.withColumn("delivered_at", F.to_timestamp_ntz("day")).write.parquet(str(tmp_path / "in" / str(k)))
    schema = spark.read.parquet(str(tmp_path / "in" / "0")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(tmp_path / "in"))
    query = distinct_attempts(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True)
    query.start(str(tmp_path / "out")).awaitTermination()
    assert sorted(r.job_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["job0", "job1", "job2", "job3"]


def test_second_delivery_to_the_same_folder_writes_nothing(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    spark.conf.set(workspace.DELIVERY_DIR_CONF, str(tmp_path))
    try:
        assert plugins.export_results(spark, tables).count() > 0
        assert plugins.export_results(spark, tables).count() == 0
    finally:
        spark.conf.unset(workspace.DELIVERY_DIR_CONF)


def test_work_root_needs_a_shared_folder_on_a_cluster():
    class Session:
        def __init__(self, **conf):
            self.conf, self.sparkContext = conf, self

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="share"):
        workspace.work_root(Session(**{"spark.master": "spark://host:7077"}))
    assert workspace.work_root(Session(**{workspace.WORK_DIR_CONF: "hdfs://x/y/"})) == "hdfs://x/y"


def test_scratch_tables_are_deleted(spark):
    with workspace.Scratch(spark, "test") as scratch:
        assert scratch.table(spark.range(3)).count() == 3 and os.path.isdir(scratch.path)
    assert not os.path.exists(scratch.path)
