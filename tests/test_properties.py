"""Properties: partition-independent results, banded overlap equals brute force, and plan shape."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpusflow.operators import layout as L
from corpusflow.plans import catalog, harvest, layout, reports, text

KEY = ["batch", "job_id", "page_label", "path", "line_no"]


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    queries = [layout.layout_analysis, text.split_sentences, catalog.number_jobs, harvest.job_reports]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [collect_sorted(q(spark, tables)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results["3"] == results["17"]


line = st.tuples(st.integers(0, 3), st.integers(-50, 900), st.integers(-60, 400))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_banded_overlap_equals_all_pairs(spark, lines):
    rows = [("b", "job000001", f"{page:04d}.bmp", "p", i + 1, y0, y0 + h) for i, (page, y0, h) in enumerate(lines)]
    df = spark.createDataFrame(rows, "batch string, job_id string, page_label string, path string, line_no int, y0 int, y1 int")
    kept = {r["line_no"] for r in L.drop_overlapping_lines(df).collect()}
    expected = set()
    for a in rows:
        hit = any(
            b is not a and b[2] == a[2] and 2 * (min(a[6], b[6]) - max(a[5], b[5])) > max(a[6] - a[5], b[6] - b[5])
            for b in rows
        )
        if not hit:
            expected.add(a[4])
    assert kept == expected


def test_plans_have_no_cartesian_joins_and_python_only_in_plugins(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    queries = [
        harvest.journal_run_report, harvest.job_reports, harvest.harvest_status, harvest.compound_outcome,
        catalog.stage_backlog, catalog.missing_sources, catalog.catalog_checks, catalog.export_journal,
        layout.word_boxes, layout.followed_lines, text.page_word_stats, text.vocabulary_size_by_journal,
        reports.batch_turnaround, reports.stale_jobs, reports.daily_throughput,
    ]
    for q in queries:
        plan = q(spark, tables)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert bad not in plan, (q.__name__, bad)
