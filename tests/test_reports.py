"""Approximate percentiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from corpusflow.functions.paths import stage_of
from corpusflow.plans import harvest as HP
from corpusflow.plans import reports as RP


def test_percentiles_within_one_percent_of_rank(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    reports = HP.job_reports(spark, tables).select(stage_of(F.col("batch")).alias("stage"), "run_time", "mem_mb").collect()
    got = {(r["stage"], r["metric"]): r for r in RP.resource_percentiles(spark, tables).collect()}
    for metric in ("run_time", "mem_mb"):
        by_stage = {}
        for r in reports:
            if r[metric] is not None:
                by_stage.setdefault(r["stage"], []).append(r[metric])
        for stage, values in by_stage.items():
            values.sort()
            n = len(values)
            row = got[(stage, metric)]
            assert row["n"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                exact_rank = math.ceil(q * n)
                allowed = {values[k - 1] for k in range(1, n + 1) if abs(k - exact_rank) <= 0.01 * n}
                assert row[col] in allowed, (stage, metric, col)
