"""Tables written in folders keep every name as it was."""

from __future__ import annotations

from corpusflow.plans.layout import FEATURE_COLUMNS
from corpusflow.sinks.stage_state import read_stage_state, write_stage_state
from corpusflow.sources.catalog import STATE_SCHEMA


def test_any_tag_survives(spark, tmp_path):
    rows = [("a", "ocr", tag, True, None, ["f"]) for tag in ("", "007", " ", "a/b=c", None)]
    write_stage_state(spark.createDataFrame(rows, STATE_SCHEMA), str(tmp_path / "state"))
    assert sorted(map(repr, map(tuple, read_stage_state(spark, str(tmp_path / "state")).collect()))) == sorted(map(repr, rows))


def test_a_batch_named_by_digits_stays_a_string(spark, tmp_path, monkeypatch):
    from corpusflow.plans import layout

    monkeypatch.setattr(layout, "write_job_files", lambda *_: None)
    features = spark.createDataFrame([("007", "job000001", 1, "JUSTWORD", "p", 0, 0, 1, 1, "x")], ", ".join(f"{c} {'int' if c in ('seq', 'x0', 'y0', 'x1', 'y1') else 'string'}" for c in FEATURE_COLUMNS))

    class Job:
        rejects = features

    Job.features = features
    assert layout.run_layout(Job, str(tmp_path / "out")).first().batch == "007"
