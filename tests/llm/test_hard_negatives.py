"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import hard_negatives as module
from corpusflow.llm.hard_negatives import first_in_windows, hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_hand(rows, every):
    usable = {}
    for i, label, vector, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    out = []
    for a in [i for i in usable if i % every == 0]:
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, (other, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(inside[:10])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_matches_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 16)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    near = lambda c: [x + spread * rng.gauss(0, 0.3) for x in c]
    rows = [(i, rng.randrange(3), near(rng.choice(centres)), "x") for i in range(300)]
    rows += [(7, 1, rows[7][2], "again"), (10, 0, rows[3][2], "again"), (None, 1, [0.1] * 6, None), (400, None, [0.1] * 6, None), (401, 1, None, None)]
    rows += [(410, 1, [0.1, None], None), (420, 1, [float("nan")] * 6, None), (430, 1, [float("inf")] * 6, None), (440, 1, [], None), (450, 2, [0.5, 0.5], None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 10)


def test_empty_table_and_single_rows(spark):
    for rows in ([], [(0, 1, [1.0], "")], [(0, 1, [1.0], ""), (1, 1, [1.0], "")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_leave_out_rows_but_no_result():
    rng = np.random.default_rng(2)
    centre = rng.integers(-100, 100, 8)
    anchors = centre + rng.integers(-1, 2, (20, 8))
    rows = rng.integers(-100, 100, (500, 8))
    parent, edge, depth = spanning_tree(anchors.astype(float))
    assert (parent == -1).sum() == 1 and depth.max() >= 1 and np.isfinite(edge[parent >= 0]).all()
    low, high = np.full((20, 1), 5000.0), np.full((20, 1), 20000.0)
    found = {}
    for a, _, r, scores in first_in_windows(anchors, rows, np.ones((20, 500), bool), low, high, 3):
        for one, row, score in zip(a, r, scores, strict=True):
            found.setdefault(int(one), []).append((-int(score), int(row)))
    exact = anchors @ rows.T
    for a in range(20):
        inside = sorted((-int(exact[a, r]), r) for r in range(500) if 5000 <= exact[a, r] <= 20000)
        assert found.get(a, []) == inside[:3]


def test_products_of_large_integers_are_exact():
    a, b = np.array([[1 << 40, 1], [3, 5]]), np.array([[1, 1 << 40], [2, 1]])
    assert module._products(a, b).tolist() == [[1 << 41, (1 << 41) + 1], [3 + (5 << 40), 11]]
