"""Global numbering and forward fill across range partitions, against plain Python.

The keyed rows are random and made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpusflow.functions.ordering import with_last_marked, with_positions, with_running_offset


def make_rows(n: int = 500, seed: int = 7):
    rng = random.Random(seed)
    return [(f"k{rng.randrange(40):03d}", i, rng.randrange(4), rng.random() < 0.03) for i in rng.sample(range(5000), n)]


def test_positions_offsets_and_fill_match_python(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "key string, pos int, w int, mark boolean").repartition(13)
    ordered = sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3]))
    assert len(ordered) == len(rows)

    got = with_positions(df, ["key", "pos", "w", "mark"], "rank").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, len(rows) + 1))
    rank = {(r["key"], r["pos"], r["w"], r["mark"]): r["rank"] for r in got}
    assert [rank[r] for r in ordered] == list(range(1, len(rows) + 1))

    offs = {(r["key"], r["pos"], r["w"], r["mark"]): r["offset"] for r in with_running_offset(df, ["key", "pos", "w", "mark"], F.col("w")).collect()}
    running = 0
    for r in ordered:
        assert offs[r] == running
        running += r[2]

    value = F.when(F.col("mark"), F.concat_ws(":", "key", F.col("pos").cast("string")))
    filled = {(r["key"], r["pos"], r["w"], r["mark"]): r["last"] for r in with_last_marked(df, ["key", "pos", "w", "mark"], value, "last").collect()}
    last = None
    for r in ordered:
        if r[3]:
            last = f"{r[0]}:{r[1]}"
        assert filled[r] == last
