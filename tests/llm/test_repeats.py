"""Removal of repeated byte strings against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pandas as pd
import pytest

from corpusflow.llm.repeats import _cut, without_repeats
from corpusflow.llm.rows import RESULT_ROWS


def brute_force(texts: list[str | None], size: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(3, 30)) for _ in range(6)]
    texts: list[str | None] = [None, "", "a", "a" * 300, "ab" * 200, "ab" * 90 + "c" * 50]
    for _ in range(60):
        parts = [prose(rng.randint(0, 25)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    for _ in range(30):
        words = (rng.choice(texts[6:]) or "x").split(" ")
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + texts[5:12]


@pytest.mark.parametrize(("seed", "size"), [(1, 24), (2, 40), (3, 400)])
def test_matches_every_window_counted(spark, seed, size):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in without_repeats(docs, min_bytes=size).collect()}
    assert len(rows) == len(texts)
    expected = brute_force(texts, size)
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for _, r in sorted(rows.items())] == expected
    assert size == 400 or sum(e[1] for e in expected) > 1000


def test_long_text_is_cut_into_overlapping_parts(spark, monkeypatch):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(1500))
    long_text = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    long_text = long_text[: (1 << 19) - 700] + passage + long_text[(1 << 19) - 700 :]
    docs = spark.createDataFrame([(1, long_text), (2, "x" + passage + "y")], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeats(docs).drop("text", "kept").collect()}
    assert got == {1: (1500, 1), 2: (1500, 1)}


def test_odd_rows_and_clashing_columns(spark):
    long = "word " * 3 + "".join(chr(97 + i * i % 26) for i in range(450))
    rows = [(None, long, 7), (1, long, None), (1, long, 8), (2, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id int")
    got = without_repeats(docs)
    assert got.columns[:3] == ["doc_id", "text", "text_id"]
    assert sorted((r.text_id or 0, r.n_removed) for r in got.collect()) == [(0, len(long)), (7, len(long)), (8, len(long)), (9, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_results_of_a_batch_are_returned_in_parts(spark):
    texts = pd.Series([b"%d" % k for k in range(2 * RESULT_ROWS + 1)])
    none = pd.Series([None] * len(texts))
    parts = list(_cut(400).func(iter([(texts, none, none)])))
    assert [len(p) for p in parts] == [RESULT_ROWS, RESULT_ROWS, 1]
    assert [k for p in parts for k in p["kept"]] == list(texts)
