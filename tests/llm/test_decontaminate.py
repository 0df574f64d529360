"""Benchmark passages against a search for every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

from corpusflow.llm import decontaminate as module
from corpusflow.llm.decontaminate import with_contamination


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))


def by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(10, len(w))
        for window in {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(name)
    names = ",".join(sorted(str(f) for f in found if f is not None))
    return len(own), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_matches_every_window_tried(spark, monkeypatch):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(["a", "b", "The", "é", "x1"]) for _ in range(n))
    items = [(k, prose(rng.choice([10, 14, 30]))) for k in range(12)] + [(20, "zq yq"), (3, "lone"), (21, None), (22, "..."), (None, "Null Id here"), (12, prose(12))]
    texts = [None, "", "...", "LONE", "zq, yq!", "null id HERE"]
    for _ in range(120):
        texts.append(rng.choice([" ", ", ", "\n"]).join([prose(rng.randrange(30)), rng.choice(items)[1] or "", prose(rng.randrange(20))]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, items int")
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = [by_hand(t, items) for t in texts]
    for size in (module.BLOCK_BYTES, 200):
        monkeypatch.setattr(module, "BLOCK_BYTES", size)
        rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in with_contamination(docs, table).collect()}
        assert [rows[k] for k in range(len(texts))] == expected
    assert not any(r.contaminated for r in with_contamination(docs, table.limit(0)).collect())
