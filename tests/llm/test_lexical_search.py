"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

from corpusflow.llm import lexical_search as module
from corpusflow.llm.lexical_search import ranked_documents


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_hand(docs, items, best=10):
    split = [(i, words(t)) for i, t in docs if words(t)]
    n_docs, n_words = len(split), sum(len(w) for _, w in split)
    out = []
    for item, text in items:
        scored = []
        for i, own in split:
            m, score = 10 + 90 * len(own) * n_docs // n_words, 0
            for w in set(words(text)) & set(own):
                df, tf = sum(w in o for _, o in split), own.count(w)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scored)[:best])]
    return sorted(out, key=repr)


def test_matches_scoring_everything(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c3", "été", "É", "x_y", "don't", "zz", "q", "w", "common"]
    prose = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    docs = [(k, prose(rng.choice([1, 3, 20, 60]))) for k in range(150)]
    docs += [(200 + k, "zz common zz") for k in range(40)] + [(5, "zz common zz"), (None, "zz"), (300, None), (301, ""), (302, "... !"), (303, "a " * 50000 + "rare")]
    items = [(k, prose(6)) for k in range(9)] + [(20, None), (21, "?"), (22, "unseen"), (23, "zz ZZ"), (None, "rare q"), (24, "common"), (24, "common")]
    table = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, score int").repartition(3)
    wanted = spark.createDataFrame([(i, t, "") for i, t in items], "item_id long, text string, rank string")
    for size in (module.BLOCK_ITEMS, 5):
        monkeypatch.setattr(module, "BLOCK_ITEMS", size)
        assert sorted((tuple(r) for r in ranked_documents(table, wanted).collect()), key=repr) == by_hand(docs, items)
    for none in (ranked_documents(table, wanted.limit(0)), ranked_documents(table.limit(0), wanted)):
        assert none.columns == ["item_id", "rank", "doc_id", "score"] and none.collect() == []
