"""Components of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from corpusflow.llm import near_duplicates as module
from corpusflow.llm.near_duplicates import near_duplicates


def by_all_pairs(texts, words, percent):
    sets = []
    for t in texts:
        w = bytes(c + 32 if 65 <= c <= 90 else c for c in (t or "").encode()).split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n ", "a", "A", "a b", "a b c d", "A\tb c  D", "a b c d e"]
    for _ in range(60):
        body = [word() for _ in range(rng.randint(3, 120))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(body)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + texts[4:20]


@pytest.mark.parametrize(("seed", "words", "percent", "block"), [(1, 4, 85, 1024), (2, 5, 80, 1024), (3, 4, 85, 3), (4, 3, 50, 10)])
def test_matches_all_pairs(spark, monkeypatch, seed, words, percent, block):
    monkeypatch.setattr(module, "GROUP_TEXTS", block)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=words, percent=percent).collect()}
    assert [rows[k] for k in range(len(texts))] == by_all_pairs(texts, words, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x y z q w", 1), (None, "x y z q w", 2), (5, "x y z q w", 3), (6, None, 4), (6, None, 4)], "doc_id long, text string, root int")
    got = near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got.collect()) == [(0, 1, 5), (0, 1, 5), (5, 1, 5), (6, 0, 6), (6, 0, 6)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_phrases_shared_by_chance_do_not_group_texts(spark, monkeypatch):
    grouped = []

    def counted(links, scratch):
        found = components(links, scratch)
        grouped.append(found.count())
        return found

    components = module.components
    monkeypatch.setattr(module, "components", counted)
    rng = random.Random(5)
    phrases = [" ".join(str(rng.randrange(10**6)) for _ in range(8)) for _ in range(3000)] * 2
    rng.shuffle(phrases)
    # Every text has each of its 20 phrases in common with some other text, and one pair of texts is alike.
    texts = [" ".join(phrases[k : k + 20]) for k in range(0, len(phrases), 20)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert found == {k: k for k in range(300)} | {300: 7}
    assert 2 <= grouped[0] < 30


def test_the_result_is_read_without_the_texts(spark):
    docs = spark.createDataFrame([(k, f"a b c d e {k // 2}") for k in range(6)], "doc_id long, text string")
    found = near_duplicates(docs, words=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k // 2 * 2 for k in range(6)}
    assert "text" not in found._jdf.queryExecution().optimizedPlan().toString().replace("text_id", "")
