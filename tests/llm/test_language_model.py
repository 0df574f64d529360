"""Both models against plain Python, and the context model by its laws."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpusflow.llm import language_model as module
from corpusflow.llm.language_model import with_scores


def made_up(seed, n):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    return [rng.choice([" ", "\n", "\x0b "]).join(rng.choice(vocabulary).title() for _ in range(rng.randint(0, 200))) for _ in range(n)]


def words(text):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()


def test_word_model_and_context_model(spark):
    texts = [None, "", "a", "zzz qqq", *made_up(1, 80), "unknown words 日本語 " * 200]
    texts += texts[4:14]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    got = {r.doc_id: r for r in with_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    counts = Counter(w for k, t in enumerate(texts) if k % 3 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for k, t in enumerate(texts):
        tokens = [*words(t), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9) and got[k].score < 0
    held = [k for k in range(4, 84) if k % 3 == 0]
    shuffled = ["".join(random.Random(k).sample(texts[k], len(texts[k]))) for k in held]
    both = spark.createDataFrame([(3 * i, t) for i, t in enumerate([texts[k] for k in held] + shuffled)] + [(3 * i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in with_scores(both, F.col("doc_id") % 3 != 0).collect()}
    assert all(rows[3 * i] > rows[3 * (i + len(held))] for i in range(len(held)) if len(texts[held[i]]) > 60)


def test_probabilities_of_all_next_bytes_add_up(spark):
    alphabet = [chr(c) for c in range(128)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["ab" * 40, "abc", *alphabet, ""])], "doc_id long, text string")
    rows = {r.text: r.score for r in with_scores(docs, F.col("doc_id") < 2).collect()}
    assert sum(10 ** rows[c] for c in [*alphabet, ""]) <= 1.0001 + 26 * 10 ** max(rows[c] for c in "defg")


def test_no_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = with_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0) and math.isclose(row.score, 3 * math.log10(1 / 256), rel_tol=1e-5)
    assert with_scores(docs.limit(0), F.lit(True)).count() == 0


def context_scores(texts, train):
    """log10 probability of each text under all contexts of up to four bytes in the training texts."""
    framed = [b"\xff" * 4 + bytes(c + 32 if 65 <= c <= 90 else c for c in (t or "").encode()) + b"\xff" for t in texts]
    contexts = defaultdict(Counter)
    for t in (t for t, used in zip(framed, train, strict=True) if used):
        for i in range(4, len(t)):
            for k in range(5):
                contexts[t[i - k : i]][t[i]] += 1
    known = {b"": None}

    def chances(context):
        if known.get(context) is None:
            before = chances(context[1:]) if context else [1 / 256] * 256
            seen = contexts.get(context)
            if seen:
                total, left = sum(seen.values()) + len(seen), sum(p for b, p in enumerate(before) if b not in seen)
                before = [seen[b] / total if b in seen else p * len(seen) / total / left for b, p in enumerate(before)]
            known[context] = before
        return known[context]

    return [sum(math.log10(chances(t[i - 4 : i])[t[i]]) for i in range(4, len(t))) for t in framed]


@pytest.mark.parametrize("share", [module.GRAM_SHARE, 1 / 500])
def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch, share):
    monkeypatch.setattr(module, "GRAM_SHARE", share)
    texts = [None, "", "never seen: 日本語", *made_up(2, 100)]
    train = [k % 4 != 0 for k in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in with_scores(docs, F.col("doc_id") % 4 != 0).collect()}
    for k, expected in enumerate(context_scores(texts, train)):
        assert math.isclose(got[k], expected, rel_tol=1e-6)
