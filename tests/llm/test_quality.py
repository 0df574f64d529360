"""Rule statistics against plain counting, and accuracy on texts that calibration has not seen."""

from __future__ import annotations

import random
import re

from corpusflow.llm.quality import with_quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(i, i + 3)}
    lines = text.split("\n")
    duplicates = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_counts_and_held_out_accuracy(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 9)))
    rows = [(None, None), (None, ""), (None, "a b c a b c a"), (None, " \n\n x\n x\nx\nx \x0b")]
    for _ in range(600):
        good = rng.random() < 0.8
        mark = "" if good else rng.choice(["###", " |", "$$"])
        rows.append((int(good), "\n".join(" ".join(word() + mark for _ in range(12)) for _ in range(rng.randint(5, 12)))))
    docs = spark.createDataFrame([(k, t, "x") for k, (_, t) in enumerate(rows)], "doc_id long, text string, kept string").repartition(3)
    labels = spark.createDataFrame([(k, q) for k, (q, _) in enumerate(rows) if q is not None and k % 2], "doc_id long, quality int")
    got = {r.doc_id: r for r in with_quality(docs, labels).collect()}
    for k, (_, t) in enumerate(rows):
        r, expected = got[k], by_hand(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) and not (r.base_failed and r.kept)
    unseen = [(q, got[k].kept) for k, (q, _) in enumerate(rows) if q is not None and k % 2 == 0]
    assert sum(kept for q, kept in unseen if q) >= 0.97 * sum(q for q, _ in unseen)
    assert sum(kept for q, kept in unseen if not q) <= 0.05 * sum(1 - q for q, _ in unseen)
    assert all(r.kept != r.base_failed for r in with_quality(docs, labels.limit(0)).collect())
