"""Stages of the training-data pipeline over repeated rows and rows without an id."""

from __future__ import annotations

import random

from corpus_pipeline import one_of_similar, unrepeated_text


def made_up_text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(150))


def test_one_row_of_each_group_keeps_its_text(spark):
    a, b, c, d, e = map(made_up_text, range(5))
    # The last text of id 2 is a copy of another document, the first is not.
    ids_and_texts = [(1, a), (1, a), (1, a), (None, b), (2, b + " end"), (None, c), (None, c), (2, d), (3, e), (2, e), (4, None), (4, None), (None, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in ids_and_texts], "doc_id long, text string, n_chars long").repartition(3)
    kept = one_of_similar(spark, docs, "")
    expected = sorted([(1, a), (2, b + " end"), (None, c), (2, d), (2, e), (4, None), (4, None), (None, "")], key=repr)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == expected
    assert sorted(((r.doc_id, r.text) for r in unrepeated_text(spark, kept, "").collect()), key=repr) == expected


def test_passage_of_over_fifty_words_goes_from_both_documents(spark):
    rng = random.Random(9)
    # Made-up words of four to six letters.
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(4, 6))) for _ in range(n))
    passage = words(55)
    parts = [(f"{words(90)} {k}", f"{k} {words(90)}") for k in range(2)]
    docs = spark.createDataFrame([(k, a + passage + b, 0) for k, (a, b) in enumerate(parts)], "doc_id long, text string, n_chars long")
    assert 300 < len(passage) < 400
    assert {r.doc_id: r.text for r in unrepeated_text(spark, docs, "").collect()} == {k: a + b for k, (a, b) in enumerate(parts)}
