"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import re

from tokenizers import Tokenizer

from corpusflow.llm import token_counts
from corpusflow.llm.names import SPACE, characters
from corpusflow.llm.token_counts import PieceCounts, Transducer, with_token_counts, word_pattern


def test_matches_the_library(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "Σίσυφος ΟΔΟΣ", "İstanbul", "a<|endoftext|>b<|startoftext|>", "x" * 5000, "it's we'll 'S ²①", "日本語 🙂\x00\x1c\x85"]
    texts += ["word " * 40_000, "é" * 10]
    for _ in range(400):
        texts.append("".join(chr(rng.choice([32, rng.randrange(32, 127), rng.randrange(97, 123), rng.randrange(160, 900)])) for _ in range(rng.randrange(90))))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_bytes string").repartition(3)
    rows = {r.doc_id: r for r in with_token_counts(docs).collect()}
    assert [rows[k].n_tokens for k in range(len(texts))] == expected
    assert all(rows[k].n_bytes == len((t or "").encode()) and rows[k].over_limit == (expected[k] > 2048) for k, t in enumerate(texts))
    assert with_token_counts(docs.limit(0)).count() == 0


def made_up_pieces():
    rng = random.Random(9)
    common = "ab'sdrevm19!-\x00\x1c\x7fé²Ж①日€𝔸🙂𝟙"
    return ["".join(rng.choice(common) for _ in range(rng.randrange(1, 12))) for _ in range(20_000)]


def test_words_are_runs_of_letters_or_others_and_single_numbers():
    letter, number = characters("L"), characters("N")
    plain = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{SPACE}{letter}{number}]+")
    every = " ".join(before + chr(c) for before in ("", "a", "!", "1") for c in range(0x3100))
    for text in [every, " ".join(made_up_pieces())]:
        assert word_pattern().findall(text) == plain.findall(text)


def test_repeated_pieces_are_read_once(monkeypatch):
    read = []

    class Bytes(Transducer):
        def count(self, word):
            read.append(word)
            return len(word)

    known = PieceCounts(Bytes([("a", "b")], "</w>"))
    assert [known[p] for p in ["it's,", "it's,", "it", "x" * 40, "x" * 40]] == [5, 5, 2, 40, 40]
    assert read == [b"it", b"'s", b",", b"x" * 40]
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", len(known))
    assert [known["new"], known["new"]] == [3, 3] and "new" not in known
    assert known["1" * 50] == 50 and "1" * 50 not in known
