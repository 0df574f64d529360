"""Encoding against the tiktoken library, and round trips."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from corpusflow.llm import byte_pairs
from corpusflow.llm.byte_pairs import ChunkIds, decoded, merged, read_ranks, with_token_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(), special_tokens={})


def made_up_texts():
    rng = random.Random(6)
    texts = [None, "", " ", "  a", "it's 12  \n\n x\x85 　y\x1cz", "a" * 3000, "<|endoftext|>", "日本語🙂 é", "x" * 65, "aaab" * 40]
    for _ in range(300):
        texts.append("".join(chr(rng.choice([32, 32, 10, rng.randrange(33, 127), rng.randrange(97, 123), rng.randrange(97, 123), rng.randrange(160, 1000)])) for _ in range(rng.randrange(120))))
    return texts + texts[:20]


def test_matches_the_library_and_decodes(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "FREQUENT_WORDS", 50)
    texts, encoding = made_up_texts(), library()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    out = with_token_ids(docs).withColumn("back", decoded(spark, F.col("token_ids")))
    rows = {r.doc_id: r for r in out.collect()}
    for k, t in enumerate(texts):
        assert np.frombuffer(rows[k].token_ids, "<u4").tolist() == encoding.encode_ordinary(t or ""), t
        assert rows[k].n_tokens == len(rows[k].token_ids) // 4 and bytes(rows[k].back) == (t or "").encode()
    assert with_token_ids(docs.limit(0)).count() == 0


def test_long_words_merge_like_short_ones():
    rng, encoding, ranks = random.Random(7), library(), read_ranks()
    for length in (1, 2, 3, 10, 64, 65, 500, 20_000):
        word = "".join(rng.choice("abehint") for _ in range(length))
        assert merged(word.encode(), ranks) == encoding.encode_ordinary(word)


def test_frequent_words_are_held_once():
    words = {f" word{k}": k.to_bytes(4, "little") for k in range(50_000)}
    chunks = [f" word{k}" for k in range(50_000)]
    ids = ChunkIds(words, {bytes([k]): k for k in range(256)})
    tracemalloc.start()
    assert all(ids[c] == words[c] for c in chunks)
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 100_000
