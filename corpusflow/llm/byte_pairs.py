"""Byte-level BPE encoding and decoding with a file of ranked tokens.

A text is split into words, and a word is encoded by merging its bytes: as long as two
neighbouring parts together are a token, the pair with the lowest rank is merged first.
This is a fold over the byte array of the word, written with Spark's higher-order functions;
the ranks are a literal of the expression, dealt into small maps by checksum so that a
look-up does not search them all.

Words are encoded once, not once for each place where they stand: the most frequent distinct
words of the corpus are folded and their ids broadcast. The few that a text has besides, and
words too long for a fold, whose time grows with the square of their length, go through the
same merges with a queue of pairs. Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import let
from corpusflow.llm.names import SPACE, characters
from corpusflow.llm.rows import packed, slices, unpacked


@lru_cache
def word_pattern() -> re.Pattern[str]:
    """The words that are encoded separately."""
    letter, number = characters("L"), characters("N")
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


#: Text cut before each word between white space. No word of ``word_pattern`` crosses such a cut.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Chunks whose ids a task remembers, frequent words included, none longer than FOLDED_BYTES.
REMEMBERED_CHUNKS = 1 << 18


class ChunkIds(dict):
    """The ids of text chunks, computed when first asked for. A word is a chunk that is not split, so ``words`` are the first ones."""

    def __init__(self, words: dict[str, bytes], ranks: dict[bytes, int]):
        super().__init__(words)
        self.ranks, self.split = ranks, word_pattern().findall

    def __missing__(self, chunk: str) -> bytes:
        ids = b"".join([self.get(w) or np.array(merged(w.encode(), self.ranks), "<u4").tobytes() for w in self.split(chunk)])
        if len(self) < REMEMBERED_CHUNKS and len(chunk) <= FOLDED_BYTES:
            self[chunk] = ids
        return ids


#: Words whose ids are broadcast: the most frequent ones, none longer than FOLDED_BYTES.
FREQUENT_WORDS = 1 << 17
FOLDED_BYTES = 64
RANK_MAPS = 1 << 15


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def rank_literal(ranks: dict[bytes, int]) -> Column:
    """All ranks as an array of maps from hexadecimal token bytes, which the optimizer folds into one literal."""
    maps: list[dict[str, int]] = [{} for _ in range(RANK_MAPS)]
    for token, rank in ranks.items():
        maps[zlib.crc32(token) % RANK_MAPS][token.hex().upper()] = rank
    return F.from_json(F.lit(json.dumps(maps, separators=(",", ":"))), "array<map<string,int>>")


def folded(word: Column, ranks: Column) -> Column:
    """The token ids of a binary word as array<int>."""
    rank = lambda part: F.try_element_at(F.get(ranks, (F.crc32(part) % RANK_MAPS).cast("int")), F.hex(part))
    size = F.length(word)
    single = F.transform(F.sequence(F.lit(1), size), lambda k: F.substring(word, k, F.lit(1)))

    def merge(state: Column, _: Column) -> Column:
        """The leftmost pair of lowest rank merged; no change once no pair is a token."""
        parts = state["parts"]
        pairs = F.transform(F.sequence(F.lit(0), F.size(parts) - 2), lambda k: rank(F.concat(F.get(parts, k), F.get(parts, k + 1))))

        def at_lowest(found: Column) -> Column:
            place = F.array_position(found, F.array_min(found)).cast("int")
            joined = F.concat(
                F.slice(parts, F.lit(1), place - 1), F.array(F.concat(F.get(parts, place - 1), F.get(parts, place))), F.slice(parts, place + 2, F.size(parts))
            )
            stop = F.array_min(found).isNull()
            return F.when(stop, F.struct(parts.alias("parts"), F.lit(True).alias("done"))).otherwise(
                F.struct(joined.alias("parts"), (F.size(parts) <= 2).alias("done"))
            )

        return F.when(state["done"], state).otherwise(let(pairs, at_lowest))

    start = F.struct(single.alias("parts"), (size < 2).alias("done"))
    ids = F.aggregate(F.sequence(F.lit(1), size), start, merge, lambda s: F.transform(s["parts"], rank))
    return let(rank(word), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(ids))


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of a word, with a queue of pairs instead of a fold."""
    if word in ranks:
        return [ranks[word]]
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
    queue = [(ranks[word[k : k + 2]], k, k + 2) for k in range(len(word) - 1) if word[k : k + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if middle in (0, len(word)) or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
        for a, b in ((before[start], end), (start, ends[end] if end < len(word) else 0)):
            if a >= 0 and b and word[a:b] in ranks:
                heapq.heappush(queue, (ranks[word[a:b]], a, b))
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def _count_words(batches):
    """Words of the corpus with their counts, taken from text between ASCII white space."""
    words, counts = word_pattern(), Counter()

    def result():
        pieces = Counter()
        while counts:  # each table shrinks while the next one grows
            text, n = counts.popitem()
            for piece in words.findall(" " + text.decode(errors="replace")):
                pieces[piece] += n
        kept = ((p.encode(), n) for p, n in pieces.items() if n > 1)
        while part := list(islice(kept, 1 << 14)):
            yield pa.record_batch([pa.array([p for p, _ in part], pa.binary()), pa.array([n for _, n in part], pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(text.as_py().split())
            if len(counts) > 1 << 18:
                yield from result()
    yield from result()


def _frequent_ids(texts: DataFrame, ranks: Column) -> bytes:
    """The ids of the most frequent words, as an Arrow stream of (word, ids). Which words these are changes the speed, not the result."""
    counted = texts.mapInArrow(_count_words, "word binary, n long").where(F.length("word") <= FOLDED_BYTES)
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    table = top.repartition(F.col("word")).select("word", folded(F.col("word"), ranks).alias("ids")).toArrow()
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as out:
        out.write_table(table)
    return stream.getvalue().to_pybytes()


def _read_ids(stream: bytes) -> dict[str, bytes]:
    words = {}
    with pa.ipc.open_stream(stream) as batches:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(4 * ids.value_lengths().to_numpy()).tolist()
            words |= {w.as_py().decode(): data[a:b] for w, a, b in zip(batch.column("word"), [0, *ends], ends, strict=False)}
    return words


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int] | None = None, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of each text as little-endian unsigned 32-bit integers, and ``n_tokens``.

    ``ranks`` defaults to ``read_ranks()``; it must hold every single byte. Special tokens are
    ordinary text. Null and empty texts have no tokens. The new columns replace input columns of
    the same name. With ``decoded`` there is also a column ``decoded``, the bytes that the ids stand
    for, to check the encoding in the same step.
    """
    ranks = read_ranks() if ranks is None else ranks
    spark, literal = docs.sparkSession, rank_literal(ranks)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = spark.sparkContext.broadcast(_frequent_ids(docs.select(body.cast("binary").alias("bytes")), literal))
    all_ranks = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = ChunkIds(_read_ids(known.value), all_ranks.value).__getitem__
        pieces = {rank: token for token, rank in all_ranks.value.items()} if decoded else {}
        for (texts,) in chain.from_iterable(map(slices, batches)):
            encoded = [b"".join(map(ids, CHUNK.findall(t))) for t in texts]
            yield pd.DataFrame({"ids": encoded, "decoded": [_bytes_of(x, pieces) for x in encoded] if decoded else None}, dtype="object")

    encoded = packed(docs, found=encode(body))
    ids = F.col("found")["ids"]
    return unpacked(encoded, token_ids=ids, n_tokens=(F.length(ids) / 4).cast("long"), **({"decoded": F.col("found")["decoded"]} if decoded else {}))


def _bytes_of(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decoded(spark, token_ids: Column, ranks: dict[bytes, int] | None = None) -> Column:
    """The bytes that a ``token_ids`` column stands for. Null stays null."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in (read_ranks() if ranks is None else ranks).items()})

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _bytes_of(x, shared.value) for x in ids], dtype="object")

    return decode(token_ids)
