"""Counting tokens with a tokenizer compiled to a finite-state transducer.

The tokenizer is byte-pair encoding with an end-of-word suffix. Its merges are
compiled into a deterministic transducer that reads a word byte by byte. Every
transition carries the number of tokens by which the encoding of the prefix
grows or shrinks, so the sum along a word's path is its token count.

The transducer rests on one property of byte-pair encoding: a sequence of tokens
is the encoding of its text exactly when each neighbouring pair encodes to
itself. The last token of a prefix is therefore the one suffix that fits the last
token of what stands before it, and a state need only remember the last tokens at
the positions where a longer token may still begin. States and transitions are
compiled when a text first needs them.

A text is cut into chunks where words are separated by white space. There the
transducer is always in its start state, so a chunk maps the start state to itself
with a number of tokens, and chunks compose by adding these numbers: a prefix scan
over them gives the token position of every chunk.

No word crosses white space, so what stands between it is looked up whole. Only a
piece that is not remembered is split into words and read by the transducer.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.names import SPACE, characters
from corpusflow.llm.rows import packed, unpacked

CHUNK_CHARS = 1 << 16
#: Pieces of text whose counts a worker remembers, and states that it holds (about 200 MB) before it compiles them anew.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_STATES = 1 << 18
#: Longer pieces of several words are not remembered.
REMEMBERED_CHARS = 32


@lru_cache
def word_pattern() -> re.Pattern[str]:
    """The words that the tokenizer encodes separately."""
    letter, number = characters("L"), characters("N")
    # The large classes are slow to tell that a character is outside, so words of ASCII characters are tried first.
    ascii_first = r"[A-Za-z]++(?![^\0-\x7f])|[0-9]|[^\t-\r 0-9A-Za-z\x80-\U0010ffff]++(?![^\0-\x7f])"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{ascii_first}|[{letter}]+|[{number}]|[^{SPACE}{letter}{number}]+")


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Transducer:
    """Token counts of words under ranked merges of symbols; the last symbol of a word carries ``suffix``."""

    def __init__(self, merges: list[tuple[str, str]], suffix: str):
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.alphabet = byte_characters()
        self.suffix = suffix
        tokens = {a + b for a, b in merges}
        self.tokens = tokens | {c + end for c in self.alphabet for end in ("", suffix)}
        # Each beginning leads to the one copy of it that all states share.
        self.beginnings = {b: b for b in {t[:k] for t in tokens for k in range(1, len(t))}}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the start state."""
        # A state: for each place where a longer token may begin, the text since then, the last token before it, and the tokens up to it relative to now.
        self.fits: dict[tuple[str, str], bool] = {}
        self.states: list[tuple[tuple[str, str, int], ...]] = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, int], tuple[int, int]] = {}
        self.ends: dict[tuple[int, int], int] = {}

    def encode(self, symbols: list[str]) -> list[str]:
        """The merges applied one by one, lowest rank first."""
        none = len(self.ranks)
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, none) for pair in pairwise(symbols)]
            if (rank := min(ranks)) == none:
                break
            at = ranks.index(rank)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body, end = (token[: -len(self.suffix)], self.suffix) if token.endswith(self.suffix) else (token, "")
        return [*body[:-1], body[-1] + end]

    def pair_fits(self, before: str, token: str) -> bool:
        key = (before, token)
        if key not in self.fits:
            self.fits[key] = not before or self.encode(self.symbols(before) + self.symbols(token)) == [before, token]
        return self.fits[key]

    def last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """The last token after ``symbol``, and by how much the number of tokens grows."""
        for since, before, tokens in self.states[state]:
            token = since + symbol
            if token in self.tokens and self.pair_fits(before, token):
                return token, tokens + 1
        raise ValueError(f"no token ends with {symbol!r}")

    def move(self, state: int, byte: int) -> tuple[int, int]:
        symbol = self.alphabet[byte]
        token, grown = self.last_token(state, symbol)
        open_places = [(self.beginnings[since + symbol], before, n - grown) for since, before, n in self.states[state] if since + symbol in self.beginnings]
        new = (*open_places, ("", token, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        self.moves[state, byte] = self.numbers[new], grown
        return self.moves[state, byte]

    def count(self, word: bytes) -> int:
        if len(self.states) > REMEMBERED_STATES:
            self.forget()
        state = total = 0
        for byte in word[:-1]:
            state, grown = self.moves.get((state, byte)) or self.move(state, byte)
            total += grown
        last = (state, word[-1])
        if last not in self.ends:
            self.ends[last] = self.last_token(state, self.alphabet[word[-1]] + self.suffix)[1]
        return total + self.ends[last]


class PieceCounts(dict):
    """The token counts of text between white space, computed when first asked for. A word is a piece that is not split."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.words = transducer, word_pattern()

    def __missing__(self, piece: str) -> int:
        words = self.words.findall(piece)
        whole = len(words) == 1
        n = self.transducer.count(piece.encode()) if whole else sum(map(self.__getitem__, words))
        if len(self) < REMEMBERED_WORDS and (whole or len(piece) <= REMEMBERED_CHARS):  # the frequent ones come early
            self[piece] = n
        return n


class TokenCounter:
    """Counts as the tokenizers library gives them for a vocabulary file, without tokens added around a text."""

    def __init__(self, content: str):
        model = json.loads(content)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.known = PieceCounts(Transducer(merges, model["model"]["end_of_word_suffix"]))
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.pieces = re.compile(f"[^{SPACE}]+")

    def chunks(self, text: str) -> Iterator[str]:
        """``text`` cut at white space into parts of at least CHUNK_CHARS."""
        start, space = 0, re.compile(f"[{SPACE}]")
        while len(text) - start > CHUNK_CHARS and (cut := space.search(text, start + CHUNK_CHARS)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def count_chunk(self, chunk: str) -> int:
        return sum(map(self.known.__getitem__, self.pieces.findall(chunk)))

    def scan(self, text: str) -> list[int]:
        """The number of tokens up to the end of each chunk of ``text``."""
        parts = self.special.split(text)
        counts = [len(parts) - 1]
        for part in parts:
            # Capital sigma has one lower-case form here, wherever it stands in a word.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            counts += map(self.count_chunk, self.chunks(lowered))
        return list(accumulate(counts))


def with_token_counts(docs: DataFrame, vocabulary: str | None = None, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE file with an end-of-word suffix
    that the driver can read; it defaults to ``word_bpe_49k.json`` in the folder
    named by TOKENIZER_DIR. The strings of its special tokens count as one token
    each. Null and empty texts have no tokens. The new columns replace input
    columns of the same name.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    counters: list[TokenCounter] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(TokenCounter(shared.value))
        return pd.Series([counters[0].scan(t)[-1] if t else 0 for t in texts], dtype="int64")

    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    counted = packed(docs, n_bytes=F.octet_length(body).cast("long"), n_tokens=count(body))
    return unpacked(counted, n_bytes=F.col("n_bytes"), n_tokens=F.col("n_tokens"), over_limit=F.col("n_tokens") > limit)
