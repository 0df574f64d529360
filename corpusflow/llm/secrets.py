"""Secrets in text: passwords, keys and access tokens, found by patterns and by a conditional random field.

Patterns find values of known forms. A linear-chain conditional random field finds further ones:
it tags every token as the beginning or the inside of a secret or as outside, judging by the token's
shape, the words around it and how much of the text looks like settings, and the best tags of a
whole text are decoded together. It learns from the places where the patterns match and from
places where they do not, so it needs no labels.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.rows import packed, unpacked

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8
KINDS = ["assign", "access", "hex", "model"]

#: Most places with and without a secret that the field is fitted on: those with the smallest hashes.
EXAMPLES = 2048
#: Characters on each side of such a place that are kept, and tokens that the field is fitted on.
NEAR = 300
SIDE = 12
STEPS = 40
#: Characters of text that are tagged at a time, unless one text has more.
TAGGED_TOGETHER = 1 << 21
REMEMBERED_TOKENS = 1 << 18

TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Where a token's word counts as a feature of another token: that many places later.
NEIGHBOURS = (1, 2, 3, -1)
_HEX = frozenset("0123456789abcdefABCDEF")
_DIGITS = re.compile(r"\d+")


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Matches of the patterns as (start, kind, end, start of the secret itself), in order."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGNED_WORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end() - m.start(2) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEXADECIMAL.finditer(text)]
    return sorted(spans)


def measures(token: str) -> tuple[int | bool, ...]:
    """What ``shape`` is made of: length, lower- and upper-case letters, digits, groups of digits, hexadecimal."""
    groups = 0 if token.isalpha() else len(_DIGITS.findall(token))
    return min(len(token).bit_length(), 7), token != token.upper(), token != token.lower(), min(groups.bit_length(), 4), _HEX.issuperset(token)


@lru_cache(4096)
def shape(length: int, lower: bool, upper: bool, numbers: int, hexadecimal: bool) -> tuple[str, ...]:
    """Features of the token alone, one by one and together."""
    if not length:
        return ("edge",) * 4
    kinds = "a" * lower + "A" * upper + "0" * (numbers > 0)
    return f"length {length}", f"characters {kinds}", f"numbers {numbers}", f"{length} {kinds} {numbers} {hexadecimal}"


def word(token: str) -> str:
    return f"word {token.lower()}" if len(token) <= 16 else "long word"


def settings_share(text: str) -> str:
    """A feature of the whole text: how many of its characters are signs that settings are written with."""
    return f"settings {(1000 * sum(map(text.count, '=:{}')) // max(1, len(text))).bit_length()}"


def token_features(tokens: list[str], middle: range, text_feature: str) -> list[list[str]]:
    """The features of the tokens at ``middle``, as many for each. Places beyond the list are empty tokens."""
    at = lambda k: tokens[k] if 0 <= k < len(tokens) else ""
    return [[*shape(*measures(at(k))), word(at(k)), text_feature, *(f"{n} {word(at(k - n))}" for n in NEIGHBOURS)] for k in middle]


PLACES = "clean boolean, hash long, near string, secrets array<array<int>>, settings string"


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's texts, the EXAMPLES places with a secret and as many without that have the smallest hashes.

    A place is the text near it, with the secrets there.
    """
    kept: tuple[dict, dict] = {}, {}
    limit = [1 << 32, 1 << 32]
    for batch in batches:
        for text in batch.column(0).to_pylist():
            spans = pattern_spans(text)
            name = zlib.crc32(text.encode())
            wanted = [(zlib.crc32(text[s[3] : s[2]].encode()), s[3], 0) for s in spans] + [(name, name % (len(text) + 1), 1)]
            for h, at, clean in wanted:
                if h < limit[clean] and h not in kept[clean]:
                    start = max(0, at - NEAR)
                    secrets = [[max(0, s[3] - start), s[2] - start] for s in spans if s[2] > start and s[3] < at + NEAR]
                    kept[clean][h] = h, text[start : at + NEAR], secrets, settings_share(text)
            for k in (0, 1):
                if len(kept[k]) > 2 * EXAMPLES:
                    for h in sorted(kept[k])[EXAMPLES:]:
                        del kept[k][h]
                    limit[k] = max(kept[k])
    for k in (0, 1):
        if kept[k]:
            columns = zip(*(kept[k][h] for h in sorted(kept[k])[:EXAMPLES]), strict=True)
            h, near, secrets, settings = columns
            yield pa.record_batch(
                [pa.array([bool(k)] * len(h)), pa.array(h), pa.array(near), pa.array(secrets, pa.list_(pa.list_(pa.int32()))), pa.array(settings)],
                names=["clean", "hash", "near", "secrets", "settings"],
            )


def example(near: str, secrets: list[list[int]], settings: str) -> tuple[list[list[str]], list[int]]:
    """Features and tags of the 2 * SIDE + 1 tokens in the middle of a place."""
    found = list(TOKEN.finditer(near))
    starts = np.array([m.start() for m in found], int)
    tags = np.zeros(len(found), int)
    for start, end in secrets:
        first, last = np.searchsorted(starts, [start, end])
        tags[first:last] = INSIDE
        tags[first : min(first + 1, last)] = BEGIN
    centre = int(np.searchsorted(starts, secrets[0][0])) if secrets else len(found) // 2
    middle = range(centre - SIDE, centre + SIDE + 1)
    return token_features([m.group() for m in found], middle, settings), [int(tags[k]) if 0 <= k < len(tags) else OUTSIDE for k in middle]


@dataclass
class RandomField:
    """A weight of each feature for each tag, and of each tag (column) after another (row)."""

    numbers: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fitted(cls, examples: list[tuple[list[list[str]], list[int]]]) -> RandomField:
        """The field under which the tags of the examples, all of one length, are most likely, with small weights preferred."""
        counts = Counter(f for features, _ in examples for token in features for f in token)
        numbers = {f: k + 1 for k, f in enumerate(sorted(f for f, n in counts.items() if n > 4))}
        features = np.array([[[numbers.get(f, 0) for f in token] for token in own] for own, _ in examples])
        tags = np.array([own for _, own in examples])
        # No inside without a beginning.
        allowed = np.ones((3, 3), bool)
        allowed[OUTSIDE, INSIDE] = False
        values = [np.zeros((len(numbers) + 1, 3)), np.zeros((3, 3))]
        mean, spread = ([np.zeros_like(v) for v in values] for _ in range(2))
        seen = np.eye(3)[tags]
        followed = np.einsum("nla,nlb->ab", seen[:, :-1], seen[:, 1:])
        for step in range(1, STEPS + 1):
            weights, steps = values
            single, pairs = cls._expected(weights[features].sum(axis=2), np.where(allowed, np.exp(steps), 0))
            off = np.repeat((single - seen).reshape(-1, 3), features.shape[2], axis=0)
            flat = features.ravel()
            slopes = [np.column_stack([np.bincount(flat, off[:, t], len(weights)) for t in range(3)]) + 0.1 * weights, pairs - followed + 0.1 * steps]
            slopes[0][0] = 0
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                values[k] = values[k] - 0.2 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-9)
        return cls(numbers, values[0], np.where(allowed, values[1], -1e9))

    @staticmethod
    def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each tag is expected at each token and after each other tag, over all texts."""
        near = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(near), np.ones_like(near)
        before = np.tile(np.eye(3)[OUTSIDE], (len(near), 1))
        for k in range(near.shape[1]):
            before = (before @ steps) * near[:, k]
            before /= before.sum(axis=1, keepdims=True)
            ahead[:, k] = before
        pairs = np.zeros((3, 3))
        for k in range(near.shape[1] - 1, 0, -1):
            after = near[:, k] * back[:, k]
            both = ahead[:, k - 1, :, None] * steps * after[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[:, k - 1] = after @ steps.T
            back[:, k - 1] /= back[:, k - 1].sum(axis=1, keepdims=True)
        single = ahead * back
        return single / single.sum(axis=2, keepdims=True), pairs

    def weight(self, feature: str) -> np.ndarray:
        return self.weights[self.numbers.get(feature, 0)]


def best_tags(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The likeliest sequence of tags, given the score of each tag at each token."""
    (oo, ob, _), (bo, bb, bi), (io, ib, ii) = steps.tolist()
    o, b, i = 0.0, -1e18, -1e18
    origins = []
    for so, sb, si in scores.tolist():
        to_o = max((o + oo, OUTSIDE), (b + bo, BEGIN), (i + io, INSIDE))
        to_b = max((o + ob, OUTSIDE), (b + bb, BEGIN), (i + ib, INSIDE))
        to_i = max((b + bi, BEGIN), (i + ii, INSIDE))
        origins.append((to_o[1], to_b[1], to_i[1]))
        o, b, i = to_o[0] + so, to_b[0] + sb, to_i[0] + si
    tag = max((o, OUTSIDE), (b, BEGIN), (i, INSIDE))[1]
    tags = []
    for origin in reversed(origins):
        tags.append(tag)
        tag = origin[tag]
    return tags[::-1]


class Tagger(dict):
    """Finds the secrets of many texts at once. As a dict it gives each token's row in the table of scores."""

    def __init__(self, field: RandomField):
        self.field, self.rows, self.table = field, {}, []
        self.words = {f.partition("word ")[2] for f in field.numbers if "word " in f}
        self[""] = self._row("")
        # What a secret can gain at most by its steps from tag to tag, for each token and once at its end.
        excess = field.steps - field.steps[OUTSIDE, OUTSIDE]
        self.gain = excess[:, 1:].max() + max(0.0, excess[1:, OUTSIDE].max())

    def _row(self, token: str) -> int:
        lower = token.lower() if len(token) <= 16 else None
        key = measures(token), lower if lower in self.words else None
        if key not in self.rows:
            own = word(token)
            self.rows[key] = len(self.table)
            alone = sum(map(self.field.weight, (*shape(*key[0]), own)))
            self.table.append(np.stack([alone, *(self.field.weight(f"{n} {own}") for n in NEIGHBOURS)]))
        return self.rows[key]

    def __missing__(self, token: str) -> int:
        row = self._row(token)
        if len(self) < REMEMBERED_TOKENS and len(token) <= 64:
            self[token] = row
        return row

    def spans(self, texts: list[str]) -> dict[int, list[tuple[int, int]]]:
        """Start and end of each secret, for the texts that have any."""
        rows, bounds = [0] * 3, [3]
        for text in texts:
            rows += map(self.__getitem__, TOKEN.findall(text))
            rows += [0] * 3
            bounds.append(len(rows))
        rows, table = np.array(rows), np.array(self.table, np.float32)
        scores = table[rows, 0]
        for k, n in enumerate(NEIGHBOURS, 1):
            if n > 0:
                scores[n:] += table[rows[:-n], k]
            else:
                scores[:n] += table[rows[-n:], k]
        out = {}
        lift = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE]
        highest = np.maximum.reduceat(lift, bounds[:-1]) if texts else []
        for k, text in enumerate(texts):
            of_text = self.field.weight(settings_share(text))
            # Where no token gains by being in a secret, the best tags are all outside.
            if highest[k] + of_text[1:].max() - of_text[OUTSIDE] + self.gain <= 0:
                continue
            tags = best_tags(scores[bounds[k] : bounds[k + 1] - 3] + of_text, self.field.steps)
            found: list[tuple[int, int]] = []
            if any(tags):
                for tag, m in zip(tags, TOKEN.finditer(text), strict=True):
                    if tag == BEGIN:
                        found.append(m.span())
                    elif tag == INSIDE:
                        found[-1] = found[-1][0], m.end()
            if found:
                out[k] = found
        return out


FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the places of their secrets.

    Added columns, which replace input columns of the same name: ``n_assign`` (values assigned to a
    word like password or token), ``n_access`` (access key ids), ``n_hex`` (long hexadecimal
    numbers), ``spans`` (``kind:start:end`` of each secret, joined by commas, in characters with the end excluded)
    and ``base_sha256``, a digest of the spans that the patterns found. Spans of kind ``model`` are those
    that only the random field finds; they never overlap others.

    The field is fitted on at most EXAMPLES places with a secret and as many without, chosen by hash
    from all texts. Where no pattern matches anywhere, it is left out. Null and empty texts have no secrets.
    """
    spark = docs.sparkSession
    body: Column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    places = docs.select(body.alias("text")).mapInArrow(_places, PLACES)
    examples = []
    for clean in (False, True):
        one_each = places.where(F.col("clean") == clean).groupBy("hash").agg(F.min(F.struct("near", "secrets", "settings")).alias("place"))
        examples.append([example(*r.place) for r in one_each.orderBy("hash").limit(EXAMPLES).collect()])
    shared = spark.sparkContext.broadcast(RandomField.fitted(examples[0] + examples[1]) if examples[0] else None)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value) if shared.value else None
        for texts in batches:
            # Texts are tagged in groups, so that memory does not grow with the batch.
            group = texts.str.len().cumsum() // TAGGED_TOGETHER
            further, out = {}, []
            for _, some in texts.groupby(group) if tagger else ():
                further |= {some.index[k]: found for k, found in tagger.spans(list(some)).items()}
            for k, one in texts.items():
                base = [(start, kind, end) for start, kind, end, _ in pattern_spans(one)]
                new = [(start, 3, end) for start, end in further.get(k, []) if all(end <= s or e <= start for s, _, e in base)]
                listed = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
                counts = Counter(kind for _, kind, _ in base)
                out.append((counts[0], counts[1], counts[2], hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + new)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")])

    return unpacked(packed(docs, found=find(body)), **{c.split()[0]: F.col("found")[c.split()[0]] for c in FOUND.split(", ")})
