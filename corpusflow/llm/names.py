"""64-bit names of words and word sequences, computed for whole Arrow columns at once.

Equal strings get equal names in every task. Two of n different strings share a name with a
chance of about n * n / 2**65.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Unicode white space, for use inside a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def characters(category: str) -> str:
    """All characters whose Unicode category starts with ``category``, for use inside a character class.

    With them the standard library's ``re`` splits text twice as fast as engines that know ``\\p``.
    """
    inside = [unicodedata.category(chr(c)).startswith(category) for c in range(sys.maxunicode + 1)]
    edges = [c for c in range(len(inside)) if inside[c] != (c > 0 and inside[c - 1])] + [len(inside)] * inside[-1]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2], strict=True))


#: Bytes of text that are named at a time.
PIECE_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0


def named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h += b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary column without nulls, not copied."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about PIECE_BYTES that end where a text ends or before white space."""
    start, last = int(offsets[0]), int(offsets[-1])
    while start < last:
        end = min(last, start + PIECE_BYTES)
        following = int(offsets[np.searchsorted(offsets, end)])
        while end < following and not _SPACE[data[end]]:
            end += 1
        yield start, end
        start = end


def word_names(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The names of all words of a binary column in order, and the place of each text's first word.

    Words lie between ASCII white space; A-Z and a-z count as equal. The second array has one
    more entry than the column.
    """
    data, offsets = column_bytes(column)
    names, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in _pieces(data, offsets):
        own = data[start:end]
        inside = ~_SPACE[own]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts = offsets[(offsets > start) & (offsets < end)] - start
        begins[texts] = inside[texts]
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        lengths = np.diff(np.append(first, len(own)))
        place = np.arange(first[0], len(own)) - np.repeat(first, lengths)
        powers = np.cumprod(np.concatenate([[1], np.full(place.max(), 0x5851F42D4C957F2D)]).astype(np.uint64), dtype=np.uint64)
        sums = np.add.reduceat(_CODES[own[first[0] :]] * powers[place], first - first[0])
        names.append(named(sums, sums >> np.uint64(7)))
        places.append(first + start)
    return np.concatenate(names), np.searchsorted(np.concatenate(places), offsets)
