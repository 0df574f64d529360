"""Finding test-set passages in documents with a Wu-Manber search over words.

All windows of ten consecutive words of the test items are searched at once.
The search looks at the block of words that ends at the current position: a
shift table says how far the next position can be at which any window may end,
so most of a clean document is skipped eight words at a time. Where the shift is
zero, the block selects the few windows that end with it, and a direct
comparison confirms an occurrence. Windows of equal length share one table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.rows import packed, unpacked

WINDOW_WORDS = 10
BLOCK_WORDS = 3
#: Bytes of item text that are searched in one pass and broadcast to the executors.
BLOCK_BYTES = 32_000_000

#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Shift and suffix tables for windows of ``length`` words, each standing for some items."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[int]]):
        self.length, self.windows = length, windows
        self.block = min(BLOCK_WORDS, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        for window in windows:
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.furthest), length - end)

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[int]]]:
        """(first word, items) of every window that occurs in ``words``."""
        block, length, furthest, shift, windows = self.block, self.length, self.furthest, self.shift.get, self.windows
        end, last = length, len(words)
        while end <= last:
            step = shift(tuple(words[end - block : end]), furthest)
            if step:
                end += step
                continue
            items = windows.get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def searches(items: Iterable[bytes], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search for each length of window: the given one, and those of items with fewer words."""
    found: dict[int, dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    for k, item in enumerate(items):
        words = words_of(item)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1) if length else ():
            found[length][tuple(words[start : start + length])].add(k)
    return [WindowSearch(length, dict(windows)) for length, windows in sorted(found.items())]


def hits_in(words: list[bytes], tables: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[int]]:
    """Merged ranges of hit words, and the items that they come from."""
    found = [(first, first + table.length, items) for table in tables for first, items in table.occurrences(words)]
    ranges: list[tuple[int, int]] = []
    for first, end, _ in sorted(found, key=lambda x: x[:2]):
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((first, end))
    return ranges, set().union(*(items for *_, items in found))


FOUND = "n_words long, ranges array<struct<first:long,last:long>>, items array<string>"


def _search(spark, rows: list) -> object:
    """A column function that searches texts for one block of items; its tables are built once in each worker."""
    shared = spark.sparkContext.broadcast([(r["id"], bytes(r["text"])) for r in rows])
    tables: list = []

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.append(searches(text for _, text in shared.value))
        out = []
        for text in texts:
            words = words_of(text)
            ranges, items = hits_in(words, tables[0])
            names = sorted({shared.value[k][0] for k in items} - {None})
            out.append((len(words), [{"first": a, "last": b} for a, b in ranges], names))
        return pd.DataFrame(out, columns=["n_words", "ranges", "items"])

    return search


def with_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the test items whose word windows occur in them.

    Words are runs of ASCII digits and letters (A-Z lower-cased) and of non-ASCII
    characters. A window is ten consecutive words of an item, or all words of a
    shorter one. Added columns, which replace input columns of the same name:
    ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and joined by commas),
    ``contaminated`` (n_hit > 0), ``hit_ranges`` (word numbers ``first`` to before
    ``last``) and ``hit_items``.

    Null and empty texts have no words. Items without words match nothing, items
    with a null id mark words but are not listed, and rows that repeat an item id
    count as one item. Items are searched in blocks of at most BLOCK_BYTES, so a
    test set of any size works; each block costs one more pass over a text.
    """
    wanted = items.select(
        F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").cast("binary").alias("text")
    ).where("text is not null")
    size = wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks = 1 + size // BLOCK_BYTES
    found = packed(docs, bytes=F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"))
    for k in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        found = found.withColumn(f"found_{k}", _search(docs.sparkSession, rows)("bytes"))
    every = lambda field: F.flatten(F.array(*[F.col(f"found_{k}")[field] for k in range(blocks)]))
    names = F.array_sort(F.array_distinct(every("items")))
    covered = F.aggregate(
        F.array_sort(every("ranges")),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, r: F.struct(
            F.greatest(s["end"], r["last"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0).cast("long"), r["last"] - F.greatest(s["end"], r["first"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    return unpacked(
        found,
        n_words=F.col("found_0.n_words"),
        n_hit=covered,
        n_items=F.size(names).cast("long"),
        items_sha256=F.sha2(F.array_join(names, ",").cast("binary"), 256),
        contaminated=F.size(every("ranges")) > 0,
        hit_ranges=every("ranges"),
        hit_items=names,
    )
