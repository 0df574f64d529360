"""Suffix-array deduplication: removing long byte strings that occur more than once.

A text position is a suffix; two suffixes repeat each other when they agree on
their first ``min_bytes`` bytes. Suffixes are sorted into buckets step by step:

1. Buckets of short q-grams get identifiers, and the identifiers at a later
   offset refine them: the bucket of depth 2k at position i is named by the
   buckets of depth k at i and i + k. Every refinement reuses the one before,
   so depth 400 takes nine passes over the bytes. Identifiers are 64-bit hashes
   of what they stand for, so equal strings get equal names in every task
   without a shuffle.
2. Only one suffix in about 64 is sent over the network: the one with the
   smallest q-gram bucket in each stretch of 128. Consecutive windows that share
   this anchor form a block. All windows of a block contain the string after the
   anchor, so a block whose anchor bucket holds nothing else is unique and ends
   there; this drops most of the corpus.
3. Blocks that agree as a whole are repeated as a whole. Only where blocks of one
   anchor bucket differ, at the edges of a repeat, are the buckets refined to
   single windows.

Buckets are counted with partial aggregation, so a passage shared by a large
part of the corpus reaches a task as one row per map task, and the counts are
written before they are joined, which lets adaptive execution split hot keys.
Identifiers of 64 bits leave a chance of about n * n / 2**65 that any two of n
different strings that get so far are taken for equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.joins import broadcast_if_small
from corpusflow.llm.names import named
from corpusflow.llm.rows import packed, slices, unpacked
from corpusflow.sinks.workspace import Scratch, materialize

MIN_BYTES = 400
#: Bytes of text that a task names at a time; it needs about 60 bytes of memory for each.
PIECE_BYTES = 1 << 18
_PLACE = np.uint64((1 << 22) - 1)


class _Buckets:
    """Bucket names of every position of ``data``, kept for the given depths only."""

    def __init__(self, data: np.ndarray, depths: set[int]):
        wanted = {depth.bit_length() - 1 for depth in depths}
        level = data.astype(np.uint64) + np.uint64(1)
        self.levels = {0: level}
        for k in range(max(wanted)):
            level = named(level[: -(1 << k)], level[1 << k :])
            self.levels[k + 1] = level
            if k not in wanted:
                del self.levels[k]

    def at(self, places: np.ndarray, depth: int) -> np.ndarray:
        """Names of the strings of ``depth`` bytes that start at ``places``."""
        k = depth.bit_length() - 1
        return named(self.levels[k][places], self.levels[k][places + (depth - (1 << k))])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _pieces(column: pa.Array, min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of at least ``min_bytes`` in groups of about PIECE_BYTES: (bytes, rows, starts in the bytes, starts in the texts).

    A longer text is cut into parts that overlap by ``min_bytes - 1``, so each window lies in exactly one part.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    parts: list[tuple[int, int, int]] = []
    size = 0

    def group():
        lengths = np.array([e - s for _, s, e in parts])
        return (
            np.concatenate([data[s:e] for _, s, e in parts]),
            np.array([r for r, _, _ in parts]),
            np.concatenate([[0], np.cumsum(lengths)]),
            np.array([s - offsets[r] for r, s, _ in parts]),
        )

    for row in range(len(column)):
        start, end = offsets[row], offsets[row + 1]
        for s in range(start, end - min_bytes + 1, PIECE_BYTES):
            parts.append((row, s, min(end, s + PIECE_BYTES + min_bytes - 1)))
            size += parts[-1][2] - s
            if size >= PIECE_BYTES:
                yield group()
                parts, size = [], 0
    if parts:
        yield group()


def _window_starts(bounds: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window start in the bytes of a group, and the part that it lies in."""
    counts = np.diff(bounds) - min_bytes + 1
    part = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.arange(len(part)) - before[part] + bounds[:-1][part], part


BLOCKS = "text_id long, first long, last long, bucket long, block long"


def _blocks(min_bytes: int):
    width = max(1, min_bytes * 8 // 25)
    shared = min_bytes - width + 1
    gram = min(16, 1 << (shared.bit_length() - 1))

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, rows, bounds, offset in _pieces(batch.column(1), min_bytes):
                names = _Buckets(data, {min_bytes, shared, gram})
                grams = names.levels[gram.bit_length() - 1]
                places = np.arange(len(grams), dtype=np.uint64)
                nearest = _sliding_min((grams & ~_PLACE) | places, width)
                at, part = _window_starts(bounds, min_bytes)
                anchor = (nearest[at] & _PLACE).astype(np.int64)
                new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                last = np.concatenate([new[1:], [len(at)]]) - 1
                first, end, anchor, part = at[new], at[last], anchor[new], part[new]
                ends = named(names.at(first, min_bytes), names.at(end, min_bytes))
                reach = ((anchor - first) << 32 | (anchor - end)).astype(np.uint64)
                shift = offset[part] - bounds[:-1][part]
                yield pa.record_batch(
                    [
                        pa.array(ids[rows[part]]),
                        pa.array(first + shift),
                        pa.array(end + shift),
                        pa.array(names.at(anchor, shared).view(np.int64)),
                        pa.array(named(ends, reach).view(np.int64)),
                    ],
                    names=["text_id", "first", "last", "bucket", "block"],
                )

    return run


WINDOWS = "text_id long, at long, weight long, window long"


def _windows(min_bytes: int):
    """Names of the single windows of the blocks listed with each text."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            blocks = [np.array([(b["first"], b["last"], b["weight"]) for b in x.as_py()], np.int64) for x in batch.column(2)]
            for data, rows, bounds, offset in _pieces(batch.column(1), min_bytes):
                names = _Buckets(data, {min_bytes})
                for k, row in enumerate(rows):
                    low, high = offset[k], offset[k] + bounds[k + 1] - bounds[k] - min_bytes
                    own = blocks[row][(blocks[row][:, 0] <= high) & (blocks[row][:, 1] >= low)]
                    if not len(own):
                        continue
                    first, last = np.maximum(own[:, 0], low), np.minimum(own[:, 1], high)
                    counts = last - first + 1
                    block = np.repeat(np.arange(len(own)), counts)
                    at = np.arange(len(block)) - (np.cumsum(counts) - counts)[block] + first[block]
                    window = names.at(at - offset[k] + bounds[k], min_bytes)
                    yield pa.record_batch(
                        [pa.array(np.full(len(at), ids[row])), pa.array(at), pa.array(own[block, 2]), pa.array(window.view(np.int64))],
                        names=["text_id", "at", "weight", "window"],
                    )

    return run


def repeated_windows(texts: DataFrame, scratch: Scratch, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Ranges ``first``..``last`` of start positions whose ``min_bytes`` bytes also start anywhere else.

    ``texts`` has ``text_id`` (a hash of the text, so equal texts share it) and
    ``bytes`` (binary). The result reads tables of
    ``scratch``.
    """
    with Scratch(texts.sparkSession, "repeat_blocks") as first:
        blocks = first.table(texts.select("text_id", "bytes").mapInArrow(_blocks(min_bytes), BLOCKS))
        counted = blocks.groupBy("bucket").agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
        buckets = first.table(counted.where("n > 1").select("bucket", (F.col("low") < F.col("high")).alias("mixed")))
        shared = scratch.table(blocks.join(buckets, "bucket"))
    sizes = scratch.table(
        shared.where("mixed")
        .groupBy("block")
        .agg(F.count("*").alias("weight"), F.min(F.struct("text_id", "first")).alias("example"))
    )
    mixed = shared.where("mixed").join(sizes, "block")
    # One example of each repeated block stays as evidence for blocks that agree with it in part.
    open_blocks = mixed.where("weight = 1 or struct(text_id, first) = example")
    pending = open_blocks.groupBy("text_id").agg(F.collect_set(F.struct("first", "last", "weight")).alias("blocks"))
    windows = scratch.table(
        texts.join(broadcast_if_small(scratch.table(pending), 60 + 40 * F.size("blocks")), "text_id").select("text_id", "bytes", "blocks").mapInArrow(_windows(min_bytes), WINDOWS)
    )
    repeated = scratch.table(windows.groupBy("window").agg(F.sum("weight").alias("n")).where("n > 1").select("window"))
    return _merged(
        shared.where("not mixed")
        .select("text_id", "first", "last")
        .unionByName(mixed.where("weight > 1").select("text_id", "first", "last"))
        .unionByName(windows.join(repeated, "window").select("text_id", F.col("at").alias("first"), F.col("at").alias("last")))
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Ranges of a text that touch or overlap as one."""
    order = Window.partitionBy("text_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.distinct().withColumn("new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    runs = starts.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("text_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


CUT = "n_removed long, n_spans long, kept binary, kept_sha256 string"


def _cut(min_bytes: int):
    @F.pandas_udf(CUT)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, lasts in chain.from_iterable(map(slices, batches)):
            out = []
            for text, first, last in zip(texts, firsts, lasts, strict=True):
                text = text or b""
                removed = spans = 0
                if first is not None and len(first):
                    order = np.argsort(first, kind="stable")
                    start, end = np.asarray(first)[order], np.maximum.accumulate(np.asarray(last)[order]) + min_bytes
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    start, end = start[new], end[np.concatenate([new[1:], [len(end)]]) - 1]
                    kept = [text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)]
                    removed, spans, text = int((end - start).sum()), len(start), b"".join(kept)
                out.append((removed, spans, text, hashlib.sha256(text).hexdigest()))
            yield pd.DataFrame(out, columns=["n_removed", "n_spans", "kept", "kept_sha256"])

    return cut


def without_repeats(docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with every byte removed that lies in a string of ``min_bytes`` bytes starting anywhere else too.

    Both copies of a repeated string go, strings are judged on the input, and no
    string reaches over the end of a text. Added columns, which replace input
    columns of the same name: ``n_bytes`` (UTF-8 length of the text),
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the remaining
    bytes; a cut may fall inside a character) and ``kept_sha256``.

    A null text counts as empty. Texts shorter than ``min_bytes`` stay as they
    are. Rows that repeat an equal text, whatever their other columns hold, are
    copies and lose all of it. An empty table gives an empty result.
    """
    body: Column = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = packed(docs, text_id=F.xxhash64(body), bytes=body)
    with Scratch(docs.sparkSession, "repeats") as scratch:
        ranges = repeated_windows(rows.where(F.length("bytes") >= min_bytes), scratch, min_bytes)
        spans = materialize(ranges.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    done = rows.join(broadcast_if_small(spans, 60 + 40 * F.size("ranges")), "text_id", "left").withColumn("_cut", _cut(min_bytes)("bytes", "ranges.first", "ranges.last"))
    return unpacked(done, n_bytes=F.length("bytes").cast("long"), **{c.split()[0]: F.col("_cut")[c.split()[0]] for c in CUT.split(", ")})
