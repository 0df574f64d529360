"""Scoring texts by prediction by partial matching, beside a plain word model.

Training counts which byte follows each context of up to four bytes. In a context, a byte seen
there has its share of the counts, and an escape probability, estimated from the number of
different bytes seen, goes to all others. They are predicted by the next shorter context, from
which the bytes already seen are excluded.

The probability of a byte thus depends on the byte and the four before it, together a gram. A
table holds it for every gram of all texts, and the score of a text is a sum over its grams.

The word model gives a smoothed unigram score for comparison. For both models the values of
frequent keys are broadcast; only rare ones are joined, so no join key is common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusflow.llm.names import column_bytes, word_names
from corpusflow.llm.rows import packed, unpacked
from corpusflow.sinks.workspace import Scratch, materialize

ORDER = 4
#: A gram is broadcast if it makes up at least this share of all grams, so there are at most about four million.
GRAM_SHARE = 1 / (1 << 22)
#: A word is broadcast if it makes up at least this share of all words, so there are at most about a million.
WORD_SHARE = 1 / (1 << 20)
#: Grams that are made at a time.
PIECE_GRAMS = 1 << 20
#: A byte that UTF-8 never uses stands before and after each text.
EDGE = 0xFF
END_OF_TEXT = 1
#: What is counted: words and grams of the training texts, and grams of the other texts.
WORDS, GRAMS, OTHER_GRAMS = 0, 1, 2
COUNTED = "kind int, key long, n long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def framed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case with ORDER edges before and one after each, and the place of each first byte (and of the end)."""
    data, offsets = column_bytes(column)
    lengths = np.diff(offsets)
    starts = np.concatenate([[0], np.cumsum(lengths + ORDER + 1)]) + ORDER
    out = np.full(starts[-1], EDGE, np.uint8)
    if lengths.sum():
        shift = np.repeat(starts[:-1] - offsets[:-1], lengths)
        out[np.arange(offsets[0], offsets[-1]) + shift] = _LOWER[data[offsets[0] : offsets[-1]]]
    return out, starts


def byte_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte and end of the texts with the ORDER bytes before it as one number, and the place of its text in the column."""
    data, starts = framed(column)
    first = starts - ORDER * np.arange(1, len(starts) + 1)
    for start in range(0, int(first[-1]), PIECE_GRAMS):
        end = min(start + PIECE_GRAMS, int(first[-1]))
        text = np.repeat(np.arange(len(column)), np.diff(np.clip(first, start, end)))
        last = np.arange(start, end) + ORDER * (text + 1)
        grams = np.zeros(len(last), np.uint64)
        for back in range(ORDER, -1, -1):
            grams = grams << np.uint64(8) | data[last - back]
        yield text, grams


def _slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20):
    """Parts of a batch with about ``size`` bytes of text, or one longer text."""
    offsets = column_bytes(batch.column(column))[1]
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of equal keys added up."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count(batches):
    """Counts of training words and of all grams, added up within the task."""
    pending: dict[int, list] = {WORDS: [], GRAMS: [], OTHER_GRAMS: []}

    def result(kind: int):
        keys, counts = _added(pending[kind])
        pending[kind] = []
        for k in range(0, len(keys), 1 << 18):
            part = slice(k, k + (1 << 18))
            yield pa.record_batch(
                [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part].view(np.int64)), pa.array(counts[part])], names=["kind", "key", "n"]
            )

    def keys_of(batch: pa.RecordBatch):
        train = batch.filter(batch.column(1))
        if len(train):
            yield WORDS, np.append(word_names(train.column(0))[0], np.full(len(train), END_OF_TEXT, np.uint64))
        for kind, texts in ((GRAMS, train), (OTHER_GRAMS, batch.filter(pc.invert(batch.column(1))))):
            if len(texts):
                yield from ((kind, grams) for _, grams in byte_grams(texts.column(0)))

    for whole in batches:
        for batch in _slices(whole, 0):
            for kind, keys in keys_of(batch):
                pending[kind].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in pending[kind]) > 1 << 22:
                    pending[kind] = [_added(pending[kind])]
                    if len(pending[kind][0][0]) > 1 << 21:
                        yield from result(kind)
    for kind in pending:
        if pending[kind]:
            yield from result(kind)


def _gram_values(grams: DataFrame) -> DataFrame:
    """``grams`` (``key``, ``n`` in training, ``total`` in all texts) with ``value``, the log10 probability of the last byte after the others."""
    shorter = None
    for k in range(ORDER + 1):
        ending = lambda length: F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1))
        own = grams.groupBy(ending(k + 1).alias("key")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        if shorter is None:
            own = own.withColumn("before", F.lit(1 / 256))
        else:
            own = own.withColumn("ending", ending(k)).join(shorter.select(F.col("key").alias("ending"), F.col("chance").alias("before")), "ending")
        context, seen = Window.partitionBy(F.shiftright("key", 8)), F.col("n") > 0
        own = own.withColumns(
            {
                "all": F.sum("n").over(context),
                "distinct": F.sum(seen.cast("long")).over(context),
                "left": 1 - F.sum(F.when(seen, F.col("before")).otherwise(0.0)).over(context),
            }
        )
        # Nothing is left to escape to where all 256 bytes were seen.
        escapes = F.when(F.col("distinct") < 256, F.col("distinct")).otherwise(0)
        chance = F.when(seen, F.col("n") / (F.col("all") + escapes)).otherwise(F.col("before") * escapes / (F.col("all") + escapes) / F.col("left"))
        shorter = own.select("key", "total", F.when(F.col("all") > 0, chance).otherwise(F.col("before")).alias("chance"))
    return shorter.select("key", "total", F.log10("chance").alias("value"))


SCORED = "text_id long, n_tokens long, n_known long, gain double, score double, rare array<struct<kind:int,key:long,n:long>>"
_RARE = pa.list_(pa.struct([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]))


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The value of each key (0 if it is not in the table), whether it is there, and text, key and number of those that are not."""
    known, values = table
    order = np.argsort(keys)
    ordered = keys[order]
    place = np.minimum(np.searchsorted(known, ordered), len(known) - 1)
    found, value = np.zeros(len(keys), bool), np.zeros(len(keys))
    found[order] = known[place] == ordered
    value[order] = values[place]
    others = np.flatnonzero(~found)
    others = others[np.lexsort((keys[others], text[others]))]
    owner, key = text[others], keys[others]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])])[: len(others)])
    return np.where(found, value, 0), found, [owner[first], key[first], np.diff(np.append(first, len(others)))]


def _score(grams, words):
    def run(batches):
        for whole in batches:
            for batch in _slices(whole, 1):
                names, first = word_names(batch.column(1))
                size = np.diff(first)
                text = np.repeat(np.arange(len(batch)), size)
                gain, common, rare = _look_up(words.value, names, text)
                parts, score = [(WORDS, rare)], np.zeros(len(batch))
                for owner, keys in byte_grams(batch.column(1)):
                    value, _, rare = _look_up(grams.value, keys, owner)
                    score += np.bincount(owner, value, len(batch))
                    parts.append((GRAMS, rare))
                kind = np.concatenate([np.full(len(r[0]), k, np.int32) for k, r in parts])
                owner, key, n = (np.concatenate([r[c] for _, r in parts]) for c in range(3))
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32)
                rare = pa.StructArray.from_arrays([pa.array(kind[order]), pa.array(key[order].view(np.int64)), pa.array(n[order])], ["kind", "key", "n"])
                yield pa.record_batch(
                    [
                        batch.column(0),
                        pa.array(size + 1),
                        pa.array(np.bincount(text, common, len(batch)).astype(np.int64)),
                        pa.array(np.bincount(text, gain, len(batch))),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(ends), rare).cast(_RARE),
                    ],
                    names=["text_id", "n_tokens", "n_known", "gain", "score", "rare"],
                )

    return run


def _sorted_table(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values, on the driver; one key that never occurs if there are none."""
    table = values.select("key", "value").toArrow()
    keys, value = table.column("key").to_numpy().view(np.uint64), table.column("value").to_numpy()
    order = np.argsort(keys)
    return (keys[order], value[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))


def with_scores(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """``docs`` scored by models trained on the rows where ``train`` is true.

    Added columns, which replace input columns of the same name: ``n_tokens`` (words between ASCII
    white space with A-Z lower-cased, and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability under the smoothed word model) and ``score``
    (log10 probability of the lower-cased bytes and the end under the context model).

    Null and empty texts are one end. Without any training row every byte is equally likely.
    Equal texts get equal scores.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = packed(docs, text_id=F.xxhash64(body), bytes=body)
    with Scratch(spark, "language_model") as scratch:
        texts = docs.select(body.alias("bytes"), F.coalesce(train, F.lit(False)).alias("train"))
        counted = scratch.table(texts.mapInArrow(_count, COUNTED).groupBy("kind", "key").agg(F.sum("n").alias("n")))
        sums = {r["kind"]: r for r in counted.groupBy("kind").agg(F.sum("n").alias("all"), F.count("*").alias("distinct")).collect()}
        tokens, distinct = (sums[WORDS]["all"], sums[WORDS]["distinct"]) if WORDS in sums else (0, 0)
        vocabulary = counted.where(F.col("kind") == WORDS).select("key", "n", F.log10(F.col("n") / 0.1 + 1).alias("value"))
        in_training = F.when(F.col("kind") == GRAMS, F.col("n")).otherwise(0)
        grams = scratch.table(_gram_values(counted.where(F.col("kind") != WORDS).select("key", in_training.alias("n"), F.col("n").alias("total"))))
        frequent_word = F.col("n") >= tokens * WORD_SHARE
        frequent_gram = F.col("total") >= sum(r["all"] for kind, r in sums.items() if kind != WORDS) * GRAM_SHARE
        share = spark.sparkContext.broadcast
        score = _score(share(_sorted_table(grams.where(frequent_gram))), share(_sorted_table(vocabulary.where(frequent_word))))
        scored = materialize(rows.select("text_id", "bytes").mapInArrow(score, SCORED).dropDuplicates(["text_id"]))
        rare = scored.select("text_id", F.explode("rare").alias("r")).select("text_id", "r.kind", "r.key", F.col("r.n").alias("times"))
        rest = lambda kind, values: values.select(F.lit(kind).alias("kind"), "key", "value")
        found = rare.join(rest(WORDS, vocabulary.where(~frequent_word)).union(rest(GRAMS, grams.where(~frequent_gram))), ["kind", "key"])
        added = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value).otherwise(0))
        extra = materialize(
            found.groupBy("text_id").agg(
                added(WORDS, F.col("times")).alias("known"),
                added(WORDS, F.col("times") * F.col("value")).alias("more"),
                added(GRAMS, F.col("times") * F.col("value")).alias("more_score"),
            )
        )
        end_count = vocabulary.where(F.col("key") == END_OF_TEXT).select("n").first()
    ends = end_count["n"] if end_count else 0
    unseen = float(np.log10(0.1 / (tokens + 0.1 * (distinct + 1))))
    result = rows.select("_row", "text_id").join(scored.drop("rare"), "text_id").join(extra, "text_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return unpacked(
        result,
        n_tokens=F.col("n_tokens"),
        n_known=(F.col("n_known") + zero("known") + F.lit(int(ends > 0))).cast("long"),
        train_tokens=F.lit(tokens).cast("long"),
        base_score=F.col("n_tokens") * unseen + F.col("gain") + zero("more") + float(np.log10(ends / 0.1 + 1)),
        score=F.col("score") + zero("more_score"),
    )
