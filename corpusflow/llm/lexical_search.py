"""Ranked lexical search of many items over all documents, scoring equal documents once.

To the items a document is no more than a bag: the counts of those of its words that any item
holds, and a number for its length. Documents with equal bags get equal scores for every item.
So documents are reduced to their bags, equal bags form a class, each class is scored once, and
the best classes are replaced by their documents at the end. At most ``best`` documents of a class
can be among the ``best`` of an item, so a class of any size keeps no more, chosen before the
classes are brought together.

Items are taken in blocks of bounded size, so that a task holds the words of one block only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.sinks.workspace import Scratch, materialize

#: Items and item words that are searched for at a time.
BLOCK_ITEMS = 4096
BLOCK_WORDS = 1 << 18
#: Scores that a task computes at a time.
SCORES = 1 << 21

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and characters outside ASCII, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(words(text))) for text in batch.column("bytes").to_pylist()]
        yield pa.record_batch([batch.column("item"), pa.array(found, pa.list_(pa.binary()))], names=["item", "words"])


BAGS = "doc struct<unnamed:boolean,id:{id}>, n long, words array<int>, counts array<int>"


def _bags(vocabulary):
    """Each document with any word as its word count and the counts of the words in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            rows, sizes, bags, counts = [], [], [], []
            for row, text in enumerate(batch.column("bytes")):
                own = words(text.as_py())
                if own:
                    bag = sorted((k, n) for w, n in Counter(own).items() if (k := number(w)) is not None)
                    rows.append(row)
                    sizes.append(len(own))
                    bags.append([k for k, _ in bag])
                    counts.append([n for _, n in bag])
            columns = [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(bags, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["doc", "n", "words", "counts"])

    return run


class Postings:
    """The items that hold each word of a block, and the weight of the word."""

    def __init__(self, items: list[list[int]], weights: dict[int, int]):
        self.size = len(items)
        self.items: dict[int, list[int]] = {}
        for item, own in enumerate(items):
            for word in own:
                self.items.setdefault(word, []).append(item)
        self.weights = weights

    def scores(self, word: np.ndarray, place: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
        """The score of each item in ``size`` bags, given as (word, bag, value) triples ordered by word."""
        total = np.zeros((self.size, size), np.int64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(word)], strict=True):
            w = int(word[start])
            total[np.ix_(self.items[w], place[start:end])] += self.weights[w] * value[start:end]
        return total


def _best_classes(postings, best: int):
    """Of the bags of a task, the ``best`` for each item. Bags come in the order that decides between equal scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = postings.value
        item, score, docs = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        floor = np.zeros(block.size, np.int64)
        step = max(1, SCORES // max(1, block.size))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                lengths = rows.column("words").value_lengths().to_numpy()
                word, count = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "counts"))
                place = np.repeat(np.arange(len(rows)), lengths)
                value = 1000000000 * count // (1000 * count + 8 * rows.column("m").to_numpy()[place])
                order = np.argsort(word, kind="stable")
                scores = block.scores(word[order], place[order], value[order], len(rows))
                a, b = np.nonzero(scores > floor[:, None])
                if not len(a):
                    continue
                item, score = np.concatenate([item, a]), np.concatenate([score, scores[a, b]])
                new = rows.column("docs").take(pa.array(b))
                docs = new if docs is None else pa.concat_arrays([docs, new])
                order = np.lexsort((np.arange(len(item)), -score, item))
                order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < best]
                item, score, docs = item[order], score[order], docs.take(pa.array(order))
                full = np.flatnonzero(np.bincount(item, minlength=block.size) == best)
                floor[full] = score[np.searchsorted(item, full, side="right") - 1]
        if docs is not None:
            yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(score), docs], names=["item", "score", "docs"])

    return run


def _searched(texts: DataFrame, items: list[list[bytes]], best: int, scratch: Scratch) -> DataFrame:
    """``item`` (its place in ``items``), ``rank``, ``doc`` and ``score`` of the best documents of each item."""
    spark = texts.sparkSession
    number = {w: k for k, w in enumerate(sorted({w for own in items for w in own}))}
    doc = texts.schema["doc"].dataType.simpleString()
    bags = scratch.table(texts.mapInArrow(_bags(spark.sparkContext.broadcast(number)), f"doc {doc}, n long, words array<int>, counts array<int>"))
    total = bags.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holding = bags.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total["docs"]) + 2) / (2 * F.col("df") + 1)))
    weights = dict(holding.select("word", weight.alias("weight")).collect())
    postings = spark.sparkContext.broadcast(Postings([[number[w] for w in own] for own in items], weights))

    m = F.expr(f"10 + (90 * n * {total['docs']}L) div {max(1, total['words'])}L")
    sized = bags.where("size(words) > 0").select("doc", "words", "counts", m.alias("m"))
    # The hash comes first, so that bags are compared in full only where their hashes are equal.
    bag = [F.col("hash"), F.col("m"), F.col("words"), F.col("counts")]
    members = sized.withColumn("hash", F.xxhash64("m", "words", "counts")).withColumn("place", F.row_number().over(Window.partitionBy(*bag).orderBy("doc")))
    classes = members.where(F.col("place") <= best).groupBy(*bag).agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    ordered = classes.select("m", "words", "counts", "docs").sortWithinPartitions(F.col("docs")[0])
    found = ordered.mapInArrow(_best_classes(postings, best), f"item int, score long, docs array<{doc}>")

    ranked = lambda df, first: df.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), first))).where(F.col("rank") <= best)
    one_each = ranked(found, F.col("docs")[0]).select("item", "score", F.explode("docs").alias("doc"))
    return ranked(one_each, F.col("doc")).select("item", "rank", "doc", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = 10, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``best`` highest-scoring documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Rare words weigh more; more occurrences in a document add less and less, and add less in long
    documents. With N documents that have words, L words in all of them and n in this one, a word that
    df documents hold and this one holds tf times adds w * (10**9 * tf div (1000 * tf + 8 * m)), where
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 10 + 90 * n * N div L. Each word of an item
    counts once. Only documents that score above 0 are returned, so an item may have fewer or none.
    Equal scores go by the smaller ``doc_id``, null ids last.

    Null and empty texts have no words. Every row is a document or an item of its own, also where
    ids are missing or repeated. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body: Column = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    key = F.col(f"`{doc_id}`")
    texts = docs.select(F.struct(key.isNull().alias("unnamed"), key.alias("id")).alias("doc"), body.alias("bytes"))
    with Scratch(spark, "lexical_search") as scratch:
        # Numbered before they are stored, so that each item keeps its number.
        numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col(f"`{item_id}`").alias("id"), F.coalesce(F.col(f"`{item_text}`"), F.lit("")).cast("binary").alias("bytes"))
        own = scratch.table(numbered)
        wanted = scratch.table(own.select("item", "bytes").mapInArrow(_item_words, "item long, words array<binary>").where("size(words) > 0"))
        size = wanted.agg(F.count("*").alias("items"), F.sum(F.size("words")).alias("words")).first()
        blocks = max(-(-size["items"] // BLOCK_ITEMS), -(-(size["words"] or 0) // BLOCK_WORDS))
        results = []
        for k in range(blocks):
            block = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).orderBy("item").toArrow()
            names = spark.createDataFrame([(i, n) for i, n in enumerate(block.column("item").to_pylist())], "item int, number long")
            found = _searched(texts, block.column("words").to_pylist(), best, scratch)
            results.append(scratch.table(found.join(F.broadcast(names), "item").select(F.col("number").alias("item"), "rank", "doc.id", "score")))
        result = own.select("item", F.col("id").alias("item_id")).join(_all(results), "item") if results else own.where("false").select(
            F.col("id").alias("item_id"), F.lit(0).alias("rank"), F.lit(None).cast(docs.schema[doc_id].dataType).alias("id"), F.lit(0).cast("long").alias("score")
        )
        return materialize(result.select("item_id", "rank", F.col("id").alias("doc_id"), "score"))


def _all(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole
