"""Hard negatives: for an anchor and a row like it, the unlike rows that score almost as high.

Rows are scored by their inner product with an anchor. Anchors are dealt into blocks, and those
of a block are linked by a minimum spanning tree. When a row's score at the parent anchor is
known, its score at the child differs by at most the length of the edge times the length of the
row's vector. Rows that cannot reach the places or the score window that an anchor asks for are
left out by these bounds; only the others are scored anew.

Rows are packed into stacks, each of which meets every block of anchors in one step of some task.
From there only the best rows of the stack go on. The blocks are broadcast up to a checked size
and joined by a shuffle beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.joins import broadcast_if_small
from corpusflow.sinks.workspace import Scratch, materialize

#: Each component is multiplied by this and rounded down, so that scores are exact.
SCALE = 256
STACK_ROWS = 4096
BLOCK_ANCHORS = 1024
#: Integers up to this size are exact as floating-point numbers.
EXACT = float(1 << 53)

STACKS = "vec_ids array<long>, labels array<int>, vectors array<long>"


def quantized(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """``vec_id``, ``label`` and the scaled ``vector`` of all rows that take part, one for each id."""
    plain = vectors.where("vec_id is not null and label is not null and embedding is not null")
    finite = plain.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    width = finite.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vector = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    rows = finite.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector")).alias("row"))
    return scratch.table(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(values: pa.ListArray | pa.ListScalar, rows: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group of up to STACK_ROWS rows as one row of lists, ordered by id."""
    for batch in batches:
        for start in range(0, batch.num_rows, STACK_ROWS):
            rows = batch.slice(start, STACK_ROWS).sort_by("vec_id")
            one = [rows.column("vec_id"), rows.column("label"), rows.column("vector").flatten()]
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in one], names=["vec_ids", "labels", "vectors"])


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parent (-1 for the root), the length of the edge to it and the depth of each vector in a minimum spanning tree."""
    parent, edge, depth = np.full(len(vectors), -1), np.full(len(vectors), np.inf), np.zeros(len(vectors), int)
    waiting, node = np.ones(len(vectors), bool), 0
    while len(vectors):
        waiting[node] = False
        if not waiting.any():
            break
        away = np.sqrt(np.square(vectors - vectors[node]).sum(axis=1))
        nearer = waiting & (away < edge)
        edge[nearer], parent[nearer], depth[nearer] = away[nearer], node, depth[node] + 1
        node = int(np.argmin(np.where(waiting, edge, np.inf)))
    return parent, edge, depth


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``a`` and ``b``, exact even where floating-point sums might not be."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < EXACT else a @ b.T


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of each row, or minus infinity where there are fewer."""
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else np.full(len(values), -np.inf)


def first_in_windows(
    anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, first: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The ``first`` highest-scoring allowed rows in each score window of each anchor.

    ``allowed`` has a flag for each anchor and row; ``low`` and ``high`` have a bound for each
    anchor and window. Yields arrays of anchor, window, row and score. Equal scores go by place.
    """
    parent, edge, depth = spanning_tree(anchors.astype(float))
    lengths = np.sqrt(np.square(rows.astype(float)).sum(axis=1)) * (1 + 1e-9)
    least, most = np.empty(allowed.shape), np.empty(allowed.shape)
    for level in range(depth.max(initial=-1) + 1):
        own = np.flatnonzero(depth == level)
        if level:
            reach = np.outer(edge[own], lengths) + 1
            least[own], most[own] = least[parent[own]] - reach, most[parent[own]] + reach
        else:
            least[own], most[own] = -np.inf, np.inf
        needed = np.zeros((len(own), len(rows)), bool)
        for w in range(low.shape[1]):
            start, end = low[own, w, None], high[own, w, None]
            surely = allowed[own] & (least[own] >= start) & (most[own] <= end)
            floor = _kth_highest(np.where(surely, least[own], -np.inf), first)
            needed |= allowed[own] & (most[own] >= np.maximum(start, floor[:, None])) & (least[own] <= end)
        scores = np.zeros(needed.shape, np.int64)
        # An anchor that most rows have to be scored for is multiplied with all of them, which also gives its children exact bounds.
        full = needed.mean(axis=1) > 0.25 if len(rows) else np.zeros(len(own), bool)
        scores[full] = _products(anchors[own[full]], rows)
        least[own[full]] = most[own[full]] = scores[full]
        a, r = np.nonzero(needed & ~full[:, None])
        for k in range(0, len(a), 1 << 16):
            some, those = a[k : k + (1 << 16)], r[k : k + (1 << 16)]
            scores[some, those] = (anchors[own[some]] * rows[those]).sum(axis=1)
            least[own[some], those] = most[own[some], those] = scores[some, those]
        for w in range(low.shape[1]):
            inside = needed & allowed[own] & (scores >= low[own, w, None]) & (scores <= high[own, w, None])
            floor = _kth_highest(np.where(inside, scores, -np.inf), first)
            a, r = np.nonzero(inside & (scores >= floor[:, None]))
            order = np.lexsort((r, -scores[a, r], a))
            a, r = a[order], r[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            a, r = a[place < first], r[place < first]
            yield own[a], np.full(len(a), w), r, scores[a, r]


FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _search(first: int, alike: bool):
    """The best rows of each stack for each anchor (``alike``: of its label) or each of its positives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                value = {name: batch.column(name)[k] for name in ("vec_ids", "labels", "vectors", "anchors")}
                ids, labels = (np.asarray(value[name].values) for name in ("vec_ids", "labels"))
                rows = np.asarray(value["vectors"].values).reshape(len(ids), -1)
                block = value["anchors"].values
                own, own_label = (block.field(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
                anchors = _matrix(block.field("vector"), len(own))
                windows = block.field("windows").to_pylist()
                width = max(map(len, windows))
                low, high = np.full((len(own), width), np.inf), np.full((len(own), width), -np.inf)
                for a, bounds in enumerate(windows):
                    for w, bound in enumerate(bounds):
                        low[a, w], high[a, w] = bound["low"], bound["high"]
                allowed = ((own_label[:, None] == labels) == alike) & (own[:, None] != ids)
                for a, w, r, scores in first_in_windows(anchors, rows, allowed, low, high, first):
                    positive = [windows[i][j] for i, j in zip(a, w, strict=True)]
                    columns = [own[a], [p["positive_id"] for p in positive], [p["positive_score"] for p in positive], ids[r], scores]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def _best(stacks: DataFrame, anchors: DataFrame, first: int, alike: bool, scratch: Scratch) -> DataFrame:
    """FOUND and ``rank`` of the ``first`` best rows for each window of each anchor.

    ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``windows``.
    """
    size = anchors.count()
    count = max(1, -(-size // BLOCK_ANCHORS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block")
    blocks = scratch.table(anchors.groupBy(block).agg(F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors")))
    bytes_each = F.size("anchors") * (16 + 8 * F.size(F.col("anchors")[0]["vector"]) + 200)
    dealt = stacks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    found = dealt.join(broadcast_if_small(blocks, bytes_each), "block").drop("block").mapInArrow(_search(first, alike), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels inside a score window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id`` that picks the anchors. A score is the integer inner product of two vectors whose
    components were multiplied by SCALE and rounded down; scores must stay below 2**53. An anchor's
    positives are the ``positives`` highest-scoring other rows of its label. A negative has another
    label and scores between ``least_percent`` and ``most_percent`` of the positive. Equal scores go
    by the smaller id, and anchors or positives with fewer rows keep those they have.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or with a null, infinite or undefined
    component take no part. Of rows that share an id, one with the smallest label and vector does.
    Shorter vectors count as filled up with zeros. An empty table gives an empty result.
    """
    with Scratch(vectors.sparkSession, "hard_negatives") as scratch:
        rows = quantized(vectors, scratch)
        stacks = scratch.table(rows.mapInArrow(_stacks, STACKS))
        anchors = rows.where(is_anchor)
        none = F.lit(None).cast("long")
        bounds = lambda low, high, positive, score: F.struct(
            low.cast("double").alias("low"), high.cast("double").alias("high"), positive.alias("positive_id"), score.alias("positive_score")
        )
        everything = F.array(bounds(F.lit(float("-inf")), F.lit(float("inf")), none, none))
        alike = scratch.table(_best(stacks, anchors.withColumn("windows", everything), positives, True, scratch))
        score = F.col("score")
        window = bounds(F.ceil(least_percent * score / 100), F.floor(most_percent * score / 100), F.col("vec_id"), score)
        # Below a negative score the window is empty.
        windows = alike.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
        found = _best(stacks, anchors.join(windows, "vec_id"), negatives, False, scratch)
        return materialize(
            found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
