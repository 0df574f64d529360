"""Quality rules: text statistics judged by a base rule and an isolation forest.

Every text gets a few rule statistics. Plain limits on them reject very short and
very repetitive texts. For the rest, an isolation forest looks at the statistics
together: trees split the range of a random statistic at a random point, and a text
that gets alone after few splits is unlike the good texts that the forest was grown
on. The path length below which a text is rejected is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from corpusflow.llm.rows import packed, unpacked

#: Most labelled rows that the forest is fitted and calibrated on. They are those with the smallest hashed ids.
LABELLED_ROWS = 8192
#: Share of the good labelled texts that calibration may reject.
LOST_GOOD = 0.002
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TREES = 128
TREE_ROWS = 512
DEEPEST = 12

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:'\"-()?" + SYMBOLS)
_IN_CHARACTER = bytes(range(128, 192))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one text.

    Words lie between ASCII white space. n_repeat_words counts the words inside any
    run of three words that occurs twice or more in the text, its first place included.
    """
    words = text.split()
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen, again = set(), set()
        for t in triples:
            (again if t in seen else seen).add(t)
        covered = 0
        for k, t in enumerate(triples):
            if t in again:
                repeated += k + 3 - max(k, covered)
                covered = k + 3
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    without = lambda characters: len(text) - len(text.translate(None, characters))
    return (
        len(words),
        len(text.translate(None, _IN_CHARACTER + _SPACE)),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        without(_UPPER),
        without(_MARKS),
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([rule_counts(t) for t in texts], columns=COUNTS)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The statistics that the forest sees, none of which grows with the length of a text.

    Their square roots spread out the small values, where texts differ most.
    """
    words, chars, lines = (counts[c].to_numpy(float).clip(1) for c in ("n_words", "word_chars", "n_lines"))
    shares = np.column_stack(
        [
            chars / words,
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            counts["n_upper"] / chars,
            counts["n_marks"] / words,
        ]
    )
    return np.sqrt(shares)


def _expected_path(n: int) -> float:
    """Mean depth at which a random binary tree over ``n`` rows finds nothing."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees as arrays: each node's statistic (-1 in a leaf), cut, first child and, in a leaf, path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def grown(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
        """Trees over ``rows`` that split the whole range ``low``..``high`` in which a statistic can lie.

        Good texts may all have the same value of a statistic. Splits between it and the rest of
        the range are what isolates a text that differs.
        """
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        return cls([cls._tree(rows[rng.choice(len(rows), size, replace=False)], low, high, rng) for _ in range(TREES)])

    @staticmethod
    def _tree(rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator):
        nodes, waiting = [[-1, 0.0, 0, 0.0]], [(0, rows, low, high, 0)]
        while waiting:
            node, own, low, high, depth = waiting.pop()
            if depth >= DEEPEST or len(own) < 2:
                nodes[node][3] = depth + _expected_path(len(own))
                continue
            k = rng.integers(len(low))
            cut = rng.uniform(low[k], high[k])
            nodes[node][:3] = [k, cut, len(nodes)]
            below, above = own[:, k] <= cut, own[:, k] > cut
            for part, start, end in ((own[below], low[k], cut), (own[above], cut, high[k])):
                from_, to = low.copy(), high.copy()
                from_[k], to[k] = start, end
                nodes.append([-1, 0.0, 0, 0.0])
                waiting.append((len(nodes) - 1, part, from_, to, depth + 1))
        return tuple(np.array(column) for column in zip(*nodes, strict=True))

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short for rows unlike those the forest grew on."""
        total = np.zeros(len(rows))
        for statistic, cut, child, length in self.trees:
            node = np.zeros(len(rows), int)
            while (inner := np.flatnonzero(statistic[node] >= 0)).size:
                at = node[inner]
                node[inner] = child[at] + (rows[inner, statistic[at]] > cut[at])
            total += length[node]
        return total / len(self.trees)


def calibrated(good: np.ndarray, bad: np.ndarray) -> tuple[IsolationForest, float] | None:
    """A forest grown on good rows, and the path length under which a text is rejected.

    Of all limits that reject at most LOST_GOOD of the good rows, the one that rejects most bad
    rows with the widest gap to the next good one. Without good or bad rows nothing is calibrated.
    """
    if not len(good) or not len(bad):
        return None
    both = np.vstack([good, bad])
    forest = IsolationForest.grown(good, both.min(axis=0), both.max(axis=0))
    kept = np.sort(forest.path_lengths(good))[int(LOST_GOOD * len(good)) :]
    caught = forest.path_lengths(bad)
    caught = caught[caught < kept[0]]
    return forest, float((kept[0] + caught.max()) / 2) if len(caught) else float(kept[0])


def with_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with their rule statistics and a verdict.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Added columns, which replace
    input columns of the same name: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``path_length`` (null without a model).
    Null and empty texts have no words and fail the base rule. Rows with a null id are judged
    like others but never serve as labelled rows. If the labels lack good or bad texts, the
    base rule decides alone.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(LABELLED_ROWS)
    )
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), body.alias("bytes"))
    known = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.first("bytes").alias("bytes"))
    rows = known.select("quality", _counts("bytes").alias("c")).select("quality", "c.*").toPandas()
    rows = rows[rows["n_words"] >= MIN_WORDS]
    model = calibrated(*(features(rows[rows["quality"] == q]) for q in (1, 0)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Counts and path lengths come from one function, so that a task needs one Python worker.
    @F.pandas_udf(StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("path_length", DoubleType())]))
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame([rule_counts(t) for t in texts], columns=COUNTS)
        known = shared.value is not None and len(counts)
        return counts.assign(path_length=shared.value[0].path_lengths(features(counts)) if known else None)

    judged = packed(docs, c=judge(body))
    failed = (F.col("c.n_words") < MIN_WORDS) | (100 * F.col("c.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("c.n_words"))
    alike = F.coalesce(F.col("c.path_length") >= F.lit(model[1] if model else 0.0), F.lit(True))
    return unpacked(
        judged, **{c: F.col("c")[c] for c in COUNTS[:5]}, base_failed=failed, kept=~failed & alike, path_length=F.col("c.path_length")
    )
