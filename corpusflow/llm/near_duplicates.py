"""Similarity join of documents on the Jaccard index of their word shingles.

Two texts are linked if the intersection of their shingle sets is large against the union.
Linked sets agree on so many shingles that, in any common order of all shingles, the first few
of each, its prefix, must share at least one; a prefix that is longer by k - 1 must share k.

1. In a large corpus most texts share some shingle by chance. Over the whole corpus, texts are
   therefore looked up by pairs: two shingles that follow each other when the set is sorted by
   name. A shingle that only one of two sets has breaks two pairs of that set and one of the
   other, so linked sets still agree on many pairs, and what holds for prefixes of shingles
   holds for longer prefixes of pairs.
2. Rare pairs come first in the order, because they give few candidates. Pair names are
   hashes, and a share with the smallest ones is counted over the whole corpus. Texts whose
   prefix holds no shared pair, nearly all of a corpus, are done.
3. Texts that share a prefix pair are connected through one member, not one by one, and the
   connected groups are the units of comparison.
4. Within a group, each text lengthens its prefix as long as the estimated number of candidates
   justifies it, and a pair must share as many prefix shingles as the shorter lengthening asks
   for. What is left is verified on the full sets. Texts that are already connected are not
   compared again.

A group that is larger than GROUP_TEXTS is dealt out as pairs of blocks, so no task ever holds
more than two blocks. Equal texts count as one throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusflow.llm.components import components
from corpusflow.llm.joins import broadcast_if_small
from corpusflow.llm.names import named, word_names
from corpusflow.sinks.workspace import Scratch, materialize

SHINGLE_WORDS = 5
PERCENT = 80
#: Per cent of all pairs that are counted over the corpus beyond the longest prefix, so that frequent ones can be left out of it.
SPARE_PERCENT = 5
GROUP_TEXTS = 1024
LONGEST_EXTENSION = 64


def _distinct(names: np.ndarray) -> np.ndarray:
    """The sorted distinct names. For the few hundred of a text this takes a quarter of the time of ``np.unique``, which hashes them."""
    names = np.sort(names)
    return names[np.append(names[1:] != names[:-1], True)[: len(names)]]


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle names of each text; the whole text is one shingle if it has fewer words."""
    names, first = word_names(column)
    chains = names
    for k in range(1, words):
        chains = named(chains[: len(names) - k], names[k:]) if len(names) > k else chains[:0]
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= words:
            own = chains[start : end - words + 1]
        else:
            own = names[start : min(end, start + 1)]
            for k in range(start + 1, end):
                own = named(own, names[k : k + 1])
        out.append(_distinct(own.view(np.int64)))
    return out


SETS = "text_id long, size int, counted int, names array<long>"


def _prefix_length(size, percent: int, run: int = 1):
    """Of sets of ``size`` shingles, looked up by runs of ``run`` neighbours."""
    return run * size * (100 - percent) // 100 + 1


def _run(percent: int) -> int:
    """Sets that differ in more than half of their shingles may have no pair in common, so single shingles are looked up."""
    return 2 if percent >= 50 else 1


def _counted_below(percent: int) -> int:
    """The limit of counted names, which are compared as signed numbers."""
    share = min(99, _run(percent) * (100 - percent) + SPARE_PERCENT)
    return (share << 64) // 100 - (1 << 63)


def neighbours(shingles: np.ndarray) -> np.ndarray:
    """Sorted names of the pairs of neighbours in a sorted set, whose first and last shingle also pair with its ends."""
    ends = np.concatenate([[0], shingles.view(np.uint64), [1]]).astype(np.uint64)
    return np.sort(named(ends[:-1], ends[1:]).view(np.int64))


def _sets(words: int, percent: int):
    """For each text its counted pairs, and more of them in name order if its prefix needs them."""
    below, length = _counted_below(percent), _run(percent)

    def run(batches):
        for whole in batches:
            for k in range(0, len(whole), 2000):
                batch = whole.slice(k, 2000)
                sets = shingle_sets(batch.column(1), words)
                keys = [neighbours(s) if length == 2 and len(s) else s for s in sets]
                counted = [int(np.searchsorted(k, below)) for k in keys]
                given = [k[: max(n, _prefix_length(len(s), percent, length))] for k, s, n in zip(keys, sets, counted, strict=True)]
                ends = np.concatenate([[0], np.cumsum([len(g) for g in given])]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int32()),
                        pa.array(counted, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*given, np.zeros(0, np.int64)]))),
                    ],
                    names=["text_id", "size", "counted", "names"],
                )

    return run


def _links(words: int, percent: int):
    """Links that connect the texts of one group or pair of blocks as far as they are similar."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("text_id").to_numpy()
        sets = shingle_sets(pa.concat_arrays(table.column("bytes").chunks), words)
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
        count = np.bincount(number)
        # Rare shingles first.
        order = np.lexsort((number, count[number], owner))
        ordered, starts = number[order], np.cumsum(sizes) - sizes
        prefix = _prefix_length(sizes, percent)
        extension = np.ones(len(sets), int)
        for k in range(len(sets)):
            own = count[ordered[starts[k] : starts[k] + min(sizes[k], prefix[k] + LONGEST_EXTENSION - 1)]]
            # One more shingle is looked up as long as that costs less than the candidates it can rule out.
            more, candidates = own[prefix[k] :], np.cumsum(own)[prefix[k] - 1 : -1]
            too_much = more > candidates / np.arange(1, len(more) + 1)
            extension[k] += np.argmax(too_much) if too_much.any() else len(more)
        in_prefix = np.arange(len(ordered)) - np.repeat(starts, sizes) < np.repeat(prefix + extension - 1, sizes)
        looked_up, look_owner = ordered[in_prefix], owner[in_prefix]
        by_shingle = np.argsort(looked_up, kind="stable")
        look_holders, look_count = look_owner[by_shingle], np.bincount(looked_up, minlength=len(distinct))
        look_ends = np.cumsum(look_count)
        component, found = np.arange(len(sets)), []
        members, inside = np.split(number, starts[1:]), np.zeros(len(distinct), bool)
        for k in np.argsort(sizes, kind="stable"):
            own = ordered[starts[k] : starts[k] + prefix[k] + extension[k] - 1]
            own = own[look_count[own] > 1]
            if not len(own):
                continue
            shared = np.bincount(np.concatenate([look_holders[look_ends[s] - look_count[s] : look_ends[s]] for s in own]), minlength=len(sets))
            candidate = (shared >= np.minimum(extension, extension[k])) & (component != component[k])
            if not candidate.any():
                continue
            others = np.flatnonzero(candidate)
            inside[members[k]] = True
            held = inside[np.concatenate([members[other] for other in others])]
            both = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=int)
            inside[members[k]] = False
            for other in others[100 * both >= percent * (sizes[others] + sizes[k] - both)]:
                if component[other] != component[k]:
                    found.append((ids[k], ids[other]))
                    component[component == component[other]] = component[k]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The set of a text holds its distinct shingles of ``words`` words (between ASCII white space,
    A-Z lower-cased). Two texts are linked if 100 * intersection >= percent * union;
    ``component_id`` is the smallest doc_id that links lead to, its own included. A text with fewer
    words is one shingle. Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id take part; their component has a null id only if all of its ids are null.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("text_id"), body.alias("bytes"))
    with Scratch(docs.sparkSession, "near_duplicates") as scratch:
        sets = scratch.table(rows.select("text_id", "bytes").mapInArrow(_sets(words, percent), SETS))
        # Names are moved once: where two texts meet under a name, both are noted.
        met = F.lag("text_id").over(Window.partitionBy("name").orderBy("text_id"))
        meetings = sets.select("text_id", F.explode("names").alias("name")).withColumn("before", met).where("before < text_id")
        noted = scratch.table(meetings.select("name", F.explode(F.array("before", "text_id")).alias("text_id")).distinct())
        sizes = sets.groupBy("text_id").agg(F.first("size").alias("size"), F.first("counted").alias("counted"))
        spread = lambda df: df.groupBy("name").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high")
        shared = noted.join(scratch.table(noted.groupBy("name").agg(F.count("*").alias("n"))), "name").join(sizes, "text_id")
        known = F.col("name") < _counted_below(percent)
        by_text = Window.partitionBy("text_id")
        # Counted pairs that only one text has fill a prefix first; all others that were sent belong to it anyway.
        free = F.floor(F.lit(_run(percent) * (100 - percent)) * F.col("size") / 100) + 1 - F.col("counted")
        ranked = shared.withColumn("free", free + F.sum(known.cast("int")).over(by_text)).withColumn(
            "place", F.row_number().over(by_text.orderBy(~known, "n", "name"))
        )
        prefixes = scratch.table(ranked.where(~known | (F.col("place") <= F.col("free"))).select("text_id", "name"))
        leaders = scratch.table(spread(prefixes).select("name", "low"))
        groups = components(prefixes.join(leaders, "name").where("text_id > low").select(F.col("text_id").alias("a"), F.col("low").alias("b")).distinct(), scratch)
        blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / GROUP_TEXTS).cast("int").alias("blocks"))
        placed = scratch.table(groups.join(scratch.table(blocks), "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
        members = rows.select("text_id", "bytes").join(broadcast_if_small(placed.withColumnRenamed("id", "text_id"), 48), "text_id").dropDuplicates(["text_id"])
        others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        dealt = members.withColumn("other", others).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        links = scratch.table(dealt.select("root", "i", "j", "text_id", "bytes").groupBy("root", "i", "j").applyInArrow(_links(words, percent), "a long, b long"))
        linked = components(links, scratch)
        texts = materialize(
            sizes.join(linked.withColumnRenamed("id", "text_id"), "text_id", "left").select("text_id", "size", F.coalesce("root", "text_id").alias("root"))
        )
    # Stored, because both the smallest ids and the result need it, and else each would read and hash all texts.
    found = materialize(rows.select("doc_id", "text_id").join(texts, "text_id").select("doc_id", "size", "root"))
    smallest = materialize(found.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest")))
    return found.join(smallest, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
