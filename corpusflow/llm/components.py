"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.sinks.workspace import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id in the columns ``a`` and ``b`` of ``links``.

    Each round an id takes the smallest root among its neighbours and then the root of that
    root, so chains halve and the number of rounds grows with the logarithm of their length.
    Each round is written to a table of ``scratch``, where the result lies too.
    """
    both = scratch.table(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = scratch.table(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("root")))
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        hop = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = hop.join(roots.select(F.col("id").alias("via"), "root"), "via")
        new = scratch.table(jump.select("id", "old", F.least("via", "root").alias("root")))
        roots = new.select("id", "root")
        if new.where("root < old").isEmpty():
            return roots
