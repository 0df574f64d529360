"""Tables kept by a stream as a log of changes that are merged when the table is read.

A micro-batch writes only its own changes, to ``<root>/changes/v=<batch id>``. After every so many
micro-batches the changes so far are merged into ``<root>/merged/v=<batch id>``, so that a reader
never meets more than that many small sets. Both are computed from that micro-batch and earlier
ones alone: a micro-batch that runs again writes the same rows to the same place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Micro-batches between two merges.
MERGE_EVERY = 64


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


@dataclass(frozen=True)
class ChangeLog:
    """The log under ``root``.

    ``merge`` reduces changes of any number of micro-batches to one row per key. It must give the
    same rows whether it sees the changes at once or already merged in part, in any order.
    """

    spark: SparkSession
    root: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY

    def versions(self, kind: str) -> list[int]:
        """The micro-batches with a complete set of ``changes`` or ``merged`` rows."""
        fs, folder = file_system(self.spark, f"{self.root}/{kind}")
        if not fs.exists(folder):
            return []
        found = [status.getPath() for status in fs.listStatus(folder)]
        complete = [p.getName() for p in found if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted(int(name.removeprefix("v=")) for name in complete)

    def stored(self, until: int | None = None) -> DataFrame | None:
        """The newest merged rows and all changes after them, up to micro-batch ``until``; None before the first one."""
        merged = [v for v in self.versions("merged") if until is None or v <= until][-1:]
        changes = [v for v in self.versions("changes") if v > max(merged, default=-1) and (until is None or v <= until)]
        paths = [f"{self.root}/merged/v={v}" for v in merged] + [f"{self.root}/changes/v={v}" for v in changes]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of a micro-batch."""
        self.merge(changes).write.mode("overwrite").parquet(f"{self.root}/changes/v={batch_id}")
        if (batch_id + 1) % self.merge_every == 0 and batch_id not in self.versions("merged"):
            self.merge(self.stored(batch_id)).write.mode("overwrite").parquet(f"{self.root}/merged/v={batch_id}")

    def read(self) -> DataFrame | None:
        """The table as it stands; None before the first micro-batch."""
        stored = self.stored()
        return None if stored is None else self.merge(stored)
