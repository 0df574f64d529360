"""Numbered versions of a set of tables, of which readers only ever see complete ones.

A store is a folder. Each version's tables are written to a folder of their own, and
one small file under ``commits`` then names them all at once. A run that stops before
that leaves nothing behind that a later run would read, and starts again from the last
complete version. Tables that a version does not change are named again, not copied.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    number: int
    tables: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._fs_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._fs_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> Version | None:
        """The last complete version, or none in a new store."""
        folder = self._fs_path(f"{self.path}/commits")
        if not self._fs.exists(folder):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.path}/commits/{max(numbers):08d}.json", wholetext=True).first()[0]
        return Version(max(numbers), **json.loads(text))

    def read(self, version: Version, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(version.schemas[name]))).parquet(f"{self.path}/{version.tables[name]}")

    def commit(self, after: Version | None, changed: dict[str, DataFrame], notes: dict[str, str]) -> Version:
        """Write ``changed`` tables and make them, with the other tables of ``after``, the next version.

        Fails if another run has committed a version since ``after``.
        """
        number = after.number + 1 if after else 1
        folder = f"data/{number:08d}-{uuid.uuid4().hex}"
        tables, schemas = dict(after.tables if after else {}), dict(after.schemas if after else {})
        for name, table in changed.items():
            table.write.parquet(f"{self.path}/{folder}/{name}")
            tables[name], schemas[name] = f"{folder}/{name}", table.schema.json()
        version = Version(number, tables, schemas, notes)
        self._publish(number, json.dumps({"tables": tables, "schemas": schemas, "notes": notes}))
        return version

    def _publish(self, number: int, text: str) -> None:
        """Write the commit file under a temporary name, then rename it, so that it is there in full or not at all."""
        target = self._fs_path(f"{self.path}/commits/{number:08d}.json")
        draft = self._fs_path(f"{self.path}/drafts/{uuid.uuid4().hex}")
        self._fs.mkdirs(target.getParent())
        out = self._fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"version {number} of {self.path} was committed by another run")
