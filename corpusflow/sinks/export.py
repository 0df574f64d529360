"""Incremental delivery of output files, addressed '<stage>_<tag>/<article_id>/<name>'.

A run writes a target when it is new or its bytes' SHA-1 differs from the one
recorded for it, and never deletes anything. Hashes are compared before any contents move. Files are written from the
executors (each task writes its own targets, atomically through a temporary
name), so ``delivery_root`` must be a filesystem path every executor can
reach, such as a shared mount. Each run appends its written targets with their
hashes to the index table ``<delivery_root>/_index``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.sinks.workspace import Scratch

INDEX = "_index"
WRITTEN_SCHEMA = "target string, source_path string, sha1 string, length bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI lies on, and the path there."""
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z][a-z0-9+.-]*:", path) else (fs.LocalFileSystem(), path)


def recorded_hashes(spark: SparkSession, delivery_root: str) -> DataFrame:
    """The latest recorded SHA-1 of every delivered target."""
    index = f"{delivery_root}/{INDEX}"
    system, path = file_system(index)
    if system.get_file_info(path).type != fs.FileType.Directory:
        return spark.createDataFrame([], "target string, sha1 string")
    rows = spark.read.parquet(index)
    return rows.groupBy("target").agg(F.max_by("sha1", "written_at").alias("sha1"))


def deliver(spark: SparkSession, manifest: DataFrame, sources: DataFrame, delivery_root: str) -> DataFrame:
    """Write new or changed targets and return one row per target written in this run.

    ``manifest`` has target and source_path; ``sources`` has path and content
    (binary). Targets whose source has no content are skipped.
    """
    sources = sources.select(F.col("path").alias("source_path"), "content").where(F.col("content").isNotNull())
    hashes = sources.select("source_path", F.sha1("content").alias("sha1"), F.octet_length("content").cast("bigint").alias("length"))
    changed = manifest.select("target", "source_path").join(hashes, "source_path").join(recorded_hashes(spark, delivery_root), ["target", "sha1"], "left_anti")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(delivery_root)
        for b in batches:
            for target, content in zip(b["target"], b["content"]):
                dest = f"{root}/{target}"
                system.create_dir(dest.rpartition("/")[0], recursive=True)
                tmp = f"{dest}.{uuid.uuid4().hex}.part"
                with system.open_output_stream(tmp, compression=None) as out:
                    out.write(bytes(content))
                system.move(tmp, dest)
            yield b[["target", "source_path", "sha1", "length"]]

    run_dir = f"{delivery_root}/{INDEX}/run={uuid.uuid4().hex}"
    with Scratch(spark, "changed_targets") as scratch:
        # Stored, so that its size is known: contents stay where they are read unless very many files have changed.
        todo = sources.join(scratch.table(changed), "source_path")
        written = todo.select("target", "source_path", "content", "sha1", "length").mapInPandas(write, WRITTEN_SCHEMA)
        written.withColumn("written_at", F.current_timestamp()).write.parquet(run_dir)
    return spark.read.parquet(run_dir).select("target", "source_path", "sha1", "length")
