"""Preparing the ``documents`` table for training, stage by stage.

Each stage takes what the one before it kept and decides on all of it. The stages before the
last return the columns of ``documents``; the last one adds the token ids.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.byte_pairs import with_token_ids
from corpusflow.llm.decontaminate import with_contamination
from corpusflow.llm.joins import broadcast_if_small
from corpusflow.llm.near_duplicates import near_duplicates
from corpusflow.llm.quality import with_quality
from corpusflow.llm.repeats import without_repeats
from corpusflow.sinks.workspace import materialize
from corpusflow.sources.tables import read_table

#: The shortest passage that must not occur twice: about fifty short words.
PASSAGE_BYTES = 250


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return with_quality(docs, read_table(spark, tables_dir, "labels")).where("kept").select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies one row stays: one with the smallest id, or any if none has an id."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_id"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("n_shingles > 0")
    keys = found.groupBy("doc_id", "component_id").agg(F.count("*").alias("n")).withColumn("stays", F.expr("doc_id = component_id"))
    # Only keys are stored and joined; of the texts, only those of repeated rows that stay are moved.
    listed = materialize(keys.where("n > 1 or not stays").select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_id").alias("_text"), "stays"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    single = docs.join(broadcast_if_small(listed, 48), same, "left_anti")
    repeated = docs.join(broadcast_if_small(listed.where("stays"), 48), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def unrepeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Long passages that occur in several places go from all of them."""
    # A cut through a character leaves a replacement character at that place.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = without_repeats(docs, min_bytes=PASSAGE_BYTES).withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return with_contamination(docs, read_table(spark, tables_dir, "benchmark")).where("not contaminated").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every remaining text as token ids."""
    return with_token_ids(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("one_of_similar", one_of_similar),
    ("unrepeated_text", unrepeated_text),
    ("decontaminated", decontaminated),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as a table and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
