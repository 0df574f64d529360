"""The long stage-state table on disk, in one folder for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.sources.catalog import STATE_COLUMNS, STATE_SCHEMA


def write_stage_state(state: DataFrame, path: str) -> None:
    """Tags stay inside the files, since a folder name cannot hold every tag, such as the empty one."""
    state.write.partitionBy("stage").parquet(path)


def read_stage_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)
