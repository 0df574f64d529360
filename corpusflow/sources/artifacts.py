"""Listing of job-folder files as artifacts with tag, batch, stage and job id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.paths import JOB_ID_RE, batch_of_folder, job_path_parts, stage_of


def scan_job_outputs(job_files: DataFrame) -> DataFrame:
    """Artifacts: tag, batch, stage, job_id, name, path, modified, length.

    Only files of output folders (folder name contains 'out') in job folders
    ('job' and six digits) are kept. ``job_files`` needs path, modified, length.
    """
    parts = job_path_parts(F.col("path"))
    return (
        job_files.select(
            parts["tag"].alias("tag"),
            parts["folder"].alias("folder"),
            parts["job_id"].alias("job_id"),
            parts["name"].alias("name"),
            "path",
            F.col("modified").cast("timestamp_ntz").alias("modified"),
            F.col("length").cast("bigint").alias("length"),
        )
        .where(F.col("folder").contains("out") & F.col("job_id").rlike(JOB_ID_RE))
        .select(
            "tag",
            batch_of_folder(F.col("folder")).alias("batch"),
            stage_of(F.col("folder")).alias("stage"),
            "job_id",
            "name",
            "path",
            "modified",
            "length",
        )
    )
