"""Stage outputs written per job: ordered tab-separated files and Parquet tables.

Layout features go to a seven-column ``fonts.text`` per job; tokens to the
nine-column token file of the nlp stage.

Rows of one job are hash-partitioned to one task and sorted there, so each
job folder receives exactly one text file with its lines in order; the same
rows also go to Parquet partitioned by batch.

A line break inside a field would split its line, so files hold it as the
character reference ``&#10;`` or ``&#13;``. Text that already reads like one gets
``amp;`` after its ``&``, and reading a file back undoes both.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.plugins.shipping import ship_package
from corpusflow.sinks.export import file_system

FEATURES_FILE = "fonts.text"
TOKENS_FILE = "input.text"
# Characters that Spark writes as %XX in the folder names of a partitioned table.
FOLDER_ESCAPES = re.compile(r'''[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]''')


def _folder(column: str, value: str) -> str:
    return f"{column}={FOLDER_ESCAPES.sub(lambda m: f'%{ord(m[0]):02X}', value)}"


def write_files_by_job(lines: DataFrame, path: str, name: str) -> None:
    """``<path>/batch=<batch>/job_id=<job_id>/<name>`` for each job, from its ``value`` rows in the order given.

    The rows of a job must lie together in one partition. They are streamed to a temporary name
    that is moved when the job is complete, so a repeated task replaces whole files only.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(path)
        current, out, temporary, target = None, None, "", ""
        for batch in batches:
            for key, rows in batch.groupby(["batch", "job_id"], sort=False):
                if key != current:
                    if out:
                        out.close()
                        system.move(temporary, target)
                    folder = f"{root}/{_folder('batch', key[0])}/{_folder('job_id', key[1])}"
                    system.create_dir(folder, recursive=True)
                    current, target, temporary = key, f"{folder}/{name}", f"{folder}/.{uuid.uuid4().hex}"
                    out = system.open_output_stream(temporary, compression=None)
                out.write("".join(f"{line}\n" for line in rows["value"]).encode())
        if out:
            out.close()
            system.move(temporary, target)
        yield pd.DataFrame({"done": [True]})

    ship_package(lines.sparkSession)
    lines.select("batch", "job_id", "value").mapInPandas(write, "done boolean").write.format("noop").mode("overwrite").save()


def _one_line(text: Column) -> Column:
    marked = F.regexp_replace(text, "&((?:amp;)*#1[03];)", "&amp;$1")
    return F.replace(F.replace(marked, F.lit("\n"), F.lit("&#10;")), F.lit("\r"), F.lit("&#13;"))


def _with_breaks(text: Column) -> Column:
    broken = F.replace(F.replace(text, F.lit("&#10;"), F.lit("\n")), F.lit("&#13;"), F.lit("\r"))
    return F.regexp_replace(broken, "&amp;((?:amp;)*#1[03];)", "&$1")

FEATURE_FIELDS = ("kind", "page_label", "x0", "y0", "x1", "y1", "text")


def feature_line(df: DataFrame) -> Column:
    """The seven fields joined by single tabs, integers in plain decimal."""
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in FEATURE_FIELDS])


def write_job_files(rows: DataFrame, path: str, order: str = "seq") -> None:
    """One ``fonts.text`` per job folder ``<path>/batch=<batch>/job_id=<job_id>``, lines in ``order`` order."""
    lines = rows.select("batch", "job_id", order, _one_line(feature_line(rows)).alias("value"))
    write_files_by_job(lines.repartition("batch", "job_id").sortWithinPartitions("batch", "job_id", order), path, FEATURES_FILE)


def write_feature_table(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("batch").parquet(path)


def read_job_files(spark, path: str) -> DataFrame:
    """Lines written by ``write_job_files`` split back into fields on their first six tabs."""
    text = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 7)
    return text.select(
        "batch",
        "job_id",
        F.get(parts, 0).alias("kind"),
        F.get(parts, 1).alias("page_label"),
        F.get(parts, 2).try_cast("int").alias("x0"),
        F.get(parts, 3).try_cast("int").alias("y0"),
        F.get(parts, 4).try_cast("int").alias("x1"),
        F.get(parts, 5).try_cast("int").alias("y1"),
        _with_breaks(F.get(parts, 6)).alias("text"),
    )


TOKEN_FIELDS = ("token_no", "word", "pos", "ner", "lemma", "dep", "head")


def token_line(tokens: DataFrame) -> Column:
    """A token as its nine tab-separated fields; the page boxes as '[p<page>l<x0>t<y0>r<x1>b<y1>, ...],'."""
    boxes = F.transform(
        F.coalesce(F.col("boxes"), F.array()),
        lambda b: F.format_string("p%dl%dt%dr%db%d", b["page"], b["x0"], b["y0"], b["x1"], b["y1"]),
    )
    provenance = F.concat(F.lit("["), F.array_join(boxes, ", "), F.lit("],"))
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TOKEN_FIELDS]
    sentence = F.concat(F.lit("SENT_"), F.coalesce(F.col("sent_no").cast("string"), F.lit("")))
    return F.concat_ws("\t", *fields, sentence, provenance)


def write_token_files(tokens: DataFrame, path: str) -> None:
    """One ``input.text`` per (batch, job_id) folder: lines in sentence and token order, a blank line after each sentence.

    Rows are hash-partitioned by job, so the per-sentence window and the sort
    reuse that partitioning and each job's file is written by one task.
    """
    by_job = tokens.repartition("batch", "job_id")
    last = F.col("token_no") == F.max("token_no").over(Window.partitionBy("batch", "job_id", "sent_no"))
    lines = by_job.select(
        "batch", "job_id", "sent_no", "token_no", F.concat(token_line(tokens), F.when(last, F.lit("\n")).otherwise(F.lit(""))).alias("value")
    )
    write_files_by_job(lines.sortWithinPartitions("batch", "job_id", "sent_no", "token_no"), path, TOKENS_FILE)
