"""nlp token files (``input.text``): nine tab-separated fields per token, blank line per sentence.

Each file stays one row holding its token array, so per-file profiles need no
shuffle; ``explode_tokens`` gives the token table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.paths import batch_of_folder, job_path_parts

# One page box of the provenance field: p<page>l<x0>t<y0>r<x1>b<y1>.
PAGE_BOX_RE = r"p(-?\d+)l(-?\d+)t(-?\d+)r(-?\d+)b(-?\d+)"
FIELDS = 9


def page_boxes(provenance: Column) -> Column:
    """Every page box of a provenance field in order, whatever brackets, commas and spaces surround them."""
    groups = [F.regexp_extract_all(provenance, F.lit(PAGE_BOX_RE), i) for i in range(1, 6)]
    zipped = F.arrays_zip(*[g.alias(f"g{i}") for i, g in enumerate(groups, 1)])
    return F.transform(
        zipped,
        lambda z: F.struct(
            z["g1"].try_cast("int").alias("page"),
            z["g2"].try_cast("int").alias("x0"),
            z["g3"].try_cast("int").alias("y0"),
            z["g4"].try_cast("int").alias("x1"),
            z["g5"].try_cast("int").alias("y1"),
        ),
    )


def file_tokens(content: Column) -> Column:
    """The tokens of a file: lines with exactly nine fields, no quoting, spaces kept."""
    lines = F.filter(F.split(content, "\n"), lambda ln: F.trim(F.replace(ln, F.lit("\r"), F.lit(""))) != "")

    def token(fields: Column) -> Column:
        return F.struct(
            F.regexp_extract(F.get(fields, 7), r"^SENT_(\d+)$", 1).try_cast("int").alias("sent_no"),
            F.get(fields, 0).try_cast("int").alias("token_no"),
            F.get(fields, 1).alias("word"),
            F.get(fields, 2).alias("pos"),
            F.get(fields, 3).alias("ner"),
            F.get(fields, 4).alias("lemma"),
            F.get(fields, 5).alias("dep"),
            F.get(fields, 6).try_cast("int").alias("head"),
            page_boxes(F.get(fields, 8)).alias("boxes"),
        )

    split = F.transform(lines, lambda ln: F.split(F.regexp_replace(ln, "\r$", ""), "\t"))
    return let(split, lambda rows: F.transform(F.filter(rows, lambda f: F.size(f) == FIELDS), token))


def scan_token_files(token_files: DataFrame) -> DataFrame:
    """One row per token file: batch, job_id, path and its ``tokens`` array."""
    parts = job_path_parts(F.col("path"))
    return token_files.select(
        batch_of_folder(parts["folder"]).alias("batch"),
        parts["job_id"].alias("job_id"),
        "path",
        file_tokens(F.col("content")).alias("tokens"),
    )


def explode_tokens(files: DataFrame) -> DataFrame:
    return explode_rows(files, ["batch", "job_id"], F.col("tokens"), "t").select("batch", "job_id", "t.*")


def token_profile(files: DataFrame) -> DataFrame:
    """Per token file: tokens, sentences, pages covered, multi-box, unboxed, roots, bad dependencies."""
    t = F.col("tokens")
    return files.select(
        "batch",
        "job_id",
        F.size(t).cast("bigint").alias("tokens"),
        F.size(F.array_distinct(F.transform(t, lambda x: x["sent_no"]))).cast("bigint").alias("sentences"),
        F.size(F.array_distinct(F.flatten(F.transform(t, lambda x: F.transform(x["boxes"], lambda b: b["page"])))))
        .cast("bigint")
        .alias("pages"),
        F.size(F.filter(t, lambda x: F.size(x["boxes"]) >= 2)).cast("bigint").alias("multi_box"),
        F.size(F.filter(t, lambda x: F.size(x["boxes"]) == 0)).cast("bigint").alias("unboxed"),
        F.size(F.filter(t, lambda x: x["head"] == 0)).cast("bigint").alias("roots"),
        F.size(
            F.filter(t, lambda x: F.coalesce(x["dep"] == "_", F.lit(False)) != F.coalesce(x["head"] == 0, F.lit(False)))
        )
        .cast("bigint")
        .alias("bad_dep"),
    )
