"""Column expressions over job-folder paths, batch names and source paths.

Job files live at ``<root>/<tag>/runs/<folder>/<job_id>/<name>``. The folder is the
batch name followed by the stage's output suffix, so the stage is read from the
folder (or batch) name and the batch is the folder with that suffix removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output-folder suffix of each stage.
STAGE_SUFFIXES = {
    "ocr": "_out",
    "cuneiform": "_out",
    "nlp": "_out_NLP",
    "fonttype": "_out_FontType",
}

# Base of every article URL in the catalog; the article's file stem follows it.
ARTICLE_URL_PREFIX = "https://api.example.org/content/article/pii/"

# The four stages; nlp runs after ocr and fonttype after cuneiform.
STAGES = ("ocr", "nlp", "cuneiform", "fonttype")
UPSTREAM = {"nlp": "ocr", "fonttype": "cuneiform"}

JOB_PATH_RE = r"^.*/([^/]+)/runs/([^/]+)/([^/]+)/([^/]+)$"
JOB_ID_RE = r"^job[0-9]{6}$"


def stage_of(name: Column) -> Column:
    """Stage named by a folder or batch name: the first of NLP, FontType, cuneiform, else ocr."""
    return (
        F.when(name.contains("NLP"), F.lit("nlp"))
        .when(name.contains("FontType"), F.lit("fonttype"))
        .when(name.contains("cuneiform"), F.lit("cuneiform"))
        .otherwise(F.lit("ocr"))
    )


def stage_suffix(stage: Column) -> Column:
    """Output-folder suffix of a stage."""
    expr = None
    for name, suffix in STAGE_SUFFIXES.items():
        expr = F.when(stage == name, F.lit(suffix)) if expr is None else expr.when(stage == name, F.lit(suffix))
    return expr


def batch_of_folder(folder: Column) -> Column:
    """Batch name: the folder with every occurrence of its stage's suffix removed."""
    return F.replace(folder, stage_suffix(stage_of(folder)), F.lit(""))


def job_path_parts(path: Column) -> dict[str, Column]:
    """tag, folder, job_id and name of a job-file path ('' when the path has another shape)."""
    return {
        "tag": F.regexp_extract(path, JOB_PATH_RE, 1),
        "folder": F.regexp_extract(path, JOB_PATH_RE, 2),
        "job_id": F.regexp_extract(path, JOB_PATH_RE, 3),
        "name": F.regexp_extract(path, JOB_PATH_RE, 4),
    }


def job_file_path(runs_root: str, batch: Column, job_id: Column, name: str) -> Column:
    """Full path of a file in a job folder under ``runs_root`` for the batch's stage."""
    return F.concat(
        F.lit(runs_root.rstrip("/") + "/"), batch, stage_suffix(stage_of(batch)), F.lit("/"), job_id, F.lit("/" + name)
    )


def last_segment(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Last path segment up to its first dot (the whole segment when it has none)."""
    return F.substring_index(last_segment(path), ".", 1)


def lower_suffix(path: Column) -> Column:
    """Lower-cased text after the last dot of the last segment; NULL when it has no dot."""
    seg = last_segment(path)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1)))


def parent_folder(path: Column) -> Column:
    """Path up to and excluding its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def glob_regex(glob: str) -> str:
    """Java regex for a file-name glob in which '*' matches any run and all else is literal."""
    parts = glob.split("*")
    return "^" + ".*".join(_quote(p) for p in parts) + "$"


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def batch_date_key(batch: Column) -> Column:
    """Month and day of a batch name 'submit_[n_]<ddMon>...' as MMdd, NULL when absent."""
    day = F.regexp_extract(batch, r"^submit_(?:\d+_)?(\d{2})([A-Z][a-z]{2})", 1)
    mon = F.regexp_extract(batch, r"^submit_(?:\d+_)?(\d{2})([A-Z][a-z]{2})", 2)
    month = F.expr(
        "array('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')"
    )
    pos = F.array_position(month, mon)
    return F.when((day != "") & (pos > 0), F.format_string("%02d%s", pos.cast("int"), day))


def batch_name(day: dt.date, suffix: str = "", number: int | None = None) -> Column:
    """Batch name 'submit_[<n>_]<ddMon><suffix>', e.g. submit_01Apr or submit_7_03Mar_NLP.

    The day and month come from ``day`` (English month abbreviation).
    """
    label = F.date_format(F.lit(day.isoformat()).cast("date"), "ddMMM")
    prefix = "submit_" if number is None else f"submit_{number}_"
    return F.concat(F.lit(prefix), label, F.lit(suffix))
