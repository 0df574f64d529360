"""Character-level OCR pages (``cuneiform-page-<nnnn>.bmp.html``) as layout lines.

Each physical line of a page file holds at most one layout line: the first
``ocr_line`` span followed, shortest match, by its raw markup and the
``ocr_cinfo`` span listing four integers per character. All parsing happens
inside the page's row; no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows
from corpusflow.functions.markup import int_quads
from corpusflow.functions.paths import batch_of_folder, job_path_parts

# One layout line per physical line: line id, bbox, raw markup and the x_bboxes list, in one group that LINE_PARTS cut.
LINE_RE = (
    r"(?md)^[^\n]*?<span class='ocr_line' id='([^'\n]*' title=\"bbox -?\d+ -?\d+ -?\d+ -?\d+\">"
    r"[^\n]*?<span class='ocr_cinfo' title=\"x_bboxes [^\"\n]*)\">"
)
LINE_PARTS = ("' title=\"bbox ", '">', "<span class='ocr_cinfo' title=\"x_bboxes ")

LINE_COLUMNS = ("batch", "job_id", "page_label", "line_no", "line_id", "x0", "y0", "x1", "y1", "markup", "char_boxes")


def page_label(path) -> F.Column:
    """File name without 'cuneiform-page-' and '.html', e.g. '0001.bmp'."""
    name = F.substring_index(path, "/", -1)
    return F.replace(F.replace(name, F.lit("cuneiform-page-"), F.lit("")), F.lit(".html"), F.lit(""))


def scan_layout_lines(cuneiform_pages: DataFrame) -> DataFrame:
    """One row per layout line with its file ``path`` kept as the line's identity."""
    parts = job_path_parts(F.col("path"))
    named = cuneiform_pages.select(
        batch_of_folder(parts["folder"]).alias("batch"),
        parts["job_id"].alias("job_id"),
        page_label(F.col("path")).alias("page_label"),
        "path",
        "content",
    )
    found = F.regexp_extract_all(F.col("content"), F.lit(LINE_RE), 1)
    after_id, after_box, before_boxes = LINE_PARTS
    lines = explode_rows(named, ["batch", "job_id", "page_label", "path"], found, "line", "pos")
    lines = lines.withColumn("line_id", F.substring_index("line", after_id, 1))
    lines = lines.withColumn("line", F.substr("line", F.length("line_id") + len(after_id) + 1))
    # The list of boxes holds no quotation mark, so it follows the last mark of its kind.
    pages = lines.withColumns({"bbox": F.substring_index("line", after_box, 1), "boxes": F.substring_index("line", before_boxes, -1)})
    head = F.length("bbox") + len(after_box)
    markup = F.substr("line", head + 1, F.length("line") - head - F.length("boxes") - len(before_boxes))
    numbers = F.transform(F.filter(F.split("boxes", " "), lambda s: s != ""), lambda s: s.try_cast("int"))
    return pages.select(
        "batch",
        "job_id",
        "page_label",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line_id",
        *[F.get(F.split("bbox", " "), F.lit(k)).try_cast("int").alias(name) for k, name in enumerate(("x0", "y0", "x1", "y1"))],
        markup.alias("markup"),
        int_quads(numbers).alias("char_boxes"),
        "path",
    )
