"""Word-level hOCR pages (``page-<n>.html``) as per-page word arrays.

A page stays one row holding the array of its words, each with its block,
paragraph and line numbers, box and clean text, so that junk-block removal,
dehyphenation and tokenization run inside the page's row without a shuffle.
``explode_words`` gives one row per word when a table is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.markup import HOCR_ENTITIES, box, decode_entities, strip_tags
from corpusflow.functions.paths import batch_of_folder, job_path_parts

# Opening tags of blocks, paragraphs and lines, and whole word spans, in document order.
ELEMENT_RE = (
    r"(?s)<(?:div|p|span)\b[^>]*?\bclass=['\"](?:ocr_carea|ocr_par|ocr_line)['\"][^>]*>"
    r"|<span\b[^>]*?\bclass=['\"]ocrx_word['\"][^>]*>.*?</span>"
)
CLASS_RE = r"\bclass=['\"](ocr_carea|ocr_par|ocr_line|ocrx_word)['\"]"
BBOX_RE = r"bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)"
WORD_INNER_RE = r"(?s)^<span\b[^>]*>(.*)</span>$"


def page_number(path: Column) -> Column:
    return F.regexp_extract(path, r"page-(\d+)\.html$", 1).try_cast("int")


def _before_each_word(classes: Column, cls: str) -> Column:
    """For every word, how many ``cls`` elements precede it, in one pass.

    Keep only ``cls`` elements and words, in document order: a word's place in
    that list minus its place among the words is the count of ``cls`` before it.
    """
    kept = F.filter(classes, lambda c: (c == cls) | (c == "ocrx_word"))
    placed = F.transform(kept, lambda c, m: F.struct(c.alias("c"), m.alias("m")))
    return F.transform(F.filter(placed, lambda x: x["c"] == "ocrx_word"), lambda x, j: (x["m"] - j).cast("int"))


def page_words(content: Column) -> Column:
    """The words of a page, numbered in document order with their enclosing elements."""
    elements = F.regexp_extract_all(content, F.lit(ELEMENT_RE), 0)

    def classify(els: Column) -> Column:
        return F.struct(els.alias("els"), F.transform(els, lambda e: F.regexp_extract(e, CLASS_RE, 1)).alias("classes"))

    def index(found: Column) -> Column:
        classes = found["classes"]
        words = F.filter(
            F.transform(found["els"], lambda e, i: F.struct(e.alias("e"), F.get(classes, i).alias("c"))),
            lambda x: x["c"] == "ocrx_word",
        )
        return F.struct(
            words.alias("words"),
            _before_each_word(classes, "ocr_carea").alias("blocks"),
            _before_each_word(classes, "ocr_par").alias("pars"),
            _before_each_word(classes, "ocr_line").alias("lines"),
        )

    def number(z: Column) -> Column:
        def word(w: Column, j: Column) -> Column:
            e = w["e"]
            tag = F.regexp_extract(e, r"^<span\b[^>]*>", 0)
            return F.struct(
                F.get(z["blocks"], j).alias("block_no"),
                F.get(z["pars"], j).alias("par_no"),
                F.get(z["lines"], j).alias("line_no"),
                (j + 1).cast("int").alias("word_no"),
                decode_entities(strip_tags(F.regexp_extract(e, WORD_INNER_RE, 1)), HOCR_ENTITIES, None).alias("text"),
                box(*[F.regexp_extract(tag, BBOX_RE, k).try_cast("int") for k in range(1, 5)]).alias("box"),
            )

        return F.transform(z["words"], word)

    return let(let(let(elements, classify), index), number)


def scan_pages(hocr_pages: DataFrame) -> DataFrame:
    """One row per page file: batch, job_id, page, path and its ``words`` array."""
    parts = job_path_parts(F.col("path"))
    return hocr_pages.select(
        batch_of_folder(parts["folder"]).alias("batch"),
        parts["job_id"].alias("job_id"),
        page_number(F.col("path")).alias("page"),
        "path",
        page_words(F.col("content")).alias("words"),
    )


def explode_words(pages: DataFrame, words: str = "words") -> DataFrame:
    """One row per word: batch, job_id, page, block_no, par_no, line_no, word_no, text, x0..y1."""
    return explode_rows(pages, ["batch", "job_id", "page"], F.col(words), "w").select(
        "batch",
        "job_id",
        "page",
        "w.block_no",
        "w.par_no",
        "w.line_no",
        "w.word_no",
        "w.text",
        "w.box.x0",
        "w.box.y0",
        "w.box.x1",
        "w.box.y1",
    )
