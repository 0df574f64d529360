"""Page recognition as a distributed job with a choice of engines.

Documents fan out to pages (a PDF splits into pages, a folder of TIFF files has one page per
file), every chosen engine runs on every page inside ``mapInPandas`` where the file was read,
so no file is shuffled, and the texts roll up per document. An engine error becomes a row with
its message, so a bad page fails its document, never the run.

Engines: ``text_layer`` reads the text layer of a PDF page and fails on bytes that are not
UTF-8, which is how a scanned-only page shows up. ``typeface_reader`` reads page images set in
a known fixed-width typeface. ``byte_signature`` fingerprints any page, for finding equal ones.
Callers add their own, such as a general OCR program.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An engine factory is called once per task and returns the per-page function.
EngineFactory = Callable[[], Callable[[bytes], str]]

PDF_HEADER = b"%PDF-"
PAGE_BREAK = "\f"


def text_layer() -> Callable[[bytes], str]:
    def run(page: bytes) -> str:
        if page.startswith(PDF_HEADER):
            page = page.split(b"\n", 1)[1] if b"\n" in page else b""
        return page.decode("utf-8")

    return run


def byte_signature() -> Callable[[bytes], str]:
    def run(page: bytes) -> str:
        return hashlib.sha1(page).hexdigest()

    return run


# TIFF tags and field types that uncompressed black-and-white images use.
WIDTH, HEIGHT, BITS, COMPRESSION, BLACK, STRIPS = 256, 257, 258, 259, 262, 273
FIELD_FORMATS = {3: "<H", 4: "<I"}


def bilevel_image(data: bytes) -> np.ndarray:
    """The rows of an uncompressed one-strip TIFF image as bytes of eight pixels each; set bits are black."""
    if data[:4] != b"II*\0":
        raise ValueError("not a little-endian TIFF file")
    start = struct.unpack_from("<I", data, 4)[0]
    tags = {}
    for n in range(struct.unpack_from("<H", data, start)[0]):
        tag, kind, count = struct.unpack_from("<HHI", data, start + 2 + 12 * n)
        if count == 1 and kind in FIELD_FORMATS:
            tags[tag] = struct.unpack_from(FIELD_FORMATS[kind], data, start + 10 + 12 * n)[0]
    if tags.get(BITS, 1) != 1 or tags.get(COMPRESSION, 1) != 1 or STRIPS not in tags:
        raise ValueError("not an uncompressed black-and-white image in one strip")
    row_bytes = -(-tags[WIDTH] // 8)
    if len(data) < tags[STRIPS] + row_bytes * tags[HEIGHT]:
        raise ValueError("the image is broken off")
    pixels = np.frombuffer(data, np.uint8, row_bytes * tags[HEIGHT], tags[STRIPS]).reshape(tags[HEIGHT], row_bytes)
    return pixels if tags[BLACK] == 0 else ~pixels


def typeface_reader(glyphs: dict[str, list[int]]) -> EngineFactory:
    """An engine for images whose characters stand in a grid from the top left corner.

    ``glyphs`` maps each character to its pixel rows from the top, one byte each. Every cell of
    the grid is read as the character that differs from it in the fewest pixels, so specks of
    dust do no harm. Spaces at line ends and empty lines at the page end are left out.
    """
    characters = np.array(list(glyphs))
    shapes = np.array(list(glyphs.values()), np.uint8)

    def factory() -> Callable[[bytes], str]:
        def run(page: bytes) -> str:
            image, height = bilevel_image(page), shapes.shape[1]
            lines = []
            for top in range(0, len(image) - height + 1, height):
                cells = image[top : top + height].T
                differing = np.bitwise_count(cells[:, None, :] ^ shapes[None]).sum(axis=2, dtype=np.int32)
                lines.append("".join(characters[differing.argmin(axis=1)]).rstrip())
            return "\n".join(lines).rstrip("\n")

        return run

    return factory


ENGINES: dict[str, EngineFactory] = {"text_layer": text_layer, "byte_signature": byte_signature}
# Engines chosen per document kind. Page images need one that knows their typeface.
DEFAULT_CHOICE = {"pdf": ["text_layer"]}


def split_pages(documents: DataFrame) -> DataFrame:
    """Pages of documents: document, kind, path, page_no (from 1; null for TIFF pages), page (bytes).

    ``documents`` are source-tree rows with path, suffix, folder and content.
    PDFs split at form feeds (bytes are kept exactly through ISO-8859-1);
    the TIFF files of one folder form one document.
    """
    pdf = documents.where(F.col("suffix") == "pdf").select(
        F.col("path").alias("document"),
        F.lit("pdf").alias("kind"),
        "path",
        F.posexplode(F.split(F.decode("content", "ISO-8859-1"), PAGE_BREAK)).alias("i", "text"),
    )
    tif = documents.where(F.col("suffix").startswith("tif")).select(
        F.concat("folder", F.lit("/")).alias("document"), F.lit("tif").alias("kind"), "path", F.lit(None).cast("int").alias("page_no"), F.col("content").alias("page")
    )
    return pdf.select("document", "kind", "path", (F.col("i") + 1).cast("int").alias("page_no"), F.encode("text", "ISO-8859-1").alias("page")).unionByName(tif)


RESULT_SCHEMA = "document string, kind string, path string, page_no int, engine string, text string, error string"


def recognize_pages(pages: DataFrame, choice: dict[str, list[str]] | None = None, engines: dict[str, EngineFactory] | None = None) -> DataFrame:
    """Every chosen engine on every page: document, kind, path, page_no, engine, and text or error.

    A page of a kind without an engine has one row that says so.

    TIFF pages are numbered in file-name order, after recognition, when only texts are left to move.
    """
    choice = choice or DEFAULT_CHOICE
    engines = engines or ENGINES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready: dict[str, Callable[[bytes], str]] = {}
        for batch in batches:
            rows = []
            for page in batch.itertuples(index=False):
                if not choice.get(page.kind):
                    rows.append((page.document, page.kind, page.path, page.page_no, None, None, f"no engine chosen for {page.kind} pages"))
                for engine in choice.get(page.kind, []):
                    text = error = None
                    try:
                        if engine not in ready:
                            ready[engine] = engines[engine]()
                        text = ready[engine](bytes(page.page or b""))
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    rows.append((page.document, page.kind, page.path, page.page_no, engine, text, error))
            done = pd.DataFrame(rows, columns=["document", "kind", "path", "page_no", "engine", "text", "error"])
            yield done.astype({"page_no": "Int32"})

    by_name = Window.partitionBy("document").orderBy("path")
    return pages.mapInPandas(run, RESULT_SCHEMA).withColumn("page_no", F.coalesce("page_no", F.dense_rank().over(by_name)))


def roll_up(results: DataFrame) -> DataFrame:
    """Per document and engine: pages, failed pages, ok, characters recognised, first error."""
    failed = F.col("error").isNotNull()
    return results.groupBy("document", "kind", "engine").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(failed).cast("bigint").alias("failed_pages"),
        F.bool_and(~failed).alias("ok"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("chars"),
        F.min_by(F.when(failed, F.col("error")), F.when(failed, F.col("page_no"))).alias("first_error"),
    )
