"""Plug-in stages and delivery: failure isolation, held-out accuracy and incremental export."""

from __future__ import annotations

import hashlib
import os
import struct
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import catalog as C
from corpusflow.plugins import annotate as A
from corpusflow.plugins import recognize as R
from corpusflow.plugins.shipping import ship_package
from corpusflow.sinks.export import deliver
from corpusflow.sources.tables import read_table


def test_bad_page_fails_only_its_document(spark):
    ship_package(spark)
    # Made-up source tree: a good two-page PDF, a PDF whose second page is not text, and a TIFF folder.
    rows = [
        ("/corpus/J/a.pdf", b"%PDF-1.4\nfirst page\x0csecond page"),
        ("/corpus/J/b.pdf", b"%PDF-1.4\nfine\x0c\xff\xfe broken"),
        ("/corpus/J/c/0002.tif", b"II*\x00two"),
        ("/corpus/J/c/0001.TIF", b"II*\x00one"),
        ("/corpus/J/c/.DS_Store", b""),
    ]
    files = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in rows], "path string, length bigint, content binary")
    results = R.recognize_pages(R.split_pages(C.scan_corpus(files, "content")))
    assert sorted((r["document"], r["page_no"], r["path"]) for r in results.collect()) == [
        ("/corpus/J/a.pdf", 1, "/corpus/J/a.pdf"), ("/corpus/J/a.pdf", 2, "/corpus/J/a.pdf"),
        ("/corpus/J/b.pdf", 1, "/corpus/J/b.pdf"), ("/corpus/J/b.pdf", 2, "/corpus/J/b.pdf"),
        ("/corpus/J/c/", 1, "/corpus/J/c/0001.TIF"), ("/corpus/J/c/", 2, "/corpus/J/c/0002.tif"),
    ]
    out = {r["document"]: r for r in R.roll_up(results).collect()}
    assert out["/corpus/J/a.pdf"]["ok"] and out["/corpus/J/a.pdf"]["chars"] == len("first page") + len("second page")
    assert not out["/corpus/J/b.pdf"]["ok"] and out["/corpus/J/b.pdf"]["failed_pages"] == 1
    assert "UnicodeDecodeError" in out["/corpus/J/b.pdf"]["first_error"]
    images = out["/corpus/J/c/"]
    assert not images["ok"] and images["pages"] == images["failed_pages"] == 2 and images["chars"] == 0
    assert images["first_error"] == "no engine chosen for tif pages"


def test_typeface_reader_reads_dusty_pages_of_both_polarities(spark, data_dir):
    face = {r["character"]: r["pixel_rows"] for r in read_table(spark, os.path.join(data_dir, "sf0.01"), "typeface").collect()}
    lines = ["The quick brown fox", "", "jumps; over 13 (dogs)"]
    cells = np.array([[face[c] for c in line.ljust(24)] for line in lines], np.uint8)
    pixels = np.unpackbits(cells.transpose(0, 2, 1).reshape(-1, 24), axis=1)
    # Made-up dust: one flipped pixel in a hundred, never two in one character cell.
    pixels[5::12, 3::16] ^= 1
    for black_is_one in (True, False):
        tags = [(256, 192), (257, len(pixels)), (258, 1), (259, 1), (262, 0 if black_is_one else 1), (273, 100)]
        head = struct.pack("<4sIH", b"II*\0", 8, len(tags)) + b"".join(struct.pack("<HHII", t, 4, 1, v) for t, v in tags)
        page = head.ljust(100, b"\0") + np.packbits(pixels if black_is_one else 1 - pixels, axis=1).tobytes()
        read = R.typeface_reader(face)()
        assert read(page) == "\n".join(lines)
        with pytest.raises(ValueError, match="broken off"):
            read(page[:-1])


def test_annotations_of_held_out_articles(spark, data_dir):
    tokens = read_table(spark, os.path.join(data_dir, "sf0.01"), "annotation_tokens")
    held = F.crc32("article_id") % 3 == 0
    place, values = ["article_id", "sent_no", "token_no"], ["pos", "ner", "lemma", "dep", "head"]
    bare = tokens.where(held).withColumns({c: F.lit(None).cast(tokens.schema[c].dataType) for c in values})
    found = A.annotate(bare, ["article_id"], tokens.where(~held)).select(*place, *[F.col(c).alias(f"found_{c}") for c in values])
    right = tokens.join(found, place).select(*[F.avg((F.col(c) == F.col(f"found_{c}")).cast("int")).alias(c) for c in values]).first()
    assert min(right["pos"], right["ner"], right["lemma"], right["dep"]) > 0.95 and right["head"] > 0.9


def test_given_annotations_stay_and_none_is_missing(spark, data_dir):
    tokens = read_table(spark, os.path.join(data_dir, "sf0.01"), "annotation_tokens")
    place, values = ["article_id", "sent_no", "token_no", "word"], ["pos", "ner", "lemma", "dep", "head"]
    given = {tuple(r[c] for c in place): r for r in tokens.collect()}
    filled = A.annotate(tokens, ["article_id"]).collect()
    assert len(filled) == len(given)
    for r in filled:
        before = given[tuple(r[c] for c in place)]
        assert all(r[c] is not None and before[c] in (None, r[c]) for c in values)
        assert (r["dep"] == "_") == (r["head"] == 0)
    sentences = {}
    for r in filled:
        sentences.setdefault((r["article_id"], r["sent_no"]), {})[r["token_no"]] = r["head"]
    for heads in sentences.values():
        for node in heads:
            for _ in heads:
                node = heads.get(node, 0)
            assert node == 0


def test_few_sentences_are_held_as_python_objects_at_once():
    answers = [{"level": k % 5, "n": -k - 1, "answer": {"dep": "dep", "distance": k % 7 - 3}} for k in range(15)]
    sentence = [{"token_no": t, "given": None, "answers": answers} for t in range(1, 21)]
    sentences = pa.array([sentence] * 1000)
    tracemalloc.start()
    found = A._parsed.func(sentences)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1000 and {len(tokens) for tokens in found.to_pylist()} == {20}
    assert peak < 40 << 20


def test_export_round_trip_and_second_run_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="delivery-")
    manifest = spark.createDataFrame(
        [("ocr_run_2015/a1/page-1.html", "/src/a/page-1.html"), ("nlp_run_2015/a1/input.text", "/src/a/input.text"),
         ("ocr_run_2015/a2/page-1.html", "/src/missing.html")],
        "target string, source_path string",
    )
    body = {"/src/a/page-1.html": "<p>é</p>", "/src/a/input.text": "1\tx\n"}
    sources = spark.createDataFrame(list(body.items()), "path string, content string").select(
        "path", F.encode("content", "UTF-8").alias("content")
    )
    first = {r["target"]: r for r in deliver(spark, manifest, sources, root).collect()}
    assert set(first) == {"ocr_run_2015/a1/page-1.html", "nlp_run_2015/a1/input.text"}
    for target, row in first.items():
        data = open(os.path.join(root, target), "rb").read()
        assert data == body[row["source_path"]].encode() and row["sha1"] == hashlib.sha1(data).hexdigest()
    assert deliver(spark, manifest, sources, root).count() == 0
    changed = sources.withColumn("content", F.when(F.col("path").endswith(".text"), F.encode(F.lit("2\ty\n"), "UTF-8")).otherwise(F.col("content")))
    again = [r["target"] for r in deliver(spark, manifest, changed, root).collect()]
    assert again == ["nlp_run_2015/a1/input.text"]
    assert os.path.exists(os.path.join(root, "ocr_run_2015/a1/page-1.html"))
