"""Reading a made-up folder tree into the shapes of the input tables."""

from __future__ import annotations

import os
import tempfile

from corpusflow.operators import catalog as C
from corpusflow.sources.artifacts import scan_job_outputs
from corpusflow.sources.files import file_tree, text_files
from corpusflow.sources.joblogs import scan_job_events


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_tree_listing_and_text_files(spark):
    # A made-up source tree and job folder; the journal folder name has spaces.
    root = tempfile.mkdtemp(prefix="tree-")
    corpus = os.path.join(root, "corpus", "Earth Planets and Moons")
    write(os.path.join(corpus, "S1.pdf"), b"%PDF-1.4\nx")
    write(os.path.join(corpus, "S2.PDF"), b"%PDF-1.4\ny")
    write(os.path.join(corpus, "S3", "0001.tif"), b"II*\x00")
    write(os.path.join(corpus, "notes.txt"), b"n")
    runs = os.path.join(root, "home", "runner", "run_2015", "runs", "submit_24Feb_out", "job000001")
    write(os.path.join(runs, "process.log"), b"000 (1.000.000) 02/24 10:00:00 Job submitted\n...\n")
    write(os.path.join(runs, "page-1.html"), b"<html/>")

    docs = C.scan_corpus(file_tree(spark, os.path.join(root, "corpus")))
    got = sorted((r["path"], r["suffix"], r["length"]) for r in docs.collect())
    assert got == [
        (os.path.join(corpus, "S1.pdf"), "pdf", 10),
        (os.path.join(corpus, "S2.PDF"), "pdf", 10),
        (os.path.join(corpus, "S3", "0001.tif"), "tif", 4),
    ]
    listing = file_tree(spark, os.path.join(root, "home"), with_content=False)
    assert "content" not in listing.columns
    arts = scan_job_outputs(listing).collect()
    assert sorted(a["name"] for a in arts) == ["page-1.html", "process.log"]
    assert {a["batch"] for a in arts} == {"submit_24Feb"} and {a["tag"] for a in arts} == {"run_2015"}
    logs = text_files(spark, os.path.join(root, "home"), "process.log")
    events = scan_job_events(logs).collect()
    assert [(e["batch"], e["job_id"], e["code"]) for e in events] == [("submit_24Feb", "job000001", "000")]
