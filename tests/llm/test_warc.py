"""Archives written and read back."""

from __future__ import annotations

import hashlib
import random

from corpusflow.llm.warc import digest, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(3)
    bodies = [None, "", "<p>é</p>", "<p>shared</p>\r\n\r\nWARC/1.1\r\n", "x" * 70_000]
    rows = [(k, None if k == 3 else f"http://a.org/é {k}\r\nX: y", rng.choice(bodies) if k % 3 else f"<b>{k}</b>" * 50) for k in range(200)]
    pages = spark.createDataFrame([*rows, (None, "u", "<p>no id</p>")], "page_id long, url string, html string").repartition(4)
    folder = str(tmp_path / "archive")
    manifest = write_archives(pages, folder, file_bytes=3000)
    assert manifest.count() > 4
    for m in manifest.collect():
        data = (tmp_path / "archive" / m.file).read_bytes()
        assert (len(data), hashlib.sha1(data).hexdigest()) == (m.bytes, m.sha1)
    got = {r.page_id: r for r in read_archives(manifest, folder).collect()}
    last = {(h or ""): k for k, _, h in rows}
    for k, _, html in rows:
        body, kept = (html or "").encode(), last[html or ""]
        expected = (len(body), digest(body), "response", None, body) if kept == k else (len(body), digest(body), "revisit", kept, None)
        r = got[k]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) == expected
    assert got[None].record_type == "response" and len(got) == 201
    again = write_archives(pages, str(tmp_path / "again"), file_bytes=3000)
    assert sorted(again.collect()) == sorted(manifest.collect())


def test_small_payloads_are_never_revisits_and_empty_tables_write_nothing(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    got = read_archives(write_archives(pages, str(tmp_path / "a"), smallest_revisit=3), str(tmp_path / "a"), payloads=False)
    assert {r.page_id: r.refers_to for r in got.collect()} == {1: None, 2: None, 3: 4, 4: None}
    assert write_archives(pages.limit(0), str(tmp_path / "b")).count() == 0
