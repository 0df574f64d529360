"""Reading the catalog export: broken lines, odd tags, and fields that are absent, unknown or in another order."""

from __future__ import annotations

import json

from corpusflow.sources.catalog import load_stage_state
from corpusflow.sources.catalog_export import FIELDS, parse_export, read_export


def test_odd_and_broken_lines(spark, tmp_path):
    entry = {"harvested": True, "success": False, "filename": ["/a/b c"], "contents": []}
    whole = {"_id": {"$oid": "a1"}, "title": " Två\u2028rader\r\noch \"citat\" ", "URL": "u", "vol": 3, "ocr_processing": {"": entry, "run.1 $x": {}, "\n": entry}}
    lines = [
        json.dumps(whole),
        json.dumps({"nlp_processing": {"t": entry}, "later": [1, {"a": 2}], "url": "other", "_id": {"$oid": "a2", "more": 1}}, ensure_ascii=False),
        json.dumps(whole)[:-1],
        json.dumps({"title": "no id"}),
        json.dumps({"_id": {"$oid": "a3"}, "vol": "three"}),
        "not json",
        "[]",
        "",
        "   ",
    ]
    (tmp_path / "export.json").write_text("\n".join(lines), encoding="utf-8")
    articles, broken = parse_export(read_export(spark, str(tmp_path / "export.json")))
    rows = {r.article_id: r for r in articles.collect()}
    assert set(rows) == {"a1", "a2"} and articles.columns == ["article_id", *FIELDS]
    assert rows["a1"].title == whole["title"] and (rows["a1"].url, rows["a1"].vol, rows["a1"].issue) == ("u", 3, None)
    assert rows["a2"].url is None and rows["a2"].title is None
    assert sorted(r.line for r in broken.collect()) == sorted(lines[2:7])
    tags = {(r.article_id, r.stage, r.tag): r.files for r in load_stage_state(articles).collect()}
    assert tags == {("a1", "ocr", ""): ["/a/b c"], ("a1", "ocr", "run.1 $x"): None, ("a1", "ocr", "\n"): ["/a/b c"], ("a2", "nlp", "t"): ["/a/b c"]}
