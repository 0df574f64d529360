"""The hOCR text chain against an independent parse with Python's HTML parser."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import text as T
from corpusflow.plans import harvest as HP
from corpusflow.plans import text as TP
from corpusflow.sources.hocr import scan_pages
from corpusflow.sources.tables import read_table

CLASSES = ("ocr_carea", "ocr_par", "ocr_line", "ocrx_word")


class WordParser(HTMLParser):
    """Words of an hOCR page with the running block, paragraph and line numbers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.counts = dict.fromkeys(CLASSES, 0)
        self.words = []
        self.depth = 0
        self.current = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class")
        if self.current is not None:
            self.depth += 1
            return
        if cls in CLASSES:
            self.counts[cls] += 1
            if cls == "ocrx_word":
                box = tuple(int(v) for v in re.search(r"bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)", a["title"]).groups())
                self.current = [self.counts["ocr_carea"], self.counts["ocr_par"], self.counts["ocr_line"], self.counts["ocrx_word"], "", box]
                self.depth = 0

    def handle_endtag(self, tag):
        if self.current is None:
            return
        if self.depth == 0:
            self.words.append(tuple(self.current[:5]) + self.current[5])
            self.current = None
        else:
            self.depth -= 1

    def handle_data(self, data):
        if self.current is not None:
            self.current[4] += data


def parse_page(content: str):
    p = WordParser()
    p.feed(content)
    p.close()
    return p.words


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "hocr_pages")


def test_words_match_html_parser(pages):
    expected = []
    for r in pages.collect():
        page = int(re.search(r"page-(\d+)\.html$", r["path"]).group(1))
        expected += [(r["path"], page, *w) for w in parse_page(r["content"])]
    got = scan_pages(pages).select("path", "page", F.inline("words")).select(
        "path", "page", "block_no", "par_no", "line_no", "word_no", "text", "box.x0", "box.y0", "box.x1", "box.y1"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def python_junk_and_joins(words):
    """Junk blocks and dehyphenated words of one page, by a plain walk."""
    blocks = {}
    for w in words:
        blocks.setdefault(w["block_no"], []).append(w)
    junk = {}
    for b, ws in blocks.items():
        if all(not w["text"].strip() for w in ws):
            junk[b] = 1
        elif not any(any(ch.isalpha() for ch in w["text"]) for w in ws):
            junk[b] = 2
    kept = [w for w in words if w["block_no"] not in junk]
    joined, i = [], 0
    while i < len(kept):
        group = [kept[i]]
        while (
            group[-1]["text"].endswith("-")
            and i + 1 < len(kept)
            and kept[i + 1]["line_no"] != group[-1]["line_no"]
        ):
            i += 1
            group.append(kept[i])
        text = "".join(w["text"][:-1] for w in group[:-1]) + group[-1]["text"]
        joined.append((group[0]["word_no"], text, len(group)))
        i += 1
    return junk, joined


def test_junk_blocks_and_dehyphenation_match_plain_walk(pages):
    p = T.drop_junk(scan_pages(pages)).withColumn("dwords", T.dehyphenate(F.col("kept")))
    for r in p.collect():
        words = [w.asDict() for w in r["words"]]
        junk, joined = python_junk_and_joins(words)
        assert {j["block_no"]: j["reason"] for j in r["junk"]} == junk
        assert [(d["word_no"], d["text"], len(d["boxes"])) for d in r["dwords"]] == joined


def test_made_up_page_with_blank_and_digit_blocks(spark):
    # A made-up page: a blank block, a digits-only block and a hyphenated word across lines.
    def word(i, text, line):
        return f"<span class='ocrx_word' id='word_1_{i}' title='bbox {i} 1 {i + 5} 9; x_wconf 90'>{text}</span>"

    content = (
        "<div class='ocr_page' id='page_1'>"
        "<div class='ocr_carea' id='block_1_1' title='bbox 0 0 9 9'><p class='ocr_par'><span class='ocr_line'>"
        + word(1, " ", 1)
        + "</span></p></div>"
        "<div class='ocr_carea' id='block_1_2' title='bbox 0 0 9 9'><p class='ocr_par'><span class='ocr_line'>"
        + word(2, "12&#8211;15", 2)
        + word(3, "(3)", 2)
        + "</span></p></div>"
        "<div class='ocr_carea' id='block_1_3' title='bbox 0 0 9 9'><p class='ocr_par'><span class='ocr_line'>"
        + word(4, "sedi-", 3)
        + "</span><span class='ocr_line'>"
        + word(5, "<em>ment</em>", 4)
        + word(6, "&amp;", 4)
        + "</span></p></div></div>"
    )
    df = spark.createDataFrame([("/home/runner/run_2015/runs/b_out/job000001/page-7.html", content)], "path string, content string")
    p = T.drop_junk(scan_pages(df)).withColumn("dwords", T.dehyphenate(F.col("kept"))).first()
    assert p["page"] == 7
    assert [w["text"] for w in p["words"]] == [" ", "12–15", "(3)", "sedi-", "ment", "&"]
    assert [(j["block_no"], j["reason"], j["n_words"]) for j in p["junk"]] == [(1, 1, 1), (2, 2, 2)]
    assert [(d["text"], len(d["boxes"])) for d in p["dwords"]] == [("sediment", 2), ("&", 1)]


def test_sentences_number_through_jobs_and_tokens_keep_boxes(spark, data_dir):
    toks = TP.split_sentences(spark, os.path.join(data_dir, "sf0.01")).collect()
    by_job = {}
    for t in toks:
        by_job.setdefault((t["batch"], t["job_id"]), []).append(t)
        assert t["boxes"], "every token keeps at least one word box"
    for rows in by_job.values():
        sents = sorted({r["sent_no"] for r in rows})
        assert sents == list(range(1, len(sents) + 1))
        per = {}
        for r in rows:
            per.setdefault(r["sent_no"], []).append(r["token_no"])
        for nos in per.values():
            assert sorted(nos) == list(range(1, len(nos) + 1))


@pytest.mark.parametrize(
    "word,tokens",
    [
        ("(see", ["(", "see"]),
        ("http://data.example.net/set/13844,", ["http://data.example.net/set/13844", ","]),
        ("138–300.", ["138–300", "."]),
        ("e.g.", ["e.g."]),
        ("rock's", ["rock's"]),
        ("al.,", ["al.", ","]),
        ("(Fig.", ["(", "Fig."]),
        ("J.", ["J."]),
        ("U.S.A.", ["U.S.A."]),
        ("rock.It", ["rock", ".", "It"]),
        ("final.", ["final", "."]),
    ],
)
def test_tokens(spark, word, tokens):
    df = spark.createDataFrame([(word,)], "w string").select(F.regexp_extract_all("w", F.lit(T.TOKEN_RE), 0).alias("t"))
    assert df.first()["t"] == tokens


def test_hocr_text_decodes_listed_and_numeric_entities_only(spark):
    # Made-up page: one word mixing listed, numeric and other named entities.
    content = (
        "<div class='ocr_carea'><p class='ocr_par'><span class='ocr_line'>"
        "<span class='ocrx_word' id='word_1_1' title='bbox 1 2 3 4'>&lt;a&amp;b&quot;&#39;&#233;&eacute;&apos;</span>"
        "</span></p></div>"
    )
    df = spark.createDataFrame([("/home/runner/run_2015/runs/b_out/job000001/page-1.html", content)], "path string, content string")
    word = scan_pages(df).first()["words"][0]
    assert word["text"] == "<a&b\"'é&eacute;&apos;"
    assert (word["box"]["x0"], word["box"]["y1"]) == (1, 4)


def test_page_word_stats_match_plain_walk(spark, pages, data_dir):
    stats = TP.page_word_stats(spark, os.path.join(data_dir, "sf0.01")).collect()
    got = {(r["batch"], r["job_id"], r["page"]): r for r in stats}
    assert len(got) == pages.count()
    for r in pages.collect():
        words = [dict(zip(("block_no", "par_no", "line_no", "word_no", "text"), w[:5])) for w in parse_page(r["content"])]
        junk, joined = python_junk_and_joins(words)
        parts = r["path"].split("/")
        key = (parts[-3].replace("_out", ""), parts[-2], int(re.search(r"page-(\d+)\.html$", r["path"]).group(1)))
        row = got[key]
        assert row["words"] == len(words)
        assert row["blocks"] == len({w["block_no"] for w in words})
        assert row["junk_blocks"] == len(junk)
        assert row["blank_words"] == sum(1 for w in words if not w["text"].strip())
        assert row["hyphen_joins"] == sum(1 for _, _, n in joined if n > 1)
        assert row["non_ascii_words"] == sum(1 for w in words if any(ord(c) > 127 for c in w["text"]))


def test_vocabulary_is_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    got = {r["pubname"]: r for r in TP.vocabulary_size_by_journal(spark, tables).collect()}
    journals = {(r["batch"], r["job_id"]): r["pubname"] for r in HP.match_jobs(spark, tables).collect() if r["article_id"]}
    exact = {}
    for t in TP.read_tokens(spark, tables).select("batch", "job_id", "lemma").collect():
        pub = journals.get((t["batch"], t["job_id"]))
        if pub is not None:
            e = exact.setdefault(pub, [0, set()])
            e[0] += 1
            e[1].add(t["lemma"].lower() if t["lemma"] is not None else None)
    assert set(got) == set(exact)
    for pub, (n, lemmas) in exact.items():
        assert got[pub]["tokens"] == n
        distinct = len({x for x in lemmas if x is not None})
        assert abs(got[pub]["lemmas"] - distinct) <= 0.05 * distinct


def test_abbreviations_are_learned_and_stay_whole_in_other_text(spark):
    # Made-up text: "dept", "resp" and "Geogr" are abbreviations; "rock", "it" and "sand" end sentences.
    corpus = ["The dept. of maps, resp. the (geogr.) office saw rock. It was sand. We left it."] * 12 + ["Some rock and sand. Then it rained."] * 12
    held_out = ["Ask the Dept. or the geogr. office, (resp.), about sand. Or rock."]

    def pages(texts):
        rows = [("b", "j", k, [(i + 1, w, [(0, 0, 9, 9)]) for i, w in enumerate(t.split())]) for k, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "batch string, job_id string, page int, dwords array<struct<word_no:int,text:string,boxes:array<struct<x0:int,y0:int,x1:int,y1:int>>>>"
        )

    known = T.abbreviations(pages(corpus))
    assert {r.word for r in known.collect()} == {"dept", "resp"}
    page = T.with_abbreviations(pages(held_out), known).select(T.tokenize(F.col("dwords"), F.col("abbreviations")).alias("t")).first()
    assert " ".join(t.token for t in page.t) == "Ask the Dept. or the geogr . office , ( resp. ) , about sand . Or rock ."
    assert T.abbreviations(pages([])).count() == 0
