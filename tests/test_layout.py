"""Layout steps against hand-built lines and a plain-Python walk of the same rules.

The page files built by ``line_html`` and ``pages_df`` are made up for the test.
"""

from __future__ import annotations

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import layout as L
from corpusflow.plans.layout import LayoutJob
from corpusflow.sources.tables import read_table

PAGE = "/home/runner/run_2015/runs/submit_9_01Jan_cuneiform_out/job000001/cuneiform-page-{:04d}.bmp.html"


def line_html(no: int, box: tuple[int, int, int, int], markup: str, char_boxes: list[tuple[int, int, int, int]]) -> str:
    nums = " ".join(f"{a} {b} {c} {d}" for a, b, c, d in char_boxes)
    return (
        f"<span class='ocr_line' id='line_{no}' title=\"bbox {box[0]} {box[1]} {box[2]} {box[3]}\">{markup}"
        f"<span class='ocr_cinfo' title=\"x_bboxes {nums} \"></span></span>"
    )


def boxes_for(text: str, x: int = 100, y0: int = 10, y1: int = 40, seps: str = " ") -> list[tuple[int, int, int, int]]:
    out = []
    for i, ch in enumerate(text):
        out.append((-1, -1, -1, -1) if ch in seps else (x + 10 * i, y0, x + 10 * i + 8, y1))
    return out


def pages_df(spark, pages: dict[int, list[str]]):
    rows = [(PAGE.format(p), "<html>\n" + "\n".join(lines) + "\n</html>") for p, lines in pages.items()]
    return spark.createDataFrame(rows, "path string, content string")


def test_runs_masks_entities_and_rejects(spark):
    # Made-up markup: nested tags, an entity and a line with too few boxes.
    markup = "<b><i>zé</i></b> ro &amp; <i>x</i>"
    chars = "zé ro & x"
    good = line_html(1, (100, 10, 300, 40), markup, boxes_for(chars))
    short = line_html(2, (100, 100, 300, 130), "abc", boxes_for("ab"))
    job = LayoutJob(pages_df(spark, {1: [good, short]}))
    runs = job.analysed_raw.orderBy("line_no").collect()
    assert runs[1]["rejected"] and runs[1]["runs"] == []
    got = [(r["mask"], r["text"], len(r["boxes"])) for r in runs[0]["runs"]]
    assert got == [("bi", "zé", 2), ("", " ro ", 4), ("", "&", 1), ("", " ", 1), ("i", "x", 1)]
    assert job.rejects.count() == 1


def test_words_split_at_separator_boxes_not_spaces(spark):
    # A space with a real box belongs to the word; leading and doubled separators give no empty words.
    text = "_ab__c d"
    boxes = boxes_for(text, seps="_")
    line = line_html(1, (100, 10, 300, 40), text, boxes)
    words = L.word_boxes(LayoutJob(pages_df(spark, {1: [line]})).analysed).orderBy("word_no").collect()
    assert [(w["word_no"], w["text"]) for w in words] == [(1, "ab"), (2, "c d")]
    assert (words[1]["x0"], words[1]["x1"]) == (boxes[5][0], boxes[7][2])


def test_overlap_removes_both_lines_and_keeps_half_overlap(spark):
    a = line_html(1, (100, 100, 900, 140), "aa", boxes_for("aa"))
    b = line_html(2, (1000, 110, 1900, 150), "bb", boxes_for("bb"))  # overlaps a by 30 of 40: both go
    c = line_html(3, (100, 200, 900, 240), "cc", boxes_for("cc"))
    d = line_html(4, (100, 220, 900, 260), "dd", boxes_for("dd"))  # overlaps c by exactly half: both stay
    e = line_html(5, (100, 300, 900, 300), "ee", boxes_for("ee"))
    f = line_html(6, (100, 300, 900, 300), "ff", boxes_for("ff"))  # two flat lines never overlap
    job = LayoutJob(pages_df(spark, {1: [a, b, c, d, e, f]}))
    kept = sorted(r["line_no"] for r in job.after_overlap.collect())
    assert kept == [3, 4, 5, 6]


def test_running_header_on_two_pages_goes_unless_one_copy_overlapped(spark):
    head = "Quat. Notes"
    p1 = [line_html(1, (100, 40, 400, 90), head, boxes_for(head)), line_html(2, (100, 200, 900, 240), "body", boxes_for("body"))]
    p2 = [line_html(1, (102, 40, 398, 90), head, boxes_for(head)), line_html(2, (100, 300, 900, 340), "text", boxes_for("text"))]
    job = LayoutJob(pages_df(spark, {1: p1, 2: p2}))
    assert sorted(r["markup"] for r in job.survivors.collect()) == ["body", "text"]
    # The copy on page 3 is removed for overlap first, so the page-1 copy has one partner and stays.
    p3 = [line_html(1, (100, 40, 400, 90), head, boxes_for(head)), line_html(2, (500, 45, 900, 95), "x", boxes_for("x"))]
    job = LayoutJob(pages_df(spark, {1: p1, 3: p3}))
    assert sorted(r["markup"] for r in job.survivors.collect()) == ["Quat. Notes", "body"]


@pytest.mark.parametrize(
    "x0,x1,expected",
    [(41, 2163 - 41, True), (40, 2163 - 41, False), (41, 2163 - 81, False), (401, 2163 - 900, True), (400, 1500, False)],
)
def test_centered_margins(spark, x0, x1, expected):
    row = spark.createDataFrame([(x0, x1)], "x0 int, x1 int").select(L.centered(F.col("x0"), F.col("x1")).alias("c"))
    assert row.first()["c"] is expected


def test_followed_lines_cross_pages_and_stop_at_next_heading(spark):
    centered_box = (700, 40, 1463, 90)
    lead = "é" * 9 + "<i>x</i>"  # first '<i>' at byte 18
    late = "é" * 10 + "<i>x</i>"  # first '<i>' at byte 20
    p1 = [
        line_html(1, (100, 10, 900, 30), "<i>before</i>", boxes_for("before")),
        line_html(2, centered_box, "Head", boxes_for("Head")),
        line_html(3, (50, 200, 1500, 240), lead, boxes_for("é" * 9 + "x")),
    ]
    p2 = [
        line_html(1, (50, 100, 1500, 140), "<i>next</i> page", boxes_for("next page")),
        line_html(2, (50, 200, 1500, 240), late, boxes_for("é" * 10 + "x")),
        line_html(3, (700, 400, 1463, 440), "Second", boxes_for("Second")),
    ]
    job = LayoutJob(pages_df(spark, {1: p1, 2: p2}))
    got = sorted((r["page_label"], r["line_no"], r["heading_line_no"]) for r in job.followed.collect())
    assert got == [("0001.bmp", 3, 2), ("0002.bmp", 1, 2)]


def test_feature_order_words_italic_then_last_word(spark):
    markup = "ab <i>cd ef</i>"
    line = line_html(1, (100, 10, 900, 40), markup, boxes_for("ab cd ef"))
    feats = LayoutJob(pages_df(spark, {1: [line]})).features.orderBy("seq").collect()
    assert [(f["seq"], f["kind"], f["text"]) for f in feats] == [
        (1, "JUSTWORD", "ab"),
        (2, "JUSTWORD", "cd"),
        (3, "SPECFONT", "cd ef"),
        (4, "JUSTWORD", "ef"),
    ]


# ---------------------------------------------------------------- brute force over the real pages

PIECE = re.compile(
    r"<[^>]*>|&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"
    r"|(?:[^<&]|&(?!(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);)|<(?![^>]*>))+"
)


def python_runs(markup: str, boxes: list):
    stack, off, runs = [], 0, []
    for m in PIECE.finditer(markup):
        p = m.group(0)
        if p.startswith("<") and p.endswith(">"):
            if p.startswith("</"):
                stack = stack[:-1]
            else:
                name = re.match(r"<\s*([A-Za-z][A-Za-z0-9]*)", p)
                if name and not p.endswith("/>"):
                    stack.append(name.group(1).lower())
            continue
        if p.startswith("&") and p.endswith(";") and len(p) > 2:
            text, n = html.unescape(p), 1
        else:
            text, n = p, len(p)
        runs.append(("".join(stack), text, boxes[off : off + n]))
        off += n
    return None if off > len(boxes) else runs


def python_words(runs):
    words = []
    for ri, (_, text, boxes) in enumerate(runs, 1):
        cur = []
        for ch, b in zip(text, boxes):
            if -1 in b:
                if cur:
                    words.append((ri, cur))
                cur = []
            else:
                cur.append((ch, b))
        if cur:
            words.append((ri, cur))
    out = []
    for no, (ri, chars) in enumerate(words, 1):
        bs = [b for _, b in chars]
        out.append((ri, no, "".join(c for c, _ in chars), min(b[0] for b in bs), min(b[1] for b in bs), max(b[2] for b in bs), max(b[3] for b in bs)))
    return out


def test_runs_and_words_match_python_walk(spark, data_dir):
    job = LayoutJob(read_table(spark, os.path.join(data_dir, "sf0.01"), "cuneiform_pages"))
    lines = job.raw.collect()
    expected_runs, expected_words, expected_italic = [], [], []
    for ln in lines:
        key = (ln["batch"], ln["job_id"], ln["page_label"], ln["line_no"])
        boxes = [tuple(b) for b in ln["char_boxes"]]
        runs = python_runs(ln["markup"], boxes)
        if runs is None:
            continue
        expected_runs += [(*key, i, m, t) for i, (m, t, _) in enumerate(runs, 1)]
        expected_words += [(*key, *w) for w in python_words(runs)]
        for i, (m, t, bs) in enumerate(runs, 1):
            if "i" in m:
                real = [b for b in bs if -1 not in b]
                box = (min(b[0] for b in real), min(b[1] for b in real), max(b[2] for b in real), max(b[3] for b in real)) if real else (10000, 10000, 0, 0)
                expected_italic.append((*key, i, t, *box))
    got_runs = [tuple(r) for r in L.font_runs(job.analysed_raw).drop("boxes").collect()]
    assert sorted(got_runs) == sorted(expected_runs)
    got_words = [tuple(r) for r in L.word_boxes(job.analysed_raw).collect()]
    assert sorted(got_words) == sorted(expected_words)
    got_italic = [tuple(r) for r in L.italic_spans(job.analysed_raw).collect()]
    assert sorted(got_italic) == sorted(expected_italic)
