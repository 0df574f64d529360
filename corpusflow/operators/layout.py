"""Layout analysis of character-level OCR lines: cleaning, runs, words, italics and headings.

Every operation is keyed by the job (batch, job_id), which holds one article.

* Overlaps are found by a self-join on size class and position: a line is
  compared with lines of its size beside it, never with every line of its page.
* Running headers are counted, not paired: raw lines are first collapsed to
  counts per (job, markup, horizontal extent), so a header repeated on P pages
  costs one row per distinct extent instead of P squared pairs.
* Runs, words and italic spans are computed inside each line's row with
  higher-order functions; a row per character would multiply shuffle volume.
* Feature numbering uses global running offsets and headings a global forward
  fill (range partitioning), so no single job has to be ordered inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.intervals import home, overlap, partner_homes
from corpusflow.functions.markup import MARKUP_PIECE_RE, box, decode_entity, is_entity
from corpusflow.functions.ordering import with_last_marked, with_running_offset
from corpusflow.sinks.workspace import materialize

JOB = ["batch", "job_id"]
LINE_KEY = ["batch", "job_id", "page_label", "path", "line_no"]
SURVIVOR_COLUMNS = ["batch", "job_id", "page_label", "line_no", "x0", "y0", "x1", "y1", "markup"]

# Page width of the recognised pages and the margins that make a centered heading.
PAGE_WIDTH = 2163
CENTER_MARGIN = 40
WIDE_MARGIN = 400
# A FOLLOWED line's first '<i>' starts before this byte offset of its markup.
ITALIC_LEAD_BYTES = 20
# Box given to an italic run none of whose characters has a box.
EMPTY_BOX = (10000, 10000, 0, 0)

BOX_T = "struct<x0:int,y0:int,x1:int,y1:int>"


# ---------------------------------------------------------------- cleaning


def drop_overlapping_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``lines`` that overlap no other line of their job and page; both of a pair go.

    Two lines overlap when they share more than half the taller one's height, so lines of zero or
    negative height overlap nothing.
    """
    tall = lines.where(F.col("y1") > F.col("y0"))
    extent = (F.col("y0"), F.col("y1"))
    a = tall.select(*LINE_KEY, *extent, F.explode(partner_homes(*extent)).alias("home")).alias("a")
    b = tall.select(*LINE_KEY, *extent, home(*extent).alias("home")).alias("b")
    same_line = (F.col("a.path") == F.col("b.path")) & (F.col("a.line_no") == F.col("b.line_no"))
    met = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*JOB, "page_label", "home"]]
    hits = a.join(b, [*met, ~same_line, overlap((F.col("a.y0"), F.col("a.y1")), (F.col("b.y0"), F.col("b.y1")))])
    return lines.join(hits.select(*[F.col(f"a.{c}").alias(c) for c in LINE_KEY]).distinct(), LINE_KEY, "left_anti")


def drop_running_headers(survivors: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Survivors whose markup does not recur, at an overlapping horizontal extent, on other pages.

    partners(a) counts raw lines of a's job on other pages with a's exact markup
    and horizontal overlap above half the wider line; it is the count over all
    pages minus the count on a's own page. A survivor goes when partners > 0 and
    the partners of all survivors with its markup sum to more than 1. Only markups
    that stand on several pages of a job are compared.
    """
    text, extent = [*JOB, "markup"], ["x0", "x1"]
    places = raw_lines.where(F.col("x1") > F.col("x0")).groupBy(*text, "page_label", *extent).agg(F.count(F.lit(1)).alias("n"))
    repeated = places.groupBy(*text).agg((F.min("page_label") != F.max("page_label")).alias("several")).where("several").select(*text)
    # Stored, because it is small and read four times.
    places = materialize(places.join(repeated, text, "left_semi"))

    def hits(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Per extent, the lines that overlap it."""
        a = counts.select(*keys, *extent, F.explode(partner_homes(F.col("x0"), F.col("x1"))).alias("home")).alias("a")
        b = counts.select(*keys, *extent, "n", home(F.col("x0"), F.col("x1")).alias("home")).alias("b")
        met = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*keys, "home"]]
        joined = a.join(b, [*met, overlap((F.col("a.x0"), F.col("a.x1")), (F.col("b.x0"), F.col("b.x1")))])
        return joined.groupBy(*[F.col(f"a.{c}").alias(c) for c in [*keys, *extent]]).agg(F.sum("b.n").alias(name))

    everywhere = hits(places.groupBy(*text, *extent).agg(F.sum("n").alias("n")), text, "all_hits")
    same_page = hits(places, [*text, "page_label"], "page_hits")
    partners = same_page.join(everywhere, [*text, *extent]).select(
        *text, "page_label", *extent, (F.col("all_hits") - F.col("page_hits")).alias("partners")
    ).where("partners > 0")
    found = survivors.join(partners, [*text, "page_label", *extent]).select(*LINE_KEY, "markup", "partners")
    tally = found.groupBy(*text).agg(F.sum("partners").alias("tally")).where("tally > 1")
    return survivors.join(found.join(tally, text, "left_semi").select(*LINE_KEY), LINE_KEY, "left_anti")


# ---------------------------------------------------------------- runs and words

RUN_T = "struct<mask:string,text:string,start:int,len:int>"


def markup_runs(markup: Column) -> Column:
    """Runs of a line's markup: text between tags and each entity, with the open-tag mask.

    A start tag pushes its lower-case name, any end tag pops the latest name,
    and ``start`` numbers characters across the whole line (an entity is one).
    Returns struct(runs, chars).
    """
    pieces = F.regexp_extract_all(markup, F.lit(MARKUP_PIECE_RE), 0)
    zero = F.struct(
        F.array().cast("array<string>").alias("stack"),
        F.lit(0).alias("off"),
        F.array().cast(f"array<{RUN_T}>").alias("runs"),
    )

    def step(acc: Column, p: Column) -> Column:
        is_tag = p.startswith("<") & p.endswith(">")
        is_end = p.startswith("</")
        name = F.lower(F.regexp_extract(p, r"^<\s*([A-Za-z][A-Za-z0-9]*)", 1))
        stack = acc["stack"]
        pushed = F.when(is_tag & ~is_end & ~p.endswith("/>") & (name != ""), F.concat(stack, F.array(name)))
        new_stack = F.when(is_tag & is_end, F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))).otherwise(
            F.coalesce(pushed, stack)
        )
        entity = is_entity(p)
        n = F.when(entity, F.lit(1)).otherwise(F.length(p))
        run = F.struct(
            F.array_join(stack, "").alias("mask"),
            F.when(entity, decode_entity(p)).otherwise(p).alias("text"),
            acc["off"].alias("start"),
            n.alias("len"),
        )
        return F.struct(
            new_stack.alias("stack"),
            F.when(is_tag, acc["off"]).otherwise(acc["off"] + n).alias("off"),
            F.when(is_tag, acc["runs"]).otherwise(F.concat(acc["runs"], F.array(run))).alias("runs"),
        )

    done = F.aggregate(pieces, zero, step)
    return F.struct(done["runs"].alias("runs"), done["off"].alias("chars"))


def is_separator(b: Column) -> Column:
    return (b["x0"] == -1) | (b["y0"] == -1) | (b["x1"] == -1) | (b["y1"] == -1)


def enclosing_box(boxes: Column) -> Column:
    return box(
        F.array_min(F.transform(boxes, lambda b: b["x0"])),
        F.array_min(F.transform(boxes, lambda b: b["y0"])),
        F.array_max(F.transform(boxes, lambda b: b["x1"])),
        F.array_max(F.transform(boxes, lambda b: b["y1"])),
    )


def run_words(text: Column, boxes: Column) -> Column:
    """Words of a run: maximal stretches of characters whose box has no -1.

    ``text`` and ``boxes`` must be cheap to evaluate (lambda variables). Each
    word has its text, enclosing box and ``closed`` (a separator inside the run
    ends it, rather than the run's end).
    """
    n = F.size(boxes)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    seps = F.filter(idx, lambda k: is_separator(F.get(boxes, k)))
    starts = F.filter(
        idx,
        lambda k: ~is_separator(F.get(boxes, k)) & ((k == 0) | F.coalesce(is_separator(F.get(boxes, k - 1)), F.lit(False))),
    )

    def words(cut: Column) -> Column:
        def word(s: Column) -> Column:
            end = F.coalesce(F.array_min(F.filter(cut["seps"], lambda p: p > s)), n)
            return F.struct(
                F.substr(text, s + 1, end - s).alias("text"),
                enclosing_box(F.slice(boxes, s + 1, end - s)).alias("box"),
                (end < n).alias("closed"),
            )

        return F.transform(cut["starts"], word)

    return let(F.struct(seps.alias("seps"), starts.alias("starts")), words)


def line_analysis(lines: DataFrame) -> DataFrame:
    """Lines with ``runs`` (run_no, mask, text, boxes, italic, italic_box, words), ``rejected`` and ``n_features``.

    A line with fewer character boxes than characters is rejected and has no runs.
    """
    char_boxes = F.col("char_boxes")

    def with_boxes(r: Column) -> Column:
        return F.struct(
            r["mask"].alias("mask"),
            r["text"].alias("text"),
            F.slice(char_boxes, r["start"] + 1, r["len"]).alias("boxes"),
        )

    def enrich(r: Column, i: Column) -> Column:
        boxed = F.filter(r["boxes"], lambda b: ~is_separator(b))
        return F.struct(
            (i + 1).cast("int").alias("run_no"),
            r["mask"].alias("mask"),
            r["text"].alias("text"),
            r["boxes"].alias("boxes"),
            r["mask"].contains("i").alias("italic"),
            F.when(F.size(boxed) > 0, enclosing_box(boxed))
            .otherwise(box(*[F.lit(v) for v in EMPTY_BOX]))
            .alias("italic_box"),
            run_words(r["text"], r["boxes"]).alias("words"),
        )

    def analyse(p: Column) -> Column:
        rejected = p["chars"] > F.size(char_boxes)
        runs = F.transform(F.transform(p["runs"], with_boxes), enrich)
        return F.struct(rejected.alias("rejected"), F.when(~rejected, runs).otherwise(F.array()).alias("runs"))

    analysed = lines.withColumn("_a", let(markup_runs(F.col("markup")), analyse)).select(
        *lines.columns, F.col("_a.rejected").alias("rejected"), F.col("_a.runs").alias("runs")
    )
    per_run = lambda n, r: n + F.size(r["words"]) + r["italic"].cast("int")
    return analysed.withColumn("n_features", F.aggregate("runs", F.lit(0), per_run))


def font_runs(analysed: DataFrame) -> DataFrame:
    runs = explode_rows(analysed.where(~F.col("rejected")), ["batch", "job_id", "page_label", "line_no"], F.col("runs"), "r")
    return runs.select("batch", "job_id", "page_label", "line_no", "r.run_no", "r.mask", "r.text", "r.boxes")


def line_words(runs: Column) -> Column:
    """All words of a line in order, numbered from 1 across runs."""
    flat = F.flatten(
        F.transform(runs, lambda r: F.transform(r["words"], lambda w: F.struct(r["run_no"].alias("run_no"), w.alias("w"))))
    )
    return F.transform(
        flat,
        lambda x, i: F.struct(
            x["run_no"].alias("run_no"),
            (i + 1).cast("int").alias("word_no"),
            x["w"]["text"].alias("text"),
            x["w"]["box"].alias("box"),
        ),
    )


def word_boxes(analysed: DataFrame) -> DataFrame:
    words = explode_rows(analysed, ["batch", "job_id", "page_label", "line_no"], line_words(F.col("runs")), "w")
    return words.select(
        "batch", "job_id", "page_label", "line_no", "w.run_no", "w.word_no", "w.text", "w.box.x0", "w.box.y0", "w.box.x1", "w.box.y1"
    )


def italic_spans(analysed: DataFrame) -> DataFrame:
    runs = F.filter(F.col("runs"), lambda r: r["italic"])
    return explode_rows(analysed, ["batch", "job_id", "page_label", "line_no"], runs, "r").select(
        "batch",
        "job_id",
        "page_label",
        "line_no",
        "r.run_no",
        "r.text",
        "r.italic_box.x0",
        "r.italic_box.y0",
        "r.italic_box.x1",
        "r.italic_box.y1",
    )


# ---------------------------------------------------------------- headings


def centered(x0: Column, x1: Column, page_width: int = PAGE_WIDTH) -> Column:
    left = x0
    right = F.lit(page_width) - x1
    return (
        (left > CENTER_MARGIN)
        & (right > CENTER_MARGIN)
        & ((F.abs(left - right) < CENTER_MARGIN) | ((left > WIDE_MARGIN) & (right > WIDE_MARGIN)))
    )


def centered_lines(survivors: DataFrame, page_width: int = PAGE_WIDTH) -> DataFrame:
    return survivors.withColumn("centered", centered(F.col("x0"), F.col("x1"), page_width))


def italic_lead(markup: Column) -> Column:
    """The markup contains '<i>' and the first one starts within the first bytes."""
    return markup.contains("<i>") & (F.octet_length(F.substring_index(markup, "<i>", 1)) < ITALIC_LEAD_BYTES)


def followed_lines(flagged: DataFrame) -> DataFrame:
    """Italic-led lines after a centered line, up to the next one, with their heading's position.

    Only headings and italic-led lines take part. Each keeps the latest
    heading at or before it in (job, page, line) order, found by a global
    forward fill, so no job has to be ordered inside one task.
    """
    cand = flagged.where(F.col("centered") | italic_lead(F.col("markup")))
    heading = F.when(F.col("centered"), F.struct(*JOB, "page_label", "line_no"))
    filled = with_last_marked(cand, [*JOB, "page_label", "line_no"], heading, "h")
    same_job = (F.col("h.batch") == F.col("batch")) & (F.col("h.job_id") == F.col("job_id"))
    return filled.where(~F.col("centered") & F.col("h").isNotNull() & same_job).select(
        "batch",
        "job_id",
        F.col("h.page_label").alias("heading_page"),
        F.col("h.line_no").alias("heading_line_no"),
        "page_label",
        "line_no",
        "x0",
        "y0",
        "x1",
        "y1",
        "markup",
    )


# ---------------------------------------------------------------- the whole job

FEATURE_T = f"struct<kind:string,page_label:string,box:{BOX_T},text:string>"


def _feature(kind: str, page: Column, b: Column, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), page.alias("page_label"), b.alias("box"), text.alias("text"))


def line_features(analysed: DataFrame) -> DataFrame:
    """Per line, its ``n_features`` JUSTWORD and SPECFONT rows in output order."""
    page = F.col("page_label")

    def word(w: Column) -> Column:
        return _feature("JUSTWORD", page, w["box"], w["text"])

    def per_run(r: Column) -> Column:
        closed = F.transform(F.filter(r["words"], lambda w: w["closed"]), word)
        last = F.transform(F.filter(r["words"], lambda w: ~w["closed"]), word)
        spec = F.when(r["italic"], F.array(_feature("SPECFONT", page, r["italic_box"], r["text"]))).otherwise(
            F.array().cast(f"array<{FEATURE_T}>")
        )
        return F.concat(closed, spec, last)

    return analysed.select(
        *LINE_KEY, F.flatten(F.transform("runs", per_run)).alias("feats")
    )


def heading_features(flagged: DataFrame, followed: DataFrame) -> DataFrame:
    line_box = box(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))
    heads = flagged.where(F.col("centered")).select(
        *JOB, "page_label", "line_no", F.array(_feature("CENTERED", F.col("page_label"), line_box, F.col("markup"))).alias("feats")
    )
    foll = followed.select(
        *JOB, "page_label", "line_no", F.array(_feature("FOLLOWED", F.col("page_label"), line_box, F.col("markup"))).alias("feats")
    )
    return heads.unionByName(foll)


def number_features(analysed: DataFrame, survivors: DataFrame, headings: DataFrame) -> DataFrame:
    """The features of the surviving lines, then those of ``headings``, numbered 1.. per job in page and line order.

    Numbers are given to keys and feature counts, so that the features themselves are ordered by no shuffle.
    """
    lines = analysed.select(*LINE_KEY, "n_features").join(survivors.select(*LINE_KEY), LINE_KEY, "left_semi")
    slim = lines.withColumns({"section": F.lit(0), "feats": F.lit(None).cast(f"array<{FEATURE_T}>")}).unionByName(
        headings.withColumns({"section": F.lit(1), "n_features": F.size("feats"), "path": F.lit(None).cast("string")})
    )
    offs = with_running_offset(slim, [*JOB, "section", "page_label", "line_no"], F.col("n_features"), "offset")
    placed = offs.join(offs.groupBy(*JOB).agg(F.min("offset").alias("base")), JOB)
    of_lines = line_features(analysed).join(placed.where("section = 0").select(*LINE_KEY, "offset", "base"), LINE_KEY)
    columns = [*JOB, "offset", "base", "feats"]
    return of_lines.select(*columns).unionByName(placed.where("section = 1").select(*columns)).select(
        *JOB,
        "offset",
        "base",
        F.posexplode("feats").alias("i", "f"),
    ).select(
        *JOB,
        (F.col("offset") - F.col("base") + F.col("i") + 1).cast("int").alias("seq"),
        "f.kind",
        "f.page_label",
        "f.box.x0",
        "f.box.y0",
        "f.box.x1",
        "f.box.y1",
        "f.text",
    )
