"""Layout jobs: character-level OCR pages of cuneiform jobs to ordered layout features.

Lines come from ``cuneiform_pages``; survivors are the lines kept by overlap
removal and then running-header removal. Features are JUSTWORD (words with
their boxes), SPECFONT (italic runs), CENTERED (headings) and FOLLOWED (italic
lines under a heading), numbered per job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import batch_of_folder, job_path_parts
from corpusflow.operators import layout as L
from corpusflow.sinks.stage_output import feature_line, write_feature_table, write_job_files
from corpusflow.sinks.workspace import materialize, new_run_dir
from corpusflow.sources.cuneiform import LINE_COLUMNS
from corpusflow.sources.cuneiform import scan_layout_lines as _scan_layout_lines
from corpusflow.sources.tables import read_table

#: What cleaning needs to know of a line.
SLIM = [*L.LINE_KEY, "x0", "y0", "x1", "y1", "markup"]


@dataclass
class LayoutJob:
    """The layout chain over one pages table, built lazily step by step.

    Every line is parsed and analysed (runs, words, rejection) once, when the
    raw lines are materialized. Overlap and header removal run on a slim
    projection (keys, box, markup); the surviving full rows are then picked
    with one semi-join. Without ``contents`` only that projection is stored.
    """

    pages: DataFrame
    contents: bool = True
    page_width: int = L.PAGE_WIDTH
    _cache: dict = field(default_factory=dict)

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def analysed_raw(self) -> DataFrame:
        lines = _scan_layout_lines(self.pages)
        return self._get("analysed_raw", lambda: materialize(L.line_analysis(lines) if self.contents else lines.select(*SLIM)))

    @property
    def raw(self) -> DataFrame:
        return self.analysed_raw.select(*L.LINE_KEY, "line_id", "x0", "y0", "x1", "y1", "markup", "char_boxes")

    def _slim(self) -> DataFrame:
        return self.analysed_raw.select(*SLIM)

    @property
    def after_overlap(self) -> DataFrame:
        return self._get("overlap", lambda: L.drop_overlapping_lines(self._slim()))

    @property
    def survivors(self) -> DataFrame:
        return self._get("headers", lambda: materialize(L.drop_running_headers(self.after_overlap, self._slim())))

    @property
    def analysed(self) -> DataFrame:
        return self._get(
            "analysed",
            lambda: self.analysed_raw.join(self.survivors.select(*L.LINE_KEY), L.LINE_KEY, "left_semi"),
        )

    @property
    def flagged(self) -> DataFrame:
        return self._get("flagged", lambda: L.centered_lines(self.survivors, self.page_width))

    @property
    def followed(self) -> DataFrame:
        return self._get("followed", lambda: L.followed_lines(self.flagged))

    @property
    def rejects(self) -> DataFrame:
        return self.analysed_raw.where(F.col("rejected")).select(
            "batch", "job_id", "page_label", "line_no", "markup", F.size("char_boxes").alias("n_boxes")
        )

    @property
    def features(self) -> DataFrame:
        def make():
            return L.number_features(self.analysed_raw, self.survivors, L.heading_features(self.flagged, self.followed))

        return self._get("features", make)


def _job(spark: SparkSession, tables_dir: str, contents: bool = True) -> LayoutJob:
    return LayoutJob(read_table(spark, tables_dir, "cuneiform_pages"), contents)


def scan_layout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layout line of the cuneiform pages with its boxes, raw markup and character boxes."""
    return _scan_layout_lines(read_table(spark, tables_dir, "cuneiform_pages")).select(*LINE_COLUMNS)


def drop_overlapping_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after removing every pair of vertically overlapping lines of a page."""
    return _job(spark, tables_dir, contents=False).after_overlap.select(*L.SURVIVOR_COLUMNS)


def drop_running_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after also removing running headers repeated on other pages of the job."""
    return _job(spark, tables_dir, contents=False).survivors.select(*L.SURVIVOR_COLUMNS)


def font_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's text runs with open-tag mask and character boxes; short-boxed lines go to rejects."""
    job = _job(spark, tables_dir)
    job.rejects.write.parquet(new_run_dir(spark, "layout_rejects") + "/rejects")
    return L.font_runs(job.analysed_raw)


def word_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the surviving lines with their enclosing boxes (JUSTWORD rows)."""
    return L.word_boxes(_job(spark, tables_dir).analysed)


def italic_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italic runs of the surviving lines with the box of their boxed characters (SPECFONT rows)."""
    return L.italic_spans(_job(spark, tables_dir).analysed)


def centered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving lines flagged as centered headings."""
    return _job(spark, tables_dir, contents=False).flagged.select(*L.SURVIVOR_COLUMNS, "centered")


def followed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italic-led lines following each centered heading, up to the next one (FOLLOWED rows)."""
    return _job(spark, tables_dir, contents=False).followed


FEATURE_COLUMNS = ["batch", "job_id", "seq", "kind", "page_label", "x0", "y0", "x1", "y1", "text"]


def run_layout(job: LayoutJob, out_dir: str) -> DataFrame:
    """Write the features (Parquet by batch and one ordered fonts.text per job) and the rejects."""
    features = job.features.select(*FEATURE_COLUMNS)
    write_feature_table(features, f"{out_dir}/features")
    # With the schema given, a batch named by digits stays a string.
    written = features.sparkSession.read.schema(features.schema).parquet(f"{out_dir}/features").select(*FEATURE_COLUMNS)
    write_job_files(written, f"{out_dir}/fonts")
    job.rejects.write.parquet(f"{out_dir}/rejects")
    return written


def layout_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cuneiform job's ordered layout features; written as Parquet and as one fonts.text per job."""
    return run_layout(_job(spark, tables_dir), new_run_dir(spark, "layout"))


def write_stage_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every job's features as its ordered tab-separated file and list the lines written."""
    out = new_run_dir(spark, "stage_output")
    written = run_layout(_job(spark, tables_dir), out)
    return written.select("batch", "job_id", F.col("seq").alias("line_no"), feature_line(written).alias("line"))


def layout_line_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuneiform job: lines surviving each cleaning step and features of each kind."""
    job = _job(spark, tables_dir)
    keys = ["batch", "job_id"]

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    parts = job_path_parts(F.col("path"))
    pages = job.pages.select(batch_of_folder(parts["folder"]).alias("batch"), parts["job_id"].alias("job_id"))
    feats = job.features.groupBy(*keys).agg(
        F.count_if(F.col("kind") == "CENTERED").alias("centered"),
        F.count_if(F.col("kind") == "FOLLOWED").alias("followed"),
        F.count_if(F.col("kind") == "JUSTWORD").alias("words"),
        F.count_if(F.col("kind") == "SPECFONT").alias("italic_runs"),
    )
    out = (
        count(pages, "pages")
        .join(count(job.raw, "raw_lines"), keys, "left")
        .join(count(job.after_overlap, "after_overlap"), keys, "left")
        .join(count(job.survivors, "after_headers"), keys, "left")
        .join(count(job.rejects, "rejects"), keys, "left")
        .join(feats, keys, "left")
    )
    counts = ["pages", "raw_lines", "after_overlap", "after_headers", "rejects", "centered", "followed", "words", "italic_runs"]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Brute-force statements: every pair of lines of a page (or job) is compared.

_LAYOUT_PATH_RE_SQL = r"'^.*/([^/]+)/runs/([^/]+)/([^/]+)/([^/]+)$'"
_LINE_RE_SQL = (
    "'<span class=''ocr_line'' id=''([^'']*)'' title=\"bbox (-?[0-9]+) (-?[0-9]+) (-?[0-9]+) (-?[0-9]+)\">"
    "(.*?)<span class=''ocr_cinfo'' title=\"x_bboxes ([^\"]*)\">'"
)

RAW_LINES_CTE_SQL = f"""
pl AS (
  SELECT replace(regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2),
                 CASE WHEN regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2) LIKE '%NLP%' THEN '_out_NLP'
                      WHEN regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2) LIKE '%FontType%' THEN '_out_FontType'
                      ELSE '_out' END, '') AS batch,
         regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 3) AS job_id,
         replace(replace(regexp_extract(path, '[^/]*$'), 'cuneiform-page-', ''), '.html', '') AS page_label,
         path, unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS ln
  FROM cuneiform_pages),
pl_files AS (
  SELECT DISTINCT replace(regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2),
                 CASE WHEN regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2) LIKE '%NLP%' THEN '_out_NLP'
                      WHEN regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 2) LIKE '%FontType%' THEN '_out_FontType'
                      ELSE '_out' END, '') AS batch,
         regexp_extract(path, {_LAYOUT_PATH_RE_SQL}, 3) AS job_id, path
  FROM cuneiform_pages),
pm AS (
  SELECT batch, job_id, page_label, path, ln,
         regexp_extract(line, {_LINE_RE_SQL}, ['line_id', 'x0', 'y0', 'x1', 'y1', 'markup', 'boxes']) AS g
  FROM pl WHERE regexp_matches(line, {_LINE_RE_SQL})),
raw AS (
  SELECT batch, job_id, page_label, path,
         CAST(row_number() OVER (PARTITION BY path ORDER BY ln) AS INTEGER) AS line_no,
         g.line_id AS line_id, CAST(g.x0 AS INTEGER) AS x0, CAST(g.y0 AS INTEGER) AS y0,
         CAST(g.x1 AS INTEGER) AS x1, CAST(g.y1 AS INTEGER) AS y1, g.markup AS markup,
         list_transform(list_filter(string_split(g.boxes, ' '), lambda s: s <> ''), lambda s: TRY_CAST(s AS INTEGER)) AS nums
  FROM pm),
lines AS (
  SELECT *, list_transform(range(0, len(nums) // 4), lambda k: struct_pack(
           x0 := nums[4 * k + 1], y0 := nums[4 * k + 2], x1 := nums[4 * k + 3], y1 := nums[4 * k + 4])) AS char_boxes
  FROM raw),
kept AS (
  SELECT a.* FROM lines a WHERE NOT EXISTS (
    SELECT 1 FROM lines b
    WHERE b.batch = a.batch AND b.job_id = a.job_id AND b.page_label = a.page_label
      AND NOT (b.path = a.path AND b.line_no = a.line_no)
      AND 2 * (least(a.y1, b.y1) - greatest(a.y0, b.y0)) > greatest(a.y1 - a.y0, b.y1 - b.y0))),
partners AS (
  SELECT a.*, (SELECT count(*) FROM lines r
               WHERE r.batch = a.batch AND r.job_id = a.job_id AND r.page_label <> a.page_label
                 AND r.markup = a.markup
                 AND 2 * (least(a.x1, r.x1) - greatest(a.x0, r.x0)) > greatest(a.x1 - a.x0, r.x1 - r.x0)) AS partners
  FROM kept a),
survivors AS (
  SELECT * FROM partners p
  WHERE NOT (partners > 0 AND (SELECT sum(q.partners) FROM partners q
                               WHERE q.batch = p.batch AND q.job_id = p.job_id AND q.markup = p.markup) > 1)),
flagged AS (
  SELECT *, (x0 > 40 AND 2163 - x1 > 40 AND (abs(x0 - (2163 - x1)) < 40 OR (x0 > 400 AND 2163 - x1 > 400))) AS centered
  FROM survivors)
"""

SCAN_LAYOUT_LINES_SQL = "WITH " + RAW_LINES_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, line_id, x0, y0, x1, y1, markup, char_boxes FROM lines
"""

DROP_OVERLAPPING_LINES_SQL = "WITH " + RAW_LINES_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, x0, y0, x1, y1, markup FROM kept
"""

DROP_RUNNING_HEADERS_SQL = "WITH " + RAW_LINES_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, x0, y0, x1, y1, markup FROM survivors
"""

CENTERED_LINES_SQL = "WITH " + RAW_LINES_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, x0, y0, x1, y1, markup, centered FROM flagged
"""

FOLLOWED_LINES_SQL = "WITH " + RAW_LINES_CTE_SQL + """,
h AS (
  SELECT *, last_value(CASE WHEN centered THEN struct_pack(p := page_label, l := line_no) END IGNORE NULLS) OVER (
           PARTITION BY batch, job_id ORDER BY page_label, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hd
  FROM flagged)
SELECT batch, job_id, hd.p AS heading_page, hd.l AS heading_line_no, page_label, line_no, x0, y0, x1, y1, markup
FROM h
WHERE NOT centered AND hd IS NOT NULL AND contains(markup, '<i>') AND strlen(split_part(markup, '<i>', 1)) < 20
"""

REFERENCE_SQL = {
    "scan_layout_lines": (scan_layout_lines, SCAN_LAYOUT_LINES_SQL),
    "drop_overlapping_lines": (drop_overlapping_lines, DROP_OVERLAPPING_LINES_SQL),
    "drop_running_headers": (drop_running_headers, DROP_RUNNING_HEADERS_SQL),
    "centered_lines": (centered_lines, CENTERED_LINES_SQL),
    "followed_lines": (followed_lines, FOLLOWED_LINES_SQL),
}

# Runs: markup split into tags, entities and text pieces (adjacent text pieces
# form one run), the open-tag stack kept by a recursive walk over the pieces.
RUNS_CTE_SQL = RAW_LINES_CTE_SQL + r""",
pieces0 AS (
  SELECT path, line_no, char_boxes,
         regexp_extract_all(markup, '<[^>]*>|&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);|[^<&]+|[<&]') AS ps
  FROM lines),
pieces AS (SELECT path, line_no, unnest(ps) AS p, generate_subscripts(ps, 1) AS k FROM pieces0),
kinds AS (
  SELECT *, CASE WHEN regexp_full_match(p, '<[^>]*>') THEN 'tag'
                 WHEN regexp_full_match(p, '&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);') THEN 'ent'
                 ELSE 'txt' END AS kind
  FROM pieces),
stack(path, line_no, k, st) AS (
  SELECT path, line_no, 0, CAST([] AS VARCHAR[]) FROM pieces0
  UNION ALL
  SELECT s.path, s.line_no, s.k + 1,
         CASE WHEN x.kind = 'tag' AND starts_with(x.p, '</') THEN s.st[1:len(s.st) - 1]
              WHEN x.kind = 'tag' AND NOT ends_with(x.p, '/>')
                   AND regexp_extract(x.p, '^<\s*([A-Za-z][A-Za-z0-9]*)', 1) <> ''
                THEN list_append(s.st, lower(regexp_extract(x.p, '^<\s*([A-Za-z][A-Za-z0-9]*)', 1)))
              ELSE s.st END
  FROM stack s JOIN kinds x ON x.path = s.path AND x.line_no = s.line_no AND x.k = s.k + 1),
masked AS (
  SELECT x.*, array_to_string(s.st, '') AS mask,
         coalesce(lag(x.kind) OVER (PARTITION BY x.path, x.line_no ORDER BY x.k), 'tag') AS prev_kind
  FROM kinds x JOIN stack s ON s.path = x.path AND s.line_no = x.line_no AND s.k = x.k - 1),
texty AS (
  SELECT *, CASE WHEN kind = 'ent' OR prev_kind <> 'txt' THEN 1 ELSE 0 END AS starts,
         CASE WHEN kind = 'ent' THEN 1 ELSE length(p) END AS n,
         CASE WHEN kind <> 'ent' THEN p
              WHEN p = '&amp;' THEN '&' WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>' WHEN p = '&quot;' THEN '"'
              WHEN p = '&apos;' THEN '''' WHEN p = '&nbsp;' THEN chr(160)
              WHEN regexp_full_match(p, '&#[0-9]+;')
                   AND TRY_CAST(regexp_extract(p, '[0-9]+') AS BIGINT) BETWEEN 1 AND 1114111
                   AND NOT TRY_CAST(regexp_extract(p, '[0-9]+') AS BIGINT) BETWEEN 55296 AND 57343
                THEN chr(CAST(regexp_extract(p, '[0-9]+') AS INTEGER))
              ELSE chr(65533) END AS t
  FROM masked WHERE kind <> 'tag'),
grouped AS (
  SELECT *, sum(starts) OVER (PARTITION BY path, line_no ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM texty),
runs0 AS (
  SELECT path, line_no, CAST(run_no AS INTEGER) AS run_no, any_value(mask) AS mask,
         string_agg(t, '' ORDER BY k) AS text, sum(n) AS n
  FROM grouped GROUP BY path, line_no, run_no),
runs1 AS (
  SELECT r.*, coalesce(sum(r.n) OVER (PARTITION BY r.path, r.line_no ORDER BY r.run_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
         sum(r.n) OVER (PARTITION BY r.path, r.line_no) AS chars
  FROM runs0 r),
runs AS (
  SELECT l.batch, l.job_id, l.page_label, l.path, l.line_no, r.run_no, r.mask, r.text,
         list_slice(l.char_boxes, r.start + 1, r.start + r.n) AS boxes
  FROM runs1 r JOIN lines l USING (path, line_no)
  WHERE r.chars <= len(l.char_boxes)),
kept_runs AS (SELECT r.* FROM runs r JOIN survivors s USING (path, line_no)),
chars AS (
  SELECT batch, job_id, page_label, path, line_no, run_no, text, c,
         boxes[c] AS b, substr(text, c, 1) AS ch,
         (boxes[c].x0 = -1 OR boxes[c].y0 = -1 OR boxes[c].x1 = -1 OR boxes[c].y1 = -1) AS sep
  FROM (SELECT *, unnest(range(1, len(boxes) + 1)) AS c FROM kept_runs)),
wstart AS (
  SELECT *, CASE WHEN NOT sep AND coalesce(lag(sep) OVER (PARTITION BY path, line_no, run_no ORDER BY c), true)
                 THEN 1 ELSE 0 END AS ws
  FROM chars),
wgroup AS (
  SELECT *, sum(ws) OVER (PARTITION BY path, line_no ORDER BY run_no, c ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS word_no
  FROM wstart WHERE NOT sep)
"""

FONT_RUNS_SQL = "WITH RECURSIVE " + RUNS_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, run_no, mask, text, boxes FROM runs
"""

WORD_BOXES_SQL = "WITH RECURSIVE " + RUNS_CTE_SQL + """
SELECT any_value(batch) AS batch, any_value(job_id) AS job_id, any_value(page_label) AS page_label, line_no,
       any_value(run_no) AS run_no, CAST(word_no AS INTEGER) AS word_no, string_agg(ch, '' ORDER BY c) AS text,
       min(b.x0) AS x0, min(b.y0) AS y0, max(b.x1) AS x1, max(b.y1) AS y1
FROM wgroup GROUP BY path, line_no, word_no
"""

ITALIC_SPANS_SQL = "WITH RECURSIVE " + RUNS_CTE_SQL + """
SELECT batch, job_id, page_label, line_no, run_no, text,
       coalesce(list_min(list_transform(list_filter(boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.x0)), 10000) AS x0,
       coalesce(list_min(list_transform(list_filter(boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.y0)), 10000) AS y0,
       coalesce(list_max(list_transform(list_filter(boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.x1)), 0) AS x1,
       coalesce(list_max(list_transform(list_filter(boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.y1)), 0) AS y1
FROM kept_runs WHERE contains(mask, 'i')
"""

REFERENCE_SQL.update(
    {
        "font_runs": (font_runs, FONT_RUNS_SQL),
        "word_boxes": (word_boxes, WORD_BOXES_SQL),
        "italic_spans": (italic_spans, ITALIC_SPANS_SQL),
    }
)

FEATURES_CTE_SQL = RUNS_CTE_SQL + """,
word_rows AS (
  SELECT any_value(w.batch) AS batch, any_value(w.job_id) AS job_id, any_value(w.page_label) AS page_label,
         w.path, w.line_no, any_value(w.run_no) AS run_no, w.word_no, string_agg(w.ch, '' ORDER BY w.c) AS text,
         min(w.b.x0) AS x0, min(w.b.y0) AS y0, max(w.b.x1) AS x1, max(w.b.y1) AS y1, max(w.c) AS last_c
  FROM wgroup w GROUP BY w.path, w.line_no, w.word_no),
run_len AS (SELECT path, line_no, run_no, len(boxes) AS n, mask, text, boxes FROM kept_runs),
italic_rows AS (
  SELECT r.path, r.line_no, r.run_no, r.text,
         coalesce(list_min(list_transform(list_filter(r.boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.x0)), 10000) AS x0,
         coalesce(list_min(list_transform(list_filter(r.boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.y0)), 10000) AS y0,
         coalesce(list_max(list_transform(list_filter(r.boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.x1)), 0) AS x1,
         coalesce(list_max(list_transform(list_filter(r.boxes, lambda b: NOT (b.x0 = -1 OR b.y0 = -1 OR b.x1 = -1 OR b.y1 = -1)), lambda b: b.y1)), 0) AS y1
  FROM run_len r WHERE contains(r.mask, 'i')),
heads AS (
  SELECT *, last_value(CASE WHEN centered THEN struct_pack(p := page_label, l := line_no) END IGNORE NULLS) OVER (
           PARTITION BY batch, job_id ORDER BY page_label, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hd
  FROM flagged),
feats AS (
  SELECT s.batch, s.job_id, 0 AS section, s.page_label, s.line_no, w.run_no,
         CASE WHEN w.last_c < r.n THEN 0 ELSE 2 END AS sub, w.word_no AS ord,
         'JUSTWORD' AS kind, w.x0, w.y0, w.x1, w.y1, w.text
  FROM word_rows w JOIN run_len r USING (path, line_no, run_no) JOIN survivors s USING (path, line_no)
  UNION ALL
  SELECT s.batch, s.job_id, 0, s.page_label, s.line_no, i.run_no, 1, 0, 'SPECFONT', i.x0, i.y0, i.x1, i.y1, i.text
  FROM italic_rows i JOIN survivors s USING (path, line_no)
  UNION ALL
  SELECT batch, job_id, 1, page_label, line_no, 0, 0, 0, 'CENTERED', x0, y0, x1, y1, markup FROM flagged WHERE centered
  UNION ALL
  SELECT batch, job_id, 1, page_label, line_no, 0, 0, 0, 'FOLLOWED', x0, y0, x1, y1, markup FROM heads
  WHERE NOT centered AND hd IS NOT NULL AND contains(markup, '<i>') AND strlen(split_part(markup, '<i>', 1)) < 20),
features AS (
  SELECT batch, job_id,
         CAST(row_number() OVER (PARTITION BY batch, job_id ORDER BY section, page_label, line_no, run_no, sub, ord) AS INTEGER) AS seq,
         kind, page_label, x0, y0, x1, y1, text
  FROM feats)
"""

LAYOUT_ANALYSIS_SQL = "WITH RECURSIVE " + FEATURES_CTE_SQL + "SELECT * FROM features"

WRITE_STAGE_OUTPUT_SQL = "WITH RECURSIVE " + FEATURES_CTE_SQL + """
SELECT batch, job_id, seq AS line_no,
       concat_ws(chr(9), kind, page_label, CAST(x0 AS VARCHAR), CAST(y0 AS VARCHAR), CAST(x1 AS VARCHAR),
                 CAST(y1 AS VARCHAR), text) AS line
FROM features
"""

LAYOUT_LINE_FUNNEL_SQL = "WITH RECURSIVE " + FEATURES_CTE_SQL + """,
jobs AS (SELECT batch, job_id, count(*) AS pages FROM pl_files GROUP BY batch, job_id),
c_raw AS (SELECT batch, job_id, count(*) AS n FROM lines GROUP BY 1, 2),
c_overlap AS (SELECT batch, job_id, count(*) AS n FROM kept GROUP BY 1, 2),
c_headers AS (SELECT batch, job_id, count(*) AS n FROM survivors GROUP BY 1, 2),
c_rejects AS (
  SELECT l.batch, l.job_id, count(*) AS n FROM lines l
  WHERE EXISTS (SELECT 1 FROM runs1 r WHERE r.path = l.path AND r.line_no = l.line_no AND r.chars > len(l.char_boxes))
  GROUP BY 1, 2),
c_feats AS (
  SELECT batch, job_id, count(*) FILTER (WHERE kind = 'CENTERED') AS centered,
         count(*) FILTER (WHERE kind = 'FOLLOWED') AS followed, count(*) FILTER (WHERE kind = 'JUSTWORD') AS words,
         count(*) FILTER (WHERE kind = 'SPECFONT') AS italic_runs
  FROM features GROUP BY 1, 2)
SELECT j.batch, j.job_id, j.pages, coalesce(r.n, 0) AS raw_lines, coalesce(o.n, 0) AS after_overlap,
       coalesce(h.n, 0) AS after_headers, coalesce(x.n, 0) AS rejects, coalesce(f.centered, 0) AS centered,
       coalesce(f.followed, 0) AS followed, coalesce(f.words, 0) AS words, coalesce(f.italic_runs, 0) AS italic_runs
FROM jobs j LEFT JOIN c_raw r USING (batch, job_id) LEFT JOIN c_overlap o USING (batch, job_id)
LEFT JOIN c_headers h USING (batch, job_id) LEFT JOIN c_rejects x USING (batch, job_id)
LEFT JOIN c_feats f USING (batch, job_id)
"""

REFERENCE_SQL.update(
    {
        "layout_analysis": (layout_analysis, LAYOUT_ANALYSIS_SQL),
        "write_stage_output": (write_stage_output, WRITE_STAGE_OUTPUT_SQL),
        "layout_line_funnel": (layout_line_funnel, LAYOUT_LINE_FUNNEL_SQL),
    }
)
