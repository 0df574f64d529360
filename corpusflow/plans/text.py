"""Text jobs: word-level hOCR pages to words, junk-free blocks, joined hyphens, tokens and sentences.

Also the readers and profiles of nlp token files. Each public function takes
a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows
from corpusflow.operators import harvest as H
from corpusflow.operators import text as T
from corpusflow.plans.harvest import MATCH_CTE_SQL
from corpusflow.sinks.workspace import materialize, new_run_dir
from corpusflow.sources.hocr import explode_words, scan_pages
from corpusflow.sources.tables import read_table
from corpusflow.sources.tokens import explode_tokens, scan_token_files, token_profile

# Relative error of the distinct-lemma sketch.
DISTINCT_RSD = 0.01


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its words, removed junk blocks, kept words and dehyphenated words."""
    p = T.drop_junk(scan_pages(read_table(spark, tables_dir, "hocr_pages")))
    return p.withColumn("dwords", T.dehyphenate(F.col("kept")))


def scan_page_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hOCR word with its block, paragraph, line, box and clean text."""
    return explode_words(scan_pages(read_table(spark, tables_dir, "hocr_pages")))


def drop_junk_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks removed as OCR noise (1 blank, 2 no letter); the kept words are written as a table."""
    p = materialize(T.drop_junk(scan_pages(read_table(spark, tables_dir, "hocr_pages"))).drop("words"))
    explode_words(p, "kept").write.parquet(new_run_dir(spark, "kept_words") + "/words")
    return explode_rows(p, ["batch", "job_id", "page"], F.col("junk"), "j").select(
        "batch", "job_id", "page", "j.block_no", "j.reason", "j.n_words"
    )


def dehyphenate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept words with each line-final hyphenated word joined to the next, both boxes kept."""
    return explode_rows(pages(spark, tables_dir), ["batch", "job_id", "page"], F.col("dwords"), "d").select(
        "batch", "job_id", "page", "d.word_no", "d.text", "d.boxes"
    )


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its dehyphenated words and those abbreviations of the corpus that stand on it."""
    p = materialize(pages(spark, tables_dir).select("batch", "job_id", "page", "dwords"))
    return T.with_abbreviations(p, T.abbreviations(p))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the dehyphenated words; punctuation split off, URLs, ranges and abbreviations whole."""
    tokens = T.tokenize(F.col("dwords"), F.col("abbreviations"))
    return explode_rows(_words(spark, tables_dir), ["batch", "job_id", "page"], tokens, "t", "i").select(
        "batch",
        "job_id",
        "page",
        (F.col("i") + 1).cast("int").alias("token_no"),
        F.col("t.token").alias("token"),
        F.col("t.word_no").alias("word_no"),
        F.col("t.boxes").alias("boxes"),
    )


def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = T.tokenize(F.col("dwords"), F.col("abbreviations"))
    per_page = _words(spark, tables_dir).select("batch", "job_id", "page", T.sentences(tokens).alias("sents"))
    return T.number_sentences(materialize(per_page))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens numbered by sentence through each article and from 1 within each sentence."""
    return _sentences(spark, tables_dir)


def text_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ocr job's token table (sentences and tokens with page boxes), written as Parquet by batch."""
    path = new_run_dir(spark, "tokens") + "/tokens"
    sentences = _sentences(spark, tables_dir)
    sentences.write.partitionBy("batch").parquet(path)
    # With the schema given, a batch named by digits stays a string.
    return spark.read.schema(sentences.schema).parquet(path).select("batch", "job_id", "sent_no", "token_no", "token", "boxes")


def page_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per OCR page: words, blocks, junk blocks, blank words, hyphen joins and non-ASCII words."""
    return T.page_profile(pages(spark, tables_dir))


def read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token table of every nlp output, with page boxes parsed from the provenance field."""
    return explode_tokens(scan_token_files(read_table(spark, tables_dir, "token_files")))


def token_box_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nlp output: tokens, sentences, pages covered, multi-box and unboxed tokens, roots, bad dependencies."""
    return token_profile(scan_token_files(read_table(spark, tables_dir, "token_files")))


def named_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person, place, organisation, date or quantity named in the articles, with its page boxes."""
    jobs = H.match_jobs(read_table(spark, tables_dir, "job_manifest"), read_table(spark, tables_dir, "article_catalog"))
    mentions = T.mentions(read_tokens(spark, tables_dir))
    return mentions.join(jobs.select("batch", "job_id", "article_id", "pubname"), ["batch", "job_id"], "left").select(
        "batch", "job_id", "sent_no", "token_no", "article_id", "pubname", "ner", "text", "n_tokens", "boxes"
    )


def vocabulary_size_by_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal: exact token count and approximate count of distinct lower-cased lemmas."""
    toks = explode_tokens(scan_token_files(read_table(spark, tables_dir, "token_files")))
    matched = H.match_jobs(read_table(spark, tables_dir, "job_manifest"), read_table(spark, tables_dir, "article_catalog"))
    journals = matched.where(F.col("article_id").isNotNull()).select("batch", "job_id", "pubname")
    return (
        toks.join(journals, ["batch", "job_id"])
        .groupBy("pubname")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.approx_count_distinct(F.lower("lemma"), DISTINCT_RSD).alias("lemmas"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKEN_PATH_RE_SQL = r"'^.*/([^/]+)/runs/([^/]+)/([^/]+)/([^/]+)$'"

TOKENS_CTE_SQL = rf"""
tf AS (
  SELECT path,
         replace(regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2),
                 CASE WHEN regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2) LIKE '%NLP%' THEN '_out_NLP'
                      WHEN regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2) LIKE '%FontType%' THEN '_out_FontType'
                      ELSE '_out' END, '') AS batch,
         regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 3) AS job_id, content
  FROM token_files),
tl AS (SELECT path, batch, job_id, unnest(string_split(content, chr(10))) AS line FROM tf),
tr AS (
  SELECT path, batch, job_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM tl WHERE trim(replace(line, chr(13), '')) <> ''),
tokens AS (
  SELECT path, batch, job_id,
         TRY_CAST(regexp_extract(f[8], '^SENT_(\d+)$', 1) AS INTEGER) AS sent_no,
         TRY_CAST(f[1] AS INTEGER) AS token_no, f[2] AS word, f[3] AS pos, f[4] AS ner, f[5] AS lemma, f[6] AS dep,
         TRY_CAST(f[7] AS INTEGER) AS head,
         list_transform(regexp_extract_all(f[9], 'p-?\d+l-?\d+t-?\d+r-?\d+b-?\d+'), lambda m: struct_pack(
           page := TRY_CAST(regexp_extract(m, '^p(-?\d+)', 1) AS INTEGER),
           x0 := TRY_CAST(regexp_extract(m, 'l(-?\d+)t', 1) AS INTEGER),
           y0 := TRY_CAST(regexp_extract(m, 't(-?\d+)r', 1) AS INTEGER),
           x1 := TRY_CAST(regexp_extract(m, 'r(-?\d+)b', 1) AS INTEGER),
           y1 := TRY_CAST(regexp_extract(m, 'b(-?\d+)$', 1) AS INTEGER))) AS boxes
  FROM tr WHERE len(f) = 9)
"""

READ_TOKENS_SQL = (
    "WITH " + TOKENS_CTE_SQL + "SELECT batch, job_id, sent_no, token_no, word, pos, ner, lemma, dep, head, boxes FROM tokens"
)

TOKEN_BOX_COVERAGE_SQL = "WITH " + TOKENS_CTE_SQL + """,
pages AS (SELECT path, count(DISTINCT b.page) AS pages FROM (SELECT path, unnest(boxes) AS b FROM tokens) GROUP BY path),
per AS (
  SELECT path, count(*) AS tokens, count(DISTINCT sent_no) AS sentences,
         count(*) FILTER (WHERE len(boxes) >= 2) AS multi_box, count(*) FILTER (WHERE len(boxes) = 0) AS unboxed,
         count(*) FILTER (WHERE head = 0) AS roots,
         count(*) FILTER (WHERE coalesce(dep = '_', false) <> coalesce(head = 0, false)) AS bad_dep
  FROM tokens GROUP BY path)
SELECT tf.batch, tf.job_id, coalesce(per.tokens, 0) AS tokens, coalesce(per.sentences, 0) AS sentences,
       coalesce(pages.pages, 0) AS pages, coalesce(per.multi_box, 0) AS multi_box, coalesce(per.unboxed, 0) AS unboxed,
       coalesce(per.roots, 0) AS roots, coalesce(per.bad_dep, 0) AS bad_dep
FROM tf LEFT JOIN per USING (path) LEFT JOIN pages USING (path)
"""

NAMED_MENTIONS_SQL = "WITH " + TOKENS_CTE_SQL + "," + MATCH_CTE_SQL + """,
places AS (
  SELECT *, row_number() OVER (PARTITION BY batch, job_id, sent_no ORDER BY token_no)
            - row_number() OVER (PARTITION BY batch, job_id, sent_no, ner ORDER BY token_no) AS run
  FROM tokens)
SELECT p.batch, p.job_id, p.sent_no, min(p.token_no) AS token_no, any_value(m.article_id) AS article_id,
       any_value(m.pubname) AS pubname, p.ner, string_agg(p.word, ' ' ORDER BY p.token_no) AS text,
       count(*) AS n_tokens, flatten(list(p.boxes ORDER BY p.token_no)) AS boxes
FROM places p LEFT JOIN matched m ON m.batch = p.batch AND m.job_id = p.job_id
WHERE p.ner <> 'O' GROUP BY p.batch, p.job_id, p.sent_no, p.ner, p.run
"""

REFERENCE_SQL = {
    "named_mentions": (named_mentions, NAMED_MENTIONS_SQL),
    "read_tokens": (read_tokens, READ_TOKENS_SQL),
    "token_box_coverage": (token_box_coverage, TOKEN_BOX_COVERAGE_SQL),
}


_WS_SQL = r"'[\s\p{Z}\x{85}\x{0B}]*'"

HOCR_WORDS_CTE_SQL = rf"""
hp AS (
  SELECT path,
         replace(regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2),
                 CASE WHEN regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2) LIKE '%NLP%' THEN '_out_NLP'
                      WHEN regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 2) LIKE '%FontType%' THEN '_out_FontType'
                      ELSE '_out' END, '') AS batch,
         regexp_extract(path, {_TOKEN_PATH_RE_SQL}, 3) AS job_id,
         TRY_CAST(regexp_extract(path, 'page-(\d+)\.html$', 1) AS INTEGER) AS page,
         regexp_extract_all(content,
           '(?s)<(?:div|p|span)\b[^>]*?\bclass=[''"](?:ocr_carea|ocr_par|ocr_line)[''"][^>]*>|<span\b[^>]*?\bclass=[''"]ocrx_word[''"][^>]*>.*?</span>')
           AS els
  FROM hocr_pages),
el AS (SELECT batch, job_id, page, path, unnest(els) AS e, generate_subscripts(els, 1) AS i FROM hp),
cl AS (SELECT *, regexp_extract(e, '\bclass=[''"](ocr_carea|ocr_par|ocr_line|ocrx_word)[''"]', 1) AS c FROM el),
num AS (
  SELECT *,
         sum(CASE WHEN c = 'ocr_carea' THEN 1 ELSE 0 END) OVER w AS block_no,
         sum(CASE WHEN c = 'ocr_par' THEN 1 ELSE 0 END) OVER w AS par_no,
         sum(CASE WHEN c = 'ocr_line' THEN 1 ELSE 0 END) OVER w AS line_no
  FROM cl WINDOW w AS (PARTITION BY path ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
w0 AS (
  SELECT batch, job_id, page, path, block_no, par_no, line_no, i,
         regexp_replace(regexp_extract(e, '(?s)^<span\b[^>]*>(.*)</span>$', 1), '<[^>]*>', '', 'g') AS raw_text,
         regexp_extract(e, '^<span\b[^>]*>', 0) AS tag
  FROM num WHERE c = 'ocrx_word'),
words AS (
  SELECT batch, job_id, page, path,
         CAST(block_no AS INTEGER) AS block_no, CAST(par_no AS INTEGER) AS par_no, CAST(line_no AS INTEGER) AS line_no,
         CAST(row_number() OVER (PARTITION BY path ORDER BY i) AS INTEGER) AS word_no,
         array_to_string(list_transform(
           regexp_extract_all(raw_text, '&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);|[^&]+|&'),
           lambda p: CASE
             WHEN p = '&amp;' THEN '&' WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>' WHEN p = '&quot;' THEN '"'
             WHEN regexp_full_match(p, '&#[0-9]+;')
                  AND TRY_CAST(regexp_extract(p, '[0-9]+') AS BIGINT) BETWEEN 1 AND 1114111
                  AND NOT TRY_CAST(regexp_extract(p, '[0-9]+') AS BIGINT) BETWEEN 55296 AND 57343
               THEN chr(CAST(regexp_extract(p, '[0-9]+') AS INTEGER))
             ELSE p END), '') AS text,
         TRY_CAST(regexp_extract(tag, 'bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)', 1) AS INTEGER) AS x0,
         TRY_CAST(regexp_extract(tag, 'bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)', 2) AS INTEGER) AS y0,
         TRY_CAST(regexp_extract(tag, 'bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)', 3) AS INTEGER) AS x1,
         TRY_CAST(regexp_extract(tag, 'bbox (-?\d+) (-?\d+) (-?\d+) (-?\d+)', 4) AS INTEGER) AS y1
  FROM w0),
blocks AS (
  SELECT path, block_no, count(*) AS n_words,
         CASE WHEN bool_and(regexp_full_match(text, {_WS_SQL})) THEN 1
              WHEN NOT bool_or(regexp_matches(text, '\p{{L}}')) THEN 2 END AS reason
  FROM words GROUP BY path, block_no),
kept AS (
  SELECT w.* FROM words w
  WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.path = w.path AND b.block_no = w.block_no AND b.reason IS NOT NULL)),
joins AS (
  SELECT *, coalesce(text LIKE '%-' AND lead(line_no) OVER p IS NOT NULL AND lead(line_no) OVER p <> line_no, false) AS q
  FROM kept WINDOW p AS (PARTITION BY path ORDER BY word_no)),
starts AS (
  SELECT *, CASE WHEN coalesce(lag(q) OVER p, false) THEN 0 ELSE 1 END AS st
  FROM joins WINDOW p AS (PARTITION BY path ORDER BY word_no)),
islands AS (
  SELECT *, sum(st) OVER (PARTITION BY path ORDER BY word_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM starts),
dwords AS (
  SELECT path, any_value(batch) AS batch, any_value(job_id) AS job_id, any_value(page) AS page,
         min(word_no) AS word_no,
         string_agg(CASE WHEN q THEN substr(text, 1, length(text) - 1) ELSE text END, '' ORDER BY word_no) AS text,
         list(struct_pack(x0 := x0, y0 := y0, x1 := x1, y1 := y1) ORDER BY word_no) AS boxes
  FROM islands GROUP BY path, g)
"""

SCAN_PAGE_WORDS_SQL = "WITH " + HOCR_WORDS_CTE_SQL + """
SELECT batch, job_id, page, block_no, par_no, line_no, word_no, text, x0, y0, x1, y1 FROM words
"""

DROP_JUNK_BLOCKS_SQL = "WITH " + HOCR_WORDS_CTE_SQL + """
SELECT hp.batch, hp.job_id, hp.page, CAST(b.block_no AS INTEGER) AS block_no, CAST(b.reason AS INTEGER) AS reason, b.n_words
FROM blocks b JOIN hp USING (path) WHERE b.reason IS NOT NULL
"""

DEHYPHENATE_SQL = "WITH " + HOCR_WORDS_CTE_SQL + """
SELECT batch, job_id, page, word_no, text, boxes FROM dwords
"""

PAGE_WORD_STATS_SQL = "WITH " + HOCR_WORDS_CTE_SQL + f"""
SELECT hp.batch, hp.job_id, hp.page,
       (SELECT count(*) FROM words w WHERE w.path = hp.path) AS words,
       (SELECT count(DISTINCT block_no) FROM words w WHERE w.path = hp.path) AS blocks,
       (SELECT count(*) FROM blocks b WHERE b.path = hp.path AND b.reason IS NOT NULL) AS junk_blocks,
       (SELECT count(*) FROM words w WHERE w.path = hp.path AND regexp_full_match(w.text, {_WS_SQL})) AS blank_words,
       (SELECT count(*) FROM dwords d WHERE d.path = hp.path AND len(d.boxes) > 1) AS hyphen_joins,
       (SELECT count(*) FROM words w WHERE w.path = hp.path AND regexp_matches(w.text, '[^\\x00-\\x7F]')) AS non_ascii_words
FROM hp
"""

REFERENCE_SQL.update(
    {
        "scan_page_words": (scan_page_words, SCAN_PAGE_WORDS_SQL),
        "drop_junk_blocks": (drop_junk_blocks, DROP_JUNK_BLOCKS_SQL),
        "dehyphenate": (dehyphenate, DEHYPHENATE_SQL),
        "page_word_stats": (page_word_stats, PAGE_WORD_STATS_SQL),
    }
)
