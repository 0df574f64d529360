"""Text operators over per-page word arrays: junk blocks, dehyphenation, tokens and sentences.

Everything up to sentence numbering happens inside a page's row. Sentences
never cross a page end, so numbering them through an article only needs the
sentence counts of the earlier pages: a global running offset over one small
row per page.

Besides the abbreviations listed here, a corpus has its own. They are learned from the words
before full stops (``abbreviations``) and given to each page that uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.columns import explode_rows, let
from corpusflow.functions.ordering import with_running_offset

BLANK_RE = r"(?U)^\s*$"
LETTER_RE = r"\p{L}"
NON_ASCII_RE = r"[^\x00-\x7F]"

# Words written with a full stop that belongs to them.
ABBREVIATIONS = "al|[Ff]igs?|[Ee]qs?|[Vv]ols?|[Pp]p|[Ee]ds?|[Ss]pp?|[Rr]efs?|[Cc]f|[Cc]a|[Vv]s|[Aa]pprox|Dr|Prof|Mrs?|Ms|St|Jr|Sr|Ph\\.D"
# Token patterns, tried in this order at each position: URLs, number ranges,
# abbreviations (dotted letters such as e.g., initials, and the words listed),
# numbers, words (with inner apostrophes or hyphens), and any other single
# non-space character.
TOKEN_RE = (
    r"(?:https?://|www\.)[^\s]+?(?=[.,;:!?)\]'\"]*(?:\s|$))"
    r"|\d+(?:[.,]\d+)*(?:[-–]\d+(?:[.,]\d+)*)+"
    r"|\p{L}(?:\.\p{L})+(?![\p{L}\p{N}])\.?"
    rf"|(?:\p{{Lu}}|{ABBREVIATIONS})\."
    r"|\d+(?:[.,]\d+)*"
    r"|[\p{L}\p{M}\p{N}]+(?:['’\-][\p{L}\p{M}\p{N}]+)*"
    r"|[^\s]"
)
# A word with a full stop, at the end of a page word.
STOPPED_WORD_RE = r"^[^\p{L}]*(\p{L}+)\.$"
# The same with more signs after it, as in "(dept.),".
STOPPED_PART_RE = r"(\p{L}+)\.[^\p{L}]*$"
BARE_WORD_RE = r"^[^\p{L}]*(\p{L}+)[^\p{L}]*$"
# Starts of words that go on with a sentence.
GOES_ON_RE = r"^[(\[]?[\p{Ll}\p{N},;]"
# Log-likelihood ratio from which a word is an abbreviation: one in a thousand by chance (chi-squared, one degree of freedom).
ABBREVIATION_SCORE = 10.83
# Tokens that end a sentence.
SENTENCE_END_RE = r"^[.!?]+$"
# A vertical gap larger than this many token heights starts a new sentence.
GAP_FACTOR = 1.5


# ---------------------------------------------------------------- junk blocks


def junk_blocks(words: Column) -> Column:
    """Per page: removed blocks with reason (1 blank, 2 no letter) and word count."""

    def per_page(ws_all: Column) -> Column:
        def classify_block(b: Column) -> Column:
            def reason_for(ws: Column) -> Column:
                blank = F.forall(ws, lambda w: F.coalesce(w["text"], F.lit("")).rlike(BLANK_RE))
                letter = F.exists(ws, lambda w: F.coalesce(w["text"], F.lit("")).rlike(LETTER_RE))
                reason = F.when(blank, F.lit(1)).when(~letter, F.lit(2))
                return F.struct(b.alias("block_no"), reason.alias("reason"), F.size(ws).cast("bigint").alias("n_words"))

            return let(F.filter(ws_all, lambda w: w["block_no"] == b), reason_for)

        blocks = F.array_distinct(F.transform(ws_all, lambda w: w["block_no"]))
        return F.filter(F.transform(blocks, classify_block), lambda v: v["reason"].isNotNull())

    return let(words, per_page)


def drop_junk(pages: DataFrame) -> DataFrame:
    """Pages with ``junk`` (removed blocks) and ``kept`` (the words of the other blocks)."""
    with_junk = pages.withColumn("junk", junk_blocks(F.col("words")))
    gone = F.transform(F.col("junk"), lambda j: j["block_no"])
    return with_junk.withColumn(
        "kept", let(gone, lambda g: F.filter(F.col("words"), lambda w: ~F.array_contains(g, w["block_no"])))
    )


# ---------------------------------------------------------------- dehyphenation


def dehyphenate(words: Column) -> Column:
    """Join each line-final word ending in '-' to the next word of the page, keeping both boxes.

    A chain of such words becomes one word: every hyphen-ended member loses its
    final '-' and the texts are concatenated; ``word_no`` is the first member's.
    """

    def chains(ws: Column) -> Column:
        n = F.size(ws)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

        def joins(j: Column) -> Column:
            this = F.get(ws, j)
            nxt = F.get(ws, j + 1)
            return F.coalesce(
                this["text"].endswith("-") & (j < n - 1) & (nxt["line_no"] != this["line_no"]), F.lit(False)
            )

        def cut(q: Column) -> Column:
            return let(F.filter(idx, lambda j: (j == 0) | ~F.get(q, j - 1)), groups)

        def groups(starts: Column) -> Column:
            def group(s: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), n)
                g = F.slice(ws, s + 1, end - s)
                m = F.size(g)
                head = F.transform(F.slice(g, 1, m - 1), lambda w: F.substr(w["text"], F.lit(1), F.length(w["text"]) - 1))
                return F.struct(
                    F.get(g, 0)["word_no"].alias("word_no"),
                    F.concat(F.array_join(head, ""), F.get(g, m - 1)["text"]).alias("text"),
                    F.transform(g, lambda w: w["box"]).alias("boxes"),
                    F.get(g, 0)["line_no"].alias("line_no"),
                    F.get(g, 0)["block_no"].alias("block_no"),
                )

            return F.transform(starts, group)

        return let(F.transform(idx, joins), cut)

    return let(words, chains)


# ---------------------------------------------------------------- tokens and sentences


def abbreviations(pages: DataFrame) -> DataFrame:
    """The abbreviations of a corpus (``word``, in lower case), learned from the words before full stops.

    After a full stop that ends a sentence the next word seldom starts with a small letter or a
    digit. A word is an abbreviation if the sentence goes on after its full stops significantly
    more often than after those of all words (Dunning's likelihood ratio), and if it stands with a
    full stop more often than without. ``pages`` has ``dwords``.
    """

    def uses(ws: Column) -> Column:
        def use(w: Column, i: Column) -> Column:
            stop = F.regexp_extract(w["text"], STOPPED_WORD_RE, 1)
            return F.struct(
                F.lower(F.when(stop != "", stop).otherwise(F.regexp_extract(w["text"], BARE_WORD_RE, 1))).alias("word"),
                (stop != "").cast("int").alias("stops"),
                ((stop != "") & F.coalesce(F.get(ws, i + 1)["text"].rlike(GOES_ON_RE), F.lit(False))).cast("int").alias("going_on"),
            )

        return F.transform(ws, use)

    used = explode_rows(pages, [], let(F.col("dwords"), uses), "u").select("u.*").where("word != ''")
    words = used.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("stops").alias("stops"), F.sum("going_on").alias("going_on")).where("stops > 0")
    # One row: the share of all full stops after which the sentence goes on.
    usual = used.agg((F.sum("going_on") / F.nullif(F.sum("stops"), F.lit(0))).alias("usual"))
    share = F.col("going_on") / F.col("stops")
    part = lambda count, own, other: F.when(count > 0, count * F.log(own / other)).otherwise(0.0)
    score = 2 * (part(F.col("going_on"), share, F.col("usual")) + part(F.col("stops") - F.col("going_on"), 1 - share, 1 - F.col("usual")))
    often = words.where(2 * F.col("stops") > F.col("n")).withColumn("all", F.lit(1))
    scored = often.join(F.broadcast(usual.withColumn("all", F.lit(1))), "all").where(share > F.col("usual"))
    return scored.where(score >= ABBREVIATION_SCORE).select("word")


def with_abbreviations(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``pages`` with ``abbreviations``, those of ``known`` that stand on the page (null if none).

    ``pages`` has batch, job_id, page and ``dwords``; only its distinct words before full stops meet the known ones.
    """
    key = ["batch", "job_id", "page"]
    stopped = F.array_distinct(F.transform("dwords", lambda w: F.lower(F.regexp_extract(w["text"], STOPPED_PART_RE, 1))))
    found = explode_rows(pages, key, stopped, "word").join(known, "word").groupBy(*key).agg(F.collect_set("word").alias("abbreviations"))
    return pages.join(found, key, "left")


def tokenize(dwords: Column, known: Column | None = None) -> Column:
    """Tokens of the page's words in order; each token keeps its word's boxes.

    ``known`` is an array of further abbreviations in lower case, which keep their full stops.
    """

    def whole(tokens: Column) -> Column:
        """The tokens with the full stop after an abbreviation put back to it."""
        stopped = lambda i: F.array_contains(known, F.lower(F.get(tokens, i))) & (F.get(tokens, i + 1) == ".")
        joined = F.transform(
            tokens,
            lambda t, i: F.when((i > 0) & F.coalesce(stopped(i - 1), F.lit(False)), F.lit(None)).when(stopped(i), F.concat(t, F.lit("."))).otherwise(t),
        )
        return F.filter(joined, lambda t: t.isNotNull())

    def tokens(text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(TOKEN_RE), 0)
        return found if known is None else F.when(known.isNull() | ~text.contains("."), found).otherwise(let(found, whole))

    return F.flatten(
        F.transform(
            dwords,
            lambda w: F.transform(
                tokens(w["text"]),
                lambda t: F.struct(t.alias("token"), w["word_no"].alias("word_no"), w["boxes"].alias("boxes")),
            ),
        )
    )


def sentences(tokens: Column, gap_factor: float = GAP_FACTOR) -> Column:
    """The page's tokens cut into sentences at end punctuation and at large vertical gaps."""

    def cut(ts: Column) -> Column:
        n = F.size(ts)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

        def starts_here(j: Column) -> Column:
            prev = F.get(ts, j - 1)
            cur = F.get(ts, j)
            prev_box = F.get(prev["boxes"], F.size(prev["boxes"]) - 1)
            cur_box = F.get(cur["boxes"], 0)
            height = prev_box["y1"] - prev_box["y0"]
            gap = cur_box["y0"] - prev_box["y1"]
            return (
                (j == 0)
                | prev["token"].rlike(SENTENCE_END_RE)
                | F.coalesce(gap > F.lit(gap_factor) * height, F.lit(False))
            )

        return let(
            F.filter(idx, starts_here),
            lambda starts: F.transform(
                starts, lambda s, k: F.slice(ts, s + 1, F.coalesce(F.get(starts, k + 1), n) - s)
            ),
        )

    return let(tokens, cut)


def number_sentences(pages: DataFrame) -> DataFrame:
    """Token rows numbered by sentence through each job (pages in order) and from 1 in each sentence.

    ``pages`` has batch, job_id, page and ``sents`` (array of token arrays).
    """
    per_page = pages.select("batch", "job_id", "page", F.size("sents").alias("n"))
    offs = with_running_offset(per_page, ["batch", "job_id", "page"], F.col("n"), "offset")
    base = offs.groupBy("batch", "job_id").agg(F.min("offset").alias("base"))
    offsets = offs.join(base, ["batch", "job_id"]).select(
        "batch", "job_id", "page", (F.col("offset") - F.col("base")).alias("first")
    )
    rows = pages.join(offsets, ["batch", "job_id", "page"]).select(
        "batch", "job_id", "page", "first", F.posexplode("sents").alias("k", "s")
    )
    return rows.select(
        "batch",
        "job_id",
        (F.col("first") + F.col("k") + 1).cast("int").alias("sent_no"),
        F.posexplode("s").alias("t", "tok"),
        "page",
    ).select(
        "batch",
        "job_id",
        "sent_no",
        (F.col("t") + 1).cast("int").alias("token_no"),
        F.col("tok.token").alias("token"),
        F.transform(
            F.col("tok.boxes"),
            lambda b: F.struct(
                F.col("page").alias("page"), b["x0"].alias("x0"), b["y0"].alias("y0"), b["x1"].alias("x1"), b["y1"].alias("y1")
            ),
        ).alias("boxes"),
    )


def mentions(tokens: DataFrame) -> DataFrame:
    """Longest runs of neighbouring tokens of a sentence that name the same kind of entity."""
    order = Window.partitionBy("batch", "job_id", "sent_no").orderBy("token_no")
    starts = ~F.col("ner").eqNullSafe(F.lag("ner").over(order))
    runs = tokens.withColumn("starts", starts).withColumn("first", F.last(F.when(F.col("starts"), F.col("token_no")), ignorenulls=True).over(order))
    members = F.array_sort(F.collect_list(F.struct("token_no", "word", "boxes")))
    found = runs.where("ner != 'O'").groupBy("batch", "job_id", "sent_no", F.col("first").alias("token_no"), "ner").agg(members.alias("m"))
    return found.select(
        "batch", "job_id", "sent_no", "token_no", "ner",
        F.array_join("m.word", " ").alias("text"), F.size("m").cast("bigint").alias("n_tokens"), F.flatten("m.boxes").alias("boxes"),
    )


def page_profile(pages: DataFrame) -> DataFrame:
    """Per page: words, blocks, junk blocks, blank words, hyphen joins and non-ASCII words."""
    return pages.select(
        "batch",
        "job_id",
        "page",
        F.size("words").cast("bigint").alias("words"),
        F.size(F.array_distinct(F.transform("words", lambda w: w["block_no"]))).cast("bigint").alias("blocks"),
        F.size("junk").cast("bigint").alias("junk_blocks"),
        F.size(F.filter("words", lambda w: F.coalesce(w["text"], F.lit("")).rlike(BLANK_RE))).cast("bigint").alias(
            "blank_words"
        ),
        F.size(F.filter("dwords", lambda w: F.size(w["boxes"]) > 1)).cast("bigint").alias("hyphen_joins"),
        F.size(F.filter("words", lambda w: F.coalesce(w["text"], F.lit("")).rlike(NON_ASCII_RE))).cast("bigint").alias(
            "non_ascii_words"
        ),
    )
