"""Filling in the token annotations that a corpus lacks, learned from those that it has.

Values that are present stay. A missing value is the most frequent answer among annotated
tokens that look alike, where "alike" is loosened step by step until there is an answer:

* part of speech, named entity and lemma: the same word, then words of the same case and
  ending. Lemmas are learned as edits, so they carry over to new words.
* dependency label and head, given as a distance: the same word classes on both sides and the
  same last preposition, conjunction or verb before the token, then fewer of these. Several answers
  are kept with their scores, and the heads of a sentence are those of its best tree.

Answers are found once for each distinct word or surrounding and then joined to the tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from corpusflow.functions.trees import ROOT, best_heads
from corpusflow.plugins.shipping import ship_package
from corpusflow.sinks.workspace import materialize

# What a token gets where the corpus has no annotation to learn from.
UNKNOWN_POS = "NN"
UNKNOWN_NER = "O"
NO_HEAD = "_"

#: Answers kept for each surrounding of a token, and what each looser one costs against a stricter one.
ANSWERS = 3
LEVEL_COST = 50.0
#: The score of a token without a head where no answer says so.
NO_TREE = -1e6

#: Sentences that a task holds as Python objects at a time; with all their answers each may take over 100 KB.
PARSED_AT_ONCE = 64

LONGEST_CUT = 4
# Word classes that govern what follows them: prepositions, conjunctions, "to" and verbs.
PARTICLES = ("IN", "CC", "TO")
VERB = "VB"


def likely_answers(known: DataFrame, asked: DataFrame, levels: Callable[[Column], list[Column]], most: int = 1) -> DataFrame:
    """The most frequent ``answers`` in ``known`` for each distinct ``item`` of ``asked``, likeliest first.

    ``levels`` gives an item's keys from the strictest to the loosest. Each key gives up to ``most``
    answers, and those of stricter keys come first. Equally frequent answers are decided by their order.
    Each element has the ``level``, minus the number ``n`` of cases, and the ``answer``.
    """

    def keys(item: Column) -> Column:
        return F.array(*[F.concat_ws("\t", F.lit(str(n)), key) for n, key in enumerate(levels(item))])

    counted = known.groupBy("item", "answer").agg(F.count("*").alias("n"))
    by_key = counted.select(F.explode(keys(F.col("item"))).alias("key"), "answer", "n").groupBy("key", "answer").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), F.desc("answer")))
    # Stored first: adaptive execution splits frequent keys only between plain shuffles.
    best = materialize(by_key.withColumn("place", place).where(F.col("place") <= most).drop("place"))
    items = asked.select("item").distinct().select("item", F.posexplode(keys(F.col("item"))).alias("level", "key"))
    answers = F.sort_array(F.collect_list(F.struct("level", (-F.col("n")).alias("n"), "answer")))
    return materialize(items.join(best, "key").groupBy("item").agg(answers.alias("answers")))


def _word_levels(word: Column) -> list[Column]:
    case = F.when(word.rlike(r"\d"), "0").when(word.rlike(r"^\p{Lu}"), "A").when(word.rlike(r"\p{L}"), "a").otherwise(".")
    return [word, *[F.concat(case, F.right(F.lower(word), F.lit(n))) for n in (3, 2, 1)], case]


def _lemma_edit(word: Column, lemma: Column) -> Column:
    """How many last characters go, what is added, and whether the word keeps its case."""
    kept = [F.left(F.lower(word), F.greatest(F.length(word) - n, F.lit(0))) for n in range(LONGEST_CUT + 1)]
    cut = F.coalesce(*[F.when(F.startswith(F.lower(lemma), k), F.lit(n)) for n, k in enumerate(kept)], F.length(word))
    added = F.substr(lemma, F.greatest(F.length(word) - cut, F.lit(0)) + 1)
    return F.struct(cut.alias("cut"), added.alias("added"), (F.left(word, F.lit(1)) == F.left(lemma, F.lit(1))).alias("same_case"))


def _edited(word: Column, edit: Column) -> Column:
    base = F.when(edit["same_case"], word).otherwise(F.lower(word))
    return F.concat(F.left(base, F.greatest(F.length(word) - edit["cut"], F.lit(0))), edit["added"])


def fill_words(tokens: DataFrame, annotated: DataFrame) -> DataFrame:
    """``tokens`` with every ``pos``, ``ner`` and ``lemma`` filled in, learned from ``annotated``."""
    item = F.col("word").alias("item")
    answer = F.struct("pos", "ner", _lemma_edit(F.col("word"), F.col("lemma")).alias("edit")).alias("answer")
    known = annotated.where("word IS NOT NULL AND pos IS NOT NULL AND ner IS NOT NULL AND lemma IS NOT NULL").select(item, answer)
    answers = likely_answers(known, tokens.select(item), _word_levels).select(F.col("item").alias("word"), F.col("answers")[0]["answer"].alias("answer"))
    filled = {
        "pos": F.coalesce("pos", "answer.pos", F.lit(UNKNOWN_POS)),
        "ner": F.coalesce("ner", "answer.ner", F.lit(UNKNOWN_NER)),
        "lemma": F.coalesce(F.col("lemma"), _edited(F.col("word"), F.col("answer.edit")), F.lower("word")),
    }
    return tokens.join(answers, "word", "left").withColumns(filled).select(tokens.columns)


def _surroundings(tokens: DataFrame, document: list[str]) -> DataFrame:
    """``tokens`` with ``item``: own class, last governing word, three classes before and three after."""
    order = Window.partitionBy(*document, "sent_no").orderBy("token_no")
    kind = F.left("pos", F.lit(2))
    governor = F.when(kind.isin(*PARTICLES), F.lower("word")).when(kind == VERB, VERB)
    before = F.last(governor, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    near = [F.lag(kind, n).over(order) for n in (1, 2, 3)] + [F.lead(kind, n).over(order) for n in (1, 2, 3)]
    return tokens.withColumn("item", F.array(*[F.coalesce(c, F.lit("")) for c in (kind, before, *near)]))


def _surrounding_levels(item: Column) -> list[Column]:
    own, governor, p1, p2, p3, n1, n2, n3 = (item[n] for n in range(8))
    chosen = [(own, governor, p1, p2, p3, n1, n2, n3), (own, governor, p1, p2, n1, n2), (own, governor, p1, n1), (own, governor), (own,)]
    return [F.concat_ws("\t", *columns) for columns in chosen]


PARSED = ArrayType(StructType([StructField("token_no", IntegerType()), StructField("head", IntegerType()), StructField("dep", StringType())]))


def _tree(tokens: list[dict]) -> list[dict]:
    """The missing heads and labels of a sentence, as those of its best tree."""
    numbers = {t["token_no"] for t in tokens}
    options, labels = {}, {}
    for t in tokens:
        own = t["token_no"]
        if t["given"] is not None:
            options[own] = {t["given"]: 0.0}
            continue
        options[own] = {ROOT: NO_TREE}
        for a in t["answers"] if t["answers"] is not None else ():
            distance = a["answer"]["distance"]
            head = ROOT if distance is None else own + distance
            score = math.log(-a["n"]) - LEVEL_COST * a["level"]
            if (distance is None or head in numbers) and head != own and score > options[own].get(head, NO_TREE):
                options[own][head] = score
                labels[own, head] = a["answer"]["dep"]
    heads = best_heads(options)
    return [{"token_no": t, "head": heads[t], "dep": labels.get((t, heads[t]), NO_HEAD)} for t in {t["token_no"] for t in tokens if t["given"] is None}]


@F.arrow_udf(PARSED)
def _parsed(sentences: pa.Array) -> pa.Array:
    """``_tree`` of each sentence."""
    kind = pa.list_(pa.struct([("token_no", pa.int32()), ("head", pa.int32()), ("dep", pa.string())]))
    parts = [sentences.slice(k, PARSED_AT_ONCE) for k in range(0, len(sentences), PARSED_AT_ONCE)]
    return pa.concat_arrays([pa.array([], kind), *(pa.array([_tree(tokens) for tokens in part.to_pylist()], kind) for part in parts)])


def fill_dependencies(tokens: DataFrame, annotated: DataFrame, document: list[str]) -> DataFrame:
    """``tokens``, whose ``pos`` is complete, with every ``dep`` and ``head`` filled in.

    Given heads stay. The others are chosen so that no token of a sentence leads back to itself.
    """
    ship_package(tokens.sparkSession)
    answer = F.struct("dep", F.when(F.col("head") != 0, F.col("head") - F.col("token_no")).alias("distance")).alias("answer")
    known = _surroundings(annotated, document).where("dep IS NOT NULL AND head IS NOT NULL").select("item", answer)
    placed = materialize(_surroundings(tokens, document))
    missing = F.col("dep").isNull() | F.col("head").isNull()
    asked = placed.where(missing)
    options = asked.join(likely_answers(known, asked, _surrounding_levels, ANSWERS), "item", "left")
    sentence = [*document, "sent_no"]
    given = placed.where(~missing).join(asked.select(*sentence).distinct(), sentence, "left_semi").withColumn("answers", F.lit(None).cast(options.schema["answers"].dataType))
    token = F.struct("token_no", F.when(~missing, F.col("head")).alias("given"), "answers")
    whole = options.select(*sentence, token.alias("t")).unionByName(given.select(*sentence, token.alias("t"))).groupBy(*sentence).agg(F.collect_list("t").alias("tokens"))
    found = whole.select(*sentence, F.inline(_parsed("tokens"))).withColumnsRenamed({"head": "_head", "dep": "_dep"})
    filled = {"dep": F.when(missing, F.col("_dep")).otherwise(F.col("dep")), "head": F.when(missing, F.col("_head")).otherwise(F.col("head"))}
    return placed.join(materialize(found), [*sentence, "token_no"], "left").select(*[filled.get(c, F.col(c)).alias(c) for c in tokens.columns])


def annotate(tokens: DataFrame, document: list[str], annotated: DataFrame | None = None) -> DataFrame:
    """``tokens`` with no annotation missing; those present are kept.

    ``tokens`` has the columns named by ``document``, which tell documents apart, and ``sent_no``,
    ``token_no``, ``word``, ``pos``, ``ner``, ``lemma``, ``dep`` and ``head``. ``annotated`` has
    the same columns and is what to learn from; by default that is ``tokens`` itself.
    """
    tagged = materialize(fill_words(tokens, tokens if annotated is None else annotated))
    return fill_dependencies(tagged, tagged if annotated is None else annotated, document)
