"""URL filtering by a list of host and path rules, as a sort-merge range join.

A rule fits its host, every subdomain, and the paths that start with its own. With
the labels of a host reversed (``org.example.www``) and one key for each parent
domain of a URL's host, a rule covers the interval of keys that start with it. The
intervals of one host nest or lie apart. All keys and interval bounds are sorted
together, and a sweep keeps the stack of rules that are active: the rule on top is
the longest one that fits.

The sweep runs on distinct host and path pairs in range partitions, so neither a host
nor a URL with a large part of all rows meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.ordering import with_last_marked
from corpusflow.llm.rows import packed, unpacked
from corpusflow.sinks.workspace import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://``, and the path up to a query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    parts = lambda group: F.coalesce(F.regexp_extract(rest, r"(?s)\A([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), _UPPER, _LOWER), parts(2)


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _with_active_rule(bounds: DataFrame) -> DataFrame:
    """The rule on top of the stack after each interval bound.

    The stack of a host has one slot for each depth of nesting. After an interval ends, the
    top is the rule that was last put into the slot of the depth that is left.
    """
    sweep = Window.partitionBy("domain").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    slot = Window.partitionBy("domain", "depth").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    deep = bounds.withColumn("depth", F.sum(F.when(F.col("opens"), 1).otherwise(-1)).over(sweep))
    top = F.last(F.when(F.col("opens"), F.col("rule")), ignorenulls=True).over(slot)
    return deep.select("domain", "at", F.struct("domain", F.when(F.col("depth") > 0, top).alias("rule")).alias("active"))


def with_url_verdict(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has strings ``host`` (lower-case), ``path`` (starting with ``/``) and ``verdict``.
    The longest rule that fits wins, the one with the longer host if two are equally long. A
    page that no rule fits has a null ``rule`` and the verdict ``otherwise``. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Of rules with equal host and
    path, the alphabetically last verdict counts, so ``block`` beats ``allow``. The new columns
    replace input columns of the same name. Only built-in column functions are used.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    split = packed(pages, host=host, path=path)
    targets = split.where("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    keys = targets.select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _reversed(F.slice(labels, -n, n)))).alias("domain")
    ).select("domain", F.col("path").cast("binary").alias("at"), "host", "path", F.lit(None).alias("active"))
    known = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_reversed(F.split("host", r"\.")).alias("domain"), F.col("path").cast("binary").alias("start"), F.struct("host", "path", "verdict").alias("rule"))
    )
    # No UTF-8 string holds the byte FF, so it ends the interval of a prefix.
    end = F.concat("start", F.unhex(F.lit("FF")))
    both = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(True).alias("opens")), F.struct(end.alias("at"), F.lit(False).alias("opens"))))
    bounds = _with_active_rule(known.select("domain", "rule", both.alias("b")).select("domain", "rule", "b.*"))
    events = keys.withColumn("active", F.lit(None).cast(bounds.schema["active"].dataType)).unionByName(bounds, allowMissingColumns=True)
    order = ["domain", "at", "is_key", "host"]
    swept = with_last_marked(events.withColumn("is_key", F.col("host").isNotNull()), order, F.col("active"), "top")
    fits = swept.where("is_key and top.domain = domain and top.rule is not null").select("host", "path", "top.rule")
    length = F.length("rule.host") + F.length("rule.path")
    best = materialize(fits.groupBy("host", "path").agg(F.max_by("rule", F.struct(length, F.length("rule.host"))).alias("rule")))
    judged = split.join(best, ["host", "path"], "left")
    return unpacked(
        judged,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat("rule.host", "rule.path"),
        verdict=F.coalesce("rule.verdict", F.lit(otherwise)),
    )
