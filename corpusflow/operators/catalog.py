"""Catalog operators: which articles a stage still needs, batches, reconciliation and checks.

The catalog row carries one map per stage (tag to entry), so "pending" and
"ready" are predicates on the row itself and need no join. Batches are cut
with ``orderBy(...).limit(n)`` (a top-k, never a global sort into one task)
and numbered afterwards, when the limit bounds their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.ordering import job_id, with_positions
from corpusflow.functions.paths import ARTICLE_URL_PREFIX, STAGES, UPSTREAM, last_segment, lower_suffix, parent_folder, stage_of
from corpusflow.sinks.workspace import ensure_checkpoint_dir, materialize
from corpusflow.sources.catalog import entry_for, has_entry, stage_map


# ---------------------------------------------------------------- selection predicates


def is_pending(stage: str, tag: str) -> Column:
    """No entry for ``stage`` and ``tag``; a recorded failure is an entry."""
    return ~has_entry(stage, tag)


def is_ready(stage: str, tag: str, upstream: str | None = None) -> Column:
    """Upstream entry harvested with files, and no entry yet for ``stage``; upstream success is ignored."""
    up = entry_for(upstream or UPSTREAM[stage], tag)
    return F.coalesce(up["harvested"] & (F.size(up["filename"]) > 0), F.lit(False)) & ~has_entry(stage, tag)


def pending_documents(catalog: DataFrame, stage: str, tag: str) -> DataFrame:
    return catalog.where(is_pending(stage, tag)).select("article_id", "filepath", "pubname")


def ready_documents(catalog: DataFrame, stage: str, tag: str, upstream: str | None = None) -> DataFrame:
    up = upstream or UPSTREAM[stage]
    return catalog.where(is_ready(stage, tag, up)).select(
        "article_id", entry_for(up, tag)["filename"].alias("files")
    )


def take_batch(candidates: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` candidates by article_id, ranked, then those without a filepath dropped."""
    first = candidates.orderBy("article_id").limit(limit)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("article_id")).cast("int"))
    return ranked.where(F.col("filepath").isNotNull())


def number_batch(batch_rows: DataFrame, batch: str | Column) -> DataFrame:
    """Jobs job000001... in article_id order over a batch already bounded by its limit."""
    n = F.row_number().over(Window.orderBy("article_id"))
    name = F.lit(batch) if isinstance(batch, str) else batch
    return batch_rows.withColumn("job_id", job_id(n)).withColumn("batch", name)


def input_name(filepath: Column) -> Column:
    """'input' plus the file name from its last dot on (nothing without a dot); NULL for a folder."""
    seg = last_segment(filepath)
    return F.when(~filepath.endswith("/"), F.concat(F.lit("input"), F.regexp_extract(seg, r"\.[^.]*\z", 0)))


def first_stage_batch(catalog: DataFrame, stage: str, tag: str, limit: int, batch: str | Column) -> DataFrame:
    """A first-stage batch: pending articles, first ``limit`` by id, null paths dropped, numbered."""
    kept = take_batch(pending_documents(catalog, stage, tag), limit)
    return number_batch(kept, batch).select(
        "batch", "job_id", "article_id", "filepath", input_name(F.col("filepath")).alias("input_name")
    )


def chained_stage_batch(catalog: DataFrame, stage: str, tag: str, limit: int, batch: str | Column) -> DataFrame:
    """A later-stage batch: ready articles, first ``limit`` by id, one row per job and upstream file.

    Inputs are named by the upstream file's base name; on a repeated name the
    file earlier in the upstream array wins.
    """
    up = UPSTREAM[stage]
    ready = catalog.where(is_ready(stage, tag, up)).select(
        "article_id", "filepath", entry_for(up, tag)["filename"].alias("files")
    )
    first = ready.orderBy("article_id").limit(limit)
    jobs = number_batch(first, batch)
    files = jobs.select("batch", "job_id", "article_id", "filepath", F.posexplode("files").alias("pos", "input_path"))
    files = files.withColumn("input_name", last_segment(F.col("input_path")))
    best = F.min_by(F.struct("input_path", "article_id", "filepath"), F.col("pos"))
    return (
        files.groupBy("batch", "job_id", "input_name")
        .agg(best.alias("f"))
        .select("batch", "job_id", "f.article_id", "f.filepath", "input_name", "f.input_path")
    )


def plan_batches(catalog: DataFrame, stages: list[str], tag: str, limit: int, names: dict[str, tuple[str, str]]) -> DataFrame:
    """Every article that ``stages`` can process, in numbered batches of ``limit`` jobs in article_id order.

    First stages take pending articles that have a file, later ones those whose upstream output is
    ready. ``names`` gives, for each stage, the parts of a batch name between which the number of
    the second and later batches stands. One row per job, with ``inputs``: the name and path of
    each input; of upstream files with equal names the first counts.
    """

    def candidate(stage: str) -> Column:
        if stage in UPSTREAM:
            files, eligible = entry_for(UPSTREAM[stage], tag)["filename"], is_ready(stage, tag)
        else:
            files, eligible = F.array("filepath"), is_pending(stage, tag) & F.col("filepath").isNotNull()
        return F.when(eligible, F.struct(F.lit(stage).alias("stage"), files.alias("files")))

    chosen = catalog.select("article_id", "filepath", F.explode(F.array_compact(F.array(*[candidate(s) for s in stages]))).alias("c"))
    placed = materialize(with_positions(chosen.select("c.stage", "article_id", "filepath", "c.files"), ["stage", "article_id"]))
    first = placed.groupBy("stage").agg(F.min("pos").alias("first"))
    place = F.col("pos") - F.col("first")
    number = F.floor(place / limit)
    batch = F.coalesce(*[F.when(F.col("stage") == s, F.concat(F.lit(a), F.when(number > 0, F.concat(number, F.lit("_"))).otherwise(""), F.lit(b))) for s, (a, b) in names.items()])
    base = F.transform("files", last_segment)
    named = F.transform("files", lambda f: F.struct(last_segment(f).alias("name"), f.alias("path")))
    distinct = F.filter(named, lambda f, i: F.array_position(base, f["name"]) == i + 1)
    own = F.array(F.struct(input_name(F.col("filepath")).alias("name"), F.col("filepath").alias("path")))
    return placed.join(F.broadcast(first), "stage").select(
        "stage", batch.alias("batch"), job_id(place % limit + 1).alias("job_id"), "article_id", "filepath",
        F.when(F.col("stage").isin(*UPSTREAM), distinct).otherwise(own).alias("inputs"),
    )


def number_documents(documents: DataFrame, batch: str | Column) -> DataFrame:
    """Gap-free job ids over documents in path order; equal content never merges documents."""
    pos = with_positions(documents.select("path"), ["path"])
    name = F.lit(batch) if isinstance(batch, str) else batch
    return pos.select(name.alias("batch"), job_id(F.col("pos")).alias("job_id"), "path")


def chain_batch(
    manifest: DataFrame, artifacts: DataFrame, glob_re: str, suffix: str = "_NLP", from_stage: str = "ocr"
) -> DataFrame:
    """Next-stage jobs built from ``from_stage`` batches: jobs whose folder holds a matching file, ids kept.

    One row per kept job and matching file: new_batch (batch plus ``suffix``),
    job_id, filepath and input_path.
    """
    jobs = manifest.where(stage_of(F.col("batch")) == from_stage)
    outputs = artifacts.where((F.col("stage") == from_stage) & F.col("name").rlike(glob_re)).select(
        "batch", "job_id", F.col("path").alias("input_path")
    )
    return jobs.join(outputs, ["batch", "job_id"]).select(
        F.concat("batch", F.lit(suffix)).alias("new_batch"), "job_id", "filepath", "input_path"
    )


# ---------------------------------------------------------------- sources and reconciliation


def scan_corpus(corpus_files: DataFrame, *more: str) -> DataFrame:
    """Document files of the source tree: PDFs and TIFF pages with suffix, size and SHA-1, and ``more`` columns."""
    suffix = lower_suffix(F.col("path"))
    return corpus_files.where((suffix == "pdf") | suffix.startswith("tif")).select(
        "path",
        suffix.alias("suffix"),
        F.col("length").cast("bigint").alias("length"),
        F.sha1(F.col("content")).alias("sha1"),
        parent_folder(F.col("path")).alias("folder"),
        *more,
    )


def path_prefixes(path: Column) -> Column:
    """Every proper prefix of a path that ends in '/', e.g. '/a/', '/a/b/' for '/a/b/c'."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def missing_sources(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Catalog paths with no document ('no_file') and documents no catalog path names ('no_article').

    A catalog path ending in '/' names a folder and is matched against every
    folder prefix of the document paths, which keeps the match an equi-join.
    """
    paths = catalog.where(F.col("filepath").isNotNull()).select("article_id", "filepath")
    doc_paths = documents.select("path")
    # Both distinct tables are stored first: adaptive execution splits a hot key, such as the root
    # folder of all documents, only between plain shuffles.
    prefixes = materialize(doc_paths.select(F.explode(path_prefixes(F.col("path"))).alias("prefix")).distinct())
    exact = paths.where(~F.col("filepath").endswith("/"))
    folders = paths.where(F.col("filepath").endswith("/"))
    no_file = exact.join(doc_paths, exact["filepath"] == doc_paths["path"], "left_anti").unionByName(
        folders.join(prefixes, folders["filepath"] == prefixes["prefix"], "left_anti")
    )
    named = materialize(catalog.where(F.col("filepath").isNotNull()).select(F.col("filepath").alias("named")).distinct())
    docs = doc_paths.select("path", F.explode(F.array_union(F.array("path"), path_prefixes(F.col("path")))).alias("named"))
    no_article = doc_paths.join(docs.join(named, "named", "left_semi").select("path"), "path", "left_anti")
    return no_file.select(
        F.col("filepath").alias("path"), F.lit("no_file").alias("side"), "article_id"
    ).unionByName(
        no_article.select("path", F.lit("no_article").alias("side"), F.lit(None).cast("string").alias("article_id"))
    )


def orphan_job_folders(artifacts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Job folders no manifest knows ('no_manifest') and manifest jobs without a folder ('no_folder')."""
    folders = artifacts.groupBy("batch", "job_id").agg(F.count(F.lit(1)).alias("n_files"))
    jobs = manifest.select("batch", "job_id").distinct()
    no_manifest = folders.join(jobs, ["batch", "job_id"], "left_anti").select(
        "batch", "job_id", F.lit("no_manifest").alias("side"), "n_files"
    )
    no_folder = jobs.join(folders, ["batch", "job_id"], "left_anti").select(
        "batch", "job_id", F.lit("no_folder").alias("side"), F.lit(0).cast("bigint").alias("n_files")
    )
    return no_manifest.unionByName(no_folder)


def _shared(catalog: DataFrame, column: str) -> DataFrame:
    """article_id of articles whose ``column`` value another article also has."""
    # Stored first: adaptive execution splits a hot key only between plain shuffles.
    dup = materialize(catalog.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(column))
    return catalog.join(dup, column, "left_semi").select("article_id")


def _any_entry(pred) -> Column:
    hits = [F.coalesce(F.exists(F.map_values(stage_map(s)), pred), F.lit(False)) for s in STAGES]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def catalog_checks(catalog: DataFrame, url_prefix: str = ARTICLE_URL_PREFIX) -> DataFrame:
    """Articles with at least one problem flag set, one column per flag."""
    url_re = r"(?U)\A" + url_prefix.replace(".", "\\.") + r"[^/\s]+\z"
    flags = catalog.select(
        "article_id",
        "url",
        "sha1",
        F.col("filepath").isNull().alias("no_filepath"),
        F.coalesce(~F.col("url").rlike(url_re), F.lit(True)).alias("bad_url"),
        _any_entry(lambda e: e["success"].isNull()).alias("open_success"),
        _any_entry(lambda e: e["harvested"] == F.lit(False)).alias("unharvested"),
    )
    su = _shared(catalog, "url").select("article_id", F.lit(True).alias("shared_url"))
    ss = _shared(catalog, "sha1").select("article_id", F.lit(True).alias("shared_sha1"))
    out = flags.join(su, "article_id", "left").join(ss, "article_id", "left").select(
        "article_id",
        "no_filepath",
        F.coalesce("shared_url", F.lit(False)).alias("shared_url"),
        F.coalesce("shared_sha1", F.lit(False)).alias("shared_sha1"),
        "bad_url",
        "open_success",
        "unharvested",
    )
    any_flag = F.col("no_filepath") | F.col("shared_url") | F.col("shared_sha1") | F.col("bad_url")
    return out.where(any_flag | F.col("open_success") | F.col("unharvested"))


def duplicate_groups(catalog: DataFrame) -> DataFrame:
    """Connected components of articles linked by equal sha1 or byte-identical url.

    Label propagation over the article-to-key graph: each round a key takes the
    smallest label of its articles, each article the smallest label of its
    keys, and then the label of its label (pointer jumping), so long chains of
    links settle in a logarithmic number of rounds. Only keys shared by two or
    more articles are edges. Each round's labels are checkpointed to cut
    lineage; the loop ends when no label moves.
    """
    spark = catalog.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = catalog.select(
        "article_id",
        F.explode(
            F.array(
                F.concat(F.lit("s:"), F.col("sha1")),
                F.concat(F.lit("u:"), F.col("url")),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    shared = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key"))
    edges = keyed.join(shared, "key", "left_semi").checkpoint(eager=True)
    labels = edges.select("article_id").distinct().withColumn("label", F.col("article_id")).checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, "article_id").groupBy("key").agg(F.min("label").alias("kl")).checkpoint(eager=True)
        hop = edges.join(key_label, "key").groupBy("article_id").agg(F.min("kl").alias("label"))
        parent = hop.select(F.col("article_id").alias("label"), F.col("label").alias("grand"))
        new = hop.join(parent, "label", "left").select(
            "article_id", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        new = new.checkpoint(eager=True)
        moved = new.join(labels.withColumnRenamed("label", "old"), "article_id").where(F.col("label") < F.col("old"))
        labels = new
        if moved.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        "article_id", F.col("label").alias("group_id"), "group_size"
    )


# ---------------------------------------------------------------- progress and export


def stage_progress(state: DataFrame) -> DataFrame:
    """Per stage and tag: entries, harvested, succeeded, failed, unknown, with files, articles."""
    return state.groupBy("stage", "tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce("harvested", F.lit(False))).cast("bigint").alias("harvested"),
        F.count_if(F.coalesce("success", F.lit(False))).cast("bigint").alias("succeeded"),
        F.count_if(F.coalesce(~F.col("success"), F.lit(False))).cast("bigint").alias("failed"),
        F.count_if(F.col("success").isNull()).cast("bigint").alias("unknown"),
        F.count_if(F.coalesce(F.size("files") > 0, F.lit(False))).cast("bigint").alias("with_files"),
        F.count_distinct("article_id").alias("articles"),
    )


def stage_backlog(catalog: DataFrame, tag: str) -> DataFrame:
    """Per journal: articles, and those pending ocr or cuneiform and ready for nlp or fonttype."""
    return catalog.groupBy("pubname").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(is_pending("ocr", tag)).cast("bigint").alias("pending_ocr"),
        F.count_if(is_pending("cuneiform", tag)).cast("bigint").alias("pending_cuneiform"),
        F.count_if(is_ready("nlp", tag)).cast("bigint").alias("ready_nlp"),
        F.count_if(is_ready("fonttype", tag)).cast("bigint").alias("ready_fonttype"),
    )


def export_manifest(catalog: DataFrame, job_files: DataFrame, pubname: str, stages=("ocr", "nlp")) -> DataFrame:
    """One journal's output files of ``stages`` over all tags, addressed '<stage>_<tag>/<article_id>/<name>'.

    Entries count when ``harvested`` is present (true or false). On a repeated
    target the file earlier in the entry's array wins. ``present`` says whether
    the file is listed in ``job_files``.
    """
    arts = catalog.where(F.col("pubname") == pubname)
    per_stage = arts.select(
        "article_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), stage_map(s).alias("m")) for s in stages])).alias("s"),
    )
    entries = per_stage.select("article_id", "s.stage", F.explode("s.m").alias("tag", "e")).where(
        F.col("e.harvested").isNotNull()
    )
    files = entries.select("article_id", "stage", "tag", F.posexplode("e.filename").alias("pos", "source_path"))
    files = files.withColumn(
        "target",
        F.concat_ws("/", F.concat_ws("_", "stage", "tag"), "article_id", last_segment(F.col("source_path"))),
    )
    best = F.min_by(F.struct("stage", "tag", "article_id", "source_path"), F.col("pos"))
    chosen = files.groupBy("target").agg(best.alias("f")).select(
        "target", "f.stage", "f.tag", "f.article_id", "f.source_path"
    )
    listed = job_files.select(F.col("path").alias("source_path"), F.lit(True).alias("present"))
    return chosen.join(listed, "source_path", "left").select(
        "target", "stage", "tag", "article_id", "source_path", F.coalesce("present", F.lit(False)).alias("present")
    )
