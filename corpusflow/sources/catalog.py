"""The article catalog and its per-stage processing maps.

The catalog stores, per article, one map per stage from campaign tag to an entry
(harvested, success, filename, contents). The long ``stage_state`` table has one
row per article, stage and tag, which keeps upserts and anti joins simple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.paths import STAGES

STATE_COLUMNS = ("article_id", "stage", "tag", "harvested", "success", "files")

STATE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("harvested", T.BooleanType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("files", T.ArrayType(T.StringType())),
    ]
)


def stage_map(stage: str) -> Column:
    """The catalog column holding a stage's map of tag to entry."""
    return F.col(f"{stage}_processing")


def load_stage_state(article_catalog: DataFrame) -> DataFrame:
    """Long stage state: one row per article, stage and map key (tag); NULL maps give none."""
    stacked = article_catalog.select(
        "article_id",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), stage_map(s).alias("entries")) for s in STAGES])
        ).alias("s"),
    )
    return stacked.select(
        "article_id", F.col("s.stage").alias("stage"), F.explode("s.entries").alias("tag", "entry")
    ).select(
        "article_id",
        "stage",
        "tag",
        F.col("entry.harvested").alias("harvested"),
        F.col("entry.success").alias("success"),
        F.col("entry.filename").alias("files"),
    )


def entry_for(stage: str, tag: str) -> Column:
    """The catalog entry of ``stage`` for ``tag`` (NULL when the map or key is absent)."""
    return F.try_element_at(stage_map(stage), F.lit(tag))


def has_entry(stage: str, tag: str) -> Column:
    """True when the stage map holds key ``tag`` exactly; False for a NULL map."""
    return F.coalesce(F.map_contains_key(stage_map(stage), F.lit(tag)), F.lit(False))
