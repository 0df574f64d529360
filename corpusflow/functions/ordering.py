"""Gap-free positions and running offsets over a large, globally ordered DataFrame.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead, rows are range-partitioned on the order key, summed inside
their partition, and shifted by the totals of the partitions before them. The
offsets table has one row per partition, so its size is bounded by the
partition count and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.sinks.workspace import materialize


def with_running_offset(df: DataFrame, order_cols: list[str], weight: Column | None = None, name: str = "offset") -> DataFrame:
    """``df`` plus ``name``: the summed ``weight`` (default 1) of all rows before each row.

    Ties in the order columns are broken arbitrarily but consistently within one result.
    """
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    before = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = (
        df.withColumn("_w", w)
        .repartitionByRange(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_lb", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    )
    # The partition id must be read once: writing the numbered rows pins it for both uses below.
    local = materialize(local)
    totals = local.groupBy("_part").agg(F.sum("_w").alias("_n"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_po"
        ),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_po") + F.col("_lb")).cast("bigint"))
        .drop("_part", "_lb", "_po", "_w")
    )


def with_positions(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """``df`` with a 1-based BIGINT column ``name`` giving each row's place in ``order_cols`` order."""
    return with_running_offset(df, order_cols, None, "_off").withColumn(name, F.col("_off") + 1).drop("_off")


def job_id(position) -> Column:
    """'job' followed by the position zero-padded to six digits (wider numbers in full)."""
    return F.format_string("job%06d", position)


def with_last_marked(df: DataFrame, order_cols: list[str], value: Column, name: str) -> DataFrame:
    """``df`` plus ``name``: the latest non-null ``value`` at or before each row in ``order_cols`` order.

    A forward fill over the whole ordered DataFrame without a single-task
    window: each range partition fills itself, and rows before a partition's
    first value take the last value of the partitions before it, read from a
    table with one row per partition.
    """
    w_local = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = (
        df.withColumn("_v", value)
        .repartitionByRange(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_fill", F.last("_v", ignorenulls=True).over(w_local))
    )
    local = materialize(local)
    tails = local.where(F.col("_v").isNotNull()).groupBy("_part").agg(
        F.max_by("_v", F.struct(*order_cols)).alias("_tail")
    )
    parts = local.select("_part").distinct().join(tails, "_part", "left")
    carried = parts.select(
        "_part",
        F.last("_tail", ignorenulls=True)
        .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        local.join(F.broadcast(carried), "_part", "left")
        .withColumn(name, F.coalesce("_fill", "_carry"))
        .drop("_v", "_part", "_fill", "_carry")
    )
