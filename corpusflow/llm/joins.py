"""Joining small tables to large texts without moving the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table that is broadcast. A larger one is joined by shuffling both sides.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """``table``, which must be stored, marked for broadcast if its rows, of ``row_bytes`` each, fit BROADCAST_BYTES."""
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)).alias("n")).first()["n"] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
