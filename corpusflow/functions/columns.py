"""Small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    An expression used inside a lambda is evaluated again for every element; an
    array-valued one turns a linear pass into a quadratic one. Binding it first
    through a one-element ``transform`` evaluates it exactly once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def explode_rows(df: DataFrame, keep: list, array: Column, name: str = "x", position: str | None = None) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns, as ``posexplode`` would give.

    A plain ``explode`` makes the optimizer infer a ``size(array) > 0`` filter
    and push it below the projection that computes ``array``, so an expensive
    array (a parsed page, a parsed log) would be computed twice. The outer
    generator infers no filter; rows of empty or null arrays are dropped after it.
    """
    pos = position or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, name)).where(F.col(pos).isNotNull())
    return out if position else out.drop(pos)
