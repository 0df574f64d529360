"""Keeping the caller's columns apart from an operator's own.

An operator packs the input row into one struct column before it adds columns,
so input columns of any name pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row"
#: Rows whose results a Python function returns at a time if they are as long as the texts.
RESULT_ROWS = 500


def slices(columns: pd.Series | tuple[pd.Series, ...]) -> Iterator[tuple[pd.Series, ...]]:
    """A batch in parts of RESULT_ROWS, so that the results of a whole batch are never held at once."""
    columns = columns if isinstance(columns, tuple) else (columns,)
    for k in range(0, len(columns[0]), RESULT_ROWS):
        yield tuple(c.iloc[k : k + RESULT_ROWS] for c in columns)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row as struct ``_row`` beside the named columns, which are computed from it."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW), *[v.alias(k) for k, v in columns.items()])


def unpacked(df: DataFrame, **columns: Column) -> DataFrame:
    """The input columns again, followed by ``columns``, which replace input columns of the same name."""
    new = {k.lower() for k in columns}
    kept = [F.col(ROW)[c].alias(c) for c in df.schema[ROW].dataType.names if c.lower() not in new]
    return df.select(*kept, *[v.alias(k) for k, v in columns.items()])
