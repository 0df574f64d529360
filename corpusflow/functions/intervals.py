"""An index for pairs of intervals that overlap by more than half of the longer one.

Such intervals differ in length by less than a factor of two, and their starts by less than the
length of either. An interval therefore has one home, named by its size class (the number of
binary digits of its length) and the place of its start, and meets its partners in the few homes
around its own start in its own class and the ones beside it. A join on the homes compares an
interval with those of its size near it, however many others there are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def overlap(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Whether two intervals overlap by more than half of the longer one; intervals without length never do."""
    shared = F.least(a[1], b[1]) - F.greatest(a[0], b[0])
    return 2 * shared > F.greatest(a[1] - a[0], b[1] - b[0])


def _home(start: Column, size: Column) -> Column:
    """Places are eight times as wide as the shortest interval of the class."""
    return F.struct(size.alias("size"), F.floor(start / F.pow(F.lit(2.0), size + 2)).cast("long").alias("place"))


def _size(start: Column, end: Column) -> Column:
    return F.length(F.bin(end - start))


def home(start: Column, end: Column) -> Column:
    return _home(start, _size(start, end))


def partner_homes(start: Column, end: Column) -> Column:
    """The homes of all intervals that may overlap [start, end] by more than half."""
    length = end - start

    def near(size: Column) -> Column:
        first, last = _home(start - length, size)["place"], _home(start + length, size)["place"]
        return F.transform(F.sequence(first, last), lambda place: F.struct(size.alias("size"), place.alias("place")))

    size = _size(start, end)
    return F.flatten(F.transform(F.array(size - 1, size, size + 1), near))
