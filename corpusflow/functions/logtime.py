"""Scheduler log times, which carry month, day and time but no year."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearRule:
    """Year given to a yearless log time.

    Campaigns that start in December and run into the next year use
    ``december_year`` for December times and ``other_year`` for all other months.
    A single-year campaign sets both to the same year.
    """

    december_year: int = 2014
    other_year: int = 2015

    def year(self, month: Column) -> Column:
        return F.when(month == 12, F.lit(self.december_year)).otherwise(F.lit(self.other_year))


def yearless_timestamp(month: Column, day: Column, hour: Column, minute: Column, second: Column, rule: YearRule) -> Column:
    """TIMESTAMP_NTZ of a yearless time; NULL for an impossible date such as 02/29 in 2015."""
    return F.try_make_timestamp_ntz(rule.year(month), month, day, hour, minute, second)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (negative when end is earlier), NULL if either is NULL."""
    return F.timestamp_diff("SECOND", start, end)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with the given wall-clock time, whatever the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
