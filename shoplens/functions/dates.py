"""Strict date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(c: str | Column) -> Column:
    """Parse text of the exact form yyyy-MM-dd naming a real calendar day.

    Anything else (other layouts, padding, impossible days such as
    2023-02-30, empty text) becomes null instead of failing the job.
    """
    text = F.col(c) if isinstance(c, str) else c
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; null when either is null."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)
