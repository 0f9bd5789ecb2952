"""Percentages: ``part / whole * 100`` with a guard on the denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.nulls import _col


def guarded_percent(part: str | Column, whole: str | Column) -> Column:
    """DOUBLE percentage, NULL unless ``whole > 0``; not rounded."""
    part, whole = _col(part), _col(whole)
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * 100.0)


def format_percent(c: str | Column) -> Column:
    """Text such as '20.93%' (two decimals), as printed in reports."""
    return F.format_string("%.2f%%", _col(c))
