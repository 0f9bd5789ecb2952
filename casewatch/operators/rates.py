"""Rates: a conditional count over a total, as an unrounded percentage.

Each rate is one global aggregate (partial per task, one tiny final merge)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.percent import guarded_percent
from casewatch.operators.series import count_when


def rate(df: DataFrame, numerator: Column, count_name: str, percent_name: str,
         denominator: Column | None = None, total_name: str = "total") -> DataFrame:
    """One row: rows where ``numerator`` holds, rows where ``denominator`` holds
    (all rows by default), and their guarded percentage."""
    den = F.count(F.lit(1)) if denominator is None else count_when(denominator)
    return df.agg(count_when(numerator).alias(count_name), den.alias(total_name)).select(
        count_name, total_name, guarded_percent(count_name, total_name).alias(percent_name)
    )


def rates_by(df: DataFrame, keys: list[Column | str], measures: dict[str, Column], total: str = "cases",
             percents: dict[str, str] | None = None) -> DataFrame:
    """Per group: row count, conditional counts and their percentages of the row count."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), *[count_when(p).alias(n) for n, p in measures.items()])
    percents = percents or {}
    return agg.select(
        "*", *[guarded_percent(count_col, total).alias(pct) for count_col, pct in percents.items()]
    )
