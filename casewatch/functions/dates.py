"""The date rule: ISO dates, ISO date-times (time dropped) and day-first
slash dates; anything else, impossible dates included, is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.nulls import _col, null_rule

# (pattern the text must match, Spark datetime format used to parse it)
DEFAULT_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
)


def parse_date(c: str | Column, formats: tuple[tuple[str, str], ...] = DEFAULT_DATE_FORMATS) -> Column:
    """DATE parsed from text by the first matching format, else NULL."""
    c = null_rule(c)
    branch = None
    for pattern, fmt in formats:
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
        branch = F.when(c.rlike(pattern), parsed) if branch is None else branch.when(c.rlike(pattern), parsed)
    return branch


def month_start(c: str | Column) -> Column:
    """First day of the date's month, still a DATE; NULL stays NULL."""
    return F.trunc(_col(c), "MM")


def week_start(c: str | Column) -> Column:
    """Sunday that starts the date's epidemiological week (Sunday to Saturday)."""
    return F.date_sub(_col(c), F.dayofweek(_col(c)) - 1)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from start to end; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


# Text formats used when writing dates and times: report dates, file-name
# stamps and report time stamps.
DATE_TEXT = "yyyy-MM-dd"
STAMP_TEXT = "yyyyMMdd_HHmmss"
MINUTE_TEXT = "yyyy-MM-dd HH:mm"


def format_date(c: str | Column, pattern: str = DATE_TEXT) -> Column:
    """Date or timestamp as text in ``pattern``; NULL stays NULL."""
    return F.date_format(_col(c), pattern)
