"""The number rule: plain decimal text (optional sign, leading zeros, an
optional fraction, no spaces) gives its value; anything else is NULL.

Values go through DECIMAL(38, 10) rather than DOUBLE so that long ids keep
every digit and text such as ``1d`` or ``Infinity`` is not accepted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.nulls import _col, null_rule

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
WHOLE_PATTERN = r"^[+-]?[0-9]*(\.0*)?\z"


def is_number_text(c: str | Column) -> Column:
    """True when the text is plain decimal text."""
    return _col(c).rlike(NUMBER_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    """True when the text is an integer literal (no decimal point)."""
    return _col(c).rlike(INTEGER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """DECIMAL(38,10) value of plain decimal text after the null rule, else NULL."""
    c = null_rule(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,10)"))


def parse_whole_number(c: str | Column) -> Column:
    """BIGINT value when the text is a whole number ('007' and '7.0' are 7), else NULL."""
    return F.when(null_rule(c).rlike(WHOLE_PATTERN), parse_number(c).try_cast("bigint"))
