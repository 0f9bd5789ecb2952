"""The null rule: a field that is NULL or spelled as one of the usual
missing-value tokens counts as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal spellings of a missing value, compared exactly (case-sensitive).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True when the value is a literal null token; NULL when the value is NULL."""
    return _col(c).isin(*NULL_TOKENS)


def null_rule(c: str | Column) -> Column:
    """The value itself, or NULL when it is NULL or a null token."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or a null token (never NULL itself)."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)
