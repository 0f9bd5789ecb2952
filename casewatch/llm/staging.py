"""Joins of tables that grow with the corpus, and keys for their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffled_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join for two sides that both grow with the corpus.  It is shuffled at any
    size, so a run on a part of the corpus shows what the whole will cost, and
    adaptive execution can split a frequent key."""
    return left.join(right.hint("merge"), on, how)


def row_key(doc_id: Column, text: Column) -> Column:
    """Names a row by what it holds, so that null and repeated ids can be joined.
    Rows alike in id and text are one document."""
    return F.xxhash64(doc_id, text)
