"""Intermediate results written to the shared work folder.

A staged table cuts lineage, so a lost executor costs one step and not the whole
job, is computed once however often it is read, and has a known size, from
which adaptive execution chooses and splits joins.  Tables are removed when
Python exits, as results may still be read until then."""

from __future__ import annotations

import atexit

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from casewatch.session import new_work_dir

_staged: list[str] = []


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` and read it back."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder that is removed when Python exits."""
    folder = new_work_dir(spark, purpose)
    _staged.append(folder)
    return folder


def discard(folder: str) -> None:
    """Remove a folder made here that nothing reads any more."""
    if folder in _staged:
        _staged.remove(folder)
        _remove(folder)


def _remove(folder: str) -> None:
    context = SparkContext._active_spark_context
    if context is not None and context._jsc is not None:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _remove_staged() -> None:
    for folder in _staged:
        _remove(folder)
