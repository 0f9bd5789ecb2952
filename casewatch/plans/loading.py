"""Loading jobs: incremental load of raw rows into the case table, plain
append, and the preview of how a load revises monthly counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import month_start
from casewatch.operators import cleaning as C
from casewatch.operators.loading import CaseTable, append_rows as append_to_table, apply_corrections, load_raw_rows, new_cases
from casewatch.plans import rules_sql as R
from casewatch.session import new_work_dir
from casewatch.sources.tables import read_table, table_path


def _table(spark: SparkSession, data_dir: str, table_root: str | None) -> CaseTable:
    root = table_root or new_work_dir(spark, "case-table")
    return CaseTable(spark, root, base_paths=(table_path(data_dir, "stored_cases"),))


def load_new_cases(
    spark: SparkSession, data_dir: str, table_root: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Load the raw rows into the case table (stored rows of ``stored_cases``
    plus what this table folder holds): append cleaned first rows whose id is
    not stored, never change a stored row, and write per-file read and insert
    counts beside the load.  Returns the appended rows."""
    table = _table(spark, data_dir, table_root)
    work = work_dir or os.path.join(table.root + "-work")
    result = load_raw_rows(read_table(spark, data_dir, "notification_rows"), table)
    result.audit.write.mode("overwrite").parquet(os.path.join(work, result.load_id, "audit"))
    result.release()
    return result.appended


LOAD_NEW_CASES_SQL = f"""
SELECT {R.CASE_COLS} FROM ({R.first_rows()}) WHERE case_id NOT IN (SELECT case_id FROM stored_cases)
"""


def append_rows(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Append every cleaned raw row with a valid id, repeats included, with no
    check against stored ids; returns the whole table after the append."""
    table = _table(spark, data_dir, table_root)
    rows = C.valid_rows(read_table(spark, data_dir, "notification_rows"), keep=())
    return append_to_table(rows, table)


APPEND_ROWS_SQL = f"""
SELECT {R.CASE_COLS} FROM stored_cases UNION ALL
SELECT {R.CASE_COLS} FROM ({R.cleaned_select()}) WHERE case_id IS NOT NULL
"""


def apply_case_corrections(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the case table up to date with re-sent notifications: the last raw row of
    each id overwrites the stored case, and new ids are added.  Returns the whole
    table with each case's ``change``: 'added', 'corrected' or 'unchanged'."""
    return apply_corrections(read_table(spark, data_dir, "notification_rows"), _table(spark, data_dir, table_root))


def _corrections_sql() -> str:
    new = ", ".join(f"CASE WHEN r.case_id IS NULL THEN s.{c} ELSE r.{c} END AS {c}" for c in C.VALUE_COLUMNS)
    differs = " OR ".join(f"r.{c} IS DISTINCT FROM s.{c}" for c in C.VALUE_COLUMNS)
    return f"""
WITH r AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY src_file DESC, src_line DESC) AS last
  FROM ({R.cleaned_select()}) WHERE case_id IS NOT NULL) WHERE last = 1)
SELECT coalesce(r.case_id, s.case_id) AS case_id, {new},
  CASE WHEN s.case_id IS NULL THEN 'added' WHEN r.case_id IS NOT NULL AND ({differs}) THEN 'corrected' ELSE 'unchanged' END AS change
FROM r FULL JOIN stored_cases s ON r.case_id = s.case_id
"""


APPLY_CASE_CORRECTIONS_SQL = _corrections_sql()


def monthly_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: cases stored, cases an incremental load of the raw rows would
    add (late rows reach past months), and the total.  Computed lazily, as a
    preview: nothing is written."""
    stored = read_table(spark, data_dir, "stored_cases")
    added = new_cases(C.clean_raw_rows(read_table(spark, data_dir, "notification_rows")), stored)
    both = stored.select(month_start("notified_on").alias("month"), F.lit(True).alias("_stored")).unionByName(
        added.select(month_start("notified_on").alias("month"), F.lit(False).alias("_stored"))
    )
    agg = both.groupBy("month").agg(
        F.count(F.when(F.col("_stored"), 1)).alias("stored"),
        F.count(F.when(~F.col("_stored"), 1)).alias("added"),
    )
    return agg.select("month", "stored", "added", (F.col("stored") + F.col("added")).alias("total"))


MONTHLY_REVISION_SQL = f"""
WITH a AS ({LOAD_NEW_CASES_SQL}),
u AS (SELECT date_trunc('month', notified_on)::DATE AS month, 1 AS s, 0 AS a FROM stored_cases
      UNION ALL SELECT date_trunc('month', notified_on)::DATE, 0, 1 FROM a)
SELECT month, sum(s)::BIGINT AS stored, sum(a)::BIGINT AS added, (sum(s) + sum(a))::BIGINT AS total FROM u GROUP BY 1
"""
