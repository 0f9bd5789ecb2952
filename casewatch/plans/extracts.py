"""Jobs over a folder of landed extract files: scan, batch load with audit,
header and type profiles, and a typed read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.nulls import null_rule
from casewatch.functions.numbers import is_integer_text, is_number_text
from casewatch.operators.cleaning import ORDER_COLUMNS, decode_prepared, first_per_key, prepare_rows
from casewatch.operators.loading import CaseTable, LoadResult, load_raw_rows, new_load_id
from casewatch.operators.profiling import inferred_type
from casewatch.session import new_work_dir
from casewatch.sources.extracts import (
    ENCODING,
    SEP,
    NumberedLines,
    as_raw_rows,
    read_lines,
    scan_extract_folder,
    scan_lines,
)
from casewatch.sources.tables import RAW_FIELDS, read_table
from casewatch.staging import new_folder, staged


def scan_extract_files(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """All data lines of the folder's extract files as text fields with
    provenance.  The per-file scan report (header width, data lines, rows
    kept, over-long lines skipped) is written to ``report_dir`` (a new folder
    under the shared checkpoint folder by default; an existing folder is an
    error)."""
    scan = scan_extract_folder(spark, folder, required=())
    scan.report.write.mode("errorifexists").parquet(report_dir or new_work_dir(spark, "scan-report"))
    return scan.rows


def load_folder(spark: SparkSession, folder: str, table: CaseTable, work_dir: str, load_id: str | None = None) -> LoadResult:
    """Batch load of a landed folder into the case table.

    Scans every file with an explicit text schema (a file without an id
    column fails the load, naming it), cleans and de-duplicates the rows
    (first by file name, then line), quarantines rows without a valid id,
    creates the table if absent, appends only new ids, and writes per-file
    counts (``<work_dir>/<load>/audit``).  A rerun inserts nothing."""
    load_id = load_id or new_load_id()
    scan = scan_extract_folder(spark, folder)
    result = load_raw_rows(as_raw_rows(scan.flagged), table, load_id, file_col="file_name", skip_col="too_long")

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work_dir, load_id, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # One row per landed file, header-only files included.
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "valid_ids", "inserted")]
    audit = kept(scan.files.select("file_name").join(result.audit, "file_name", "left").select("file_name", *counts), "audit")
    quarantine = kept(result.quarantine, "quarantine")
    skipped = result.skipped.groupBy(F.col("src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("skipped_long"))
    report = scan.files.join(audit, "file_name").join(skipped, "file_name", "left").select(
        "file_name",
        F.size("names").alias("header_columns"),
        (F.col("raw_rows") + F.coalesce("skipped_long", F.lit(0))).alias("data_lines"),
        F.col("raw_rows").alias("kept_rows"),
        F.coalesce("skipped_long", F.lit(0)).alias("skipped_long"),
    )
    kept(report, "scan_report")
    scan.release()
    result.release()
    return LoadResult(load_id, result.appended, audit, quarantine)


def load_extract_files(spark: SparkSession, folder: str, table: CaseTable, work_dir: str) -> DataFrame:
    """Rows the batch load of ``folder`` appended to ``table``."""
    return load_folder(spark, folder, table, work_dir).appended


def load_audit(spark: SparkSession, folder: str, table: CaseTable, work_dir: str) -> DataFrame:
    """Per file: data lines kept, distinct valid ids, rows inserted by the load."""
    return load_folder(spark, folder, table, work_dir).audit


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header lines of the stored extract files: column counts,
    the union of names and the names each file lacks."""
    lines = read_table(spark, data_dir, "extract_lines")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.array_distinct(F.split(F.decode("raw", ENCODING), SEP, -1)).alias("names"),
        F.size(F.split(F.decode("raw", ENCODING), SEP, -1)).alias("column_count"),
    )
    union = headers.select(F.explode("names").alias("n")).agg(F.array_sort(F.collect_set("n")).alias("all_names"))
    # ``union`` is a single row holding the distinct header names.
    return headers.crossJoin(union).select(
        "file_name",
        F.col("column_count").cast("int"),
        F.size("all_names").cast("int").alias("union_count"),
        F.array_sort(F.array_except("all_names", "names")).alias("missing"),
    )


HEADER_AUDIT_SQL = """
WITH h AS (SELECT file_name, string_split(decode(raw), ';') AS names FROM extract_lines WHERE line_no = 1),
u AS (SELECT list_sort(list(DISTINCT n)) AS all_names FROM (SELECT unnest(names) AS n FROM h))
SELECT file_name, len(names)::INTEGER AS column_count, len(all_names)::INTEGER AS union_count,
  list_sort(list_filter(all_names, lambda x: NOT list_contains(names, x))) AS missing FROM h, u
"""


def _column_counts(rows: DataFrame, columns: tuple[str, ...], sample: Column | None = None) -> DataFrame:
    """Per file and column, in one aggregate: ``non_null`` fields, and the type that
    the rows in ``sample`` (all by default) have in common."""
    sample = F.lit(True) if sample is None else sample
    marked = rows.select("file_name", sample.alias("_sampled"), *columns)
    long = marked.unpivot(["file_name", "_sampled"], list(columns), "column_name", "_value")
    value = null_rule("_value")
    sampled = F.when(F.col("_sampled"), value)
    counts = long.groupBy("file_name", "column_name").agg(
        F.count(value).alias("non_null"),
        F.count(F.when(F.col("_sampled"), 1)).alias("_total"),
        F.count(sampled).alias("_present"),
        F.count(F.when(is_integer_text(sampled) & sampled.try_cast("bigint").isNotNull(), 1)).alias("_ints"),
        F.count(F.when(is_number_text(sampled), 1)).alias("_nums"),
    )
    found = inferred_type(F.col("_present"), F.col("_total"), F.col("_ints"), F.col("_nums"))
    return counts.select("file_name", "column_name", "non_null", found.alias("type"))


def _header_columns(numbered: NumberedLines, counts: DataFrame) -> DataFrame:
    """``counts`` for each column of each file's header, with its position there.
    Columns of files without rows are text."""
    places = numbered.files.select("file_name", F.posexplode("names").alias("position", "column_name"))
    places = places.groupBy("file_name", "column_name").agg(F.min("position").alias("position"))
    return places.join(counts, ["file_name", "column_name"], "left").select(
        "file_name", "position", "column_name", F.coalesce("non_null", F.lit(0)).alias("non_null"), F.coalesce("type", F.lit("text")).alias("type")
    )


def _first_rows(rows: DataFrame, n: int) -> DataFrame:
    """Per file, the line number of its ``n``-th row as ``last``."""
    first = Window.partitionBy("file_name").orderBy("line_no")
    lines = rows.select("file_name", "line_no").withColumn("_k", F.row_number().over(first)).where(F.col("_k") <= n)
    return lines.groupBy("file_name").agg(F.max("line_no").alias("last"))


def profile_extract_files(spark: SparkSession, folder: str, sample_rows: int = 10) -> DataFrame:
    """Per file and header column: position, non-null count over all kept rows,
    type sampled from the first ``sample_rows`` kept rows, the first file's type
    for the same column, and whether they drift apart.  Files lacking the id
    column are profiled too: finding such drift is the point."""
    numbered = read_lines(spark, folder)
    columns = numbered.columns(RAW_FIELDS)
    rows = scan_lines(numbered, columns).rows
    rows = rows.join(_first_rows(rows, sample_rows), "file_name")
    profile = _header_columns(numbered, _column_counts(rows, columns, F.col("line_no") <= F.col("last")))
    first_file = numbered.files.agg(F.min("file_name")).first()[0]
    baseline = F.max(F.when(F.col("file_name") == first_file, F.col("type"))).over(Window.partitionBy("column_name"))
    return profile.withColumn("baseline_type", baseline).select(
        "file_name",
        "position",
        "column_name",
        "non_null",
        F.col("type").alias("sample_type"),
        "baseline_type",
        F.coalesce(F.col("baseline_type") != F.col("type"), F.lit(False)).alias("drift"),
    )


def type_drift(spark: SparkSession, folder: str, sample_rows: int = 10) -> DataFrame:
    """Columns whose sampled type in a file differs from the first file's."""
    return profile_extract_files(spark, folder, sample_rows).where("drift").select(
        "file_name", "column_name", "baseline_type", F.col("sample_type").alias("file_type")
    )


CAST_FOR = {"integer": "bigint", "float": "double", "text": "string"}


def csv_inferred_scan(spark: SparkSession, folder: str, sample_rows: int | None = None) -> DataFrame:
    """The folder's rows, or the first ``sample_rows`` of each file, with each column
    cast to the type that these rows have in common.  Null tokens read as NULL;
    'integer' becomes BIGINT, 'float' DOUBLE."""
    rows = scan_extract_folder(spark, folder).rows
    if sample_rows is not None:
        rows = rows.join(_first_rows(rows, sample_rows), "file_name").where(F.col("line_no") <= F.col("last")).drop("last")
    # A column is as wide as its widest type in any file; one row per column is read.
    widest = F.max_by("type", F.array_position(F.array(*map(F.lit, CAST_FOR)), F.col("type")))
    types = _column_counts(rows, RAW_FIELDS).groupBy("column_name").agg(widest.alias("type"))
    types = {row.column_name: row.type for row in types.collect()}
    typed = [null_rule(c).cast(CAST_FOR[types.get(c, "text")]).alias(c) for c in RAW_FIELDS]
    return rows.select("file_name", "line_no", *typed)


def typed_extract_tables(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write each file's rows as a typed table of its own, ``file_name=<name>`` in the
    new folder ``out_dir``, and return the types.

    A file's table has its header's columns, in their order.  Types are inferred
    from all of the file's rows, so that every value fits: 'integer' (BIGINT) if each
    row has a whole number, else 'float' (DOUBLE) if all present values are numbers,
    else 'text', unchanged.  Null tokens are NULL.

    Files are parsed once, and filed by name.  Those with the same typed columns are
    written together, and each write reads only its own files.  A file without rows
    gives an empty table of text columns."""
    numbered = read_lines(spark, folder)
    columns = numbered.columns()
    parsed = new_folder(spark, "parsed-extracts")
    scanned = scan_lines(numbered, columns).rows.drop("line_no")
    scanned.write.partitionBy("file_name").parquet(parsed)
    rows = spark.read.schema(scanned.schema).parquet(parsed)
    types = staged(_header_columns(numbered, _column_counts(rows, columns)), "column-types")
    typed = F.array_sort(F.collect_list(F.struct("position", "column_name", "type")))
    tables = staged(types.groupBy("file_name").agg(typed.alias("columns")).withColumn("schema", F.xxhash64("columns")), "schemas")
    without_rows = tables.join(rows.select("file_name").distinct(), "file_name", "left_anti")
    for name, fields in without_rows.select("file_name", "columns").collect():
        columns = ", ".join(f"`{f.column_name}` string" for f in fields)
        spark.createDataFrame([], columns).write.parquet(os.path.join(out_dir, f"file_name={name}"))
    for schema, fields in tables.select("schema", "columns").distinct().collect():
        files = tables.where(F.col("schema") == schema).select("file_name")
        values = [null_rule(f"`{f.column_name}`").cast(CAST_FOR[f.type]).alias(f.column_name) for f in fields]
        out = rows.join(files, "file_name", "left_semi").select(*values, "file_name")
        out.write.mode("append").partitionBy("file_name").parquet(out_dir)
    return types.select("file_name", "position", "column_name", F.col("type").alias("inferred_type"), "non_null")


def rebuild_case_table(spark: SparkSession, archived: DataFrame, folder: str, table: CaseTable) -> DataFrame:
    """Replace the whole case table by what cleaning makes of all raw rows: the
    ``archived`` ones and those of the files in ``folder``.

    The first row of an id is kept, whichever input it came from (an archived one if
    both have the same file and line).  Rows found only in the old table are gone.
    A file without an id column, or any other failure, leaves the table as it was."""
    scan = scan_extract_folder(spark, folder)
    inputs = [prepare_rows(raw.withColumn("_landed", F.lit(landed)), ("_landed",)) for landed, raw in enumerate((archived, as_raw_rows(scan.rows)))]
    valid = inputs[0].unionByName(inputs[1]).where(F.col("case_id").isNotNull())
    firsts = first_per_key(valid, order=(*ORDER_COLUMNS, "_landed"))
    rebuilt = table.replace(decode_prepared(firsts, keep_order=True))
    scan.release()
    return rebuilt
