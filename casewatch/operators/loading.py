"""Writing the case table: create if absent, append only new ids, or replace
everything.

The table is a folder of Parquet files with one sub-folder per load
(``load=<id>``), optionally stacked on read-only base paths holding rows
stored earlier.  A load writes only its own sub-folder, and its anti-join
reads every other one, so re-running a load (after an executor or driver
failure) replaces its own output instead of duplicating it: loads are
idempotent per load id, and a second load of the same input appends nothing.

Replacing the table writes a version beside the old content.  It counts from the
moment Spark marks it complete, so a replacement that fails changes nothing.

Plain Parquet has no unique constraint or multi-writer transaction, so one
writer per table is assumed.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators.cleaning import (
    CASE_COLUMNS,
    CASE_SCHEMA,
    ORDER_COLUMNS,
    VALUE_COLUMNS,
    decode_prepared,
    first_per_key,
    prepare_rows,
)
from casewatch.staging import discard, new_folder, staged

LOAD_COLUMN = "load"
YEAR_COLUMN = "notified_year"
VERSIONS = "_versions"  # hidden from readers of the folder above
PROVENANCE_SCHEMA = "src_file STRING, src_line BIGINT"
FEW_IDS = 500_000  # incoming ids that the driver and every task can hold


def new_load_id() -> str:
    return "L" + uuid.uuid4().hex[:16]


@dataclass
class CaseTable:
    spark: SparkSession
    root: str
    base_paths: tuple[str, ...] = ()

    def _complete(self, folder: str, pattern: str) -> list[str]:
        """Names of the folder's sub-folders that match and were written to the end."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, pattern, "_SUCCESS"))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().getParent().getName() for status in found or ())

    @property
    def content(self) -> str:
        """The folder of the table's loads: the latest complete version, if any."""
        versions = self._complete(os.path.join(self.root, VERSIONS), "*")
        return os.path.join(self.root, VERSIONS, versions[-1]) if versions else self.root

    def _bases(self) -> tuple[str, ...]:
        """The base paths, as long as the table was never replaced."""
        return self.base_paths if self.content == self.root else ()

    def _load_path(self, load_id: str) -> str:
        return os.path.join(self.content, f"{LOAD_COLUMN}={load_id}")

    def exists(self) -> bool:
        if self.content != self.root:
            return True
        try:
            self.spark.read.parquet(self.root).schema
            return True
        except AnalysisException:
            return False

    def create(self) -> "CaseTable":
        """Create the table with its fixed schema if it is absent."""
        if not self.exists():
            empty = self.spark.createDataFrame([], f"{CASE_SCHEMA}, {PROVENANCE_SCHEMA}")
            path = os.path.join(self._load_path("L0"), f"{YEAR_COLUMN}=__HIVE_DEFAULT_PARTITION__")
            empty.write.mode("ignore").parquet(path)
        return self

    def loads(self) -> DataFrame:
        """Rows of all loads, with provenance, load and year; base rows are no load."""
        schema = f"{CASE_SCHEMA}, {PROVENANCE_SCHEMA}, {LOAD_COLUMN} STRING, {YEAR_COLUMN} INT"
        return self.spark.read.schema(schema).parquet(self.content)

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """All stored rows with the table's columns (base rows first)."""
        stored = self.loads()
        if exclude_load is not None:
            # Partition filter: the excluded load's files are pruned, not read.
            stored = stored.where(F.col(LOAD_COLUMN) != exclude_load)
        df = stored.select(*CASE_COLUMNS)
        for path in self._bases():
            df = self.spark.read.parquet(path).select(*CASE_COLUMNS).unionByName(df)
        return df

    def read_between(self, start: str, end: str) -> DataFrame:
        """Rows notified from ``start`` to ``end`` (ISO dates, inclusive).  The
        year predicate prunes the table's year folders; the date predicate is
        pushed to Parquet, whose row groups are sorted by date."""
        lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
        in_range = F.col("notified_on").between(lo, hi)
        stored = self.loads().where(
            F.col(YEAR_COLUMN).between(F.year(lo), F.year(hi)) & in_range
        )
        df = stored.select(*CASE_COLUMNS)
        for path in self._bases():
            df = self.spark.read.parquet(path).where(in_range).select(*CASE_COLUMNS).unionByName(df)
        return df

    def history(self) -> DataFrame:
        """One row per load since the table was created or last replaced: rows
        appended, distinct source files, and the earliest and latest notification
        date appended.  A load that appended nothing has zeros and NULL dates."""
        done = [(name.removeprefix(f"{LOAD_COLUMN}="),) for name in self._complete(self.content, f"{LOAD_COLUMN}=*")]
        appended = self.loads().groupBy(LOAD_COLUMN).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("src_file").alias("files"),
            F.min("notified_on").alias("first_notified_on"),
            F.max("notified_on").alias("last_notified_on"),
        )
        loads = self.spark.createDataFrame(done, f"{LOAD_COLUMN} string").join(appended, LOAD_COLUMN, "full")
        return loads.fillna(0, ["rows", "files"])

    def read_load(self, load_id: str, provenance: bool = False) -> DataFrame:
        """Rows appended by one load (with ``src_file``/``src_line`` on request)."""
        df = self.spark.read.schema(f"{CASE_SCHEMA}, {PROVENANCE_SCHEMA}").parquet(self._load_path(load_id))
        return df if provenance else df.select(*CASE_COLUMNS)

    def write_load(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Write ``rows`` as the load's sub-folder, replacing a previous attempt.

        The load folder is replaced whole (static overwrite), whatever years an
        earlier attempt wrote."""
        out = _filed(rows).write.mode("overwrite").option("partitionOverwriteMode", "static")
        out.partitionBy(YEAR_COLUMN).parquet(self._load_path(load_id))
        return self.read_load(load_id)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's whole content; none of the old rows counts any
        more, those of the base paths included.

        ``rows`` may be read from the table itself.  Until the new version is
        complete, and for good if writing it fails, the table stays as it was.
        Earlier versions stay on disk."""
        path = os.path.join(self.root, VERSIONS, f"{time.time_ns():020d}")
        out = _filed(rows).withColumn(LOAD_COLUMN, F.lit(new_load_id()))
        marked = out.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.partitionBy(LOAD_COLUMN, YEAR_COLUMN).parquet(path)
        return self.read()


def _filed(rows: DataFrame) -> DataFrame:
    """Rows as the table stores them: with the file and line they came from when
    known, and brought together by notification year and sorted by date, so that a
    year has few files and date-range reads prune folders and skip row groups."""
    prov = [
        (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
        for c, t in (("src_file", "string"), ("src_line", "bigint"))
    ]
    out = rows.select(*CASE_COLUMNS, *prov, F.year("notified_on").alias(YEAR_COLUMN))
    return out.hint("rebalance", F.col(YEAR_COLUMN)).sortWithinPartitions(YEAR_COLUMN, "notified_on")


def new_cases(incoming: DataFrame, stored: DataFrame, ids: DataFrame | None = None, few: bool = False) -> DataFrame:
    """Incoming rows whose case_id the stored table does not hold.

    A left anti-join can only broadcast its right (stored) side, so a large
    table would be shuffled in full on every load.  Instead the stored ids are
    first reduced to those that also arrive, and the anti-join runs against that
    smaller set.  If the incoming ids are ``few``, every task gets them all and
    the stored table is only scanned; otherwise its ids are shuffled.  Spark is
    not left to choose: it takes ids for small beside the wide rows they come
    from, and would gather any number of them in the driver.
    ``ids`` may supply the incoming ids from a cheaper plan than ``incoming``."""
    ids = incoming.select("case_id") if ids is None else ids.select("case_id")
    already = stored.select("case_id").join(ids.hint("broadcast" if few else "merge"), "case_id", "left_semi")
    return incoming.join(already.hint("merge"), "case_id", "left_anti")


@dataclass
class LoadResult:
    load_id: str
    appended: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    skipped: DataFrame | None = None
    input_copy: str | None = None

    def release(self) -> None:
        """Remove the load's copy of its input, which ``audit``, ``quarantine`` and
        ``skipped`` read; otherwise it stays until Python exits."""
        if self.input_copy:
            discard(self.input_copy)


def stage_rows(raw: DataFrame, stage_dir: str, skip_col: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepare every raw row once and write it, split by id validity, in a
    single pass over the input: valid rows in compact form (parsed id and date,
    raw code text, provenance), the others with all their raw fields (the
    quarantine).  Later steps read this columnar copy instead of re-parsing
    the input, and its lineage is cut here.  Rows flagged by ``skip_col``
    (lines that could not be read) are kept as provenance only, to be counted.
    Returns (valid, rejected, skipped)."""
    raw_fields = [c for c in raw.columns if c not in ORDER_COLUMNS and c != skip_col]
    prepared = prepare_rows(raw, tuple(raw_fields) + ((skip_col,) if skip_col else ()))
    compact = [c for c in prepare_rows(raw).columns]
    part = F.when(F.col("case_id").isNotNull(), "valid").otherwise("rejected")
    if skip_col:
        part = F.when(F.col(skip_col), "skipped").otherwise(part)
    out = prepared.select(
        *compact,
        *[F.when(F.col("case_id").isNull(), F.col(c)).alias(f"_src_{c}") for c in raw_fields],
        part.alias("part"),
    )
    out.write.partitionBy("part").parquet(stage_dir)
    # An explicit schema keeps ``part`` as text and reads an empty input back as empty.
    staged = raw.sparkSession.read.schema(out.schema).parquet(stage_dir)
    valid = staged.where(F.col("part") == "valid").select(*compact)
    rejected = staged.where(F.col("part") == "rejected").select(
        *ORDER_COLUMNS, *[F.col(f"_src_{c}").alias(c) for c in raw_fields]
    )
    skipped = staged.where(F.col("part") == "skipped").select(*ORDER_COLUMNS)
    return valid, rejected, skipped


def load_raw_rows(
    raw: DataFrame,
    table: CaseTable,
    load_id: str | None = None,
    file_col: str = "src_file",
    skip_col: str | None = None,
) -> LoadResult:
    """Incremental load: clean, keep the first row per id, append ids not yet
    stored, and count per file the rows read, distinct valid ids and rows
    inserted (an id is credited to the file of its first row)."""
    load_id = load_id or new_load_id()
    table.create()
    stage_dir = new_folder(table.spark, "load-input")
    valid, rejected, skipped = stage_rows(raw, stage_dir, skip_col)
    firsts = decode_prepared(first_per_key(valid), keep_order=True)
    # Incoming ids by a hash aggregate of the staged rows, not by re-running the window.
    ids = valid.select("case_id").distinct()
    fresh = new_cases(firsts, table.read(exclude_load=load_id), ids, few=valid.count() <= FEW_IDS)
    appended = table.write_load(fresh, load_id)
    audit = load_audit(valid, rejected, table.read_load(load_id, provenance=True), file_col)
    return LoadResult(load_id, appended, audit, rejected, skipped, stage_dir)


def load_audit(valid: DataFrame, rejected: DataFrame, inserted: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Per file: rows read, distinct valid ids, rows inserted."""
    read = valid.select("src_file", "case_id").unionByName(
        rejected.select("src_file", F.lit(None).cast("bigint").alias("case_id"))
    )
    per_file = read.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("case_id").alias("valid_ids")
    )
    ins = inserted.groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        per_file.join(ins, "src_file", "left")
        .select(
            F.col("src_file").alias(file_col),
            "raw_rows",
            "valid_ids",
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        )
    )


def append_rows(rows: DataFrame, table: CaseTable, load_id: str | None = None) -> DataFrame:
    """Append cleaned rows as they are, without checking stored ids; returns the
    whole table after the append."""
    load_id = load_id or new_load_id()
    table.create()
    table.write_load(rows, load_id)
    return table.read()


def apply_corrections(raw: DataFrame, table: CaseTable) -> DataFrame:
    """Overwrite stored cases by the last raw row of their id and add new ids.

    All values of a case come from one row, even where they are NULL or defaults;
    cases without a raw row stay as they are.  Returns the whole table with
    ``change``: 'added', 'corrected' (a value differs) or 'unchanged'.  Applying the
    same rows again changes nothing.

    Codes are decoded after the de-duplication, for the surviving rows alone.  The
    joined rows are written once; the table and the result are read from there."""
    table.create()
    latest = first_per_key(prepare_rows(raw).where(F.col("case_id").isNotNull()), last=True)
    sent = decode_prepared(latest).select("case_id", F.struct(*VALUE_COLUMNS).alias("sent"))
    stored = table.read().select("case_id", F.struct(*VALUE_COLUMNS).alias("stored"))
    change = (
        F.when(F.col("stored").isNull(), "added")
        .when(F.col("sent").isNotNull() & ~F.col("sent").eqNullSafe(F.col("stored")), "corrected")
        .otherwise("unchanged")
    )
    merged = stored.join(sent, "case_id", "full").select("case_id", F.coalesce("sent", "stored").alias("case"), change.alias("change"))
    merged = staged(merged.select("case_id", "case.*", "change"), "corrected-cases")
    table.replace(merged)
    return merged
