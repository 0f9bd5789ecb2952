"""A file stream that loads newly landed extract files into the case table.

``readStream`` watches the landing folder (text source, every ``*.csv``);
the checkpoint remembers which files were read, so a file name is never read
twice and a restart resumes where the last committed batch ended.  Each
micro-batch runs the batch loader on its files (header check by name, clean,
first row per id, anti-join on the table as it stands, append), then writes,
all keyed by the batch id:

* ``<state>/audit/batch=<id>``   per-file rows read, distinct valid ids, rows inserted
* ``<state>/quarantine/batch=<id>`` rows without a valid id, with all their raw fields
* ``<state>/daily/batch=<id>``   per-date case, death, ICU and vaccine counts of the rows appended
* ``<state>/summary/batch=<id>`` the same counts for the whole table after the batch:
  the previous snapshot plus this batch's counts (one row per date)
* ``<state>/metrics/batch=<id>`` headline metrics of the whole table after the batch

A batch replayed after a failure overwrites its own outputs and its own table
load, and its anti-join ignores its own earlier attempt, so no row or count
is added twice.  Daily counts and metrics are kept incrementally: a summary
of the table is taken once when the stream is first started (snapshot -1),
and each batch adds its own counts to the latest earlier snapshot, so a batch
reads one small snapshot and never rescans the table or older batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators.cleaning import CASE_COLUMNS
from casewatch.operators.loading import CaseTable, load_raw_rows
from casewatch.plans.case_table import daily_summary, headline_from_summary
from casewatch.sources.extracts import ID_COLUMN, as_raw_rows, number_lines, scan_lines, stream_lines

SUMMARY_SCHEMA = "date DATE, cases BIGINT, deaths BIGINT, icu_cases BIGINT, vaccinated BIGINT"
AUDIT_SCHEMA = "file_name STRING, raw_rows BIGINT, valid_ids BIGINT, inserted BIGINT"


@dataclass
class ExtractStream:
    spark: SparkSession
    watch_dir: str
    table: CaseTable
    state_dir: str
    max_files_per_trigger: int | None = None
    _last_snapshot: int | None = field(default=None, init=False, repr=False)

    # -------------------------------------------------------------- paths

    def _path(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    @staticmethod
    def load_id(batch_id: int) -> str:
        return f"S{batch_id:010d}"

    # -------------------------------------------------------------- running

    def source(self) -> DataFrame:
        return stream_lines(self.spark, self.watch_dir, self.max_files_per_trigger)

    def _ensure_base(self) -> None:
        """Daily summary of the table as it stood before the first batch."""
        base = self._path("summary", "batch=-1")
        try:
            self.spark.read.parquet(base).schema
        except AnalysisException:
            self.table.create()
            daily_summary(self.table.read()).write.mode("overwrite").parquet(base)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch)
        try:
            if not numbered.layouts:
                return
            numbered.require((ID_COLUMN,))
            scan = scan_lines(numbered)
            load_id = self.load_id(batch_id)
            result = load_raw_rows(as_raw_rows(scan.flagged), self.table, load_id, file_col="file_name", skip_col="too_long")
            audit = scan.files.select("file_name").join(result.audit, "file_name", "left").select(
                "file_name",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "valid_ids", "inserted")],
            )
            audit.write.mode("overwrite").parquet(self._path("audit", f"batch={batch_id}"))
            result.quarantine.write.mode("overwrite").parquet(self._path("quarantine", f"batch={batch_id}"))
            delta_dir = self._path("daily", f"batch={batch_id}")
            daily_summary(result.appended).write.mode("overwrite").parquet(delta_dir)
            delta = self.spark.read.schema(SUMMARY_SCHEMA).parquet(delta_dir)
            summary = (
                self.summary(before=batch_id)
                .unionByName(delta)
                .groupBy("date")
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("cases", "deaths", "icu_cases", "vaccinated")])
            )
            summary_dir = self._path("summary", f"batch={batch_id}")
            summary.write.mode("overwrite").parquet(summary_dir)
            self._last_snapshot = batch_id
            metrics = headline_from_summary(self.spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir))
            metrics.write.mode("overwrite").parquet(self._path("metrics", f"batch={batch_id}"))
            result.release()
        finally:
            numbered.splits.unpersist()

    def run_available(self) -> None:
        """Process every file present now, in batches; returns when all are done, and
        raises if one fails."""
        self._ensure_base()
        query = (
            self.source()
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -------------------------------------------------------------- results

    def _batches(self, name: str, schema: str) -> DataFrame:
        ddl = f"{schema}, batch BIGINT"
        try:
            self.spark.read.parquet(self._path(name)).schema
        except AnalysisException:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self._path(name))

    def summary(self, before: int | None = None) -> DataFrame:
        """Daily summary of the whole table: the latest snapshot (earlier than
        batch ``before`` when given).  The batch number is a folder name, so
        only the chosen snapshot's files are read."""
        snaps = self._batches("summary", SUMMARY_SCHEMA)
        known = self._last_snapshot
        if before is not None:
            snaps = snaps.where(F.col("batch") < before)
            known = known if known is not None and known < before else None
        if known is None:
            # Looked up once after a start; later batches remember it.
            known = snaps.select("batch").distinct().agg(F.max("batch")).first()[0]
        return snaps.where(F.col("batch") == known).drop("batch")

    def appended(self) -> DataFrame:
        """All rows the stream appended to the table."""
        return self.table.loads().where(F.col("load").startswith("S")).select(*CASE_COLUMNS)

    def audit(self) -> DataFrame:
        return self._batches("audit", AUDIT_SCHEMA).drop("batch")

    def daily_counts(self) -> DataFrame:
        """Cases per notification date of the whole table (undated left out)."""
        return (
            self.summary()
            .where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.sum("cases").cast("bigint").alias("cases"))
            .where(F.col("cases") > 0)
        )

    def headline_metrics(self) -> DataFrame:
        """Metrics written after the latest processed batch."""
        snaps = self._batches(
            "metrics",
            "growth_percent DOUBLE, mortality_percent DOUBLE, icu_percent DOUBLE, vaccination_percent DOUBLE, "
            "counts STRUCT<deaths: BIGINT, total: BIGINT>",
        )
        latest = snaps.agg(F.max("batch").alias("batch"))
        return snaps.join(latest, "batch").drop("batch")
