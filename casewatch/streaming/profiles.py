"""Stored profiles of landed extract files, merged into one of all files.

A profile holds, per header column, the number of non-null fields and a sketch of
their distinct values.  Sketches merge without loss, so the profile of all files
comes from the stored ones.  The stream's checkpoint remembers which files were
profiled: each is read once, whenever it lands."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.nulls import null_rule
from casewatch.sources.extracts import number_lines, scan_lines, stream_lines

PROFILE_SCHEMA = "file_name STRING, column_name STRING, non_null BIGINT, values BINARY"
SKETCH_BITS = 14  # 2 ** 14 registers: a standard error of about 0.8 %, in 16 KB at most


@dataclass
class FileProfiles:
    spark: SparkSession
    watch_dir: str
    state_dir: str
    max_files_per_trigger: int | None = None

    @property
    def _stored(self) -> str:
        return os.path.join(self.state_dir, "profiles")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Profile a batch of new files.  A batch replayed after a failure replaces
        what its first attempt stored."""
        numbered = number_lines(batch)
        columns = numbered.columns()
        if columns:
            rows = scan_lines(numbered, columns).rows
            counts = [F.struct(F.lit(c).alias("column_name"), F.count(null_rule(c)).alias("non_null"), F.hll_sketch_agg(null_rule(c), SKETCH_BITS).alias("values")) for c in columns]
            profiles = rows.groupBy("file_name").agg(F.array(*counts).alias("counts")).select("file_name", F.inline("counts"))
            headers = numbered.files.select("file_name", F.explode(F.array_distinct("names")).alias("column_name"))
            profiles = headers.join(profiles, ["file_name", "column_name"], "left").fillna(0, ["non_null"])
            profiles.write.mode("overwrite").parquet(os.path.join(self._stored, f"batch={batch_id}"))
        numbered.splits.unpersist()

    def update(self) -> None:
        """Profile the files that landed since the last call."""
        lines = stream_lines(self.spark, self.watch_dir, self.max_files_per_trigger)
        query = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
        query.trigger(availableNow=True).start().awaitTermination()

    def stored(self) -> DataFrame:
        """The stored profiles: one row per file and column of its header."""
        try:
            self.spark.read.parquet(self._stored).schema
        except AnalysisException:
            return self.spark.createDataFrame([], PROFILE_SCHEMA)
        return self.spark.read.schema(f"{PROFILE_SCHEMA}, batch BIGINT").parquet(self._stored).drop("batch")

    def summary(self) -> DataFrame:
        """Non-null fields and about how many distinct values they have, per file and
        column, and per column of all files together (``file_name`` NULL)."""
        profiles = self.stored()
        whole = profiles.groupBy("column_name").agg(F.sum("non_null").alias("non_null"), F.hll_union_agg("values").alias("values"))
        estimate = F.when(F.col("non_null") > 0, F.hll_sketch_estimate("values")).otherwise(0).cast("double")
        both = profiles.unionByName(whole.withColumn("file_name", F.lit(None).cast("string")))
        return both.select("file_name", "column_name", "non_null", estimate.alias("distinct_estimate"))
