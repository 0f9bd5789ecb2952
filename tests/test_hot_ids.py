"""One id on half the rows: right results, from a join that splits it."""

import pytest
from pyspark.sql import functions as F

from casewatch.operators.cleaning import SOURCE_FIELDS, ignored_corrections, quarantine_rows

ROWS = 20_000
# Thresholds fitted to small data, and no broadcasts.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def hot_rows(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    rows = spark.range(0, ROWS, 1, 8).select(
        F.lit("a.csv").alias("src_file"),
        F.col("id").alias("src_line"),
        F.when(F.col("id") % 2 == 0, F.lit("7")).otherwise((F.col("id") + 100).cast("string")).alias("NU_NOTIFIC"),
        F.when(F.col("id") % 4 == 0, "SP").otherwise("RJ").alias("SG_UF"),
        *[F.lit(None).cast("string").alias(f) for f in SOURCE_FIELDS.values() if f not in ("NU_NOTIFIC", "SG_UF")],
    )
    yield rows
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job, n", [(ignored_corrections, ROWS // 4), (quarantine_rows, ROWS // 2 - 1)])
def test_hot_id_is_split(hot_rows, job, n):
    found = job(hot_rows)
    rows = found.collect()
    assert len(rows) == n
    assert {(r.case_id, r.kept_src_file, r.kept_src_line) for r in rows} == {(7, "a.csv", 0)}
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
