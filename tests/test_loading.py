import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casewatch.operators.loading import CaseTable, load_raw_rows, new_cases
from casewatch.plans import loading as L
from casewatch.sources.tables import read_table, table_path
from casewatch.staging import staged
from tests.oracle import assert_same


def test_load_new_cases_matches_duckdb_and_second_load_appends_nothing(spark, small_dir, tmp_work):
    root = os.path.join(tmp_work, "table")
    appended = L.load_new_cases(spark, small_dir, table_root=root)
    assert_same(appended, small_dir, L.LOAD_NEW_CASES_SQL)
    again = L.load_new_cases(spark, small_dir, table_root=root)
    assert again.count() == 0
    table = CaseTable(spark, root, (table_path(small_dir, "stored_cases"),))
    all_rows = table.read()
    assert all_rows.count() == all_rows.select("case_id").distinct().count()


def test_rerun_of_same_load_id_is_idempotent(spark, small_dir, tmp_work):
    table = CaseTable(spark, os.path.join(tmp_work, "t"), (table_path(small_dir, "stored_cases"),))
    raw = read_table(spark, small_dir, "notification_rows")
    first = load_raw_rows(raw, table, load_id="Lfixed")
    n = first.appended.count()
    second = load_raw_rows(raw, table, load_id="Lfixed")
    assert second.appended.count() == n
    audit = {r.src_file: r for r in second.audit.collect()}
    assert sum(r.inserted for r in audit.values()) == n
    assert sum(r.raw_rows for r in audit.values()) == raw.count()


def test_ids_are_broadcast_only_if_known_to_be_few(spark):
    incoming, stored = (staged(spark.createDataFrame([(i, "x") for i in ids], "case_id long, state string"), "ids") for ids in ([1, 2, 3, 4], [2, 2, 4, 5]))
    for few in (False, True):
        fresh = new_cases(incoming, stored, incoming.select("case_id").distinct(), few=few)
        assert sorted(row.case_id for row in fresh.collect()) == [1, 3]
        assert ("Broadcast" in fresh._jdf.queryExecution().executedPlan().toString()) == few
    assert "Broadcast" not in new_cases(incoming, stored)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_overwrite_stored_cases_once(spark, data_root, folder, tmp_work):
    data_dir, root = os.path.join(data_root, folder), os.path.join(tmp_work, "c")
    updated = L.apply_case_corrections(spark, data_dir, root)
    assert_same(updated, data_dir, L.APPLY_CASE_CORRECTIONS_SQL)
    table = CaseTable(spark, root, (table_path(data_dir, "stored_cases"),))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, updated.drop("change").collect()), key=str)
    again = L.apply_case_corrections(spark, data_dir, root)
    assert {row.change for row in again.select("change").distinct().collect()} == {"unchanged"}
    assert again.count() == updated.count()


def test_failed_replacement_keeps_the_table(spark, small_dir, tmp_work):
    table = CaseTable(spark, os.path.join(tmp_work, "r"), (table_path(small_dir, "stored_cases"),)).create()
    before = sorted(map(tuple, table.read().collect()), key=str)
    some = table.read().where("case_id % 2 = 0")
    broken = some.withColumn("state", F.when(F.col("case_id") % 5 == 0, F.raise_error(F.lit("lost"))).otherwise(F.col("state")))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(broken)
    assert sorted(map(tuple, table.read().collect()), key=str) == before
    table.replace(some)  # reads the table that it replaces
    assert sorted(map(tuple, table.read().collect()), key=str) == [row for row in before if row[0] % 2 == 0]
    assert load_raw_rows(read_table(spark, small_dir, "notification_rows"), table).appended.count() > 0
    table.replace(some.limit(0))
    assert table.read().isEmpty() and table.exists()


def test_append_rows(spark, small_dir, tmp_work):
    df = L.append_rows(spark, small_dir, table_root=os.path.join(tmp_work, "a"))
    assert_same(df, small_dir, L.APPEND_ROWS_SQL)


def test_monthly_revision(spark, sf_dir):
    assert_same(L.monthly_revision(spark, sf_dir), sf_dir, L.MONTHLY_REVISION_SQL)


def test_format_and_flag_helpers(spark):
    import datetime as dt

    from casewatch.functions.codes import case_flag
    from casewatch.functions.dates import MINUTE_TEXT, STAMP_TEXT, format_date

    df = spark.createDataFrame([(dt.datetime(2025, 11, 14, 14, 36, 14), "Óbito"), (None, None)], "t timestamp, o string")
    rows = df.select(
        format_date("t").alias("d"), format_date("t", STAMP_TEXT).alias("s"), format_date("t", MINUTE_TEXT).alias("m"),
        case_flag("o", "Óbito").alias("f"),
    ).collect()
    assert tuple(rows[0]) == ("2025-11-14", "20251114_143614", "2025-11-14 14:36", 1)
    assert tuple(rows[1]) == (None, None, None, 0)


def test_table_is_filed_by_year_and_date_reads_prune(spark, small_dir, tmp_work):
    root = os.path.join(tmp_work, "years")
    L.load_new_cases(spark, small_dir, table_root=root)
    loads = [d for d in os.listdir(root) if d.startswith("load=") and d != "load=L0"]
    years = os.listdir(os.path.join(root, loads[0]))
    assert any(y.startswith("notified_year=20") for y in years)
    table = CaseTable(spark, root, (table_path(small_dir, "stored_cases"),))
    window = table.read_between("2021-03-01", "2021-05-31")
    expected = table.read().where("notified_on BETWEEN DATE'2021-03-01' AND DATE'2021-05-31'")
    assert sorted(map(tuple, window.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "notified_year" in plan
