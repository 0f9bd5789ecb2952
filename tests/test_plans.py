import pytest

from casewatch.operators.cleaning import clean_raw_rows, dedupe_first
from casewatch.plans import case_table as ct
from casewatch.plans import raw_rows as rr
from casewatch.sources.tables import RAW_FIELDS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [rr.clean_raw_rows, rr.quarantine_rejected_rows, rr.ignored_corrections, rr.column_profile,
     ct.headline_metrics, ct.monthly_by_state, rr.monthly_by_municipality],
)
def test_no_python_in_core_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_first_row_limit_runs_before_the_shuffle(spark, small_dir):
    df = rr.clean_raw_rows(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = _plan(rr.raw_mortality_rate(spark, small_dir))
    assert "ReadSchema: struct<EVOLUCAO:string>" in text


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up rows: id 42 repeats in a third of all rows across files.
    rows = []
    for i in range(3000):
        ident = "42" if i % 3 == 0 else str(1000 + i)
        rec = {c: None for c in RAW_FIELDS}
        rec.update({"NU_NOTIFIC": ident, "DT_NOTIFIC": "2024-01-01", "EVOLUCAO": str(1 + i % 3)})
        rows.append((f"f{(3000 - i) % 7}.csv", i + 2, *[rec[c] for c in RAW_FIELDS]))
    ddl = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
    raw = spark.createDataFrame(rows, ddl).repartition(12)
    firsts = {r.case_id: (r.src_file, r.src_line) for r in dedupe_first(raw).collect()}
    expected = min((f, line) for f, line, ident, *_ in rows if ident == "42")
    assert firsts[42] == expected
    assert clean_raw_rows(raw).count() == 2001


@pytest.mark.parametrize("job", [ct.monthly_by_classification, ct.monthly_by_outcome, ct.monthly_by_state])
def test_distributions_sum_to_row_count(spark, sf_dir, job):
    total = sum(r.total for r in job(spark, sf_dir).collect())
    assert total == ct.cases(spark, sf_dir).count()
