import datetime as dt
import json
import os

from casewatch.plans import case_table as ct
from casewatch.plans import report as R
from tests.oracle import duck


def test_payload_equals_the_separate_jobs(spark, sf_dir, tmp_work):
    out = os.path.join(tmp_work, "payload")
    (row,) = R.build_report_payload(spark, sf_dir, out).collect()
    assert [tuple(x) for x in row.daily_cases] == [tuple(r) for r in ct.daily_cases_last_30(spark, sf_dir).collect()]
    assert [tuple(x) for x in row.monthly_cases] == [tuple(r) for r in ct.monthly_cases_last_12(spark, sf_dir).collect()]
    assert [tuple(x) for x in row.monthly_cases_all] == [tuple(r) for r in ct.monthly_cases(spark, sf_dir).collect()]
    assert [tuple(x) for x in row.monthly_cases_by_sex] == [tuple(r) for r in ct.monthly_cases_by_sex(spark, sf_dir).collect()]
    (m,) = ct.headline_metrics(spark, sf_dir).collect()
    assert tuple(row.metrics) == tuple(m)
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        docs = [json.loads(line) for line in fh if line.strip()]
    assert len(docs) == 1 and docs[0]["metrics"]["counts"]["total"] == m.counts.total


def test_payload_of_empty_table(spark):
    empty = spark.createDataFrame([], "case_id bigint, notified_on date, sex string, outcome string, "
                                  "classification string, icu string, covid_vaccinated string, flu_vaccinated string, state string")
    (row,) = R.report_payload(empty).collect()
    assert row.daily_cases == [] and row.monthly_cases_all == []
    assert row.metrics.counts.total == 0 and row.metrics.counts.deaths == 0
    assert row.metrics.mortality_percent is None and row.metrics.growth_percent is None


def test_growth_rules_on_made_up_dates(spark):
    from casewatch.operators.series import growth_latest_dates

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=2 * i) for i in range(14)]
    rows = [(d, 2 if i < 7 else 3) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "date date, cases bigint")
    (g,) = growth_latest_dates(df).collect()
    assert (g.latest7, g.previous7, g.growth_percent) == (21, 14, 50.0)
    (g13,) = growth_latest_dates(df.where(df.date > days[0])).collect()
    assert g13.previous7 == 0 and g13.growth_percent is None


def test_monthly_growth_steps_over_gaps(spark):
    from casewatch.operators.series import growth_vs_previous

    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 10), (dt.date(2024, 3, 1), 15), (dt.date(2024, 4, 1), 3)], "month date, cases bigint"
    )
    assert [r.growth_percent for r in growth_vs_previous(df, "month", "cases").collect()] == [None, 50.0, -80.0]


def test_run_sql(spark, sf_dir):
    rows = R.run_sql(spark, sf_dir, "SELECT count(*) AS n FROM stored_cases WHERE state = :s", {"s": "SP"}).collect()
    assert [(row.n,) for row in rows] == duck(sf_dir, "SELECT count(*) FROM stored_cases WHERE state = 'SP'")[1] and rows[0].n > 0
    assert R.run_sql(spark, sf_dir).columns == ["outcome", "cases"]


def test_latest_periods_skip_gaps_and_keep_partial_month(spark):
    from casewatch.operators.series import latest_periods, monthly

    # Made-up notification dates: a gap in 2023 and a last month with one day of data.
    dates = [dt.date(2022, m, 10) for m in range(1, 13)] + [dt.date(2024, 1, 5), dt.date(2024, 3, 1)]
    df = spark.createDataFrame([(d,) for d in dates] + [(None,)], "notified_on date")
    months = [r.month for r in latest_periods(monthly(df, "notified_on", {"cases": None}), "month", 12).collect()]
    assert months == [dt.date(2022, m, 1) for m in range(3, 13)] + [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    few = latest_periods(monthly(df.where("notified_on < '2022-04-01'"), "notified_on", {"cases": None}), "month", 12)
    assert [r.month.month for r in few.collect()] == [1, 2, 3]
