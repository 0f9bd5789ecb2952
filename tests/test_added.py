import math

from casewatch.plans import case_table as ct
from casewatch.plans import raw_rows as rr
from casewatch.plans.rules_sql import date, first_rows
from tests.oracle import assert_same, duck


def test_weekly_cases_by_state(spark, sf_dir):
    df = ct.weekly_cases_by_state(spark, sf_dir)
    assert_same(df, sf_dir, ct.WEEKLY_CASES_BY_STATE_SQL)
    assert all(r.week_start.weekday() == 6 for r in df.select("week_start").distinct().collect())


def test_age_band_monthly(spark, sf_dir):
    assert_same(rr.age_band_monthly(spark, sf_dir), sf_dir, rr.AGE_BAND_MONTHLY_SQL)


def test_onset_to_notification_delay(spark, sf_dir):
    df = rr.onset_to_notification_delay(spark, sf_dir)
    assert_same(df.select("month", "cases", "mean_delay_days", "max_delay_days"), sf_dir,
                rr.ONSET_TO_NOTIFICATION_DELAY_COUNTS_SQL)
    _, delays = duck(sf_dir, f"""SELECT date_trunc('month', notified_on)::DATE, notified_on - {date('DT_SIN_PRI')}
        FROM ({first_rows()}) WHERE notified_on - {date('DT_SIN_PRI')} IS NOT NULL""")
    by_month = {}
    for m, d in delays:
        by_month.setdefault(m, []).append(d)

    def q(values, p):
        values = sorted(values)
        return values[max(1, math.ceil(p * len(values))) - 1]

    for r in df.collect():
        v = by_month[r.month]
        assert q(v, 0.49) <= r.p50_delay_days <= q(v, 0.51)
        assert q(v, 0.89) <= r.p90_delay_days <= q(v, 0.91)


def test_fatality_covers_every_clean_case(spark, small_dir):
    cases = rr.clean_raw_rows(spark, small_dir)
    rows = rr.state_case_fatality_by_classification(spark, small_dir).collect()
    assert sum(row.cases for row in rows) == cases.count()
    assert sum(row.deaths for row in rows) == cases.where("outcome = 'Óbito'").count()
