import pytest

from casewatch.plans import raw_rows as rr
from tests.oracle import assert_same, duck

ORDERED = {"raw_value_counts"}
NAMES = sorted(n[:-4].lower() for n in dir(rr) if n.endswith("_SQL") and hasattr(rr, n[:-4].lower()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf_dir, name):
    df = getattr(rr, name)(spark, sf_dir)
    assert_same(df, sf_dir, getattr(rr, name.upper() + "_SQL"), ordered=name in ORDERED)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for name in ["clean_raw_rows", "quarantine_rejected_rows", "ignored_corrections", "head_tail", "column_profile"]:
        df = getattr(rr, name)(spark, odd)
        assert_same(df, odd, getattr(rr, name.upper() + "_SQL"))


def _exact_quantile(values, q):
    values = sorted(values)
    import math

    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_icu_stay_quantiles_within_bounds(spark, sf_dir):
    (row,) = rr.icu_stay_quantiles(spark, sf_dir).collect()
    _, days = duck(sf_dir, f"SELECT days FROM ({rr.ICU_STAY_DAYS_SQL}) WHERE days > 0")
    days = [d for (d,) in days]
    assert row.stays == len(days)
    assert _exact_quantile(days, 0.49) <= row.p50_days <= _exact_quantile(days, 0.51)
    assert _exact_quantile(days, 0.89) <= row.p90_days <= _exact_quantile(days, 0.91)


def test_approx_distinct_ids_within_5_percent(spark, sf_dir):
    got = {r.src_file: r for r in rr.approx_distinct_ids_per_file(spark, sf_dir).collect()}
    from casewatch.plans.rules_sql import whole

    _, exp = duck(sf_dir, f"""SELECT src_file, count(*), count(DISTINCT {whole('NU_NOTIFIC')})
        FROM notification_rows GROUP BY 1 HAVING count({whole('NU_NOTIFIC')}) > 0""")
    assert set(got) == {f for f, _, _ in exp}
    for f, n, d in exp:
        assert got[f].rows == n
        assert abs(got[f].distinct_ids_estimate - d) <= 0.05 * d


def test_column_cardinality_within_5_percent(spark, sf_dir):
    from casewatch.plans.rules_sql import nul
    from casewatch.sources.tables import RAW_FIELDS

    got = {r.column_name: r.distinct_estimate for r in rr.column_cardinality_approx(spark, sf_dir).collect()}
    sql = " UNION ALL ".join(f"SELECT '{c}', count(DISTINCT {nul(c)}) FROM notification_rows" for c in RAW_FIELDS)
    _, exp = duck(sf_dir, sql)
    for c, d in exp:
        assert abs(got[c] - d) <= 0.05 * d, (c, got[c], d)
