import pytest

from casewatch.plans import case_table as ct
from tests.oracle import assert_same

ORDERED = {
    "daily_cases_last_30", "monthly_cases", "monthly_cases_last_12", "monthly_deaths",
    "monthly_covid_vaccinated", "monthly_flu_vaccinated", "monthly_icu", "monthly_cases_by_sex",
    "monthly_by_classification", "monthly_by_outcome", "monthly_by_state", "monthly_growth",
    "cumulative_monthly_cases", "year_over_year_monthly", "rolling_7day_cases", "top_states_latest_month",
}
NAMES = sorted(ORDERED | {
    "monthly_rates_by_state", "mortality_rate", "icu_rate", "vaccination_rate",
    "growth_7v7", "growth_7v7_by_state", "headline_metrics",
})


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf_dir, name):
    df = getattr(ct, name)(spark, sf_dir)
    assert_same(df, sf_dir, getattr(ct, name.upper() + "_SQL"), ordered=name in ORDERED)
