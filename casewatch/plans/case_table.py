"""Indicators over the case table: series, distributions, growth and rates.

Each job reads only the columns it needs from the Parquet case table, reduces
it with one hash aggregate, and finishes on the aggregated rows.  The report
jobs share a single daily aggregate that carries every conditional count.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``stored_cases``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import month_start, week_start
from casewatch.functions.percent import guarded_percent
from casewatch.operators import series as S
from casewatch.operators.rates import rate, rates_by
from casewatch.sources.tables import read_table

DEATH = "Óbito"
YES = "Sim"


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_cases")


# ---------------------------------------------------------------- series


def daily_cases_last_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases on the 30 latest notification dates that have cases, oldest first."""
    daily = S.daily(cases(spark, data_dir), "notified_on", {"cases": None})
    return S.latest_periods(daily, "date", 30)


DAILY_CASES_LAST_30_SQL = """
SELECT date, cases FROM (
  SELECT notified_on AS date, count(*)::BIGINT AS cases FROM stored_cases
  WHERE notified_on IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 30) ORDER BY date
"""


def monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per month over the whole history, oldest first."""
    return S.monthly(cases(spark, data_dir), "notified_on", {"cases": None})


MONTHLY_CASES_SQL = """
SELECT date_trunc('month', notified_on)::DATE AS month, count(*)::BIGINT AS cases
FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_cases_last_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases in the 12 latest months that have cases (a partial last month counts)."""
    return S.latest_periods(monthly_cases(spark, data_dir), "month", 12)


MONTHLY_CASES_LAST_12_SQL = f"SELECT * FROM ({MONTHLY_CASES_SQL} DESC LIMIT 12) ORDER BY month"


def _monthly_flag(spark: SparkSession, data_dir: str, column: str, value: str, name: str) -> DataFrame:
    return S.monthly(cases(spark, data_dir), "notified_on", {name: F.col(column) == value})


def _monthly_flag_sql(column: str, value: str, name: str) -> str:
    return f"""
SELECT date_trunc('month', notified_on)::DATE AS month,
       count(*) FILTER (WHERE {column} = '{value}')::BIGINT AS {name}
FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths ('Óbito' only) per month of notification."""
    return _monthly_flag(spark, data_dir, "outcome", DEATH, "deaths")


MONTHLY_DEATHS_SQL = _monthly_flag_sql("outcome", DEATH, "deaths")


def monthly_covid_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-vaccinated cases per month."""
    return _monthly_flag(spark, data_dir, "covid_vaccinated", YES, "vaccinated")


MONTHLY_COVID_VACCINATED_SQL = _monthly_flag_sql("covid_vaccinated", YES, "vaccinated")


def monthly_flu_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flu-vaccinated cases per month."""
    return _monthly_flag(spark, data_dir, "flu_vaccinated", YES, "vaccinated")


MONTHLY_FLU_VACCINATED_SQL = _monthly_flag_sql("flu_vaccinated", YES, "vaccinated")


def monthly_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases admitted to intensive care per month (admissions, not occupancy)."""
    return _monthly_flag(spark, data_dir, "icu", YES, "uti_occupied")


MONTHLY_ICU_SQL = _monthly_flag_sql("icu", YES, "uti_occupied")


def monthly_cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female cases per month as a fixed two-column pivot."""
    return S.monthly(
        cases(spark, data_dir),
        "notified_on",
        {"count_homens": F.col("sex") == "Masculino", "count_mulheres": F.col("sex") == "Feminino"},
    )


MONTHLY_CASES_BY_SEX_SQL = """
SELECT date_trunc('month', notified_on)::DATE AS month,
       count(*) FILTER (WHERE sex = 'Masculino')::BIGINT AS count_homens,
       count(*) FILTER (WHERE sex = 'Feminino')::BIGINT AS count_mulheres
FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per (classification, month), unknown and undated groups kept."""
    return S.distribution(cases(spark, data_dir), "classification", "notified_on")


def monthly_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per (outcome, month), unknown and undated groups kept."""
    return S.distribution(cases(spark, data_dir), "outcome", "notified_on")


def monthly_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per (state as stored, month), unknown and undated groups kept."""
    return S.distribution(cases(spark, data_dir), "state", "notified_on")


def _distribution_sql(column: str) -> str:
    return f"""
SELECT {column} AS category, date_trunc('month', notified_on)::DATE AS month, count(*)::BIGINT AS total
FROM stored_cases GROUP BY ALL ORDER BY month NULLS LAST, total DESC, category NULLS LAST
"""


MONTHLY_BY_CLASSIFICATION_SQL = _distribution_sql("classification")
MONTHLY_BY_OUTCOME_SQL = _distribution_sql("outcome")
MONTHLY_BY_STATE_SQL = _distribution_sql("state")


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month percent change, stepping over months without cases."""
    return S.growth_vs_previous(monthly_cases(spark, data_dir), "month", "cases")


MONTHLY_GROWTH_SQL = f"""
SELECT month, cases, (cases::DOUBLE / lag(cases) OVER (ORDER BY month) - 1) * 100 AS growth_percent
FROM ({MONTHLY_CASES_SQL}) ORDER BY month
"""


def cumulative_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cases with the running total up to each month."""
    return S.cumulative(monthly_cases(spark, data_dir), "month", "cases").select(
        "month", "cases", F.col("cumulative").cast("bigint").alias("cumulative")
    )


CUMULATIVE_MONTHLY_CASES_SQL = f"""
SELECT month, cases, sum(cases) OVER (ORDER BY month)::BIGINT AS cumulative
FROM ({MONTHLY_CASES_SQL}) ORDER BY month
"""


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's cases against the same month one year earlier."""
    return S.year_over_year(monthly_cases(spark, data_dir), "month", "cases")


YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH m AS ({MONTHLY_CASES_SQL})
SELECT m.month, m.cases, coalesce(p.cases, 0)::BIGINT AS prior_year_cases,
       CASE WHEN coalesce(p.cases, 0) > 0 THEN (m.cases - p.cases)::DOUBLE / p.cases * 100 END AS yoy_percent
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 YEAR)::DATE ORDER BY m.month
"""


def rolling_7day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of the history with its cases and a trailing 7-day total and mean."""
    daily = S.daily(cases(spark, data_dir), "notified_on", {"cases": None})
    return S.rolling_daily(daily, "date", "cases", 7)


ROLLING_7DAY_CASES_SQL = """
WITH d AS (SELECT notified_on AS date, count(*) AS cases FROM stored_cases
           WHERE notified_on IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM d),
f AS (SELECT cal.date, coalesce(d.cases, 0) AS cases FROM cal LEFT JOIN d USING (date))
SELECT date, cases::BIGINT AS cases,
       sum(cases) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS cases_7d,
       sum(cases) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE / 7 AS mean_7d
FROM f ORDER BY date
"""


def top_states_latest_month(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` states with most cases in the latest month that has cases."""
    df = cases(spark, data_dir).select("state", month_start("notified_on").alias("month"))
    monthly = df.groupBy("state", "month").agg(F.count(F.lit(1)).alias("cases"))
    # The window sees a row per state and month, not the cases.
    latest = monthly.withColumn("latest", F.max("month").over(Window.partitionBy()))
    counts = latest.where((F.col("month") == F.col("latest")) & F.col("state").isNotNull())
    ranked = counts.orderBy(F.col("cases").desc(), F.col("state").asc()).limit(n)
    w = Window.orderBy(F.col("cases").desc(), F.col("state").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "state", "month", "cases")


TOP_STATES_LATEST_MONTH_SQL = """
WITH m AS (SELECT max(date_trunc('month', notified_on))::DATE AS month FROM stored_cases),
c AS (SELECT state, m.month, count(*)::BIGINT AS cases FROM stored_cases, m
      WHERE date_trunc('month', notified_on)::DATE = m.month AND state IS NOT NULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY cases DESC, state))::INTEGER AS rank, state, month, cases
FROM c ORDER BY rank LIMIT 5
"""


def monthly_rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality, ICU and COVID vaccination counts and rates per (state, month)."""
    df = cases(spark, data_dir)
    return rates_by(
        df,
        [F.col("state"), month_start("notified_on").alias("month")],
        {
            "deaths": F.col("outcome") == DEATH,
            "icu_cases": F.col("icu") == YES,
            "vaccinated": F.col("covid_vaccinated") == YES,
        },
        total="cases",
        percents={"deaths": "mortality_percent", "icu_cases": "icu_percent", "vaccinated": "vaccination_percent"},
    )


MONTHLY_RATES_BY_STATE_SQL = """
SELECT state, date_trunc('month', notified_on)::DATE AS month, count(*)::BIGINT AS cases,
  count(*) FILTER (WHERE outcome = 'Óbito')::BIGINT AS deaths,
  count(*) FILTER (WHERE icu = 'Sim')::BIGINT AS icu_cases,
  count(*) FILTER (WHERE covid_vaccinated = 'Sim')::BIGINT AS vaccinated,
  count(*) FILTER (WHERE outcome = 'Óbito')::DOUBLE / count(*) * 100 AS mortality_percent,
  count(*) FILTER (WHERE icu = 'Sim')::DOUBLE / count(*) * 100 AS icu_percent,
  count(*) FILTER (WHERE covid_vaccinated = 'Sim')::DOUBLE / count(*) * 100 AS vaccination_percent
FROM stored_cases GROUP BY ALL
"""

# ---------------------------------------------------------------- rates


def mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all cases whose outcome is 'Óbito'."""
    return rate(cases(spark, data_dir), F.col("outcome") == DEATH, "deaths", "mortality_percent")


def icu_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all cases admitted to intensive care."""
    return rate(cases(spark, data_dir), F.col("icu") == YES, "icu_cases", "icu_percent")


def vaccination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all cases with a COVID vaccine."""
    return rate(cases(spark, data_dir), F.col("covid_vaccinated") == YES, "vaccinated", "vaccination_percent")


def _rate_sql(column: str, value: str, name: str, pct: str) -> str:
    return f"""
SELECT count(*) FILTER (WHERE {column} = '{value}')::BIGINT AS {name}, count(*)::BIGINT AS total,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {column} = '{value}')::DOUBLE / count(*) * 100 END AS {pct}
FROM stored_cases
"""


MORTALITY_RATE_SQL = _rate_sql("outcome", DEATH, "deaths", "mortality_percent")
ICU_RATE_SQL = _rate_sql("icu", YES, "icu_cases", "icu_percent")
VACCINATION_RATE_SQL = _rate_sql("covid_vaccinated", YES, "vaccinated", "vaccination_percent")

# ---------------------------------------------------------------- growth and headline


def growth_7v7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases on the 7 latest dates with cases against the 7 dates before them."""
    daily = S.daily(cases(spark, data_dir), "notified_on", {"cases": None})
    return S.growth_latest_dates(daily, "date", "cases", 7)


GROWTH_7V7_SQL = """
WITH d AS (SELECT notified_on AS date, count(*) AS cases FROM stored_cases
           WHERE notified_on IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 14),
r AS (SELECT cases, row_number() OVER (ORDER BY date DESC) AS rk FROM d),
s AS (SELECT coalesce(sum(cases) FILTER (WHERE rk <= 7), 0)::BIGINT AS latest7,
             CASE WHEN count(*) = 14 THEN sum(cases) FILTER (WHERE rk > 7) ELSE 0 END::BIGINT AS previous7 FROM r)
SELECT latest7, previous7,
       CASE WHEN previous7 > 0 THEN (latest7 - previous7)::DOUBLE / previous7 * 100 END AS growth_percent FROM s
"""


def growth_7v7_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-versus-seven growth per state, over each state's own dates."""
    df = cases(spark, data_dir).where(F.col("state").isNotNull() & F.col("notified_on").isNotNull())
    daily = df.groupBy("state", F.col("notified_on").alias("date")).agg(F.count(F.lit(1)).alias("cases"))
    return S.growth_latest_dates(daily, "date", "cases", 7, by=("state",))


GROWTH_7V7_BY_STATE_SQL = """
WITH d AS (SELECT state, notified_on AS date, count(*) AS cases FROM stored_cases
           WHERE notified_on IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS rk FROM d),
s AS (SELECT state, coalesce(sum(cases) FILTER (WHERE rk <= 7), 0)::BIGINT AS latest7,
             CASE WHEN count(*) FILTER (WHERE rk <= 14) = 14 THEN sum(cases) FILTER (WHERE rk > 7 AND rk <= 14)
                  ELSE 0 END::BIGINT AS previous7 FROM r GROUP BY state)
SELECT state, latest7, previous7,
       CASE WHEN previous7 > 0 THEN (latest7 - previous7)::DOUBLE / previous7 * 100 END AS growth_percent FROM s
"""


def daily_summary(df: DataFrame) -> DataFrame:
    """One row per notification date (NULL date included) with every count the
    report needs: cases, deaths, ICU admissions and COVID-vaccinated cases.
    This small frame is all the headline metrics read."""
    return df.groupBy(F.col("notified_on").alias("date")).agg(
        F.count(F.lit(1)).alias("cases"),
        S.count_when(F.col("outcome") == DEATH).alias("deaths"),
        S.count_when(F.col("icu") == YES).alias("icu_cases"),
        S.count_when(F.col("covid_vaccinated") == YES).alias("vaccinated"),
    )


def headline_from_summary(summary: DataFrame) -> DataFrame:
    """Headline metrics from a daily summary (rows may repeat a date: they are summed)."""
    per_date = summary.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("cases", "deaths", "icu_cases", "vaccinated")])
    dated = F.col("date").isNotNull() & (F.col("cases") > 0)
    # The window sees a row per date, those with cases first.
    latest_first = Window.orderBy(dated.desc(), F.col("date").desc())
    ranked = per_date.withColumn("rank", F.when(dated, F.row_number().over(latest_first)))
    totals = ranked.agg(
        F.sum(F.when(F.col("rank") <= 7, F.col("cases"))).alias("latest7"),
        F.when(F.max("rank") >= 14, F.sum(F.when(F.col("rank").between(8, 14), F.col("cases")))).alias("previous7"),
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("icu_cases"), F.lit(0)).cast("bigint").alias("icu_cases"),
        F.coalesce(F.sum("vaccinated"), F.lit(0)).cast("bigint").alias("vaccinated"),
    )
    return totals.select(
        guarded_percent(F.col("latest7") - F.col("previous7"), F.col("previous7")).alias("growth_percent"),
        guarded_percent("deaths", "total").alias("mortality_percent"),
        guarded_percent("icu_cases", "total").alias("icu_percent"),
        guarded_percent("vaccinated", "total").alias("vaccination_percent"),
        F.struct(F.col("deaths"), F.col("total")).alias("counts"),
    )


def headline_metrics_of(df: DataFrame) -> DataFrame:
    """Headline metrics of a case table DataFrame, from one pass over it."""
    return headline_from_summary(daily_summary(df))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, mortality, ICU and COVID vaccination rates with death and case counts."""
    return headline_metrics_of(cases(spark, data_dir))


HEADLINE_METRICS_SQL = f"""
WITH g AS ({GROWTH_7V7_SQL}),
t AS (SELECT count(*) FILTER (WHERE outcome = 'Óbito')::BIGINT AS deaths, count(*)::BIGINT AS total,
             count(*) FILTER (WHERE icu = 'Sim') AS icu, count(*) FILTER (WHERE covid_vaccinated = 'Sim') AS vac
      FROM stored_cases)
SELECT g.growth_percent,
  CASE WHEN total > 0 THEN deaths::DOUBLE / total * 100 END AS mortality_percent,
  CASE WHEN total > 0 THEN icu::DOUBLE / total * 100 END AS icu_percent,
  CASE WHEN total > 0 THEN vac::DOUBLE / total * 100 END AS vaccination_percent,
  {{'deaths': deaths, 'total': total}} AS counts
FROM g, t
"""


def weekly_cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per epidemiological week (starting Sunday) and state as stored,
    the unit of surveillance bulletins; undated cases are left out and an
    unknown state is a group of its own."""
    df = cases(spark, data_dir).where(F.col("notified_on").isNotNull())
    return df.groupBy(week_start("notified_on").alias("week_start"), "state").agg(
        F.count(F.lit(1)).alias("cases")
    )


WEEKLY_CASES_BY_STATE_SQL = """
SELECT (notified_on - dayofweek(notified_on)::INTEGER)::DATE AS week_start, state, count(*)::BIGINT AS cases
FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY ALL
"""
