"""The report's data payload and ad hoc SQL over the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import month_start
from casewatch.operators.series import count_when
from casewatch.plans.case_table import DEATH, YES, headline_from_summary
from casewatch.session import new_work_dir
from casewatch.sources.tables import read_table


def _sorted_structs(*fields: str) -> F.Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def report_payload(cases: DataFrame, days: int = 30, months: int = 12) -> DataFrame:
    """One row: recent daily and monthly series, full monthly history, cases by
    sex per month and the headline metrics, every array oldest first.

    The case table is scanned once into a per-date aggregate holding every
    count; all series and metrics are derived from that aggregate, whose size
    is bounded by the number of calendar days, not by the number of cases."""
    per_date = cases.groupBy(F.col("notified_on").alias("date")).agg(
        F.count(F.lit(1)).alias("cases"),
        count_when(F.col("outcome") == DEATH).alias("deaths"),
        count_when(F.col("icu") == YES).alias("icu_cases"),
        count_when(F.col("covid_vaccinated") == YES).alias("vaccinated"),
        count_when(F.col("sex") == "Masculino").alias("count_homens"),
        count_when(F.col("sex") == "Feminino").alias("count_mulheres"),
    )
    dated = per_date.where(F.col("date").isNotNull())
    per_month = dated.groupBy(month_start("date").alias("month")).agg(
        F.sum("cases").cast("bigint").alias("cases"),
        F.sum("count_homens").cast("bigint").alias("count_homens"),
        F.sum("count_mulheres").cast("bigint").alias("count_mulheres"),
    )
    daily_arr = dated.agg(_sorted_structs("date", "cases").alias("_d")).select(
        F.slice(F.col("_d"), F.greatest(F.size("_d") - days + 1, F.lit(1)), days).alias("daily_cases")
    )
    monthly_arr = per_month.agg(
        _sorted_structs("month", "cases").alias("monthly_cases_all"),
        _sorted_structs("month", "count_homens", "count_mulheres").alias("monthly_cases_by_sex"),
    ).select(
        F.slice("monthly_cases_all", F.greatest(F.size("monthly_cases_all") - months + 1, F.lit(1)), months).alias(
            "monthly_cases"
        ),
        "monthly_cases_all",
        "monthly_cases_by_sex",
    )
    metrics = headline_from_summary(per_date.select("date", "cases", "deaths", "icu_cases", "vaccinated")).select(
        F.struct(
            "growth_percent", "mortality_percent", "icu_percent", "vaccination_percent", "counts"
        ).alias("metrics")
    )
    # Three single-row frames.
    return (
        daily_arr.crossJoin(monthly_arr)
        .crossJoin(metrics)
        .select("daily_cases", "monthly_cases", "monthly_cases_all", "monthly_cases_by_sex", "metrics")
    )


def build_report_payload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payload of the case table, also written as one JSON document to
    ``out_dir`` (a new folder under the shared checkpoint folder by default;
    an existing folder is an error)."""
    payload = report_payload(read_table(spark, data_dir, "stored_cases"))
    payload.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(out_dir or new_work_dir(spark, "report-payload"))
    return payload


DEFAULT_SQL = """
SELECT outcome, count(*) AS cases
FROM stored_cases
GROUP BY outcome
ORDER BY cases DESC, outcome
"""


def run_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Run a caller-supplied Spark SQL statement over the case table, visible
    as the view ``stored_cases``; ``args`` binds named parameters (``:name``)."""
    read_table(spark, data_dir, "stored_cases").createOrReplaceTempView("stored_cases")
    return spark.sql(sql, args=args) if args else spark.sql(sql)
