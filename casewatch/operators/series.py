"""Time series over a table of dated records.

Every series starts with one partial+final hash aggregate that reduces the
table to one row per period (or per period and category); windows and
top-k steps then run on those few aggregated rows only, never on raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import month_start
from casewatch.functions.percent import guarded_percent


def count_when(pred: Column) -> Column:
    """Rows where ``pred`` is true; NULL counts as false, and no rows give 0."""
    return F.count(F.when(pred, 1))


def period_counts(
    df: DataFrame,
    period: Column,
    measures: dict[str, Column | None],
    period_name: str = "month",
    keep_null_period: bool = False,
) -> DataFrame:
    """One row per period with rows; each measure counts rows (None) or rows
    where the predicate holds.  Sorted oldest first."""
    rows = df.select(period.alias(period_name), *[p.alias(f"_p{i}") for i, p in enumerate(measures.values()) if p is not None])
    if not keep_null_period:
        rows = rows.where(F.col(period_name).isNotNull())
    aggs = []
    i = 0
    for name, pred in measures.items():
        if pred is None:
            aggs.append(F.count(F.lit(1)).alias(name))
        else:
            aggs.append(count_when(F.col(f"_p{i}")).alias(name))
            i += 1
    return rows.groupBy(period_name).agg(*aggs).orderBy(F.col(period_name).asc_nulls_last())


def monthly(df: DataFrame, date_col: str, measures: dict[str, Column | None]) -> DataFrame:
    """Monthly counts over dated rows (month = first day of the month)."""
    return period_counts(df, month_start(date_col), measures, "month")


def daily(df: DataFrame, date_col: str, measures: dict[str, Column | None], name: str = "date") -> DataFrame:
    """Daily counts over dated rows."""
    return period_counts(df, F.col(date_col), measures, name)


def latest_periods(series: DataFrame, period: str, n: int) -> DataFrame:
    """The ``n`` latest periods present, then sorted oldest first (a top-k, not a
    calendar window: gaps are skipped and a partial last period counts)."""
    return series.orderBy(F.col(period).desc()).limit(n).orderBy(F.col(period).asc())


def distribution(df: DataFrame, category: str, date_col: str, category_name: str = "category") -> DataFrame:
    """Rows per (category, month), NULL category and NULL month kept as groups.
    Ordered by month (NULL last), total descending, category (NULL last)."""
    return (
        df.select(F.col(category).alias(category_name), month_start(date_col).alias("month"))
        .groupBy(category_name, "month")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("total").desc(), F.col(category_name).asc_nulls_last())
    )


def growth_vs_previous(series: DataFrame, period: str, value: str, out: str = "growth_percent") -> DataFrame:
    """Percent change from the previous period present; the first is NULL."""
    w = Window.orderBy(period)
    prev = F.lag(value).over(w)
    return series.withColumn(out, (F.col(value).cast("double") / prev.cast("double") - 1.0) * 100.0).orderBy(period)


def cumulative(series: DataFrame, period: str, value: str, out: str = "cumulative") -> DataFrame:
    """Running total of ``value`` in period order."""
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn(out, F.sum(value).over(w)).orderBy(period)


def year_over_year(series: DataFrame, period: str = "month", value: str = "cases") -> DataFrame:
    """Each month against the same month one year earlier (0 when absent)."""
    prior = series.select(
        F.add_months(F.col(period), 12).alias(period), F.col(value).alias("prior_year_cases")
    )
    return (
        series.join(prior, period, "left")
        .select(
            period,
            value,
            F.coalesce("prior_year_cases", F.lit(0)).cast("bigint").alias("prior_year_cases"),
        )
        .withColumn(
            "yoy_percent",
            guarded_percent(F.col(value) - F.col("prior_year_cases"), F.col("prior_year_cases")),
        )
        .orderBy(period)
    )


def rolling_daily(daily_counts: DataFrame, date: str = "date", value: str = "cases", days: int = 7) -> DataFrame:
    """Every calendar day from the first to the last date (missing days count 0),
    with a trailing ``days``-day total and mean."""
    bounds = daily_counts.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    calendar = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias(date)
    )
    filled = calendar.join(daily_counts, date, "left").select(
        date, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )
    w = Window.orderBy(date).rowsBetween(-(days - 1), Window.currentRow)
    total = F.sum(value).over(w)
    return filled.select(
        date,
        value,
        total.cast("bigint").alias(f"{value}_{days}d"),
        (total / float(days)).alias(f"mean_{days}d"),
    ).orderBy(date)


def growth_latest_dates(
    daily_counts: DataFrame, date: str = "date", value: str = "cases", span: int = 7, by: tuple[str, ...] = ()
) -> DataFrame:
    """Growth of the ``span`` latest dates present over the ``span`` dates before.

    ``previous`` is 0 unless ``2*span`` dates exist, so growth is NULL then.
    With ``by``, the same per group; the rank filter becomes a per-group
    WindowGroupLimit, so only ``2*span`` rows per group survive the shuffle."""
    w = Window.partitionBy(*by).orderBy(F.col(date).desc()) if by else Window.orderBy(F.col(date).desc())
    ranked = daily_counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 2 * span)
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("_rk") <= span, F.col(value))), F.lit(0)).cast("bigint").alias(f"latest{span}"),
        F.when(
            F.count(F.lit(1)) == 2 * span, F.sum(F.when(F.col("_rk") > span, F.col(value)))
        ).otherwise(F.lit(0)).cast("bigint").alias(f"previous{span}"),
    )
    return agg.withColumn(
        "growth_percent",
        guarded_percent(F.col(f"latest{span}") - F.col(f"previous{span}"), F.col(f"previous{span}")),
    )
