"""What a surveillance team reads from the notifications: bed occupancy, weekly counts
corrected for delay or forecast, outbreak signals, outcomes compared fairly, and
contradictory or repeated reports.

Most jobs start from cleaned cases (the first raw row of each id), reduce them to
counts in one aggregate, and work on those.  ``*_SQL`` constants
state the same results by their definitions."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from casewatch.functions.codes import CLASSIFICATION_LABELS
from casewatch.functions.dates import days_between, month_start, parse_date, week_start
from casewatch.functions.nulls import null_rule
from casewatch.functions.numbers import parse_number
from casewatch.operators import cleaning as C
from casewatch.plans import rules_sql as R
from casewatch.plans.raw_rows import age_years
from casewatch.sources.tables import read_table
from casewatch.staging import staged


def _cases(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return C.clean_raw_rows(read_table(spark, data_dir, "notification_rows"), keep=fields)


# ---------------------------------------------------------------- intensive care


def daily_icu_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in intensive care per day and state, from entry up to the day before
    exit.

    A stay is two events, one patient more and one fewer.  Their running sum is the
    occupancy until the next event, so the work doesn't grow with lengths of stay."""
    stays = _cases(spark, data_dir, "DT_ENTUTI", "DT_SAIDUTI").select(
        "state", parse_date("DT_ENTUTI").alias("entry"), parse_date("DT_SAIDUTI").alias("exit")
    ).where("exit > entry")
    event = F.explode(F.array(*(F.struct(F.col(c).alias("date"), F.lit(n).alias("n")) for c, n in (("entry", 1), ("exit", -1)))))
    changes = stays.select("state", event.alias("event")).groupBy("state", "event.date").agg(F.sum("event.n").alias("change"))
    by_date = Window.partitionBy("state").orderBy("date")
    spans = changes.select("state", "date", F.sum("change").over(by_date).alias("patients"), F.lead("date").over(by_date).alias("next"))
    days = F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date")
    return spans.where("patients > 0").select(days, "state", "patients")


DAILY_ICU_CENSUS_SQL = f"""
WITH s AS (SELECT state, {R.date('DT_ENTUTI')} AS entry, {R.date('DT_SAIDUTI')} AS exit FROM ({R.first_rows()})),
d AS (SELECT unnest(generate_series(entry, exit - 1, INTERVAL 1 DAY))::DATE AS date, state FROM s WHERE exit > entry)
SELECT date, state, count(*)::BIGINT AS patients FROM d GROUP BY ALL
"""

# ---------------------------------------------------------------- weekly counts


def nowcast_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per week of symptom onset, as reported and corrected for notifications
    still to come.

    For each delay ``j`` in days, the onsets at least ``j`` days old tell by what
    factor a count grows on day ``j``.  A case counts as the product of the factors
    of all delays that its onset has not reached.  No case has a longer delay than
    its onset is old, so both numbers behind a factor follow from running sums of
    the cases by delay and by age of onset."""
    used = _cases(spark, data_dir, "DT_SIN_PRI").select("notified_on", parse_date("DT_SIN_PRI").alias("onset"))
    used = used.withColumn("delay", days_between("notified_on", "onset")).where("delay >= 0")
    counts = staged(used.groupBy("onset", "delay").agg(F.count(F.lit(1)).alias("n")), "delays")
    latest = counts.agg(F.max(F.date_add("onset", F.col("delay")))).first()[0]
    onsets = counts.groupBy("onset").agg(F.sum("n").alias("n")).withColumn("age", F.datediff(F.lit(latest), "onset"))
    # One row per number of days, over a history of a few thousand.
    delayed = counts.select(F.col("delay").alias("days"), F.col("n").alias("delayed"), F.lit(0).alias("aged"))
    aged = onsets.select(F.col("age").alias("days"), F.lit(0).alias("delayed"), F.col("n").alias("aged"))
    by_days = delayed.union(aged).groupBy("days").agg(F.sum("delayed").alias("delayed"), F.sum("aged").alias("aged"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    known = F.sum("delayed").over(shorter) - F.sum("aged").over(shorter)
    growth = by_days.select("days", F.when(known > 0, (known + F.col("delayed")) / known).otherwise(1.0).alias("growth"))
    longer = Window.orderBy("days").rowsBetween(1, Window.unboundedFollowing)
    factors = growth.select(F.col("days").alias("age"), F.coalesce(F.product("growth").over(longer), F.lit(1.0)).alias("factor"))
    return onsets.join(factors, "age").groupBy(week_start("onset").alias("week")).agg(
        F.sum("n").alias("reported"), F.sum(F.col("n") * F.col("factor")).alias("nowcast")
    )


NOWCAST_RECENT_WEEKS_SQL = f"""
WITH c AS (SELECT onset, notified_on, notified_on - onset AS delay
           FROM (SELECT notified_on, {R.date('DT_SIN_PRI')} AS onset FROM ({R.first_rows()})) WHERE notified_on >= onset),
latest AS (SELECT max(notified_on) AS d FROM c),
g AS (SELECT j, CASE WHEN count(*) FILTER (WHERE delay < j) > 0
             THEN count(*) FILTER (WHERE delay <= j) / count(*) FILTER (WHERE delay < j) ELSE 1 END AS g
      FROM c, latest, (SELECT DISTINCT delay AS j FROM c WHERE delay > 0) WHERE onset <= d - j::INTEGER GROUP BY j),
o AS (SELECT onset, count(*) AS n FROM c GROUP BY onset),
f AS (SELECT onset, n, coalesce((SELECT product(g) FROM g WHERE j > d - onset), 1) AS factor FROM o, latest)
SELECT (onset - dayofweek(onset)::INTEGER)::DATE AS week, sum(n)::BIGINT AS reported, sum(n * factor)::DOUBLE AS nowcast
FROM f GROUP BY 1
"""


def outbreak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a municipality notified at least 3 cases and more than the mean
    plus 3 standard deviations of the 7 weeks from 9 to 3 weeks before.

    Weeks without cases add nothing to a baseline's sums, so they need no rows.  The
    limit is compared in whole numbers: with a baseline's sum ``s`` and sum of
    squares ``q``, a count ``c`` exceeds it if ``7c > s`` and
    ``2 (7c - s)² > 21 (7q - s²)``."""
    rows = _cases(spark, data_dir, "CO_MUN_NOT").select(null_rule("CO_MUN_NOT").alias("municipality"), week_start("notified_on").alias("week"))
    weekly = rows.where("municipality IS NOT NULL AND week IS NOT NULL").groupBy("municipality", "week").agg(F.count(F.lit(1)).alias("cases"))
    weekly = staged(weekly, "weekly-cases")
    first_week = weekly.agg(F.min("week")).first()[0]
    number = F.datediff("week", F.lit(first_week)) / 7
    baseline = Window.partitionBy("municipality").orderBy(F.expr("number")).rangeBetween(-9, -3)
    sums = weekly.withColumn("number", number.cast("int")).select(
        "*",
        F.coalesce(F.sum("cases").over(baseline), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(baseline), F.lit(0)).alias("q"),
    )
    above = "number >= 9 AND cases >= 3 AND 7 * cases > s AND 2 * (7 * cases - s) * (7 * cases - s) > 21 * (7 * q - s * s)"
    return sums.where(above).select(
        "municipality", "week", "cases", F.expr("s / 7").alias("expected"), F.expr("s / 7 + 3 * sqrt((7 * q - s * s) / 42)").alias("threshold")
    )


OUTBREAK_SIGNALS_SQL = f"""
WITH r AS (SELECT {R.nul('CO_MUN_NOT')} AS municipality, (notified_on - dayofweek(notified_on)::INTEGER)::DATE AS week
           FROM ({R.first_rows()})),
k AS (SELECT * FROM r WHERE municipality IS NOT NULL AND week IS NOT NULL),
w AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM k),
grid AS (SELECT m.municipality, w.week, count(k.week) AS cases
         FROM (SELECT DISTINCT municipality FROM k) m CROSS JOIN w
         LEFT JOIN k ON k.municipality = m.municipality AND k.week = w.week GROUP BY ALL),
b AS (SELECT *, count(*) OVER p AS weeks, avg(cases) OVER p AS expected, stddev_samp(cases) OVER p AS spread
      FROM grid WINDOW p AS (PARTITION BY municipality ORDER BY week ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING))
SELECT municipality, week, cases::BIGINT AS cases, expected::DOUBLE AS expected, expected + 3 * spread AS threshold
FROM b WHERE weeks = 7 AND cases >= 3 AND cases > expected + 3 * spread + 1e-9
"""

SEASON_WEEKS = 52
HORIZON_WEEKS = 4
AVERAGED_WEEKS = (1, 4, 8)  # the latest known weeks that a forecast may be the mean of


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases per state with the forecast made four weeks before, for the last 52
    whole weeks and the 4 after them.

    A forecast is the mean of the latest one, four or eight known weeks: calm times
    favour long means, waves short ones.  Which one to take is decided by the squared
    errors, over all states, of the weeks known when the forecast is made."""
    dated = read_table(spark, data_dir, "stored_cases").where("notified_on IS NOT NULL")
    counts = dated.groupBy("state", week_start("notified_on").alias("week")).agg(F.count(F.lit(1)).alias("cases"), F.max("notified_on").alias("latest"))
    counts = staged(counts, "weekly-cases")
    first, latest = counts.agg(F.min("week"), F.max("latest")).first()
    if latest is None:
        return counts.select("state", "week", "cases", F.lit(0.0).alias("forecast"))
    last = latest - timedelta((latest.weekday() + 1) % 7 + (0 if latest.weekday() == 5 else 7))  # the Sunday of the last whole week
    begin = min(first, last - timedelta(7 * (SEASON_WEEKS - 1)))
    weeks = F.explode(F.sequence(F.lit(begin), F.lit(last + timedelta(7 * HORIZON_WEEKS)), F.expr("INTERVAL 7 DAY"))).alias("week")
    every = counts.select("state", F.col("week").alias("week"), "cases").union(counts.select("state").distinct().select("state", weeks, F.lit(0).alias("cases")))
    series = every.groupBy("state", "week").agg(F.sum("cases").alias("cases")).withColumn("cases", F.when(F.col("week") <= last, F.col("cases")))
    by_week = Window.partitionBy("state").orderBy("week")
    means = [F.coalesce(F.avg("cases").over(by_week.rowsBetween(-HORIZON_WEEKS - n + 1, -HORIZON_WEEKS)), F.lit(0.0)) for n in AVERAGED_WEEKS]
    guesses = series.where(F.col("week") <= last + timedelta(7 * HORIZON_WEEKS)).withColumn("means", F.array(*means))
    # A row for each week: the errors of all states together.
    known = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -HORIZON_WEEKS)
    squares = [F.sum(F.pow(F.col("cases") - F.col("means")[i], 2)).alias(f"e{i}") for i in range(len(means))]
    errors = [F.struct(F.coalesce(F.sum(f"e{i}").over(known), F.lit(0.0)).alias("error"), F.lit(i).alias("i")) for i in range(len(means))]
    best = guesses.groupBy("week").agg(*squares).select("week", F.array_min(F.array(*errors))["i"].alias("best"))
    return guesses.join(best, "week").where(F.col("week") > last - timedelta(7 * SEASON_WEEKS)).select(
        "state", "week", "cases", F.col("means")[F.col("best")].alias("forecast")
    )


# ---------------------------------------------------------------- outcomes


def death_after_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of having died by each day after hospital admission, per final
    classification.

    Cures and deaths from other causes compete with death; a stay of unknown outcome
    counts as at risk for as long as it was observed.  Stays are counted by length
    first, and running products and sums over the lengths do the rest."""
    cases = _cases(spark, data_dir, "DT_INTERNA", "DT_EVOLUCA", "DT_DIGITA").withColumn("ended", parse_date("DT_EVOLUCA"))
    closed = F.col("outcome").isin("Óbito", "Cura", "Óbito por outras causas") & F.col("ended").isNotNull()
    stays = cases.select(
        "classification",
        days_between(F.when(closed, F.col("ended")).otherwise(parse_date("DT_DIGITA")), parse_date("DT_INTERNA")).alias("day"),
        F.when(closed, F.col("outcome") == "Óbito").alias("died"),
    ).where("day >= 0")
    lengths = stays.groupBy("classification", "day").agg(
        F.count(F.lit(1)).alias("stays"), F.count(F.when(F.col("died"), 1)).alias("deaths"), F.count(F.when(~F.col("died"), 1)).alias("others")
    )
    days = Window.partitionBy("classification").orderBy("day")
    at_risk = F.sum("stays").over(days.rowsBetween(0, Window.unboundedFollowing))
    risks = lengths.withColumn("at_risk", at_risk).withColumn("staying", 1 - (F.col("deaths") + F.col("others")) / F.col("at_risk"))
    before = F.coalesce(F.product("staying").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    died = risks.withColumn("share", before * F.col("deaths") / F.col("at_risk"))
    return died.withColumn("death_percent", 100 * F.sum("share").over(days)).where("deaths + others > 0").select(
        "classification", "day", "at_risk", "deaths", "others", "death_percent"
    )


DEATH_AFTER_ADMISSION_SQL = f"""
WITH c AS (SELECT classification, outcome, {R.date('DT_INTERNA')} AS entry, {R.date('DT_EVOLUCA')} AS ended, {R.date('DT_DIGITA')} AS typed
           FROM ({R.first_rows()})),
s AS (SELECT classification, CASE WHEN closed THEN ended ELSE typed END - entry AS day, closed AND outcome = 'Óbito' AS died, closed
      FROM (SELECT *, ended IS NOT NULL AND coalesce(outcome IN ('Óbito', 'Cura', 'Óbito por outras causas'), false) AS closed FROM c)),
k AS (SELECT * FROM s WHERE day >= 0),
d AS (SELECT classification, day, count(*) FILTER (WHERE died) AS deaths, count(*) FILTER (WHERE closed AND NOT died) AS others,
        (SELECT count(*) FROM k l WHERE l.classification IS NOT DISTINCT FROM k.classification AND l.day >= k.day) AS at_risk
      FROM k GROUP BY classification, day),
r AS (SELECT *, coalesce(product(1 - (deaths + others) / at_risk) OVER (PARTITION BY classification ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS staying FROM d WHERE deaths + others > 0)
SELECT classification, day::INTEGER AS day, at_risk::BIGINT AS at_risk, deaths::BIGINT AS deaths, others::BIGINT AS others,
  100 * sum(staying * deaths / at_risk) OVER (PARTITION BY classification ORDER BY day) AS death_percent FROM r
"""


def _age_from() -> F.Column:
    """The ten-year age band's first year."""
    return F.expr("years DIV 10 * 10")


def standardised_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per municipality against those expected if its cases died as often as all
    cases of the same age band, sex, classification and year."""
    cases = _cases(spark, data_dir, "CO_MUN_NOT", "NU_IDADE_N", "TP_IDADE").withColumn("years", age_years())
    stratum = ("age_from", "sex", "classification", "year")
    cells = cases.select(
        null_rule("CO_MUN_NOT").alias("municipality"), _age_from().alias("age_from"), "sex", "classification", F.year("notified_on").alias("year"), "outcome"
    ).groupBy("municipality", *stratum).agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col("outcome") == "Óbito", 1)).alias("deaths"))
    # A stratum has a row for each municipality at most.
    alike = Window.partitionBy(*stratum)
    expected = F.col("cases") * F.sum("deaths").over(alike) / F.sum("cases").over(alike)
    sums = cells.withColumn("expected", expected).groupBy("municipality").agg(*(F.sum(c).alias(c) for c in ("cases", "deaths", "expected")))
    return sums.withColumn("ratio", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")))


_AGE_FROM_SQL = f"""CASE WHEN {R.whole('NU_IDADE_N')} < 0 THEN NULL WHEN {R.whole('TP_IDADE')} = 3 THEN {R.whole('NU_IDADE_N')} // 10 * 10
  WHEN {R.whole('TP_IDADE')} IN (1, 2) AND {R.whole('NU_IDADE_N')} IS NOT NULL THEN 0 END"""
STANDARDISED_MORTALITY_SQL = f"""
WITH c AS (SELECT {R.nul('CO_MUN_NOT')} AS municipality, {_AGE_FROM_SQL} AS age_from, sex, classification, year(notified_on) AS year,
             coalesce(outcome = 'Óbito', false)::INTEGER AS died FROM ({R.first_rows()})),
r AS (SELECT municipality, died, avg(died) OVER (PARTITION BY age_from, sex, classification, year) AS risk FROM c)
SELECT municipality, count(*)::BIGINT AS cases, sum(died)::BIGINT AS deaths, sum(risk)::DOUBLE AS expected,
  CASE WHEN sum(risk) > 0 THEN sum(died) / sum(risk) END AS ratio FROM r GROUP BY 1
"""


def covid_vaccine_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protection by the COVID vaccine against severe COVID-19 per year: the odds of
    being vaccinated among COVID-19 cases against those among cases with another known
    cause, pooled over strata of month and age band."""
    cases = _cases(spark, data_dir, "NU_IDADE_N", "TP_IDADE").withColumn("years", age_years())
    known = cases.where(F.col("classification").isNotNull() & (F.col("classification") != CLASSIFICATION_LABELS[4]))
    known = known.where(F.col("notified_on").isNotNull() & F.col("covid_vaccinated").isin("Sim", "Não"))
    covid, vaccinated = F.col("classification") == CLASSIFICATION_LABELS[5], F.col("covid_vaccinated") == "Sim"
    groups = {"a": covid & vaccinated, "b": covid & ~vaccinated, "c": ~covid & vaccinated, "d": ~covid & ~vaccinated}
    strata = known.groupBy(month_start("notified_on").alias("month"), _age_from().alias("age_from")).agg(*(F.count(F.when(rows, 1)).alias(c) for c, rows in groups.items()))
    years = strata.groupBy(F.year("month").alias("year")).agg(
        F.expr("sum(a + b)").alias("cases"),
        F.expr("sum(c + d)").alias("controls"),
        F.expr("sum(a * d / (a + b + c + d))").alias("part"),
        F.expr("sum(b * c / (a + b + c + d))").alias("whole"),
    )
    ratio = F.when(F.col("whole") > 0, F.col("part") / F.col("whole"))
    return years.select("year", "cases", "controls", ratio.alias("odds_ratio"), ((1 - ratio) * 100).alias("effectiveness_percent"))


COVID_VACCINE_EFFECTIVENESS_SQL = f"""
WITH r AS (SELECT date_trunc('month', notified_on) AS month, {_AGE_FROM_SQL} AS age_from, classification = 'SRAG por COVID-19' AS covid, covid_vaccinated = 'Sim' AS v
           FROM ({R.first_rows()}) WHERE notified_on IS NOT NULL AND covid_vaccinated IN ('Sim', 'Não') AND classification IN
             ('SRAG por COVID-19', 'SRAG por Influenza', 'SRAG por outro vírus respiratório', 'SRAG por outro agente etiológico')),
s AS (SELECT month, age_from, count(*) AS n, count(*) FILTER (WHERE covid AND v) AS a, count(*) FILTER (WHERE covid AND NOT v) AS b,
        count(*) FILTER (WHERE NOT covid AND v) AS c, count(*) FILTER (WHERE NOT covid AND NOT v) AS d FROM r GROUP BY ALL),
y AS (SELECT year(month) AS year, sum(a + b) AS cases, sum(c + d) AS controls, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds FROM s GROUP BY 1)
SELECT year::INTEGER AS year, cases::BIGINT AS cases, controls::BIGINT AS controls, odds::DOUBLE AS odds_ratio, ((1 - odds) * 100)::DOUBLE AS effectiveness_percent FROM y
"""

# ---------------------------------------------------------------- contradictions


def contradictory_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose own fields contradict each other, with all contradictions.

    Missing and unreadable values contradict nothing.  One pass without a shuffle."""
    date = lambda name: parse_date(name)
    code = lambda name, *values: parse_number(name).isin(*values)
    rules = {
        "birth_after_onset": date("DT_NASC") > date("DT_SIN_PRI"),
        "onset_after_notification": date("DT_SIN_PRI") > date("DT_NOTIFIC"),
        "onset_after_outcome": date("DT_SIN_PRI") > date("DT_EVOLUCA"),
        "icu_exit_before_entry": date("DT_SAIDUTI") < date("DT_ENTUTI"),
        "icu_outside_hospital": code("UTI", 1) & code("HOSPITAL", 2),
        "icu_denied": code("UTI", 2) & date("DT_ENTUTI").isNotNull(),
        "vaccine_denied": code("VACINA_COV", 2) & date("DOSE_1_COV").isNotNull(),
        "pregnant_male": (F.col("CS_SEXO") == "M") & code("CS_GESTANT", 1, 2, 3, 4),
    }
    found = F.array_compact(F.array(*(F.when(broken, name) for name, broken in rules.items())))
    rows = read_table(spark, data_dir, "notification_rows")
    return rows.select("src_file", "src_line", found.alias("contradictions")).where(F.size("contradictions") > 0)


def _contradictions_sql() -> str:
    date, num = R.date, R.num
    rules = {
        "birth_after_onset": f"{date('DT_NASC')} > {date('DT_SIN_PRI')}",
        "onset_after_notification": f"{date('DT_SIN_PRI')} > {date('DT_NOTIFIC')}",
        "onset_after_outcome": f"{date('DT_SIN_PRI')} > {date('DT_EVOLUCA')}",
        "icu_exit_before_entry": f"{date('DT_SAIDUTI')} < {date('DT_ENTUTI')}",
        "icu_outside_hospital": f"{num('UTI')} = 1 AND {num('HOSPITAL')} = 2",
        "icu_denied": f"{num('UTI')} = 2 AND {date('DT_ENTUTI')} IS NOT NULL",
        "vaccine_denied": f"{num('VACINA_COV')} = 2 AND {date('DOSE_1_COV')} IS NOT NULL",
        "pregnant_male": f"CS_SEXO = 'M' AND {num('CS_GESTANT')} IN (1, 2, 3, 4)",
    }
    arms = ", ".join(f"CASE WHEN {broken} THEN '{name}' END" for name, broken in rules.items())
    return f"SELECT * FROM (SELECT src_file, src_line, list_filter([{arms}], lambda x: x IS NOT NULL) AS contradictions FROM notification_rows) WHERE len(contradictions) > 0"


CONTRADICTORY_NOTIFICATIONS_SQL = _contradictions_sql()

# ---------------------------------------------------------------- repeat reports

LINK_DAYS = 14  # between the onsets of one illness


def _linked_days(block: list[dict]) -> list[int]:
    """For each entry of a block (cases with one birth date and onset, in order of
    onset), the least case id among the entries that links lead to."""
    root = list(range(len(block)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    last: dict[tuple, int] = {}
    same_day: dict[tuple, int] = {}
    for i, entry in enumerate(block):
        for sex in entry["sexes"]:
            before = last.get((entry["birth"], sex))
            if before is not None and (entry["onset"] - block[before]["onset"]).days <= LINK_DAYS:
                root[find(i)] = find(before)
            last[entry["birth"], sex] = i
            # Within a block, another birth date is the same one with day and month swapped.
            root[find(i)] = find(same_day.setdefault((entry["onset"], sex), i))
    least: dict[int, int] = {}
    for i, entry in enumerate(block):
        least[find(i)] = min(least.get(find(i), entry["least"]), entry["least"])
    return [least[find(i)] for i in range(len(block))]


@F.pandas_udf(ArrayType(LongType()))
def _block_groups(blocks: pd.Series) -> pd.Series:
    return blocks.map(_linked_days)


def linked_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases that are probably one illness notified under different ids, with their
    group's smallest id and size.

    Two cases with onsets at most 14 days apart get 4 points for the same birth date
    or 3 if day and month are swapped, 2 for the same town of residence, and 1 each
    for the same sex and the same onset; 7 points link them.  That takes the same
    town and birth date (or its swap), so these form the blocks to search.

    Cases alike in town, birth date and onset are always linked, and are merged before
    the shuffle: a block has an entry for each day at most, however many cases.
    Along the onsets, linked cases are linked to the next one too, so neighbours are
    enough to find each group."""
    cases = _cases(spark, data_dir, "DT_NASC", "DT_SIN_PRI", "CO_MUN_RES").select(
        "case_id",
        parse_number("CO_MUN_RES").alias("town"),
        parse_date("DT_NASC").alias("birth"),
        parse_date("DT_SIN_PRI").alias("onset"),
        F.when(F.col("sex").isin("Masculino", "Feminino"), F.col("sex")).alias("sex"),
    )
    cases = staged(cases.dropna(subset=["town", "birth", "onset"]), "linkable-cases")
    entry = ("town", "birth", "onset")
    entries = cases.groupBy(*entry).agg(F.min("case_id").alias("least"), F.count(F.lit(1)).alias("n"), F.collect_set("sex").alias("sexes"))
    day, month = F.dayofmonth("birth"), F.month("birth")
    blocks = entries.groupBy("town", F.year("birth").alias("year"), F.least(day, month).alias("low"), F.greatest(day, month).alias("high")).agg(
        F.sum("n").alias("cases"), F.array_sort(F.collect_list(F.struct("onset", "birth", "least", "n", "sexes"))).alias("block")
    )
    found = blocks.where("cases > 1").select("town", F.explode(F.arrays_zip("block", _block_groups("block").alias("group_id"))).alias("e"))
    found = found.select("town", "e.block.birth", "e.block.onset", "e.block.n", "e.group_id")
    group = Window.partitionBy("town", "group_id")
    found = staged(found.withColumn("group_size", F.sum("n").over(group)).where("group_size > 1").drop("n"), "linked-entries")
    return cases.join(found, list(entry)).select("case_id", "group_id", "group_size")


LINKED_PAIRS_SQL = f"""
WITH c AS (SELECT case_id, sex, {R.num('CO_MUN_RES')} AS town, {R.date('DT_NASC')} AS birth, {R.date('DT_SIN_PRI')} AS onset
           FROM ({R.first_rows()}))
SELECT a.case_id AS a, b.case_id AS b FROM c a JOIN c b
ON a.case_id < b.case_id AND abs(a.onset - b.onset) <= {LINK_DAYS}
WHERE CASE WHEN a.birth = b.birth THEN 4
           WHEN year(a.birth) = year(b.birth) AND day(a.birth) = month(b.birth) AND month(a.birth) = day(b.birth) THEN 3 ELSE 0 END
  + CASE WHEN a.town = b.town THEN 2 ELSE 0 END
  + CASE WHEN a.sex = b.sex AND a.sex IN ('Masculino', 'Feminino') THEN 1 ELSE 0 END
  + CASE WHEN a.onset = b.onset THEN 1 ELSE 0 END >= 7
"""
