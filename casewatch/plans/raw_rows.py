"""Jobs over the raw notification rows (every field as text, with provenance).

Cleaning, de-duplication, quarantine and corrections; rates computed on raw
codes as received; ICU stays; per-file audits; and profiles of the raw
fields.  ``*_SQL`` constants give the DuckDB statement each job is tested
against, over a view named ``notification_rows`` (and ``stored_cases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.codes import (
    CLASSIFICATION_LABELS,
    OUTCOME_LABELS,
    SEX_LABELS,
    YES_NO_LABELS,
    code_equals,
    decode_number_code,
    decode_text_code,
)
from casewatch.functions.dates import days_between, month_start, parse_date
from casewatch.functions.nulls import null_rule
from casewatch.functions.numbers import parse_whole_number
from casewatch.functions.percent import guarded_percent
from casewatch.operators import cleaning as C
from casewatch.operators import profiling as P
from casewatch.operators.loading import new_cases
from casewatch.operators.rates import rate
from casewatch.operators.series import count_when
from casewatch.plans import rules_sql as R
from casewatch.session import new_work_dir
from casewatch.sources.tables import RAW_FIELDS, read_table


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notification_rows")


# ---------------------------------------------------------------- cleaning


def clean_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, decoded case rows, one per valid id: the first received."""
    return C.clean_raw_rows(raw(spark, data_dir))


CLEAN_RAW_ROWS_SQL = f"SELECT {R.CASE_COLS} FROM ({R.first_rows()})"


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance of the first raw row of every valid id."""
    return C.dedupe_first(raw(spark, data_dir))


DEDUPE_FIRST_SQL = f"SELECT case_id, src_file, src_line FROM ({R.first_rows()})"


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw rows that cleaning drops, with the reason and the row kept instead.

    The rejected rows, with all their raw fields, are written as a Parquet
    quarantine table to ``quarantine_dir`` (a new folder under the shared
    checkpoint folder by default; an existing folder is an error), and read
    back from there."""
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    table = C.quarantine_rows(raw(spark, data_dir), keep_raw_fields=True)
    table.write.mode("errorifexists").parquet(target)
    return spark.read.schema(table.schema).parquet(target).select(
        "src_file", "src_line", "reason", "case_id", "kept_src_file", "kept_src_line"
    )


QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH c AS (SELECT src_file, src_line, {R.nul('NU_NOTIFIC')} IS NULL AS miss, {R.whole('NU_NOTIFIC')} AS case_id
           FROM notification_rows),
k AS (SELECT case_id, src_file AS kept_src_file, src_line AS kept_src_line FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY src_file, src_line) AS rn
        FROM c WHERE case_id IS NOT NULL) WHERE rn = 1)
SELECT src_file, src_line, CASE WHEN miss THEN 'missing_id' ELSE 'invalid_id' END AS reason,
       NULL::BIGINT AS case_id, NULL::VARCHAR AS kept_src_file, NULL::BIGINT AS kept_src_line
FROM c WHERE case_id IS NULL
UNION ALL
SELECT c.src_file, c.src_line, 'duplicate', c.case_id, k.kept_src_file, k.kept_src_line
FROM c JOIN k USING (case_id) WHERE (c.src_file, c.src_line) <> (k.kept_src_file, k.kept_src_line)
"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later rows of an id whose cleaned values differ from the kept first row."""
    return C.ignored_corrections(raw(spark, data_dir))


def _changed_sql() -> str:
    arms = ", ".join(
        f"CASE WHEN r.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in C.VALUE_COLUMNS
    )
    return f"list_filter([{arms}], lambda x: x IS NOT NULL)"


IGNORED_CORRECTIONS_SQL = f"""
WITH r AS ({R.cleaned_select()}), v AS (SELECT * FROM r WHERE case_id IS NOT NULL),
k AS ({R.first_rows()})
SELECT * FROM (
  SELECT v.case_id, k.src_file AS kept_src_file, k.src_line AS kept_src_line, v.src_file, v.src_line,
         {_changed_sql().replace('r.', 'v.')} AS changed
  FROM v JOIN k USING (case_id) WHERE (v.src_file, v.src_line) <> (k.src_file, k.src_line))
WHERE len(changed) > 0
"""


def new_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid raw ids that the case table does not hold yet."""
    ids = raw(spark, data_dir).select(parse_whole_number("NU_NOTIFIC").alias("case_id")).where(
        F.col("case_id").isNotNull()
    )
    stored = read_table(spark, data_dir, "stored_cases")
    return new_cases(ids.distinct(), stored)


NEW_CASE_KEYS_SQL = f"""
SELECT DISTINCT {R.whole('NU_NOTIFIC')} AS case_id FROM notification_rows
WHERE {R.whole('NU_NOTIFIC')} IS NOT NULL AND {R.whole('NU_NOTIFIC')} NOT IN (SELECT case_id FROM stored_cases)
"""


def state_case_fatality_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality of each state and final classification over cleaned cases, unknown
    values as groups of their own.  Deaths from other causes don't count."""
    pairs = clean_raw_rows(spark, data_dir).groupBy("state", "classification")
    counts = pairs.agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col("outcome") == "Óbito", 1)).alias("deaths"))
    return counts.withColumn("mortality_percent", guarded_percent("deaths", "cases"))


def monthly_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases per (notifying municipality code, month).

    One municipality holds a large share of the rows: the hash aggregate
    combines map-side, so each task ships one partial count per group and the
    hot group costs no more to shuffle than any other."""
    firsts = C.clean_raw_rows(raw(spark, data_dir), keep=("CO_MUN_NOT",))
    return (
        firsts.select(null_rule("CO_MUN_NOT").alias("municipality"), month_start("notified_on").alias("month"))
        .groupBy("municipality", "month")
        .agg(F.count(F.lit(1)).alias("total"))
    )


MONTHLY_BY_MUNICIPALITY_SQL = f"""
SELECT {R.nul('CO_MUN_NOT')} AS municipality, date_trunc('month', notified_on)::DATE AS month, count(*)::BIGINT AS total
FROM ({R.first_rows()}) GROUP BY ALL
"""

# ---------------------------------------------------------------- raw rates


def raw_mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome code 2 over all raw rows, repeats included."""
    return rate(raw(spark, data_dir), code_equals("EVOLUCAO", 2), "deaths", "mortality_percent")


RAW_MORTALITY_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE {R.num('EVOLUCAO')} = 2)::BIGINT AS deaths, count(*)::BIGINT AS total,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {R.num('EVOLUCAO')} = 2)::DOUBLE / count(*) * 100 END AS mortality_percent
FROM notification_rows
"""


def raw_vaccination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID vaccine code 1 over all raw rows."""
    return rate(raw(spark, data_dir), code_equals("VACINA_COV", 1), "vaccinated", "vaccination_percent")


RAW_VACCINATION_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE {R.num('VACINA_COV')} = 1)::BIGINT AS vaccinated, count(*)::BIGINT AS total,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {R.num('VACINA_COV')} = 1)::DOUBLE / count(*) * 100 END AS vaccination_percent
FROM notification_rows
"""


def icu_rate_hospitalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hospitalised raw rows (HOSPITAL 1) that entered intensive care (UTI 1)."""
    hosp = code_equals("HOSPITAL", 1)
    df = raw(spark, data_dir).agg(
        count_when(hosp).alias("hospitalized"), count_when(hosp & code_equals("UTI", 1)).alias("icu")
    )
    return df.select("hospitalized", "icu", guarded_percent("icu", "hospitalized").alias("icu_percent"))


ICU_RATE_HOSPITALIZED_SQL = f"""
WITH t AS (SELECT count(*) FILTER (WHERE {R.num('HOSPITAL')} = 1)::BIGINT AS hospitalized,
  count(*) FILTER (WHERE {R.num('HOSPITAL')} = 1 AND {R.num('UTI')} = 1)::BIGINT AS icu FROM notification_rows)
SELECT hospitalized, icu, CASE WHEN hospitalized > 0 THEN icu::DOUBLE / hospitalized * 100 END AS icu_percent FROM t
"""


def monthly_mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mortality per month of notification (undated rows left out)."""
    df = raw(spark, data_dir).select(
        month_start(parse_date("DT_NOTIFIC")).alias("month"), code_equals("EVOLUCAO", 2).alias("_d")
    )
    agg = df.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), count_when(F.col("_d")).alias("deaths")
    )
    return agg.select("month", "rows", "deaths", guarded_percent("deaths", "rows").alias("mortality_percent"))


MONTHLY_MORTALITY_RATE_SQL = f"""
SELECT date_trunc('month', {R.date('DT_NOTIFIC')})::DATE AS month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {R.num('EVOLUCAO')} = 2)::BIGINT AS deaths,
  count(*) FILTER (WHERE {R.num('EVOLUCAO')} = 2)::DOUBLE / count(*) * 100 AS mortality_percent
FROM notification_rows WHERE {R.date('DT_NOTIFIC')} IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------- ICU stays


def stays(df: DataFrame) -> DataFrame:
    """Entry, exit and signed stay length in days of every raw row."""
    return df.select(
        "src_file",
        "src_line",
        parse_date("DT_ENTUTI").alias("entry"),
        parse_date("DT_SAIDUTI").alias("exit"),
    ).withColumn("days", days_between("exit", "entry").cast("int"))


def icu_stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed ICU stay length for every raw row."""
    return stays(raw(spark, data_dir))


_STAYS_SQL = f"""SELECT src_file, src_line, {R.date('DT_ENTUTI')} AS entry, {R.date('DT_SAIDUTI')} AS exit,
  (exit - entry)::INTEGER AS days FROM notification_rows"""
ICU_STAY_DAYS_SQL = _STAYS_SQL


def mean_icu_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ICU stay over stays of at least one day."""
    s = stays(raw(spark, data_dir)).where(F.col("days") > 0)
    return s.agg(F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"))


MEAN_ICU_STAY_SQL = f"SELECT count(*)::BIGINT AS stays, avg(days)::DOUBLE AS mean_days FROM ({_STAYS_SQL}) WHERE days > 0"


def monthly_mean_icu_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of at least one day per month of ICU entry: count, mean and longest."""
    s = stays(raw(spark, data_dir)).where(F.col("days") > 0)
    return s.groupBy(month_start("entry").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days")
    )


MONTHLY_MEAN_ICU_STAY_SQL = f"""
SELECT date_trunc('month', entry)::DATE AS month, count(*)::BIGINT AS stays, avg(days)::DOUBLE AS mean_days,
  max(days)::INTEGER AS max_days FROM ({_STAYS_SQL}) WHERE days > 0 GROUP BY 1
"""


def icu_stay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stays of at least one day.

    ``percentile_approx`` merges fixed-size per-task sketches; rank error is
    at most 1/accuracy of the row count, well inside one percentile point."""
    s = stays(raw(spark, data_dir)).where(F.col("days") > 0)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return s.agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "stays", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


# ---------------------------------------------------------------- per-file audits


def approx_distinct_ids_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Raw rows and the approximate number of distinct valid ids in each file."""
    df = raw(spark, data_dir).select("src_file", parse_whole_number("NU_NOTIFIC").alias("case_id"))
    agg = df.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("case_id", rsd).cast("double").alias("distinct_ids_estimate"),
        F.count("case_id").alias("_valid"),
    )
    return agg.where(F.col("_valid") > 0).drop("_valid")


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, undated rows, rows notified after or before the file's
    year, and the longest delay from symptom onset to notification."""
    df = raw(spark, data_dir).select(
        "src_file",
        (F.lit(2000) + F.regexp_extract("src_file", r"SRAG(\d{2})", 1).try_cast("int")).alias("file_year"),
        parse_date("DT_NOTIFIC").alias("d"),
        parse_date("DT_SIN_PRI").alias("onset"),
    )
    year = F.year("d")
    return df.groupBy("src_file", "file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        count_when(F.col("d").isNull()).alias("undated"),
        count_when(year > F.col("file_year")).alias("later_year"),
        count_when(year < F.col("file_year")).alias("earlier_year"),
        F.max(days_between("d", "onset")).cast("int").alias("max_delay_days"),
    ).select("src_file", F.col("file_year").cast("int"), "rows", "undated", "later_year", "earlier_year", "max_delay_days")


LATE_ROWS_BY_FILE_SQL = f"""
WITH t AS (SELECT src_file, (2000 + TRY_CAST(regexp_extract(src_file, 'SRAG([0-9]{{2}})', 1) AS INTEGER))::INTEGER AS file_year,
  {R.date('DT_NOTIFIC')} AS d, {R.date('DT_SIN_PRI')} AS onset FROM notification_rows)
SELECT src_file, file_year, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d IS NULL)::BIGINT AS undated,
  count(*) FILTER (WHERE year(d) > file_year)::BIGINT AS later_year,
  count(*) FILTER (WHERE year(d) < file_year)::BIGINT AS earlier_year,
  max(d - onset)::INTEGER AS max_delay_days
FROM t GROUP BY ALL
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source file plus a total row (file NULL), and the raw field count."""
    df = raw(spark, data_dir)
    return df.rollup("src_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "src_file", "rows", F.lit(len(RAW_FIELDS)).cast("int").alias("columns")
    )


TABLE_SHAPE_SQL = f"""
SELECT src_file, count(*)::BIGINT AS rows, {len(RAW_FIELDS)}::INTEGER AS columns
FROM notification_rows GROUP BY ROLLUP (src_file)
"""


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` first and last rows of each file, each row once ('head' first).

    Each rank filter becomes a WindowGroupLimit, applied before the shuffle as
    well, so only ``n`` rows per file and task move, however large the file."""
    df = raw(spark, data_dir).select("src_file", "src_line", "NU_NOTIFIC", "DT_NOTIFIC")
    head = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("src_file").orderBy(F.col("src_line").asc()))
    ).where(F.col("rank") <= n)
    tail = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("src_file").orderBy(F.col("src_line").desc()))
    ).where(F.col("rank") <= n)
    tail_only = tail.join(head.select("src_file", "src_line"), ["src_file", "src_line"], "left_anti")
    cols = ["src_file", "end", F.col("rank").cast("int").alias("rank"), "src_line", "NU_NOTIFIC", "DT_NOTIFIC"]
    return head.withColumn("end", F.lit("head")).select(*cols).unionByName(
        tail_only.withColumn("end", F.lit("tail")).select(*cols)
    )


HEAD_TAIL_SQL = """
WITH r AS (SELECT src_file, src_line, NU_NOTIFIC, DT_NOTIFIC,
  row_number() OVER (PARTITION BY src_file ORDER BY src_line) AS h,
  row_number() OVER (PARTITION BY src_file ORDER BY src_line DESC) AS t FROM notification_rows)
SELECT src_file, CASE WHEN h <= 5 THEN 'head' ELSE 'tail' END AS "end",
  (CASE WHEN h <= 5 THEN h ELSE t END)::INTEGER AS rank, src_line, NU_NOTIFIC, DT_NOTIFIC
FROM r WHERE h <= 5 OR t <= 5
"""

# ---------------------------------------------------------------- profiles

CODED_FIELDS = ["CS_SEXO", "EVOLUCAO", "CLASSI_FIN", "UTI", "VACINA_COV", "VACINA", "SG_UF", "HOSPITAL"]


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw value of the coded fields, largest first."""
    return P.value_counts(raw(spark, data_dir), CODED_FIELDS)


RAW_VALUE_COUNTS_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {R.nul(c)} AS value, count(*)::BIGINT AS rows FROM notification_rows GROUP BY 2"
        for c in CODED_FIELDS
    )
    + ") ORDER BY column_name, rows DESC, value NULLS LAST"
)


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How missing values are spelled in each raw field: NULL or the exact token."""
    return P.null_token_counts(raw(spark, data_dir), list(RAW_FIELDS))


NULL_TOKEN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*)::BIGINT AS rows FROM notification_rows "
    f"WHERE {R.missing(c)} GROUP BY 2"
    for c in RAW_FIELDS
)

DECODERS = {
    "CS_SEXO": lambda: decode_text_code("CS_SEXO", SEX_LABELS, "I"),
    "EVOLUCAO": lambda: decode_number_code("EVOLUCAO", OUTCOME_LABELS, 9),
    "CLASSI_FIN": lambda: decode_number_code("CLASSI_FIN", CLASSIFICATION_LABELS, 4),
    "UTI": lambda: decode_number_code("UTI", YES_NO_LABELS, 9),
    "VACINA_COV": lambda: decode_number_code("VACINA_COV", YES_NO_LABELS, 9),
    "VACINA": lambda: decode_number_code("VACINA", YES_NO_LABELS, 9),
}


def unknown_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw codes that decode to no label, per coded field."""
    return P.unknown_code_counts(raw(spark, data_dir), {c: f() for c, f in DECODERS.items()})


def _unknown_sql() -> str:
    labels = {
        "CS_SEXO": (SEX_LABELS, "I"), "EVOLUCAO": (OUTCOME_LABELS, 9), "CLASSI_FIN": (CLASSIFICATION_LABELS, 4),
        "UTI": (YES_NO_LABELS, 9), "VACINA_COV": (YES_NO_LABELS, 9), "VACINA": (YES_NO_LABELS, 9),
    }
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*)::BIGINT AS rows FROM notification_rows "
        f"WHERE {R.nul(c)} IS NOT NULL AND {R.code_label(c, lab, d)} IS NULL GROUP BY 2"
        for c, (lab, d) in labels.items()
    )


UNKNOWN_CODE_COUNTS_SQL = _unknown_sql()


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-missing values of every raw field."""
    return P.approx_cardinality(raw(spark, data_dir), list(RAW_FIELDS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, block of ten, non-null count and inferred type of every raw field."""
    return P.column_profile(raw(spark, data_dir), list(RAW_FIELDS))


def _profile_sql() -> str:
    parts = []
    for i, c in enumerate(RAW_FIELDS):
        v = R.nul(c)
        parts.append(
            f"SELECT {i}::INTEGER AS position, {i // 10}::INTEGER AS block, '{c}' AS column_name, "
            f"count({v})::BIGINT AS non_null, CASE "
            f"WHEN count({v}) = count(*) AND count(*) > 0 AND count(*) FILTER (WHERE regexp_full_match({v}, '[+-]?[0-9]+')) = count(*) THEN 'integer' "
            f"WHEN count(*) FILTER (WHERE regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) = count({v}) THEN 'float' "
            f"ELSE 'text' END AS inferred_type FROM notification_rows"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


# ---------------------------------------------------------------- reporting delay and age


def onset_to_notification_delay(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per month of notification, over cleaned cases (first row per id) with
    both dates: how many, and the mean, approximate median, approximate 90th
    percentile and largest delay in days from symptom onset to notification.
    The delay distribution tells how far back late notifications revise
    recent counts."""
    firsts = C.clean_raw_rows(raw(spark, data_dir), keep=("DT_SIN_PRI",))
    d = firsts.select(
        month_start("notified_on").alias("month"),
        days_between("notified_on", parse_date("DT_SIN_PRI")).alias("delay"),
    ).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("delay").alias("mean_delay_days"),
        q.alias("_q"),
        F.max("delay").cast("int").alias("max_delay_days"),
    ).select(
        "month",
        "cases",
        "mean_delay_days",
        F.col("_q")[0].cast("int").alias("p50_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"),
        "max_delay_days",
    )


ONSET_TO_NOTIFICATION_DELAY_COUNTS_SQL = f"""
SELECT date_trunc('month', notified_on)::DATE AS month, count(*)::BIGINT AS cases,
  avg(notified_on - {R.date('DT_SIN_PRI')})::DOUBLE AS mean_delay_days,
  max(notified_on - {R.date('DT_SIN_PRI')})::INTEGER AS max_delay_days
FROM ({R.first_rows()}) WHERE notified_on - {R.date('DT_SIN_PRI')} IS NOT NULL GROUP BY 1
"""

# Age bands in years: (label, lowest age, highest age or None for open-ended).
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-4", 0, 4),
    ("5-19", 5, 19),
    ("20-39", 20, 39),
    ("40-59", 40, 59),
    ("60-79", 60, 79),
    ("80+", 80, None),
)


def age_years(age: str = "NU_IDADE_N", unit: str = "TP_IDADE") -> F.Column:
    """Age in whole years: the age when its unit is years (3), 0 when days (1)
    or months (2); NULL for a missing, negative or non-whole age or unit."""
    value = parse_whole_number(age)
    u = parse_whole_number(unit)
    return F.when(value >= 0, F.when(u == 3, value).when(u.isin(1, 2), F.lit(0)))


def age_band(years: F.Column) -> F.Column:
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = years >= lo if hi is None else (years >= lo) & (years <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def age_band_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases (first row per id) per month of notification and age band;
    unknown ages and undated cases form groups of their own."""
    firsts = C.clean_raw_rows(raw(spark, data_dir), keep=("NU_IDADE_N", "TP_IDADE"))
    return (
        firsts.select(month_start("notified_on").alias("month"), age_band(age_years()).alias("age_band"))
        .groupBy("month", "age_band")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def _age_band_sql() -> str:
    years = (
        f"CASE WHEN {R.whole('NU_IDADE_N')} >= 0 THEN CASE WHEN {R.whole('TP_IDADE')} = 3 THEN {R.whole('NU_IDADE_N')} "
        f"WHEN {R.whole('TP_IDADE')} IN (1, 2) THEN 0 END END"
    )
    arms = " ".join(
        f"WHEN y >= {lo}{'' if hi is None else f' AND y <= {hi}'} THEN '{label}'" for label, lo, hi in AGE_BANDS
    )
    return f"""
SELECT date_trunc('month', notified_on)::DATE AS month, CASE {arms} END AS age_band, count(*)::BIGINT AS cases
FROM (SELECT *, {years} AS y FROM ({R.first_rows()})) GROUP BY ALL
"""


AGE_BAND_MONTHLY_SQL = _age_band_sql()
