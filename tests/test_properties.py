import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewatch.operators.cleaning import clean_raw_rows, ignored_corrections, quarantine_rows
from casewatch.plans import rules_sql as R
from casewatch.sources.tables import RAW_FIELDS
from tests.oracle import rows_of

# Made-up raw field values mixing valid, padded, junk and null-token spellings.
IDS = st.sampled_from(["1", "2", "007", "7.0", "7.5", "x3", "", "NA", None, "10", "0010", "-4", "+5", "1e3", " 8"])
DATES = st.sampled_from(
    ["2024-01-05", "2024-02-30", "05/01/2024", "2024-01-05 00:00:00", "2024-01-05 25:00:00",
     "20240105", "00/00/0000", "", None, "null", "2023-12-31"]
)
CODES = st.sampled_from(["1", "2", "2.0", "02", "3", "9", "7", "abc", "", "NA", None, "0", " 1", "1.5"])
SEXES = st.sampled_from(["M", "F", "I", "m", " F", "", None, "X", "nan"])
STATES = st.sampled_from(["SP", "sp", "RJ", "", "NULL", None])
FILES = st.sampled_from(["SRAG19.csv", "SRAG20.csv", "SRAG21.csv"])

ROW = st.fixed_dictionaries(
    {
        "src_file": FILES, "NU_NOTIFIC": IDS, "DT_NOTIFIC": DATES, "CS_SEXO": SEXES, "EVOLUCAO": CODES,
        "CLASSI_FIN": CODES, "UTI": CODES, "VACINA_COV": CODES, "VACINA": CODES, "SG_UF": STATES,
    }
)


def _frame(spark, rows):
    records = []
    for i, r in enumerate(rows):
        rec = {c: None for c in RAW_FIELDS}
        rec.update(r)
        records.append((rec["src_file"], i + 2, *[rec[c] for c in RAW_FIELDS]))
    ddl = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
    return spark.createDataFrame(records, ddl), records, ["src_file", "src_line", *RAW_FIELDS]


def _duck(records, cols, sql):
    import pandas as pd

    con = duckdb.connect()
    con.register("notification_rows", pd.DataFrame(records, columns=cols).astype({"src_line": "int64"}))
    return con.execute(sql).fetchall()


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=25))
def test_cleaning_matches_duckdb_rules(spark, rows):
    df, records, cols = _frame(spark, rows)
    got = sorted(rows_of(clean_raw_rows(df)), key=str)
    expected = _duck(records, cols, f"SELECT {R.CASE_COLS} FROM ({R.first_rows()})")
    assert got == sorted(expected, key=str)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_kept_plus_quarantined_equals_all_and_partitioning_does_not_matter(spark, rows):
    df, records, _ = _frame(spark, rows)
    kept = clean_raw_rows(df).count()
    rejected = quarantine_rows(df).count()
    assert kept + rejected == len(records)
    shuffled = df.repartition(5)
    assert sorted(rows_of(clean_raw_rows(shuffled)), key=str) == sorted(rows_of(clean_raw_rows(df)), key=str)
    assert sorted(rows_of(ignored_corrections(shuffled)), key=str) == sorted(rows_of(ignored_corrections(df)), key=str)
