"""The cleaning rules written as DuckDB SQL expressions.

They state, independently of the Spark code, what the raw-row jobs compute;
the ``*_SQL`` constants of the plan modules are built from them and the tests
run those constants in DuckDB against the Spark results."""

from __future__ import annotations

from casewatch.functions.nulls import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nul(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def num(x: str) -> str:
    n = nul(x)
    return f"(CASE WHEN regexp_full_match({n}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({n} AS DECIMAL(38,10)) END)"


def whole(x: str) -> str:
    d = num(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def date(x: str) -> str:
    n = nul(x)
    return (
        f"(CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({n}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({n}, '%Y-%m-%d %H:%M:%S')::DATE "
        f"WHEN regexp_full_match({n}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({n}, '%d/%m/%Y')::DATE END)"
    )


def code_label(x: str, labels: dict, default) -> str:
    v = f"coalesce({nul(x)}, '{default}')"
    if isinstance(next(iter(labels)), str):
        arms = " ".join(f"WHEN {v} = '{k}' THEN '{lab}'" for k, lab in labels.items())
    else:
        d = num(v)
        arms = " ".join(f"WHEN {d} = {k} THEN '{lab}'" for k, lab in labels.items())
    return f"(CASE {arms} END)"


def cleaned_select(source: str = "notification_rows") -> str:
    """SELECT of every raw row with the case columns computed (no filtering)."""
    from casewatch.functions.codes import CLASSIFICATION_LABELS, OUTCOME_LABELS, SEX_LABELS, YES_NO_LABELS

    return f"""SELECT *, {whole('NU_NOTIFIC')} AS case_id, {date('DT_NOTIFIC')} AS notified_on,
  {code_label('CS_SEXO', SEX_LABELS, 'I')} AS sex,
  {code_label('EVOLUCAO', OUTCOME_LABELS, 9)} AS outcome,
  {code_label('CLASSI_FIN', CLASSIFICATION_LABELS, 4)} AS classification,
  {code_label('UTI', YES_NO_LABELS, 9)} AS icu,
  {code_label('VACINA_COV', YES_NO_LABELS, 9)} AS covid_vaccinated,
  {code_label('VACINA', YES_NO_LABELS, 9)} AS flu_vaccinated,
  {nul('SG_UF')} AS state
FROM {source}"""


CASE_COLS = "case_id, notified_on, sex, outcome, classification, icu, covid_vaccinated, flu_vaccinated, state"


def first_rows(source: str = "notification_rows") -> str:
    """Cleaned first row per valid id, all columns kept."""
    return f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY src_file, src_line) AS _rn
  FROM ({cleaned_select(source)}) WHERE case_id IS NOT NULL) WHERE _rn = 1"""
