"""Code books of the notification extract and their decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.nulls import _col, null_rule
from casewatch.functions.numbers import parse_number

# Sex codes (matched as text, case-sensitive) and their labels.
SEX_LABELS: dict[str, str] = {"M": "Masculino", "F": "Feminino", "I": "Ignorado"}

# Outcome codes: cure, death, death from other causes, unknown.
OUTCOME_LABELS: dict[int, str] = {1: "Cura", 2: "Óbito", 3: "Óbito por outras causas", 9: "Ignorado"}

# Final classification codes: influenza, other respiratory virus, other agent, unspecified, COVID-19.
CLASSIFICATION_LABELS: dict[int, str] = {
    1: "SRAG por Influenza",
    2: "SRAG por outro vírus respiratório",
    3: "SRAG por outro agente etiológico",
    4: "SRAG não especificado",
    5: "SRAG por COVID-19",
}

# Yes / no / unknown codes used by the ICU and vaccine fields.
YES_NO_LABELS: dict[int, str] = {1: "Sim", 2: "Não", 9: "Ignorado"}


def decode_text_code(c: str | Column, labels: dict[str, str], default: str | None = None) -> Column:
    """Label of a text code after the null rule; a missing code takes ``default`` first.
    Unknown codes decode to NULL."""
    code = null_rule(c)
    if default is not None:
        code = F.coalesce(code, F.lit(default))
    out = None
    for key, label in labels.items():
        out = F.when(code == key, label) if out is None else out.when(code == key, label)
    return out


def decode_number_code(c: str | Column, labels: dict[int, str], default: int | None = None) -> Column:
    """Label of a numeric code ('2', '2.0' and '02' are all 2) after the null rule;
    a missing code takes ``default`` first.  Unknown codes and junk decode to NULL."""
    code = null_rule(c)
    if default is not None:
        code = F.coalesce(code, F.lit(str(default)))
    # Fast path: codes written canonically ('1', '2', ...) decode by a literal
    # map lookup; other spellings ('2.0', '02') take the numeric rule.
    canonical = F.create_map(*[x for key, label in labels.items() for x in (F.lit(str(key)), F.lit(label))])
    value = parse_number(code)
    by_value = None
    for key, label in labels.items():
        by_value = F.when(value == key, label) if by_value is None else by_value.when(value == key, label)
    return F.coalesce(F.try_element_at(canonical, code), by_value)


def code_equals(c: str | Column, number: int) -> Column:
    """True when the field, read by the null and number rules, equals ``number``
    (never NULL)."""
    return F.coalesce(parse_number(_col(c)) == number, F.lit(False))


def case_flag(c: str | Column, value: str) -> Column:
    """1 when the label equals ``value``, else 0 (NULL gives 0)."""
    return F.when(_col(c) == value, 1).otherwise(0)
