"""From raw text rows to the typed, decoded case table.

The raw rows carry provenance (``src_file``, ``src_line``); "first received"
means earliest file name, then earliest line.  Every rule is a built-in Spark
expression, so cleaning is one projection fused into the scan's code-generated
stage; de-duplication is the only shuffle, keyed on ``case_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.codes import (
    CLASSIFICATION_LABELS,
    OUTCOME_LABELS,
    SEX_LABELS,
    YES_NO_LABELS,
    decode_number_code,
    decode_text_code,
)
from casewatch.functions.dates import parse_date
from casewatch.functions.nulls import null_rule
from casewatch.functions.numbers import parse_whole_number
from casewatch.staging import staged

CASE_COLUMNS: tuple[str, ...] = (
    "case_id",
    "notified_on",
    "sex",
    "outcome",
    "classification",
    "icu",
    "covid_vaccinated",
    "flu_vaccinated",
    "state",
)
CASE_SCHEMA = (
    "case_id BIGINT, notified_on DATE, sex STRING, outcome STRING, classification STRING, "
    "icu STRING, covid_vaccinated STRING, flu_vaccinated STRING, state STRING"
)
ORDER_COLUMNS: tuple[str, ...] = ("src_file", "src_line")
# Value columns compared when looking for corrections (everything but the key).
VALUE_COLUMNS: tuple[str, ...] = CASE_COLUMNS[1:]


# Raw field behind each case column.
SOURCE_FIELDS: dict[str, str] = {
    "case_id": "NU_NOTIFIC",
    "notified_on": "DT_NOTIFIC",
    "sex": "CS_SEXO",
    "outcome": "EVOLUCAO",
    "classification": "CLASSI_FIN",
    "icu": "UTI",
    "covid_vaccinated": "VACINA_COV",
    "flu_vaccinated": "VACINA",
    "state": "SG_UF",
}
# Case columns decoded from a short code through a code book.
CODED = ("sex", "outcome", "classification", "icu", "covid_vaccinated", "flu_vaccinated")


def _field(raw: DataFrame | None, name: str) -> Column:
    if raw is not None and name not in raw.columns:
        return F.lit(None).cast("string")
    return F.col(name)


def decoders(source: dict[str, Column]) -> dict[str, Column]:
    """Code-book decoding of the coded case columns from their raw text.

    Missing codes take their default before decoding (sex I, classification 4,
    others 9); unknown codes decode to NULL."""
    return {
        "sex": decode_text_code(source["sex"], SEX_LABELS, default="I"),
        "outcome": decode_number_code(source["outcome"], OUTCOME_LABELS, default=9),
        "classification": decode_number_code(source["classification"], CLASSIFICATION_LABELS, default=4),
        "icu": decode_number_code(source["icu"], YES_NO_LABELS, default=9),
        "covid_vaccinated": decode_number_code(source["covid_vaccinated"], YES_NO_LABELS, default=9),
        "flu_vaccinated": decode_number_code(source["flu_vaccinated"], YES_NO_LABELS, default=9),
    }


def case_columns(raw: DataFrame | None = None) -> dict[str, Column]:
    """Column spec of the case table: target name -> expression over raw text
    fields.  A raw field absent from ``raw`` (e.g. the COVID vaccine field of
    older extracts) is read as NULL."""
    source = {name: _field(raw, f) for name, f in SOURCE_FIELDS.items()}
    return {
        "case_id": parse_whole_number(source["case_id"]),
        "notified_on": parse_date(source["notified_on"]),
        **decoders(source),
        "state": null_rule(source["state"]),
    }


def clean_columns(raw: DataFrame, keep: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Project raw rows to case columns, keeping ``keep`` columns (provenance by
    default).  Rows are not filtered: ``case_id`` is NULL where the id is invalid."""
    spec = case_columns(raw)
    return raw.select(*[F.col(k) for k in keep], *[expr.alias(name) for name, expr in spec.items()])


def valid_rows(raw: DataFrame, keep: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Cleaned rows that have a usable id (repeats kept)."""
    return clean_columns(raw, keep).where(F.col("case_id").isNotNull())


def first_per_key(df: DataFrame, key: str = "case_id", order: tuple[str, ...] = ORDER_COLUMNS, last: bool = False) -> DataFrame:
    """Keep the first (or ``last``) row per key in ``order``.

    ``row_number() == 1`` lets Catalyst insert a partial WindowGroupLimit before
    the shuffle, so each map task forwards at most one row per key: a key that
    holds a large share of the rows cannot swamp a single reducer."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() if last else F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_raw_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, decoded case rows, one per valid notification id, the first received.

    ``keep`` names extra raw columns to carry from the kept row.  The id and
    date are parsed before the de-duplication shuffle (they are needed for it,
    and a date is smaller than its text); the codes cross the shuffle as their
    short raw text and are decoded to labels only for the surviving rows."""
    extra = tuple(c for c in keep if c not in ORDER_COLUMNS)
    prepared = prepare_rows(raw, extra).where(F.col("case_id").isNotNull())
    return decode_prepared(first_per_key(prepared), extra)


def prepare_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Provenance, parsed id and date, raw code text and state: the compact
    form rows take through shuffles and staging before decoding."""
    source = {name: _field(raw, f) for name, f in SOURCE_FIELDS.items()}
    return raw.select(
        *ORDER_COLUMNS,
        parse_whole_number(source["case_id"]).alias("case_id"),
        parse_date(source["notified_on"]).alias("notified_on"),
        *[source[c].alias(f"_raw_{c}") for c in CODED],
        null_rule(source["state"]).alias("state"),
        *extra,
    )


def decode_prepared(prepared: DataFrame, extra: tuple[str, ...] = (), keep_order: bool = False) -> DataFrame:
    """Case columns from prepared rows (codes decoded to labels)."""
    decoded = decoders({c: F.col(f"_raw_{c}") for c in CODED})
    order = ORDER_COLUMNS if keep_order else ()
    return prepared.select(
        *order, "case_id", "notified_on", *[decoded[c].alias(c) for c in CODED], "state", *extra
    )


def dedupe_first(raw: DataFrame) -> DataFrame:
    """For each valid id, the provenance of its first raw row."""
    ids = raw.select(*ORDER_COLUMNS, parse_whole_number("NU_NOTIFIC").alias("case_id")).where(
        F.col("case_id").isNotNull()
    )
    return first_per_key(ids).select("case_id", *ORDER_COLUMNS)


def repeated_firsts(rows: DataFrame) -> DataFrame:
    """For each id with several rows: ``case_id`` and its first row, as a struct.

    Each task reduces an id to one row before the shuffle.  The result is written
    and read back: adaptive execution splits a hot id's rows across tasks only
    where neither side of a join is still to be aggregated."""
    rest = [c for c in rows.columns if c not in ("case_id", *ORDER_COLUMNS)]
    firsts = rows.groupBy("case_id").agg(F.min(F.struct(*ORDER_COLUMNS, *rest)).alias("first"), F.count(F.lit(1)).alias("n"))
    return staged(firsts.where("n > 1").select("case_id", "first"), "first-rows")


def _later_rows(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Rows that are not the first of their id, with that row as ``first``."""
    is_later = (F.col("src_file") != F.col("first.src_file")) | (F.col("src_line") != F.col("first.src_line"))
    return rows.join(firsts, "case_id").where(is_later)


def quarantine_rows(raw: DataFrame, keep_raw_fields: bool = False) -> DataFrame:
    """Raw rows that cleaning does not keep, with the reason.

    ``missing_id``: NU_NOTIFIC is missing; ``invalid_id``: present but not a whole
    number; ``duplicate``: an earlier row has the same id (the kept row is named).

    First rows are found on compact columns (provenance and id), and only those
    of repeated ids are joined.  With ``keep_raw_fields`` rejected rows carry
    their raw fields."""
    fields = [c for c in raw.columns if c not in ORDER_COLUMNS] if keep_raw_fields else []
    tagged = raw.select(
        *ORDER_COLUMNS,
        null_rule("NU_NOTIFIC").isNull().alias("_missing"),
        parse_whole_number("NU_NOTIFIC").alias("case_id"),
        *fields,
    )
    bad = tagged.where(F.col("case_id").isNull()).select(
        *ORDER_COLUMNS,
        F.when(F.col("_missing"), "missing_id").otherwise("invalid_id").alias("reason"),
        F.lit(None).cast("bigint").alias("case_id"),
        F.lit(None).cast("string").alias("kept_src_file"),
        F.lit(None).cast("bigint").alias("kept_src_line"),
        *fields,
    )
    valid = tagged.where(F.col("case_id").isNotNull())
    later = _later_rows(valid, repeated_firsts(valid.select("case_id", *ORDER_COLUMNS))).select(
        *ORDER_COLUMNS,
        F.lit("duplicate").alias("reason"),
        "case_id",
        F.col("first.src_file").alias("kept_src_file"),
        F.col("first.src_line").alias("kept_src_line"),
        *fields,
    )
    return bad.unionByName(later)


def ignored_corrections(raw: DataFrame) -> DataFrame:
    """Later rows of an id whose cleaned values differ from the kept first row.

    ``changed`` lists the differing columns in table order (two NULLs are
    equal).  Both sides travel through the shuffles in compact form and are
    decoded after the join."""
    prepared = prepare_rows(raw).where(F.col("case_id").isNotNull())
    joined = _later_rows(prepared, repeated_firsts(prepared))
    mine = decoders({c: F.col(f"_raw_{c}") for c in CODED})
    kept = decoders({c: F.col(f"first._raw_{c}") for c in CODED})
    pairs = {c: (mine[c], kept[c]) for c in CODED}
    pairs["notified_on"] = (F.col("notified_on"), F.col("first.notified_on"))
    pairs["state"] = (F.col("state"), F.col("first.state"))
    changed = F.filter(
        F.array(*[F.when(~pairs[c][0].eqNullSafe(pairs[c][1]), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        joined.select("case_id", *[F.col(f"first.{c}").alias(f"kept_{c}") for c in ORDER_COLUMNS], *ORDER_COLUMNS, changed.alias("changed"))
        .where(F.size("changed") > 0)
    )
