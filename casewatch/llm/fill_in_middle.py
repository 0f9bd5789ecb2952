"""Fill-in-the-middle examples: a text cut in three, with its middle moved last.

The cuts and the order of the parts are drawn from a hash of the document's key,
so a rerun gives the same examples.  A text is a sequence of units, such as
characters.  With their number known, a row's own pattern of counted possessive
groups captures prefix, middle and suffix in one match, and its replacement puts
them in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY_CHARACTER = "(?s:.)"  # a code point
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # of texts that stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others
_BLOCK = 1000  # units counted at once

# How the parts follow each other in each form: prefix, middle and suffix are $1, $2 and $3.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def count_units(text: Column, unit: str = ANY_CHARACTER) -> Column:
    """The number of units in ``text``.  Whole blocks are counted first, then what
    they leave, so that a long text needs no list of all its units."""
    block = F.lit(f"(?:{unit}){{{_BLOCK}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return (F.regexp_count(text, block) * _BLOCK + F.regexp_count(rest, F.lit(unit))).cast("long")


def _draw(key: Column, seed: int, i: int) -> Column:
    """The ``i``-th number below 2 ** 32 drawn for a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, into: str, text: str = "text", key: str = "doc_id", unit: str = ANY_CHARACTER, seed: int = 1) -> DataFrame:
    """``docs`` with a column ``into``: ``n_units``, ``form`` ('psm', 'spm' or
    'plain'), ``prefix_units``, ``middle_units`` and ``output``.

    ``unit`` is a pattern that matches a text from end to end when repeated.  Empty
    texts and texts that hold a part marker stay plain, as do a tenth of the others;
    their unit counts are null.  A null text counts as empty, and a null key draws
    like an empty one.  Rows with the same key get the same draws."""
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != into))
    draws = F.array(*(_draw(F.col(key), seed, i) for i in range(4)))
    rows = docs.select(kept.alias("doc"), F.coalesce(text, F.lit("")).alias("text"), draws.alias("draw"))
    rows = rows.withColumn("n", count_units(F.col("text"), unit))
    cuts = F.array_sort(F.array(*(F.col("draw")[i] % (F.col("n") + 1) for i in range(2))))
    marked = F.greatest(*(F.instr("text", marker) for marker in (PREFIX, SUFFIX, MIDDLE))) > 0
    plain = (F.col("text") == "") | marked | (F.col("draw")[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("draw")[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.select("doc", "text", "n", cuts.alias("cuts"), form.alias("form"))
    cut = F.col("form") != "plain"
    prefix, middle = F.when(cut, F.col("cuts")[0]), F.when(cut, F.col("cuts")[1] - F.col("cuts")[0])
    parts = F.format_string(rf"(?s)\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*+)", prefix, middle)
    order = F.when(F.col("form") == "psm", FORMS["psm"]).otherwise(FORMS["spm"])
    output = F.when(cut, F.regexp_replace("text", parts, order)).otherwise(F.col("text"))
    example = F.struct(F.col("n").alias("n_units"), "form", prefix.alias("prefix_units"), middle.alias("middle_units"), output.alias("output"))
    return rows.select("doc.*", example.alias(into))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    psm = F.regexp_replace(output, F.lit(rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
