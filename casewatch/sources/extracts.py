"""Scanning a folder of landed extract files.

Files are ';'-separated Latin-1 text with a header line; double quotes enclose
fields and '""' is a quote inside.  Headers differ between files (columns
added, dropped or moved), so fields bind to columns by each file's own
header, never by position.

One text scan reads every ``*.csv`` of the folder (not sub-folders) with an
explicit schema.  Lines keep their file name, and their exact line number
comes from per-split line counts: ``monotonically_increasing_id`` numbers the
lines of each input split in order, and a tiny aggregate (one row per split)
turns split offsets into line numbers.  The only data that reaches the
driver is the distinct headers, however many files there are.  Lines with more
fields than the header are skipped and counted; short lines get NULL trailing
fields.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.sources.tables import RAW_FIELDS

SEP = ";"
ENCODING = "ISO-8859-1"
ID_COLUMN = "NU_NOTIFIC"
# Quote-aware field count: drop quoted sections, then count separators.  The
# unrolled form repeats a character class instead of an alternation, so long
# quoted notes do not deepen the regex engine's recursion.
_QUOTED = r'"[^"]*(?:""[^"]*)*"'


@dataclass
class NumberedLines:
    lines: DataFrame  # file_name, line_no, line, _layout (hash of the file's header names)
    splits: DataFrame  # file_name, _block, _first, _before, _first_line, _layout (cached, one row per split)

    @property
    def files(self) -> DataFrame:
        """One row per file: ``file_name``, ``_layout`` and the header's ``names``."""
        return self.splits.where(F.col("_block") == 0).select("file_name", "_layout", split_header(F.col("_first_line")).alias("names"))

    @cached_property
    def layouts(self) -> dict[int, list[str]]:
        """The distinct headers, by their hash: all that the driver sees of the files."""
        return {row["_layout"]: list(row["names"]) for row in self.files.select("_layout", "names").distinct().collect()}

    def columns(self, known: Iterable[str] = ()) -> tuple[str, ...]:
        """Every column of any header, the ``known`` ones first."""
        return (*known, *sorted({name for names in self.layouts.values() for name in names} - set(known)))

    def require(self, columns: Iterable[str]) -> None:
        """Raise ``ValueError`` naming the first file (by name) that lacks a column."""
        lacking = {layout: [c for c in columns if c not in names] for layout, names in self.layouts.items()}
        lacking = {layout: missing for layout, missing in lacking.items() if missing}
        if lacking:
            first = self.files.where(F.col("_layout").isin(list(lacking))).agg(F.min(F.struct("file_name", "_layout"))).first()[0]
            raise ValueError(f"extract file {first[0]} has no {', '.join(lacking[first[1]])} column")


def read_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> NumberedLines:
    """(file_name, line_no, line) for every line of every matching file."""
    text = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .option("lineSep", "\n")
        .text(folder)
    )
    return number_lines(tag_text(text))


def stream_lines(spark: SparkSession, folder: str, max_files: int | None = None, glob: str = "*.csv") -> DataFrame:
    """Tagged lines of the folder's files as they land, each file once."""
    reader = spark.readStream.format("text").option("pathGlobFilter", glob).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return tag_text(reader.load(folder))


def tag_text(text: DataFrame) -> DataFrame:
    """Text-source rows with their file name and split offset (works on
    streaming sources too)."""
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )


def number_lines(tagged: DataFrame) -> NumberedLines:
    """1-based line numbers for tagged text rows, bytes decoded as Latin-1.

    ``monotonically_increasing_id`` numbers each split's lines in order; a
    per-split aggregate (first id, line count, first line) turns split
    offsets into line numbers and yields every file's header."""
    t = tagged.select(
        "file_name",
        "_block",
        F.monotonically_increasing_id().alias("_rid"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line"),
    ).withColumn("line", F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line")))
    splits = t.groupBy("file_name", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min_by("line", "_rid").alias("_first_line")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        "_first_line",
        F.xxhash64(split_header(F.first("_first_line").over(Window.partitionBy("file_name").orderBy("_block")))).alias("_layout"),
    ).cache()
    lines = t.join(splits.drop("_first_line"), ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "line", "_layout"
    )
    return NumberedLines(lines, splits)


def field_count(line: Column) -> Column:
    """Number of ';'-separated fields, quotes respected."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, ""), SEP, -1))


def split_header(line: Column) -> Column:
    """The names in a header line, which may be quoted like data."""
    names = F.split(line, SEP + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(names, lambda name: F.regexp_replace(F.regexp_replace(name, r'^"|"$', ""), '""', '"'))


@dataclass
class ExtractScan:
    rows: DataFrame  # kept data lines: file_name, line_no, raw columns
    report: DataFrame  # per file: header_columns, data_lines, kept_rows, skipped_long
    files: DataFrame  # per file: file_name, names (of its header)
    flagged: DataFrame  # every data line with ``too_long`` (for single-pass staging)
    splits: DataFrame | None = None  # cached per-split table; ``release`` frees it

    def release(self) -> None:
        """Free the cached per-split table once the scan's outputs are written."""
        if self.splits is not None:
            self.splits.unpersist()


def bind_fields(lines: DataFrame, layouts: dict[int, list[str]], columns: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """Parse data lines and bind fields by header name.  Returns the bound rows
    (with ``_fields`` and ``_width``) and a column marking over-long lines."""
    variants = list(layouts.values())
    width = max((len(v) for v in variants), default=1)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    vid = F.lit(None).cast("int")
    for i, layout in enumerate(layouts):
        vid = F.when(F.col("_layout") == layout, i).otherwise(vid)
    parsed = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        vid.alias("_variant"),
        field_count(F.col("line")).alias("_nf"),
        F.from_csv("line", schema, {"sep": SEP, "quote": '"', "escape": '"', "lineSep": "\n", "mode": "PERMISSIVE"}).alias("_f"),
    )

    def bound(name: str) -> Column:
        expr = None
        for i, v in enumerate(variants):
            if name in v:
                value = F.col("_f")[f"c{v.index(name)}"]
                expr = F.when(F.col("_variant") == i, value) if expr is None else expr.when(F.col("_variant") == i, value)
        return F.nullif(expr, F.lit("")) if expr is not None else F.lit(None).cast("string")

    widths = None
    for i, v in enumerate(variants):
        widths = F.when(F.col("_variant") == i, len(v)) if widths is None else widths.when(F.col("_variant") == i, len(v))
    widths = widths if widths is not None else F.lit(0)
    out = parsed.select("file_name", "line_no", "_nf", widths.alias("_width"), *[bound(c).alias(c) for c in columns])
    return out, F.col("_nf") > F.col("_width")


def scan_extract_folder(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...] = RAW_FIELDS,
    required: tuple[str, ...] = (ID_COLUMN,),
    glob: str = "*.csv",
) -> ExtractScan:
    """Read the folder into one table of text fields with provenance.

    Raises ``ValueError`` naming the first file whose header lacks a required
    column.  ``report`` gives, per file, its header width, data lines, rows
    kept and over-long lines skipped."""
    numbered = read_lines(spark, folder, glob)
    numbered.require(required)
    return scan_lines(numbered, columns)


def scan_lines(numbered: NumberedLines, columns: tuple[str, ...] = RAW_FIELDS) -> ExtractScan:
    """Bind numbered lines to ``columns``."""
    bound, too_long = bind_fields(numbered.lines, numbered.layouts, columns)
    rows = bound.where(~too_long).select("file_name", "line_no", *columns)
    per_file = bound.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count(F.when(too_long, 1)).alias("skipped_long")
    )
    flagged = bound.select("file_name", "line_no", *columns, too_long.alias("too_long"))
    files = numbered.files.select("file_name", "names")
    report = files.join(per_file, "file_name", "left").select(
        "file_name",
        F.size("names").alias("header_columns"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("skipped_long", F.lit(0))).alias("kept_rows"),
        F.coalesce("skipped_long", F.lit(0)).alias("skipped_long"),
    )
    return ExtractScan(rows, report, files, flagged, numbered.splits)


def as_raw_rows(scan_rows: DataFrame) -> DataFrame:
    """Scanned rows with the provenance names the cleaning step expects."""
    return scan_rows.withColumnRenamed("file_name", "src_file").withColumnRenamed("line_no", "src_line")
