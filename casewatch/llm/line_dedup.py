"""Repeated runs of lines, found by winnowing and cut from all but their first place.

Within every window of a few consecutive lines, the line with the smallest hash
is a fingerprint.  A run of lines at least that long has the same fingerprints
wherever it stands, so only fingerprints found in two places or more can belong
to a repeated run.  These are extended to both sides: each window of lines around
one is compared with the first place that holds the same lines.  Windows that
match there overlap into whole runs, which go.  A long passage on fewer lines, one
or two, is a run and a fingerprint by itself.

Built-in Spark functions do all the work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.staging import row_key, shuffled_join
from casewatch.staging import staged

RUN_LINES = 3
LONG_LINE_WORDS = 50  # a line of so many words is a run by itself, as are two neighbours that share them


def _fingerprints(docs: DataFrame, run_lines: int, long_line_words: int) -> DataFrame:
    """A row for each fingerprint, with the lines around it that could form a run
    with it: ``near``, of ``line`` numbers and hashes.  A ``pair`` of lines has one
    fingerprint, and only itself near."""
    lines = docs.select("place", F.expr("""
        filter(
            transform(split(text, '\\n', -1), (line, i) -> struct(i AS line, xxhash64(trim(line)) AS hash, trim(line) = '' AS blank, length(line) - length(replace(line, ' ')) + 1 AS words)),
            x -> NOT x.blank
        )""").alias("lines")).select("place", "lines", F.expr("lines.hash").alias("hashes"), F.size("lines").alias("n"))
    minima = lines.withColumn("at", F.expr(f"""
        concat(
            transform(array_union(
                transform(
                    IF(n >= {run_lines}, sequence(0, n - {run_lines}), array()),
                    i -> CAST(i + array_position(slice(hashes, i + 1, {run_lines}), array_min(slice(hashes, i + 1, {run_lines}))) - 1 AS INT)
                ),
                filter(transform(lines, (x, i) -> IF(x.words >= {long_line_words}, i, -1)), i -> i >= 0)
            ), i -> struct(i AS i, false AS pair)),
            transform(
                filter(IF(n >= 2, sequence(0, n - 2), array()), i -> lines[i].words + lines[i + 1].words >= {long_line_words}),
                i -> struct(i AS i, true AS pair)
            )
        )"""))
    # Each fingerprint gets the lines near it before the rows are multiplied, so that
    # none carries its whole document.
    spots = minima.select("place", F.expr(f"""
        transform(at, a -> struct(
            a.pair AS pair,
            IF(a.pair, xxhash64(slice(hashes, a.i + 1, 2)), hashes[a.i]) AS fingerprint,
            NOT a.pair AND lines[a.i].words >= {long_line_words} AS long,
            lines[a.i].line AS line,
            transform(
                IF(a.pair, slice(lines, a.i + 1, 2), slice(lines, greatest(a.i - {run_lines - 2}, 1), least(a.i + {run_lines}, n) - greatest(a.i - {run_lines - 1}, 0))),
                x -> struct(x.line AS line, x.hash AS hash)
            ) AS near
        ))""").alias("spots"))
    # A plain explode would make Spark test for empty arrays at the scan, where it
    # would compute them anew for every line.
    return spots.select("place", F.explode_outer("spots").alias("spot")).where("spot IS NOT NULL").select("place", "spot.*")


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """Per document with repeated runs: ``row_key`` and the numbers, from 0, of the
    ``lines`` in them."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    found = staged(_fingerprints(docs.select(place.alias("place"), "text"), run_lines, long_line_words), "fingerprints")
    shared = staged(found.groupBy("fingerprint").agg(F.count("*").alias("places")).where("places > 1").select("fingerprint"), "shared")
    runs = shuffled_join(found, shared, "fingerprint").select("place", F.explode(F.expr(f"""
        concat(
            transform(
                IF(NOT pair AND size(near) >= {run_lines}, sequence(1, size(near) - {run_lines - 1}), array()),
                i -> struct(xxhash64(transform(slice(near, i, {run_lines}), x -> x.hash)) AS run, transform(slice(near, i, {run_lines}), x -> x.line) AS lines)
            ),
            IF(long, array(struct(xxhash64(fingerprint) AS run, array(line) AS lines)), array()),
            IF(pair, array(struct(fingerprint AS run, transform(near, x -> x.line) AS lines)), array())
        )""")).alias("run")).select("run.run", F.struct("place", F.col("run.lines").alias("lines")).alias("spot"))
    runs = staged(runs, "runs")
    first = staged(runs.groupBy("run").agg(F.min("spot").alias("first"), F.max("spot").alias("last")).where("first != last").select("run", "first"), "first")
    later = shuffled_join(runs, first, "run").where("spot > first").select("spot.place.row_key", F.explode("spot.lines").alias("line"))
    return later.distinct().groupBy("row_key").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without the later places of runs of at
    least ``run_lines`` lines, or of one or two lines of ``long_line_words`` words.

    Lines are compared without spaces at their ends; blank lines don't count and
    stay.  Documents come in the order of their ids, null last, and a run can
    repeat within one.  Rows alike in id and text are one document and fare alike.
    ``text`` is replaced, null stays null, and a column ``n_dropped_lines`` (replaced
    if there is one) counts what went; other columns and all rows stay."""
    gone = staged(repeated_lines(docs.select("doc_id", "text"), run_lines, long_line_words), "repeated")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    cut = shuffled_join(rows, gone, "row_key", "left").select("doc", "lines", F.when(F.col("lines").isNotNull(), F.split("doc.text", "\n", -1)).alias("parts"))
    rest = F.expr("array_join(transform(array_except(sequence(0, size(parts) - 1), lines), i -> parts[i]), '\n')")
    new = {"text": F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(rest), "n_dropped_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))}
    return cut.select(*(new.get(name, F.col("doc")[name]).alias(name) for name in dict.fromkeys([*docs.columns, "n_dropped_lines"])))
