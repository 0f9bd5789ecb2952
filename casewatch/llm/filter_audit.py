"""What filters do in every order: how many documents each removes, and how many
of those another filter would have removed anyway.

A document is known by the set of filters it fails.  In lexicographic order, all
orders that begin with the same filters are neighbours, so a set's documents go
at a given step over a few ranges of ranks.  Their number is added where a range
begins and taken off where it ends; running sums over the ranks then give every
order's count without working through the orders."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.staging import shuffled_join
from casewatch.staging import staged

_MEASURES = ("documents", "good", "toxic")


def document_failures(docs: DataFrame, failures: Sequence[Column], labels: DataFrame, part: str = "source", text: str = "text") -> DataFrame:
    """Numbers of documents by part and by the set of filters that they fail.

    ``failures`` has a condition on column ``text`` for each filter; null is no
    failure.  One more filter, the last, fails documents whose text an earlier
    ``doc_id`` has (of rows alike in both, one is the first; null ids come last).
    Returns ``part`` (null as an empty string), ``failed`` (a bit for each filter),
    and how many ``documents`` there are and how many of them ``labels`` calls
    ``good`` or ``toxic``.  A null text counts as empty.

    Copies fail the same conditions, so only the first of each text has to be found
    and moved to the set without that bit: a group of copies of any size is
    reduced before it is shuffled."""
    copied = 1 << len(failures)
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures)]
    marks = texts.select("doc_id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), sum(bits, F.lit(0)).alias("failed"))
    flags = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    marks = staged(shuffled_join(marks, flags, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    rest = ("part", "failed", "good", "toxic")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *rest)).alias("first")
    firsts = marks.groupBy("digest").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in rest))
    moved = F.explode(F.array(F.struct(F.col("failed"), F.lit(1).alias("n")), F.struct((F.col("failed") + copied).alias("failed"), F.lit(-1).alias("n"))))
    changes = firsts.select("part", "good", "toxic", moved.alias("moved")).select("part", "moved.*", "good", "toxic")
    all_rows = marks.select("part", (F.col("failed") + copied).alias("failed"), F.lit(1).alias("n"), "good", "toxic")
    sums = (F.sum("n").alias("documents"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))
    return staged(all_rows.union(changes).groupBy("part", "failed").agg(*sums).where("documents > 0"), "failure-counts")


def removal_ranges(n_filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(failed, step, low, high): documents with this set of failed filters are
    removed at this step (from 1) by the orders ranked from low up to high."""

    def after(passed: tuple[int, ...], rank: int) -> Iterator[tuple[int, int, int, int]]:
        left = [f for f in range(n_filters) if f not in passed]
        span = factorial(len(left) - 1)
        for i, current in enumerate(left):
            low = rank + i * span
            others = [f for f in left if f != current]
            for failed in range(1 << len(others)):
                mask = sum(1 << f for k, f in enumerate(others) if failed >> k & 1)
                yield mask | 1 << current, len(passed) + 1, low, low + span
            if others:
                yield from after((*passed, current), low)

    return after((), 0)


def audit(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Per part, order of ``filters`` and step in that order, what its filter does.

    ``counts`` comes from ``document_failures``.  ``kept`` documents are left after
    the step and ``removed`` ones go there, ``good_lost`` and ``toxic_lost`` of them
    labelled so.  ``redundant`` ones fail the filter too but went earlier;
    ``unique_fails`` fail no other.  ``shapley`` sums what the filter removes over
    all orders.  Every part has a row for each order and step, zeros included."""
    spark, n = counts.sparkSession, len(filters)
    n_orders = factorial(n)
    ranges = spark.createDataFrame(list(removal_ranges(n)), "failed int, step int, low int, high int")
    orders = [(rank, step + 1, "".join(filters[f] for f in order), order[step]) for rank, order in enumerate(permutations(range(n))) for step in range(n)]
    orders = spark.createDataFrame(orders, "rank int, step int, filter_order string, filter int")

    ends = F.explode(F.array(*(F.struct(F.col(end).alias("rank"), F.lit(sign).alias("sign")) for end, sign in (("low", 1), ("high", -1))))).alias("end")
    changes = counts.join(F.broadcast(ranges), "failed").select("part", "step", ends, *_MEASURES)
    changes = changes.select("part", "step", "end.rank", *((F.col("end.sign") * F.col(m)).alias(m) for m in _MEASURES))
    steps = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")
    parts = counts.select("part").distinct()
    nothing = parts.select("part", steps).select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(n_orders - 1))).alias("rank"), *(F.lit(0).alias(m) for m in _MEASURES))
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.union(nothing).groupBy("part", "step", "rank").agg(*(F.sum(m).alias(m) for m in _MEASURES))
    removed = removed.select("part", "step", "rank", *(F.sum(m).over(so_far).alias(m) for m in _MEASURES)).where(F.col("rank") < n_orders)

    fails = [F.sum(F.when(F.col("failed").bitwiseAND(1 << f) != 0, F.col("documents")).otherwise(0)) for f in range(n)]
    alone = [F.sum(F.when(F.col("failed") == 1 << f, F.col("documents")).otherwise(0)) for f in range(n)]
    totals = counts.groupBy("part").agg(F.sum("documents").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    rows = removed.join(F.broadcast(orders), ["rank", "step"]).join(totals, "part")
    earlier = Window.partitionBy("part", "rank").orderBy("step")
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("documents").over(earlier)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("fails")[F.col("filter")] - F.col("documents")).alias("redundant"),
        F.col("alone")[F.col("filter")].alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
