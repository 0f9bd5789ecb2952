"""Passages that stand in the corpus more than once, by sparse suffix arrays.

Of all suffixes of all texts, those are retained that begin where a run of ten
words hashes lowest among sixteen consecutive ones.  The text itself selects
these places, so a repeated passage has them at the same words everywhere.  A run
of 50 words holds one such place followed by 35 words, its head.

The retained suffixes are sorted across the cluster by their heads, then by the
words around these, and each is compared with its neighbours.  Where the words
around agree as well, the match extends over all of them.  Where only heads agree,
the text may agree further on either side, with a different suffix for each length;
there the suffixes that begin up to fifteen words earlier are sorted and compared
by all of their 50 words.  So a passage is found in whatever surroundings its parts
stand elsewhere.  Sorting includes the document, which splits a passage that stands
in very many."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm import texts as tx
from casewatch.llm.staging import row_key, shuffled_join
from casewatch.staging import staged

PASSAGE_WORDS = 50
SLICE_BYTES = 4 << 20  # of text worked on at once
_WINDOW = 16  # places of which one is selected
_GRAM_WORDS = 10
_HEAD_WORDS = PASSAGE_WORDS - _WINDOW + 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

# A suffix: hashes of its head and of the words around, its document, and the words compared.
_SUFFIX = pa.schema([("head", pa.int64()), ("around", pa.int64()), ("doc_id", pa.int64()), ("row_key", pa.int64()), ("place", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_SUFFIX_COLUMNS = "head long, around long, doc_id long, row_key long, place int, start int, end int"

# What comparing neighbours says of a suffix.
_LATER = 1  # equal to the one before it, which is of the document source
_FIRST, _LAST = 2, 3  # of its partition; whether the first is later shows only beside the last one before
_HEAD_ONLY = 4  # the first of its kind, beside one with the same head and other words around


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``_WINDOW`` consecutive values."""
    width = 1
    while width < _WINDOW:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def _places(words: tx.Words, hashes: np.ndarray) -> np.ndarray:
    """The selected words that have a whole head after them."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    grams = tx.hash_runs(hashes, _GRAM_WORDS)
    least = _sliding(grams, np.minimum)
    edge = np.zeros(_WINDOW - 1, np.uint64)
    chosen = grams == _sliding(np.concatenate([edge, least, edge]), np.maximum)
    at = np.flatnonzero(chosen)
    at = at[at + _HEAD_WORDS <= len(words)]
    text = words.text
    return at[text[at] == text[at + _HEAD_WORDS - 1]]


def _runs_at(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each of some places on."""
    runs = np.zeros(len(at), np.uint64)
    for k in range(n):
        runs = runs * _SPREAD + hashes[at + k]
    return tx.mix(runs).view(np.int64)


def _hashed(texts: pa.Array) -> tuple[tx.Words, np.ndarray]:
    data, offsets = tx.raw_bytes(texts)
    words = tx.find_words(data, offsets)
    return words, tx.hash_spans(data, words.start, words.end)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with their texts, nulls as empty ones."""
    for batch in batches:
        done = 0
        for part in tx.slices(batch["text"], SLICE_BYTES):
            yield batch.slice(done, len(part)), part
            done += len(part)


def _suffixes(rows: pa.RecordBatch, text: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """``columns`` are those of the schema but for the document, which ``text`` numbers."""
    head, around, *places = columns
    text = pa.array(text)
    return pa.RecordBatch.from_arrays([pa.array(head), pa.array(around), rows["doc_id"].take(text), rows["row_key"].take(text), *(pa.array(p, pa.int32()) for p in places)], schema=_SUFFIX)


def _retained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes at selected places, with up to 15 words before and after the head."""
    for rows, texts in _parts(batches):
        words, hashes = _hashed(texts)
        at = _places(words, hashes)
        text = words.text[at]
        low, high = np.maximum(at - _WINDOW + 1, words.first[text]), np.minimum(at + PASSAGE_WORDS, words.first[text + 1])
        whole = high - low >= PASSAGE_WORDS
        at, text, low, high = at[whole], text[whole], low[whole], high[whole]
        around = np.zeros(len(at), np.uint64)
        for k in [*range(1 - _WINDOW, 0), *range(_HEAD_WORDS, PASSAGE_WORDS)]:
            inside = (at + k >= low) & (at + k < high)
            around = around * _SPREAD + np.where(inside, hashes[np.where(inside, at + k, 0)], np.uint64(0))
        first = words.first[text]
        yield _suffixes(rows, text, [_runs_at(hashes, at, _HEAD_WORDS), tx.mix(around).view(np.int64), at - first, low - first, high - first])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes that hold the heads at ``places`` within their first 50 words."""
    for rows, texts in _parts(batches):
        words, hashes = _hashed(texts)
        places = rows["places"]
        text = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy())
        at = words.first[text] + places.flatten().to_numpy()
        start = np.unique(at[:, None] - np.arange(_WINDOW))
        start = start[(start >= 0) & (start + PASSAGE_WORDS <= len(words))]
        text = words.text[start]
        whole = text == words.text[start + PASSAGE_WORDS - 1]
        start, text = start[whole], text[whole]
        place = start - words.first[text]
        yield _suffixes(rows, text, [_runs_at(hashes, start, PASSAGE_WORDS), np.zeros(len(start), np.int64), place, place, place + PASSAGE_WORDS])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each of some sorted suffixes with its neighbours.  Only the last one is
    held from batch to batch."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if last is None else pa.concat_batches([last, batch])
        head, around, key, place = (rows[name].to_numpy() for name in ("head", "around", "row_key", "place"))
        same = (head[1:] == head[:-1]) & (around[1:] == around[:-1])
        again = same & (key[1:] == key[:-1]) & (place[1:] == place[:-1])  # the very same place, of a repeated row
        yield _judged(rows, np.flatnonzero(same & ~again) + 1, _LATER)
        if last is None:
            yield _judged(rows, np.zeros(1, np.int64), _FIRST)

        # A kind's head is shared if the next or the last kind has it.  At the ends of
        # what is at hand that is not known, and taken to be so.
        kinds = np.insert(np.flatnonzero(~same) + 1, 0, 0)
        alike = head[kinds][1:] == head[kinds][:-1]
        shared = kinds[np.append(alike, True) | np.insert(alike, 0, last is None)]
        yield _judged(rows, shared[shared >= len(rows) - len(batch)], _HEAD_ONLY)
        last = rows.slice(len(rows) - 1)
    if last is not None:
        yield _judged(last, np.zeros(1, np.int64), _LAST)


def _judged(rows: pa.RecordBatch, chosen: np.ndarray, verdict: int) -> pa.RecordBatch:
    """The ``chosen`` rows, and the documents of those before them."""
    found, source = rows.take(pa.array(chosen)), rows["doc_id"].take(pa.array(np.maximum(chosen - 1, 0)))
    return pa.RecordBatch.from_arrays([*found.columns, source, pa.array(np.full(len(chosen), verdict, np.int32))], [*rows.schema.names, "source", "verdict"])


def _compared(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The suffixes equal to the one before them, and the first ones of their kind that
    share no more than the head with a neighbour."""
    order = ["head", "around", F.asc_nulls_last("doc_id"), "row_key", "place"]
    judged = staged(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, f"{_SUFFIX_COLUMNS}, source long, verdict int"), "suffixes")
    verdict, columns = F.col("verdict"), ["doc_id", "row_key", "start", "end", "source"]
    # Two rows a partition; of a partition with one row, they are the same place.
    ends = judged.where(verdict.isin(_FIRST, _LAST)).groupBy(*suffixes.columns).agg(F.min("verdict").alias("verdict"))
    in_kind = Window.partitionBy("head", "around").orderBy(*order[2:])
    ends = ends.withColumn("source", F.lag("doc_id").over(in_kind)).withColumn("number", F.row_number().over(in_kind))
    later = judged.where(verdict == _LATER).select(columns).union(ends.where((verdict == _FIRST) & (F.col("number") > 1)).select(columns))
    return later, judged.where(verdict == _HEAD_ONLY).select("row_key", "place")


def _joined(found: DataFrame) -> DataFrame:
    """Per document its matches, those that overlap or touch as one passage."""
    in_text = Window.partitionBy("row_key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("start") > F.coalesce("reached", F.lit(-1))).cast("int")
    numbered = found.withColumn("reached", reached).withColumn("passage", F.sum(begins).over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    passages = numbered.groupBy("row_key", "passage").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("source").alias("sources"))
    return passages.groupBy("row_key").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
    ).select("doc_id", "row_key", "passages", "sources")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``PASSAGE_WORDS`` words (runs of anything but white
    space) that stand earlier in the corpus, in the order of ``doc_id``, null last.

    Returns a row per document that has any: ``doc_id``, ``row_key``, the
    ``passages`` in order (first word, from 0, and the word after the last) and the
    ids of documents that hold parts of them, ``sources``: for each part compared, the
    last one before that has it.  Passages that overlap or touch are one.  Rows alike
    in id and text are one document; null and short texts have no passages."""
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    whole, head_only = _compared(rows.mapInArrow(_retained, _SUFFIX_COLUMNS))
    places = head_only.groupBy("row_key").agg(F.collect_set("place").alias("places"))
    partly, _ = _compared(shuffled_join(rows, places, "row_key").mapInArrow(_extended, _SUFFIX_COLUMNS))
    return _joined(whole.union(partly))
