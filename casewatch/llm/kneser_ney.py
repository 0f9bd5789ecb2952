"""How likely texts are under an interpolated modified Kneser-Ney model of runs of
words, counted over the whole corpus.

Spark counts words, then runs of as many neighbours as the model's order, and from
these the shorter runs.  Runs are dealt out by their hashes, so those with a
frequent word go to all tasks, and travel in packed blocks of sorted word numbers.
The counts become files of sorted hashes, which the scoring workers map into memory,
so the model may outgrow any executor.  A text is its words, in lower case, and one
end; before it stand marks of its start."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from casewatch.llm import texts as tx
from casewatch.llm.sorted_files import SortedFiles, even_starts
from casewatch.staging import new_folder, staged

ORDER = 2  # words in the longest runs; three know more context and take several times the disk
SLICE_BYTES = 16 << 20  # of text counted at once
BUCKET_KEYS = 2_000_000  # in a file, about
_END = np.int64(0x5EED0FE2D)  # stands in for the hash of a text's end
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of a slice, and where each text's begin."""
    data, offsets = tx.raw_bytes(texts)
    words = tx.find_words(data, offsets)
    hashes = tx.hash_spans(data, words.start, words.end, fold_case=True).view(np.int64)
    return np.insert(hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])


def _discounts(seen: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many keys were
    seen once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1, n) for n in seen)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3])])


def _runs(number: np.ndarray, first: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    """The numbers of the words before each token, farthest first, and its own."""
    place = np.arange(len(number)) - np.repeat(first[:-1], np.diff(first))
    return [np.where(place >= k, np.roll(number, k), start) for k in range(order - 1, -1, -1)]


def _keys(run: list[np.ndarray]) -> np.ndarray:
    """A hash of each run, from the numbers of its words."""
    keys = np.zeros(len(run[0]), np.uint64)
    for number in run:
        keys = tx.mix(keys * _SPREAD + number.astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def _summed(run: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The hash of each different run in ascending order, its words and its sums."""
    keys, at, which = np.unique(_keys(run), return_index=True, return_inverse=True)
    return keys, [number[at] for number in run], [np.bincount(which, n, len(keys)).astype(np.int64) for n in counts]


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, the first ascending, byte by byte and compressed."""
    table = np.stack(columns).astype("<i8")
    table[0] = np.diff(table[0], prepend=0)
    planes = np.ascontiguousarray(table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1))
    return pa.compress(pa.py_buffer(planes), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n_columns * size * 8, "zstd"), np.uint8).reshape(n_columns, 8, size)
    table = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]
    table[0] = np.cumsum(table[0])
    return table


BLOCKS = "part string, bucket int, size int, data binary, seen array<long>"


def _dealt(part: str, starts: np.ndarray, run: list[np.ndarray], counts: list[np.ndarray], seen: list[int] | None = None) -> pa.RecordBatch:
    """Runs and their counts as a block for each bucket of hashes; ``seen`` goes with
    the first block."""
    keys, run, counts = _summed(run, counts)
    bucket = np.searchsorted(starts, keys, "right") - 1
    order = np.lexsort([*run[::-1], bucket])
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=len(starts)))
    columns = [c[order] for c in (*run, *counts)]
    blocks = [_pack([c[low:high] for c in columns]) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    notes = [seen, *[None] * (len(blocks) - 1)][: len(blocks)]
    values = [pa.array([part] * len(blocks)), pa.array(bucket[order][edges[:-1]], pa.int32()), pa.array(np.diff(edges), pa.int32()), pa.array(blocks, pa.binary()), pa.array(notes, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(values, ["part", "bucket", "size", "data", "seen"])


def _buckets(batches: Iterator[pa.RecordBatch], n_words: int, n_counts: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """The sums of each bucket, from its blocks in a row: the bucket, then as :func:`_summed`."""
    rows = ((bucket, size.as_py(), data.as_py()) for batch in batches for bucket, size, data in zip(batch["bucket"].to_pylist(), batch["size"], batch["data"], strict=True))
    for bucket, blocks in groupby(rows, key=lambda row: row[0]):
        table = np.concatenate([_unpack(data, size, n_words + n_counts) for _, size, data in blocks], axis=1)
        yield bucket, *_summed(list(table[:n_words]), list(table[n_words:]))


def _gathered(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _found(files: SortedFiles, keys: np.ndarray) -> dict[str, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return {name: values[which] for name, values in files.find(distinct).items()}


@dataclass
class Level:
    """Runs of one length.  ``runs``: by hash, the count of each; for all but the
    longest, that is how many words it follows.  ``after``: by the hash of a run
    without its last word, the sum of these counts and the share taken off them."""

    runs: SortedFiles
    after: SortedFiles
    discounts: np.ndarray


@dataclass
class RunModel:
    """``words``: by hash, the number and count of each word, and how many words it
    follows.  ``levels``: runs of two words, of three, and so on."""

    n_tokens: int
    n_words: int
    n_pairs: int
    words: SortedFiles
    levels: list[Level]
    word_discounts: np.ndarray
    word_share: float  # of a word's own probability that goes to all words alike

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """The values of :data:`SCORES` for a slice of texts."""
        tokens, first = _tokens(texts)
        word = _found(self.words, tokens)
        base = np.log10((word["n"] + 1) / (self.n_tokens + self.n_words + 1))
        spread = self.word_share / (self.n_words + 1)
        likely = (word["follows"] - self.word_discounts[np.minimum(word["follows"], 3)]) / max(1, self.n_pairs) + spread
        # Number 0 is any unknown word; runs with it are never found.
        run = _runs(word["number"], first, len(self.levels) + 1, self.n_words + 1)
        for size, level in enumerate(self.levels, 2):
            count = _found(level.runs, _keys(run[-size:]))["n"].astype(np.float64)
            after = _found(level.after, _keys(run[-size:-1]))
            left_over = np.where(after["n"] > 0, after["share"], 1.0)
            likely = (count - level.discounts[np.minimum(count, 3).astype(int)]) / np.maximum(1, after["n"]) + left_over * likely
        sums = lambda values: np.add.reduceat(values, first[:-1])
        return np.diff(first), sums((word["n"] > 0).astype(np.int64)), sums(base), sums(np.log10(likely))


def train(docs: DataFrame, text: str = "text", order: int = ORDER) -> RunModel:
    """Count the words of all ``docs`` and their runs of up to ``order`` words, at
    least two; a null text is empty."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch["text"], SLICE_BYTES):
                yield _counted(_tokens(part)[0])

    counted = staged(docs.mapInArrow(words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    starts_of = lambda n_keys: even_starts(n_keys, -(1 << 63), 1 << 63, BUCKET_KEYS)
    vocabulary = SortedFiles(new_folder(spark, "vocabulary"), ("n",), starts_of(n_words))
    sizes = vocabulary.bucketed(counted).repartition("bucket")
    sizes = dict(vocabulary.write(sizes.select("bucket", "key", "n")).groupBy("bucket").count().collect())
    before = np.cumsum([1, *(sizes.get(i, 0) for i in range(len(vocabulary.starts)))])  # numbers begin at 1

    def numbers(hashes: np.ndarray) -> np.ndarray:
        bucket = vocabulary.bucket(hashes)
        edges = np.searchsorted(bucket, np.arange(len(vocabulary.starts) + 1))
        return np.concatenate([before[b] + np.searchsorted(vocabulary.column(b, "key"), hashes[low:high]) for b, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if low < high])

    starts = starts_of(n_tokens)

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch["text"], SLICE_BYTES):
                tokens, first = _tokens(part)
                distinct, which = np.unique(tokens, return_inverse=True)
                run = _runs(numbers(distinct)[which], first, order, n_words + 1)
                yield _dealt("runs", starts, run, [np.ones(len(tokens))])

    def level(size: int, runs: SortedFiles):
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, keys, run, (n,) in _buckets(batches, size, 1):
                runs.store(bucket, keys, n=n)
                seen = [*(int((n == k).sum()) for k in (1, 2, 3, 4)), len(n)]
                yield _dealt("leading", starts, run[:-1], [n, n == 1, n == 2, n > 2], seen)
                yield _dealt("ending", starts, run[1:], [np.ones(len(n))])

        return write

    def following(size: int, after: SortedFiles, discounts: np.ndarray):
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, keys, _, (n, *times) in _buckets(batches, size - 1, 4):
                after.store(bucket, keys, n=n, share=discounts[1:] @ np.stack(times) / n)
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32())})

        return write

    blocks = docs.mapInArrow(longest, BLOCKS)
    levels: list[Level] = []
    for size in range(order, 1, -1):
        runs = SortedFiles(new_folder(spark, "runs"), ("n",), starts, np.float32)
        parts = staged(_gathered(blocks).mapInArrow(level(size, runs), BLOCKS), "parts")
        *seen, n_runs = parts.agg(*(F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in range(5))).first()
        after = SortedFiles(new_folder(spark, "after"), ("n", "share"), starts, np.float32)
        discounts = _discounts(seen)
        _gathered(parts.where("part = 'leading'").drop("seen")).mapInArrow(following(size, after, discounts), "bucket int").groupBy().count().collect()
        levels.insert(0, Level(runs, after, discounts))
        blocks = parts.where("part = 'ending'").drop("seen")

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (number,), (n,) in _buckets(batches, 1, 1):
            yield pa.RecordBatch.from_pydict({"number": number, "follows": n})

    follows = staged(_gathered(blocks).mapInArrow(alone, "number long, follows long"), "follows")
    *seen, n_following = follows.agg(*(F.count(F.when(F.col("follows") == k, 1)) for k in (1, 2, 3, 4)), F.count("*")).first()
    word_discounts = _discounts(seen)
    taken = seen[0] * word_discounts[1] + seen[1] * word_discounts[2] + (n_following - seen[0] - seen[1]) * word_discounts[3]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            order = np.argsort(keys)
            number = np.empty(len(keys), np.int64)
            number[order] = numbers(keys[order]) if len(keys) else []
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(number)], ["key", "n", "number"])

    full = counted.mapInArrow(numbered, "key long, n long, number long").join(follows, "number")
    words_by_hash = SortedFiles(new_folder(spark, "known"), ("n", "number", "follows"), vocabulary.starts)
    words_by_hash.write(words_by_hash.bucketed(full).repartition("bucket").select("bucket", "key", "n", "number", "follows")).groupBy().count().collect()
    return RunModel(n_tokens, n_words, n_runs, words_by_hash, levels, word_discounts, taken / max(1, n_runs) if n_runs else 1.0)


def score(docs: DataFrame, model: RunModel, into: str = "scores", text: str = "text") -> DataFrame:
    """``docs`` with a column ``into`` (replaced if there is one): a text's tokens,
    those the model knows, and base-10 logarithms of its probability by add-one
    word counts (``base_score``) and by the model (``score``).  A null text is
    empty.  Perplexity is 10 to the power of ``-score / n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SCORES)
    def scores(texts: pa.Array) -> pa.Array:
        columns = [shared.value.score(part) for part in tx.slices(texts)]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        joined = [np.concatenate(c) for c in zip(*columns, strict=True)] or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(joined, types, strict=True)], SCORES.names)

    return docs.withColumn(into, scores.asNondeterministic()(F.col(text)))
