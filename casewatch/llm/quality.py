"""Quality rules: counts that fail a text outright, and a classifier for the rest.

The classifier is a logistic regression over hashed words, word pairs and runs
of four bytes, each as a share of its kind in the text.  It is fitted on labelled
rows, its scores are turned into probabilities on rows it has not seen, and a
text is kept from a fixed probability on."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from casewatch.llm import texts as tx

TRAINING_ROWS = 4000  # labelled rows fitted on at most, drawn by a hash of their id
TRAINING_SLICE_BYTES = 1 << 20  # of text whose features are found at once on the driver
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

_BITS = 18  # of the hash of a feature; each kind has its own weights
_GRAM_BYTES = 4
_KINDS = 3
_REPEAT_WORDS = 3
_ROUNDS = 30
_STEP = 0.3
_SHRINK = 1e-6

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATING = StructType([*(StructField(name, LongType()) for name in COUNTS), StructField("probability", DoubleType())])


@dataclass
class Slice:
    """A slice of texts with its words and their hashes."""

    data: np.ndarray
    offsets: np.ndarray
    words: tx.Words
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Slice:
        data, offsets = tx.raw_bytes(texts)
        words = tx.find_words(data, offsets)
        return cls(data, offsets, words, tx.hash_spans(data, words.start, words.end))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each kind of feature: their hashes in order of place, and where those
        of each text begin and end."""
        first, last = self.words.first[:-1], self.words.first[1:]
        shift = np.uint64(64 - _BITS)
        yield (self.hashes >> shift).astype(np.int32), first, last
        pairs = (tx.hash_runs(self.hashes, 2) >> shift).astype(np.int32)
        begin = np.minimum(first, len(pairs))  # a last text without words begins after all pairs
        yield pairs, begin, np.maximum(begin, last - 1)
        octets = self.data.astype(np.uint32)
        grams = octets[: max(0, len(octets) - _GRAM_BYTES + 1)].copy()
        for k in range(1, _GRAM_BYTES):
            grams |= octets[k : k + len(grams)] << np.uint32(8 * k)
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        yield grams.astype(np.int32), np.minimum(self.offsets[:-1], len(grams)), np.clip(self.offsets[1:] - _GRAM_BYTES + 1, np.minimum(self.offsets[:-1], len(grams)), len(grams))

    def sums(self, marks: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        running = np.zeros(len(marks) + 1, np.float64 if marks.dtype.kind == "f" else np.int64)
        np.cumsum(marks, out=running[1:])
        return running[last] - running[first]

    def counts(self) -> list[np.ndarray]:
        """The values of :data:`COUNTS` for each text."""
        begin, end = self.offsets[:-1], self.offsets[1:]
        in_words = tx.SPACED[self.data] & ((self.data & 0xC0) != 0x80)
        return [self.words.counts, self.sums(in_words, begin, end), self.sums(_SYMBOLS[self.data], begin, end), self._repeated_lines(), self._repeated_words()]

    def _repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        end = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        full = np.searchsorted(self.words.start, end) > np.searchsorted(self.words.start, start)
        start, end = start[full], end[full]
        text = np.searchsorted(self.offsets, start, "right") - 1
        lines = tx.hash_spans(self.data, start, end) ^ tx.mix(text.astype(np.uint64))
        _, at = np.unique(lines, return_index=True)
        again = np.ones(len(lines), np.int64)
        again[at] = 0
        return np.bincount(text, again, len(self.offsets) - 1).astype(np.int64)

    def _repeated_words(self) -> np.ndarray:
        """Words within a run of three that the text holds twice or more."""
        runs = tx.hash_runs(self.hashes, _REPEAT_WORDS)
        text, whole = self.words.text, np.flatnonzero(tx.runs_within(self.words, _REPEAT_WORDS))
        keys = runs[whole] ^ tx.mix(text[whole].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        often = np.zeros(len(keys), bool)
        often[order[1:][same]] = True
        often[order[:-1][same]] = True
        covered = np.zeros(len(self.words), bool)
        for k in range(_REPEAT_WORDS):
            covered[whole[often] + k] = True
        return self.sums(covered, self.words.first[:-1], self.words.first[1:])


@dataclass
class QualityModel:
    """Weights of hashed features, and the line that turns a score into log odds."""

    weights: np.ndarray  # by kind and hash
    slope: float
    offset: float

    def scores(self, part: Slice) -> np.ndarray:
        total = np.zeros(len(part.offsets) - 1)
        for weights, (hashes, first, last) in zip(self.weights, part.features(), strict=True):
            total += part.sums(weights[hashes], first, last) / np.maximum(1, last - first)
        return total

    def probabilities(self, part: Slice) -> np.ndarray:
        return _logistic(self.slope * self.scores(part) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _descend(gradient, n: int) -> np.ndarray:
    """Minimise by steps scaled to each weight's own past gradients."""
    weights, mean, square = np.zeros(n), np.zeros(n), np.zeros(n)
    for t in range(1, _ROUNDS + 1):
        g = gradient(weights)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        weights -= _STEP * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-10)
    return weights


def _training_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of the texts: the number of a text, the place of a feature's weight,
    and the feature's share of its kind in that text."""
    base = 0
    for part in map(Slice.of, tx.slices(texts, TRAINING_SLICE_BYTES)):
        n = len(part.offsets) - 1
        for kind, (hashes, first, last) in enumerate(part.features()):
            size = np.maximum(0, last - first)
            at = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            keys, times = np.unique((np.repeat(np.arange(n), size) << _BITS) | hashes[at], return_counts=True)
            text = keys >> _BITS
            yield (base + text).astype(np.int32), ((kind << _BITS) | (keys & ((1 << _BITS) - 1))).astype(np.int32), (times / size[text]).astype(np.float32)
        base += n


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id") -> QualityModel:
    """Fit a model on rows with a label (1 keep, 0 reject; others are left out).

    At most ``TRAINING_ROWS`` rows reach the driver, those whose ids hash lowest.
    A quarter of them is held back to set the probabilities.  Without rows of
    both labels, every text gets the probability of its side."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.xxhash64(doc_id).alias("place"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = rows.orderBy("place").limit(TRAINING_ROWS).toArrow()
    labels = np.array(rows["label"].to_pylist(), float)
    n_held = len(labels) // 4
    if len(set(labels[n_held:])) < 2 or len(set(labels[:n_held])) < 2:
        side = 1.0 if not len(labels) or labels.mean() >= 0.5 else -1.0
        return QualityModel(np.zeros((_KINDS, 1 << _BITS), np.float32), 0.0, side)
    features = list(_training_features(rows["text"].combine_chunks()))
    held = np.arange(len(labels)) < n_held

    def scores_with(weights: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, value * weights[column], len(labels)) for row, column, value in features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        error = np.where(held, 0, _logistic(scores_with(weights)) - labels).astype(np.float32)
        return sum(np.bincount(column, value * error[row], len(weights)) for row, column, value in features) / len(labels) + _SHRINK * weights

    weights = _descend(gradient, _KINDS << _BITS)
    scores = scores_with(weights)[:n_held]
    spread = scores.std() or 1.0

    def slope_and_offset(line: np.ndarray) -> np.ndarray:
        error = _logistic(line[0] * scores / spread + line[1]) - labels[:n_held]
        return np.array([(error * scores / spread).mean(), error.mean()]) + 1e-3 * line

    slope, offset = _descend(slope_and_offset, 2)
    return QualityModel(weights.astype(np.float32).reshape(_KINDS, -1), slope / spread, offset)


def rate(docs: DataFrame, model: QualityModel, into: str = "rating", text: str = "text") -> DataFrame:
    """``docs`` with a column ``into`` (replaced if there is one): the counts of
    each text and the probability that it is good.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RATING)
    def rating(texts: pa.Array) -> pa.Array:
        columns = [[*part.counts(), shared.value.probabilities(part)] for part in map(Slice.of, tx.slices(texts))]
        types = [pa.int64()] * len(COUNTS) + [pa.float64()]
        joined = [np.concatenate(c) for c in zip(*columns, strict=True)] or [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(joined, types, strict=True)], RATING.names)

    return docs.withColumn(into, rating.asNondeterministic()(F.col(text)))


def base_failed(rating: Column) -> Column:
    """Too few words, or too many within repeated runs of three."""
    return (rating["n_words"] < MIN_WORDS) | (100 * rating["n_repeat_words"] > MAX_REPEATED_PERCENT * rating["n_words"])


def kept(rating: Column) -> Column:
    """Whether a text passes the counts and the classifier."""
    return ~base_failed(rating) & (rating["probability"] >= MIN_PROBABILITY)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of a bounded number of labelled rows, with their labels."""
    some = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
