"""Words of whole text columns, found and hashed on their UTF-8 bytes.

The functions take the Arrow arrays Spark hands to its Arrow functions and work
on all texts of a slice at once, so the cost is a few array passes a byte
instead of a Python step a word.  A null text has no words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10  # of text worked on at once; a longer text is a slice of its own
_BLOCK = 1 << 18  # bytes hashed at once, few enough for the processor's cache

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def _letters(*outside: tuple[int, int]) -> np.ndarray:
    """For each byte, whether a word may hold it: all but the ranges given."""
    table = np.ones(256, bool)
    for first, last in outside:
        table[first : last + 1] = False
    return table


# Words as runs of anything but ASCII white space.
SPACED = _letters((0x20, 0x20), (0x09, 0x0D))
# Words as runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = _letters((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** n, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, 2 * _BLOCK) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``size`` bytes, nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield texts.slice(i, j - i)
        i = j


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice's texts, one after another, and where each begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    start: np.ndarray  # byte where each word begins
    end: np.ndarray  # byte after its last
    first: np.ndarray  # words of text i are first[i] to first[i + 1]

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED) -> Words:
    """Runs of ``letters`` within each text."""
    inside = letters[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans must begin in ascending order.
    ``fold_case`` hashes A-Z as a-z."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes = np.empty(len(start), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(data), _BLOCK)), len(start)))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        low, high = int(start[i]), int(end[i:j].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _power(_ODD, high - low)[: high - low], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        hashes[i:j] = (sums[e] - sums[s]) * _power(_ODD_INVERSE, high - low)[s]
    return mix(hashes)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive hashes; runs may cross texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    runs = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        runs = runs * np.uint64(_ODD) + hashes[k : len(hashes) - n + 1 + k]
    return mix(runs)


def runs_within(words: Words, n: int) -> np.ndarray:
    """For each run of ``n`` consecutive words, whether one text holds it all."""
    text = words.text
    return text[: max(0, len(text) - n + 1)] == text[n - 1 :] if len(text) >= n else np.zeros(0, bool)
