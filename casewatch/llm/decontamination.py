"""Finding benchmark passages in training text, and cutting them out.

The test items form one generalised suffix automaton over words.  Training words
are streamed through it, which gives at each word the length of the longest
passage ending there that some item holds.  A stretch at least as long as a
window (13 words, or a shorter item as a whole) is a hit.  Words far from any
four-word run of the items can't be part of one and are passed over."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from casewatch.llm import texts as tx

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20  # of item text in one automaton; more items make more blocks

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEED_WORDS = 4

HITS = StructType([StructField("n_words", LongType()), StructField("words", ArrayType(IntegerType())), StructField("items", ArrayType(StringType()))])
_HITS = pa.struct([("n_words", pa.int64()), ("words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


class SuffixAutomaton:
    """Recognises every run of words of the sequences added to it.  A state and a
    length name one run: the state's runs are suffixes of one another."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._append(last, word)

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._target(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._target(last, word)
        return new

    def _target(self, state: int, word: bytes) -> int:
        """Where ``word`` leads, split off if longer runs than ours end there too."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def matches(self, words: list[bytes]):
        """After each word: the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run ending in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state


class ItemWindows:
    """The windows of a set of items, and where a text holds them.  Items without an
    id have windows, but are not named."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.automaton = SuffixAutomaton()
        sequences = [(item_id, _WORD.findall(text.encode().lower())) for item_id, text in items]
        sequences = [(item_id, words) for item_id, words in sequences if words]
        for _, words in sequences:
            self.automaton.add(words)
        self.windows: dict[tuple[int, int], set[str]] = {}
        for item_id, words in sequences:
            size = min(window_words, len(words))
            for state, length in self.automaton.matches(words):
                if length >= size:
                    self.windows.setdefault((self.automaton.suffix(state, size), size), set()).update(() if item_id is None else (item_id,))
        self.sizes = sorted({size for _, size in self.windows})
        self.seed_words = min([_SEED_WORDS, *self.sizes])
        self._index_seeds([text for _, text in items])

    def _index_seeds(self, texts: list[str]) -> None:
        data, offsets = tx.raw_bytes(pa.array(texts, pa.large_string()))
        words = tx.find_words(data, offsets, tx.ALPHANUMERIC)
        runs = tx.hash_runs(tx.hash_spans(data, words.start, words.end, fold_case=True), self.seed_words)
        self.seeds = np.unique(runs[tx.runs_within(words, self.seed_words)])
        self.sieve = np.zeros(1 << max(16, int(64 * len(self.seeds)).bit_length()), bool)
        self.sieve[self.seeds & np.uint64(len(self.sieve) - 1)] = True

    def _regions(self, words: tx.Words, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of words that may hold a window."""
        runs = tx.hash_runs(hashes, self.seed_words)
        at = np.flatnonzero(self.sieve[runs & np.uint64(len(self.sieve) - 1)])
        at = at[np.isin(runs[at], self.seeds) & tx.runs_within(words, self.seed_words)[at]]
        if not len(at):
            return []
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.text[at]) > 0)) + 1
        starts, ends = at[np.concatenate([[0], breaks])], at[np.concatenate([breaks - 1, [-1]])] + self.seed_words
        long_enough = ends - starts >= self.sizes[0]
        return list(zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True))

    def find(self, texts: pa.Array) -> list[dict]:
        """For each text of a slice: its number of words, the positions of those
        within a window, and the items whose windows they are."""
        data, offsets = tx.raw_bytes(texts)
        words = tx.find_words(data, offsets, tx.ALPHANUMERIC)
        hit, items = np.zeros(len(words), bool), {}
        if self.sizes:
            for low, high in self._regions(words, tx.hash_spans(data, words.start, words.end, fold_case=True)):
                text = int(np.searchsorted(words.first, low, "right")) - 1
                run = [data[s:e].tobytes().lower() for s, e in zip(words.start[low:high], words.end[low:high], strict=True)]
                for end, (state, length) in enumerate(self.automaton.matches(run), low + 1):
                    for size in self.sizes:
                        if size > length:
                            break
                        if (found := self.windows.get((self.automaton.suffix(state, size), size))) is not None:
                            hit[end - size : end] = True
                            items.setdefault(text, set()).update(found)
        own = [np.flatnonzero(hit[low:high]) if text in items else () for text, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True))]
        return [{"n_words": n, "words": at, "items": sorted(items.get(text, ()))} for text, (n, at) in enumerate(zip(words.counts.tolist(), own, strict=True))]


_built: dict[tuple, ItemWindows] = {}


def _item_windows(items: tuple[tuple[str | None, str], ...], window_words: int, n_blocks: int) -> ItemWindows:
    """The windows of a block of items.  A worker keeps those of all blocks, as each
    batch of documents meets every one, and drops those of earlier searches."""
    if (items, window_words) not in _built:
        while len(_built) >= n_blocks:
            del _built[next(iter(_built))]
        _built[items, window_words] = ItemWindows(list(items), window_words)
    return _built[items, window_words]


def _search(items: Broadcast, window_words: int, n_blocks: int, text: Column) -> Column:
    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        windows = _item_windows(items.value, window_words, n_blocks)
        return pa.array([row for part in tx.slices(texts) for row in windows.find(part)], _HITS)

    # Marked so that several uses of the hits don't each search the text again.
    return hits.asNondeterministic()(text)


def find_items(docs: DataFrame, items: DataFrame, into: str = "found", window_words: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with a column ``into`` (replaced if there is one): ``n_words``, the
    positions from 0 of ``words`` inside a window of some item, and the ids of
    those ``items`` in order.  A null text has no words.  Items (columns
    ``item_id``, ``text``) without words are never found; of those without an id,
    only the words are.

    Items are broadcast in blocks of bounded size, as many as their text needs,
    and every document meets every block."""
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.hash("item_id", "text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, rows), key=lambda item: (item[0] is None, item[0] or "", item[1]))))
        found.append(_search(shared, window_words, n_blocks, F.col(text)))
    by_block = docs.withColumn(into, F.array(*found))
    all_of = lambda field: F.sort_array(F.array_distinct(F.flatten(F.col(into)[field])))
    return by_block.withColumn(into, F.struct(F.col(into)[0]["n_words"].alias("n_words"), all_of("words").alias("words"), all_of("items").alias("items")))


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, positions: pa.Array) -> pa.Array:
    """Texts without the words at the given positions, and what stands between
    two of them; the rest stays as it is, a null text null."""
    cut = []
    for text, at in zip(texts.to_pylist(), positions.to_pylist(), strict=True):
        if text is not None and at:
            data = text.encode()
            spans = [m.span() for m in _WORD.finditer(data.lower())]
            breaks = [i for i in range(1, len(at)) if at[i] > at[i - 1] + 1]
            runs = zip([0, *breaks], [*breaks, len(at)], strict=True)
            gone = [(spans[at[i]][0], spans[at[j - 1]][1]) for i, j in runs]
            text = b"".join(data[s:e] for s, e in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(data)], strict=True)).decode()
        cut.append(text)
    return pa.array(cut, pa.string())


def contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether at least one in so many words of a document is a hit."""
    n_hit = F.size(found["words"])
    return (n_hit > 0) & (n_hit * one_in >= found["n_words"])
