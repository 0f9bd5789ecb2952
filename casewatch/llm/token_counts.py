"""How many word pieces texts have, without building the pieces.

Greedy longest-match splitting runs on one automaton: a trie of the vocabulary
with failure links.  Where a word leaves the trie, the link leads to the state
that splitting off the longest pieces would reach, and a stored number says how
many pieces that splits off.  Each byte is read once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casewatch.llm import texts as tx

WORD_END = 256  # a symbol after a word's bytes
_SYMBOLS = 257
_FEW_WORDS = 8  # for which steps over all at once don't pay

COUNTS = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())])


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: a visible
    character for itself, the others numbered from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The symbols of each piece in a vocabulary file whose pieces mark a word's
    end with ``</w>``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    byte = _byte_of_letter()
    pieces = []
    for piece in content["model"]["vocab"]:
        if piece not in special:
            letters = piece.removesuffix("</w>")
            pieces.append((*(byte[c] for c in letters), *[WORD_END] * (letters != piece)))
    return pieces


@dataclass
class PieceAutomaton:
    """Edges as sorted ``state * 257 + symbol`` with their targets; for each state
    its failure link (-1: none) and the pieces that following it splits off."""

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    split: np.ndarray

    @classmethod
    def of(cls, pieces: list[tuple[int, ...]]) -> PieceAutomaton:
        following: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            state = 0
            for symbol in piece:
                if symbol not in following[state]:
                    following[state][symbol] = len(following)
                    following.append({})
                state = following[state][symbol]
            if state:
                whole.add(state)
        link, split = [-1] * len(following), [0] * len(following)
        queue = [0]
        for state in queue:
            for symbol, target in following[state].items():
                queue.append(target)
                if target in whole:
                    link[target], split[target] = 0, 1
                    continue
                back, n = link[state], split[state]
                while back >= 0 and symbol not in following[back]:
                    back, n = link[back], n + split[back]
                if back >= 0:
                    link[target], split[target] = following[back][symbol], n
        edges = sorted((state * _SYMBOLS + symbol, target) for state, out in enumerate(following) for symbol, target in out.items())
        keys, targets = zip(*edges, strict=True) if edges else ((), ())
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(link, np.int32), np.array(split, np.int32))

    def lengths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The pieces of each word of ``data``; 1 for a word that can't be split.
        All words advance by one symbol at a time, longest first; the few longest
        finish one by one."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        state, count = np.zeros(len(start), np.int32), np.zeros(len(start), np.int64)
        lost = np.zeros(len(start), bool)
        for i in range(int(size[0]) + 1 if len(size) else 0):
            n = int(np.searchsorted(-size, -i, "right"))
            if n <= _FEW_WORDS:
                for word in np.flatnonzero(~lost[:n]).tolist():
                    rest = data[start[word] + i : start[word] + size[word]].tolist()
                    state[word], count[word], lost[word] = self._finish(int(state[word]), int(count[word]), [*rest, WORD_END])
                break
            symbol = np.full(n, WORD_END, np.int64)
            inside = np.searchsorted(-size[:n], -i, "left")
            symbol[:inside] = data[start[:inside] + i]
            todo = np.flatnonzero(~lost[:n])
            while len(todo):
                keys = state[todo] * np.int64(_SYMBOLS) + symbol[todo]
                at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
                found = self.edges[at] == keys if len(self.edges) else np.zeros(len(todo), bool)
                state[todo[found]] = self.targets[at[found]]
                todo = self._fail(todo[~found], state, count, lost)
        todo = np.flatnonzero((state > 0) & ~lost)
        while len(todo):
            todo = self._fail(todo, state, count, lost)
            todo = todo[state[todo] > 0]
        count[lost] = 1
        lengths = np.empty_like(count)
        lengths[order] = count
        return lengths

    @cached_property
    def _plain(self) -> tuple[dict[int, int], list[int], list[int]]:
        """Edges, links and splits for steps of single words."""
        return dict(zip(self.edges.tolist(), self.targets.tolist(), strict=True)), self.link.tolist(), self.split.tolist()

    def _finish(self, state: int, count: int, symbols: list[int]) -> tuple[int, int, bool]:
        """State and count of a word after ``symbols``, and whether it can't be split."""
        edges, link, split = self._plain
        for symbol in symbols:
            while (target := edges.get(state * _SYMBOLS + symbol)) is None:
                if link[state] < 0:
                    return state, count, True
                count += split[state]
                state = link[state]
            state = target
        return state, count, False

    def _fail(self, words: np.ndarray, state: np.ndarray, count: np.ndarray, lost: np.ndarray) -> np.ndarray:
        """Follow the failure links of ``words``; those that have one."""
        back = self.link[state[words]]
        lost[words[back < 0]] = True
        words, back = words[back >= 0], back[back >= 0]
        count[words] += self.split[state[words]]
        state[words] = back
        return words


def count_tokens(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The words of ``text``, in lower case and cut at white space, and the pieces
    they split into.  A null or empty text has none."""
    shared = spark.sparkContext.broadcast(PieceAutomaton.of(read_pieces(vocabulary_path)))

    @F.arrow_udf(COUNTS)
    def counts(texts: pa.Array) -> pa.Array:
        n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in tx.slices(texts):
            data, offsets = tx.raw_bytes(part)
            words = tx.find_words(data, offsets)
            _, first, same = np.unique(tx.hash_spans(data, words.start, words.end), return_index=True, return_inverse=True)
            lengths = shared.value.lengths(data, words.start[first], words.end[first])[same]
            running = np.concatenate([[0], np.cumsum(lengths)])
            n_words.append(words.counts)
            n_tokens.append(running[words.first[1:]] - running[words.first[:-1]])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_tokens))], ["n_words", "n_tokens"])

    return counts.asNondeterministic()(F.lower(text))
