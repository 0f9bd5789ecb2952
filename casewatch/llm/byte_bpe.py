"""Byte-level BPE: token ids of whole texts, and texts back from ids.

Encoding reduces a tree.  A text is halved until its parts are short, the parts
are encoded, and neighbours are joined: the text around the cut is encoded
again, in a window that grows on either side until it ends between a visible
character and white space.  The split pattern never matches across such a
place, so tokens outside the window can't change.  For the same reason the words
of many texts can be encoded apart, each distinct one once.  Decoding
concatenates."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

# How texts are split before byte pairs are merged within each match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 8192
_WINDOW_CHARS = 32
_STABLE = re.compile(r"\S(?=[ \t\r\n])")
# White space too long for the split pattern's matcher, which fails beyond some 900,000 characters.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

# The end of a word after which white space may go on.
_OPEN_END = r"(^|[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])\z"
_PART_BYTES = 1 << 22  # of texts whose words are looked up together


class BytePairs:
    """Encodes and decodes with one vocabulary of byte strings and their ranks."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.leaf_chars = leaf_chars
        self.ranks = ranks
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, pa.large_binary())
        self.lengths = np.array([len(token) for token in by_id])

    @cached_property
    def coder(self) -> tiktoken.Encoding:
        """Made when first used; workers that only decode do without."""
        return tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def _ids(self, text: str) -> np.ndarray:
        """The ids of a text that is encoded at once.  The pattern takes a run of white
        space as one match, but for the last character if another one follows."""
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [self.coder.encode_ordinary(text[done : run.start()]), self.coder._encode_single_piece(text[run.start() : end])]
            done = end
        return np.concatenate([np.array(part, np.uint32) for part in [*ids, self.coder.encode_ordinary(text[done:])]])

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._ids(text)
        half = len(text) // 2
        return self._join(text, half, self.encode(text[:half]), self.encode(text[half:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``text`` from those of its parts before and after ``cut``."""
        low = high = None
        reach = _WINDOW_CHARS
        while low is None or high is None:
            if low is None:
                places = [m.end() for m in _STABLE.finditer(text, max(0, cut - reach), cut)]
                low = places[-1] if places else 0 if reach >= cut else None
            if high is None:
                place = _STABLE.search(text, cut, cut + reach)
                high = place.end() if place else len(text) if cut + reach >= len(text) else None
            reach *= 2
        before = self._ids_of(left[::-1], len(text[low:cut].encode()))
        after = self._ids_of(right, len(text[cut:high].encode()))
        return np.concatenate([left[: len(left) - before], self._ids(text[low:high]), right[after:]])

    def _ids_of(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Consecutive parts of ``texts``, nulls as empty texts, each with its ids as
        little-endian unsigned 32-bit integers in a row.  A part can be passed on before
        the next is encoded, so the ids of a large batch need not be held together."""
        texts = texts.fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        done = 0
        while done < len(texts):
            size = _PART_BYTES + (ends[done - 1] if done else 0)
            until = max(done + 1, int(np.searchsorted(ends, size, "right")))
            part = texts.slice(done, until - done)
            yield part, self._encode_words(part)
            done = until

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of all texts in one array."""
        return pa.concat_arrays([pa.array([], pa.binary()), *(ids for _, ids in self.encode_parts(texts))])

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; each distinct word is encoded once.  Words are what
        stands between spaces, and are encoded with the space before them.  Texts where
        white space stands before a space or at the end are encoded whole."""
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        starts, words = starts - starts[0], split.flatten().dictionary_encode()
        chosen, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
        open_ended = pc.match_substring_regex(distinct, _OPEN_END).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(open_ended[chosen], starts[:-1])
        # The first word has no space before it; where a text is encoded whole, its ids take that place.
        leading = pc.if_else(pa.array(whole), texts, distinct.take(pa.array(chosen[starts[:-1]])))
        firsts = [self.encode(text) for text in leading.to_pylist()]
        spaced = pc.if_else(pa.array(open_ended), "", pc.binary_join_element_wise("", distinct, " "))
        ids = self.encode("".join(spaced.to_pylist()))
        sizes = pc.binary_length(spaced).to_numpy(zero_copy_only=False)
        word_ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes, dtype=np.int64), "right")
        ends = np.concatenate([[0], word_ends, len(ids) + np.cumsum([len(first) for first in firsts])]).astype(np.int64) * 4
        known = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([ids, *firsts]).astype("<u4"))])
        chosen[np.repeat(whole, np.diff(starts))] = np.argmax(open_ended)  # a word without ids here
        chosen[starts[:-1]] = len(distinct) + np.arange(len(texts))
        joined = known.take(pa.array(chosen))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][starts]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), joined.buffers()[2]])

    def decode(self, packed: pa.Array) -> pa.Array:
        """The bytes that each value's ids stand for."""
        sizes = np.array([len(value) // 4 for value in packed.to_pylist()], np.int64) if len(packed) else np.zeros(0, np.int64)
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        joined = self.tokens.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][np.concatenate([[0], np.cumsum(sizes)])]
        return pa.Array.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(ends.tobytes()), joined.buffers()[2]])


@lru_cache(maxsize=2)
def _byte_pairs(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def _ranks(spark: SparkSession, path: str):
    """The vocabulary file, which has a fixed size, for all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, rank_path: str) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers in a row.
    A null or empty text has no ids."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf(BinaryType())
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, packed in _byte_pairs(ranks.value).encode_parts(texts):
                yield packed

    # Marked so that several uses of the ids don't each encode the text again.
    return token_ids.asNondeterministic()(text)


def encode_checked(spark: SparkSession, text: Column, rank_path: str) -> Column:
    """``token_ids`` as :func:`encode` gives them, and whether decoding ``restored`` the
    text.  Both happen in one worker, so the ids don't travel for it."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf(StructType([StructField("token_ids", BinaryType()), StructField("restored", BooleanType())]))
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, step = _byte_pairs(ranks.value), 256  # texts decoded at once
        for batch in batches:
            for texts, packed in pairs.encode_parts(batch):
                same = [pc.equal(pairs.decode(packed.slice(i, step)), texts.slice(i, step).cast(pa.large_binary())) for i in range(0, len(texts), step)]
                yield pa.StructArray.from_arrays([packed, pa.concat_arrays(same)], ["token_ids", "restored"])

    return checked.asNondeterministic()(text)


def decode(spark: SparkSession, token_ids: Column, rank_path: str) -> Column:
    """The UTF-8 bytes that ids written by :func:`encode` stand for; none for null."""
    ranks = _ranks(spark, rank_path)

    @F.arrow_udf(BinaryType())
    def decoded(packed: pa.Array) -> pa.Array:
        pairs = _byte_pairs(ranks.value)
        step = 256  # texts at once
        parts = [pairs.decode(packed.slice(i, step).fill_null(b"")).cast(pa.binary()) for i in range(0, len(packed), step)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decoded(token_ids)
