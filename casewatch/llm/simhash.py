"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at
most three bits, one half differs in at most one, so both fingerprints have a
variant of that half, with one bit blanked, in common.  An equality join on the
variants finds every such pair; the bits are then counted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casewatch.llm.components import components
from casewatch.llm.staging import row_key, shuffled_join
from casewatch.staging import staged

HASH_SEED = 42


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text: bit by bit, the majority among the hashes of
    its word shingles, repeats included.  Zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py() or "", shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def _segments(max_bits: int) -> list[range]:
    """Bit positions cut into so few parts that one differs in one bit at most."""
    n = max_bits // 2 + 1
    return [range(64 * k // n, 64 * (k + 1) // n) for k in range(n)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` (as signed integers) of the distinct values in column
    ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    segments = _segments(max_bits)
    kept = [_signed(sum(1 << b for b in part) & ~(1 << blank)) for part in segments for blank in part]
    variants = fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, kept))).alias("blank", "mask")).select(
        "blank", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), "fingerprint"
    )
    a, b = variants.withColumnRenamed("fingerprint", "a"), variants.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # Equal segments meet under every blanked bit, and count under the first alone.
    met_first = F.col("blank").isin([part[0] for part in segments]) | F.expr("shiftrightunsigned(a ^ b, blank) & 1 = 1")
    # The copies look small before each is written out 64 times, so the join is not left to be planned by their size.
    return shuffled_join(a, b, ["blank", "rest"]).where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & met_first).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked, directly or through others, by fingerprints
    that differ in ``max_bits`` bits or fewer.

    Returns per row of ``docs`` its ``doc_id``, ``row_key``, ``fingerprint``,
    ``component_id`` (the group's smallest id; null ids come last) and
    ``representative`` (true for one document of each group; rows alike in id and
    text count as one).  Copies share a fingerprint and are linked through it;
    texts without words, null included, have fingerprint zero."""
    marks = docs.select(F.col(doc_id).alias("doc_id"), row_key(F.col(doc_id), F.col(text)).alias("row_key"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    marks = staged(marks, "fingerprints")
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    copies = staged(marks.groupBy("fingerprint").agg(F.min(document).alias("least")), "copies")
    labels = components(fingerprint_links(copies, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = shuffled_join(copies, labels, "fingerprint").groupBy("label").agg(F.min("least").alias("group"))
    grouped = shuffled_join(labels, groups, "label").select("fingerprint", "group")
    resolved = shuffled_join(copies, grouped, "fingerprint", "left").select("fingerprint", F.coalesce("group", "least").alias("group"))
    return shuffled_join(marks, staged(resolved, "groups"), "fingerprint").select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.col("group.doc_id").alias("component_id"),
        (document == F.col("group")).alias("representative"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) with one document of each group left,
    its columns unchanged.  Rows alike in id and text count as one document, of
    which one row stays."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    chosen = staged(groups.where("representative").select("row_key").distinct(), "chosen")
    rows = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), F.struct(*docs.columns).alias("doc"))
    return shuffled_join(rows, chosen, "row_key").dropDuplicates(["row_key"]).select("doc.*")
