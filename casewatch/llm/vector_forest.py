"""Near-duplicate vectors, by a forest of random-projection trees.

A tree halves the vectors again and again by random directions.  Vectors near a
cut go to both sides, so near-duplicates seldom part in one tree and hardly ever
in all.  Within a leaf every vector is compared with every other.

The cuts are fitted on a bounded sample and lie where it is sparse, so that groups
of near copies stay whole.  A leaf with too many vectors for one task is dealt out
as pairs of its parts.  A pair counts only in the first leaf that both vectors
share, and leaves return sums and one link a vector, never pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from casewatch.llm.components import components
from casewatch.llm.staging import shuffled_join
from casewatch.staging import staged

TREES = 8
SAMPLE_VECTORS = 1 << 16  # that the cuts are fitted on
LEAF_VECTORS = 4096  # compared in one task
_FEWEST = 8  # sample vectors in a leaf
_OVERLAP = 0.3  # on either side of a cut, of the usual distance of near-duplicates along a direction
_MOST_SHARED = 0.25  # of a node's vectors near its cut
_ROWS = 512  # compared with the others at once


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row a vector, in its own precision.  Null numbers are NaN, and shorter
    vectors count as ending in zeros."""
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    numbers = np.asarray(lists.flatten().fill_null(np.nan))
    row = np.repeat(np.arange(len(lists)), lengths)
    vectors = np.zeros((len(lists), width), numbers.dtype)
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers
    return vectors


def to_units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, being finite and not zero, and those at length
    one in double precision."""
    largest = np.abs(vectors).max(axis=1, initial=0).astype(float)
    directed = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    units = vectors[directed] / largest[directed, None]
    return directed, units / np.linalg.norm(units, axis=1)[:, None]


@dataclass
class Tree:
    directions: np.ndarray  # one for each level
    cuts: list[np.ndarray]  # by level and node; NaN where a node is a leaf
    overlap: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that a vector is in."""
        row, node, found = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), []
        for level, cuts in enumerate(self.cuts):
            ended = np.isnan(cuts[node])
            found.append((row[ended], node[ended] + (1 << level)))
            row, node = row[~ended], node[~ended]
            beyond = vectors[row] @ self.directions[level] - cuts[node]
            low, high = beyond <= self.overlap, beyond >= -self.overlap
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def fit_tree(sample: np.ndarray, leaf: float, cosine: float, rng: np.random.Generator) -> Tree:
    """Cuts that leave about ``leaf`` vectors of the sample in a leaf, or more where
    they lie so close that a cut would part near-duplicates."""
    tree = Tree(np.zeros((0, sample.shape[1])), [], _OVERLAP * np.sqrt((2 - 2 * cosine) / sample.shape[1]))
    nodes = {0: np.arange(len(sample))}
    while nodes:
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        cuts, below = np.full(1 << len(tree.cuts), np.nan), {}
        for node, rows in nodes.items():
            if len(rows) <= leaf:
                continue
            places = sample[rows] @ direction
            # Of the middle half, the widest of 16 equal shares is the sparsest.
            shares = np.sort(places)[np.linspace(len(rows) // 4, 3 * len(rows) // 4, 17).astype(int)]
            widest = int(np.argmax(np.diff(shares)))
            cut = (shares[widest] + shares[widest + 1]) / 2
            if np.mean(np.abs(places - cut) <= tree.overlap) <= _MOST_SHARED:
                cuts[node] = cut
                below |= {2 * node: rows[places <= cut], 2 * node + 1: rows[places > cut]}
        tree.cuts.append(cuts)
        tree.directions = np.vstack([tree.directions, direction])
        nodes = below
    return tree


class _Leaves:
    """The leaves before ``leaf`` that rows are in, a bit for each."""

    def __init__(self, leaf: int, leaves: pa.ListArray) -> None:
        row, value = np.repeat(np.arange(len(leaves)), np.asarray(leaves.value_lengths())), np.asarray(leaves.flatten())
        row, value = row[value < leaf], value[value < leaf]
        different, value = np.unique(value, return_inverse=True)
        self.members = np.zeros((len(leaves), len(different) // 8 + 1), np.uint8)
        np.bitwise_or.at(self.members, (row, value // 8), (1 << value % 8).astype(np.uint8))

    def shared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of rows, whether an earlier leaf has both."""
        found = np.zeros(len(i), bool)
        for k in range(0, len(i), 1 << 16):
            part = slice(k, k + (1 << 16))
            found[part] = (self.members[i[part]] & self.members[j[part]]).any(axis=1)
        return found


def _lowest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the lowest that links lead to."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, lowest[j])
        np.minimum.at(lowest, j, lowest[i])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def compare_leaf(units: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray, earlier: _Leaves, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare rows ``a`` with rows ``b``, which are the same or have none in common.

    Returns for each row how many vectors it is linked to, copies included, that no
    earlier leaf has compared with it, and the lowest row that links lead to."""
    links, labels = np.zeros(len(units)), np.arange(len(units))
    others = units[b].T
    for low in range(0, len(a), _ROWS):
        i, j = np.nonzero(units[a[low : low + _ROWS]] @ others >= cosine)
        i, j = a[low + i], b[j]
        if a is b:
            i, j = i[i < j], j[i < j]
        groups = np.unique(labels[i] * len(units) + labels[j])
        labels = _lowest_linked(len(units), groups // len(units), groups % len(units))[labels]
        new = ~earlier.shared(i, j)
        i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(units)) + np.bincount(j, copies[i], len(units))
    return links.astype(np.int64), labels


def near_duplicate_vectors(vectors: DataFrame, cosine: float, vec_id: str = "vec_id", embedding: str = "embedding", trees: int = TREES) -> DataFrame:
    """Per row its ``vec_id``, ``n_links`` (other rows at ``cosine`` or more),
    ``component_id`` (the smallest id within reach by links; null ids come last) and
    ``kept`` (true for the row with that id).

    No link is below ``cosine``, in double precision; few are missed.  Vectors that
    are null, zero, or hold null or non-finite numbers have no links.  Copies are
    compared once, whatever their number, and rows alike in id and vector are
    copies, too."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.xxhash64(embedding).alias("key"))
    least = F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id"))
    copies = staged(rows.groupBy("key").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("n"), least.alias("least")), "vectors")
    n_vectors, width = copies.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, 1)

    sample = copies.select("key", "embedding").orderBy(F.xxhash64("key")).limit(SAMPLE_VECTORS).toArrow()
    _, sample = to_units(to_matrix(sample["embedding"].combine_chunks(), width))
    leaf = max(_FEWEST, LEAF_VECTORS / 2 * len(sample) / max(n_vectors, 1))
    forest = [fit_tree(sample, leaf, cosine, np.random.default_rng(seed)) for seed in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["embedding"], width)
            at, units = to_units(vectors)
            found = [tree.leaves(units) for tree in forest]
            row = np.concatenate([row for row, _ in found])
            leaves = np.concatenate([(number << 32) + leaves for number, (_, leaves) in enumerate(found)])
            order = np.lexsort((leaves, row))
            offsets = np.searchsorted(row[order], np.arange(len(at) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(leaves[order]))
            data = pa.array([vector.tobytes() for vector in vectors[at]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(at)), batch["n"].take(pa.array(at)), data, lists], ["key", "n", "vector", "leaves"])

    placed = staged(copies.select("key", "n", "embedding").mapInArrow(place, "key long, n long, vector binary, leaves array<long>"), "placed")
    entries = placed.select("*", F.explode("leaves").alias("leaf"))
    parts = entries.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF_VECTORS).cast("int").alias("parts"))
    entries = entries.join(parts, "leaf").withColumn("part", F.expr("CAST(pmod(xxhash64(key), parts) AS INT)"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tasks = entries.select("leaf", "part", others, "key", "n", "vector", "leaves").withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    precision = np.float32 if isinstance(copies.schema["embedding"].dataType.elementType, FloatType) else np.float64

    def compare(group: pa.Table) -> pa.Table:
        _, units = to_units(np.frombuffer(b"".join(group["vector"].to_pylist()), precision).reshape(-1, width))
        part, low, high = np.asarray(group["part"]), group["low"][0].as_py(), group["high"][0].as_py()
        a = np.flatnonzero(part == low)
        b = a if low == high else np.flatnonzero(part == high)
        earlier = _Leaves(group["leaf"][0].as_py(), group["leaves"].combine_chunks())
        links, labels = compare_leaf(units, np.asarray(group["n"]), a, b, earlier, cosine)
        keys, at = np.asarray(group["key"]), np.flatnonzero((links > 0) | (labels != np.arange(len(part))))
        return pa.table({"key": keys[at], "links": links[at], "other": keys[labels[at]]})

    compared = tasks.drop("other").groupBy("leaf", "low", "high").applyInArrow(compare, "key long, links long, other long")
    compared = staged(compared, "compared")
    labels = components(compared.where("key != other").select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    known = shuffled_join(copies.drop("embedding"), placed.select("key", F.lit(True).alias("directed")), "key", "left")
    known = known.join(links, "key", "left").join(labels.withColumnRenamed("node", "key"), "key", "left")
    known = known.withColumn("label", F.coalesce("label", "key"))
    groups = known.groupBy("label").agg(F.min("least").alias("group"))
    known = staged(known.join(groups, "label").select("key", "directed", "group", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "groups")
    joined = shuffled_join(rows.select("vec_id", "key"), known, "key")
    component = F.when(F.col("directed"), F.col("group.vec_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.when(F.col("directed"), F.col("n_links")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
