"""Fill-in-the-middle examples, filter audits and near-duplicate vectors against
brute force, on rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from casewatch.llm import fill_in_middle, filter_audit, jobs, vector_forest


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with nulls, copies, empty and long texts, and columns whose
    names the operators use themselves."""
    rng = random.Random(5)
    kinds = ["ab", "ab cd ef", "The # sign", "LOUD WORDS", "<P> marked", "", None, "é日本\n\U0001f600 x"]
    texts = [*kinds, *(" ".join(rng.choice(["up", "DOWN", "a$", "le", "ri", str(rng.random())]) for _ in range(rng.randint(30, 90))) for _ in range(80))]
    texts += rng.choices(texts, k=120) + ["x\U0001f600" * 30_000]
    rows = [(i, text, rng.choice(["web", "book", None]), "x", 3) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, draw string, n int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in rng.sample(range(len(rows)), 90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, labels


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_examples(spark, tables):
    folder, rows, _ = tables
    expected = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        draws = [int(_sha(f"1:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
        n = len(text)
        a, b = sorted(d % (n + 1) for d in draws[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
            expected[doc_id] = (n, "plain", None, None, _sha(text), _sha(text))
        elif draws[3] % 100 < 20:
            expected[doc_id] = (n, "spm", a, b - a, _sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), _sha(text))
        else:
            expected[doc_id] = (n, "psm", a, b - a, _sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), _sha(text))
    assert {row.doc_id: tuple(row)[1:] for row in jobs.fill_in_middle_digests(spark, folder).collect()} == expected
    assert {form for _, form, *_ in expected.values()} == {"plain", "spm", "psm"}


def test_examples_cut_between_lines_and_keep_other_columns(spark, tables):
    docs = spark.createDataFrame([(1, "a\nb\n\nlast", "x"), (None, "one\n", None), (2, None, None)], "doc_id long, text string, draw string")
    cut = fill_in_middle.rearrange(docs, "n", unit=r"(?:[^\n]*\n|[^\n]+)", seed=4)
    assert cut.columns == ["doc_id", "text", "draw", "n"]
    rows = cut.withColumn("back", fill_in_middle.restore(cut.n.output, cut.n.form)).collect()
    assert {row.doc_id: (row.n.n_units, row.back) for row in rows} == {1: (4, "a\nb\n\nlast"), None: (1, "one\n"), 2: (0, "")}
    assert fill_in_middle.rearrange(docs.limit(0), "n").isEmpty()


def _fails(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * capitals > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }


def test_filter_audit_equals_applying_every_order(spark, tables):
    folder, rows, labels = tables
    quality, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    seen, failures = set(), {}
    for doc_id, text, *_ in rows:
        failures[doc_id] = {f for f, failed in {**_fails(text or ""), "E": (text or "") in seen}.items() if failed}
        seen.add(text or "")
    expected = {}
    for part in {source or "" for _, _, source, *_ in rows}:
        ids = {doc_id for doc_id, _, source, *_ in rows if (source or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in failures[d]}
                failing = {d for d in ids if f in failures[d]}
                left -= gone
                shapley[f] += len(gone)
                alone = sum(failures[d] == {f} for d in ids)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, len(gone & quality), len(gone & toxic), f]
        for (p, *_), row in expected.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    got = {(row.part, row.filter_order, row.step): list(row)[3:] for row in jobs.filter_interactions(spark, folder).collect()}
    assert got == expected


def test_removal_ranges_cover_every_order_once():
    for n in (1, 3, 4):
        for failed in range(1, 1 << n):
            ranks = [rank for mask, _, low, high in filter_audit.removal_ranges(n) if mask == failed for rank in range(low, high)]
            assert sorted(ranks) == list(range(len(list(itertools.permutations(range(n))))))


def _brute_force(vectors, cosine):
    ids = [i for i, v in vectors if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    known = dict(vectors)
    width = max(len(known[i]) for i in ids)
    units = np.array([known[i] + [0.0] * (width - len(known[i])) for i in ids])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= cosine
    component = {i: i for i, _ in vectors}
    changed = True
    while changed:
        changed = False
        for row, i in enumerate(ids):
            least = min(component[ids[k]] for k in np.flatnonzero(linked[row]))
            if least < component[i]:
                component[i], changed = least, True
    links = dict.fromkeys(component, 0) | {i: int(linked[row].sum()) - 1 for row, i in enumerate(ids)}
    return {i: (links[i], component[i]) for i in component}


@pytest.fixture(scope="module")
def vectors():
    """Loose vectors, near-duplicates at many distances, a group of copies, a dense
    group of near copies, and odd rows."""
    rng = np.random.default_rng(2)
    loose = rng.normal(size=(700, 24))
    near = np.repeat(loose[:150], 3, axis=0) + rng.normal(size=(450, 24)) * rng.uniform(0.05, 0.45, (450, 1))
    dense = loose[0] + rng.normal(size=(300, 24)) * 0.1
    rows = np.concatenate([loose, near, np.repeat(loose[5:6], 200, axis=0), dense]).astype(np.float32).astype(float).tolist()
    odd = [None, [], [0.0] * 24, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0], [2.0, 0.1]]
    return list(enumerate([*rows, *odd]))


def test_near_duplicate_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_VECTORS", 128)  # several levels and parts of leaves on few rows
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {row.vec_id: row for row in vector_forest.near_duplicate_vectors(rows, 0.9).collect()}
    expected = _brute_force(vectors, 0.9)
    assert got.keys() == expected.keys()
    assert all(row.n_links <= expected[i][0] for i, row in got.items())  # no pair counts twice, none is below the limit
    assert sum(row.n_links for row in got.values()) >= 0.95 * sum(n for n, _ in expected.values())
    assert sum(row.component_id == expected[i][1] for i, row in got.items()) >= 0.95 * len(got)
    assert all(row.kept == (row.component_id == i) for i, row in got.items())
    monkeypatch.undo()
    some = [v for v in vectors if v[0] % 3 == 0 or v[0] > 1649]
    whole = vector_forest.near_duplicate_vectors(spark.createDataFrame(some, "vec_id long, embedding array<double>"), 0.9)
    assert {row.vec_id: (row.n_links, row.component_id) for row in whole.collect()} == _brute_force(some, 0.9)  # one leaf is exact
    assert vector_forest.near_duplicate_vectors(rows.limit(0), 0.9).isEmpty()
