"""Corpus operators against brute force, on rows made up for the tests."""

import gzip
import hashlib
import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casewatch.llm import byte_bpe, decontamination, jobs, kneser_ney, line_dedup, main_text, quality, simhash, suffix_dedup, token_counts, web_archives
from casewatch.llm.components import components
from casewatch.llm.sorted_files import SortedFiles, even_starts
from casewatch.staging import staged

SCHEMA = "doc_id long, text string, row_key string, found int, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns whose names
    the operators use themselves."""
    passage = words(1, 60)
    texts = [None, "", "  \n", "a", words(2, 80), words(2, 80), f"{words(3, 30)} {passage}\n{words(4, 20)}", f"{passage}\n{words(5, 30)}",
             "\n".join(words(i, 8) for i in range(10, 18)), "X\n" + "\n".join(words(i, 8) for i in range(12, 16)) + "\nY", words(6, 20000), "é日本 " * 70]
    rows = [(i, text, "x", 7, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (4, words(7, 60), "x", 7, 1), (None, words(8, 60), None, None, None), (None, None, None, None, None)], SCHEMA)


def test_encoding_equals_the_library(spark, docs):
    path = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        pairs = byte_bpe.BytePairs(file.read(), leaf_chars=5)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(["a", "'", "re", "'s", " ", "  ", "\n", "1", "!", "é", "日本", "the"]) for _ in range(rng.randint(0, 60)))
        assert pairs.encode(text).tolist() == pairs.coder.encode_ordinary(text)
    ids = docs.select("text", byte_bpe.encode(spark, F.col("text"), path).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode(spark, F.col("ids"), path)).collect():
        assert row.back.decode() == (row.text or "")


def test_very_long_white_space():
    """The library can't encode so much white space at once; around it, ids are as in shorter runs."""
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = byte_bpe.BytePairs(file.read())
    for space in (" ", "\n", "\n "):
        text = f"some words{space * (150_000 // len(space))}and more, {space * 7}x"
        assert pairs.encode(text).tolist() == pairs.coder.encode_ordinary(text)
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_000_001
    ids = pairs.encode(text)
    assert b"".join(pairs.tokens[i].as_py() for i in ids.tolist()).decode() == text


def test_a_document_of_very_many_lines(spark):
    """Made-up documents of 60,000 short lines that share half of them."""
    text = lambda low: "\n".join(f"line {i} {i * i}" for i in range(low, low + 60_000))
    rows = spark.createDataFrame([(1, text(0)), (2, text(30_000)), (3, "line 1 1\nelse")], "doc_id long, text string")
    left = {row.doc_id: row for row in line_dedup.drop_repeated_lines(rows).collect()}
    assert [left[i].n_dropped_lines for i in (1, 2, 3)] == [0, 30_000, 0]
    assert left[2].text == "\n".join(f"line {i} {i * i}" for i in range(60_000, 90_000))


def test_benchmark_windows(spark, docs):
    item = words(20, 30)
    items = spark.createDataFrame([("i1", item), ("i2", "Two Words"), ("i3", None), (None, "a"), ("i4", "")], "item_id string, text string")
    text = f"Start {item.upper()} middle, TWO words! end"
    more = docs.unionByName(spark.createDataFrame([(99, text, "x", 1, 1)], SCHEMA))
    found = decontamination.find_items(more, items).withColumn("clean", decontamination.without_words("text", "found.words"))
    row = found.where("doc_id = 99").first()
    assert (row.found["n_words"], len(row.found["words"]), row.found["items"]) == (35, 32, ["i1", "i2"])
    assert row.clean == "Start  middle, ! end"
    unnamed = found.where("doc_id = 3").first()  # holds the item without an id
    assert (unnamed.found["words"], unnamed.found["items"], unnamed.clean) == ([0], [], "")
    assert found.where("size(found.words) > 0").count() == 2 and found.count() == more.count()
    assert decontamination.find_items(docs, items.limit(0)).where("size(found.words) > 0").isEmpty()


def test_each_block_of_items_is_indexed_once(monkeypatch):
    built = []
    monkeypatch.setattr(decontamination, "ItemWindows", lambda items, size: built.append(items) or built[-1])
    blocks = [((str(i), words(i, 20)),) for i in range(5)]
    for _ in range(3):
        assert [decontamination._item_windows(block, 13, 5) for block in blocks] == [list(block) for block in blocks]
    assert len(built) == 5


def test_each_distinct_word_is_encoded_once(monkeypatch):
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = byte_bpe.BytePairs(file.read())
    rng = random.Random(5)
    parts = ["a", "b1", "'s", ".", "é", "日", " ", "  ", "\n", "\u3000", "\x1c"]
    texts = [None, "", " ", "a ", " a", "a \n b", *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000))]

    def expected(texts):
        return [np.array(pairs.coder.encode_ordinary(text or ""), "<u4").tobytes() for text in texts]

    monkeypatch.setattr(byte_bpe, "_PART_BYTES", 5000)
    assert pairs.encode_all(pa.array(texts)[1:]).to_pylist() == expected(texts[1:])
    monkeypatch.undo()
    lengths, encode = [], pairs.encode
    monkeypatch.setattr(pairs, "encode", lambda text: lengths.append(len(text)) or encode(text))
    repeated = [f"{i} {words(9, 200)}" for i in range(100)]
    assert pairs.encode_all(pa.array(repeated)).to_pylist() == expected(repeated)
    assert sum(lengths) < 20 * len(repeated) + len(repeated[0])


def test_ids_of_a_large_batch_leave_in_parts(spark, monkeypatch):
    """A worker passes ids on before it has encoded the whole batch."""
    functions, arrow_udf = [], byte_bpe.F.arrow_udf
    monkeypatch.setattr(byte_bpe.F, "arrow_udf", lambda kind: lambda f: functions.append(f) or arrow_udf(kind)(f))
    monkeypatch.setattr(byte_bpe, "_PART_BYTES", 5000)
    path = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    byte_bpe.encode(spark, F.col("text"), path)
    byte_bpe.encode_checked(spark, F.col("text"), path)
    texts = pa.array([words(i, 100) for i in range(50)] + [None, ""])
    ids, checked = (list(f(iter([texts, texts[:0]]))) for f in functions)
    assert len(ids) == len(checked) > 5 and max(map(len, ids)) < 20
    assert pa.concat_arrays(ids) == pa.concat_arrays([part.field("token_ids") for part in checked])
    assert pa.concat_arrays([part.field("restored") for part in checked]).to_pylist() == [True] * len(texts)


def test_near_duplicates(spark, docs):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values for _ in range(4)]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in set(signed)], "fingerprint long"), 3)
    near = {(a, b) for a, b in itertools.combinations(sorted(set(signed)), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(row) for row in links.collect()} == near
    groups = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs, 3, 3).where("doc_id is not null").collect()}
    assert groups[5] == 4 and groups[0] == groups[1] == groups[2] == 0
    left = simhash.drop_near_duplicates(docs, 3, 3)
    assert left.columns == docs.columns and left.where("doc_id IN (4, 5)").count() == 2  # two texts with id 4
    assert simhash.near_duplicates(docs.limit(0), 3, 3).isEmpty()


def test_fingerprint_variants_are_not_broadcast(spark):
    """Stored fingerprints look small, but have 64 variants each to be joined."""
    stored = staged(spark.createDataFrame([(v,) for v in (0, 1, 3, 2**40)], "fingerprint long"), "fingerprints")
    links = simhash.fingerprint_links(stored, 1)
    assert sorted(map(tuple, links.collect())) == [(0, 1), (0, 2**40), (1, 3)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_linked_documents_are_not_broadcast(spark):
    """Labels and groups grow with the corpus, so none may go through the driver."""
    text = words(2, 400)
    assert 0 < (simhash.text_fingerprint(text, 3) ^ simhash.text_fingerprint(f"{text} end", 3)).bit_count() <= 3
    docs = spark.createDataFrame([(1, text), (2, f"{text} end"), (3, words(3, 400))], "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert sorted(row.doc_id for row in simhash.drop_near_duplicates(docs, 3, 3).collect()) == [1, 3]
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "a long, b long")
    assert {row.node: row.label for row in components(links).collect()} == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_repeated_lines(docs):
    cut = line_dedup.drop_repeated_lines(docs)
    rows = {row.doc_id: row for row in cut.where("doc_id >= 5").collect()}
    assert cut.columns == [*docs.columns, "n_dropped_lines"] and cut.count() == docs.count()
    assert rows[9].text == "X\nY" and rows[9].n_dropped_lines == 4
    assert rows[8].n_dropped_lines == 0 and rows[5].text == ""  # a long line is a run by itself
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_long_passages_on_two_lines(spark):
    passage, short = f"{words(40, 34)}\n\n{words(41, 33)}", f"{words(42, 20)}\n{words(43, 20)}"
    texts = [f"{words(44, 9)}\n{passage}\n{words(45, 9)}", f"{words(46, 9)}\n{passage}\n{words(47, 9)}", passage, short, short + "\n"]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {row.doc_id: row for row in cut.collect()}
    assert [rows[i].n_dropped_lines for i in range(5)] == [0, 2, 2, 0, 0]
    assert rows[1].text == f"{words(46, 9)}\n\n{words(47, 9)}" and rows[2].text == ""


def test_repeated_passages(docs):
    found = {row.doc_id: row for row in suffix_dedup.repeated_passages(docs).collect()}
    assert set(found) == {5, 7, 11}  # the last repeats itself
    assert [tuple(p) for p in found[7].passages] == [(0, 60)] and found[7].sources == [6]
    assert suffix_dedup.repeated_passages(docs.limit(0)).isEmpty()


def repeated_words(texts: list[list[str]]) -> dict[int, set[int]]:
    """By comparing all runs of 50 words: the words of each text that stand in an earlier run."""
    seen, repeated = set(), {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            run = tuple(text[at : at + 50])
            if run in seen:
                repeated.setdefault(i, set()).update(range(at, at + 50))
            seen.add(run)
    return repeated


def test_passages_whose_core_has_many_surroundings(spark):
    core, rng = words(30, 40).split(), random.Random(4)
    versions = [words(100 + i, 8).split() + core + words(200 + i, 8).split() for i in range(12)]
    texts = [words(1000 + i, 20).split() + rng.choice(versions) + words(2000 + i, 20).split() for i in range(80)]
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = suffix_dedup.repeated_passages(rows.repartition(3)).collect()
    assert {row.doc_id: {i for p in row.passages for i in range(*p)} for row in found} == repeated_words(texts)


def test_a_passage_that_fills_many_partitions(spark):
    """Equal suffixes are compared across the ends of partitions and batches."""
    passage = words(50, 70)
    texts = [passage if i % 3 else f"{words(300 + i, 20)} {passage} {words(600 + i, 20)}" for i in range(90)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {row.doc_id: row for row in suffix_dedup.repeated_passages(rows).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 89
    assert {i: {at for p in row.passages for at in range(*p)} for i, row in found.items()} == repeated_words([text.split() for text in texts])
    assert all(row.sources and row.sources[-1] < i for i, row in found.items())


def test_piece_counts_equal_greedy_splitting(spark, docs, tmp_path):
    rng = random.Random(2)
    for _ in range(40):
        pieces = {tuple(rng.choice(b"abc") for _ in range(rng.randint(1, 5))) + ((256,) if rng.random() < 0.5 else ()) for _ in range(20)}
        data = bytes(rng.choice(b"abcd") for _ in range(9))
        symbols, at, n = (*data, 256), 0, 0
        while at < len(symbols):
            size = max((k for k in range(1, len(symbols) - at + 1) if symbols[at : at + k] in pieces), default=0)
            at, n = (at + size, n + 1) if size else (len(symbols), 1)
        automaton = token_counts.PieceAutomaton.of(sorted(pieces))
        assert automaton.lengths(np.frombuffer(data, np.uint8), np.array([0]), np.array([9])).tolist() == [n]
    counts = docs.select("text", token_counts.count_tokens(spark, F.col("text"), jobs.tokenizer_file("word_bpe_49k.json")).alias("c"))
    assert all(row.c.n_words == len((row.text or "").split()) <= row.c.n_tokens for row in counts.collect())


def test_pieces_of_very_long_words(monkeypatch):
    pieces = [(97,), (98,), (97, 97, 98), (97, 98, 97, 98), (98, token_counts.WORD_END), (97, token_counts.WORD_END)]
    automaton = token_counts.PieceAutomaton.of(pieces)
    rng = np.random.default_rng(1)
    data = rng.choice([97, 98], 20_000).astype(np.uint8)
    data[5_000] = 99  # no piece has it
    start, end = np.array([0, 6_000, 6_100, 6_100]), np.array([6_000, 6_100, 20_000, 6_101])
    one_by_one = automaton.lengths(data, start, end)
    monkeypatch.setattr(token_counts, "_FEW_WORDS", 0)
    assert one_by_one[:2].tolist() == automaton.lengths(data, start, end)[:2].tolist() and one_by_one[0] == 1
    short = automaton.lengths(data, np.array([6_100]), np.array([9_100]))
    monkeypatch.undo()
    assert automaton.lengths(data, np.array([6_100]), np.array([9_100])).tolist() == short.tolist()


def test_quality_on_held_out_rows(spark, docs):
    rows = [(i, words(i, 80) if i % 2 else words(i, 80).replace(" ", "*** "), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(labelled.where("doc_id < 300"))
    rated = quality.rate(labelled.where("doc_id >= 300"), model).select("quality", quality.kept(F.col("rating")).alias("kept")).collect()
    assert sum(row.kept == bool(row.quality) for row in rated) >= 98
    rated = quality.rate(docs, quality.fit(labelled.limit(0)), into="found").where("doc_id = 11").first()
    assert rated.found["n_words"] == 70 and rated.found["word_chars"] == 210 and rated.found["n_repeat_words"] == 70


def test_model_probabilities_sum_to_one(spark):
    texts = ["a b a c b", "b a a", "c", None, "a b d"]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    score = lambda text: model.score(pa.array([text], pa.large_string()))[3][0]
    # Texts of one word, by their first word: with all their endings they leave what the empty text and longer ones take.
    assert all(score(text) < 0 for text in ("", "a", "a b", "zz"))
    assert score("a b") > score("a d") > score("a zz") and math.isfinite(score("zz zz"))
    assert model.n_tokens == 17 and model.n_words == 5


def test_model_knows_two_words_of_context(spark):
    texts = ["a x b", "a x b", "c x d", "c x d", "a b", "d c"]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    score = lambda *texts: model.score(pa.array(texts, pa.large_string()))[3]
    right, wrong = score("a x b", "a x d")
    assert right > wrong + 0.3
    every = [" ".join(t) for n in range(8) for t in itertools.product(["a", "b", "c", "d", "x", "unknown"], repeat=n)]
    assert 0.95 < (10 ** score(*every)).sum() < 1


def _interpolated(texts, order):
    """The model's log10 probability of a text, from plain counts of tuples."""
    sentences = [[None] * (order - 1) + text.lower().split() + ["\n"] for text in texts]
    counts = {order: Counter(tuple(s[i - order + 1 : i + 1]) for s in sentences for i in range(order - 1, len(s)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])  # in how many words' wake each run stands
    discounts = {}
    for n, runs in counts.items():
        n1, n2, n3, n4 = (max(1, list(runs.values()).count(k)) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts[n] = [0, *(min(k, max(0.1, d)) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))]

    def likely(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        n, following = len(run), {r: c for r, c in counts[len(run)].items() if r[:-1] == run[:-1]}
        if not following:
            return likely(run[1:])
        taken = sum(discounts[n][min(c, 3)] for c in following.values())
        c = following.get(run, 0)
        return (c - discounts[n][min(c, 3)] + taken * likely(run[1:])) / sum(following.values())

    def score(text):
        sentence = [None] * (order - 1) + text.lower().split() + ["\n"]
        return sum(math.log10(likely(tuple(sentence[i - order + 1 : i + 1]))) for i in range(order - 1, len(sentence)))

    return score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_plain_counts(spark, order):
    rng = random.Random(order)
    text = lambda letters, n: " ".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
    texts = [text("abcdeEfgxyz", 12) for _ in range(60)]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), order=order)
    known = _interpolated([*texts, ""], order)
    new = [text("abcdefgxyzuv", 9) for _ in range(40)] + [""]
    n_tokens, n_known, _, scores = model.score(pa.array(new, pa.large_string()))
    assert scores == pytest.approx([known(t) for t in new], rel=1e-4)
    assert n_tokens.tolist() == [len(t.split()) + 1 for t in new] and n_known.tolist() == [sum(w not in "uv" for w in t.split()) + 1 for t in new]


def test_runs_with_a_frequent_word_share_all_buckets():
    files = SortedFiles("", ("n",), even_starts(7, -(1 << 63), 1 << 63, 1))
    for run in ([np.full(8000, 5), np.arange(8000)], [np.arange(8000), np.full(8000, 5)]):
        assert np.bincount(files.bucket(kneser_ney._keys(run)), minlength=8).min() > 800


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Title &amp; more</h1><p>First <b>bold</b>
      text.<script>var a = "</p>";</script></p><div class=ad>Buy!</div><p>Last.</article><section id="comments"><p>Nice one</p></section><footer>(c)</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst bold text.\nLast."
    assert [main_text.main_text(p) for p in ("", "<p>", "plain", "<div class=menu><article><p>x")] == ["", "", "plain", "x"]


def test_main_text_on_both_sides_of_a_gap():
    parts = [words(50, 60), words(51, 60), words(52, 40), words(53, 40)]
    gap = "<div class=ad>Buy!</div>" * 3
    body = f"<p>{parts[0]}<p>{parts[1]}{gap}<p>{parts[2]}<p>{parts[3]}"
    assert main_text.main_text(f"<div>{body}</div>{gap}<p>(c) us").split("\n") == parts
    links = "<ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul>"
    assert main_text.main_text(f"{links}<article>{links}{body}{gap}<p>End.{links}</article>{links}").split("\n") == ["One", "Two", *parts, "End.", "One", "Two"]


def test_short_articles_and_short_blocks():
    talk = "<p>Yes.<p>No.<p>Maybe."
    gap = "<div class=ad>Buy!</div>" * 3
    discussion = "".join(f"<div><p>{words(i, 80)}</div>" for i in range(60, 66))
    assert main_text.main_text(f"<article><p>Short news.{gap}{talk}</article><h2>What readers say</h2>{discussion}") == "Short news.\nYes.\nNo.\nMaybe."
    assert main_text.main_text(f"<div>Site</div><div><p>{words(70, 60)}{gap}{talk}</div>{gap}<div>(c) us</div>") == f"{words(70, 60)}\nYes.\nNo.\nMaybe."


@pytest.mark.parametrize("piece", ["<a ", "<a href='", '<a "', "<script ", "<div>", "</div>", "<div><p>x</div></div>", "<!-- ", "< "])
def test_broken_pages_are_read_once(piece):
    """Made-up markup of 1 MB, never closed."""
    started = time.monotonic()
    main_text.main_text(f"<p>{words(80, 60)}" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 8


def test_main_text_keeps_sections_named_by_their_titles():
    page = """<article><h2 id="related-work">Related work</h2><section id="social-impact" class="search-engines"><p>Impact</p></section>
      <div class="header">Top</div><div class="share-buttons">Share</div><div class="wide ad">Buy!</div><div role="navigation">Next</div></article>"""
    assert main_text.main_text(page) == "Related work\nImpact\nTop"


def test_archives(spark):
    same = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + b"p" * 1200
    contents = [same, b"HTTP/1.1 200 OK\r\n\r\nshort", same, b"plain"]
    archives = []
    for version in "12":
        more = " 200 - - 0 f" if version == "2" else ""
        about = f"{version} 0 x\n".encode()
        parts = [f"filedesc://f 0.0.0.0 20200101000000 text/plain{more} {len(about)}\n".encode(), about]
        parts += [f"http://e/{i} 1.2.3.4 20200101000000 text/html{more} {len(c)}\n".encode() + c + b"\n" for i, c in enumerate(contents)]
        archives.append((f"v{version}", b"".join(parts)))
    table = spark.createDataFrame([*archives, ("empty", b""), ("none", None)], "path string, content binary")
    folder = web_archives.new_archive_folder(table)
    rows = web_archives.read(web_archives.convert(table, folder, F.lit(None).cast("long")), folder).collect()
    kinds = sorted(row.record_type for row in rows)
    assert kinds == ["resource"] * 2 + ["response"] * 3 + ["revisit"] * 3
    assert {row.refers_to for row in rows} - {None} == {row.record_id for row in rows if row.payload_bytes == 1200}
    assert {row.payload_digest for row in rows if row.record_type == "revisit"} == {hashlib.sha1(b"p" * 1200).hexdigest()}


def test_damaged_archives(spark):
    """Made-up archives with a bad length, a stray line, a cut-off record and cut-off compression."""
    record = lambda i, size=None: f"http://e/{i} 1.2.3.4 20200101000000 text/html {size or 5}\n".encode() + b"body%d\n" % i
    archives = {
        "length": record(1) + record(2, "five") + record(3), "stray": record(1) + b"what is this\n\nand this\n" + record(2),
        "cut": record(1) + record(2, 900), "packed": gzip.compress(record(1)) + gzip.compress(record(2))[:-12],
    }
    table = spark.createDataFrame(list(archives.items()), "path string, content binary")
    problems = {(row.source, row.position, row.problem) for row in web_archives.unreadable(table).collect()}
    size = len(record(1))
    assert {(s, p) for s, _, p in problems} == {("length", "no header line"), ("stray", "no header line"), ("cut", "shorter than its length"), ("packed", "damaged compression")} | {("packed", "shorter than its length")}
    assert {at for source, at, _ in problems if source != "packed"} == {size}
    folder = web_archives.new_archive_folder(table)
    rows = web_archives.read(web_archives.convert(table, folder, F.lit(None).cast("long")), folder).groupBy("url").count().collect()
    assert {row.url: row["count"] for row in rows}.items() >= {"http://e/1": 4, "http://e/3": 1}.items()


def test_pipeline_keeps_columns(spark, small_dir):
    docs = corpus_pipeline.read_table(spark, small_dir, "documents").withColumn("found", F.lit(1)).withColumn("rating", F.lit(2))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns and not docs.isEmpty()
    assert corpus_pipeline.encode_tokens(spark, docs, small_dir).where("NOT restored").isEmpty()


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """Made-up documents: null and empty texts, repeated rows, a missing id, ties, a very
    long text, benchmark passages and a repeated run of lines."""
    item, good, run = words(90, 40), words(91, 300), "\n".join(words(i, 9) for i in range(92, 98))
    texts = [
        (1, good), (1, good), (2, good), (3, None), (4, ""), (5, f"{words(99, 900)} {item} {words(100, 900)}"), (6, item * 2), (None, words(101, 120)),
        (7, f"{words(102, 100)}\n{run}"), (8, f"{words(103, 100)}\n{run}\n{words(104, 100)}"), (9, "\n".join(words(i, 12) for i in range(200, 3200))),
    ]
    rows = [(doc_id, text, "en", None, None if text is None else len(text), 7) for doc_id, text in texts]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key int")
    folder, empty = str(tmp_path / "some"), str(tmp_path / "none")
    for path, part in ((folder, documents), (empty, documents.limit(0))):
        part.write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert sorted(str(row.doc_id) for row in tokens) == ["1", "5", "7", "8", "9", "None"] and all(row.restored for row in tokens)
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = byte_bpe.BytePairs(file.read())
    left = {row.doc_id: pairs.decode(pa.array([bytes(row.token_ids)]))[0].as_py().decode() for row in tokens}
    assert left[1] == good and left[9] == texts[-1][1]
    assert left[5] == f"{words(99, 900)}  {words(100, 900)}" and left[8] == f"{words(103, 100)}\n{words(104, 100)}"
    assert corpus_pipeline.run(spark, empty).isEmpty()
