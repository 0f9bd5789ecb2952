"""The corpus jobs on whole tables against plain definitions of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import duckdb
import pytest
import tiktoken
import tiktoken.load
import xxhash

from casewatch.llm import byte_bpe, jobs, main_text
from casewatch.llm.line_dedup import LONG_LINE_WORDS, RUN_LINES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(data_dir, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{name}.parquet' ORDER BY 1").fetchall()


@pytest.fixture(scope="module")
def texts(data_dir):
    return {doc_id: text or "" for doc_id, text in table(data_dir, "documents", "doc_id, text")}


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def results(frame, columns):
    assert set(columns) < set(frame.columns)
    return {row[0]: tuple(row)[1:] for row in frame.select(frame.columns[0], *columns).collect()}


def test_quality_counts(spark, data_dir, texts):
    def expected(text):
        words, seen, copies = spaced(text), set(), 0
        for line in text.split("\n"):
            copies += bool(spaced(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed

    found = results(jobs.quality_verdicts(spark, data_dir), ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])
    assert {doc_id: row[:-1] for doc_id, row in found.items()} == {doc_id: expected(text) for doc_id, text in texts.items()}
    assert not any(kept for *_, failed, kept in found.values() if failed)


def test_benchmark_words(spark, data_dir, texts):
    alphanumeric = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or "").encode())
    windows = defaultdict(set)
    for item_id, text in table(data_dir, "benchmark", "item_id, text"):
        words = alphanumeric(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item_id))
    sizes = {len(window) for window in windows}

    def expected(text):
        words, hit, items = alphanumeric(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        return len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)

    found = results(jobs.benchmark_contamination(spark, data_dir), ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    assert found == {doc_id: expected(text) for doc_id, text in texts.items()}


def test_fingerprints_and_groups(spark, data_dir, texts):
    def fingerprint(text):
        words = spaced(lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    group = {mark: min(d for d, m in marks.items() if m == mark) for mark in set(marks.values())}
    near = [(a, b) for a in group for b in group if a < b and (a ^ b).bit_count() <= 3]
    for _ in group:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    found = results(jobs.near_duplicate_groups(spark, data_dir), ["fingerprint", "component_id"])
    assert found == {doc_id: (f"{mark:016x}", group[mark]) for doc_id, mark in marks.items()}


def test_tokens(spark, data_dir, texts):
    library = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(jobs.tokenizer_file("byte_bpe_50k.tiktoken")), special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    ids = {doc_id: library.encode_ordinary(text) for doc_id, text in texts.items()}
    expected = {doc_id: (len(ids[doc_id]), sha(b"".join(i.to_bytes(4, "little") for i in ids[doc_id])), sha(text.encode())) for doc_id, text in texts.items()}
    assert results(jobs.token_digests(spark, data_dir), ["n_tokens", "ids_sha256", "decoded_sha256"]) == expected


def test_base_scores(spark, data_dir, texts):
    tokens = {doc_id: [*spaced(lowered(text)), None] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(token for doc_id, words in tokens.items() if not held_out[doc_id] for token in words)
    n = counts.total()
    found = results(jobs.language_model_scores(spark, data_dir), ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    assert found.keys() == texts.keys()
    for doc_id, words in tokens.items():
        assert found[doc_id][:4] == (held_out[doc_id], len(words), sum(w in counts for w in words), n)
        assert found[doc_id][4] == pytest.approx(sum(log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words))
    assert sum(score - base for *_, base, score in found.values()) > 0  # context helps


def test_repeated_lines(spark, data_dir, texts):
    first, dropped = {}, defaultdict(set)
    for doc_id in sorted(texts):
        lines = [(i, line.strip(" ")) for i, line in enumerate(texts[doc_id].split("\n")) if line.strip(" ")]
        n_words = [line.count(" ") + 1 for _, line in lines]
        runs = [(i, i + RUN_LINES) for i in range(len(lines) - RUN_LINES + 1)]
        runs += [(i, i + 1) for i, n in enumerate(n_words) if n >= LONG_LINE_WORDS]
        runs += [(i, i + 2) for i in range(len(lines) - 1) if n_words[i] + n_words[i + 1] >= LONG_LINE_WORDS]
        for low, high in sorted(runs):
            key = tuple(line for _, line in lines[low:high])
            if first.setdefault(key, (doc_id, low)) != (doc_id, low):
                dropped[doc_id] |= {i for i, _ in lines[low:high]}
    found = results(jobs.deduplicated_lines(spark, data_dir), ["text", "n_dropped_lines"])
    for doc_id, text in texts.items():
        left = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped[doc_id])
        assert (found[doc_id][0] or "", found[doc_id][1]) == (left, len(dropped[doc_id])), doc_id


def test_page_texts(spark, data_dir):
    found = results(jobs.page_texts(spark, data_dir), ["url", "text", "n_chars"])
    expected = {page_id: (url, main_text.main_text(html or "")) for page_id, url, html in table(data_dir, "pages", "page_id, url, html")}
    assert found == {page_id: (url, text, len(text)) for page_id, (url, text) in expected.items()}
    assert not any("<" in text and ">" in text for _, text in expected.values())
