"""Repeated passages, target samples and source divergence against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashcycle.llm import divergence, repeats, resampling
from cashcycle.llm.suffix_sort import sort_suffixes
from tests.llm.test_text_operators import documents, odd, prose

ASCII_LOWER = {k: k + 32 for k in range(65, 91)}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(0, 3))
def test_suffixes_are_sorted_with_their_common_prefixes(part, times):
    text = part * times + part[:7] + [0]
    order = sorted(range(len(text)), key=lambda k: text[k:])
    shared = [0] + [next(k for k in range(len(text)) if text[a + k] != text[b + k]) for a, b in zip(order, order[1:])]
    found, common = sort_suffixes(np.array(text))
    assert (found.tolist(), common.tolist()) == (order, shared)


def without_repeats(texts, length):
    """(kept, removed, spans) of every text, from all strings of the length."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {k + j for k in range(len(d) - length + 1) if times[d[k:k + length]] > 1 for j in range(length)}
        out.append((bytes(b for k, b in enumerate(d) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone)))
    return out


@pytest.mark.parametrize("crowd", [1, 1000])
def test_repeated_passages_go_wherever_they_begin(spark, crowd):
    draw = random.Random(5)
    passages = [prose(600 + k, 40) for k in range(4)]
    texts = [prose(k, 30) + draw.choice(passages)[draw.randrange(30):] + prose(k + 70, 20) for k in range(40)]
    texts += [texts[0], texts[0] + "é", "ab" * 200, "x" * 130, "x" * 99, passages[0] * 2, None, "", "é" * 80]
    found = repeats.remove_repeats(documents(spark, texts), length=100, width=25, crowd=crowd).collect()
    got = {r.doc_id: (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans) for r in found}
    assert got == dict(enumerate(without_repeats(texts, 100)))
    assert got[40][0] == b"" and got[44][1] == 0 and found[0].key == "clash"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_spans_hash_as_crc32():
    data = np.frombuffer(random.Random(2).randbytes(3000), np.uint8)
    spans = [(0, 1), (5, 63), (5, 64), (5, 65), (9, 128), (9, 300), (0, 3000), (2999, 1)]
    found = resampling.crc_of_spans(data, *(np.array(x) for x in zip(*spans)))
    assert found.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in spans]


def test_samples_resemble_the_target(spark):
    texts = [prose(k, 15 + k, 50 if k % 3 else 400) for k in range(60)] + ["", None, "Ünï-CODE x" * 9, "w" * 5000 + " tail", prose(1, 16, 50)]
    target = [prose(900 + k, 60, 50) for k in range(5)] + [None]
    docs, goal = documents(spark, texts), documents(spark, target)
    s, t = (Counter(zlib.crc32(f.encode()) % 10_000 for x in part for f in features(x)[1]) for part in (texts, target))
    want = []
    for k, text in enumerate(texts):
        n, own = features(text)
        gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
        weight = sum(gain(zlib.crc32(f.encode()) % 10_000) for f in own) // max(1, len(own))
        noise = (int(sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want.append((k, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) // 4])}
    assert {tuple(r) for r in resampling.resample(docs, goal).collect()} == {(*r, ranks.get(r[0])) for r in want}
    assert {r.doc_id for r in resampling.draw_documents(docs, goal).collect()} == set(ranks)


def test_sources_differ_by_their_terms(spark):
    sources, langs = ("a", "b", "c", None), ("en", "de", None)
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [prose(k, 30, 12 + k % 4 * 6).translate(letters) for k in range(96)] + [None, "", "Ünï 12 W"]
    rows = [((t or ""), langs[k % 3] or "", sources[k % 4] or "") for k, t in enumerate(texts)]
    want = set()
    for lang in {r[1] for r in rows}:
        terms = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(ASCII_LOWER))) for t, x, s in rows if x == lang]
        kept = [w for w, n in Counter(w for _, own in terms for w in set(own)).items() if n >= 5]
        counts = {s: Counter(w for x, own in terms if x == s for w in own) for s in {s for s, _ in terms}}
        whole = sum(counts.values(), Counter())
        shares = lambda c: {w: 1 + 10 ** 9 * (c[w] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for w in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s, c in counts.items():
            p, q = shares(c), shares(whole)
            parts = {"pair": [(-sum(gap(p[w], shares(counts[o])[w]) for w in kept), o) for o in counts if o != s],
                     "term": [(-gap(p[w], q[w]), w) for w in kept if c[w] and p[w] > q[w]]}
            want |= {(lang, s, part, item, -v, k + 1) for part, found in parts.items()
                     for k, (v, item) in enumerate(sorted(found)) if part == "pair" or k < 3}
    docs = documents(spark, texts, sources, langs)
    assert {tuple(r) for r in divergence.source_divergence(docs, min_docs=5, top=3).collect()} == want
    assert {r.value for r in divergence.source_divergence(docs, min_docs=1000).collect()} == {0}


def test_documents_without_repeats_keep_their_other_text(spark, tmp_path):
    passage = " ".join(f"é{k}" for k in range(200))  # made up for the test
    documents(spark, [f"ê one {passage}", f"è two {passage}", "alone", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {0: "ê one", 1: "è two", 2: "alone", 3: ""}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_rows_and_empty_tables(spark, rows):
    docs = odd(spark) if rows == "odd" else odd(spark).limit(0)
    n = docs.count()
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == [*docs.columns, "repeats"] and cleaned.count() == n
    assert resampling.resample(docs, docs).count() == n
    assert resampling.draw_documents(docs, docs).columns == docs.columns
    assert (divergence.source_divergence(docs).count() > 0) == (n > 0)
