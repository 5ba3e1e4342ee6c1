"""Secrets, repeated passages, benchmark hits and word counts against plain versions of their rules.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import pytest

from loglens.llm import decontamination, language_model, paragraphs, secret_scan

RNG = random.Random(9)
KEY = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
VOCABULARY = ["".join(RNG.choices("abcdefghilmnoprstuv", k=RNG.randint(3, 8))) for _ in range(700)]


def key(n):
    return "".join(RNG.choices(KEY, k=n))


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_known_secret_forms(spark):
    kinds = [(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, re.I | re.A),
             ("(AKIA[A-Z0-9]+)", 18, 0), ("([0-9a-f]+)", 16, 0)]
    bits = ["password=", "API_KEY: '", "Token = ", "AKIA", "é ", "\n", "0123abcd", "0123456789abcdef", "ABCDEFGH12345678"]
    texts = [None, "", *("".join(RNG.choices([*bits, key(8), prose(2)], k=9)) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, spans string")
    for r in secret_scan.scan_secrets(docs).collect():
        found = [[m.span() for m in re.finditer(p, texts[r.doc_id] or "", flags) if len(m[1]) >= least]
                 for p, least, flags in kinds] if r.doc_id < len(texts) else None
        if found is None:
            continue
        assert [r.n_assign, r.n_access, r.n_hex] == list(map(len, found))
        listed = sorted((start, k, end) for k, spans in enumerate(found) for start, end in spans)
        named = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in listed)
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest()
        assert set(filter(None, named.split(","))) <= set(r.spans.split(","))


def test_a_long_run_of_one_letter_is_no_secret():
    text = " ".join([*(key(40) for _ in range(300)), "A" * 12_000])
    found = secret_scan.random_runs(text)
    assert len(found) > 250 and all(end - start == 40 for start, end in found)


def test_many_finds_in_one_text_take_linear_time():
    def seconds(n):
        text = " ".join(f"token={key(20)} {key(40)}" for _ in range(n))
        begun = time.process_time()
        secret_scan.find_secrets(text)
        return time.process_time() - begun

    seconds(500)
    assert seconds(8000) < 20 * seconds(1000)


def left_over(docs):
    """How often each word stands in texts once removed passages are cut out."""
    words = {r.doc_id: r.text.split() for r in docs.collect()}
    for r in paragraphs.repeated_passages(docs).where("removed").collect():
        words[r.doc_id][r.start_word:r.start_word + r.n_words] = [None] * r.n_words
    return Counter(w for text in words.values() for w in text if w)


def test_one_copy_of_touching_passages_is_left(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame(list(enumerate([a, f"{a}\n{b}", b, f"{b}\n{a}\n{c}"])), "doc_id long, text string")
    assert left_over(docs) == Counter((a + " " + b + " " + c).split())


@pytest.mark.parametrize("n, least", [(30, 8), (40, 48), (51, 80)])
def test_passages_inside_other_sentences(spark, n, least):
    """All passages of over 50 words are found wherever they are set in, of shorter ones a part."""
    shared = [prose(n) for _ in range(40)]
    texts = [f"{prose(RNG.randint(20, 60))} {p} {prose(RNG.randint(20, 60))}" for p in shared * 2]
    docs = spark.createDataFrame([*enumerate([*texts, *(prose(200) for _ in range(60))])], "doc_id long, text string")
    found = {r.doc_id for r in paragraphs.repeated_passages(docs).collect()}
    assert found <= set(range(80)) and len(found) >= least


def test_benchmark_hits(spark):
    items = [(str(i), prose(n)) for i, n in enumerate([3, 8, 12, 13, 14, 40, 60])] + [("x", "go " * 50), ("y", ""), ("z", None)]
    texts = [None, "", *(" ".join(RNG.sample([prose(RNG.randint(0, 90)), RNG.choice(items[:7])[1], RNG.choice(items[:7])[1]], 3))
                         for _ in range(120)), "go " * 200, "Go, go! " * 5]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(item)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontamination.find_benchmark_passages(docs, benchmark).collect():
        own, hit, names = words(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(names), digest)


def test_word_frequencies_of_the_language_model(spark):
    texts = [None, "", "A b a", *(prose(RNG.randint(0, 50)) for _ in range(200))]
    rows = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""], zlib.crc32(str(i).encode()) % 10 == 0)
            for i, t in enumerate(texts)]
    counts = Counter(w for _, words, held in rows if not held for w in words)
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    for i, words, held in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
