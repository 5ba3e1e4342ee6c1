"""Corpus operators on small tables against plain versions of their rules.

All texts, keys and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loglens.llm import (common, decontamination, language_model, licenses, linking, near_duplicates, packing,
                         paragraphs, quality, rans, secret_scan, token_counts, token_files)
from loglens.llm.tokens import JsonTokenizer, PieceCounter, tokenizer_file

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghilmnoprstuv", k=RNG.randint(2, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text: str, places: int) -> str:
    words = text.split()
    for place in RNG.sample(range(len(words)), places):
        words[place] = "other"
    return " ".join(words)


BASE = prose(200)
TEXTS = [None, "", " \n\t", "one", "one two", "One TWO", BASE, BASE, BASE.upper(), edited(BASE, 2), edited(BASE, 4),
         edited(BASE, 40), *(prose(n) for n in (3, 40, 60, 90, 3000)), "é ́ß ~ \x1c <|endoftext|>  x\n\n y", "ab " * 80]
SCHEMA = "doc_id long, text string, n_chars long, row string, rank long, digest string, hash long"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a repeated row, a row without id, and column names the operators use themselves."""
    rows = [(i + 1, t, len(t or ""), "x", 1, None, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, BASE, 1, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, none):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: shingle_set(t) for i, t in rows_of(docs) if i is not None}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    expected = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert found == expected | {(None, len(shingle_set(BASE)), None, True)}
    left = near_duplicates.drop_near_duplicates(docs).select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in left) == sorted([0, *(i for i in root if root[i] == i)])
    assert near_duplicates.near_duplicates(none).count() == 0


def test_mixed_buckets_are_searched_whole():
    """Members that differ from the smallest one are still compared with each other."""
    import pyarrow as pa

    texts = [BASE, edited(BASE, 9), prose(120)]
    texts += [edited(texts[1], 1), edited(texts[2], 1)]
    sets = [near_duplicates.shingles(near_duplicates.WordHashes().of(t.encode().split()), 5) for t in texts]
    signatures = [linking.signature(s) for s in sets]
    table = pa.table({
        "node": list(range(5)), "component": list(range(5)), "block": [0] * 5, "i": [0] * 5, "j": [0] * 5,
        "is_pivot": [True] + [False] * 4, "signature": [s.tobytes() for s in signatures],
        "shingles": [s.tobytes() for s in sets], "band": [0] * 5})
    shared = {(a, b) for a, b in combinations(range(1, 5), 2)
              if (signatures[a][:4] == signatures[b][:4]).all() and linking.linked(sets[a], sets[b])}
    found = linking._block_links(table, 32, 4, True)
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)) == shared


def test_signature_bound_keeps_similar_pairs():
    assert linking.least_matches(256) < 0.75 * 256
    assert linking.least_matches(256, miss=1e-9) < linking.least_matches(256, miss=1e-3)


def test_decontamination_finds_every_shared_window(spark, docs, none):
    words = BASE.split()
    items = [(1, prose(5) + " " + " ".join(words[50:63]) + " " + prose(5)), (2, " ".join(words[100:112])),
             (3, "one, TWO!"), (4, None), (5, ""), (None, " ".join(words[20:40])), (1, prose(30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    expected = []
    for doc_id, text in rows_of(docs):
        own, hit, found = fold(text), set(), set()
        for item, passage in items:
            other = fold(passage)
            size = min(13, len(other))
            windows = {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else set()
            for k in range(len(own) - size + 1 if size else 0):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= {item} - {None}
        expected.append((doc_id or 0, len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own)))
    got = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got) == sorted(expected)
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not e[-1] for e in expected)
    assert decontamination.find_benchmark_passages(none, benchmark).count() == 0


def test_tokens_equal_the_libraries():
    texts = [t or "" for t in TEXTS] + [" a", "a ", "a  b", "x \n y", "it's 'S", "▁ b", "\n\nq",
                                         "~", "~100", "a ~b ~~", "\nabc def", "\n"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = JsonTokenizer(tokenizer_file(name))
        whole = own.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(x, "<u4").tolist() for x in own.ids(texts)] == [e.ids for e in whole]
    counter = PieceCounter(tokenizer_file("piece_bpe_32k.model"))
    assert counter.counts(texts) == [len(counter.model.encode(t)) for t in texts]


def test_token_counts(docs, none):
    model = tokenizer_file("piece_bpe_32k.model")
    encode = PieceCounter(model).model.encode
    got = token_counts.count_tokens(docs, model, limit=100).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == sorted(
        (i or 0, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 100) for i, t in rows_of(docs))
    assert token_counts.count_tokens(none, model).count() == 0


def test_token_files_round_trip(spark, docs, none, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = JsonTokenizer(path).tokenizer
    token_files.write_token_files(token_files.tokenize(docs, path), str(tmp_path / "full"))
    got = token_files.read_token_files(spark, str(tmp_path / "full")).orderBy("start").collect()
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in rows_of(docs))
    texts, start = {i: t for i, t in rows_of(docs)}, 0
    for row in got:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(token_files.tokenize(none, path), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 257, 70_000, 150_000])
def test_segments_decode_apart(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint16)
    table = rans.FrequencyTable(np.bincount(ids, minlength=1 << 16))
    states, words = rans.encode(ids, table)
    size = rans.LANES * rans.SEGMENT_STEPS
    for k in reversed(range(len(states))):
        part = ids[k * size:(k + 1) * size]
        assert (rans.decode_segment(states[k], words[k], len(part), table) == part).all()


@pytest.mark.parametrize("lengths", [[], [2048], [700] * 50, [1, 2047, 5, 3], list(range(1, 2049)) * 2])
def test_plan_places_every_length_once(lengths):
    counts = np.bincount(lengths, minlength=2049).astype(np.int64)
    fill, seen = {}, np.zeros(2049, np.int64)
    for length, _, repeats, first, offset in sorted(packing.plan(counts).tolist(), key=lambda s: s[4]):
        for sequence in range(first, first + repeats):
            assert fill.get(sequence, 0) == offset
            fill[sequence] = offset + length
        seen[length] += repeats
    assert (seen == counts).all() and all(n <= 2048 for n in fill.values())
    assert len(fill) <= 1.02 * max(-(-sum(lengths) // 2048), len(lengths) / 2 if lengths == [700] * 50 else 0) + 1


def test_packed_ids(docs, none):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = JsonTokenizer(path).tokenizer
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, {})[r.piece] = (r.start, r.ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text in rows_of(docs):
        data = b"".join(ids for _, (_, ids) in sorted(pieces[doc_id].items()))
        assert np.frombuffer(data, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(none, path).count() == 0


def test_quality_measures(docs, none):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated))

    got = quality.quality_rules(docs).collect()
    expected = [(i or 0, *brute(t)) for i, t in rows_of(docs)]
    assert sorted((r.doc_id or 0, *r[2:7]) for r in got) == sorted(expected)
    assert {r.base_failed for r in got if r.doc_id == 19} == {True}
    assert quality.keep_good_documents(docs).count() == sum(r.kept for r in got)
    assert quality.keep_good_documents(none).count() == 0


def test_repetition_rejects_and_one_repeated_line_does_not():
    hashes = quality.WordHashes()
    line = prose(20)
    rows = [quality.measure(t.encode(), hashes) for t in (
        f"{prose(60)}\n{line}\n{line}\n{line}\n{line}", f"{prose(100)}\n{prose(9)}\n{prose(50)}")]
    assert quality.verdict(rows)[1].tolist() == [False, True]


def test_secrets(spark, none):
    key = "q7Zr1Lw9Xc4Vb8Nm2Kj6Hg3Fd5Sa0PoIuYtReWQz"
    text = f"é password = 'abcdefghijkl' and AKIAABCDEFGHIJKLMN, {'0a1b' * 5} or {key} token: short"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "an internationalizationofthings_and_more")], "doc_id int, text string")
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    kinds = {s.split(":")[0]: text[int(s.split(":")[1]):int(s.split(":")[2])] for s in rows[1].spans.split(",")}
    assert kinds == {"assign": "password = 'abcdefghijkl", "access": "AKIAABCDEFGHIJKLMN", "hex": "0a1b" * 5, "random": key}
    assert rows[2].spans == rows[3].spans == ""
    clean = secret_scan.redact_secrets(docs).collect()[0].text
    assert clean.count("[secret]") == 4 and key not in clean
    assert secret_scan.redact_secrets(none).count() == 0


def test_licenses(spark, none):
    mit = next(t for n, t in licenses.KNOWN if n == "MIT" and len(t) > 100)
    texts = [f"Copyright (c) 2020 Some One\n\n{mit.upper().replace(',', ' ;')}", "x\nreleased  under the MIT LICENCE\ny",
             "the MIT License is short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {tuple(r) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {(0, "MIT", "text"), (1, "MIT", "line")}
    assert licenses.find_licenses(none, licenses.known_licenses(spark)).count() == 0


def test_licenses_inside_other_text(spark):
    """Below a title, in a comment of a source file, and beside a copyright statement."""
    mit = next(t for n, t in licenses.KNOWN if n == "MIT" and len(t) > 100)
    comment = "\n".join(f" * {line}" for line in mit.split("\n"))
    texts = [f"MIT License\n\nCopyright (c) 2020 Some One\n\n{mit}", f"/*\n{comment}\n */\nint main;",
             "x\nCopyright 2020 X. All rights reserved.\ny", "Copyright 2020 X\n\ntext", mit[:-40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted(tuple(r) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect())
    assert got == [(0, "MIT", "part"), (1, "MIT", "part"), (2, "LicenseRef-all-rights-reserved", "line")]


def test_common_license_texts_and_headers(spark):
    """Full texts with other line breaks and holders, and the headers of source files."""
    files = {p.stem: p.read_text("utf-8") for p in licenses.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
            "LGPL-3.0-only", "MPL-2.0"} <= set(files)
    rows = [(name, "Title\n\n" + re.sub(r"((?:\S+\s+){9})", lambda m: " ".join(m[1].split()) + "\n", text))
            for name, text in files.items()]
    rows += [("BSD-3-Clause", files["BSD-3-Clause"].replace("the University", "Some One, Inc.").replace(
        "THE REGENTS", "THE COPYRIGHT HOLDERS").replace("3. ", "* "))]
    rows += [("GPL-2.0-or-later", """# Tool is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""), ("Apache-2.0", """// Copyright 2020 Some One
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.""")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string")
    got = licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_passage_is_found_at_any_word(spark):
    """Set into other sentences, across line ends, and as a run of one word."""
    passage, run = prose(52), "so " * 60
    texts = [f"{prose(31)} {passage} {prose(17)}", f"{prose(8)} {passage.replace(' ', chr(10), 9)} {prose(40)}",
             f"{prose(20)} {run}{prose(9)}", f"{run}{prose(30)}", prose(150), "so"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id for r in paragraphs.repeated_passages(docs).collect()} == {0, 1, 2, 3}


def test_units_are_aggregated_without_sorting(spark):
    texts = [(1, "One line of words\nshort"), (2, "one  LINE of words\n\nother")]
    units = paragraphs.repeated_units(spark.createDataFrame(texts, "doc_id long, text string"))
    assert "SortAggregate" not in units._jdf.queryExecution().executedPlan().toString()
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in b"one line of words".split()], np.uint64)
    bands = linking.signature(common.shingles(words, 5), paragraphs.BANDS * paragraphs.ROWS).tobytes()
    same, = units.where("node.first <> last and bands is not null").collect()
    assert (same.node.first, same.last, bytes(same.bands)[:len(bands)]) == (1, 2, bands)


def test_line_signatures_match_single_ones():
    words, lines = np.arange(1, 90, dtype=np.uint64) * common.MIX, np.array([0, 1, 3, 8, 12, 60])
    single = [linking.signature(common.shingles(words[a:b], 5), paragraphs.BANDS * paragraphs.ROWS)
              for a, b in zip(lines, [*lines[1:], len(words)], strict=True)]
    assert (paragraphs.line_signatures(words, lines) == np.stack(single)).all()


def test_repeated_passages(spark, none):
    passage = ". ".join(prose(10) for _ in range(7)) + "."
    phrase = prose(9) + "."
    texts = [f"{prose(70)} {passage} {prose(60)}", f"{prose(30)}\n{passage}", f"{prose(90)}. {phrase}",
             f"{phrase} {prose(80)}", BASE, edited(BASE, 3), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = paragraphs.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {0, 1, 4, 5}
    assert {r.doc_id for r in got if r.removed} == {1, 5}
    assert paragraphs.repeated_passages(none).count() == 0


def test_language_model_beats_word_frequencies(spark, docs, none):
    """Made-up texts in two vocabularies: the words before tell which one comes next."""
    half = len(VOCABULARY) // 2
    rows = [(i, " ".join(RNG.choices(VOCABULARY[:half][:60] if i % 2 else VOCABULARY[half:][:60], k=80)))
            for i in range(600)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in scores if r.held_out]
    assert {r.doc_id for r in held} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(docs).count() == docs.count()
    assert language_model.score_texts(none).count() == 0


def test_language_model_learns_which_word_follows(spark):
    """Made-up texts of fixed word pairs, whose second words all end alike."""
    pairs = [f"{a} {a}{b}zz" for a, b in zip(dict.fromkeys(VOCABULARY[:300]), VOCABULARY[300:], strict=False)]
    rows = [(i, " ".join(RNG.choices(pairs, k=80))) for i in range(600)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in scores if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_word_chances_add_up_to_one():
    random = np.random.default_rng(3)
    counts = random.integers(0, 9, language_model.CLASSES << language_model.TREE_DEPTH).astype(float)
    tree = language_model.WordTree(counts, np.minimum(counts, 1))
    weights = random.normal(size=(3 << language_model.TREE_BITS, 1)).astype(np.float32)
    leaves = 30 << tree.depth | np.arange(1 << tree.depth)
    contexts = np.repeat(random.integers(0, 1 << 63, (3, 1)).astype(np.uint64), len(leaves), 1)
    assert abs(np.exp(tree.log_chances(weights, leaves, contexts)).sum() - 1) < 1e-4


def test_pipeline_stages_keep_columns(spark, docs):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert [(f.name, f.dataType) for f in docs.schema][:2] == [(f.name, f.dataType) for f in docs.schema if f.name in ("doc_id", "text")]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0
