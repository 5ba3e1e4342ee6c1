"""Find credentials in texts: known forms, and strings that randomness tests cannot tell from noise.

A long run of key characters is judged in the smallest encoding that holds it. It is
taken for a secret when it passes a chi-squared test of even use of the alphabet, a
runs test and a serial-correlation test, and when an ordinary word or identifier of
that length would hardly look as even. The last chance is the p-value of a
Benjamini-Hochberg procedure over the runs of one text, in which longer runs, on which
the tests have more power, weigh more.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.llm.common import documents, slices

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets, smallest first, with the unevenness (alphabet size x sum of squared
#: shares - 1) of ordinary words and identifiers written in them.
ENCODINGS = (
    (_DIGITS + "ABCDEF", 0.6), (_DIGITS + "abcdef", 0.6), (_LOWER, 0.7), (_UPPER, 0.7),
    (_UPPER + "234567", 1.1), (_DIGITS + _LOWER, 1.3), (_UPPER + _LOWER + _DIGITS, 2.0),
    (_UPPER + _LOWER + _DIGITS + "+/", 2.1), (_UPPER + _LOWER + _DIGITS + "-_", 2.1),
    (_UPPER + _LOWER + _DIGITS + "+/-_", 2.2))
PASS_CHANCE = 0.001
FALSE_SHARE = 0.01


def _tail(z: float) -> float:
    """Chance that a standard normal value exceeds z."""
    return erfc(z / sqrt(2)) / 2


def ordinary_chance(run: str) -> float:
    """Chance that ordinary text looks as random as ``run``; 1 if ``run`` fails a randomness test."""
    body = run.rstrip("=")
    n = len(body)
    found = next(((a, u) for a, u in ENCODINGS if not set(body).difference(a)), None)
    if found is None or n < 16:
        return 1.0
    alphabet, unevenness = found
    size = len(alphabet)
    codes = np.array([alphabet.index(c) for c in body], float)
    counts = np.bincount(codes.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    even = _tail((chi - (size - 1)) / sqrt(2 * (size - 1)))
    high = codes >= size / 2
    ups = int(high.sum())
    turns = 1 + int(np.count_nonzero(high[1:] != high[:-1]))
    mean = 1 + 2 * ups * (n - ups) / n
    spread = sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    runs = 2 * _tail(abs(turns - mean) / spread) if 0 < ups < n else 0.0
    centred = codes - codes.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max(1e-9, (centred ** 2).sum()))
    serial = 2 * _tail(abs(correlation) * sqrt(n))
    if min(even, runs, serial) < PASS_CHANCE:
        return 1.0
    expected = size - 1 + (n - 1) * unevenness
    return 1 - _tail((chi - expected) / sqrt(2 * (size - 1 + 2 * n * unevenness)))


def random_runs(text: str) -> list[tuple[int, int]]:
    """Spans that look random, with the share of false finds held at ``FALSE_SHARE``."""
    spans = [m.span() for m in RUN.finditer(text)]
    if not spans:
        return []
    sizes = np.array([end - start for start, end in spans], float)
    chances = np.array([ordinary_chance(text[start:end]) for start, end in spans])
    # One very long run must not weigh the others down, and a failed test stays failed.
    weights = np.clip(sizes / np.median(sizes), 0.5, 2)
    weighted = np.where(chances < 1, chances * weights.mean() / weights, np.inf)
    order = np.argsort(weighted, kind="stable")
    under = np.flatnonzero(weighted[order] <= FALSE_SHARE * np.arange(1, len(spans) + 1) / len(spans))
    last = int(under[-1]) + 1 if len(under) else 0
    return [spans[k] for k in sorted(order[:last].tolist())]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all finds in order; kinds are places in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known: list[list[int]] = []  # what the known forms cover, in order and without overlaps
    for start, _, end in sorted(found):
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    for start, end in random_runs(text):
        at = bisect_left(known, [end]) - 1
        if at < 0 or known[at][1] <= start:
            found.append((start, 3, end))
    return sorted(found)


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Finds in each row of ``docs`` (doc_id, text): counts of known forms, their digest, all spans.

    Spans are kind:start:end in code points, the end excluded. A null text counts as
    empty. Repeated rows each give a row; other columns are not read.
    """
    names = ["n_assign", "n_access", "n_hex"]

    def scan(batches):
        for part in slices(batches, "text"):
            found = [find_secrets(text or "") for text in part.column("text").to_pylist()]
            counts = [[sum(kind == k for _, kind, _ in spans) for spans in found] for k in range(3)]
            base = [hashlib.sha256(_listed([x for x in spans if x[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(base, pa.string()), pa.array(map(_listed, found), pa.string())],
                ["doc_id", *names, "base_sha256", "spans"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *(T.StructField(c, T.LongType()) for c in names),
        T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every find replaced; finds that overlap are replaced together."""
    out, upto = [], 0
    for start, _, end in find_secrets(text):
        if start >= upto:
            out += [text[upto:start], mark]
        upto = max(upto, end)
    return "".join([*out, text[upto:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced and ``n_chars``, where there is one, brought up to date."""

    def clean(batches):
        for part in slices(batches, "text"):
            old = part.column("text").to_pylist()
            new = [text and redact(text) for text in old]
            columns = dict(zip(part.schema.names, part.columns, strict=True))
            columns["text"] = pa.array(new, part.schema.field("text").type)
            if "n_chars" in columns:
                sizes = columns["n_chars"].to_pylist()
                columns["n_chars"] = pa.array(
                    [n if a == b else len(b) for n, a, b in zip(sizes, old, new, strict=True)],
                    part.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(documents(spark, tables_dir))
