"""Quality rules: length and repetition tests that tell prose from junk and boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import WordHashes, byte_texts, documents, ngram_hashes, slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest share of a text's bytes that may lie in repeats of n-grams, by n. One
#: repeated sentence in a text of 50 words stays below.
MAX_COVERED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
MAX_LINE_COVERED = 0.30
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))


def _repeated(hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Positions of n-grams that occur more than once; ``first_too``: with their first place."""
    ordered = np.sort(hashes)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(0, np.int64)
    _, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    many = counts[back] > 1
    if not first_too:
        many[first] = False
    return np.flatnonzero(many)


def _covered(places: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in n-grams that start at ``places``."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + n, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: bytes, hashes: WordHashes) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, line and n-gram coverage."""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.translate(None, _CONTINUATION))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    dup_lines = dup_bytes = 0
    if len(lines) > 1:
        seen: set[bytes] = set()
        for line in lines:
            if line in seen:
                dup_lines += 1
                dup_bytes += len(line)
            seen.add(line)
    values = hashes.of(words)
    repeats = _repeated(ngram_hashes(values, 3), True) if n > 3 else np.zeros(0, np.int64)
    repeat_words = int(_covered(repeats, 3, n).sum()) if len(repeats) else 0
    coverage = [0.0] * len(MAX_COVERED)
    if len(repeats):  # without a repeated 3-gram no longer one repeats
        sizes = np.fromiter(map(len, words), np.int64, n)
        for k, size in enumerate(MAX_COVERED):
            places = _repeated(ngram_hashes(values, size), False)
            if not len(places):
                break
            coverage[k] = float(sizes[_covered(places, size, n)].sum() / len(joined))
    return n, chars, symbols, dup_lines, repeat_words, dup_bytes / max(1, len(text)), coverage


def verdict(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """(base_failed, kept) of measured texts."""
    n, repeated, lines = (np.array([row[k] for row in rows]) for k in (0, 4, 5))
    cover = np.array([row[6] for row in rows]).reshape(-1, len(MAX_COVERED))
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    covered = (lines > MAX_LINE_COVERED) | (cover > np.array(list(MAX_COVERED.values()))).any(1)
    return failed, ~failed & ~covered


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, text).

    Words are runs of other characters than ASCII white space. ``base_failed``: too few
    words, or too many in repeated 3-word windows. ``kept`` also asks that repeats of
    5- to 10-word runs and of whole lines cover only a small share of the text. A null
    or empty text has no words and fails. Repeated rows each give a row.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            rows = [measure(text or b"", hashes) for text in byte_texts(part.column("text"))]
            *counts, line_cover, cover = zip(*rows, strict=True)
            failed, kept = verdict(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(failed), pa.array(kept), pa.array(line_cover, pa.float64()),
                 pa.array(map(max, cover), pa.float64())],
                ["doc_id", "text_key", *names, "base_failed", "kept", "line_coverage", "ngram_coverage"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
        *(T.StructField(c, T.LongType()) for c in names),
        T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
        T.StructField("line_coverage", T.DoubleType()), T.StructField("ngram_coverage", T.DoubleType())])
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""

    def keep(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            rows = [measure(text or b"", hashes) for text in byte_texts(part.column("text"))]
            yield part.filter(pa.array(verdict(rows)[1]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_rules(documents(spark, tables_dir)).drop("text_key")
