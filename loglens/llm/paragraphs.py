"""Passages that repeat across documents: paragraph MinHash with exact verification.

A paragraph is a line. Similar lines meet in bands of their MinHash signatures, tuned
for high recall, are verified by exact Jaccard similarity, and form clusters by
connected components. A passage can also be set into another line, at any word; so
texts are cut into pieces at places that the words around them decide, and pairs of
neighbouring pieces that recur as they are count too. Overlapping and touching repeated
lines and pairs make one passage; shorter ones, such as a common phrase, are left alone.
The cuts nearest to a passage's ends depend on what stands around it. So a passage set
into other sentences is found when it has over 50 words, a shorter one only at times.
"""

from __future__ import annotations

from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import (MIX, HashFilter, WordHashes, byte_texts, documents, ngram_hashes, shingles,
                                slices, stored)
from loglens.llm.components import connected_components
from loglens.llm.linking import PERCENT, least_values, link_classes

WORDS = 5
ROWS = 3
RECALL = 0.995
MIN_PASSAGE_WORDS = 24
REACH = 3
MAX_PIECE = 12


def bands_for(rows: int, recall: float, similarity: float) -> int:
    """Fewest bands of ``rows`` values with which a pair of that similarity meets with that chance."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


BANDS = bands_for(ROWS, RECALL, PERCENT / 100)
#: A line's bands travel as whole numbers, four values in each, so Spark can aggregate them without sorting.
PARTS = [f"bands{k}" for k in range(ceil(BANDS * ROWS / 4))]


def _run_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of words between ``starts``, the same wherever the run stands."""
    sizes = np.diff(starts, append=len(words))
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    mixed = (words ^ (place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * MIX
    mixed ^= mixed >> np.uint64(32)
    total = np.add.reduceat(mixed * MIX, starts) + sizes.astype(np.uint64)
    return ((total ^ total >> np.uint64(29)) * MIX).astype(np.int64)


def cut_lines(text: bytes) -> list[list[bytes]]:
    """The lower-case words of each line that has any."""
    return [words for line in text.lower().split(b"\n") if (words := line.split())]


def line_hashes(lines: list[list[bytes]]) -> np.ndarray:
    """One hash for each line, of its words alone."""
    return np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(words)) for words in lines),
                       np.uint64, len(lines)).astype(np.int64)


def cut_text(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, the first word of each line, and the lines' hashes."""
    lines = cut_lines(text)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return hashes.of(list(chain.from_iterable(lines))), np.cumsum(sizes) - sizes, line_hashes(lines)


def piece_starts(words: np.ndarray) -> np.ndarray:
    """The first word of each piece of a text.

    A piece ends inside the word pair whose hash is the least within ``REACH`` pairs to
    either side, so equal passages are cut alike wherever they stand. Longer pieces are cut
    every ``MAX_PIECE`` words, which also cuts runs of one word alike.
    """
    if len(words) < 2:
        return np.zeros(1, np.int64)
    pairs = ngram_hashes(words, 2)
    edge = np.full(REACH, np.iinfo(np.uint64).max)
    near = np.concatenate([edge, pairs, edge])
    least = np.ones(len(pairs), bool)
    for k in range(REACH):
        least &= pairs < near[k:k + len(pairs)]
        least &= pairs <= near[k + REACH + 1:k + REACH + 1 + len(pairs)]
    starts = np.append(0, np.flatnonzero(least) + 1)
    cuts = -(-np.diff(starts, append=len(words)) // MAX_PIECE)
    return np.repeat(starts, cuts) + MAX_PIECE * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))


def piece_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of each two neighbouring pieces of a text."""
    starts = piece_starts(words)
    own = _run_hashes(words, starts).astype(np.uint64)
    both = (own[:-1] * MIX ^ own[1:]) * MIX
    return (both ^ both >> np.uint64(31)).astype(np.int64), starts[:-1], np.append(starts[2:], len(words))[:len(both)]


def line_signatures(words: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """One row for each line, equal to ``signature`` of its shingles; all lines at once."""
    sizes = np.diff(lines, append=len(words))
    found = np.empty((len(lines), BANDS * ROWS), "<u2")
    for n in range(1, WORDS + 1):
        at = np.flatnonzero(np.minimum(sizes, WORDS) == n)
        if len(at):
            counts = sizes[at] - n + 1
            first = np.cumsum(counts) - counts
            grams = ngram_hashes(words, n)[np.repeat(lines[at] - first, counts) + np.arange(counts.sum())]
            found[at] = least_values(grams, first, BANDS * ROWS)
    return found


def _units(docs: DataFrame) -> DataFrame:
    """(doc_id, unit, ``PARTS``) of every line and pair of pieces; the latter have no bands."""

    def read(batches):
        hashes = WordHashes()
        for part in slices(batches, "text", 1 << 20):
            texts = [cut_text(text or b"", hashes) for text in byte_texts(part.column("text"))]
            words = np.concatenate([own for own, _, _ in texts])
            if not len(words):
                continue
            before = np.cumsum([0] + [len(own) for own, _, _ in texts])
            lines = np.concatenate([starts + n for (_, starts, _), n in zip(texts, before, strict=False)])
            pairs = [np.unique(piece_pairs(own)[0]) if len(own) else own.astype(np.int64) for own, _, _ in texts]
            of = np.repeat(np.tile(np.arange(len(texts)), 2),
                           [len(starts) for _, starts, _ in texts] + [len(own) for own in pairs])
            bands = np.zeros((len(of), 4 * len(PARTS)), "<u2")
            bands[:len(lines), :BANDS * ROWS] = line_signatures(words, lines)
            bands = bands.view(">i8").astype(np.int64)
            none = np.arange(len(of)) >= len(lines)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(of)), pa.array(np.concatenate([*(own for _, _, own in texts), *pairs])),
                 *(pa.array(column, mask=none) for column in bands.T)], ["doc_id", "unit", *PARTS])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("unit", *PARTS))])
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(read, schema)


def repeated_units(docs: DataFrame) -> DataFrame:
    """(node, last, bands) of every distinct line, and of the pairs of pieces that several documents hold.

    A node is the smallest doc_id that holds the unit, and the unit; ``last`` is the largest.
    """
    units = _units(docs).groupBy("unit").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *(F.max(c).alias(c) for c in PARTS))
    bands = F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in PARTS)))
    return units.where(f"first <> last or {PARTS[0]} is not null").select(
        F.struct("first", "unit").alias("node"), "last", bands.alias("bands"))


def _line_profiles(docs: DataFrame, nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """(node, signature, shingles) of the given lines, from the texts and the bands of ``lines``."""
    wanted = HashFilter(nodes.select("node.unit"), "unit")

    def read(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            lines = list(chain.from_iterable(cut_lines(text or b"") for text in byte_texts(part.column("text"))))
            own = line_hashes(lines)
            ours = np.flatnonzero(wanted.has(own))
            sets = [shingles(hashes.of(lines[k]), WORDS).tobytes() for k in ours]
            yield pa.RecordBatch.from_arrays([pa.array(own[ours]), pa.array(sets, pa.binary())], ["unit", "shingles"])

    rows = docs.where("doc_id is not null").select("text").mapInArrow(read, "unit long, shingles binary")
    once = rows.groupBy("unit").agg(F.first("shingles").alias("shingles"))
    known = nodes.join(lines, "node").select("node", F.col("node.unit").alias("unit"), F.col("bands").alias("signature"))
    return known.join(once, "unit").select("node", "signature", "shingles")


def _joined(parts: list[tuple], min_words: int) -> list[tuple]:
    """(start, end, firsts) of parts (start, end, first), in order, that overlap or touch."""
    runs: list[list] = []
    for start, end, first in parts:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
            runs[-1][2].add(first)
        else:
            runs.append([start, end, {first}])
    return [(start, end, sorted(firsts)) for start, end, firsts in runs if end - start >= min_words]


def passages(parts: list[tuple], doc_id, min_words: int) -> list[tuple]:
    """(start, end, firsts, removed) of a document's passages from its repeated parts, in order."""
    earlier, found = _joined([p for p in parts if p[2] != doc_id], min_words), []
    for start, end, _ in _joined(parts, min_words):
        for a, b, firsts in earlier:
            if start <= a and b <= end:
                found += [(start, a, [doc_id], False)] if start < a else []
                found.append((a, b, firsts, True))
                start = b
        found += [(start, end, [doc_id], False)] if start < end else []
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that also stand in other documents.

    One row per passage: doc_id, start_word and n_words in the text's words, first_ids
    (the smallest doc_ids that hold its parts), removed. Where ``min_words`` words in a row
    stand in an earlier document already, they are a passage of their own and removed; what
    stands here first is not. So one copy of each passage is left. Null and empty texts and rows without a doc_id give none; repeated rows
    of one doc_id are one document and repeat their passages.
    """
    classes = stored(repeated_units(docs), "units")
    lines = classes.where("bands is not null").select("node", "bands")
    links = link_classes(lines, lambda nodes: _line_profiles(docs, nodes, lines), BANDS, ROWS, prune=False)
    labels = stored(connected_components(links), "labels")
    # A cluster whose lines all stand in one document repeats within it only.
    spread = stored(labels.join(classes, "node").groupBy("label").agg(
        F.min("node.first").alias("low"), F.max("last").alias("high")).where("low <> high").select("label"), "spread")
    near = labels.join(spread, "label").select(F.col("node.unit").alias("unit"), F.col("label.first").alias("first"))
    same = classes.where("node.first <> last").select(F.col("node.unit").alias("unit"), F.col("node.first").alias("first"))
    repeated = stored(same.union(near).groupBy("unit").agg(F.min("first").alias("first")), "repeated")
    wanted = HashFilter(repeated, "unit", bits=25)

    def find(batches):
        from pyspark import TaskContext

        hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
        for part in slices(batches, "text"):
            found = []
            for k, text in enumerate(byte_texts(part.column("text"))):
                words, lines, units = cut_text(text or b"", hashes)
                if len(words):
                    pairs = piece_pairs(words)
                    own = units, lines, np.append(lines[1:], len(words))
                    found += [(np.full(len(x[0]), k), *x) for x in (own, pairs)]
            if found:
                of, own, starts, ends = (np.concatenate(column) for column in zip(*found, strict=True))
                at = np.flatnonzero(wanted.has(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of[at])),
                     *(pa.array(c[at]) for c in (of + row, own, starts, ends))], ["doc_id", "row", "unit", "start", "end"])
            row += part.num_rows

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type),
                           *(T.StructField(c, T.LongType()) for c in ("row", "unit", "start", "end"))])
    places = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(find, schema), "places")
    parts = places.join(repeated, "unit").groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "first"))).alias("parts"))

    def merge(batches):
        for batch in batches:
            rows = []
            ids = batch.column("doc_id").to_pylist()
            for k, parts in enumerate(batch.column("parts").to_pylist()):
                found = passages([(p["start"], p["end"], p["first"]) for p in parts], ids[k], min_words)
                rows += [(k, start, end - start, first, removed) for start, end, first, removed in found]
            if rows:
                of, starts, sizes, first, removed = zip(*rows, strict=True)
                ids = batch.column("doc_id").take(pa.array(of))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.list_(ids.type)),
                     pa.array(removed)],
                    ["doc_id", "start_word", "n_words", "first_ids", "removed"])

    return parts.select("doc_id", "parts").mapInArrow(merge, T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start_word", T.LongType()),
        T.StructField("n_words", T.LongType()), T.StructField("first_ids", T.ArrayType(id_type)),
        T.StructField("removed", T.BooleanType())]))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(documents(spark, tables_dir))
