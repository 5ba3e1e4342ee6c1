"""Pack tokenized documents into as few fixed-length training sequences as possible.

Which lengths share a sequence is decided on the histogram of lengths alone, whose
size the sequence length bounds. Patterns of two or three lengths that fill a
sequence exactly get repeat counts by non-negative least squares; what rounding
leaves over is packed by best fit. The pieces then take their places in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import documents, slices, stored
from loglens.llm.tokens import json_tokenizer, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
COMMON_LENGTHS = 12
ROWS_PER_CHUNK = 5000


def patterns(counts: np.ndarray, common: int = COMMON_LENGTHS) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence and all occur.

    Pairs of any lengths; triples with one of the ``common`` most frequent lengths.
    """
    capacity = len(counts) - 1
    there = np.flatnonzero(counts[:capacity])
    there = there[there > 0]
    rows = [np.stack([there, capacity - there, np.zeros_like(there)], 1)]
    for length in there[np.argsort(-counts[there], kind="stable")][:common]:
        rest = capacity - length - there
        fits = rest > 0
        rows.append(np.stack([np.full(fits.sum(), length), there[fits], rest[fits]], 1))
    found = np.unique(np.sort(np.concatenate(rows), 1), axis=0)
    return found[((counts[found] > 0) | (found == 0)).all(1)]


def fit_repeats(rows: np.ndarray, counts: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """Repeats x >= 0 of the patterns that bring their summed lengths near the histogram.

    Projected gradient steps on the squared difference; a step's size is bounded by
    how many patterns meet at a length.
    """
    used = rows > 0
    meet = np.bincount(rows[used], minlength=len(counts))
    step = 1 / (3 * np.maximum(1, meet[rows]).max(1))
    x = np.zeros(len(rows))
    for _ in range(sweeps):
        made = np.bincount(rows.ravel(), (used * x[:, None]).ravel(), minlength=len(counts))
        left = np.where(used, (counts - made)[rows], 0).sum(1)
        x = np.maximum(0, x + step * left)
    return x


def plan(counts: np.ndarray) -> np.ndarray:
    """Slots (length, first rank, repeats, first sequence, offset) for every piece.

    ``counts[n]`` pieces have length n. The piece of a length with rank r, first rank
    <= r < first rank + repeats, goes to sequence first sequence + r - first rank.
    """
    capacity = len(counts) - 1
    left, ranks, slots, sequences = counts.copy(), np.zeros(capacity + 1, np.int64), [], 0
    spaces: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(length: int, repeats: int, sequence: int, offset: int) -> None:
        slots.append((length, ranks[length], repeats, sequence, offset))
        ranks[length] += repeats
        left[length] -= repeats

    rows = patterns(counts)
    if len(rows):
        repeats = np.rint(fit_repeats(rows, counts)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            lengths, times = np.unique(rows[k][rows[k] > 0], return_counts=True)
            n = int(min(repeats[k], (left[lengths] // times).min()))
            if n:
                offset = 0
                for length in rows[k][rows[k] > 0].tolist():
                    put(length, n, sequences, offset)
                    offset += length
                sequences += n
    for length in range(capacity, 0, -1):
        space = length
        while left[length]:
            while space <= capacity and not spaces[space]:
                space += 1
            if space > capacity:
                each = capacity // length
                n = max(1, int(left[length]) // each)
                spaces[capacity].append((sequences, n))
                sequences += n
                space = capacity
            first, n = spaces[space].pop()
            n_used = min(n, int(left[length]))
            put(length, n_used, first, capacity - space)
            spaces[space - length].append((first, n_used))
            if n > n_used:
                spaces[space].append((first + n_used, n - n_used))
            space = max(length, min(space, space - length)) if space - length >= length else space
    return np.array(slots, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                  with_ids: bool = True) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32[, ids]) of at most ``capacity`` tokens.

    A document is its token ids and an end id; only a longer one is cut. A null text
    counts as empty. ``ids`` are unsigned 32-bit integers.
    """
    end = np.array([END_ID], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5]

    def pieces(batches):
        tokenizer = json_tokenizer(tokenizer_path)
        for part in slices(batches, "text"):
            rows, of = [], []
            ids = tokenizer.ids([text or "" for text in part.column("text").to_pylist()])
            for k, data in enumerate(ids):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    own = data[at:at + 4 * capacity]
                    rows.append((piece, at // 4, len(own) // 4, zlib.crc32(own), own))
                    of.append(k)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(of)), *columns][:len(names)], names)

    kinds = [docs.schema["doc_id"].dataType, T.IntegerType(), *[T.LongType()] * 3, T.BinaryType()]
    schema = T.StructType([T.StructField(*x) for x in zip(names, kinds, strict=False)])
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces of one length take ranks in chunks of bounded size, so a length that very
    many pieces have is spread over tasks. Equal rows take different places.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    slots = plan(counts)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    keys = slots[:, 0] << 48 | slots[:, 1]

    chunks = int(counts.sum()) // ROWS_PER_CHUNK + 1
    chunked = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunked.groupBy("length", "chunk").count().select(
        "length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece")
    ranked = chunked.withColumn("rank", F.row_number().over(own) - 1).join(starts, ["length", "chunk"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("first")).select(*pieces.columns, "rank")

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            sequence = slot[:, 3] + rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(slot[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), cut long documents and give every piece its place."""
    return pack_pieces(stored(cut_documents(docs, tokenizer_path, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), with_ids=False)
