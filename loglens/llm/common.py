"""Helpers shared by the corpus operators: reading texts in tasks, hashing words, shared tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import new_output_area, output_path

MIX = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    The table cuts the lineage: what follows reads it instead of computing ``df``
    again, also after an executor was lost.
    """
    path = output_path(new_output_area(df.sparkSession, label), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """The strings of an Arrow column as UTF-8 bytes, without decoding them."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of ``column``.

    A single longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen last."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` word hashes; empty when there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out ^ words[k:count + k]) * MIX
        out ^= out >> np.uint64(32)
    return out


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    return np.unique(ngram_hashes(words, min(n, len(words))))


class HashFilter:
    """A bit map of hashes, of fixed size: it may pass others too, but never misses one.

    It thins rows out before a join; the join itself decides. Its size does not depend
    on the number of hashes; with very many, more rows pass and results stay the same.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 23):
        self.mask = (1 << bits) - 1
        place = F.col(column).bitwiseAND(F.lit(self.mask)) + 1
        parts = hashes.select(place.alias("place")).groupBy(
            F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bits = np.zeros(1 << bits >> 3, np.uint8)
        for row in parts.collect():  # at most 2**bits / 32768 rows of 4 KB
            start = (row["part"] - 1) * 4096
            self.bits[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.astype(np.uint64) & np.uint64(self.mask)
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
