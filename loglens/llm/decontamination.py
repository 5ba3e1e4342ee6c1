"""Find benchmark passages in documents by winnowed fingerprints.

Of every six neighbouring 8-word hashes the smallest is a fingerprint, so each run of
13 words has one, the same in a document and in a benchmark item. Fingerprints that
meet are extended word by word to both sides; a match counts from 13 words on. Items
of fewer words are one fingerprint each and match whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import (HashFilter, WordHashes, byte_texts, documents, ngram_hashes, slices,
                                stored)

WINDOW = 13
GRAM = 8
REACH = WINDOW - GRAM
HIT_SHARE = 20

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit to a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))
_PRINT = T.ArrayType(T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("at", T.LongType()),
    T.StructField("before", T.LongType()), T.StructField("words", T.BinaryType())]))


def fold(text: bytes | None) -> list[bytes]:
    """The words of a text: letters and digits, lower case."""
    return (text or b"").translate(_FOLD).split()


def winnow(grams: np.ndarray, window: int = REACH + 1) -> np.ndarray:
    """Places of hashes that are smallest in some window of neighbours; equal ones all count."""
    count = len(grams) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least = grams[:count]
    for k in range(1, window):
        least = np.minimum(least, grams[k:count + k])
    chosen = np.zeros(len(grams), bool)
    for k in range(window):
        chosen[k:count + k] |= grams[k:count + k] == least
    return np.flatnonzero(chosen)


def _around(words: list[bytes], at: int) -> tuple[int, bytes]:
    """How many words come before the gram at ``at``, and the gram with the words in reach."""
    start = max(0, at - REACH)
    return at - start, b" ".join(words[start:at + GRAM + REACH])


def _prints(words: list[bytes], hashes: WordHashes, short: list[int], wanted: HashFilter | None) -> list[tuple]:
    """Fingerprints (hash, at, before, words) of a text; only those that ``wanted`` may hold."""
    values, out = hashes.of(words), []
    grams = ngram_hashes(values, GRAM)
    if len(words) >= WINDOW and (wanted is None or wanted.has(grams).any()):
        places = winnow(grams)
        if wanted is not None:
            places = places[wanted.has(grams[places])]
        out += [(int(grams[at].astype(np.int64)), at, *_around(words, at)) for at in places.tolist()]
    for size in short:
        whole = ~ngram_hashes(values, size)
        places = np.flatnonzero(wanted.has(whole)) if wanted is not None else range(len(whole))
        out += [(int(whole[at].astype(np.int64)), int(at), -size, b" ".join(words[at:at + size])) for at in places]
    return out


def _item_prints(benchmark: DataFrame) -> DataFrame:
    """One row per fingerprint of each item."""

    def read(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            rows = []
            for text in byte_texts(part.column("text")):
                words = fold(text)
                short = [len(words)] if 0 < len(words) < WINDOW else []
                rows.append([dict(zip(("hash", "at", "before", "words"), p, strict=True))
                             for p in _prints(words, hashes, short, None)])
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(rows, _arrow_prints())],
                                             ["item_id", "prints"])

    schema = T.StructType([T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("prints", _PRINT)])
    return benchmark.select("item_id", "text").mapInArrow(read, schema).select("item_id", F.inline("prints"))


def _arrow_prints() -> pa.DataType:
    return pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int64()),
                               ("words", pa.binary())]))


def extend(before: int, words: bytes, item_before: int, item_words: bytes) -> tuple[int, int] | None:
    """Words shared to the left and right of a gram's start; None below a whole window."""
    if before < 0:
        return (0, -before) if before == item_before and words == item_words else None
    if item_before < 0:
        return None
    one, other = words.split(), item_words.split()
    left = 0
    while left < min(before, item_before) and one[before - left - 1] == other[item_before - left - 1]:
        left += 1
    right = 0
    while right < min(len(one) - before, len(other) - item_before) and one[before + right] == other[item_before + right]:
        right += 1
    return (left, right) if left + right >= WINDOW and right >= GRAM else None


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items in each row of ``docs`` (doc_id, text).

    A document is contaminated when a 20th of its words or more lie in passages of
    ``benchmark`` (item_id, text). Null texts have no words; items without an item_id
    count for words but not as items; repeated items count once. Repeated documents
    each give a row. ``text_key`` is Spark's xxhash64 of the text.
    """
    items = stored(_item_prints(benchmark).drop("at").distinct(), "item-prints")  # a repeated one once
    wanted = HashFilter(items, "hash", bits=22)
    short = sorted(-row[0] for row in items.where("before < 0").select("before").distinct().collect())  # 12 at most

    def read(batches):
        from pyspark import TaskContext

        hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
        for part in slices(batches, "text"):
            sizes, prints = [], []
            for text in byte_texts(part.column("text")):
                words = fold(text)
                sizes.append(len(words))
                prints.append([dict(zip(("hash", "at", "before", "words"), p, strict=True))
                               for p in _prints(words, hashes, short, wanted)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(sizes)), pa.int64()), part.column("doc_id"), part.column("text_key"),
                 pa.array(sizes, pa.int64()), pa.array(prints, _arrow_prints())],
                ["row", "doc_id", "text_key", "n_words", "prints"])
            row += len(sizes)

    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("text_key", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("prints", _PRINT)])
    rows = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(read, schema),
                  "document-prints")

    def match(batches):
        for batch in batches:
            spans = [extend(*pair) for pair in zip(
                *(batch.column(c).to_pylist() for c in ("before", "words", "item_before", "item_words")), strict=True)]
            at = batch.column("at").to_pylist()
            found = batch.filter(pa.array([span is not None for span in spans], pa.bool_()))
            ends = [(a - span[0], a + span[1]) for a, span in zip(at, spans, strict=True) if span]
            yield pa.RecordBatch.from_arrays(
                [found.column("row"), found.column("item_id"), pa.array([s for s, _ in ends], pa.int64()),
                 pa.array([e for _, e in ends], pa.int64())], ["row", "item_id", "start", "end"])

    met = rows.select("row", F.inline("prints")).join(items.select(
        "hash", "item_id", F.col("before").alias("item_before"), F.col("words").alias("item_words")), "hash")
    item_type = benchmark.schema["item_id"].dataType
    hits = met.select("row", "at", "before", "words", "item_id", "item_before", "item_words").mapInArrow(
        match, T.StructType([T.StructField("row", T.LongType()), T.StructField("item_id", item_type),
                             T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    union = F.expr("""aggregate(array_sort(spans), struct(0L as n, 0L as upto),
        (x, s) -> struct(x.n + greatest(0L, s.end - greatest(s.start, x.upto)) as n,
                         greatest(x.upto, s.end) as upto), x -> x.n)""")
    per_row = hits.groupBy("row").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"),
        F.collect_set(F.struct("start", "end")).alias("spans")).select("row", "items", union.alias("n_hit"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    names = F.coalesce(F.array_sort("items"), F.array().cast("array<string>"))
    return rows.drop("prints").join(per_row, "row", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((hit > 0) & (HIT_SHARE * hit >= F.col("n_words"))).alias("contaminated"), "text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows, with all columns."""
    bad = find_benchmark_passages(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("bad_key"))
    return docs.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in all documents."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_benchmark_passages(documents(spark, tables_dir), benchmark).drop("text_key")
