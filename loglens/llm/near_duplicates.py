"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian verification.

Texts with equal words form one class, so copies are compared once. Classes that
agree in a band of their signatures are candidates. A pair's signatures are compared
batch by batch; it is dropped once the chance that its similarity reaches the
threshold falls below a chosen miss probability. Survivors are decided on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import HashFilter, WordHashes, byte_texts, documents, shingles, slices, stored
from loglens.llm.components import connected_components
from loglens.llm.linking import link_classes, signature

WORDS = 5
BANDS = 32
ROWS = 4

def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _features(docs: DataFrame) -> DataFrame:
    """Per document: its id, the digest of its words, the size of its set and its bands."""

    def read(batches):
        hashes = WordHashes()
        for part in slices(batches, "text"):
            digests, sizes, bands = [], [], []
            for text in byte_texts(part.column("text")):
                words = (text or b"").lower().split()
                values = shingles(hashes.of(words), WORDS)
                digests.append(_digest(words))
                sizes.append(len(values))
                bands.append(signature(values, BANDS * ROWS).tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(digests, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(bands, pa.binary())],
                ["doc_id", "text_key", "digest", "n_shingles", "bands"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("bands", T.BinaryType())])
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(read, schema)


def _profiles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, signature, shingles) of the given nodes, from their texts."""
    wanted = HashFilter(nodes.select(F.xxhash64("node.first").alias("h")), "h")

    def read(batches):
        hashes = WordHashes()
        for batch in batches:
            ours = wanted.has(batch.column("h").to_numpy())
            for part in slices([batch.filter(pa.array(ours))], "text"):
                rows = []
                for text in byte_texts(part.column("text")):
                    words = (text or b"").lower().split()
                    values = shingles(hashes.of(words), WORDS)
                    rows.append((_digest(words), signature(values).tobytes(), values.tobytes()))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)],
                    ["first", "digest", "signature", "shingles"])

    schema = T.StructType([T.StructField("first", docs.schema["doc_id"].dataType),
                           *(T.StructField(c, T.BinaryType()) for c in ("digest", "signature", "shingles"))])
    rows = docs.where("doc_id is not null").select(
        "doc_id", "text", F.xxhash64("doc_id").alias("h")).mapInArrow(read, schema)
    return rows.select(F.struct("first", "digest").alias("node"), "signature", "shingles").join(
        nodes, "node", "left_semi").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that chains of similar texts reach. Texts
    without words are linked with nothing, as are rows without a doc_id, whose
    component_id is null; both are kept. Repeated rows each give a row.
    ``text_key`` is Spark's xxhash64 of the text.
    """
    features = stored(_features(docs), "features")
    classes = stored(features.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")).select(
        F.struct("first", "digest").alias("node"), "n_shingles", "bands", "copies"), "classes")
    labels = stored(connected_components(link_classes(
        classes, lambda nodes: _profiles(docs, nodes), BANDS, ROWS, prune=True)), "labels")
    groups = stored(classes.select("node", "copies").join(labels, "node", "left").where(
        "copies > 1 or label is not null").select(
        F.col("node.digest").alias("digest"), F.coalesce("label.first", "node.first").alias("found")), "groups")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
    return features.join(groups, "digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates and of each repeated row."""
    kept = near_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir)).drop("text_key")
