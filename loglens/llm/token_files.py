"""Compressed files of token ids: write a tokenized corpus once, read it back in parallel.

A folder holds ``blocks``, a Parquet table whose rows are independent blocks of
whole documents in ascending ``doc_id`` order, and ``frequencies``, the static
frequency table that all blocks share.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import documents, slices, stored
from loglens.llm.rans import FrequencyTable, decode, encode
from loglens.llm.tokens import json_tokenizer, tokenizer_file
from loglens.session import new_output_area, output_path

END_ID = 0
BLOCK_TOKENS = 1 << 18


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): each text's token ids and ``end_id``, as unsigned 16-bit integers.

    Vocabularies of more than 65,536 ids are refused. A null text counts as empty.
    """
    end = np.array([end_id], "<u2").tobytes()

    def encode_texts(batches):
        tokenizer = json_tokenizer(tokenizer_path)
        if tokenizer.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids do not fit 16 bits")
        for part in slices(batches, "text"):
            ids = tokenizer.ids([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([np.frombuffer(x, "<u4").astype("<u2").tobytes() + end for x in ids],
                          pa.binary())], ["doc_id", "ids"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode_texts, schema)


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, counted in the tasks first; at most 65,536 rows."""

    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2")
            total += np.bincount(ids, minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    parts = tokens.select("ids").mapInArrow(count, "id long, n long")
    return parts.groupBy("id").agg(F.sum("n").alias("n"))


def _table(counts: DataFrame) -> FrequencyTable:
    """The shared table; the vocabulary bounds what the driver receives."""
    total = np.zeros(1 << 16, np.int64)
    for row in counts.collect():
        total[row["id"]] = row["n"]
    return FrequencyTable(total)


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write ``tokens`` (doc_id, ids) to a new folder, in ascending doc_id order, nulls first."""
    counts = id_counts(tokens)
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    table = _table(tokens.sparkSession.read.parquet(f"{folder}/frequencies"))
    id_type = tokens.schema["doc_id"].dataType

    def pack(batches):
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, chunks, size, names = [], [], 0, None

        def block():
            data = b"".join(chunks)
            ids = np.frombuffer(data, "<u2")
            states, segments = encode(ids, table)
            row = [part, before, len(ids), zlib.crc32(data), doc_ids,
                   [len(x) // 2 for x in chunks], states, segments]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, names, strict=True)],
                ["part", "before", "n_tokens", "crc32", "doc_ids", "lengths", "checkpoints", "words"])

        for batch in batches:
            names = [pa.int64()] * 4 + [pa.list_(batch.schema.field("doc_id").type),
                                        pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            for doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids")), strict=True):
                doc_ids.append(doc_id)
                chunks.append(ids)
                size += len(ids) // 2
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, doc_ids, chunks, size = before + size, [], [], 0
        if chunks:
            yield block()

    schema = T.StructType([
        *(T.StructField(c, T.LongType()) for c in ("part", "before", "n_tokens", "crc32")),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("checkpoints", T.ArrayType(T.BinaryType())),
        T.StructField("words", T.ArrayType(T.BinaryType()))])
    keyed = tokens.withColumn("tie", F.xxhash64("ids"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.drop("tie").mapInArrow(pack, schema).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder; ``ids`` are unsigned 32-bit integers.

    Blocks are decoded apart from each other; a block whose checksum differs from the
    written one raises an error. ``start`` counts the ids of all documents before.
    """
    table = _table(spark.read.parquet(f"{folder}/frequencies"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    placed = blocks.join(starts, "part").withColumn("start", F.col("part_start") + F.col("before"))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["checkpoints"], row["words"], row["n_tokens"], table)
                if zlib.crc32(ids.astype("<u2").tobytes()) != row["crc32"]:
                    raise ValueError(f"damaged block at id {row['start']}")
                ends = np.cumsum(row["lengths"])
                data = ids.astype("<u4").tobytes()
                texts = [data[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), row["lengths"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(ends - row["lengths"] + row["start"]), pa.array(row["lengths"], pa.int64()),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    schema = T.StructType([
        T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    columns = ["start", "n_tokens", "crc32", "doc_ids", "lengths", "checkpoints", "words"]
    return placed.select(columns).mapInArrow(unpack, schema)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each by what the files give back."""
    tokens = stored(tokenize(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json")), "tokens")
    folder = output_path(new_output_area(spark, "token-files"), "corpus")
    write_token_files(tokens, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
