"""Token counts of whole texts, for budgets and for finding over-long documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.llm.common import documents, slices
from loglens.llm.tokens import piece_counter, tokenizer_file

TOKEN_LIMIT = 4096


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each text of ``docs`` (doc_id, text).

    Arrow batches are cut into slices of equal bytes, long texts into pieces at
    borders that no token crosses; only lengths leave the Python workers. A null
    text counts as empty; repeated rows each give a row; other columns are not read.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())])

    def lengths(batches):
        counter = piece_counter(model_path)
        for part in slices(batches, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            tokens = np.array(counter.counts(texts), np.int64)
            size = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(lengths, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents by the 32k piece vocabulary."""
    return count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
