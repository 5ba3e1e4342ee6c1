"""Embeddings as whole numbers, read by tasks as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps that an entry of 1.0 is divided into.
STEPS = 64


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def whole_vectors(vectors: DataFrame, add: int = 0) -> DataFrame:
    """``vec_id, x`` of the rows whose ``embedding`` has finite entries only: floor(64 * entry) + ``add``."""
    finite = F.forall("entries", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("entries")).where(finite).select(
        "vec_id", F.transform("entries", lambda c: F.floor(c * STEPS) + add).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    sizes = np.unique(column.value_lengths())
    if len(sizes) > 1:
        raise ValueError(f"vectors have different lengths: {sizes.tolist()}")
    return column.flatten().to_numpy().reshape(len(column), -1)
