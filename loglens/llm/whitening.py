"""Whiten embeddings: project them on their main components, each with variance one.

The covariance of all distinct vectors is summed up in Spark; only this matrix, whose
size depends on the vectors' length alone, reaches the driver. Its largest eigenvalues
are enclosed by a circle in the complex plane. Solving the matrix, shifted by points
on the circle, projects any start vectors onto the components inside, and a small
eigenproblem in that space extracts them. Counting the signs of a factorization at the
interval's ends says how many eigenvalues lie between, so that none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import stored
from loglens.llm.vectors import embeddings, matrix, whole_vectors

COMPONENTS = 16
#: Added to all entries, which keeps them positive.
OFFSET = 1_000_000
#: Points on the upper half of the circle, and how often to project at most.
NODES = 8
TURNS = 60


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``, by the signs of a symmetric factorization.

    Each step takes out the largest diagonal entry, or a pair of rows when an entry
    beside the diagonal is much larger; such a pair has one eigenvalue on each side.
    """
    rest, count = symmetric - shift * np.eye(len(symmetric)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        row, column = np.unravel_index(np.argmax(beside), beside.shape)
        most = int(np.argmax(diagonal))
        if not max(diagonal[most], beside[row, column]):
            break
        out = [most] if diagonal[most] >= 0.64 * beside[row, column] else [int(row), int(column)]
        count += len(out) == 2 or rest[most, most] > 0
        stay = np.delete(np.arange(len(rest)), out)
        rest = rest[np.ix_(stay, stay)] - rest[np.ix_(stay, out)] @ np.linalg.solve(
            rest[np.ix_(out, out)], rest[np.ix_(out, stay)])
    return count


def _nth_eigenvalue(symmetric: np.ndarray, n: int, high: float) -> float:
    """The n-th largest eigenvalue of a positive matrix by halving the interval up to ``high``."""
    low = 0.0
    while high - low > 1e-6 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(symmetric, middle) >= n else (low, middle)
    return low


def _gap(symmetric: np.ndarray, n: int, high: float) -> tuple[float, int]:
    """A number between the n-th eigenvalue, with all that equal it, and the next; how many lie above it."""
    last = _nth_eigenvalue(symmetric, n, high) * (1 - 1e-5)
    count = eigenvalues_above(symmetric, last)
    below = _nth_eigenvalue(symmetric, count + 1, high) if count < len(symmetric) else 0.0
    return (last + below) / 2, count


def _inside(symmetric: np.ndarray, low: float, high: float, count: int, exact: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their vectors, by contour integration."""
    d = len(symmetric)
    points = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES) * (high - low) / 2
    shifted = (points + (low + high) / 2)[:, None, None] * np.eye(d) - symmetric
    space = np.random.default_rng(0).standard_normal((d, min(d, 2 * count + 4)))
    for _ in range(TURNS):
        solved = np.linalg.solve(shifted, np.broadcast_to(space, (NODES, *space.shape)))
        basis = np.linalg.qr((points[:, None, None] * solved).real.mean(axis=0))[0]
        values, turned = np.linalg.eigh(basis.T @ symmetric @ basis)
        space = basis @ turned
        error = np.abs(symmetric @ space - space * values).max(axis=0)
        found = (values > low) & (values < high) & (error < exact)  # mixtures of outer ones can lie between, too
        if found.sum() == count:
            return values[found][::-1], space[:, found][:, ::-1]
    raise ArithmeticError(f"{found.sum()} of {count} eigenvalues between {low} and {high} found")


def main_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as columns.

    Each circle encloses eigenvalues that are a quarter of its largest one or more, so
    small ones are told apart as well. Eigenvalues that rounding cannot tell from zero
    are left out.
    """
    d, trace = len(covariance), float(np.trace(covariance))
    rank = eigenvalues_above(covariance, 1e-14 * d * trace) if trace > 0 else 0
    parts, have = [(np.zeros(0), np.zeros((d, 0)))], 0
    high = top = _nth_eigenvalue(covariance, 1, trace * 1.001) * 1.001
    while have < min(most, rank):
        near = max(have + 1, eigenvalues_above(covariance, high / 4))
        low, count = _gap(covariance, min(most, rank, near), high)
        parts.append(_inside(covariance, low, high, count - have, 1e-15 * np.sqrt(d) * top))
        high, have = low, count
    values, vectors = zip(*parts, strict=True)
    return np.concatenate(values)[:most], np.hstack(vectors)[:, :most]


def _added(rows: DataFrame, part, kind: T.DataType, dtype: type) -> np.ndarray:
    """The sum of ``part(x)``, a list of numbers, over all blocks ``x`` of vectors.

    Tasks add up what they read; sums per place in the list leave Spark, no row does.
    """

    def read(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(matrix(batch.column("x")))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("value", kind)])
    sums = rows.select("x").mapInArrow(read, schema).groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    return np.array([row[1] for row in sums], dtype)


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact squared distance of n * x from the sums, null beyond 64 bits."""
    away = n * x - sums
    if (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2**62:
        return (away * away).sum(axis=1).tolist()
    exact = [sum(int(a) ** 2 for a in row) for row in away]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, embedding) and main component.

    Entries are taken in steps of a 64th. The components are fitted to each distinct
    vector once. ``whitened`` is the vector's place on the component, with mean zero and
    variance one over the distinct vectors; ``explained`` is the component's share of
    the whole variance. ``n`` counts the distinct vectors, ``deviation`` is the squared
    distance from their mean, times n squared (null beyond 64 bits). ``identity_error``
    is the largest difference between the covariance of all whitened distinct vectors
    and the identity.

    Vectors that are null or hold null or non-finite entries give no rows. Repeated rows
    each give theirs. There are fewer components when the vectors span fewer dimensions,
    and none when all are equal. Vectors of different lengths are an error.
    """
    schema = T.StructType([
        T.StructField("vec_id", vectors.schema["vec_id"].dataType), T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
        *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    rows = whole_vectors(vectors, OFFSET)
    fitted = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fitted.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _added(fitted, lambda x: x.sum(axis=0), T.LongType(), np.int64)
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = _added(fitted, products, T.DoubleType(), float).reshape(len(sums), -1) / n
    values, components = main_components((covariance + covariance.T) / 2, most)
    scaled, k = components / np.sqrt(values), len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        placed = (x - mean) @ scaled
        return np.r_[placed.sum(axis=0), (placed.T @ placed).ravel()]

    whole = _added(fitted, whitened_products, T.DoubleType(), float) / n
    spread = whole[k:].reshape(k, k) - np.outer(whole[:k], whole[:k])
    error, explained = float(np.abs(spread - np.eye(k)).max()), values / np.trace(covariance)

    def place(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)), pa.array(_deviation(x, n, sums), pa.int64()).take(each),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(size, error))], schema.names)

    return rows.mapInArrow(place, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table on its 16 main components."""
    return whiten(embeddings(spark, tables_dir))
