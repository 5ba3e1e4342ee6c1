"""Exact search for the vectors with the highest inner products, in three phases.

Vectors are cut into parts, and each part's products with a query make a score list of
their own; a vector's score is the sum over the lists. First, every block of vectors
gives the totals of its best entries of each list. The k-th best total of a query is a
safe cutoff: k vectors reach it. Second, with m lists, a vector that reaches the cutoff
has an m-th of it in one list at least, so only such entries are collected. Third, their
remaining lists are added, and those that reach the cutoff are ranked.

Queries and vectors meet in blocks of bounded size, every pair of blocks in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.llm.vectors import embeddings, matrix, whole_vectors

TOP = 20
LISTS = 2
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
#: Blocks of vectors that meet one block of queries in one place.
MEET = 4

_BLOCK = "block long, ids binary, kind string, x binary, cutoffs binary"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (vec_id, x, cutoff) packed into rows of up to ``size`` vectors, as a table."""

    def packed(batches):
        from pyspark import TaskContext

        number, waiting = TaskContext.get().partitionId() << 32, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            x = matrix(rows.column("x").combine_chunks())
            least = np.result_type(*map(np.min_scalar_type, (x.min(initial=-1), x.max(initial=0))))
            cells = [number, rows.column("vec_id").to_numpy().tobytes(), least.str, x.astype(least).tobytes(),
                     rows.column("cutoff").to_numpy().tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(("block", "ids", "kind", "x", "cutoffs"), cells, strict=True))])

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= size:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, size))
                number, waiting = number + 1, table.slice(size).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    parts = max(1, math.ceil(rows.count() / size))
    return stored(rows.repartition(parts).mapInArrow(packed, _BLOCK), "vector-blocks")


def _pairs(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every block of queries beside every block of vectors; each block is sent where it is needed."""
    groups = math.ceil(vectors.count() / MEET)
    asked = [row.block for row in queries.select("block").collect()]  # one number for 1024 queries
    left = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    number = F.row_number().over(Window.orderBy("block")) - 1  # blocks, not vectors, are put in order
    dealt = vectors.select("block").select("block", (number % groups).alias("group"))
    right = vectors.join(dealt, "block").select(
        "group", F.explode(F.lit(asked)).alias("block"), *(F.col(c).alias(f"v_{c}") for c in ("ids", "kind", "x")))
    cells = len(asked) * groups
    return left.repartition(cells, "block", "group").join(right.repartition(cells, "block", "group"), ["block", "group"])


class _Lists:
    """The score lists of one block of queries over one block of vectors."""

    def __init__(self, row: dict):
        self.asked, self.ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "v_ids"))
        self.cutoffs = np.frombuffer(row["cutoffs"], float)
        q, v = (np.frombuffer(row[x], row[kind]).reshape(len(ids), -1)
                for x, kind, ids in (("x", "kind", self.asked), ("v_x", "v_kind", self.ids)))
        if q.shape[1] != v.shape[1]:
            raise ValueError(f"vectors have different lengths: {[q.shape[1], v.shape[1]]}")
        most = q.shape[1] * float(np.abs(q.astype(float)).max(initial=0)) * float(np.abs(v.astype(float)).max(initial=0))
        if most >= 2**53:
            raise OverflowError("inner products exceed 53 bits")
        exact = np.float32 if most < 2**24 else float
        cuts = np.linspace(0, q.shape[1], LISTS + 1).astype(int)
        self.parts = [q[:, a:b].astype(exact) @ v[:, a:b].astype(exact).T for a, b in zip(cuts, cuts[1:], strict=False)]
        order = np.argsort(self.asked)
        place = order[np.searchsorted(self.asked, self.ids, sorter=order).clip(max=len(order) - 1)]
        own = np.flatnonzero(self.asked[place] == self.ids)
        for part in self.parts:
            part[place[own], own] = -np.inf

    def totals(self, query: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return sum(part[query, entry].astype(float) for part in self.parts)

    def best_totals(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, total) of the entries that are among the best ``k`` of a list."""
        k = min(k, len(self.ids))
        best = np.sort(np.hstack([np.argpartition(part, -k, axis=1)[:, -k:] for part in self.parts]), axis=1)
        new = np.diff(best, axis=1, prepend=-1) > 0
        query, entry = np.nonzero(new)[0], best[new]
        return self.ranked(query, entry, self.totals(query, entry), k)[::2]

    def reaching(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, entry, total) of the best ``k`` entries that reach their query's cutoff."""
        share = (self.cutoffs / LISTS)[:, None]
        query, entry = np.nonzero(np.logical_or.reduce([part >= share for part in self.parts]))
        total = self.totals(query, entry)
        keep = total >= self.cutoffs[query]
        return self.ranked(query[keep], entry[keep], total[keep], k)

    def ranked(self, query, entry, total, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` entries of each query; of equal totals those with smaller ids. Never the query itself."""
        order = np.lexsort((self.ids[entry], -total, query))
        order = order[total[order] > -np.inf]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < k]
        return query[order], entry[order], total[order]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products for each of ``queries``.

    Both hold vec_id and embedding; entries count in whole 64ths. Rows are ``query_id,
    rank, vec_id, score``; of equal scores the smaller vec_id comes first. A query's own
    vec_id is never among its results. There are fewer when there are fewer vectors.

    Rows take no part when vec_id is null, or when the vector is null or holds null or
    non-finite entries. A repeated vector is found each time, a repeated query answered
    once (with differing vectors, the smallest counts). Vectors of different lengths and
    scores beyond 53 bits are errors.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    plain = F.lit(-math.inf).alias("cutoff")
    known = F.col("vec_id").cast("long").alias("vec_id")
    vectors = _blocks(whole_vectors(vectors.where("vec_id is not null")).select(known, "x", plain), VECTOR_BLOCK)
    asked = stored(whole_vectors(queries.where("vec_id is not null")).groupBy(known).agg(F.min("x").alias("x")), "queries")
    first = _blocks(asked.select("vec_id", "x", plain), QUERY_BLOCK)
    if first.isEmpty() or vectors.isEmpty():
        return queries.sparkSession.createDataFrame([], schema)

    def gather(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lists = _Lists(row)
                query, total = lists.best_totals(k)
                yield pa.RecordBatch.from_arrays([pa.array(lists.asked[query]), pa.array(total)], ["vec_id", "total"])

    def resolve(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lists = _Lists(row)
                query, entry, total = lists.reaching(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.asked[query]), pa.array(lists.ids[entry]), pa.array(total.astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    best = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("total")))
    totals = _pairs(first, vectors).mapInArrow(gather, "vec_id long, total double")
    cutoffs = totals.withColumn("rank", best).where(F.col("rank") <= k).groupBy("vec_id").agg(
        F.when(F.count("total") == k, F.min("total")).alias("cutoff"))
    second = _blocks(asked.join(cutoffs, "vec_id", "left").select(
        "vec_id", "x", F.coalesce("cutoff", F.lit(-math.inf)).alias("cutoff")), QUERY_BLOCK)
    found = _pairs(second, vectors).mapInArrow(resolve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 highest products of every 20th vector of the ``embeddings`` table with all others."""
    vectors = embeddings(spark, tables_dir)
    return top_products(vectors.where(F.col("vec_id") % every == 0), vectors)
