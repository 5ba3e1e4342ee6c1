"""Link classes of similar texts: banded candidates, then exact decisions on shingle sets.

A bucket of many classes is not expanded into all its pairs. First each member is
compared with the bucket's smallest member. Only buckets that still hold several
components go on: their members meet in blocks inside tasks, which compare pairs of
different components and return links alone.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.llm.components import connected_components

PERCENT = 75
HASHES = 256
BATCH = 32
MISS = 1e-5
BLOCK = 512

_random = np.random.default_rng(20_231)
_FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signature(values: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The low 16 bits of the least value of each hash function over a set of shingles."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        mixed = values[None, start:start + 2048] * _FACTORS[:hashes, None] + _SHIFTS[:hashes, None]
        least = np.minimum(least, mixed.min(1))
    return least.astype("<u2")


def least_values(values: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """Signatures of several sets at once, one a row; the sets' shingles start at ``starts``."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    least = [np.minimum.reduceat(values * factor + shift, starts)
             for factor, shift in zip(_FACTORS[:hashes], _SHIFTS[:hashes], strict=True)]
    return np.stack(least, 1).astype("<u2")


def least_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest equal hashes out of ``compared`` with which a pair stays a candidate.

    With m equal hashes and a uniform prior, the similarity s has a Beta(m + 1,
    compared - m + 1) distribution; P(s >= t) is P(Binomial(compared + 1, t) <= m).
    """
    t, chance = percent / 100, 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


BOUNDS = [(end, least_matches(end)) for end in range(BATCH, HASHES + 1, BATCH)]


def survivors(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Indices of the signatures in ``others`` that stay candidates of ``one`` after all batches."""
    at = np.arange(len(others))
    equal = np.zeros(len(others), np.int64)
    for end, bound in BOUNDS:
        equal += np.count_nonzero(others[at, end - BATCH:end] == one[end - BATCH:end], axis=1)
        stay = equal >= bound
        at, equal = at[stay], equal[stay]
        if not len(at):
            break
    return at


def linked(one: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets reach the similarity."""
    if min(len(one), len(other)) * 100 < percent * max(len(one), len(other)):
        return False
    both = np.concatenate([one, other])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _pair_links(pairs: DataFrame, profiles: DataFrame, prune: bool) -> DataFrame:
    """The pairs (a, b) that are links."""

    def check(batches):
        for batch in batches:
            one, other, sets, others = (batch.column(c).to_pylist() for c in ("sa", "sb", "ha", "hb"))
            keep = [(not prune or len(survivors(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2")[None])) > 0)
                    and linked(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64))
                    for x, y, p, q in zip(one, other, sets, others, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = profiles.select(F.col("node").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("ha"))
    right = profiles.select(F.col("node").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("hb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb", "ha", "hb").mapInArrow(
        check, pairs.select("a", "b").schema)


def _block_links(table: pa.Table, bands: int, rows: int, prune: bool) -> pa.Table:
    """Links between members of one bucket that belong to different components.

    A pair is compared only in the first band that it shares, not with the bucket's
    smallest member (done before), and not once links found here connect it.
    """
    nodes, band = table.column("node"), table.column("band")[0].as_py()
    signatures = np.stack([np.frombuffer(s, "<u2") for s in table.column("signature").to_pylist()])
    keys = np.ascontiguousarray(signatures[:, :bands * rows]).view(f"V{2 * rows}")
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    block = table.column("block").to_numpy()
    cross = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    pivot = np.array(table.column("is_pivot").to_pylist())
    root = table.column("component").combine_chunks()
    names: dict = {}
    root = np.array([names.setdefault(str(x), len(names)) for x in root.to_pylist()])
    found = []
    for x in range(len(sets)):
        open_ = (root[x + 1:] != root[x]) & ~pivot[x + 1:] & (not pivot[x])
        if cross:
            open_ &= block[x + 1:] != block[x]
        at = np.flatnonzero(open_) + x + 1
        at = at[(keys[at] == keys[x]).argmax(1) == band] if len(at) else at
        if prune and len(at):
            at = at[survivors(signatures[x], signatures[at])]
        for y in at:
            if root[x] != root[y] and linked(sets[x], sets[y]):
                found.append((x, y))
                root[root == root[y]] = root[x]
    a, b = (pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1))
    return pa.table({"a": nodes.take(a), "b": nodes.take(b)})


def link_classes(classes: DataFrame, profiles_of: Callable[[DataFrame], DataFrame],
                 bands: int, rows: int, prune: bool) -> DataFrame:
    """Links (a, b) that connect exactly the classes that chains of similar pairs connect.

    ``classes`` has a ``node`` and ``bands``, the first bands * rows values of its
    signature. ``profiles_of`` gives (node, signature, shingles) for a table of nodes.
    ``prune`` drops candidates by their signatures before their sets are compared.
    """
    keyed = classes.select(
        "node", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "bands").select(
        "node", "band", F.expr(f"substring(bands, band * {2 * rows} + 1, {2 * rows})").alias("key"))
    buckets = stored(keyed.groupBy("band", "key").agg(
        F.min("node").alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    members = stored(keyed.join(buckets, ["band", "key"]), "members")
    profiles = stored(profiles_of(members.select("node").distinct()), "profiles")

    pairs = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    first = stored(_pair_links(pairs, profiles, prune), "links")
    labels = stored(connected_components(first), "labels")

    members = members.where("size > 2").join(labels, "node", "left").withColumn(
        "component", F.coalesce("label", "node")).drop("label")
    others = F.when(F.col("node") != F.col("pivot"), F.col("component"))
    mixed = stored(members.groupBy("band", "key").agg(
        F.min(others).alias("low"), F.max(others).alias("high")).where("low <> high").select("band", "key"), "mixed")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = members.join(mixed, ["band", "key"]).join(profiles, "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "node", "band", "key", "component", "signature", "shingles", "block",
        (F.col("node") == F.col("pivot")).alias("is_pivot"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    rest = own.groupBy("band", "key", "i", "j").applyInArrow(
        lambda table: _block_links(table, bands, rows, prune), first.schema)
    return first.union(rest)
