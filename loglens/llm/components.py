"""Connected components of large graphs by joins, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest ``b`` of each ``a``, as a table, so a join with a hot ``a`` can be split."""
    return stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) of every node in ``links`` (a, b); the label is the component's smallest node.

    Alternates two steps until the links no longer change: tie all larger neighbours of
    a node to its smallest neighbour, then tie a node and its smaller neighbours to the
    smallest of them. The end is a star round each smallest node; the number of turns
    grows with the logarithm of the size. Links of a node to itself only name the node.
    """
    links = stored(links, "given-links")  # read twice, computed once
    named = links.select("a").union(links.select("b")).distinct()
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
        links = stored(large.where("a <> b").distinct(), "links")
        small = links.join(_smallest(links), "a")
        links = stored(small.select("a", F.col("least").alias("b")).union(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct(), "links")
    return named.select(F.col("a").alias("node")).join(
        links.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left"
    ).select("node", F.coalesce("label", "node").alias("label"))
