"""Approximate report statistics for planning and monitoring.

Both estimates run as mergeable sketches inside Spark's aggregate: each task
builds a small sketch of what it reads, and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.reports import keyed_hits, unpivot_keys, utc_day

# Frequent-items sketch size: the count error is a few parts in ten thousand
# of a dimension's total, well inside the half-percent the report allows.
HEAVY_HITTER_SKETCH_ITEMS = 16_384

# Groups each dimension's keys are hashed into before sketching.
HEAVY_HITTER_BUCKETS = 64

# Size of the distinct-count sketch as a power of two: small groups are exact, large
# ones have a standard error below 1%.
DISTINCT_KEYS_LOG_SIZE = 14


def approx_heavy_hitters(log: DataFrame, threshold: float = 0.01,
                         sketch_items: int = HEAVY_HITTER_SKETCH_ITEMS,
                         buckets: int = HEAVY_HITTER_BUCKETS) -> DataFrame:
    """Keys holding at least ``threshold`` of their dimension's hits, with estimates.

    ``dimension, report_key, estimate``. Each dimension's keys are hashed
    into ``buckets`` groups and sketched per group, so the sketches of all
    tasks merge in dimensions x buckets reduce tasks instead of one per
    dimension, and every key is counted by exactly one sketch (the groups'
    results are a plain union). A sketch's count error is a small fraction
    of its group's hits, which is at most the dimension's total. Keys are
    reported when their estimate reaches three quarters of the threshold,
    so every key at the threshold is in and none below half of it is.
    """
    long = unpivot_keys(keyed_hits(log))
    top_k = int(1.0 / (0.5 * threshold)) + 1
    bucketed = long.withColumn("bucket", F.pmod(F.xxhash64("report_key"), F.lit(buckets)))
    sketch = bucketed.groupBy("dimension", "bucket").agg(
        F.count(F.lit(1)).alias("hits"),
        F.expr(f"approx_top_k(report_key, {top_k}, {sketch_items})").alias("top"),
    )
    per_dimension = Window.partitionBy("dimension")
    with_total = sketch.withColumn("total", F.sum("hits").over(per_dimension))
    items = with_total.select("dimension", "total", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.lit(0.75 * threshold) * F.col("total")).select(
        "dimension",
        F.col("item.item").alias("report_key"),
        F.col("item.count").cast("bigint").alias("estimate"),
    )


def approx_distinct_keys(log: DataFrame, log_size: int = DISTINCT_KEYS_LOG_SIZE) -> DataFrame:
    """Estimated distinct report keys per UTC day and dimension.

    A replay with other contents adds nothing: only the earliest copy of an event counts.
    """
    long = unpivot_keys(keyed_hits(log.withColumn("day", utc_day(F.col("ts"))), keep=["day"]), ["day"])
    marked = F.concat(F.lit("="), "report_key")  # the sketch leaves empty texts out
    return long.groupBy("day", "dimension").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, F.lit(log_size))).cast("double").alias("distinct_keys"))
