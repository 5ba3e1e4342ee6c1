"""Quantiles of response sizes per web server, from stored hourly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.jsonlog import parse_log_fields
from loglens.operators.dedupe import first_arrival

#: Size of a quantile sketch: its rank error is far below half a percent, and up to so many values are exact.
SKETCH_SIZE = 4000

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _period(ts, length: int):
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(length)))


def hourly_sizes(log: DataFrame) -> DataFrame:
    """``host, hour, responses, sizes``: a sketch of the ``bytes`` values of each server and UTC hour.

    Events whose ``bytes`` is no whole 64-bit number are left out; a missing host is one.
    """
    known = ["log_id", "ts", "ingested_at"]
    parsed = parse_log_fields(log.select(*known, "payload"), fields=["host", "bytes"], keep=known)
    size = F.when(F.regexp_like("bytes", F.lit(r"\A[0-9]+\z")), F.col("bytes").try_cast("bigint"))
    events = first_arrival(parsed.select("log_id", "ingested_at", "host", _period(F.col("ts"), HOUR).alias("hour"),
                                         size.alias("size")))
    return events.groupBy("host", "hour").agg(
        F.count("size").alias("responses"), F.kll_sketch_agg_bigint("size", SKETCH_SIZE).alias("sizes")).where(
        "responses > 0")


def response_size_quantiles(hours: DataFrame) -> DataFrame:
    """Median and 99th percentile per server, by hour and by UTC day, from :func:`hourly_sizes`."""
    days = hours.groupBy("host", _period(F.col("hour"), DAY).alias("period_start")).agg(
        F.sum("responses").alias("responses"), F.kll_merge_agg_bigint("sizes", SKETCH_SIZE).alias("sizes"))
    spans = hours.withColumnRenamed("hour", "period_start").withColumn("span", F.lit("hour")).unionByName(
        days.withColumn("span", F.lit("day")))
    return spans.select("host", "span", "period_start", "responses",
                        F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.5)).alias("median"),
                        F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.99)).alias("p99"))
