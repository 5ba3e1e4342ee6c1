"""Hours whose traffic is unusual for their hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.dedupe import first_arrival

HOUR = 3_600_000_000
WEEK_HOURS = 168


def median(values: Column) -> Column:
    """The median of an array of numbers, null when it is empty; of two middle values their mean."""
    in_order, size = F.array_sort(values), F.size(values)
    low, high = (F.get(in_order, F.floor((size - k) / 2).cast("int")) for k in (1, 0))
    return F.when(size > 0, (low + high) / 2).cast("double")


def seasonal_traffic_anomalies(log: DataFrame, spreads: float = 5, share: float = 0.25) -> DataFrame:
    """Hits per UTC hour, and whether they leave the usual range of the same hour in other weeks.

    The range is ``typical``, the median of the other weeks, give or take ``spreads`` times
    ``spread``, their median distance from it, and at least ``share`` of ``typical``. Past
    outliers hardly move medians. Hours without hits count as well. All weeks of one hour
    of the week are held together: 52 numbers a year.
    """
    counts = first_arrival(log.select("log_id", "ts", "ingested_at")).groupBy(
        F.floor(F.unix_micros("ts") / F.lit(HOUR)).alias("number")).agg(F.count(F.lit(1)).alias("hits"))
    span = counts.agg(F.min("number").alias("low"), F.max("number").alias("high")).where("low is not null")
    hours = span.select(F.explode(F.sequence("low", "high")).alias("number")).join(counts, "number", "left").select(
        "number", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    same = Window.partitionBy(F.pmod("number", F.lit(WEEK_HOURS)))
    peers = hours.withColumn("all", F.collect_list(F.struct("number", "hits")).over(same)).select(
        "number", "hits",
        F.expr("transform(filter(all, x -> x.number <> number), x -> cast(x.hits as double))").alias("peers"))
    usual = peers.withColumn("typical", median(F.col("peers"))).withColumn(
        "spread", median(F.transform("peers", lambda x: F.abs(x - F.col("typical")))))
    away = F.abs(F.col("hits") - F.col("typical"))
    unusual = (away > spreads * F.col("spread")) & (away > share * F.col("typical"))
    return usual.select(F.timestamp_micros(F.col("number") * HOUR).alias("hour"), "hits", "typical", "spread",
                        F.coalesce(unusual, F.lit(False)).alias("unusual"))
