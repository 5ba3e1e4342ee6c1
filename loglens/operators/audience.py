"""How many visitors came, and came again, from one stored summary per day.

A summary is a theta sketch of the day's client IPs. Sketches can be united and
intersected, so any two date ranges are compared without reading the log again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.reports import keyed_hits, utc_day

#: Size of a sketch as a power of two; up to so many visitors are counted exactly. Beyond,
#: the standard error is below 0.8 %.
LOG_SIZE = 14


def daily_visitors(log: DataFrame) -> DataFrame:
    """``day, visitors``: a sketch of the distinct client IPs of each UTC day."""
    hits = keyed_hits(log.withColumn("day", utc_day(F.col("ts"))), ["day"], ["IP"]).where("IP is not null")
    marked = F.concat(F.lit("="), "IP")  # sketches leave empty texts out
    return hits.groupBy("day").agg(F.theta_sketch_agg(marked, LOG_SIZE).alias("visitors"))


def _united(condition: Column) -> Column:
    return F.theta_union_agg(F.when(condition, F.col("visitors")), LOG_SIZE)


def _estimates(current: str, earlier: str) -> list[Column]:
    both = F.theta_sketch_estimate(F.theta_intersection(current, earlier))
    return [F.theta_sketch_estimate(current).cast("double").alias("visitors"),
            F.coalesce(both, F.lit(0)).cast("double").alias("returning_visitors")]


def visitors_of_ranges(summaries: DataFrame, current: tuple[date, date], earlier: tuple[date, date]) -> DataFrame:
    """One row: visitors of the ``current`` days, and how many also came on the ``earlier`` ones.

    Ranges hold both their dates. ``summaries`` comes from :func:`daily_visitors`.
    """
    day = F.col("day")
    return summaries.where(day.between(*current) | day.between(*earlier)).agg(
        _united(day.between(*current)).alias("current"), _united(day.between(*earlier)).alias("earlier")).select(
        *_estimates("current", "earlier"))


def returning_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each day with visitors: those of the ``days`` up to it, and how many came in the ``days`` before."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ahead")
    spread = summaries.select(F.col("day").alias("seen"), "visitors", ahead).select(
        F.date_add("seen", F.col("ahead")).alias("day"), "visitors", "ahead")
    return spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        _united(F.col("ahead") < days).alias("current"), _united(F.col("ahead") >= days).alias("earlier")).select(
        "day", *_estimates("current", "earlier"))
