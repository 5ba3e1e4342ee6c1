"""Removing shipper replays: one row per logged event.

Shippers replay events, so a ``log_id`` can arrive several times. Its copies
normally share ``ts`` and ``payload``; when they do not, the earliest arrival
wins (ties broken by the remaining columns), so every job keeps the same,
deterministic copy.

That copy alone decides whether an event falls into a time window. A report on a window
therefore reads the window's rows whole and, of all other rows, which event arrived
when (:func:`with_other_arrivals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WANTED = "wanted"


def with_other_arrivals(log: DataFrame, wanted: Column) -> DataFrame:
    """``log_id, ts, payload, ingested_at`` of the ``wanted`` rows; of others only which event arrived when.

    The filter reaches the scan of the wanted rows, and payloads of others are not read.
    :func:`first_arrival` then drops events whose earliest copy is not wanted.
    """
    columns = ["log_id", "ts", "payload", "ingested_at"]
    other = log.where(~F.coalesce(wanted, F.lit(False))).select(
        "log_id", "ingested_at", *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in ("ts", "payload")])
    return log.where(wanted).select(*columns, F.lit(True).alias(WANTED)).unionByName(
        other.withColumn(WANTED, F.lit(False)))


def arrival_columns(log: DataFrame) -> list[str]:
    """The columns of ``log`` that :func:`first_arrival` goes by, beside the key."""
    return [c for c in ("ingested_at", WANTED) if c in log.columns]


def first_arrival(df: DataFrame, key: str = "log_id",
                  order: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """One row per ``key``: the first by ``order``, then by every other column.

    ``row_number() == 1`` lets the optimizer keep one row per key in each
    task before the shuffle on ``key``. The ordering columns are dropped
    unless they were asked for elsewhere. Events whose first copy is not wanted go.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    w = Window.partitionBy(key).orderBy(
        *[F.col(c).asc_nulls_last() for c in order],
        *[F.col(c).asc_nulls_first() for c in rest],
    )
    first = df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
    return first.where(WANTED).drop(WANTED) if WANTED in df.columns else first
