"""Visits: runs of one visitor's hits without a long pause.

A visitor is a pair of client IP and user agent. Time is cut into slots as long as the
longest pause, so hits of one slot always belong to one visit. They are added up per
slot before the visitor's slots are put in order; a busy visitor then has a few rows per
hour to sort, however many hits it made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.text import NO_KEYWORD_KEY
from loglens.operators.reports import keyed_hits

MAX_PAUSE_MINUTES = 30
ATTRIBUTION_DAYS = 7

MINUTE = 60_000_000
DAY = 1440 * MINUTE


def pause_micros(max_pause_minutes: int) -> int:
    """The longest pause within a visit in microseconds."""
    if max_pause_minutes < 1:
        raise ValueError("the longest pause must be at least one minute")
    return max_pause_minutes * MINUTE


def visitor_hits(log: DataFrame) -> DataFrame:
    """``visitor, hit`` of each event with a client IP; ``hit`` sorts by time, then log_id."""
    return visitor_hits_of(keyed_hits(log, ["ts"], ["IP", "Request", "Agent", "SearchKeyWords"]))


def visitor_hits_of(hits: DataFrame) -> DataFrame:
    """``visitor, hit`` of distinct events with their report keys."""
    return hits.where(F.col("IP").isNotNull()).select(F.struct("IP", "Agent").alias("visitor"),
                       F.struct("ts", "log_id", "Request", "SearchKeyWords").alias("hit"))


def slot_of(ts: Column, pause: int) -> Column:
    """Start of the slot a time falls into, in microseconds."""
    return F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(pause))


def slots(hits: DataFrame, pause: int) -> DataFrame:
    """A visitor's hits added up per slot: the ``first``, the ``last`` and how many; the latest search referral."""
    hit = F.col("hit")
    return hits.groupBy("visitor", slot_of(hit.ts, pause).alias("slot")).agg(
        F.min(hit).alias("first"), F.max(hit).alias("last"), F.count(F.lit(1)).alias("hits"),
        F.max(F.when(hit.SearchKeyWords != NO_KEYWORD_KEY, hit)).alias("referral"))


def with_start(pieces: DataFrame, pause: int) -> DataFrame:
    """Adds ``started``, the begin of the visit that each piece (visitor, first, last) belongs to.

    Pieces are slots or whole visits and may overlap.
    """
    in_order = Window.partitionBy("visitor").orderBy("first")
    ended = F.max("last.ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    waited = F.unix_micros(F.col("first.ts")) - F.unix_micros(ended)
    begins = F.when(F.coalesce(waited > pause, F.lit(True)), F.col("first.ts"))
    return pieces.withColumn("begins", begins).withColumn(
        "started", F.last("begins", ignorenulls=True).over(in_order)).drop("begins")


def merged(pieces: DataFrame) -> DataFrame:
    """One row per visit of pieces that have their ``started``."""
    return pieces.groupBy("visitor", "started").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))


def described(visits: DataFrame) -> DataFrame:
    """Visits with their visitor, times, hits, entry page and exit page."""
    return visits.select(
        F.col("visitor.IP").alias("clientip"), F.col("visitor.Agent").alias("agent"), "started",
        F.col("last.ts").alias("ended"), "hits",
        F.col("first.Request").alias("entry_request"), F.col("last.Request").alias("exit_request"))


def visitor_sessions(log: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """One row per visit with its length, hits, entry page and exit page.

    A pause of exactly ``max_pause_minutes`` continues a visit. Hits without a client IP
    are left out; a missing agent is a value of its own. Of hits at the same time the
    one with the smaller ``log_id`` comes first.
    """
    pause = pause_micros(max_pause_minutes)
    return described(merged(with_start(slots(visitor_hits(log), pause), pause)))


def search_keyword_sessions(log: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """Visits, hits and single-hit visits per search keyword of a visit's first hit."""
    pause = pause_micros(max_pause_minutes)
    return merged(with_start(slots(visitor_hits(log), pause), pause)).groupBy(
        F.col("first.SearchKeyWords").alias("SearchKeyWords")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("hits").alias("hits"),
        F.count_if(F.col("hits") == 1).alias("single_hit_sessions"))


def keyword_attribution(log: DataFrame, max_days: int = ATTRIBUTION_DAYS,
                        max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """The search keyword that last brought each visit's visitor to the site, and when.

    A visit's own first hit counts, and so does every earlier search referral of the
    visitor up to ``max_days`` before the visit. Earlier referrals lie in earlier slots,
    so only the latest one of each slot is carried along the visitor's slots.
    """
    pause = pause_micros(max_pause_minutes)
    earlier = Window.partitionBy("visitor").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    pieces = with_start(slots(visitor_hits(log), pause).withColumn(
        "earlier", F.last("referral", ignorenulls=True).over(earlier)), pause)
    visits = pieces.groupBy("visitor", "started").agg(F.min(F.struct("first", "earlier")).alias("entry"))
    first, before = F.col("entry.first"), F.col("entry.earlier")
    recent = F.unix_micros("started") - F.unix_micros(before.ts) <= max_days * DAY
    credited = F.when(first.SearchKeyWords != NO_KEYWORD_KEY, first).when(recent, before)
    return visits.withColumn("credited", credited).select(
        F.col("visitor.IP").alias("clientip"), F.col("visitor.Agent").alias("agent"), "started",
        "credited.SearchKeyWords", F.col("credited.ts").alias("referred_at"))
