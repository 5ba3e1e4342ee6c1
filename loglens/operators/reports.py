"""The hit reports: counts per key for five dimensions of the access log.

A *hit* is one distinct ``log_id`` (shippers replay events, and copies share
``ts`` and ``payload``). The five dimensions and their keys:

* ``IP``, ``Request``, ``Agent``: the ``clientip``, ``request`` or ``agent``
  field with every double quote and ASCII whitespace character deleted.
  Malformed records and records lacking the field are not counted.
* ``ReferrerHost``: the referrer's host (see
  :func:`loglens.functions.text.referrer_host`); a missing referrer counts
  under ``null`` and a malformed record under ``Error``.
* ``SearchKeyWords``: for referrals whose host contains ``google``, the last
  dotted ``q=`` term; every other hit counts under ``NULL``.

Plan shape: parse and derive the five keys in the scan stage, drop replays
with one shuffle on ``log_id`` (carrying only the keys and the arrival time,
not the payload; see :mod:`loglens.operators.dedupe`), then
unpivot and count with a partial aggregate before the second shuffle, so a
hot key such as one busy client IP is combined where it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.jsonlog import parse_log_fields
from loglens.operators.dedupe import arrival_columns, first_arrival
from loglens.functions.text import (
    MALFORMED_KEY,
    MISSING_KEY,
    NO_KEYWORD_KEY,
    clean_report_key,
    is_search_referral,
    referrer_host,
    search_keyword,
    unquote,
)

DIMENSIONS: tuple[str, ...] = ("IP", "Request", "Agent", "ReferrerHost", "SearchKeyWords")

# Dimensions whose missing and malformed hits are left out of the report.
FIELD_DIMENSIONS = {"IP": "clientip", "Request": "request", "Agent": "agent"}


def report_key_columns(malformed: Column, clientip: Column, request: Column,
                       agent: Column, referrer: Column) -> dict[str, Column]:
    """The five report keys of a parsed record, by dimension name.

    IP, Request and Agent are null when the record is malformed or lacks the
    field (those hits are not counted); the other two always have a key.
    """
    host = referrer_host(referrer)
    keyword = F.when(~malformed & is_search_referral(host), search_keyword(unquote(referrer)))
    return {
        "IP": clean_report_key(clientip),
        "Request": clean_report_key(request),
        "Agent": clean_report_key(agent),
        "ReferrerHost": F.when(malformed, F.lit(MALFORMED_KEY))
        .when(referrer.isNull(), F.lit(MISSING_KEY))
        .otherwise(host),
        "SearchKeyWords": F.coalesce(keyword, F.lit(NO_KEYWORD_KEY)),
    }


def with_report_keys(parsed: DataFrame, keep: Sequence[str] = ("log_id",),
                     dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Parsed records (``parse_log_fields`` output) to ``keep`` columns plus report keys."""
    keys = report_key_columns(F.col("malformed"), F.col("clientip"), F.col("request"),
                              F.col("agent"), F.col("referrer"))
    return parsed.select(*keep, *[keys[d].alias(d) for d in dimensions])


def keyed_hits(log: DataFrame, keep: Sequence[str] = (),
               dimensions: Sequence[str] = DIMENSIONS,
               with_malformed: bool = False) -> DataFrame:
    """One row per distinct ``log_id`` with its report keys and the ``keep`` columns.

    ``log`` has at least ``log_id`` and ``payload``. Keys are derived before
    the replay shuffle, so only ``log_id``, ``keep`` and the keys move.
    ``with_malformed`` also keeps the ``malformed`` flag.
    """
    cols = ["log_id", *keep]
    arrival = [c for c in arrival_columns(log) if c not in cols]
    parsed = parse_log_fields(log.select(*cols, *arrival, "payload"), keep=[*cols, *arrival])
    carried = [*cols, *arrival, "malformed"] if with_malformed else [*cols, *arrival]
    keyed = with_report_keys(parsed, carried, dimensions)
    return first_arrival(keyed).drop(*arrival)


def unpivot_keys(keyed: DataFrame, group: Sequence[str] = (),
                 dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One row per (hit, dimension) that has a key: ``*group, dimension, report_key``."""
    long = keyed.unpivot(list(group), list(dimensions), "dimension", "report_key")
    return long.where(F.col("report_key").isNotNull())


def count_dimensions(keyed: DataFrame, group: Sequence[str] = (),
                     dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``*group, dimension, report_key, counter`` from deduplicated keyed hits."""
    return (
        unpivot_keys(keyed, group, dimensions)
        .groupBy(*group, "dimension", "report_key")
        .agg(F.count(F.lit(1)).alias("counter"))
    )


def count_all_dimensions(log: DataFrame) -> DataFrame:
    """All five reports in one result: ``dimension, report_key, counter``.

    ``log`` has the rows of the wanted window (see :mod:`loglens.operators.dedupe`).
    """
    return count_dimensions(keyed_hits(log))


def count_one_dimension(log: DataFrame, dimension: str) -> DataFrame:
    """One published report: ``<dimension>, Counter``."""
    # Null keys (hits left out of the report) are dropped inside the
    # aggregate: count(key) is 0 for the null group. A filter on the key
    # would be pushed below the replay shuffle and re-parse each payload.
    keyed = keyed_hits(log, dimensions=[dimension])
    return (
        keyed.groupBy(dimension)
        .agg(F.count(F.col(dimension)).alias("Counter"))
        .where(F.col("Counter") > 0)
    )


def count_by_ip(log: DataFrame) -> DataFrame:
    """Hits per cleaned client IP; malformed hits and hits without an IP left out."""
    return count_one_dimension(log, "IP")


def count_by_request(log: DataFrame) -> DataFrame:
    """Hits per cleaned request value (query string kept, nothing decoded)."""
    return count_one_dimension(log, "Request")


def count_by_agent(log: DataFrame) -> DataFrame:
    """Hits per cleaned whole user-agent string; no browser detection."""
    return count_one_dimension(log, "Agent")


def count_by_referrer_host(log: DataFrame) -> DataFrame:
    """Hits per referrer host, with ``null`` and ``Error`` sentinels; sums to all hits."""
    return count_one_dimension(log, "ReferrerHost")


def count_by_search_keyword(log: DataFrame) -> DataFrame:
    """Hits per search keyword of search-engine referrals; all other hits under ``NULL``."""
    return count_one_dimension(log, "SearchKeyWords")


def count_by_key(log: DataFrame, field: str = "response") -> DataFrame:
    """Hits per raw value of any top-level payload field: ``field_value, counter``.

    Malformed records are not counted; records lacking the field count under
    a null key. Values are not cleaned.
    """
    known = ["log_id", *arrival_columns(log)]
    parsed = parse_log_fields(log.select(*known, "payload"), fields=[field], keep=known)
    hits = first_arrival(parsed.select(*known, F.col(field).alias("field_value"), "malformed"))
    return (
        hits.groupBy("field_value")
        .agg(F.count_if(~F.col("malformed")).alias("counter"))
        .where(F.col("counter") > 0)
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_dimension_counts(log: DataFrame) -> DataFrame:
    """The five reports for every UTC day of ``ts``: ``day, dimension, report_key, counter``."""
    keyed = keyed_hits(log.withColumn("day", utc_day(F.col("ts"))), keep=["day"])
    return count_dimensions(keyed, ["day"])


def top_keys_per_dimension(reports: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` keys of each dimension by counter, ties by key (byte order).

    ``row_number() <= k`` lets the optimizer keep only the top ``k`` of each
    dimension in every task before the shuffle, so no task sorts a whole
    dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy("dimension").orderBy(F.col("counter").desc(), F.col("report_key").asc())
    ranked = reports.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "dimension", F.col("rank").cast("int").alias("rank"), "report_key", "counter")
