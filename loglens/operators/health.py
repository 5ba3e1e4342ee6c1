"""Operations view of the access log: load and errors per web server."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.jsonlog import parse_log_fields
from loglens.operators.dedupe import first_arrival

HOUR = 3_600_000_000


def hourly_server_health(log: DataFrame) -> DataFrame:
    """Hits, client errors, server errors and bytes sent per UTC hour and ``host``.

    Every distinct ``log_id`` counts once; records without a host, malformed ones
    included, count under a null host. ``bytes`` values that are no whole 64-bit number
    add nothing; a total beyond 64 bits is null.
    """
    columns = ["log_id", "ts", "ingested_at"]
    parsed = parse_log_fields(log.select(*columns, "payload"), fields=["host", "response", "bytes"], keep=columns)
    time = F.unix_micros(F.col("ts"))
    hits = first_arrival(parsed.select(
        "log_id", "ingested_at", F.timestamp_micros(time - F.pmod(time, F.lit(HOUR))).alias("hour"), "host",
        F.regexp_extract("response", r"\A([45])[0-9]{2}\z", 1).alias("error"),
        F.when(F.regexp_like("bytes", F.lit(r"\A[0-9]+\z")), F.col("bytes").try_cast("bigint")).alias("bytes")))
    return hits.groupBy("hour", "host").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("error") == "4").alias("client_errors"),
        F.count_if(F.col("error") == "5").alias("server_errors"),
        F.try_sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
