"""Data-quality views of the access log: statuses, quarantine and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.jsonlog import LOG_FIELDS, field_status, parse_log_fields, quarantine_reason
from loglens.operators.dedupe import arrival_columns, first_arrival
from loglens.operators.reports import utc_day


def dedupe_log_rows(log: DataFrame) -> DataFrame:
    """One row per distinct ``log_id``; ``ingested_at`` is the earliest of its copies.

    The earliest copy is kept, which carries the earliest ``ingested_at``.
    """
    return first_arrival(log.select("log_id", "ts", "payload", "shipper", "ingested_at"))


def distinct_parsed(log: DataFrame, keep=("ts",)) -> DataFrame:
    """Parsed fields of each distinct ``log_id``, from its earliest copy."""
    cols = ["log_id", *keep]
    arrival = [c for c in arrival_columns(log) if c not in cols]
    parsed = parse_log_fields(log.select(*cols, *arrival, "payload"), keep=[*cols, *arrival])
    return first_arrival(parsed).drop(*arrival)


def tag_bad_records(log: DataFrame) -> DataFrame:
    """``log_id, field, status`` for every distinct record and report field."""
    parsed = distinct_parsed(log, keep=())
    statuses = parsed.select(
        "log_id", *[field_status(F.col(f), F.col("malformed")).alias(f) for f in LOG_FIELDS])
    return statuses.unpivot(["log_id"], list(LOG_FIELDS), "field", "status")


def split_records(log: DataFrame) -> DataFrame:
    """Distinct parsed records; the malformed ones also carry their payload.

    Records that are objects, even ``{}``, are well formed.
    """
    columns = ["log_id", "ts", "ingested_at", "payload"]
    parsed = parse_log_fields(log.select(*columns), keep=columns)
    # Only a malformed record's payload is of use, so only it takes part in the shuffle.
    parsed = first_arrival(parsed.withColumn("payload", F.when(F.col("malformed"), F.col("payload"))))
    return parsed.select("log_id", "ts", "payload", *LOG_FIELDS, "malformed")


def quarantined(records: DataFrame) -> DataFrame:
    """``log_id, ts, payload, reason`` of the malformed ones among split records."""
    return records.where("malformed").select(
        "log_id", "ts", "payload", quarantine_reason(F.col("payload")).alias("reason"))


def bad_record_summary(log: DataFrame) -> DataFrame:
    """Per UTC day and field: hits with the field ``ok``, ``missing`` or ``malformed``."""
    parsed = distinct_parsed(log, keep=("ts",))
    statuses = parsed.select(
        utc_day(F.col("ts")).alias("day"),
        *[field_status(F.col(f), F.col("malformed")).alias(f) for f in LOG_FIELDS])
    long = statuses.unpivot(["day"], list(LOG_FIELDS), "field", "status")
    return long.groupBy("day", "field").agg(
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
    )
