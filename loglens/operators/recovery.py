"""Rebuild missing and broken log records of the cell store from the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.jsonlog import LOG_FIELDS, parse_log_fields
from loglens.sources.cells import LOG_FAMILY, LOG_QUALIFIER, decode_utf8, row_key_hex, row_key_ts

RAW_QUALIFIER = "raw"

#: A combined-format log line: client IP, request, referrer and agent.
LOG_LINE = (r'(?s)\A([0-9A-Fa-f.:]+) [^ ]+ [^ ]+ \[[^\]]*\] "[A-Z]+ (.*) HTTP/[0-9.]+" '
            r'[0-9]+ (?:[0-9]+|-) "(.*)" "(.*)"\z')
_GROUPS = {"clientip": 1, "request": 2, "referrer": 3, "agent": 4}


def recover_log_records(cells: DataFrame) -> DataFrame:
    """One row per store row whose newest log record is absent, no JSON object or without report fields.

    ``row_key, version, row_key_hex, ts``, the four fields and ``recovered``. The fields
    come from the raw line, or else from the line kept in the broken record; they are
    null if there is none or it has another form. ``version`` is above those of the row's
    present cells of both columns. Records are parsed where they are read, and only
    lines cross the shuffle.
    """
    qualifier = F.when(F.col("family") == LOG_FAMILY, F.col("qualifier"))
    text = decode_utf8(F.col("value"))
    read = cells.select(
        "row_key", "version", qualifier.alias("kind"),
        F.when(qualifier == RAW_QUALIFIER, text).alias("raw"), F.when(qualifier == LOG_QUALIFIER, text).alias("record"))
    parsed = parse_log_fields(read, "record", [*LOG_FIELDS, "message"],
                              keep=["row_key", "version", "kind", "raw", "record"])
    broken = F.coalesce(*LOG_FIELDS).isNull()
    # A message that is no string has JSON text, which never looks like a log line.
    record = F.struct("version", broken.alias("broken"), F.when(
        broken, F.when(F.col("malformed"), F.col("record")).otherwise(F.col("message"))).alias("line"))
    newest = parsed.groupBy("row_key").agg(
        F.max(F.when(F.col("kind") == LOG_QUALIFIER, record)).alias("record"),
        F.max(F.when(F.col("kind") == RAW_QUALIFIER, F.struct("version", F.col("raw").alias("line")))).alias("raw"))
    lines = newest.where(F.coalesce("record.broken", F.lit(True))).select(
        "row_key", (F.coalesce(F.greatest("record.version", "raw.version"), F.lit(0)) + 1).alias("version"),
        F.coalesce("raw.line", "record.line").alias("line"))
    recovered = F.coalesce(F.regexp_like("line", F.lit(LOG_LINE)), F.lit(False))
    return lines.select(
        "row_key", "version", row_key_hex(F.col("row_key")).alias("row_key_hex"), row_key_ts(F.col("row_key")).alias("ts"),
        *[F.when(recovered, F.regexp_extract("line", LOG_LINE, _GROUPS[f])).alias(f)
          for f in ("clientip", "request", "referrer", "agent")],
        recovered.alias("recovered"))


def recovered_cells(found: DataFrame) -> DataFrame:
    """Log-record cells of the recovered rows, with referrer and agent in quotes as shippers send them."""
    record = F.to_json(F.struct(
        "clientip", "request", F.concat(F.lit('"'), "referrer", F.lit('"')).alias("referrer"),
        F.concat(F.lit('"'), "agent", F.lit('"')).alias("agent")))
    return found.where("recovered").select(
        "row_key", F.lit(LOG_FAMILY).alias("family"), F.lit(LOG_QUALIFIER).alias("qualifier"), "version",
        record.cast("binary").alias("value"))
