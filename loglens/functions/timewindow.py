"""Date texts and time windows.

Windows are given as two texts in the form ``yyyy年M月d日H:m:s``: a four-digit
year, then month, day, hour, minute and second of one or two ASCII digits
each, padded or not, nothing else. A text is a local time in a zone (an IANA
id; UTC by default). Windows are half-open: ``start <= ts < stop``.

The same rule exists twice: :func:`parse_date_text` validates a job
parameter on the driver, and :func:`date_text_instant_sql` parses a column
of requested windows on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"\A([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_DATE_TEXT_RE = re.compile(DATE_TEXT_PATTERN.replace(r"\A", "^").replace(r"\z", "$"))

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class WindowError(ValueError):
    """A window parameter does not parse or its bounds are out of order."""


@dataclass(frozen=True)
class TimeWindow:
    """A half-open window ``[start, stop)`` of UTC instants."""

    start: datetime
    stop: datetime

    @property
    def start_ms(self) -> int:
        return _epoch_ms(self.start)

    @property
    def stop_ms(self) -> int:
        return _epoch_ms(self.stop)

    @property
    def is_empty(self) -> bool:
        return self.start == self.stop


def _epoch_ms(t: datetime) -> int:
    delta = t - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def _zone(zone: str | None):
    if zone is None or zone == "UTC":
        return timezone.utc
    try:
        return ZoneInfo(zone)
    except Exception as exc:  # unknown zone ids raise several error types
        raise WindowError(f"unknown time zone {zone!r}") from exc


def parse_date_text(text: str, zone: str | None = "UTC") -> datetime:
    """Parse one date text into a UTC instant, or raise :class:`WindowError`."""
    if text is None:
        raise WindowError("date text is missing")
    m = _DATE_TEXT_RE.match(text)
    if m is None or text.endswith("\n"):
        raise WindowError(f"date text {text!r} is not in the form yyyy年M月d日H:m:s")
    year, month, day, hour, minute, second = (int(g) for g in m.groups())
    try:
        local = datetime(year, month, day, hour, minute, second, tzinfo=_zone(zone))
    except ValueError as exc:
        raise WindowError(f"date text {text!r} names no valid time: {exc}") from exc
    return local.astimezone(timezone.utc)


def parse_window(start_text: str, stop_text: str, zone: str | None = "UTC",
                 allow_before_epoch: bool = True) -> TimeWindow:
    """Parse and check a window given as two date texts.

    A text that does not parse or a stop before the start raises; equal
    bounds give an empty window.
    """
    start = parse_date_text(start_text, zone)
    stop = parse_date_text(stop_text, zone)
    if stop < start:
        raise WindowError(f"window stop {stop_text!r} is before its start {start_text!r}")
    if not allow_before_epoch and start < EPOCH:
        raise WindowError(f"window start {start_text!r} is before 1970-01-01T00:00Z")
    return TimeWindow(start, stop)


def window_from_instants(start: datetime, stop: datetime) -> TimeWindow:
    """A window from two aware datetimes, checked for order."""
    if start.tzinfo is None or stop.tzinfo is None:
        raise WindowError("window bounds must carry a time zone")
    if stop < start:
        raise WindowError("window stop is before its start")
    return TimeWindow(start.astimezone(timezone.utc), stop.astimezone(timezone.utc))


def ts_literal(t: datetime) -> Column:
    """A timestamp literal for an instant; folded to a constant so filters push down."""
    return F.timestamp_micros(F.lit(_epoch_ms(t) * 1000 + t.microsecond % 1000))


def in_window(window: TimeWindow, ts_col: str = "ts") -> Column:
    """``start <= ts < stop``, in a form that the scan can use."""
    return (F.col(ts_col) >= ts_literal(window.start)) & (F.col(ts_col) < ts_literal(window.stop))


def filter_time_window(df: DataFrame, window: TimeWindow, ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < stop``; every column unchanged."""
    return df.where(in_window(window, ts_col))


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_text_instant_sql(text_col: str, zone_sql: str) -> str:
    """SQL for the instant of the date-text column ``text_col`` in a zone.

    ``zone_sql`` is a SQL expression giving a valid zone id or null (UTC);
    :func:`validate_windows` checks zone ids first. The result is null when
    the text is null or invalid. Written as one SQL expression so a window
    table's validation is built in a few calls to the JVM, not hundreds.
    """
    pattern = sql_string(DATE_TEXT_PATTERN)
    text = f"`{text_col}`"
    year, month, day, hour, minute, second = (
        f"try_cast(regexp_extract({text}, {pattern}, {i}) AS INT)" for i in range(1, 7))
    return (
        f"CASE WHEN regexp_like({text}, {pattern})"
        f" AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31"
        f" AND {hour} BETWEEN 0 AND 23 AND {minute} BETWEEN 0 AND 59 AND {second} BETWEEN 0 AND 59"
        f" THEN try_make_timestamp({year}, {month}, {day}, {hour}, {minute},"
        f" CAST({second} AS DECIMAL(8,6)), coalesce({zone_sql}, 'UTC')) END"
    )


def region_zone_ids(spark: SparkSession) -> list[str]:
    """The time-zone database's ids, as the session's own Java runtime knows them."""
    known = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return sorted(zone for zone in known if not zone.startswith("SystemV/"))


def zone_in_sql(column: str, zone_ids: list[str]) -> str:
    """SQL for ``column IN (zone_ids...)``; false for an empty list."""
    if not zone_ids:
        return "false"
    return f"`{column}` IN ({', '.join(sql_string(z) for z in zone_ids)})"


def validate_windows(windows: DataFrame, zone_ids: list[str] | None = None) -> DataFrame:
    """Classify requested windows.

    Adds ``start_ts``, ``stop_ts`` (null when the text is null or invalid) and
    ``status``: ``unparsable`` if either text is null or invalid,
    ``reversed`` if stop is before start, ``empty`` if equal,
    ``before_epoch`` if start is before 1970, else ``ok``. ``zone_ids`` are
    the zone ids accepted as valid (:func:`region_zone_ids` by default); any
    other zone makes both texts invalid.
    """
    if zone_ids is None:
        zone_ids = region_zone_ids(windows.sparkSession)
    zone_ok = F.expr(f"`time_zone` IS NULL OR {zone_in_sql('time_zone', zone_ids)}")
    staged = windows.withColumn("_zone_ok", zone_ok).withColumns({
        "start_ts": F.expr(f"CASE WHEN _zone_ok THEN {date_text_instant_sql('start_text', '`time_zone`')} END"),
        "stop_ts": F.expr(f"CASE WHEN _zone_ok THEN {date_text_instant_sql('stop_text', '`time_zone`')} END"),
    }).drop("_zone_ok")
    s, e = F.col("start_ts"), F.col("stop_ts")
    status = (
        F.when(s.isNull() | e.isNull(), F.lit("unparsable"))
        .when(e < s, F.lit("reversed"))
        .when(e == s, F.lit("empty"))
        .when(s < ts_literal(EPOCH), F.lit("before_epoch"))
        .otherwise(F.lit("ok"))
    )
    return staged.withColumn("status", status)
