"""Jobs over the shipped access log.

Each job takes a session and the folder holding the tables and returns a
DataFrame; parameters default to the scheduled week (see
:mod:`loglens.plans.defaults`). Window parameters are parsed on the driver
and become timestamp literals, so the range filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.jsonlog import parse_log_fields
from loglens.functions.text import (
    clean_report_key,
    is_search_referral,
    referrer_host,
    search_keyword,
    unquote,
)
from loglens.functions.timewindow import filter_time_window as window_filter
from loglens.functions.timewindow import in_window, parse_window
from loglens.operators import estimates, health, quality, reports, visits
from loglens.operators.dedupe import first_arrival, with_other_arrivals
from loglens.plans import defaults as D
from loglens.session import new_output_area, output_path
from loglens.sinks.log_store import add_cells, log_store_cells
from loglens.sinks.tables import create_partitioned_table, replace_partitions
from loglens.sources.tables import access_log


def windowed_log(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                 stop_text: str = D.STOP_TEXT, zone: str = D.ZONE) -> DataFrame:
    """The log for a report on the events with ``start <= ts < stop``; bad texts or reversed bounds raise."""
    window = parse_window(start_text, stop_text, zone)
    return with_other_arrivals(access_log(spark, tables_dir), in_window(window))


def filter_time_window(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                       stop_text: str = D.STOP_TEXT, zone: str = D.ZONE) -> DataFrame:
    """Every access-log row of the window, all columns, repeats kept."""
    return window_filter(access_log(spark, tables_dir), parse_window(start_text, stop_text, zone))


def parse_log_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report fields of each distinct record, with ``malformed``."""
    parsed = quality.distinct_parsed(access_log(spark, tables_dir), keep=("ts",))
    return parsed.select("log_id", "ts", "clientip", "request", "agent", "referrer", "malformed")


def tag_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ok``, ``missing`` or ``malformed`` per distinct record and report field."""
    return quality.tag_bad_records(access_log(spark, tables_dir))


def bad_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of present, missing and unparsable report fields."""
    return quality.bad_record_summary(access_log(spark, tables_dir))


def dedupe_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged event once, with its earliest arrival time."""
    return quality.dedupe_log_rows(access_log(spark, tables_dir))


def _distinct_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = access_log(spark, tables_dir).select("log_id", "ingested_at", "payload")
    parsed = parse_log_fields(log, fields=["referrer"], keep=["log_id", "ingested_at"])
    return first_arrival(parsed).drop("ingested_at")


def unquote_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's referrer without its wrapping quotes."""
    refs = _distinct_referrers(spark, tables_dir)
    return refs.select("log_id", unquote(F.col("referrer")).alias("referrer_unquoted"))


def extract_referrer_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's referrer host."""
    refs = _distinct_referrers(spark, tables_dir)
    return refs.select("log_id", referrer_host(F.col("referrer")).alias("referrer_host"))


def flag_search_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's referrer host and whether it is a search-engine referral."""
    refs = _distinct_referrers(spark, tables_dir)
    host = referrer_host(F.col("referrer"))
    return refs.select("log_id", host.alias("referrer_host"), is_search_referral(host).alias("is_search"))


def extract_search_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's last dotted ``q=`` term, whatever the host."""
    refs = _distinct_referrers(spark, tables_dir)
    return refs.select("log_id", search_keyword(unquote(F.col("referrer"))).alias("keyword"))


def clean_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client IP, request and agent of each distinct record, cleaned as report keys."""
    log = access_log(spark, tables_dir).select("log_id", "ingested_at", "payload")
    parsed = parse_log_fields(log, fields=["clientip", "request", "agent"], keep=["log_id", "ingested_at"])
    return first_arrival(parsed).select(
        "log_id", *[clean_report_key(F.col(c)).alias(c) for c in ("clientip", "request", "agent")])


def count_by_ip(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                stop_text: str = D.STOP_TEXT) -> DataFrame:
    """The IP report of the window."""
    return reports.count_by_ip(windowed_log(spark, tables_dir, start_text, stop_text))


def count_by_request(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                     stop_text: str = D.STOP_TEXT) -> DataFrame:
    """The Request report of the window."""
    return reports.count_by_request(windowed_log(spark, tables_dir, start_text, stop_text))


def count_by_agent(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                   stop_text: str = D.STOP_TEXT) -> DataFrame:
    """The Agent report of the window."""
    return reports.count_by_agent(windowed_log(spark, tables_dir, start_text, stop_text))


def count_by_referrer_host(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                           stop_text: str = D.STOP_TEXT) -> DataFrame:
    """The ReferrerHost report of the window."""
    return reports.count_by_referrer_host(windowed_log(spark, tables_dir, start_text, stop_text))


def count_by_search_keyword(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                            stop_text: str = D.STOP_TEXT) -> DataFrame:
    """The SearchKeyWords report of the window."""
    return reports.count_by_search_keyword(windowed_log(spark, tables_dir, start_text, stop_text))


def count_all_dimensions(spark: SparkSession, tables_dir: str, start_text: str = D.START_TEXT,
                         stop_text: str = D.STOP_TEXT) -> DataFrame:
    """All five reports of the window in one scan."""
    return reports.count_all_dimensions(windowed_log(spark, tables_dir, start_text, stop_text))


def count_by_key(spark: SparkSession, tables_dir: str, field: str = D.COUNT_BY_KEY_FIELD,
                 start_text: str = D.START_TEXT, stop_text: str = D.STOP_TEXT) -> DataFrame:
    """Hits per raw value of one payload field in the window."""
    return reports.count_by_key(windowed_log(spark, tables_dir, start_text, stop_text), field)


def daily_dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reports for every UTC day of the whole log."""
    return reports.daily_dimension_counts(access_log(spark, tables_dir))


def top_keys_per_dimension(spark: SparkSession, tables_dir: str, k: int = D.TOP_K) -> DataFrame:
    """The ``k`` busiest keys of each report of the window."""
    return reports.top_keys_per_dimension(count_all_dimensions(spark, tables_dir), k)


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant keys of each report over the whole log, from a frequent-items sketch."""
    return estimates.approx_heavy_hitters(access_log(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per day and report, from a distinct-count sketch."""
    return estimates.approx_distinct_keys(access_log(spark, tables_dir))


PARSED_LOG_SCHEMA = ("day date, log_id bigint, ts timestamp, clientip string, request string, "
                     "agent string, referrer string, malformed boolean")
PARSED_LOG_COLUMNS = ("day", "log_id", "ts", "clientip", "request", "agent", "referrer", "malformed")
SPLIT_SCHEMA = ("log_id bigint, ts timestamp, payload string, clientip string, request string, "
                "agent string, referrer string, malformed boolean")


def parsed_log_rows(log: DataFrame) -> DataFrame:
    """Distinct parsed records with their UTC day, in the parsed-log table's layout."""
    parsed = quality.distinct_parsed(log, keep=("ts",))
    return parsed.withColumn("day", reports.utc_day(F.col("ts"))).select(*PARSED_LOG_COLUMNS)


def store_parsed_log(log: DataFrame, path: str, create: bool) -> None:
    """Write parsed records into the day-partitioned table at ``path``.

    A new table is created, or the days present in ``log`` are replaced and
    all other days stay.
    """
    rows = parsed_log_rows(log)
    if create:
        create_partitioned_table(rows, path, "day")
    else:
        replace_partitions(rows, path, "day")


def parse_and_store_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log once into a day-partitioned Parquet table and read it back."""
    path = output_path(new_output_area(spark, "parsed-log"), "parsed_log")
    store_parsed_log(access_log(spark, tables_dir), path, create=True)
    return spark.read.schema(PARSED_LOG_SCHEMA).parquet(path).select(*PARSED_LOG_COLUMNS)


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the log into the day-partitioned parsed log and a quarantine; return the quarantine.

    The log is parsed and freed of replays once, into a table that both are written from.
    """
    area = new_output_area(spark, "quarantine")
    split_path, bad_path = output_path(area, "split"), output_path(area, "quarantine")
    quality.split_records(access_log(spark, tables_dir)).write.partitionBy("malformed").parquet(split_path)
    split = spark.read.schema(SPLIT_SCHEMA).parquet(split_path)
    good = split.where("not malformed").withColumn("day", reports.utc_day(F.col("ts")))
    create_partitioned_table(good.select(*PARSED_LOG_COLUMNS), output_path(area, "parsed_log"), "day")
    quality.quarantined(split).write.parquet(bad_path)
    return spark.read.parquet(bad_path)


def hourly_server_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, errors and bytes sent per hour and web server."""
    return health.hourly_server_health(access_log(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client and user agent over the whole log."""
    return visits.visitor_sessions(access_log(spark, tables_dir))


def search_keyword_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per search keyword that started them, over the whole log."""
    return visits.search_keyword_sessions(access_log(spark, tables_dir))


def load_log_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the log into the cell store at ``store`` (a new one by default); return its cells."""
    path = store or output_path(new_output_area(spark, "log-store"), "log_cells")
    return add_cells(log_store_cells(access_log(spark, tables_dir)), path)
