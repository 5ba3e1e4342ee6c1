"""Readers for the input tables.

Every job reads its tables from a folder holding one Parquet dataset per
table (``<folder>/<name>.parquet``). The readers declare the columns each
table must have and select only those, so later projections prune the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
LOG_CELLS = "log_cells"
COUNT_LINES = "count_lines"
PUBLISHED_REPORTS = "published_reports"
REPORT_WINDOWS = "report_windows"

TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    ACCESS_LOG: ("log_id", "ts", "payload", "shipper", "ingested_at"),
    LOG_CELLS: ("row_key", "family", "qualifier", "version", "value"),
    COUNT_LINES: ("run_id", "report_dir", "part_file", "line_no", "value"),
    PUBLISHED_REPORTS: ("run_date", "dimension", "report_key", "counter"),
    REPORT_WINDOWS: ("window_id", "start_text", "stop_text", "time_zone", "run_date"),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, keeping its declared columns in their declared order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped log records: ``log_id, ts, payload, shipper, ingested_at``."""
    return read_table(spark, tables_dir, ACCESS_LOG)


def log_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell export of the log store: ``row_key, family, qualifier, version, value``."""
    return read_table(spark, tables_dir, LOG_CELLS)


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of count files left by earlier report runs."""
    return read_table(spark, tables_dir, COUNT_LINES)


def published_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report snapshot as published so far."""
    return read_table(spark, tables_dir, PUBLISHED_REPORTS)


def report_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested report windows."""
    return read_table(spark, tables_dir, REPORT_WINDOWS)
