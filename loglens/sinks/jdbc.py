"""Report tables in a relational database, through Spark's JDBC writer.

Each report becomes a table ``<yyyyMMdd>_<Dimension>`` with a key column
named after the dimension and a ``Counter bigint`` column. Keys are written
as bound parameters, so any key text (apostrophes, semicolons, non-ASCII)
arrives byte for byte. Key widths are checked before any table changes; a
key longer than its column fails the job first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.snapshots import REPORT_KEY_WIDTHS


class KeyTooLongError(ValueError):
    """A report key does not fit its table column."""


def report_table_name(run_date: date, dimension: str) -> str:
    """``<yyyyMMdd>_<Dimension>``, e.g. ``20261116_IP``."""
    return f"{run_date:%Y%m%d}_{dimension}"


def check_key_widths(reports: DataFrame, widths: dict[str, int] | None = None) -> None:
    """Raise :class:`KeyTooLongError` when any key is longer than its dimension's width.

    ``reports`` has ``dimension, report_key``; the check is one aggregate.
    """
    widths = widths or REPORT_KEY_WIDTHS
    width = F.create_map(*[x for kv in widths.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    too_long = reports.where(F.char_length("report_key") > F.try_element_at(width, F.col("dimension")))
    first = too_long.select("dimension", F.char_length("report_key").alias("n")).limit(1).collect()
    if first:
        raise KeyTooLongError(
            f"a {first[0].dimension} key of {first[0].n} characters is longer than "
            f"{widths[first[0].dimension]}")


def column_types(dimension: str, width: int) -> str:
    """The table's column types, as Spark's writer reads them."""
    return f"`{dimension}` VARCHAR({width}), `Counter` BIGINT"


def write_report_table(report: DataFrame, dimension: str, url: str, table: str,
                       properties: dict[str, str], width: int | None = None) -> None:
    """Replace ``table`` with one report (``<dimension>, Counter``)."""
    width = width or REPORT_KEY_WIDTHS[dimension]
    dialect = report.sparkSession.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    (report.select(F.col(dimension), F.col("Counter").cast("bigint"))
     .write.mode("overwrite")
     .option("createTableColumnTypes", column_types(dimension, width))
     .option("truncate", "false")
     .jdbc(url, dialect.quoteIdentifier(table), properties=properties))


def publish_report_tables(reports: DataFrame, run_date: date, url: str,
                          properties: dict[str, str], dimensions=tuple(REPORT_KEY_WIDTHS)) -> list[str]:
    """Replace the run date's five tables with ``reports`` (``dimension, report_key, counter``).

    Key widths of all five reports are checked before the first table is
    written; tables of other dates are not touched. Returns the table names.
    """
    reports = reports.persist()
    try:
        check_key_widths(reports)
        names = []
        for dim in dimensions:
            one = reports.where(F.col("dimension") == dim).select(
                F.col("report_key").alias(dim), F.col("counter").alias("Counter"))
            name = report_table_name(run_date, dim)
            write_report_table(one, dim, url, name, properties)
            names.append(name)
        return names
    finally:
        reports.unpersist()
