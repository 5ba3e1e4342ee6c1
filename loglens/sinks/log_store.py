"""Load shipped log records into the wide-column log store, as a table of cells."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.dedupe import first_arrival
from loglens.sources.cells import LOG_FAMILY, LOG_QUALIFIER

CELL_SCHEMA = "row_key binary, family string, qualifier string, version bigint, value binary"
CELL_KEY = ["row_key", "family", "qualifier", "version"]


def _big_endian(number: Column) -> Column:
    """A 64-bit number as 8 bytes, highest first."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def log_store_cells(log: DataFrame) -> DataFrame:
    """One log-record cell per distinct ``log_id``, from its earliest arrival.

    The row key is the event time in milliseconds and the ``log_id``, 8 bytes each; the
    version is the arrival time. A null payload gives an empty value.
    """
    events = first_arrival(log.select("log_id", "ts", "ingested_at", "payload"))
    return events.select(
        F.concat(_big_endian(F.unix_millis("ts")), _big_endian(F.col("log_id"))).alias("row_key"),
        F.lit(LOG_FAMILY).alias("family"), F.lit(LOG_QUALIFIER).alias("qualifier"),
        F.unix_millis("ingested_at").alias("version"),
        F.coalesce(F.col("payload"), F.lit("")).cast("binary").alias("value"))


def add_cells(cells: DataFrame, path: str) -> DataFrame:
    """Add the cells that the store at ``path`` lacks, in row-key order; returns the whole store.

    The store is made if it is absent. Nothing in it is changed or removed, so loading
    the same log again adds nothing.
    """
    spark = cells.sparkSession
    try:
        present = spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_KEY)
        cells = cells.join(present, CELL_KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    cells.orderBy("row_key").write.mode("append").parquet(path)
    return spark.read.schema(CELL_SCHEMA).parquet(path)
