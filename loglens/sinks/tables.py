"""Partitioned Parquet tables written by the jobs.

Two tables are kept this way: the daily report snapshot, partitioned by
``run_date``, and the parsed log, partitioned by ``day``. Publishing replaces
whole partitions with Spark's dynamic partition overwrite, so partitions not
in the new data stay untouched. Tables are replaced or pruned only inside
folders this process made (see :mod:`loglens.session`).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loglens.session import claim, is_owned, new_output_area, output_path

SNAPSHOT_COLUMNS = ("run_date", "dimension", "report_key", "counter")


def _require_owned(path: str) -> None:
    if not is_owned(path):
        raise PermissionError(f"{path} was not made by this job; it will not be replaced")


def gather_partitions(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped by their table partition before a partitioned write.

    Without it every task writes a file for every partition value it holds.
    The rebalance hint shuffles by ``partition_col``; adaptive execution then
    merges small groups into one task and splits a group that is too large
    (one hot day), so each partition gets a few full files and no value is
    funnelled through a single task.
    """
    return df.hint("rebalance", partition_col)


def create_partitioned_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a new partitioned table at a path that does not exist yet."""
    gather_partitions(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    claim(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; every other partition stays."""
    _require_owned(path)
    (gather_partitions(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


SNAPSHOT_SCHEMA = "dimension string, report_key string, counter bigint, run_date date"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table read back with its columns in their usual order."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows reads the table instead of computing ``df`` again, also after an
    executor was lost.
    """
    path = output_path(new_output_area(df.sparkSession, label), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows known to the driver, none included, as a table that needs no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1).select(F.explode(parsed).alias("row")).select("row.*")
