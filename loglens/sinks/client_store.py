"""The log store arranged by client, to find all that it holds on one without reading it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.jsonlog import parse_log_fields
from loglens.functions.text import clean_report_key
from loglens.sources.cells import latest_log_cells
from loglens.sinks.log_store import CELL_KEY, CELL_SCHEMA


def arrange_by_client(cells: DataFrame, path: str) -> None:
    """Write every cell once, with its store row's client, in files that each hold a range of clients.

    The client is the cleaned ``clientip`` of the row's newest log record, null without
    one. A lookup reads only row groups whose range and Bloom filter admit the client; a
    client with many rows fills several files.
    """
    newest = parse_log_fields(latest_log_cells(cells).select("row_key", "payload"), fields=["clientip"])
    clients = newest.select("row_key", clean_report_key(F.col("clientip")).alias("client"))
    found = cells.select(*CELL_KEY, "value").dropDuplicates(CELL_KEY).join(clients, "row_key", "left")
    (found.repartitionByRange("client", "row_key").sortWithinPartitions("client", *CELL_KEY)
     .write.option("parquet.bloom.filter.enabled#client", "true").parquet(path))


def cells_of_client(spark: SparkSession, path: str, clientip: str) -> DataFrame:
    """All cells of the store rows of ``clientip`` in a store that :func:`arrange_by_client` wrote."""
    known = spark.read.schema(f"{CELL_SCHEMA}, client string").parquet(path)
    client = clean_report_key(F.lit(clientip))
    return known.where(F.col("client") == client).drop("client")
