"""Reading count files left by earlier report runs.

A count-file line is ``key<TAB>count``. Lines may end in a CR, lack the TAB,
or carry a non-numeric count. Keys of the IP, request and agent folders are
JSON string literals; ``null`` and ``Error`` lines count hits lacking the
field and malformed hits. Host and keyword keys are bare text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.text import clean_report_key, decode_json_string_literal, squeeze_whitespace

QUOTED_FOLDER_SUFFIXES = ("IP_Count_File", "Request_Count_File", "Agent_Count_File")

# Last folder segment to report dimension; keyword counts were written under
# one name and looked for under the other, so both are accepted.
FOLDER_DIMENSIONS: dict[str, str] = {
    "IP_Count_File": "IP",
    "Request_Count_File": "Request",
    "Agent_Count_File": "Agent",
    "ReferrerHost_Count_File": "ReferrerHost",
    "KeyWords_File": "SearchKeyWords",
    "KeyWords_Count_File": "SearchKeyWords",
}

QUOTED_DIMENSIONS = ("IP", "Request", "Agent")

_LINE = r"(?s)\A(.*)\t([^\t]*)\z"
_INTEGER = r"\A-?[0-9]+\z"


def _folder_name(report_dir: Column) -> Column:
    return F.regexp_extract(report_dir, r"([^/]*)/*\z", 1)


def is_quoted_folder(report_dir: Column) -> Column:
    """True for folders whose keys are JSON string literals."""
    return F.regexp_like(report_dir, F.lit(r"(IP_Count_File|Request_Count_File|Agent_Count_File)/*\z"))


def folder_dimension(report_dir: Column) -> Column:
    """Report dimension named by a folder's last path segment, or null."""
    mapping = F.create_map(*[x for kv in FOLDER_DIMENSIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.try_element_at(mapping, _folder_name(report_dir))


def split_count_line(value: Column) -> tuple[Column, Column, Column]:
    """``(has_tab_and_integer, key_text, count)`` of a line, after dropping one trailing CR."""
    line = F.regexp_replace(value, F.lit(r"\r\z"), F.lit(""))
    has_tab = F.regexp_like(line, F.lit(_LINE))
    key_text = F.regexp_extract(line, _LINE, 1)
    count_text = F.regexp_extract(line, _LINE, 2)
    count = F.when(F.regexp_like(count_text, F.lit(_INTEGER)), count_text.try_cast("bigint"))
    good = has_tab & count.isNotNull()
    return good, key_text, count


def read_count_files(lines: DataFrame) -> DataFrame:
    """Parse count-file lines into typed rows, one per line, keeping bad lines visible.

    ``lines`` has ``run_id, report_dir, part_file, line_no, value``. Adds
    ``report_key``, ``counter`` and ``status``: ``bad`` for a line without a
    TAB or whose count is not a 64-bit decimal integer (key and counter null),
    ``unkeyed`` for a quoted-folder line whose key is not a string literal,
    else ``ok``. Keys are decoded but not cleaned.
    """
    good, key_text, count = split_count_line(F.col("value"))
    quoted = is_quoted_folder(F.col("report_dir"))
    decoded = decode_json_string_literal(key_text)
    key = F.when(good, F.when(quoted, decoded).otherwise(key_text))
    status = (
        F.when(~good, F.lit("bad"))
        .when(quoted & decoded.isNull(), F.lit("unkeyed"))
        .otherwise(F.lit("ok"))
    )
    places = [c for c in ("run_id", "report_dir", "part_file", "line_no") if c in lines.columns]
    return lines.select(
        *places,
        key.alias("report_key"),
        F.when(good, count).alias("counter"),
        status.alias("status"),
    )


def rejected_count_lines(lines: DataFrame) -> DataFrame:
    """Lines a loader rejects (no TAB or no integer count), with where they came from."""
    good, _, _ = split_count_line(F.col("value"))
    return lines.where(~good).select("run_id", "report_dir", "part_file", "line_no", "value")


def load_count_files(lines: DataFrame) -> DataFrame:
    """Turn each run's count folders into report rows: ``run_id, dimension, report_key, counter``.

    Quoted keys must be string literals (``null``, ``Error`` and bare numbers
    are dropped) and lose every quote and ASCII whitespace character; bare
    keys get their whitespace squeezed, so `` NULL`` and ``NULL`` merge. Rows
    with one cleaned key are summed.
    """
    parsed = read_count_files(lines).where(F.col("status") == "ok")
    dim = folder_dimension(F.col("report_dir"))
    key = F.when(dim.isin(*QUOTED_DIMENSIONS), clean_report_key(F.col("report_key"))) \
        .otherwise(squeeze_whitespace(F.col("report_key")))
    return (
        parsed.select("run_id", dim.alias("dimension"), key.alias("report_key"), "counter")
        .where(F.col("dimension").isNotNull())
        .groupBy("run_id", "dimension", "report_key")
        .agg(F.sum("counter").alias("counter"))
    )


def count_folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the five count-file folders of one run under ``root``; a missing folder is an error.

    Columns as :func:`read_count_files` takes them, but in place of ``line_no`` the
    ``block`` of the file that a task read and the ``row`` in it (see :func:`number_lines`).
    """
    folders = [*(f for f in FOLDER_DIMENSIONS if not f.startswith("KeyWords")), "{KeyWords_File,KeyWords_Count_File}"]
    lines = None
    for folder in folders:
        read = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{folder}").select(
            F.lit(0).cast("bigint").alias("run_id"),
            F.element_at(F.split("_metadata.file_path", "/"), -2).alias("report_dir"),
            F.col("_metadata.file_name").alias("part_file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"), "value")
        lines = read if lines is None else lines.unionByName(read)
    return lines


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of :func:`count_folder_lines` with ``line_no``, also in files read by several tasks."""
    file = ["report_dir", "part_file"]
    blocks = lines.groupBy(*file, "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy(*file).orderBy("block")) - F.col("size")
    return lines.join(blocks.withColumn("before", before), [*file, "block"]).withColumn(
        "line_no", F.col("before") + F.col("row") - F.col("first") + 1)
