"""Page templates learned from the log: ``/item/1`` and ``/item/2`` become ``/item/*``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.reports import count_one_dimension
from loglens.sinks.tables import stored

MAX_KINDS = 50


def path_templates(paths: DataFrame, max_kinds: int = MAX_KINDS) -> DataFrame:
    """``path, template`` of each row of ``paths`` (path, all distinct).

    Paths are read segment by segment from the left. Where the paths of one template so
    far go on with more than ``max_kinds`` different segments, ``*`` stands for all of
    them. A template that few paths share can't branch so widely, so its paths are done
    and only those of large templates are read on.
    """
    at, known = 0, []
    open_ = paths.select("path", F.split("path", "/", -1).alias("segments"), F.lit("").alias("template"))
    while True:
        open_ = stored(open_, "open-paths")
        sizes = open_.groupBy("template").agg(F.count(F.lit(1)).alias("paths"))
        sized = open_.join(sizes, "template")
        ended = (F.col("paths") <= max_kinds) | (F.size("segments") <= at)
        rest = F.array_join(F.slice("segments", at + 1, F.greatest(F.size("segments") - at, F.lit(0))), "/")
        whole = F.when(F.size("segments") <= at, F.col("template")).when(F.lit(at == 0), rest).otherwise(
            F.concat_ws("/", "template", rest))
        known.append(sized.where(ended).select("path", whole.alias("template")))
        going = sized.where(~ended).withColumn("next", F.get("segments", at)).drop("paths")
        kinds = going.select("template", "next").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("kinds"))
        if kinds.isEmpty():
            break
        segment = F.when(F.col("kinds") > max_kinds, F.lit("*")).otherwise(F.col("next"))
        open_ = going.join(kinds, "template").select(
            "path", "segments", (F.concat_ws("/", "template", segment) if at else segment).alias("template"))
        at += 1
    found = known[0]
    for part in known[1:]:
        found = found.unionByName(part)
    return found


def request_templates(log: DataFrame, max_kinds: int = MAX_KINDS) -> DataFrame:
    """``request, template, Counter``: the template and the hits of each distinct cleaned request.

    The query string plays no part in the template.
    """
    requests = stored(count_one_dimension(log, "Request").select(
        F.col("Request").alias("request"), F.substring_index("Request", "?", 1).alias("path"), "Counter"), "requests")
    templates = path_templates(requests.select("path").distinct(), max_kinds)
    return requests.join(templates, "path").select("request", "template", "Counter")


def template_counts(templates: DataFrame) -> DataFrame:
    """Distinct requests and hits per template."""
    return templates.groupBy("template").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("Counter").alias("Counter"))
