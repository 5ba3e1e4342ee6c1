"""What visitors do within a visit: steps of a funnel, and pages that follow each other.

One visit can hold a large part of the log (a crawler that never pauses), so no visit is
gathered in one place. Its hits are numbered slot by slot, and neighbours meet in joins
on their numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.reports import utc_day
from loglens.operators.visits import MAX_PAUSE_MINUTES, pause_micros, slot_of, slots, visitor_hits, with_start
from loglens.sinks.tables import stored

FUNNEL = ("/search", "/product/", "/api/v2/cart/")
PATH_SHARE = Decimal("0.01")


def visit_hits(log: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """``visit, slot, hit`` of each event with a client IP; ``visit`` names visitor and start."""
    pause = pause_micros(max_pause_minutes)
    hits = stored(visitor_hits(log), "visitor-hits")
    starts = with_start(slots(hits, pause), pause).select("visitor", "slot", "started")
    return hits.withColumn("slot", slot_of(F.col("hit.ts"), pause)).join(starts, ["visitor", "slot"]).select(
        F.struct("visitor", "started").alias("visit"), "slot", "hit")


def page_funnel(log: DataFrame, steps: Sequence[str] = FUNNEL,
                max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """Visits per UTC day of their start that make requests with the prefixes ``steps``, in this order.

    Other requests may lie between. Each step is the earliest matching hit after the one
    before, so no other choice gets further.
    """
    hits = stored(visit_hits(log, max_pause_minutes).select(
        "visit", F.struct("hit.ts", "hit.log_id").alias("at"),
        *[F.coalesce(F.startswith("hit.Request", F.lit(p)), F.lit(False)).alias(f"step{n}")
          for n, p in enumerate(steps, 1)]), "funnel-hits")
    reached = hits.groupBy("visit").agg(F.min("at").alias("reached"))
    days = reached.select(utc_day(F.col("visit.started")).alias("day")).distinct()
    counts = []
    for n in range(1, len(steps) + 1):
        matching = hits.where(f"step{n}")
        if n > 1:
            matching = matching.join(reached, "visit").where("at > reached")
        reached = stored(matching.groupBy("visit").agg(F.min("at").alias("reached")), "funnel-step")
        counts.append(reached.groupBy(utc_day(F.col("visit.started")).alias("day")).agg(
            F.count(F.lit(1)).alias("sessions")).withColumn("step", F.lit(n)))
    found = counts[0]
    for count in counts[1:]:
        found = found.unionByName(count)
    named = F.explode(F.array([F.struct(F.lit(n).alias("step"), F.lit(p).alias("request_prefix"))
                               for n, p in enumerate(steps, 1)]))
    return days.select("day", named.alias("s")).select("day", "s.*").join(found, ["day", "step"], "left").select(
        "day", "step", "request_prefix", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``place``, the number of each row (visit, slot, at) within its visit, from 1.

    Only one slot's rows are put in order together, and then one row per slot.
    """
    in_slot = F.row_number().over(Window.partitionBy("visit", "slot").orderBy("at"))
    earlier = Window.partitionBy("visit").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("visit", "slot").agg(F.count(F.lit(1)).alias("rows")).select(
        "visit", "slot", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn("in_slot", in_slot).join(before, ["visit", "slot"]).withColumn(
        "place", F.col("in_slot") + F.col("before")).drop("in_slot", "before")


def visit_pages(log: DataFrame, templates: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """``visit, place, page``: the pages of each visit in order, equal ones in a row once.

    ``templates`` (request, template) gives the page of each request.
    """
    hits = visit_hits(log, max_pause_minutes).where("hit.Request is not null").select(
        "visit", "slot", F.struct("hit.ts", "hit.log_id").alias("at"), F.col("hit.Request").alias("request"))
    pages = stored(numbered(hits.join(templates, "request").select(
        "visit", "slot", "at", F.col("template").alias("page"))), "visit-pages")
    before = pages.select("visit", (F.col("place") + 1).alias("place"), F.col("page").alias("last_page"))
    changed = pages.join(before, ["visit", "place"], "left").where("last_page is null or page <> last_page")
    return numbered(changed.select("visit", "slot", "at", "page")).select("visit", "place", "page")


def frequent_page_paths(pages: DataFrame, share: Decimal = PATH_SHARE) -> DataFrame:
    """Runs of two or more pages that at least ``share`` of all visits with two pages contain.

    ``pages`` has ``visit, place, page``. Each turn joins runs that overlap but for one
    page at either end; only frequent runs are carried on, as a longer one is never more
    frequent than its parts.
    """
    pages = stored(pages, "page-places")
    visits = pages.where("place = 2").count()
    runs, found = pages.select("visit", "place", F.col("page").alias("path")), []
    while True:
        following = pages.select("visit", (F.col("place") - len(found) - 1).alias("place"), "page")
        if found:  # the run without its first page must be frequent, too
            following = following.join(runs.select("visit", (F.col("place") - 1).alias("place")), ["visit", "place"])
        longer = stored(runs.join(following, ["visit", "place"]).select(
            "visit", "place", F.concat_ws(" ", "path", "page").alias("path")), "page-runs")
        counts = longer.select("visit", "path").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
        frequent = stored(counts.where(F.col("sessions") >= F.lit(share) * visits).withColumn(
            "pages", F.lit(len(found) + 2)), "frequent-paths")
        found.append(frequent)
        if frequent.isEmpty():
            break
        runs = longer.join(frequent.select("path"), "path", "left_semi")
    paths = found[0]
    for frequent in found[1:]:
        paths = paths.unionByName(frequent)
    return paths.select("path", "pages", "sessions")
