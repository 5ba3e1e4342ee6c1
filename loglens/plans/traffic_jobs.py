"""Jobs on who visits, what they do, and where the traffic comes from.

Each takes a session and the folder holding the tables. Summaries and tables that later
jobs can use are written to a new output area, or to ``path`` where one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import (anomalies, audience, journeys, networks, pseudonyms, response_sizes, templates,
                               visits)
from loglens.plans import defaults as D
from loglens.session import new_output_area, output_path
from loglens.sinks.client_store import arrange_by_client, cells_of_client
from loglens.sinks.tables import stored
from loglens.sources.tables import access_log, log_cells


def keyword_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search keyword that last brought each visit's visitor within seven days."""
    return visits.keyword_attribution(access_log(spark, tables_dir))


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits a day that get from search to a product page and on to the cart."""
    return journeys.page_funnel(access_log(spark, tables_dir))


def request_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per page template; the template of every distinct request is written as a table."""
    return templates.template_counts(
        stored(templates.request_templates(access_log(spark, tables_dir)), "request-templates"))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of page templates that many visits share."""
    log = access_log(spark, tables_dir)
    known = stored(templates.request_templates(log), "request-templates")
    return journeys.frequent_page_paths(journeys.visit_pages(log, known.select("request", "template")))


def returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each week up to a day, and how many also came the week before."""
    return audience.returning_visitors(stored(audience.daily_visitors(access_log(spark, tables_dir)), "daily-visitors"))


def network_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks with one percent of all hits or more, from single addresses to large blocks."""
    return networks.network_traffic(access_log(spark, tables_dir))


def response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of response sizes per server, hour and day."""
    return response_sizes.response_size_quantiles(
        stored(response_sizes.hourly_sizes(access_log(spark, tables_dir)), "hourly-sizes"))


def seasonal_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose hits leave the usual range for their hour of the week."""
    return anomalies.seasonal_traffic_anomalies(access_log(spark, tables_dir))


def client_log_lookup(spark: SparkSession, tables_dir: str, clientip: str = D.CLIENT_IP,
                      path: str | None = None) -> DataFrame:
    """All cells of one client. ``path`` is a store arranged earlier; by default one is arranged anew."""
    if path is None:
        path = output_path(new_output_area(spark, "client-store"), "cells")
        arrange_by_client(log_cells(spark, tables_dir), path)
    return cells_of_client(spark, path, clientip)


def pseudonymous_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The log to share, with pseudonyms for client addresses.

    Without ``secret``, that of the session's settings counts; where none is set, the
    pseudonyms hold for this one result only.
    """
    return pseudonyms.pseudonymous_log(
        access_log(spark, tables_dir), secret or pseudonyms.session_secret(spark))
