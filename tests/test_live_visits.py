"""Visits kept by a stream equal those of the whole log, whatever arrives when."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loglens.operators.visits import visitor_sessions
from loglens.streaming.visits import VisitTable

START = datetime(2026, 11, 8, tzinfo=timezone.utc)


def as_counter(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    return VisitTable(spark, str(tmp_path / "visits"))


def hits(spark, *minutes, first_id=0):
    rows = [(first_id + m, START + timedelta(minutes=m), "192.0.2.1", None, f"/{m}") for m in minutes]
    return spark.createDataFrame(rows, "id long, ts timestamp, IP string, Agent string, Request string").select(
        F.struct("IP", "Agent").alias("visitor"),
        F.struct("ts", F.col("id").alias("log_id"), "Request", F.lit("NULL").alias("SearchKeyWords")).alias("hit"))


def spans(visits):
    """(first minute, last minute, hits) of each visit."""
    zero = int(START.timestamp())
    return sorted(((r.a - zero) // 60, (r.b - zero) // 60, r.hits) for r in visits.select(
        F.unix_seconds("started").alias("a"), F.unix_seconds("ended").alias("b"), "hits").collect())


def test_visits_close_when_the_log_moves_on(spark, table):
    table.add(hits(spark, 0, 10), 0)
    assert spans(table.closed_visits()) == [] and spans(table.all_visits()) == [(0, 10, 2)]
    table.add(hits(spark, 40), 1)  # exactly the longest pause
    assert spans(table.closed_visits()) == []
    table.add(hits(spark, 71), 2)
    assert spans(table.closed_visits()) == [(0, 40, 3)] and spans(table.all_visits()) == [(0, 40, 3), (71, 71, 1)]


def test_late_hits_correct_published_visits(spark, table):
    table.add(hits(spark, 100, 150, 1000), 0)
    assert spans(table.closed_visits()) == [(100, 100, 1), (150, 150, 1)]
    table.add(hits(spark, 125), 1)  # joins two
    assert spans(table.closed_visits()) == [(100, 150, 3)]
    table.add(hits(spark, 80), 2)  # begins earlier
    table.add(hits(spark, 110, 170), 3)  # lies inside, ends later
    assert spans(table.closed_visits()) == [(80, 170, 6)]
    table.add(hits(spark, 500), 4)  # a visit of its own
    assert spans(table.closed_visits()) == [(80, 170, 6), (500, 500, 1)]
    table.add(hits(spark, 980), 5)  # extends the open one backwards
    table.add(hits(spark, 980), 5)  # done again after a restart
    assert spans(table.all_visits()) == [(80, 170, 6), (500, 500, 1), (980, 1000, 2)]


def test_a_published_visit_opens_again(spark, table):
    table.add(hits(spark, 0, 31), 0)
    assert spans(table.closed_visits()) == [(0, 0, 1)]
    table.add(hits(spark, 20), 1)  # bridges the pause to the open visit
    assert spans(table.closed_visits()) == [] and spans(table.all_visits()) == [(0, 31, 3)]
    table.add(hits(spark, 200), 2)
    assert spans(table.closed_visits()) == [(0, 31, 3)]
