"""Visits, server health, loading and repairing the log store, against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from loglens.operators.recovery import recover_log_records, recovered_cells
from loglens.plans import log_jobs as L
from loglens.sources.tables import log_cells
from tablepaths import data_dir

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def micros(ts):
    return ((ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)) - EPOCH) // timedelta(microseconds=1)


def hits_of(folder):
    """(microseconds, log_id, payload) of each event."""
    rows = pq.read_table(f"{folder}/access_log.parquet").to_pylist()
    hits = brute.distinct_hits([(r["log_id"], r["ts"], r["payload"], r["ingested_at"]) for r in rows])
    return sorted((micros(ts), lid, payload) for lid, (ts, payload) in hits.items())


def visits_of(folder, pause=30 * 60_000_000):
    visitors = defaultdict(list)
    for ts, _, payload in hits_of(folder):
        keys = brute.report_keys(payload)
        if keys["IP"] is None:
            continue
        visits = visitors[keys["IP"], keys["Agent"]]
        if not visits or ts - visits[-1][-1][0] > pause:
            visits.append([])
        visits[-1].append((ts, keys["Request"], keys["SearchKeyWords"]))
    return [(who, visit) for who, visits in visitors.items() for visit in visits]


def test_visits(spark, folder):
    got = L.visitor_sessions(spark, folder).withColumns(
        {c: F.unix_micros(c) for c in ("started", "ended")}).collect()
    want = Counter((*who, v[0][0], v[-1][0], len(v), v[0][1], v[-1][1]) for who, v in visits_of(folder))
    assert Counter(map(tuple, got)) == want


def test_visits_per_first_keyword(spark, folder):
    want = defaultdict(lambda: [0, 0, 0])
    for _, visit in visits_of(folder):
        row = want[visit[0][2]]
        row[0] += 1
        row[1] += len(visit)
        row[2] += len(visit) == 1
    got = {r[0]: list(r[1:]) for r in L.search_keyword_sessions(spark, folder).collect()}
    assert got == want


def test_pause_of_exactly_the_limit_continues_a_visit(spark):
    start = 1_794_096_000_000_000
    times = [start + minutes * 60_000_000 for minutes in (0, 30, 60)] + [start + 90 * 60_000_000 + 1]
    log = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "log_id long, t long").select(
        "log_id", F.timestamp_micros("t").alias("ts"), F.timestamp_micros("t").alias("ingested_at"),
        F.lit('{"clientip":"192.0.2.1"}').alias("payload"))
    from loglens.operators.visits import visitor_sessions

    assert sorted(r.hits for r in visitor_sessions(log).collect()) == [1, 3]


def test_server_health(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for ts, _, payload in hits_of(folder):
        row = want[ts // 3_600_000_000, brute.field(payload, "host")]
        response, size = (brute.field(payload, f) or "" for f in ("response", "bytes"))
        row[0] += 1
        row[1] += bool(re.fullmatch("4[0-9]{2}", response))
        row[2] += bool(re.fullmatch("5[0-9]{2}", response))
        row[3] += int(size) if re.fullmatch("[0-9]+", size) and int(size) < 1 << 63 else 0
    got = {(r.h, r.host): [r.hits, r.client_errors, r.server_errors, r.bytes] for r in L.hourly_server_health(
        spark, folder).withColumn("h", (F.unix_micros("hour") / 3_600_000_000).cast("long")).collect()}
    assert got == want


LINE = re.compile(r'([0-9A-Fa-f.:]+) [^ ]+ [^ ]+ \[[^\]]*\] "[A-Z]+ (.*) HTTP/[0-9.]+" '
                  r'[0-9]+ (?:[0-9]+|-) "(.*)" "(.*)"', re.S)


def test_broken_records_are_recovered_from_lines(spark, folder):
    newest = defaultdict(dict)
    for r in sorted(pq.read_table(f"{folder}/log_cells.parquet").to_pylist(), key=lambda r: r["version"]):
        newest[r["row_key"]][r["family"], r["qualifier"]] = r["value"].decode("utf-8", "replace")
    want = {}
    for key, cells in newest.items():
        record = cells.get(("data", "json"))
        malformed, fields = brute.parse(record)
        if not malformed and any(fields.get(f) is not None for f in brute.FIELDS):
            continue
        line = cells.get(("data", "raw"), record if malformed else fields.get("message"))
        match = LINE.fullmatch(line or "")
        want[key.hex()] = (*(match.groups() if match else [None] * 4), match is not None)
    cells = log_cells(spark, folder)
    found = recover_log_records(cells).persist()
    got = {r.row_key_hex: (r.clientip, r.request, r.referrer, r.agent, r.recovered) for r in found.collect()}
    assert got == want and any(v[-1] for v in want.values())
    repaired = recover_log_records(cells.unionByName(recovered_cells(found)))
    assert {r.row_key_hex for r in repaired.collect()} == {k for k, v in want.items() if not v[-1]}
