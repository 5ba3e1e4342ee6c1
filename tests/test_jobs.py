"""Whole jobs not covered elsewhere, each against a plain-Python version or a batch twin."""

from __future__ import annotations

import json
from collections import Counter

import brute
import pyarrow.parquet as pq
import pytest
from loglens.plans import log_jobs as L


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tablepaths import data_dir

    return data_dir(request.param)


def all_hits(folder):
    rows = pq.read_table(f"{folder}/access_log.parquet").to_pylist()
    return brute.distinct_hits([(r["log_id"], r["ts"], r["payload"], r["ingested_at"]) for r in rows])


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_referrer_jobs(spark, folder):
    hits = all_hits(folder)
    unquoted = {r.log_id: r.referrer_unquoted for r in L.unquote_referrer(spark, folder).collect()}
    hosts = {r.log_id: r.referrer_host for r in L.extract_referrer_host(spark, folder).collect()}
    assert set(unquoted) == set(hosts) == set(hits)
    for lid, (_, payload) in hits.items():
        ref = brute.field(payload, "referrer")
        assert unquoted[lid] == brute.unquote(ref)
        assert hosts[lid] == brute.host(brute.unquote(ref))
