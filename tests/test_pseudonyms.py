"""The log to share: one pseudonym per client, kept from run to run, and the same visits."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F
from test_visits_and_store import hits_of, visits_of

from loglens.functions.text import clean_report_key
from loglens.operators import pseudonyms, visits
from loglens.plans import traffic_jobs
from tablepaths import data_dir

SECRET = "made up for this test"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def named(ip, secret=SECRET):
    """The pseudonym of a cleaned address."""
    return None if ip is None else hmac.new(secret.encode(), ip.encode(), hashlib.sha256).hexdigest()


def test_every_event_with_its_pseudonym(spark, folder):
    shared = traffic_jobs.pseudonymous_log(spark, folder, SECRET)
    assert shared.columns == ["log_id", "ts", "client", "request", "agent", "referrer", "malformed"]
    got = shared.withColumn("ts", F.unix_micros("ts")).collect()
    want = Counter(
        (log_id, ts, named(brute.report_keys(payload)["IP"]),
         *(brute.field(payload, f) for f in ("request", "agent", "referrer")), brute.parse(payload)[0])
        for ts, log_id, payload in hits_of(folder))
    assert Counter(map(tuple, got)) == want


def test_visits_are_those_of_the_log(spark, folder):
    shared = traffic_jobs.pseudonymous_log(spark, folder, SECRET).select(
        "ts", "log_id", F.col("client").alias("IP"), clean_report_key(F.col("agent")).alias("Agent"),
        F.lit("").alias("Request"), F.lit("NULL").alias("SearchKeyWords"))
    pause = visits.pause_micros(30)
    pieces = visits.with_start(visits.slots(visits.visitor_hits_of(shared), pause), pause)
    got = visits.described(visits.merged(pieces)).select(
        "clientip", "agent", F.unix_micros("started"), F.unix_micros("ended"), "hits").collect()
    assert Counter(map(tuple, got)) == Counter(
        (named(ip), agent, visit[0][0], visit[-1][0], len(visit)) for (ip, agent), visit in visits_of(folder))


def test_secrets(spark, folder):
    def clients(secret):
        return {r.log_id: r.client for r in traffic_jobs.pseudonymous_log(spark, folder, secret).collect() if r.client}

    first, other, unset = clients(SECRET), clients("another made-up secret"), clients(None)
    assert not set(first.values()) & set(other.values()) and not set(unset.values()) & set(clients(None).values())
    spark.conf.set(pseudonyms.SECRET_SETTING, SECRET)
    try:
        assert clients(None) == first
    finally:
        spark.conf.unset(pseudonyms.SECRET_SETTING)
    plan = traffic_jobs.pseudonymous_log(spark, folder, SECRET)._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonyms.pseudonym(F.lit("x"), "")
