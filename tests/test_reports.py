"""Report jobs against the plain-Python rules, on the small and the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import brute
import pyarrow.parquet as pq
import pytest

from loglens.functions.timewindow import WindowError
from loglens.plans import log_jobs as L

UTC = timezone.utc
START = datetime(2026, 11, 8, tzinfo=UTC)
STOP = datetime(2026, 11, 15, tzinfo=UTC)


def log_rows(folder):
    t = pq.read_table(f"{folder}/access_log.parquet").to_pylist()
    return [(r["log_id"], r["ts"], r["payload"], r["ingested_at"], r["shipper"]) for r in t]


def hits_between(rows, lo=None, hi=None):
    return brute.distinct_hits([(lid, ts, p, ing) for lid, ts, p, ing, _ in rows
                                if (lo is None or ts >= lo) and (hi is None or ts < hi)])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tablepaths import data_dir

    return data_dir(request.param)


def test_count_all_dimensions(spark, folder):
    exp = brute.all_dimensions(hits_between(log_rows(folder), START, STOP))
    got = {(r.dimension, r.report_key): r.counter for r in L.count_all_dimensions(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("job,dim", [
    (L.count_by_ip, "IP"), (L.count_by_request, "Request"), (L.count_by_agent, "Agent"),
    (L.count_by_referrer_host, "ReferrerHost"), (L.count_by_search_keyword, "SearchKeyWords"),
])
def test_single_reports_equal_union(spark, folder, job, dim):
    exp = {k: v for (d, k), v in brute.all_dimensions(hits_between(log_rows(folder), START, STOP)).items()
           if d == dim}
    df = job(spark, folder)
    assert df.columns == [dim, "Counter"]
    assert {r[0]: r[1] for r in df.collect()} == exp


def test_report_sums(spark, folder):
    hits = hits_between(log_rows(folder), START, STOP)
    got = Counter()
    for r in L.count_all_dimensions(spark, folder).collect():
        got[r.dimension] += r.counter
    assert got["ReferrerHost"] == len(hits) == got["SearchKeyWords"]
    for dim, f in [("IP", "clientip"), ("Request", "request"), ("Agent", "agent")]:
        assert got[dim] == sum(1 for _, p in hits.values() if brute.field(p, f) is not None)


def test_adjacent_windows_add_up(spark, small_dir):
    a = L.filter_time_window(spark, small_dir, "2026年11月8日0:0:0", "2026年11月10日12:0:0").count()
    b = L.filter_time_window(spark, small_dir, "2026年11月10日12:0:0", "2026年11月15日0:0:0").count()
    whole = L.filter_time_window(spark, small_dir).count()
    assert a + b == whole
    assert L.filter_time_window(spark, small_dir, "2026年11月8日0:0:0", "2026年11月8日0:0:0").count() == 0
    with pytest.raises(WindowError):
        L.filter_time_window(spark, small_dir, "2026年11月9日0:0:0", "2026年11月8日0:0:0")
    with pytest.raises(WindowError):
        L.filter_time_window(spark, small_dir, "junk", "2026年11月8日0:0:0")


def test_count_by_key(spark, folder):
    hits = hits_between(log_rows(folder), START, STOP)
    exp = Counter()
    for _, p in hits.values():
        malformed, rec = brute.parse(p)
        if not malformed:
            exp[rec.get("response")] += 1
    got = {r.field_value: r.counter for r in L.count_by_key(spark, folder).collect()}
    assert got == dict(exp)


def test_daily_counts_equal_day_windows(spark, folder):
    rows = log_rows(folder)
    got = defaultdict(dict)
    for r in L.daily_dimension_counts(spark, folder).collect():
        got[r.day][(r.dimension, r.report_key)] = r.counter
    days = sorted({ts.astimezone(UTC).date() for _, ts, _, _, _ in rows})
    assert sorted(got) == days
    for d in days[:3] + days[-2:]:
        lo = datetime(d.year, d.month, d.day, tzinfo=UTC)
        assert got[d] == brute.all_dimensions(hits_between(rows, lo, lo + timedelta(days=1)))


def test_per_record_jobs(spark, folder):
    hits = hits_between(log_rows(folder))
    hosts = {r.log_id: r for r in L.flag_search_referrals(spark, folder).collect()}
    kws = {r.log_id: r.keyword for r in L.extract_search_keyword(spark, folder).collect()}
    clean = {r.log_id: r for r in L.clean_report_keys(spark, folder).collect()}
    assert set(hosts) == set(hits) == set(kws) == set(clean)
    for lid, (_, p) in hits.items():
        ref = brute.field(p, "referrer")
        h = brute.host(brute.unquote(ref))
        assert hosts[lid].referrer_host == h
        assert hosts[lid].is_search == (h is not None and "google" in h)
        assert kws[lid] == brute.keyword(brute.unquote(ref))
        for f in ("clientip", "request", "agent"):
            assert clean[lid][f] == brute.clean(brute.field(p, f))


def test_parsed_fields(spark, folder):
    hits = hits_between(log_rows(folder))
    got = {r.log_id: tuple(r)[1:] for r in L.parse_log_fields_job(spark, folder).collect()}
    assert {lid: (row[0].astimezone(UTC), *row[1:]) for lid, row in got.items()} == {
        lid: (ts.astimezone(UTC), *(brute.field(p, f) for f in brute.FIELDS), brute.parse(p)[0])
        for lid, (ts, p) in hits.items()}


def test_dedupe_and_quality(spark, folder):
    rows = log_rows(folder)
    first = {}
    for lid, ts, p, ing, ship in rows:
        first[lid] = min(first.get(lid, ing), ing)
    got = {r.log_id: r.ingested_at for r in L.dedupe_log_rows(spark, folder).collect()}
    assert {k: v.astimezone(UTC) for k, v in got.items()} == \
        {k: v.astimezone(UTC) for k, v in first.items()}
    hits = hits_between(rows)
    tags = Counter(tuple(r) for r in L.tag_bad_records(spark, folder).collect())
    assert tags == Counter((lid, f, brute.status(p, f)) for lid, (_, p) in hits.items() for f in brute.FIELDS)
    counts = Counter((ts.astimezone(UTC).date(), f, brute.status(p, f))
                     for ts, p in hits.values() for f in brute.FIELDS)
    summary = {(r.day, r.field): (r.ok, r.missing, r.malformed) for r in L.bad_record_summary(spark, folder).collect()}
    assert summary == {(day, f): tuple(counts[day, f, s] for s in ("ok", "missing", "malformed"))
                       for day, f, _ in counts}


def test_quarantine_covers_every_record(spark, folder):
    hits = hits_between(log_rows(folder))
    quarantine = L.quarantine_bad_payloads(spark, folder)
    bad = {r.log_id: (r.payload, r.reason) for r in quarantine.collect()}
    assert bad == {lid: (p, brute.reason(p)) for lid, (_, p) in hits.items() if brute.parse(p)[0]}
    parsed = quarantine.inputFiles()[0].rsplit("/", 2)[0] + "/parsed_log"
    good = [r.log_id for r in spark.read.schema(L.PARSED_LOG_SCHEMA).parquet(parsed).collect()]
    assert sorted([*good, *bad]) == sorted(hits)


def test_top_keys(spark, small_dir):
    reports = brute.all_dimensions(hits_between(log_rows(small_dir), START, STOP))
    got = L.top_keys_per_dimension(spark, small_dir, 3).collect()
    for dim in {d for d, _ in reports}:
        ranked = sorted(((-c, k.encode("utf-8"), k) for (d, k), c in reports.items() if d == dim))[:3]
        assert [(r.rank, r.report_key) for r in got if r.dimension == dim] == \
            sorted((i + 1, k) for i, (_, _, k) in enumerate(ranked))


def test_estimates(spark, folder):
    rows = log_rows(folder)
    exact = brute.all_dimensions(hits_between(rows))
    totals = Counter()
    for (d, _), c in exact.items():
        totals[d] += c
    got = {(r.dimension, r.report_key): r.estimate for r in L.approx_heavy_hitters(spark, folder).collect()}
    for (d, k), c in exact.items():
        if c >= 0.01 * totals[d]:
            assert (d, k) in got
    for (d, k), est in got.items():
        c = exact.get((d, k), 0)
        assert c >= 0.005 * totals[d]
        assert abs(est - c) <= 0.005 * totals[d]
    daily = Counter()
    for r in L.daily_dimension_counts(spark, folder).collect():
        daily[(r.day, r.dimension)] += 1
    approx = {(r.day, r.dimension): r.distinct_keys for r in L.approx_distinct_keys(spark, folder).collect()}
    assert set(approx) == set(daily)
    for k, n in daily.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_parse_and_store_log(spark, small_dir):
    rows = L.parse_and_store_log(spark, small_dir).collect()
    hits = hits_between(log_rows(small_dir))
    assert len(rows) == len(hits)
    for r in rows[:200]:
        assert r.day == r.ts.astimezone(UTC).date()
        malformed, rec = brute.parse(hits[r.log_id][1])
        assert r.malformed == malformed
        assert r.referrer == (None if malformed else rec.get("referrer"))


def test_run_date_default_is_a_date():
    from loglens.plans import defaults

    assert isinstance(defaults.RUN_DATE, date)
