"""Cell-store jobs, count files and snapshot publishing."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import brute
import pyarrow.parquet as pq
import pytest
from loglens.session import output_path
from loglens.sources.tables import published_reports

START_MS, STOP_MS = 1794096000000, 1794700800000


def cell_rows(folder):
    return pq.read_table(f"{folder}/log_cells.parquet").to_pylist()


def key_ms(key: bytes) -> int:
    return int.from_bytes(key[:8], "big", signed=True)


def brute_latest(rows):
    """{row_key: (version, payload)} of each store row's newest data:json cell."""
    best = {}
    for r in rows:
        if r["family"] == "data" and r["qualifier"] == "json":
            k = r["row_key"]
            if k not in best or r["version"] > best[k][0]:
                best[k] = (r["version"], r["value"].decode("utf-8", "replace"))
    return best


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tablepaths import data_dir

    return data_dir(request.param)


def cell_reports(rows):
    hits = {k: p for k, (_, p) in brute_latest(rows).items() if START_MS <= key_ms(k) < STOP_MS}
    c = Counter()
    for p in hits.values():
        for dim, key in brute.report_keys(p).items():
            if key is not None:
                c[(dim, key)] += 1
    return dict(c), hits


def brute_read_line(report_dir, value):
    line = value[:-1] if value.endswith("\r") else value
    if "\t" not in line:
        return None, None, "bad"
    key, count = line.rsplit("\t", 1)
    import re

    if not re.fullmatch(r"-?[0-9]+", count) or not -2**63 <= int(count) < 2**63:
        return None, None, "bad"
    if report_dir.rstrip("/").endswith(("IP_Count_File", "Request_Count_File", "Agent_Count_File")):
        try:
            decoded = json.loads(key)
        except ValueError:
            decoded = None
        if not isinstance(decoded, str) or not key.startswith('"'):
            return None, int(count), "unkeyed"
        return decoded, int(count), "ok"
    return key, int(count), "ok"


def snapshot_rows(folder):
    return [(r["run_date"], r["dimension"], r["report_key"], r["counter"])
            for r in pq.read_table(f"{folder}/published_reports.parquet").to_pylist()]


def test_replacing_a_foreign_table_is_refused(spark, small_dir, tmp_path):
    from loglens.sinks.tables import replace_partitions

    with pytest.raises(PermissionError):
        replace_partitions(published_reports(spark, small_dir), str(tmp_path / "elsewhere"), "run_date")
