"""Plain-Python versions of the report rules, used to check the Spark jobs.

They work on rows collected from small test tables and follow the rules as
written, one record at a time, with Python's strict JSON reader.
"""

from __future__ import annotations

import json
import re
from collections import Counter

FIELDS = ("clientip", "request", "agent", "referrer")
KEYWORD = re.compile(r"q=((?:[0-9A-Za-tv-z_][0-9A-Za-z_]*)?[.][0-9A-Za-z_]+)")


def _reject_constant(name):
    raise ValueError(name)


def parse(payload):
    """(malformed, {field: text or None}) by the strict rules."""
    if payload is None or payload.strip(" \t\n\r") == "":
        return True, {}
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return True, {}
    if not isinstance(obj, dict):
        return True, {}
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return False, out


def field(payload, name):
    malformed, rec = parse(payload)
    return None if malformed else rec.get(name)


def status(payload, name):
    malformed, rec = parse(payload)
    return "malformed" if malformed else "missing" if rec.get(name) is None else "ok"


def reason(payload):
    """Why a malformed payload is one."""
    if payload is None:
        return "null"
    if payload.strip() == "":
        return "blank"
    try:
        json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "invalid_json"
    return "not_object"


def unquote(s):
    if s is None:
        return None
    if s.startswith('"'):
        s = s[1:]
    if s.endswith('"'):
        s = s[:-1]
    return s


def host(url):
    """The text behind the first double slash up to a slash or colon.

    Without a double slash the text's start counts, and a text that begins with a
    colon ends at a slash only.
    """
    if url is None:
        return None
    _, slashes, rest = url.partition("//")
    name = re.match("[^/:]*", rest) if slashes else re.match("(?::[^/]*)|[^/:]*", url)
    return squeeze(name.group())


def squeeze(s):
    return re.sub(r"[ \t\r\n]+", " ", s).strip(" ")


def keyword(url):
    if url is None:
        return None
    found = KEYWORD.findall(url)
    return found[-1] if found else None


def clean(s):
    return None if s is None else re.sub('[" \t\n\x0b\f\r]', "", s)


def report_keys(payload):
    malformed, rec = parse(payload)
    ref = None if malformed else rec.get("referrer")
    h = host(unquote(ref))
    if malformed:
        ref_host = "Error"
    elif ref is None:
        ref_host = "null"
    else:
        ref_host = h
    kw = None
    if not malformed and h is not None and "google" in h:
        kw = keyword(unquote(ref))
    return {
        "IP": None if malformed else clean(rec.get("clientip")),
        "Request": None if malformed else clean(rec.get("request")),
        "Agent": None if malformed else clean(rec.get("agent")),
        "ReferrerHost": ref_host,
        "SearchKeyWords": kw if kw is not None else "NULL",
    }


def distinct_hits(rows):
    """{log_id: (ts, payload)} from (log_id, ts, payload, ingested_at) rows.

    The earliest arrival of a log_id is its record.
    """
    best = {}
    for lid, ts, p, ing in rows:
        if lid not in best or ing < best[lid][2]:
            best[lid] = (ts, p, ing)
    return {lid: (ts, p) for lid, (ts, p, _) in best.items()}


def all_dimensions(hits):
    """{(dimension, key): count} over distinct hits."""
    c = Counter()
    for _, (_, payload) in hits.items():
        for dim, key in report_keys(payload).items():
            if key is not None:
                c[(dim, key)] += 1
    return dict(c)
