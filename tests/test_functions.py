"""Column functions against hand-traced vectors of each rule."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loglens.functions import jsonlog, text
from loglens.functions.timewindow import (
    WindowError,
    parse_date_text,
    parse_window,
    validate_windows,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_unquote(spark):
    values = ['"http://a.com/x"', '"-"', '""', "http://a.com", '"', None]
    assert one_column(spark, values, text.unquote) == ["http://a.com/x", "-", "", "http://a.com", "", None]


# URLs below are made up for the test, the user:pw pair included.
@pytest.mark.parametrize("url,host", [
    ("http://www.example.com/a", "www.example.com"),
    ("https://example.com:8443/a", "example.com"),
    ("example.com/a:b", "example.com"),
    ("-", "-"),
    ("", ""),
    ("http://Example.COM", "Example.COM"),
    ("http://a.com?x=1", "a.com?x=1"),
    ("http://user:pw@a.com/", "user"),
    ("http://[::1]/", "["),
    ("about:blank", "about"),
    ("a.com/r?u=http://b.com/", "b.com"),
    (":80:x/a", ":80:x"),
    ("file:///tmp/a", ""),
    ("http://a\tb .com/", "a b .com"),
])
def test_url_host(spark, url, host):
    assert one_column(spark, [url], text.referrer_host) == [host]


@pytest.mark.parametrize("url,kw", [
    ("q=example.com", "example.com"),
    ("q=www.example.com", "www.example"),
    ("q=node.js+tutorial", "node.js"),
    ("q=apache+spark", None),
    ("q=ubuntu.com", None),
    ("q=Ubuntu.com", "Ubuntu.com"),
    ("q=a.com&oq=b.org", "b.org"),
    ("q=.net", ".net"),
    ("q=foo.", None),
    ("q=my-site.com", None),
    ("q=a%2Ecom", None),
    ("q=a.b中", "a.b"),
])
def test_search_keyword(spark, url, kw):
    assert one_column(spark, [url], text.search_keyword) == [kw]


def test_search_flag(spark):
    hosts = ["www.google.de", "notgoogle.example", "www.GOOGLE.com", "a.com", None]
    assert one_column(spark, hosts, text.is_search_referral) == [True, True, False, False, False]


def test_clean_and_squeeze(spark):
    assert one_column(spark, ['"Mozilla/5.0 (X11; Linux)"', "/a b", "/o'neil", "a\x0bb\x0cc d", None],
                      text.clean_report_key) == ["Mozilla/5.0(X11;Linux)", "/ab", "/o'neil", "abc d", None]
    assert one_column(spark, [" NULL", "a \t\r\n b ", ""], text.squeeze_whitespace) == ["NULL", "a b", ""]


def test_json_literal_round_trip(spark):
    values = ['10.0.0.1', '"curl"', 'a\\b', 'tab\there', 'ünï', '']
    literals = one_column(spark, values, text.json_string_literal)
    assert literals[0] == '"10.0.0.1"'
    assert literals[1] == '"\\"curl\\""'
    back = one_column(spark, literals, text.decode_json_string_literal)
    assert back == values
    assert one_column(spark, ["null", "Error", "42", '"a"x', '"a\\q"'], text.decode_json_string_literal) \
        == [None, None, None, None, None]


# Payloads below are made up for the test.
STATUS_VECTORS = [
    ('{"clientip":"10.0.0.1"}', "ok", "10.0.0.1"),
    ('{"clientip":42}', "ok", "42"),
    ('{"clientip":{"ua":"x\\ty","m":false}}', "ok", '{"ua":"x\\ty","m":false}'),
    ('{"clientip":true}', "ok", "true"),
    ('{"clientip":""}', "ok", ""),
    ('{}', "missing", None),
    ('{"clientip":null}', "missing", None),
    ('{"ClientIP":"a"}', "missing", None),
    ('{"clientip":', "malformed", None),
    ('[{"clientip":"a"}]', "malformed", None),
    ("null", "malformed", None),
    ("", "malformed", None),
    ("   ", "malformed", None),
    (None, "malformed", None),
    ("{'clientip':'a'}", "malformed", None),
    ('{"clientip":"a"} trailing', "malformed", None),
    ('{"clientip":NaN}', "malformed", None),
    ('10.0.0.1 - - [01/Nov/2026] "GET / HTTP/1.1" 200 1', "malformed", None),
    (' {"clientip":"caf\\u00e9"} ', "ok", "café"),
]


def test_field_status(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(STATUS_VECTORS)],
                               "log_id int, payload string")
    parsed = jsonlog.parse_log_fields(df, fields=["clientip"], keep=["log_id"])
    got = parsed.select("log_id", "clientip",
                        jsonlog.field_status(F.col("clientip"), F.col("malformed")).alias("s"))
    rows = {r.log_id: (r.s, r.clientip) for r in got.collect()}
    for i, (_, status, value) in enumerate(STATUS_VECTORS):
        assert rows[i] == (status, value), STATUS_VECTORS[i]


def test_quarantine_reasons(spark):
    payloads = [None, "", "  \t", "null", "[1,2]", '"s"', "12", '{"a":', "abc", "1.2.3 x", '{"a":1}']
    reasons = one_column(spark, payloads, jsonlog.quarantine_reason)
    assert reasons[:10] == ["null", "blank", "blank", "not_object", "not_object", "not_object",
                            "not_object", "invalid_json", "invalid_json", "invalid_json"]


def test_parse_date_text():
    utc = timezone.utc
    assert parse_date_text("2013年01月01日00:00:00") == datetime(2013, 1, 1, tzinfo=utc)
    assert parse_date_text("2013年1月1日0:0:0") == datetime(2013, 1, 1, tzinfo=utc)
    assert parse_date_text("2013年01月01日08:00:00", "Asia/Shanghai") == datetime(2013, 1, 1, tzinfo=utc)
    for bad in ["2013年13月01日00:00:00", "junk", "", "2013-01-01 00:00:00", " 2013年1月1日0:0:0",
                "2013年2月30日0:0:0", "2013年1月1日24:0:0", "2013年1月1日0:0:60", "2013年001月1日0:0:0"]:
        with pytest.raises(WindowError):
            parse_date_text(bad)
    with pytest.raises(WindowError):
        parse_window("2013年1月2日0:0:0", "2013年1月1日0:0:0")
    assert parse_window("2013年1月1日0:0:0", "2013年1月1日0:0:0").is_empty
    assert parse_window("2013年01月01日00:00:00", "2013年1月2日0:0:0").start_ms == 1356998400000


def test_validate_windows_matches_driver_parse(spark):
    rows = [
        (1, "2026年11月01日00:00:00", "2026年12月01日00:00:00", "UTC"),
        (2, "2026年11月4日0:0:0", "2026年11月05日00:00:00", None),
        (3, "2026年11月03日08:00:00", "2026年11月04日08:00:00", "Asia/Shanghai"),
        (4, "junk", "2026年11月02日00:00:00", None),
        (5, None, "2026年11月02日00:00:00", None),
        (6, "2026年11月08日00:00:00", "2026年11月07日00:00:00", "UTC"),
        (7, "2026年11月05日00:00:00", "2026年11月05日00:00:00", "UTC"),
        (8, "1969年12月31日23:59:00", "1970年01月01日00:01:00", "UTC"),
        (9, "2026年13月01日00:00:00", "2026年13月02日00:00:00", "UTC"),
        (10, "2026年2月29日0:0:0", "2026年3月1日0:0:0", None),
        (11, "2026年11月10日12:30:00", "2026年11月10日13:00:00", "Europe/Berlin"),
        (12, "2026年11月1日0:0:0", "2026年11月2日0:0:0", "Not/AZone"),
        (13, "2026年11月1日0:0:0", "2026年11月2日0:0:60", None),
    ]
    df = spark.createDataFrame(rows, "window_id long, start_text string, stop_text string, time_zone string")
    got = {r.window_id: r for r in validate_windows(df).collect()}
    expected = {1: "ok", 2: "ok", 3: "ok", 4: "unparsable", 5: "unparsable", 6: "reversed",
                7: "empty", 8: "before_epoch", 9: "unparsable", 10: "unparsable", 11: "ok",
                12: "unparsable", 13: "unparsable"}
    assert {k: v.status for k, v in got.items()} == expected
    # Instants agree with the driver-side parser (collected as UTC-naive datetimes).
    for wid in (1, 2, 3, 11):
        _, start, stop, zone = rows[wid - 1]
        s = parse_date_text(start, zone).replace(tzinfo=None)
        assert got[wid].start_ts.astimezone(timezone.utc).replace(tzinfo=None) == s


# Deliberately broken records, made up for the test.
@pytest.mark.parametrize("payload,status,ip", [
    ('{"clientip":"a"}', "ok", "a"), (' {"clientip":"a"}\n', "ok", "a"), ("{}", "ok", None),
    ('{"clientip":[1,{"x":"}]"}]}', "ok", '[1,{"x":"}]"}]'),
    ('{"clientip":12345678.9}', "ok", "12345678.9"),
    ('{"clientip":12345678901234567890.12}', "ok", "12345678901234567890.12"),
    ('{"clientip":42}', "ok", "42"), ('{"clientip":"1E5"}', "ok", "1E5"),
    ('{"clientip":"a"}{"x":1}', "invalid_json", None), ('{"clientip":"a"}}', "invalid_json", None),
    ('{"clientip":"a"} junk }', "invalid_json", None), ('{"clientip":"a"},{"b":1}', "invalid_json", None),
    ('{"clientip":"a"},{}] x', "invalid_json", None), ('{"clientip":"a"},{}]', "invalid_json", None),
    ('"GET / HTTP/1.1" 200 12', "invalid_json", None), ("12 34", "invalid_json", None),
    ("[1] [2]", "invalid_json", None), ("{'clientip':'a'}", "invalid_json", None), ('{"clientip":NaN}', "invalid_json", None),
    ('[{"a":1,"a":2}]', "not_object", None), ("null", "not_object", None), ("12", "not_object", None),
    ('"x"', "not_object", None), ("[]", "not_object", None), (" ", "blank", None), ("", "blank", None), (None, "null", None),
])
def test_record_status(spark, payload, status, ip):
    df = spark.createDataFrame([(payload,)], "payload string")
    row = jsonlog.parse_log_fields(df, keep=["payload"]).select(
        "clientip", F.when(F.col("malformed"), jsonlog.quarantine_reason(F.col("payload"))).otherwise("ok").alias("s")).first()
    assert (row.s, row.clientip) == (status, ip)


def test_database_column_types_parse():
    from pyspark.sql.types import StructType

    from loglens.sinks.jdbc import column_types

    assert StructType.fromDDL(column_types("IP", 100).replace("` ", "`: ")).names == ["IP", "Counter"]


def test_long_keys_are_refused(spark):
    from loglens.sinks.jdbc import KeyTooLongError, check_key_widths

    reports = spark.createDataFrame([("IP", "x" * 6)], "dimension string, report_key string")
    check_key_widths(reports, {"IP": 6})
    with pytest.raises(KeyTooLongError):
        check_key_widths(reports, {"IP": 5})


@pytest.mark.parametrize("zone,status", [("GMT", "ok"), ("Japan", "ok"), ("EST5EDT", "ok"), ("Asia/Tokyo", "ok"),
                                         (None, "ok"), ("Mars/Base", "unparsable"), ("+08:00", "unparsable")])
def test_window_zones(spark, zone, status):
    df = spark.createDataFrame([("2026年11月01日00:00:00", "2026年11月02日00:00:00", zone)],
                               "start_text string, stop_text string, time_zone string")
    assert validate_windows(df).first().status == status
