"""Physical-plan checks: pushdown, one parse per record, no Python in the hot path."""

from __future__ import annotations

import re
from loglens.plans import log_jobs as L


def physical(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filter_reaches_the_scan(spark, small_dir):
    text = physical(L.count_all_dimensions(spark, small_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(ts\), GreaterThanOrEqual\(ts,", text)
    assert "LessThan(ts," in text


def test_one_json_parse_per_record(spark, small_dir):
    for df in (L.count_all_dimensions(spark, small_dir), L.count_by_ip(spark, small_dir),
               L.count_by_key(spark, small_dir), L.daily_dimension_counts(spark, small_dir)):
        text = physical(df)
        assert text.count("from_json(") == 1, text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = physical(L.count_all_dimensions(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "shipper" not in schema


def test_top_keys_limit_each_task(spark, small_dir):
    df = L.top_keys_per_dimension(spark, small_dir, 5)
    df.collect()
    assert "WindowGroupLimit" in physical(df)


def exchanges(df) -> list[str]:
    """The shuffle nodes of a plan, before adaptive execution changes it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_plan_does_not_depend_on_how_the_log_is_stored(spark, small_dir, tmp_path):
    from loglens.sources.tables import read_table

    folder = str(tmp_path / "tables")
    read_table(spark, small_dir, "access_log").repartition(8).write.parquet(f"{folder}/access_log.parquet")
    one, many = (L.count_all_dimensions(spark, d) for d in (small_dir, folder))
    strip = lambda df: [re.sub(r"#\d+L?|plan_id=\d+", "", x) for x in exchanges(df)]
    assert strip(one) == strip(many)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_payloads_are_not_shuffled(spark, small_dir):
    text = physical(L.count_all_dimensions(spark, small_dir))
    for node in re.split(r"\n\n+", text):
        if re.match(r"\(\d+\) Exchange", node):
            assert "payload" not in node
