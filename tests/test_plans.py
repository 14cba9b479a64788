"""Plan shape: no Python in the jobs, pruned scans, bounded per-order work, unshuffled line scans."""

from __future__ import annotations

from ordermill.jobs.load import loaded_rows
from ordermill.operators.records import classify_by_header, load_rows
from ordermill.operators.relational import order_tokens
from ordermill.plans.enrichment import enrich, enrich_by_month, enriched_orders
from ordermill.sources.landing import split_lines
from ordermill.sources.tables import read_export_lines, read_modes, read_order_lines, read_people

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_plan(spark, sf0001):
    df = enriched_orders(spark, sf0001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WindowGroupLimit" in plan
    assert "BroadcastExchange" in plan
    lines_scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
                  if "FileScan parquet" in line and "order_lines" in line]
    assert lines_scan and all("Row_ID" not in line.split("ReadSchema")[1] for line in lines_scan)
    assert "isnotnull(Region" in plan or "IsNotNull(Region)" in plan


def test_load_plan_has_no_python_and_no_key_shuffle(spark, sf0001):
    plan = _plan(loaded_rows(read_export_lines(spark, sf0001)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "hashpartitioning" not in plan
    assert "Generate" in plan


def test_split_landing_scan_shuffles_only_split_counts(spark, tmp_path):
    # A made-up export file of numbered lines.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "x.csv").write_text("".join(f"{i},x\n" for i in range(2000)), encoding="utf-8")
    plan = _plan(split_lines(spark, str(folder)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    # The scan that yields the lines feeds the join directly; only the scan
    # for per-split counts sits under an exchange.
    lines_side = plan.split("BroadcastExchange")[0]
    assert "FileScan text" in lines_side and "Exchange" not in lines_side.split("BroadcastHashJoin")[1]


def test_each_field_is_converted_once(spark, sf0001):
    lines = read_export_lines(spark, sf0001)
    for rows in (loaded_rows(lines), load_rows(classify_by_header(lines))):
        assert _optimized(rows).count("yyyy-M-d") == 2  # the two dates of a line


def test_lines_are_shuffled_once_less_where_the_caller_groups_equal_rows(spark, sf0001):
    inputs = read_order_lines(spark, sf0001), read_people(spark, sf0001), read_modes(spark, sf0001)
    twice, once = enrich(*inputs).distinct(), enrich(*inputs, collapse=False).distinct()
    assert _plan(once).count("Exchange hashpartitioning") == _plan(twice).count("Exchange hashpartitioning") - 1
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_enrichment_shuffles_each_line_once_and_once_more_by_month(spark, sf0001):
    inputs = read_order_lines(spark, sf0001), read_people(spark, sf0001), read_modes(spark, sf0001)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # joins as with large tables
    try:
        plans = [_plan(df).splitlines() for df in (order_tokens(inputs[2]), enrich(*inputs), enrich_by_month(*inputs))]
    finally:
        spark.conf.set(key, before)
    tokens, once, by_month = (sum("Exchange hashpartitioning" in line and "_person_region" not in line for line in plan) for plan in plans)
    assert (once, by_month) == (tokens + 1, tokens + 2)
