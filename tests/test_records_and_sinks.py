"""CSV line splitting, JSON decoding and the table sinks on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.guards import guarded, is_guard_failure
from ordermill.operators.enrich import edit_fields
from ordermill.operators.records import (
    filter_header_lines,
    json_to_rows,
    parse_export_lines,
    rows_to_json,
    split_csv_fixed_columns,
)
from ordermill.schemas import ORDER_LINES
from ordermill.session import unique_table_name
from ordermill.sources.tables import scan_sql_query, scan_table
from ordermill.sinks.tables import (
    append_create,
    append_existing,
    create_empty,
    merge_new_rows,
    replace_partitions,
    replace_table,
)

SMALL = T.StructType([T.StructField("line", T.StringType())])
NAMES = ["a", "b", "c"]


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], SMALL)


def test_header_lines_dropped_wherever_they_contain_it(spark):
    kept = filter_header_lines(_lines(spark, ["a,b,c", "zza,b,c", "A,B,C", "", "1,2,3"]), header="a,b,c")
    assert [r.line for r in kept.collect()] == ["A,B,C", "", "1,2,3"]


@pytest.mark.parametrize("text,expected", [
    ("1,,3", ("1", "", "3")),
    ("1,2", ("1", "2", None)),
    ("1,2,", ("1", "2", None)),
    ("1,2,3,,", ("1", "2", "3")),
    ('1, 2,"x"', ("1", " 2", '"x"')),
    ("", ("", None, None)),
    (",,", (None, None, None)),
])
def test_bare_comma_split(spark, text, expected):
    row = split_csv_fixed_columns(_lines(spark, [text]), NAMES).collect()[0]
    assert (row.a, row.b, row.c) == expected


@pytest.mark.parametrize("text", ["1,2,3,4", '1,"x,y",3'])
def test_too_many_fields_fail(spark, text):
    with pytest.raises(Exception, match="more than 3 fields"):
        split_csv_fixed_columns(_lines(spark, [text]), NAMES).collect()


def test_typed_parse_is_exact(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DateType()),
                           T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])
    texts = ["7,2014-1-2,1.5,a", ",2014-01-02,,", " 7,2014-1-2,1,b", "7,2/1/2014,1,b", "7,2014-1-2,N/A,b",
             "7,2014-02-30,1,b", "7,2014-1-2 junk,1,b", "1234,1234,1e3, x ", "1,2,3,4,5"]
    parsed = parse_export_lines(_lines(spark, texts), schema, header="n,d,x,s").collect()
    got = {r.line: (r._reason, r._column) for r in parsed}
    assert got["7,2014-1-2,1.5,a"] == (None, None)
    assert got[",2014-01-02,,"] == (None, None)
    assert got[" 7,2014-1-2,1,b"] == ("bad_value", "n")
    assert got["7,2/1/2014,1,b"] == ("bad_value", "d")
    assert got["7,2014-1-2,N/A,b"] == ("bad_value", "x")
    assert got["7,2014-02-30,1,b"] == ("bad_value", "d")
    assert got["7,2014-1-2 junk,1,b"] == ("bad_value", "d")
    assert got["1234,1234,1e3, x "] == ("bad_value", "d")
    assert got["1,2,3,4,5"] == ("too_many_fields", None)
    ok = [r for r in parsed if r.line == ",2014-01-02,,"][0]
    assert ok.n is None and ok.x is None and ok.s is None and str(ok.d) == "2014-01-02"


def test_json_round_trip_and_failures(spark):
    rows = spark.createDataFrame([(1, "CA-1-1", None, None, None, None, "Name é & <x>", *([None] * 11),
                                   1.25, 3, None, -0.5, None, "High")], ORDER_LINES)
    back = json_to_rows(rows_to_json(rows)).collect()
    assert back == rows.collect()
    year = T.StructType([T.StructField("OrderYear", T.LongType())])
    text = spark.createDataFrame([('{"OrderYear":"2014"}',)], "value string")
    assert json_to_rows(text, year).collect()[0].OrderYear == 2014
    for bad in ['{bad', '[1]', '{"OrderYear":"20x4"}', '{"Other":1}']:
        with pytest.raises(Exception):
            json_to_rows(spark.createDataFrame([(bad,)], "value string"), year).collect()


def _failing(spark, n_good=1):
    """Rows whose last value fails a guard when written (made up for the test)."""
    good = [(f"x{i}",) for i in range(n_good)]
    df = spark.createDataFrame(good + [("bad",)], "v string")
    return df.select(guarded(F.col("v"), [("bad value", F.col("v") == "bad", F.col("v"))]).alias("v"))


def test_append_create(spark):
    t = unique_table_name("t_append")
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    append_create(df, t)
    assert spark.table(t).count() == 2
    append_create(df, t)
    assert spark.table(t).count() == 4
    with pytest.raises(Exception) as err:
        append_create(_failing(spark), t)
    assert is_guard_failure(err.value)
    assert spark.table(t).count() == 4


def test_replace_keeps_old_table_on_failure(spark):
    t = unique_table_name("t_replace")
    replace_table(spark.createDataFrame([("a",), ("b",)], "v string"), t)
    assert spark.table(t).count() == 2
    replace_table(spark.createDataFrame([("c",)], "v string"), t)
    assert [r.v for r in spark.table(t).collect()] == ["c"]
    with pytest.raises(Exception):
        replace_table(_failing(spark, 3), t)
    assert [r.v for r in spark.table(t).collect()] == ["c"]
    missing = unique_table_name("t_missing")
    with pytest.raises(Exception):
        replace_table(_failing(spark), missing)
    assert not spark.catalog.tableExists(missing)


def test_append_existing_goes_by_name_and_never_creates(spark):
    t = unique_table_name("t_existing")
    with pytest.raises(ValueError):
        append_existing(spark.createDataFrame([("1", "a")], "x string, y string"), t)
    create_empty(spark, t, T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())]))
    append_existing(spark.createDataFrame([("a", "5")], "s string, n string"), t)
    append_existing(spark.createDataFrame([(6,)], "n int"), t)
    assert sorted((r.n, r.s) for r in spark.table(t).collect()) == [(5, "a"), (6, None)]
    with pytest.raises(ValueError):
        append_existing(spark.createDataFrame([("5", "a")], "n string, other string"), t)
    with pytest.raises(Exception):
        append_existing(_failing(spark).select(F.col("v").alias("s")), t)
    assert spark.table(t).count() == 2


def test_merge_holds_each_row_once(spark):
    t = unique_table_name("t_merge")
    first = spark.createDataFrame([("a", None), ("b", 1), ("b", 1)], "v string, n int")
    merge_new_rows(first, t)
    merge_new_rows(first, t)
    assert sorted(spark.table(t).collect(), key=str) == sorted(first.distinct().collect(), key=str)
    merge_new_rows(spark.createDataFrame([("a", None), ("c", 2)], "v string, n int"), t)
    assert spark.table(t).count() == 3


def test_replace_partitions_rewrites_only_the_partitions_given(spark):
    t = unique_table_name("t_months")
    months = "v string, m string"
    first = spark.createDataFrame([("a", "2014-01"), ("b", "2014-01"), ("b", "2014-01"), ("c", "2014-02"),
                                   ("n", None)], months)
    replace_partitions(first, t, ["m"])
    replace_partitions(first, t, ["m"])
    assert sorted(spark.table(t).collect(), key=str) == sorted(first.collect(), key=str)
    replace_partitions(spark.createDataFrame([("d", "2014-01")], months), t, ["m"])
    expected = [("c", "2014-02"), ("d", "2014-01"), ("n", None)]
    assert sorted(((r.v, r.m) for r in spark.table(t).collect()), key=str) == sorted(expected, key=str)
    with pytest.raises(Exception) as err:
        replace_partitions(_failing(spark, 3).withColumn("m", F.lit("2014-02")), t, ["m"])
    assert is_guard_failure(err.value)
    assert sorted(((r.v, r.m) for r in spark.table(t).collect()), key=str) == sorted(expected, key=str)


def test_table_and_sql_sources(spark, sf0001):
    name = unique_table_name("lines")
    spark.read.parquet(f"{sf0001}/order_lines.parquet").write.saveAsTable(name)
    aliased = scan_table(spark, name, "o")
    assert aliased.select("o.Row_ID").count() == spark.table(name).count()
    per_region = scan_sql_query(spark, f"SELECT Region, count(*) AS n FROM {name} GROUP BY Region")
    assert sum(r.n for r in per_region.collect()) == spark.table(name).count()


def test_edit_fields_sets_and_drops(spark):
    df = spark.createDataFrame([(1, "a", "x")], "n int, s string, gone string")
    out = edit_fields(df, {"s": F.upper("s"), "m": F.col("n") + 1}, drop=["gone"])
    assert out.columns == ["n", "s", "m"] and tuple(out.collect()[0]) == (1, "A", 2)
