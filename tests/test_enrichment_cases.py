"""The enrichment on small hand-built tables, including rows it must drop or fail on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ordermill.functions.measures import widen_float
from ordermill.jobs.enrich import read_enriched_json, reload_enriched_json
from ordermill.operators import relational as rel
from ordermill.plans.enrichment import enrich, enriched_orders
from ordermill.schemas import ENRICHED_COLUMNS, MODES, ORDER_COLUMNS, ORDER_LINES, PEOPLE
from ordermill.session import scratch_path
from ordermill.sinks.files import write_json_lines

BASE = {
    "Order_Date": dt.date(2014, 3, 1), "Ship_Date": dt.date(2014, 3, 4), "Ship_Mode": "Ground",
    "Customer_ID": "AB-1", "Customer_Name": "Test Customer", "Segment": "Retail", "City": "Town",
    "State": "State", "Country": "Land", "Postal_Code": None, "Market": "Northern",
    "Category": "Goods", "Sub_Category": "Things", "Product_Name": "A thing", "Quantity": 2,
    "Discount": 0.0, "Shipping_Cost": 1.5, "Order_Priority": "High",
}


def line(row_id, order_id, region, product_id, sales, profit, **extra):
    values = dict(BASE, Row_ID=row_id, Order_ID=order_id, Region=region, Product_ID=product_id,
                  Sales=sales, Profit=profit, **extra)
    return tuple(values[c] for c in ORDER_COLUMNS)


GOLDEN_LINES = [
    line(1, "CA-2014-100", "West", "FUR-BO-1001", 100.0, 25.0),
    line(2, "CA-2014-100", "West", "OFF-PA-0007", 261.96, 41.9136),
    line(3, "US-2015-200", "East", "TEC-PH-3003", 50.0, -10.0),
    line(4, "US-2015-200", "East", "TEC-PH-3003", 50.0, -10.0),
    line(5, "MX-2013-300", "Nowhere", "FUR-CH-4004", 10.0, 1.0),
    line(6, "IN-2012-400", "West", "OFF-AR-5005", 10.0, 1.0),
    line(7, "ES-2011-0500-X", "West", "OFF-LA-6006", 0.1, 0.2),
    line(8, "ES-2011-600", None, "OFF-LA-6006", 10.0, 1.0),
    line(9, "IT-2014-700", "West", "TEC-AC-7007", 0.0, 5.0),
]
GOLDEN_PEOPLE = [("Ann", "West"), ("Bo", "East"), ("Cy", "East"), ("Di", None)]
GOLDEN_MODES = [
    ("CA-2014-100", "High", 1), ("CA-2014-100", "First Class", 2),
    ("US-2015-200", "Low", 1), ("US-2015-200", "Same Day", 2),
    ("MX-2013-300", "Low,Same Day", 1),
    ("ES-2011-0500-X", "Medium,Second Class,extra", 1), ("ES-2011-0500-X", None, 2),
    ("ES-2011-600", "Low,Same Day", 1),
    ("IT-2014-700", "Critical,Same Day", 1),
]

EXPECTED = sorted([
    ("Ann", "CA", 2014, 100, "FUR", "BO", 1001, "High", "First Class", 125.0, 0.25),
    ("Ann", "CA", 2014, 100, "OFF", "PA", 7, "High", "First Class", 303.8736, 0.16000001),
    ("Bo", "US", 2015, 200, "TEC", "PH", 3003, "Low", "Same Day", 40.0, -0.2),
    ("Cy", "US", 2015, 200, "TEC", "PH", 3003, "Low", "Same Day", 40.0, -0.2),
    ("Ann", "ES", 2011, 500, "OFF", "LA", 6006, "Medium", "Second Class", 0.3, 2.0),
    ("Ann", "IT", 2014, 700, "TEC", "AC", 7007, "Critical", "Same Day", 5.0, None),
], key=str)

TAIL = ["People", "OrderType", "OrderYear", "OrderNumber", "CategoryID", "SubCategoryID", "ProductNumber",
        "Sub_Priority", "Sub_Mode", "Cost", "Margin"]


@pytest.fixture()
def golden(spark):
    return (spark.createDataFrame(GOLDEN_LINES, ORDER_LINES), spark.createDataFrame(GOLDEN_PEOPLE, PEOPLE),
            spark.createDataFrame(GOLDEN_MODES, MODES))


def test_joins_keep_sql_multiplicity(golden):
    lines, people, modes = golden
    region = rel.join_region_people(lines, people)
    assert region.count() == 9
    assert rel.join_order_modes(region, modes).count() == 15


def test_golden_enrichment(golden):
    out = enrich(*golden)
    assert out.columns == ENRICHED_COLUMNS
    rows = sorted((tuple(r[c] for c in TAIL) for r in out.collect()), key=str)
    assert rows == EXPECTED


def test_json_keeps_id_text_and_omits_nulls(spark, golden):
    folder = scratch_path(spark, "golden_json")
    write_json_lines(enrich(*golden, typed=False), folder)
    texts = [r.value for r in spark.read.text(folder).collect()]
    it = [t for t in texts if '"OrderType":"IT"' in t]
    assert len(it) == 1 and '"Margin"' not in it[0]
    back = read_enriched_json(spark, folder).collect()
    assert {r.ProductNumber for r in back} == {"1001", "0007", "3003", "6006", "7007"}
    assert {r.OrderNumber for r in back} == {"100", "200", "0500", "700"}
    reloaded = sorted((tuple(r[c] for c in TAIL) for r in reload_enriched_json(spark, folder).collect()), key=str)
    assert reloaded == EXPECTED


def _fails(df):
    with pytest.raises(Exception, match="row check failed"):
        df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("order_id", ["CA-2014", "CA-2014-", ""])
def test_short_order_id_fails(spark, order_id):
    lines = spark.createDataFrame([line(1, order_id, "West", "FUR-BO-1", 1.0, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([(order_id, "High,Ground", 1)], MODES)
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    _fails(enrich(lines, people, modes))


@pytest.mark.parametrize("product_id", ["FUR-BO", "FUR-BO-", "", None])
def test_short_or_missing_product_id_fails(spark, product_id):
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", product_id, 1.0, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", "High,Ground", 1)], MODES)
    _fails(enrich(lines, spark.createDataFrame([("Ann", "West")], PEOPLE), modes))


def test_empty_year_is_null_and_text_year_fails_only_typed(spark):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA--7", "West", "FUR-BO-1", 1.0, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([("CA--7", "High,Ground", 1), ("CA-20X4-7", "High,Ground", 1)], MODES)
    row = enrich(lines, people, modes).collect()[0]
    assert (row.OrderType, row.OrderYear, row.OrderNumber) == ("CA", None, 7)
    bad = spark.createDataFrame([line(1, "CA-20X4-7", "West", "FUR-BO-1", 1.0, 1.0)], ORDER_LINES)
    _fails(enrich(bad, people, modes))
    text_row = enrich(bad, people, modes, typed=False).collect()[0]
    assert text_row.OrderYear == "20X4"


@pytest.mark.parametrize("values", [[("High", 1)], [("High,", 1)], [(None, 1)], [("High", 1), ("", 2)]])
def test_under_two_tokens_fails(spark, values):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", "FUR-BO-1", 1.0, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", v, s) for v, s in values], MODES)
    _fails(enrich(lines, people, modes))


@pytest.mark.parametrize("values,expected", [
    ([("High, Air", 1)], ("High", " Air")),
    ([("", 1), ("Air", 2)], ("", "Air")),
    ([("High,", 1), ("Air", 2)], ("High", "")),
    ([("Air", 2), ("High", 1), ("High", 1)], ("High", "High")),
    ([("b", 1), ("a", 1), ("z", 0)], ("z", "a")),
])
def test_tokens_follow_seq_then_text(spark, values, expected):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", "FUR-BO-1", 1.0, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", v, s) for v, s in values], MODES)
    row = enrich(lines, people, modes).collect()[0]
    assert (row.Sub_Priority, row.Sub_Mode) == expected


def test_concat_of_only_nulls_is_null(spark):
    modes = spark.createDataFrame([("A-1-1", None, 1), ("A-1-1", None, 2), ("B-1-1", "x", 1)], MODES)
    got = {r.Order_ID: r.ModePriority for r in rel.concat_modes_per_order(modes).collect()}
    assert got == {"A-1-1": None, "B-1-1": "x"}


@pytest.mark.parametrize("sales,profit,cost,margin", [
    (16777216.0, 1.0, 16777216.0, 1 / 16777216),
    (30.0, 10.0, 40.0, 0.33333334),
    (0.1, 0.2, 0.3, 2.0),
])
def test_measures_are_32_bit(spark, sales, profit, cost, margin):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", "FUR-BO-1", sales, profit)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", "High,Ground", 1)], MODES)
    row = enrich(lines, people, modes).collect()[0]
    assert row.Cost == cost
    assert row.Margin == pytest.approx(margin, rel=1e-7)


@pytest.mark.parametrize("sales,profit", [(None, 1.0), (1.0, None)])
def test_missing_measure_fails(spark, sales, profit):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", "FUR-BO-1", sales, profit)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", "High,Ground", 1)], MODES)
    _fails(enrich(lines, people, modes))


def test_bad_rows_that_do_not_survive_are_ignored(spark):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([
        line(1, "CA-2014-1", "West", "FUR-BO-1", 1.0, 1.0),
        line(2, "BAD", "Nowhere", None, None, None),
        line(3, "CA-2014-2", "West", None, None, None),
    ], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", "High,Ground", 1), ("BAD", "High", 1)], MODES)
    assert enrich(lines, people, modes).count() == 1


def test_guard_survives_column_pruning(spark):
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)
    lines = spark.createDataFrame([line(1, "CA-2014-1", "West", "FUR-BO-1", None, 1.0)], ORDER_LINES)
    modes = spark.createDataFrame([("CA-2014-1", "High,Ground", 1)], MODES)
    _fails(enrich(lines, people, modes).select("People"))


def test_odd_tables_fail_the_enrichment(spark, odd):
    _fails(enriched_orders(spark, odd))


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([Row(v="x"), Row(v="y")])
    b = spark.createDataFrame([Row(v="y")])
    assert sorted(r.v for r in rel.union_sources(a, b).collect()) == ["x", "y", "y"]


@pytest.mark.parametrize("value", [-3412960256.0, -51225008.0, 543304810496.0, 1.401298464324817e-45, 0.1, 303.8736,
                                   -0.0, 3.4028234663852886e38, 2.1242744696792215e-4])
def test_float_widening_uses_shortest_text(spark, value):
    got = spark.createDataFrame([(value,)], "x double").select(widen_float(F.col("x")).alias("w")).collect()[0].w
    assert got == float(str(np.float32(value)))


def test_json_lines_are_compressed(spark):
    folder = scratch_path(spark, "compressed_json")
    write_json_lines(spark.range(3), folder)
    assert all(file.endswith(".json.gz") for file in spark.read.text(folder).inputFiles())
    assert sorted(r.value for r in spark.read.text(folder).collect()) == ['{"id":0}', '{"id":1}', '{"id":2}']
