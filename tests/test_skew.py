"""Hot keys: a hot order gives the same rows as a cold one; a hot month is written by several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators.relational import order_tokens
from ordermill.plans.enrichment import enrich
from ordermill.schemas import MODES, ORDER_COLUMNS, PEOPLE
from ordermill.session import unique_table_name
from ordermill.sinks.tables import replace_partitions


def test_hot_order_is_enriched_with_bounded_token_work(spark):
    n = 20_000
    base = spark.range(n).select(
        F.col("id").alias("Row_ID"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT-2014-1")).otherwise(F.concat(F.lit("CO-2014-"), F.col("id").cast("string"))).alias("Order_ID"),
        F.lit(None).cast("date").alias("Order_Date"), F.lit(None).cast("date").alias("Ship_Date"),
        F.lit("Ground").alias("Ship_Mode"), F.lit("HV-10001").alias("Customer_ID"),
        F.lit("Made Up Customer").alias("Customer_Name"), F.lit("Retail").alias("Segment"),
        F.lit("Town").alias("City"), F.lit("State").alias("State"), F.lit("Land").alias("Country"),
        F.lit(None).cast("string").alias("Postal_Code"), F.lit("Northern").alias("Market"),
        F.lit("West").alias("Region"),
        F.concat(F.lit("FUR-BO-"), (F.col("id") % 500).cast("string")).alias("Product_ID"),
        F.lit("Goods").alias("Category"), F.lit("Things").alias("Sub_Category"), F.lit("A thing").alias("Product_Name"),
        (F.col("id") % 97).cast("double").alias("Sales"), F.lit(1).cast("bigint").alias("Quantity"),
        F.lit(0.0).alias("Discount"), F.lit(1.0).alias("Profit"), F.lit(1.0).alias("Shipping_Cost"),
        F.lit("High").alias("Order_Priority"),
    ).select(*ORDER_COLUMNS)
    # Thousands of token rows for the hot order; the two smallest by (seq, text) decide.
    hot_modes = spark.range(5_000).select(F.lit("HOT-2014-1").alias("Order_ID"),
                                          F.concat(F.lit("z"), F.col("id").cast("string")).alias("ModePriority"),
                                          (F.col("id") % 7 + 2).cast("int").alias("seq"))
    cold_modes = base.select("Order_ID").distinct().where(F.col("Order_ID") != "HOT-2014-1").select(
        "Order_ID", F.lit("Low,Air").alias("ModePriority"), F.lit(1).alias("seq"))
    firsts = spark.createDataFrame([("HOT-2014-1", "Medium", 1), ("HOT-2014-1", "Critical", 1)], MODES)
    modes = cold_modes.unionByName(hot_modes).unionByName(firsts)
    people = spark.createDataFrame([("Ann", "West")], PEOPLE)

    tokens = order_tokens(modes)
    assert "WindowGroupLimit" in tokens._jdf.queryExecution().executedPlan().toString()
    hot = tokens.where(F.col("Order_ID") == "HOT-2014-1").collect()[0]
    assert (hot.Sub_Priority, hot.Sub_Mode, hot.two_tokens) == ("Critical", "Medium", True)

    out = enrich(base, people, modes)
    expected_rows = base.drop("Row_ID").distinct().count()
    assert out.count() == expected_rows
    got = {(r.Sub_Priority, r.Sub_Mode) for r in out.where(F.col("OrderType") == "HOT").select("Sub_Priority", "Sub_Mode").distinct().collect()}
    assert got == {("Critical", "Medium")}


def test_hot_month_is_written_by_several_tasks(spark):
    # A third of the rows fall in one month; the rest spread over 24 months. The
    # input is one partition, so only the sink's own rebalancing can spread a month.
    rows = spark.range(60_000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("2014-01"))
        .otherwise(F.format_string("20%02d-%02d", (F.col("id") % 2 + 15).cast("int"), (F.col("id") % 12 + 1).cast("int")))
        .alias("order_month"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    ).coalesce(1)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "64k")
    try:
        t = unique_table_name("t_hot_month")
        replace_partitions(rows, t, ["order_month"])
        replace_partitions(rows, t, ["order_month"])
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    written = spark.table(t)
    assert written.count() == 60_000
    assert written.where(F.col("order_month") == "2014-01").count() == 20_000
    hot_files = [f for f in written.inputFiles() if "order_month=2014-01" in f]
    assert len(hot_files) > 1
