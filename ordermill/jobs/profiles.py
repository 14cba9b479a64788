"""Profiles of landed export files, from which figures of any period follow.

A profile holds counts and two sketches of fixed size: one of the distinct
customers, one of the sales values. Sketches merge, so a month or a year is
summed up from its files' profiles without reading a line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.records import classify_export_lines
from ordermill.session import unique_table_name
from ordermill.sinks.tables import append_create, table_exists
from ordermill.sources.tables import read_export_lines

# Precision of the sketches: about 1 % for distinct customers (2**14
# registers), and 0.4 % of the rank for sales quantiles.
CUSTOMER_BITS = 14
SALES_ITEMS = 800


def file_profiles(lines: DataFrame) -> DataFrame:
    """One profile per export file of ``lines``: landed_at, loaded lines, those without sales, and the sketches."""
    loads = F.col("_reason").isNull()
    return classify_export_lines(lines).groupBy("export_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(loads).alias("lines"),
        F.count_if(loads & F.col("Sales").isNull()).alias("no_sales"),
        F.hll_sketch_agg(F.when(loads, F.col("Customer_ID")), F.lit(CUSTOMER_BITS)).alias("customers"),
        F.kll_sketch_agg_double(F.when(loads, F.col("Sales")), F.lit(SALES_ITEMS)).alias("sales"),
    )


def profile_new_files(lines: DataFrame, profile_table: str) -> None:
    """Add the profiles of files that ``profile_table`` does not hold yet; profiling a file again changes nothing.

    Profiles are added in one write, so a run that stops leaves none half done.
    """
    spark = lines.sparkSession
    if table_exists(spark, profile_table):
        known = spark.table(profile_table).select("export_file")
        lines = lines.join(known, "export_file", "left_anti")
    append_create(file_profiles(lines), profile_table)


def period_figures(profiles: DataFrame) -> DataFrame:
    """Figures of each month and year (UTC) in which files landed, and of ``all``, from profiles alone.

    Returns ``files``, loaded ``lines``, ``no_sales``, the estimated number
    of distinct ``customers``, and estimates of the median and the 95th
    percentile of sales (NULL without any).
    """
    landed = F.to_utc_timestamp("landed_at", F.current_timezone())
    periods = F.array(F.date_format(landed, "yyyy-MM"), F.date_format(landed, "yyyy"), F.lit("all"))
    merged = profiles.withColumn("period", F.explode(periods)).groupBy("period").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.sum("no_sales").alias("no_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.kll_merge_agg_double("sales").alias("_sales"))
    quantile = lambda q: F.when(F.col("lines") > F.col("no_sales"), F.kll_sketch_get_quantile_double("_sales", F.lit(q)))
    return merged.select("period", "files", "lines", "no_sales", "customers",
                         quantile(0.5).alias("median_sales"), quantile(0.95).alias("p95_sales"))


def profile_loads_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per period of the folder's export files, profiled in two runs."""
    table = unique_table_name("file_profiles")
    for _ in range(2):
        profile_new_files(read_export_lines(spark, folder), table)
    return period_figures(spark.table(table))
