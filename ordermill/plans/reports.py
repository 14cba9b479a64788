"""Reports over a folder of input tables.

Each function takes the session and the folder holding ``order_lines``,
``people``, ``modes`` and ``order_exports`` and returns the report as a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs.load import export_line_errors, loaded_rows
from ordermill.operators import analytics, approx, model, quality
from ordermill.operators import relational as rel
from ordermill.operators.records import (
    filter_header_lines as drop_headers,
    json_to_rows as parse_json_rows,
    rows_to_json as encode_json_rows,
)
from ordermill.plans.enrichment import enrich
from ordermill.schemas import ORDER_LINES
from ordermill.session import broadcast_if_small, scratch_path
from ordermill.session import unique_table_name
from ordermill.sinks.tables import append_create, replace_table
from ordermill.sources import landing
from ordermill.sinks.files import write_json_lines
from ordermill.sources.tables import read_export_lines, read_modes, read_order_lines, read_people


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder))


def _collapsed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.collapsed_lines(read_order_lines(spark, folder))


# Raw export lines


def filter_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that do not contain the CSV header text."""
    return drop_headers(read_export_lines(spark, folder)).select("export_file", "line_no", "line")


def read_csv_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows with columns named by each file's own header line; longer lines as text with a reason."""
    return landing.read_csv_with_header(read_export_lines(spark, folder))


def union_order_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse order lines plus loaded export rows, duplicates kept."""
    return rel.union_order_sources(read_order_lines(spark, folder), loaded_rows(read_export_lines(spark, folder)))


def reexported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines found again in later export files."""
    return quality.reexported_lines(drop_headers(read_export_lines(spark, folder)))


def late_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files landing more than two weeks after their newest order."""
    lines = read_export_lines(spark, folder)
    landed = lines.groupBy("export_file").agg(F.max("landed_at").alias("landed_at"))
    return quality.late_export_files(loaded_rows(lines), landed)


def orphan_mode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Modes orders named by neither the warehouse lines nor the loaded exports."""
    return quality.orphan_mode_orders(read_modes(spark, folder), read_order_lines(spark, folder),
                                      loaded_rows(read_export_lines(spark, folder)))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined export lines counted per file, reason and failing column."""
    return quality.quarantine_reasons(export_line_errors(read_export_lines(spark, folder)))


# Order lines, people and modes


def lost_lines_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the enrichment drops for want of a person, a modes row, or both."""
    return quality.lost_lines_by_cause(read_order_lines(spark, folder), read_people(spark, folder),
                                       read_modes(spark, folder))


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose ids or measures would fail enrichment, with the rule."""
    return quality.validate_order_lines(read_order_lines(spark, folder))


def lines_without_person(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of order lines that no person answers for."""
    return quality.lines_without_person(read_order_lines(spark, folder), read_people(spark, folder))


def orders_without_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the lines that have no modes row."""
    return quality.orders_without_modes(read_order_lines(spark, folder), read_modes(spark, folder))


def duplicate_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines repeated under one or more Row_IDs."""
    return quality.duplicate_line_groups(read_order_lines(spark, folder))


def enrichment_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the enrichment.

    Join sizes are counted, not built: the people-matched count is the sum
    over regions of lines times people rows, and the modes-matched count the
    sum over orders of people-matched lines times modes rows. So a region or
    order holding a large share of the rows is never multiplied out.
    """
    lines, people, modes = read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder)
    sheet = broadcast_if_small(people.where(F.col("string_field_1").isNotNull())
                               .groupBy(F.col("string_field_1").alias("_region"))
                               .agg(F.count(F.lit(1)).alias("_people_rows")))
    per_order = (lines.join(sheet, lines["Region"] == sheet["_region"], "inner")
                 .groupBy("Order_ID").agg(F.sum("_people_rows").alias("_matched")))
    modes_per_order = modes.groupBy("Order_ID").agg(F.count(F.lit(1)).alias("_mode_rows"))
    with_modes = per_order.join(modes_per_order, "Order_ID", "inner")
    collapsed_people = rel.distinct_order_lines(lines, people)
    stages = [
        ("lines", lines.agg(F.count(F.lit(1)).alias("rows"))),
        ("people_matched", per_order.agg(F.coalesce(F.sum("_matched"), F.lit(0)).alias("rows"))),
        ("modes_matched", with_modes.agg(F.coalesce(F.sum(F.col("_matched") * F.col("_mode_rows")), F.lit(0)).alias("rows"))),
        ("groups", collapsed_people.join(modes.select("Order_ID").distinct(), "Order_ID", "left_semi")
         .agg(F.count(F.lit(1)).alias("rows"))),
        ("enriched", enrich(lines, people, modes).agg(F.count(F.lit(1)).alias("rows"))),
    ]
    counted = [df.select(F.lit(name).alias("stage"), F.col("rows").cast("long").alias("rows")) for name, df in stages]
    return rel.union_sources(*counted)


def region_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Line regions that miss a person only by case or spaces."""
    return quality.region_key_mismatches(read_order_lines(spark, folder), read_people(spark, folder))


def modes_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of each order's mode and priority rows."""
    modes = read_modes(spark, folder)
    return quality.modes_shape_report(modes, rel.concat_modes_per_order(modes))


def people_sheet_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues of the regional people sheet."""
    return quality.people_sheet_issues(read_people(spark, folder), read_order_lines(spark, folder))


def token_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines whose modes tokens disagree with their own values."""
    return quality.token_conflicts(_enriched(spark, folder))


def order_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose id year differs from the order date's year."""
    return quality.order_year_mismatch(read_order_lines(spark, folder))


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines shipped before they were ordered."""
    return quality.ship_before_order(read_order_lines(spark, folder))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids recorded under more than one name spelling."""
    return quality.customer_name_variants(read_order_lines(spark, folder))


def dedupe_exact_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A table of the order lines after its exact repeats are removed."""
    table = unique_table_name("order_lines")
    append_create(read_order_lines(spark, folder), table)
    replace_table(quality.dedupe_exact_rows(spark.table(table)), table)
    return spark.table(table)


# Sales analytics


def sales_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and cost of enriched lines per responsible person."""
    return analytics.sales_by_person(_enriched(spark, folder))


def margin_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and ratio of enriched lines per category code and year."""
    return analytics.margin_by_category_year(_enriched(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer orders, lines, sales and order date range."""
    return analytics.customer_order_summary(_collapsed(spark, folder))


def top_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling products per category."""
    return analytics.top_products_by_sales(_collapsed(spark, folder))


def daily_sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and profit per order day and market."""
    return analytics.daily_sales_by_market(_collapsed(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products ordered together, over lines whose ids the enrichment accepts."""
    return analytics.products_bought_together(quality.lines_with_whole_ids(read_order_lines(spark, folder)))


def customer_retention_by_first_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month order again later."""
    return analytics.customer_retention(_collapsed(spark, folder))


def ship_days_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode and market."""
    return analytics.ship_days_by_mode(_collapsed(spark, folder))


def approx_distinct_customers_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per market."""
    return approx.approx_distinct_customers_by_market(read_order_lines(spark, folder))


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated sales quantiles per category."""
    return approx.approx_sales_quantiles_by_category(read_order_lines(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least one percent of all lines."""
    return approx.heavy_customers(read_order_lines(spark, folder))


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Loss probability of each held-out order line."""
    return model.loss_line_classifier(read_order_lines(spark, folder))


# JSON round trips


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line as one JSON object text."""
    return encode_json_rows(read_order_lines(spark, folder))


def json_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines encoded as JSON and decoded back into typed rows."""
    return parse_json_rows(encode_json_rows(read_order_lines(spark, folder)), ORDER_LINES)


def write_order_lines_json(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines written as JSON lines to a fresh folder and read back."""
    out = scratch_path(spark, "order_lines_json")
    write_json_lines(read_order_lines(spark, folder), out)
    return parse_json_rows(spark.read.text(out), ORDER_LINES)
