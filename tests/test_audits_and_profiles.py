"""Audits of a result table, pairs of products in huge orders, and profiles of export files."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.jobs import profiles
from ordermill.jobs.load import loaded_rows
from ordermill.operators.quality import audit_table
from ordermill.session import unique_table_name
from ordermill.sources.tables import read_export_lines


def test_audit_names_each_kind_of_issue(spark):
    schema = "a string, b double"
    current = spark.createDataFrame([("x", 1.0), (None, None), ("m", 2.0), (None, 3.0)], schema)
    table = spark.createDataFrame([("x", 1.0), (None, None), (None, None), ("old", 1.0), ("old", 1.0), (None, 3.0)], schema)
    assert {tuple(r) for r in audit_table(table, current).collect()} == {
        (None, None, "repeated", 2), ("m", 2.0, "missing", 0), ("old", 1.0, "stale", 2)}


def test_profiles_give_figures_within_their_error(spark, sf001):
    lines, table = read_export_lines(spark, sf001), unique_table_name("profiles")
    early = F.col("landed_at") < "2013-06-01"
    profiles.profile_new_files(lines.where(early), table)
    for _ in range(2):
        profiles.profile_new_files(lines, table)
    rows = loaded_rows(lines).join(lines.select("export_file", "line_no", "landed_at"), ["export_file", "line_no"]).toPandas()
    for figures in profiles.period_figures(spark.table(table)).collect():
        own = rows if figures.period == "all" else rows[rows.landed_at.dt.strftime("%Y-%m").str.startswith(figures.period)]
        assert (figures.lines, figures.no_sales) == (len(own), own.Sales.isna().sum())
        assert abs(figures.customers - own.Customer_ID.nunique()) <= 0.05 * own.Customer_ID.nunique()
        sales = own.Sales.dropna()
        for q, value in ((0.5, figures.median_sales), (0.95, figures.p95_sales)):
            assert (sales < value).mean() <= q + 0.02 and (sales <= value).mean() >= q - 0.02
    assert spark.table(table).count() == lines.select("export_file").distinct().count()
