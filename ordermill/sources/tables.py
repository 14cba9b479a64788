"""Reading the input relations.

Inputs are Parquet tables named after the relation inside a folder
(``<folder>/order_lines.parquet``), or catalog tables. Columns are selected by
name, so Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.session import spread_for_cpu


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines").select(*schemas.ORDER_COLUMNS)


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people").select("string_field_0", "string_field_1")


def read_modes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "modes").select("Order_ID", "ModePriority", "seq")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed export lines as a table: export_file, line_no, line, landed_at."""
    return spread_for_cpu(read_table(spark, folder, "order_exports").select(*schemas.EXPORT_LINES.fieldNames()))


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """A catalog table, optionally under an alias."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def scan_sql_query(spark: SparkSession, query: str) -> DataFrame:
    """The result of a SQL query over catalog tables and views."""
    return spark.sql(query)
