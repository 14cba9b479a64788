"""Enrichment jobs: the enriched rows written to a table or to JSON lines.

Each job builds one plan (see ``ordermill.plans.enrichment``) and runs it
once through its sink. A row that breaks an enrichment rule fails the job,
and the sink's commit protocol then publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.load import load_with_quarantine, loaded_rows
from ordermill.operators.records import json_to_rows
from ordermill.operators.relational import union_order_sources
from ordermill.plans.enrichment import enrich, enrich_by_month
from ordermill.schemas import ENRICHED, ENRICHED_BY_MONTH, ENRICHED_TEXT, ORDER_COLUMNS, ORDER_MONTH
from ordermill.session import scratch_path, unique_table_name
from ordermill.sinks.files import write_json_lines
from ordermill.sinks.tables import append_create, merge_new_rows, replace_partitions
from ordermill.sources.tables import read_export_lines, read_modes, read_order_lines, read_people


def enrich_to_table(lines: DataFrame, people: DataFrame, modes: DataFrame, target: str) -> None:
    """Append the enriched rows to ``target``, creating it with the 32-column schema.

    A rerun appends the rows again; a failing row fails the job and leaves
    the target's former rows.
    """
    append_create(enrich(lines, people, modes), target, ENRICHED)


def enrich_to_table_rerun_safe(lines: DataFrame, people: DataFrame, modes: DataFrame, target: str) -> None:
    """Merge the enriched rows into ``target`` so each distinct row is held once."""
    merge_new_rows(enrich(lines, people, modes, collapse=False), target, ENRICHED)


def enrich_to_table_by_month(lines: DataFrame, people: DataFrame, modes: DataFrame, target: str) -> None:
    """Write the enriched rows into ``target`` partitioned by order month, replacing the months they cover.

    The input is taken as the whole of each month it holds: a month's
    partition becomes exactly the enrichment of that month's lines, and
    months without input lines keep their rows. A rerun therefore never
    duplicates rows, and correcting one month rewrites that month only,
    instead of comparing the new rows with the whole table. A failing row
    fails the job and no month changes.
    """
    replace_partitions(enrich_by_month(lines, people, modes), target, [ORDER_MONTH], ENRICHED_BY_MONTH, together=True)


def enrich_to_json(lines: DataFrame, people: DataFrame, modes: DataFrame, folder: str) -> None:
    """Write the enriched rows as JSON lines into ``folder``, replacing it.

    Id parts stay text with their leading zeros; a NULL value omits its key.
    """
    write_json_lines(enrich(lines, people, modes, typed=False), folder)


def read_enriched_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines enrichment read back with its own column types."""
    return spark.read.schema(ENRICHED_TEXT).json(folder)


def reload_enriched_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON-lines enrichment into the 32-column table schema.

    Every value is read as text and converted by name; a line that is not a
    JSON object or a value that does not convert fails the job.
    """
    return json_to_rows(spark.read.text(folder), ENRICHED, column="value")


# Table-folder entry points: each runs the job on the folder's tables into a
# fresh target and returns what the target then holds.


def enrich_orders_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows appended to a new table; returns the table."""
    target = unique_table_name("enriched_orders")
    enrich_to_table(read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder), target)
    return spark.table(target)


def enrich_orders_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows written as JSON lines; returns the folder read back."""
    out = scratch_path(spark, "enriched_json")
    enrich_to_json(read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder), out)
    return read_enriched_json(spark, out)


def enrich_json_reload(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines enrichment parsed back into the table schema."""
    out = scratch_path(spark, "enriched_json")
    enrich_to_json(read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder), out)
    return reload_enriched_json(spark, out)


def enrich_orders_rerun_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The merge target after two runs over the same inputs."""
    target = unique_table_name("enriched_orders")
    for _ in range(2):
        enrich_to_table_rerun_safe(read_order_lines(spark, folder), read_people(spark, folder),
                                   read_modes(spark, folder), target)
    return spark.table(target)


def enrich_orders_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """The month-partitioned target after two runs over the same inputs."""
    target = unique_table_name("enriched_orders_by_month")
    for _ in range(2):
        enrich_to_table_by_month(read_order_lines(spark, folder), read_people(spark, folder),
                                 read_modes(spark, folder), target)
    return spark.table(target)


def load_and_enrich(lines: DataFrame, people: DataFrame, modes: DataFrame, orders_table: str,
                    quarantine_table: str, result_table: str) -> None:
    """Load export lines (quarantining bad ones), then enrich the loaded rows.

    Loaded rows go to ``orders_table``. Only this run's rows are enriched,
    and those that ``result_table`` does not hold yet are added, so a line
    exported again in a later run is enriched once.
    """
    load_with_quarantine(lines, orders_table, quarantine_table)
    enrich_to_table_rerun_safe(loaded_rows(lines).select(*ORDER_COLUMNS), people, modes, result_table)


def enrich_all_sources(lines: DataFrame, export_lines: DataFrame, people: DataFrame, modes: DataFrame,
                       result_table: str) -> None:
    """Enrich warehouse lines and loaded export rows together into ``result_table``.

    The two sources are unioned before the enrichment collapses repeats, so a
    line present in both yields one row per person.
    """
    enrich_to_table(union_order_sources(lines, loaded_rows(export_lines)), people, modes, result_table)


def load_and_enrich_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows of the loaded export lines; returns the result table."""
    orders, quarantine, result = (unique_table_name(n) for n in ("orders", "quarantine", "enriched_orders"))
    load_and_enrich(read_export_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder),
                    orders, quarantine, result)
    return spark.table(result)


def enrich_all_order_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows of warehouse and export lines together; returns the result table."""
    result = unique_table_name("enriched_orders")
    enrich_all_sources(read_order_lines(spark, folder), read_export_lines(spark, folder),
                       read_people(spark, folder), read_modes(spark, folder), result)
    return spark.table(result)
