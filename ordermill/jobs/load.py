"""Loading export lines into typed order tables.

The input is a DataFrame of landed lines (``export_file``, ``line_no``,
``line``, ``landed_at``), read from a landing folder with
``ordermill.sources.landing`` or taken from a table of lines. Parsing is a
per-line projection with no shuffle; only the per-file reports and the
Row_ID merge group data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.records import (
    audit_lines,
    classify_by_header,
    classify_export_lines,
    load_or_fail,
    load_rows,
    parse_export_lines,
    quarantined_lines,
    repair_lines,
)
from ordermill.schemas import LOADED_EXPORTS, ORDER_COLUMNS, ORDER_LINES
from ordermill.sinks.tables import (
    append_create,
    append_existing,
    overwrite_partitions,
    replace_table,
    table_exists,
)
from ordermill.session import broadcast_if_small, shared_dir, unique_table_name
from ordermill.sources.landing import file_headers
from ordermill.sources.tables import read_export_lines

SOURCE_COLUMNS = ["export_file", "line_no"]


def load_replace(lines: DataFrame, target: str) -> dict:
    """Load every non-header line into ``target``, creating or replacing it.

    Any line of more than 24 fields or with an unconvertible value fails
    the job. Whenever it fails or is stopped, the target has either its
    former rows or the new ones, whole. Returns the counts of lines read and
    header lines dropped.
    """
    audited, seen = audit_lines(lines)
    replace_table(load_or_fail(parse_export_lines(audited)), target, ORDER_LINES)
    return dict(seen.get)


def line_schema(spark: SparkSession, target: str) -> T.StructType:
    """The fields of an export line under the types that the existing table ``target`` gives these names.

    A missing table, or one that lacks a name, raises an error.
    """
    if not table_exists(spark, target):
        raise ValueError(f"table {target} does not exist")
    own = {f.name: f.dataType for f in spark.table(target).schema.fields}
    missing = [name for name in ORDER_COLUMNS if name not in own]
    if missing:
        raise ValueError(f"{target} lacks the columns {', '.join(missing)}")
    return T.StructType([T.StructField(name, own[name]) for name in ORDER_COLUMNS])


def load_append(lines: DataFrame, target: str, quarantine_table: str | None = None) -> dict:
    """Append every non-header line to the existing ``target``, by column name and under its own types.

    Text columns take a field's text unchanged; columns that export lines do
    not have stay NULL. A line of more than 24 fields or an unconvertible
    value fails the job and leaves the target unchanged, or goes to
    ``quarantine_table`` with its reason if one is named. A missing target or
    one without all names always fails. Returns the counts of lines read and
    header lines dropped.
    """
    schema = line_schema(lines.sparkSession, target)
    audited, seen = audit_lines(lines)
    parsed = parse_export_lines(audited, schema)
    if quarantine_table is None:
        append_existing(load_or_fail(parsed, schema=schema), target)
    else:
        append_existing(load_rows(parsed, schema=schema), target)
        append_create(quarantined_lines(parse_export_lines(lines, schema), keep=SOURCE_COLUMNS), quarantine_table)
    return dict(seen.get)


def load_by_header_names(lines: DataFrame, orders_table: str, quarantine_table: str, refused_table: str,
                         strict: bool = False) -> None:
    """Append export files to ``orders_table``, each field under the name that its file's header gives it.

    Files may order their columns as they like. A file that names a column
    which orders do not have is refused whole and listed in
    ``refused_table`` with that name. Lines that cannot load go to
    ``quarantine_table`` with their reason. If ``strict``, any refused file or
    line fails the job before a table changes.
    """
    known = F.array(*map(F.lit, ORDER_COLUMNS))
    unknown = F.get(F.array_except(F.split("header", ",", -1), known), 0)
    refused = file_headers(lines).select("export_file", unknown.alias("column")).where("column IS NOT NULL")
    classified = classify_by_header(lines)
    if strict:
        if not refused.isEmpty():
            raise ValueError(f"a file names a column that orders do not have: {refused.first()}")
        append_create(load_or_fail(classified, keep=SOURCE_COLUMNS), orders_table, LOADED_EXPORTS)
        return
    append_create(load_rows(classified, keep=SOURCE_COLUMNS), orders_table, LOADED_EXPORTS)
    append_create(quarantined_lines(classified.where("_reason <> 'unknown_column'"), keep=SOURCE_COLUMNS), quarantine_table)
    append_create(refused, refused_table)


def repair_quarantined_lines(spark: SparkSession, quarantine_table: str, orders_table: str) -> None:
    """Move the quarantined lines that can be repaired to ``orders_table``; the others stay with their reason.

    The orders table gets its rows first. If the job stops before the repaired
    lines have left the quarantine, the next run finds their rows by file and
    line number and adds none twice.
    """
    quarantined = spark.table(quarantine_table)
    repaired = repair_lines(quarantined.select(*SOURCE_COLUMNS, "line").distinct()).where("_repaired").drop("_repaired")
    if table_exists(spark, orders_table):
        new = repaired.join(spark.table(orders_table).select(*SOURCE_COLUMNS), SOURCE_COLUMNS, "left_anti")
        shared_dir(spark)
        repaired = new.checkpoint(eager=True)  # so the table is not read while rows are added to it
    append_create(repaired, orders_table, LOADED_EXPORTS)
    moved = spark.table(orders_table).select(*SOURCE_COLUMNS)
    replace_table(quarantined.join(moved, SOURCE_COLUMNS, "left_anti").select(*quarantined.columns), quarantine_table)


def file_report(classified: DataFrame) -> DataFrame:
    """Per export file: landed_at and counts of lines by outcome.

    ``lines_read = header_lines + too_many_fields + bad_values + loaded``.
    Plain counts aggregate partially before the shuffle, so a file holding
    most of the lines costs no more than the others.
    """
    reason = F.col("_reason")
    return classified.groupBy("export_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(reason == "header").alias("header_lines"),
        F.count_if(reason == "too_many_fields").alias("too_many_fields"),
        F.count_if(reason == "bad_value").alias("bad_values"),
        F.count_if(reason.isNull()).alias("loaded"),
    )


def audit_load_counts(lines: DataFrame) -> DataFrame:
    """Per export file, lines read, header lines, lines that load and that cannot."""
    return file_report(classify_export_lines(lines))


def loaded_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every line that loads, with its export_file and line_no."""
    return load_rows(parse_export_lines(lines), keep=SOURCE_COLUMNS)


def export_line_errors(lines: DataFrame) -> DataFrame:
    """Every non-header line that cannot load, with its reason and first bad column."""
    return quarantined_lines(parse_export_lines(lines), keep=SOURCE_COLUMNS)


def load_with_quarantine(lines: DataFrame, orders_table: str, quarantine_table: str,
                         report_table: str | None = None) -> None:
    """Append loadable lines to ``orders_table`` and set the rest aside.

    Lines that cannot load go to ``quarantine_table`` with file, line number,
    text, reason and column instead of failing the job. The input is scanned
    once for each table rather than kept. With ``report_table`` the per-file
    report is appended there.
    """
    parsed = parse_export_lines(lines)
    append_create(load_rows(parsed, keep=SOURCE_COLUMNS), orders_table, LOADED_EXPORTS)
    append_create(quarantined_lines(parsed, keep=SOURCE_COLUMNS), quarantine_table)
    if report_table:
        append_create(audit_load_counts(lines), report_table)


# Rows per Row_ID block, the unit the Row_ID-keyed table is partitioned and
# rewritten in: a merge rewrites only the blocks its incoming rows touch.
ROW_BLOCK_SIZE = 1_000_000


def upsert_by_row_id(lines: DataFrame, target: str) -> None:
    """Merge loaded rows into ``target``, one row per Row_ID.

    The copy from the latest ``landed_at`` wins, ties going to the larger
    export_file and then line_no. The target keeps each row's ``landed_at``
    so that applying files one at a time, all at once, or again gives the
    same table. The winner is a ``max_by`` aggregate, which combines
    partially before the shuffle, so a Row_ID repeated in every file costs
    no more than any other.

    The target is partitioned by ``row_block`` (Row_ID div 1,000,000). Only
    the blocks the incoming rows touch are read back (partition pruning on
    the semi-join) and rewritten (dynamic partition overwrite); the merged
    blocks are checkpointed to shared storage first, so the rewrite never
    reads the files it replaces.
    """
    spark = lines.sparkSession
    incoming = (
        parse_export_lines(lines)
        .where(F.col("_reason").isNull() & F.col("Row_ID").isNotNull())
        .select(*ORDER_COLUMNS, *SOURCE_COLUMNS, "landed_at",
                F.floor(F.col("Row_ID") / ROW_BLOCK_SIZE).cast("long").alias("row_block"))
    )
    exists = table_exists(spark, target)
    if exists:
        touched = broadcast_if_small(incoming.select("row_block").distinct())
        current = spark.table(target).join(touched, "row_block", "left_semi")
        combined = incoming.unionByName(current)
    else:
        combined = incoming
    payload = [c for c in combined.columns if c not in ("Row_ID", "row_block")]
    winners = combined.groupBy("row_block", "Row_ID").agg(
        F.max_by(F.struct(*payload), F.struct("landed_at", "export_file", "line_no")).alias("_w")
    ).select("Row_ID", *[F.col("_w")[c].alias(c) for c in payload], "row_block")
    winners = winners.hint("rebalance", "row_block")  # a few files per block, not one per task
    if not exists:
        winners.write.format("parquet").partitionBy("row_block").saveAsTable(target)
        return
    shared_dir(spark)
    overwrite_partitions(winners.checkpoint(eager=True), target)


def load_new_files(lines: DataFrame, orders_table: str, quarantine_table: str, manifest_table: str) -> str:
    """Load only the files no earlier committed run loaded.

    Rows and quarantined lines are appended stamped with a run id; the run
    commits by appending its files to ``manifest_table`` last. Readers take
    rows of committed runs only (``committed_rows``), so a run that stops
    part way leaves no file half loaded and its files load again next time.
    Returns the run id.
    """
    spark = lines.sparkSession
    run = uuid.uuid4().hex
    pending = lines
    if table_exists(spark, manifest_table):
        pending = lines.join(spark.table(manifest_table).select("export_file").distinct(), "export_file", "left_anti")
    stamp = F.lit(run).alias("load_run")
    append_create(loaded_rows(pending).select("*", stamp), orders_table)
    append_create(export_line_errors(pending).select("*", stamp), quarantine_table)
    append_create(audit_load_counts(pending).select("*", stamp), manifest_table)
    return run


def committed_rows(spark: SparkSession, table: str, manifest_table: str) -> DataFrame:
    """Rows of ``table`` written by runs recorded in ``manifest_table``."""
    runs = spark.table(manifest_table).select("load_run").distinct()
    return spark.table(table).join(runs, "load_run", "left_semi").drop("load_run")


# Table-folder entry points: the folder's ``order_exports`` table stands in
# for the landing folder; targets are fresh tables.


def load_orders_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded by the quarantining load, with their file and line number."""
    orders, quarantine, report = (unique_table_name(n) for n in ("orders", "quarantine", "load_report"))
    load_with_quarantine(read_export_lines(spark, folder), orders, quarantine, report)
    return spark.table(orders)


def audit_load_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file load report of the folder's export lines."""
    return audit_load_counts(read_export_lines(spark, folder))


def export_line_errors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of the folder's export lines."""
    return export_line_errors(read_export_lines(spark, folder))


def upsert_exports_by_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """The Row_ID-keyed table after merging all export rows."""
    target = unique_table_name("orders_by_row_id")
    upsert_by_row_id(read_export_lines(spark, folder), target)
    return spark.table(target).select(*LOADED_EXPORTS.fieldNames())


def load_new_exports_only(spark: SparkSession, folder: str) -> DataFrame:
    """Committed rows after two incremental runs over all export files."""
    orders, quarantine, manifest = (unique_table_name(n) for n in ("orders", "quarantine", "loaded_files"))
    for _ in range(2):
        load_new_files(read_export_lines(spark, folder), orders, quarantine, manifest)
    return committed_rows(spark, orders, manifest)


def repaired_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table after two runs that repair the folder's quarantined lines."""
    orders, quarantine = unique_table_name("orders"), unique_table_name("quarantine")
    append_create(export_line_errors(read_export_lines(spark, folder)), quarantine)
    for _ in range(2):
        repair_quarantined_lines(spark, quarantine, orders)
    return spark.table(orders)
