"""Loads, landing folders and streams, checked against each other and by hand."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.jobs import load
from ordermill.operators.quality import utc_date
from ordermill.plans.reports import quarantine_reasons
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import unique_table_name
from ordermill.sources.landing import lines_of_files, read_csv_with_header, scan_landing_lines
from ordermill.sources.tables import read_export_lines
from ordermill.streaming import exports as streams

HEADER = ",".join(ORDER_COLUMNS)


def _write(root, rel_path, text, mtime=None):
    path = os.path.join(root, rel_path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _land_table(folder, root, files=None):
    """Write the folder's export lines out as files (modification time = landed_at)."""
    table = pd.read_parquet(f"{folder}/order_exports.parquet")
    names = sorted(table.export_file.unique(), key=lambda f: (table[table.export_file == f].landed_at.iloc[0], f))
    for name in names if files is None else [names[i] for i in files]:
        part = table[table.export_file == name].sort_values("line_no")
        text = "".join(line + "\n" for line in part.line)
        _write(root, name, text, part.landed_at.iloc[0].timestamp())
    return names


def test_scan_keeps_bom_blank_lines_and_numbers(spark, tmp_path):
    # Made-up export files for the test: a BOM, an empty line, CRLF ends, a repeated header.
    root = str(tmp_path / "landing")
    _write(root, "a/x.csv", "﻿" + HEADER + "\n1,A-1-1\n\n2,A-1-2\n" + HEADER + "\n")
    _write(root, "b/y.csv", HEADER + "\r\n3,B-1-1\r\nlast line without end")
    _write(root, "b/empty.csv", "")
    got = sorted((r.export_file, r.line_no, r.line) for r in scan_landing_lines(spark, root).collect())
    assert got == sorted([
        ("a/x.csv", 1, "﻿" + HEADER), ("a/x.csv", 2, "1,A-1-1"), ("a/x.csv", 3, ""),
        ("a/x.csv", 4, "2,A-1-2"), ("a/x.csv", 5, HEADER),
        ("b/y.csv", 1, HEADER + "\r"), ("b/y.csv", 2, "3,B-1-1\r"), ("b/y.csv", 3, "last line without end"),
    ])


def test_landing_round_trip_equals_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "landing")
    _land_table(sf0001, root)
    scanned = scan_landing_lines(spark, root).select("export_file", "line_no", "line")
    table = read_export_lines(spark, sf0001).select("export_file", "line_no", "line")
    assert scanned.exceptAll(table).count() == 0 and table.exceptAll(scanned).count() == 0


def _with_tiny_splits(spark, size, action):
    """Run ``action`` with file splits of ``size`` bytes, so every file spans many splits."""
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        return action()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def test_split_reader_gives_the_whole_file_rows(spark, tmp_path):
    # Made-up export files for the test: a BOM, an empty line, CRLF ends, a repeated
    # header, a file without a final line end, an empty file, and a longer file.
    root = str(tmp_path / "landing")
    _write(root, "a/x.csv", "\ufeff" + HEADER + "\n1,A-1-1\n\n2,A-1-2\n" + HEADER + "\n")
    _write(root, "b/y.csv", HEADER + "\r\n3,B-1-1\r\nlast line without end")
    _write(root, "b/bom_no_end.csv", "\ufeffonly,line")
    _write(root, "b/empty.csv", "")
    _write(root, "c/long.csv", "".join(f"{i},C-{i}-{'é' * (i % 5)}\n" for i in range(400)))
    # Bytes that are not UTF-8 (made up for the test) read as replacement characters.
    with open(os.path.join(root, "c", "bad_bytes.csv"), "wb") as f:
        f.write(b"a,b\n1,\xff\xfeX\n2,ok\n")

    def rows(df):
        return sorted((r.export_file, r.line_no, r.line, r.landed_at) for r in df.collect())

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    whole = rows(lines_of_files(files.where("length > 0"), root))
    split = _with_tiny_splits(spark, 64, lambda: rows(scan_landing_lines(spark, root)))
    assert len(whole) == 5 + 3 + 1 + 400 + 3
    assert ("c/bad_bytes.csv", 2, "1,\ufffd\ufffdX") in [r[:3] for r in whole]
    assert split == whole


def test_split_reader_round_trip_equals_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "landing")
    _land_table(sf0001, root)
    table = read_export_lines(spark, sf0001).select("export_file", "line_no", "line")

    def differences():
        scanned = scan_landing_lines(spark, root).select("export_file", "line_no", "line")
        return scanned.exceptAll(table).count() + table.exceptAll(scanned).count()

    assert _with_tiny_splits(spark, 64 * 1024, differences) == 0


def test_read_csv_with_header_names_columns_per_file(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write(root, "one.csv", "Row_ID,Order_ID\n1,A\nRow_ID,Order_ID\n2,B\n")
    _write(root, "two.csv", "﻿Order_ID,Row_ID,Extra\nC,3,z\n")
    rows = read_csv_with_header(scan_landing_lines(spark, root)).collect()
    got = sorted((r.export_file, r.Row_ID, r.Order_ID, r.Region) for r in rows)
    assert got == [("one.csv", "1", "A", None), ("one.csv", "2", "B", None), ("two.csv", "3", "C", None)]


def test_failing_replace_keeps_old_table_and_append_needs_target(spark, sf001):
    lines = read_export_lines(spark, sf001)
    target = unique_table_name("orders")
    clean = lines.where(F.col("line_no") <= 50)
    clean_ok = load.classify_export_lines(clean).where(F.col("_reason").isin("too_many_fields", "bad_value")).count() == 0
    assert clean_ok
    seen = load.load_replace(clean, target)
    assert seen["lines_read"] == clean.count() and seen["header_lines"] >= 1
    before = sorted(spark.table(target).collect(), key=str)
    with pytest.raises(Exception):
        load.load_replace(lines, target)
    assert sorted(spark.table(target).collect(), key=str) == before
    with pytest.raises(ValueError):
        load.load_append(clean, unique_table_name("absent"))
    load.load_append(clean, target)
    assert spark.table(target).count() == 2 * len(before)


def test_quarantine_load_accounts_for_every_line(spark, sf001):
    lines = read_export_lines(spark, sf001)
    orders, quarantine, counts = (unique_table_name(n) for n in ("orders", "quarantine", "report"))
    load.load_with_quarantine(lines, orders, quarantine, counts)
    report = spark.table(counts).collect()
    assert all(r.lines_read == r.header_lines + r.too_many_fields + r.bad_values + r.loaded for r in report)
    assert spark.table(orders).count() == sum(r.loaded for r in report)
    assert spark.table(quarantine).count() == sum(r.too_many_fields + r.bad_values for r in report)
    assert sum(r.lines_read for r in report) == lines.count()


def test_upsert_is_order_independent_and_idempotent(spark, sf001):
    lines = read_export_lines(spark, sf001)
    files = [r.export_file for r in lines.select("export_file", "landed_at").distinct().orderBy("landed_at").collect()]
    at_once, one_by_one = unique_table_name("upsert"), unique_table_name("upsert")
    load.upsert_by_row_id(lines, at_once)
    for f in reversed(files):
        load.upsert_by_row_id(lines.where(F.col("export_file") == f), one_by_one)
    load.upsert_by_row_id(lines.where(F.col("export_file") == files[0]), one_by_one)
    a, b = spark.table(at_once), spark.table(one_by_one)
    assert a.count() == a.select("Row_ID").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_load_skips_committed_files_and_ignores_unfinished_runs(spark, sf001):
    lines = read_export_lines(spark, sf001)
    orders, quarantine, manifest = (unique_table_name(n) for n in ("orders", "quarantine", "files"))
    first = lines.where(F.col("export_file") == lines.select(F.min("export_file")).first()[0])
    load.load_new_files(first, orders, quarantine, manifest)
    # A run that stopped after writing rows but before recording its files.
    load.loaded_rows(lines).select("*", F.lit("unfinished").alias("load_run")).write.insertInto(orders)
    load.load_new_files(lines, orders, quarantine, manifest)
    load.load_new_files(lines, orders, quarantine, manifest)
    committed = load.committed_rows(spark, orders, manifest)
    expected = load.loaded_rows(lines)
    assert committed.exceptAll(expected).count() == 0 and expected.exceptAll(committed).count() == 0


def _run_waves(spark, folder, tmp_path, start):
    root = str(tmp_path / f"landing-{uuid.uuid4().hex[:6]}")
    checkpoint = str(tmp_path / f"checkpoint-{uuid.uuid4().hex[:6]}")
    os.makedirs(root)
    names = pd.read_parquet(f"{folder}/order_exports.parquet").export_file.unique()
    for wave in range(len(names)):
        _land_table(folder, root, [wave])
        streams.run_to_end(start(root, checkpoint))
    streams.run_to_end(start(root, checkpoint))


def test_stream_load_equals_batch_load(spark, sf0001, tmp_path):
    orders, quarantine = unique_table_name("orders"), unique_table_name("quarantine")
    _run_waves(spark, sf0001, tmp_path, lambda root, cp: streams.start_export_load(spark, root, orders, quarantine, cp))
    streamed = spark.table(orders).drop(streams.BATCH_COLUMN)
    batch = load.loaded_rows(read_export_lines(spark, sf0001))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_totals_equal_batch_totals(spark, sf0001, tmp_path):
    sales, per_day = unique_table_name("daily"), unique_table_name("per_day")
    _run_waves(spark, sf0001, tmp_path, lambda root, cp: streams.start_daily_sales(spark, root, sales, cp))
    _run_waves(spark, sf0001, tmp_path, lambda root, cp: streams.start_landed_lines_per_day(spark, root, per_day, cp))
    lines = read_export_lines(spark, sf0001)
    expected_sales = load.loaded_rows(lines).groupBy("Order_Date", "Market").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("sales"))
    got = {(r.Order_Date, r.Market): (r.lines, round(r.sales or 0, 6)) for r in spark.table(sales).collect()}
    want = {(r.Order_Date, r.Market): (r.lines, round(r.sales or 0, 6)) for r in expected_sales.collect()}
    assert got == want
    report = load.audit_load_counts(lines).groupBy(utc_date("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines_read").alias("lines_read"),
        F.sum("header_lines").alias("header_lines"), F.sum("loaded").alias("loaded"),
        F.sum(F.col("too_many_fields") + F.col("bad_values")).alias("quarantined"))
    cols = ["landed_day", "files", "lines_read", "header_lines", "loaded", "quarantined"]
    assert sorted(tuple(r) for r in spark.table(per_day).select(*cols).collect()) == \
        sorted(tuple(r) for r in report.select(*cols).collect())


def test_quarantine_reasons_add_up(spark, sf001):
    lines = read_export_lines(spark, sf001)
    per_reason = quarantine_reasons(spark, sf001).collect()
    assert sum(r.lines for r in per_reason) == load.export_line_errors(lines).count()
    assert all((r.reason == "too_many_fields") == (r.column is None) for r in per_reason)


def test_line_digest_matches_row_equality(spark):
    rows = spark.createDataFrame(
        [("a", None, 0.0), ("a", "", 0.0), ("a", None, -0.0), ("a", None, 0.0), ("b", None, 1.5), (None, "a", 1.5)],
        "x string, y string, z double",
    )
    digests = [r.d for r in rows.select(streams.line_digest(rows, ["x", "y", "z"]).alias("d")).collect()]
    assert all(len(d) == 32 for d in digests)
    # NULL and empty text differ; negative zero equals zero; equal rows agree.
    assert digests[0] != digests[1]
    assert digests[0] == digests[2] == digests[3]
    assert len({bytes(d) for d in digests}) == 4
