"""Odd file names, stopped replaces, old files, and runs repeated over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.jobs import enrich, load
from ordermill.jobs.cli import build_parser, run
from ordermill.schemas import ENRICHED, ORDER_COLUMNS
from ordermill.session import unique_table_name
from ordermill.sinks import tables
from ordermill.sinks.tables import append_create, conform, create_empty, replace_table
from ordermill.sources.landing import read_csv_with_header, relative_path, scan_landing_lines, scan_new_landing_lines
from ordermill.streaming import exports as streams

HEADER = ",".join(ORDER_COLUMNS)
# Made-up order lines for the tests.
LINE = "{id},AB-2014-{id},2014-1-1,2014-01-03,Ground,XY-1,Ann Example,Retail,Town,State,Land,007,Central,North,CAT-SC-1,Cat,Sub,Thing,1.50,2,0,0.5,1,High"


def _write(root, name, *lines, mtime=None):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_every_file_name_is_read_and_loaded_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    names = ["a b.csv", "c%20d.csv", "e+f.csv", "UPPER.CSV", "sub/plain.txt"]
    for i, name in enumerate(names):
        _write(root, name, HEADER, LINE.format(id=i))
    assert {r.export_file for r in scan_landing_lines(spark, root).collect()} == set(names)
    orders, quarantine, manifest = (unique_table_name(n) for n in ("orders", "quarantine", "manifest"))
    args = build_parser().parse_args(["load-new", f"--landing={root}", f"--orders={orders}",
                                      f"--quarantine={quarantine}", f"--manifest={manifest}"])
    for _ in range(2):
        run(args, spark)
    assert spark.table(orders).count() == len(names)
    _write(root, "late.csv", HEADER, LINE.format(id=9))
    new = scan_new_landing_lines(spark, root, spark.table(manifest))
    assert [os.path.basename(f) for f in new.inputFiles()] == ["late.csv"]


def test_bucket_root_has_relative_paths(spark):
    paths = spark.createDataFrame([("s3a://bucket/x/y.csv",)], "path string")
    assert paths.select(relative_path("path", "s3a://bucket")).first()[0].endswith("x/y.csv")


def test_a_replace_stopped_at_any_step_leaves_one_whole_version(spark, monkeypatch):
    table = unique_table_name("kept")
    held = lambda: sorted(r.id for r in spark.table(table).collect())
    replace_table(spark.range(3), table)
    reader = spark.table(table)
    switch = tables._make_current

    def stop(*_):
        raise KeyboardInterrupt  # nothing after this step runs, as if the process had been killed

    def switch_then_stop(*args):
        switch(*args)
        raise KeyboardInterrupt

    with pytest.raises(Exception):  # stopped while the rows are written
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id")), table)
    assert held() == [0, 1, 2]
    for step, left in ((stop, [0, 1, 2]), (switch_then_stop, [0, 1])):
        monkeypatch.setattr(tables, "_make_current", step)
        with pytest.raises(KeyboardInterrupt):
            replace_table(spark.range(2), table)
        assert held() == left
    monkeypatch.setattr(tables, "_make_current", switch)
    replace_table(spark.range(5), table)
    assert held() == [0, 1, 2, 3, 4] and reader.count() in (3, 5)
    append_create(spark.range(5, 6), table)
    assert held() == [0, 1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        replace_table(spark.range(2).withColumn("more", F.lit(1)), table)


def test_stream_takes_old_files_and_keeps_all_totals(spark, tmp_path):
    root, checkpoint, totals = str(tmp_path / "in"), str(tmp_path / "cp"), unique_table_name("totals")
    _write(root, "now.csv", HEADER, LINE.format(id=1))
    streams.run_to_end(streams.start_landed_lines_per_day(spark, root, totals, checkpoint))
    assert spark.table(totals).count() == 1
    _write(root, "old.csv", HEADER, LINE.format(id=2), mtime=100 * 86400)
    streams.run_to_end(streams.start_landed_lines_per_day(spark, root, totals, checkpoint))
    assert spark.table(totals).agg(F.sum("files")).first()[0] == 2


def test_append_goes_by_name_under_the_targets_own_types(spark, tmp_path):
    root, target, quarantine = str(tmp_path / "in"), unique_table_name("text_orders"), unique_table_name("quarantine")
    bad = LINE.format(id=8).replace(",2,0,0.5", ",two,0,0.5")
    _write(root, "a.csv", HEADER, LINE.format(id=7), bad, "")
    kinds = {"Quantity": T.LongType(), "Profit": T.DoubleType()}
    names = [*reversed(ORDER_COLUMNS), "Remark"]
    create_empty(spark, target, T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in names]))
    lines = scan_landing_lines(spark, root)
    with pytest.raises(Exception):
        load.load_append(lines, target)
    assert spark.table(target).count() == 0
    load.load_append(lines, target, quarantine)
    empty, row = sorted(spark.table(target).collect(), key=lambda r: r.Row_ID)
    assert (row.City, row.State, row.Postal_Code, row.Sales, row.Order_Date, row.Quantity, row.Remark) == ("Town", "State", "007", "1.50", "2014-1-1", 2, None)
    assert empty.Row_ID == "" and empty.City is None
    assert [(r.line_no, r.reason, r.column) for r in spark.table(quarantine).collect()] == [(3, "bad_value", "Quantity")]
    lacking = unique_table_name("lacking")
    create_empty(spark, lacking, T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS[1:]]))
    with pytest.raises(ValueError):
        load.load_append(lines, lacking)


def test_files_are_loaded_by_their_own_headers(spark, tmp_path):
    root = str(tmp_path / "in")
    tables_of = lambda: [unique_table_name(n) for n in ("orders", "quarantine", "refused")]
    _write(root, "a.csv", "\ufeffSales,Row_ID", "1.5,7", "x,8", "1,2,3", "Sales,Row_ID", ",9", "")
    _write(root, "b.csv", "Row_ID,Channel", "1,web")
    orders, quarantine, refused = tables_of()
    load.load_by_header_names(scan_landing_lines(spark, root), orders, quarantine, refused)
    assert sorted((r.line_no, r.Row_ID, r.Sales) for r in spark.table(orders).collect()) == [(2, 7, 1.5), (6, 9, None), (7, None, None)]
    assert sorted((r.line_no, r.line, r.reason, r.column) for r in spark.table(quarantine).collect()) == [
        (3, "x,8", "bad_value", "Sales"), (4, "1,2,3", "too_many_fields", None)]
    assert [tuple(r) for r in spark.table(refused).collect()] == [("b.csv", "Channel")]
    orders, quarantine, refused = tables_of()
    for files in ("*", "a.csv"):  # a refused file, a line that cannot load
        with pytest.raises(Exception):
            load.load_by_header_names(scan_landing_lines(spark, root, files), orders, quarantine, refused, strict=True)
        assert not spark.catalog.tableExists(orders) or spark.table(orders).count() == 0


def test_repair_survives_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    root, orders, quarantine = str(tmp_path / "in"), unique_table_name("orders"), unique_table_name("quarantine")
    line = LINE.format(id=1)
    _write(root, "a.csv", HEADER, line, line.replace("Thing", '"Big, red, ""thing"" "'), line.replace("Thing", "Big, red thing"),
           line.replace("2014-1-1", "31/1/2014"), line.replace("1.50", "N/A"), line.replace("2014-1-1", "1/31/2014"))
    load.load_with_quarantine(scan_landing_lines(spark, root), orders, quarantine)
    before = spark.table(quarantine).count()
    with monkeypatch.context() as patched:
        patched.setattr(load, "replace_table", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            load.repair_quarantined_lines(spark, quarantine, orders)
    for _ in range(2):
        load.repair_quarantined_lines(spark, quarantine, orders)
    rows = {r.line_no: r for r in spark.table(orders).collect()}
    assert before == 5 and spark.table(orders).count() == 3 and sorted(rows) == [2, 3, 5]
    assert rows[3].Product_Name == '"Big, red, ""thing"" "' and rows[3].Sales == 1.5 and str(rows[5].Order_Date) == "2014-01-31"
    assert sorted((r.line_no, r.reason) for r in spark.table(quarantine).collect()) == [(4, "too_many_fields"), (6, "bad_value"), (7, "bad_value")]


def test_conform_fails_on_unknown_columns_and_bad_values(spark):
    schema = T.StructType([T.StructField("n", T.LongType())])
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1, 2)], "n long, other long"), schema)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception):
                conform(spark.createDataFrame([("x",)], "n string"), schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_loads_enrich_each_line_once(spark, tmp_path):
    people = spark.createDataFrame([("Pat", "North")], "string_field_0 string, string_field_1 string")
    modes = spark.createDataFrame([(f"AB-2014-{i}", m, s) for i in (1, 2) for s, m in ((1, "High"), (2, "Ground"))],
                                  "Order_ID string, ModePriority string, seq int")
    tables = [unique_table_name(n) for n in ("orders", "quarantine", "enriched")]
    for run_no, ids in enumerate(((1,), (1, 2))):
        root = str(tmp_path / f"run{run_no}")
        _write(root, "a.csv", HEADER, *(LINE.format(id=i) for i in ids))
        enrich.load_and_enrich(scan_landing_lines(spark, root), people, modes, *tables)
    assert spark.table(tables[2]).count() == 2
    assert spark.table(tables[2]).columns == ENRICHED.fieldNames()


def test_lines_longer_than_their_header_are_kept_as_text(spark, tmp_path):
    root = str(tmp_path / "in")
    _write(root, "a.csv", "Row_ID,Sales", "1,2.5", "3, Ivory\",4.5")
    rows = read_csv_with_header(scan_landing_lines(spark, root)).collect()
    assert sorted((r.line_no, r.Row_ID, r.Sales, r.line, r.reason) for r in rows) == [
        (2, "1", "2.5", None, None), (3, None, None, "3, Ivory\",4.5", "too_many_fields")]


def test_dedupe_job_replaces_the_table(spark):
    table = unique_table_name("repeated")
    append_create(spark.createDataFrame([(1,), (1,), (2,)], "id long"), table)
    run(build_parser().parse_args(["dedupe-table", f"--table={table}"]), spark)
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 2]


def test_landed_files_are_taken_together(spark, tmp_path):
    root, orders, quarantine = str(tmp_path / "in"), unique_table_name("orders"), unique_table_name("quarantine")
    for i in range(5):
        _write(root, f"{i}.csv", HEADER, LINE.format(id=i))
    streams.run_to_end(streams.start_export_load(spark, root, orders, quarantine, str(tmp_path / "cp")))
    loaded = spark.table(orders)
    assert loaded.count() == 5
    assert loaded.select(streams.BATCH_COLUMN).distinct().count() == 1
