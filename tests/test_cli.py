"""The command-line jobs, run in the test session."""

from __future__ import annotations

import os

import pandas as pd

from ordermill.jobs.cli import build_parser, run
from ordermill.session import unique_table_name


def _land(folder, root):
    table = pd.read_parquet(f"{folder}/order_exports.parquet")
    for name, part in table.groupby("export_file"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in part.sort_values("line_no").line))


def test_enrich_table_and_json_jobs(spark, sf0001, tmp_path):
    target = unique_table_name("cli_enriched")
    inputs = [f"--lines={sf0001}/order_lines.parquet", f"--people={sf0001}/people.parquet",
              f"--modes={sf0001}/modes.parquet"]
    run(build_parser().parse_args(["enrich-table", *inputs, f"--target={target}"]), spark)
    run(build_parser().parse_args(["enrich-table", *inputs, f"--target={target}"]), spark)
    once = spark.read.parquet(f"{sf0001}/order_lines.parquet").count()
    assert once > 0
    counted = spark.table(target).count()
    assert counted % 2 == 0 and counted > 0
    out = str(tmp_path / "json")
    run(build_parser().parse_args(["enrich-json", *inputs, f"--out={out}"]), spark)
    assert spark.read.text(out).count() == counted // 2
    by_month = unique_table_name("cli_enriched_by_month")
    for _ in range(2):
        run(build_parser().parse_args(["enrich-by-month", *inputs, f"--target={by_month}"]), spark)
    assert spark.table(by_month).count() == counted // 2


def test_load_jobs_over_a_landing_folder(spark, sf0001, tmp_path):
    root = str(tmp_path / "landing")
    _land(sf0001, root)
    orders, quarantine = unique_table_name("cli_orders"), unique_table_name("cli_quarantine")
    report = unique_table_name("cli_report")
    run(build_parser().parse_args(["load-quarantine", f"--landing={root}", f"--orders={orders}",
                                   f"--quarantine={quarantine}", f"--report={report}"]), spark)
    assert sum(r.loaded for r in spark.table(report).collect()) == spark.table(orders).count()
    target = unique_table_name("cli_upsert")
    run(build_parser().parse_args(["upsert", f"--landing={root}", f"--target={target}"]), spark)
    rows = spark.table(target)
    assert rows.count() == rows.select("Row_ID").distinct().count()


def test_refresh_jobs(spark, sf0001):
    target = unique_table_name("cli_refreshed")
    people = f"--people={sf0001}/people.parquet"
    inputs = [f"--lines={sf0001}/order_lines.parquet", f"--modes={sf0001}/modes.parquet", f"--target={target}"]
    updates = ["refresh-modes", people, *inputs, f"--updates={sf0001}/mode_updates.parquet"]
    run(build_parser().parse_args(updates), spark)
    built = spark.table(target).count()
    run(build_parser().parse_args([*updates, "--since=2013-01-01"]), spark)
    assert spark.table(target).count() == built > 0
    nobody = unique_table_name("cli_nobody")
    spark.read.parquet(f"{sf0001}/people.parquet").limit(0).write.saveAsTable(nobody)
    run(build_parser().parse_args(["refresh-people", f"--people={nobody}", f"--former-{people[2:]}", *inputs]), spark)
    assert spark.table(target).count() == 0
