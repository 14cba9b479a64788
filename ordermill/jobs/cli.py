"""Command-line entry point for every job.

Run as ``python -m ordermill <job> ...`` with the package importable, or as
``spark-submit --py-files ordermill.zip ordermill/__main__.py <job> ...``.

Relations are named either as catalog tables (``db.table``) or as paths to
Parquet data (anything containing ``/``). Landing folders are paths to
folders of CSV export files. Every job runs in the session that
``spark-submit`` provides, with the cluster's own settings.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs import enrich as enrich_jobs
from ordermill.jobs import load as load_jobs
from ordermill.jobs import refresh
from ordermill.session import get_session
from ordermill.sinks.tables import replace_table, table_exists
from ordermill.sources.landing import scan_landing_lines, scan_new_landing_lines, without_carriage_returns
from ordermill.streaming import exports as streams


def relation(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, or Parquet data when the name is a path."""
    return spark.read.parquet(name) if "/" in name else spark.table(name)


def _inputs(parser: argparse.ArgumentParser, lines: bool = True) -> None:
    if lines:
        parser.add_argument("--lines", required=True, help="order lines table or Parquet path")
    parser.add_argument("--people", required=True, help="people sheet table or Parquet path")
    parser.add_argument("--modes", required=True, help="modes table or Parquet path")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("enrich-table", help="append enriched rows to a table, creating it")
    _inputs(p)
    p.add_argument("--target", required=True)
    p = jobs.add_parser("enrich-merge", help="merge enriched rows into a table, each row once")
    _inputs(p)
    p.add_argument("--target", required=True)
    p = jobs.add_parser("enrich-by-month", help="write enriched rows to a table partitioned by order month, "
                                                 "replacing the months the input covers")
    _inputs(p)
    p.add_argument("--target", required=True)
    p = jobs.add_parser("refresh-modes", help="enrich orders with new modes rows again in a table partitioned by order month")
    _inputs(p)
    p.add_argument("--updates", required=True, help="all modes rows that arrived later, with their loaded_at")
    p.add_argument("--since", help="the first loaded_at that the table does not reflect yet, by default any")
    p.add_argument("--target", required=True, help="created from all inputs if it is missing")
    p = jobs.add_parser("refresh-people", help="enrich lines of regions whose people changed again")
    _inputs(p)
    p.add_argument("--former-people", required=True, help="the people sheet that the table reflects")
    p.add_argument("--target", required=True)
    p = jobs.add_parser("enrich-json", help="write enriched rows as JSON lines to a folder")
    _inputs(p)
    p.add_argument("--out", required=True)

    for name, text in [("load-replace", "create or replace an orders table from a landing folder"),
                       ("load-append", "append a landing folder to an existing orders table")]:
        p = jobs.add_parser(name, help=text)
        p.add_argument("--landing", required=True)
        p.add_argument("--target", required=True)
    p = jobs.add_parser("load-quarantine", help="load a landing folder, setting bad lines aside")
    p.add_argument("--landing", required=True)
    p.add_argument("--orders", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--report", help="table that gets the line counts of each file")
    p = jobs.add_parser("load-new", help="load only files no earlier run loaded")
    p.add_argument("--landing", required=True)
    p.add_argument("--orders", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--manifest", required=True)
    p = jobs.add_parser("upsert", help="merge a landing folder into a table keyed by Row_ID")
    p.add_argument("--landing", required=True)
    p.add_argument("--target", required=True)
    p = jobs.add_parser("load-and-enrich", help="load a landing folder, then enrich the loaded rows")
    _inputs(p, lines=False)
    p.add_argument("--landing", required=True)
    p.add_argument("--orders", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--result", required=True)
    p = jobs.add_parser("enrich-all", help="enrich warehouse lines and a landing folder together")
    _inputs(p)
    p.add_argument("--landing", required=True)
    p.add_argument("--result", required=True)
    p = jobs.add_parser("dedupe-table", help="replace a table by its distinct rows")
    p.add_argument("--table", required=True)

    for name, text in [("stream-load", "load files as they land"),
                       ("stream-enrich", "enrich files as they land"),
                       ("stream-daily-sales", "keep per-day, per-market totals of landed rows"),
                       ("stream-landed-per-day", "keep per-landing-day file and line counts")]:
        p = jobs.add_parser(name, help=text)
        p.add_argument("--landing", required=True)
        p.add_argument("--checkpoint", required=True, help="stream checkpoint folder on shared storage")
        p.add_argument("--once", action="store_true", help="process what has landed, then stop")
        p.add_argument("--files-per-batch", type=int, default=streams.FILES_PER_BATCH)
        if name == "stream-load":
            p.add_argument("--orders", required=True)
            p.add_argument("--quarantine", required=True)
        elif name == "stream-enrich":
            _inputs(p, lines=False)
            p.add_argument("--result", required=True)
        else:
            p.add_argument("--target", required=True)
    for p in jobs.choices.values():
        if any(a.dest == "landing" for a in p._actions) and not any(a.dest == "checkpoint" for a in p._actions):
            p.add_argument("--files", default="*", help="pattern of the file names to read, by default all")
            p.add_argument("--crlf", action="store_true", help="lines end in a carriage return and a line feed")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one job; returns a small report for the log."""
    job = args.job
    if job.startswith("enrich-") and job != "enrich-all":
        lines, people, modes = (relation(spark, n) for n in (args.lines, args.people, args.modes))
        if job == "enrich-table":
            enrich_jobs.enrich_to_table(lines, people, modes, args.target)
        elif job == "enrich-merge":
            enrich_jobs.enrich_to_table_rerun_safe(lines, people, modes, args.target)
        elif job == "enrich-by-month":
            enrich_jobs.enrich_to_table_by_month(lines, people, modes, args.target)
        else:
            enrich_jobs.enrich_to_json(lines, people, modes, args.out)
        return {"job": job}
    if job.startswith("refresh-"):
        lines, people, modes = (relation(spark, n) for n in (args.lines, args.people, args.modes))
        if job == "refresh-people":
            refresh.refresh_changed_people(lines, people, relation(spark, args.former_people), modes, args.target)
            return {"job": job}
        updates = relation(spark, args.updates)
        now = refresh.current_modes(modes, updates)
        if not table_exists(spark, args.target):
            refresh.build_enriched(lines, people, now, args.target)
            return {"job": job}
        new = updates if args.since is None else updates.where(F.col("loaded_at") >= F.lit(args.since).cast("timestamp"))
        refresh.refresh_changed_modes(lines, people, now, new, args.target)
        return {"job": job}
    if job == "dedupe-table":
        replace_table(spark.table(args.table).distinct(), args.table)
        return {"job": job}
    if job.startswith("stream-"):
        start = {
            "stream-load": lambda: streams.start_export_load(
                spark, args.landing, args.orders, args.quarantine, args.checkpoint, args.once, args.files_per_batch),
            "stream-enrich": lambda: streams.start_export_enrichment(
                spark, args.landing, relation(spark, args.people), relation(spark, args.modes), args.result,
                args.checkpoint, args.once, args.files_per_batch),
            "stream-daily-sales": lambda: streams.start_daily_sales(
                spark, args.landing, args.target, args.checkpoint, args.once, args.files_per_batch),
            "stream-landed-per-day": lambda: streams.start_landed_lines_per_day(
                spark, args.landing, args.target, args.checkpoint, args.once, args.files_per_batch),
        }[job]
        streams.run_to_end(start())
        return {"job": job}
    if job == "load-new" and table_exists(spark, args.manifest):
        landed = scan_new_landing_lines(spark, args.landing, spark.table(args.manifest), args.files)
    else:
        landed = scan_landing_lines(spark, args.landing, args.files)
    if args.crlf:
        landed = without_carriage_returns(landed)
    if job == "load-replace":
        return {"job": job, **load_jobs.load_replace(landed, args.target)}
    if job == "load-append":
        return {"job": job, **load_jobs.load_append(landed, args.target)}
    if job == "load-quarantine":
        load_jobs.load_with_quarantine(landed, args.orders, args.quarantine, args.report)
        return {"job": job}
    if job == "load-new":
        return {"job": job, "run": load_jobs.load_new_files(landed, args.orders, args.quarantine, args.manifest)}
    if job == "upsert":
        load_jobs.upsert_by_row_id(landed, args.target)
        return {"job": job}
    people, modes = relation(spark, args.people), relation(spark, args.modes)
    if job == "load-and-enrich":
        enrich_jobs.load_and_enrich(landed, people, modes, args.orders, args.quarantine, args.result)
    else:
        enrich_jobs.enrich_all_sources(relation(spark, args.lines), landed, people, modes, args.result)
    return {"job": job}


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = get_session(f"ordermill {args.job}")
    print(json.dumps(run(args, spark), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
