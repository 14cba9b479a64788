"""The streaming load over hand-made landing files."""

from __future__ import annotations

import pytest

from ordermill.schemas import ORDER_COLUMNS
from ordermill.streaming import exports


def test_load_reads_every_file_name_and_no_file_twice(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "day 1").mkdir(parents=True)
    names = ["day 1/a b.csv", "c[1]*.CSV", "d+%20.csv"]
    tables = [f"{kind}_of_odd_names" for kind in ("orders", "quarantine")]
    for count, name in enumerate(names, 1):
        (root / name).write_text("x,not a row\n\ny\n")  # made up: the first and last lines cannot load
        exports.run_to_end(exports.start_export_load(spark, str(root), *tables, str(tmp_path / "checkpoint")))
        found = spark.read.table(tables[1]).select("export_file", "line_no").collect()
        assert {r["export_file"] for r in found} == set(names[:count])
        assert len(found) == len(set(found))


def test_totals_count_a_repeated_batch_once(spark, tmp_path):
    root, checkpoint = tmp_path / "landing", tmp_path / "checkpoint"
    root.mkdir()
    landed = lambda: exports.run_to_end(exports.start_landed_lines_per_day(spark, str(root), "landed_totals", str(checkpoint)))
    figures = lambda: [sum(c) for c in zip(*(r[1:] for r in spark.table("landed_totals").collect()))]
    for name in ("a.csv", "b.csv", "c.csv", "d.csv"):
        (root / name).write_text(",".join(ORDER_COLUMNS) + "\nx,not a row\n")  # made up: one header, one line that cannot load
    landed()
    assert figures() == [4, 8, 4, 0, 4]
    # A run that stopped before its last batch was committed repeats that batch.
    last = max((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    landed()
    assert figures() == [4, 8, 4, 0, 4]
    spark.sql("DROP TABLE landed_totals__by_batch")
    (root / "e.csv").write_text("x\n")
    with pytest.raises(Exception, match="start with a new checkpoint"):
        landed()
