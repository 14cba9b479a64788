"""Refreshes of an enriched table against the enrichment of all inputs as they then stand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.refresh import build_enriched, current_modes, refresh_changed_modes, refresh_changed_people
from ordermill.plans.enrichment import enrich
from ordermill.schemas import ENRICHED_COLUMNS, MODES, ORDER_LINES, PEOPLE
from ordermill.session import unique_table_name
from test_enrichment_cases import line

UPDATES = "Order_ID string, ModePriority string, seq int, loaded_at timestamp"


def day(n):
    return dt.datetime(2014, 5, n)


@pytest.fixture(scope="module")
def inputs(spark):
    """Orders made up for the test: shared id parts, lines without a date, regions of one line, orders without modes."""
    lines = [
        line(1, "CA-2014-7", "West", "FUR-BO-1", 10.0, 1.0),
        line(2, "CA-2014-07", "West", "FUR-BO-1", 10.0, 1.0),
        line(3, "CA-2014-7-x", "East", "FUR-BO-2", 20.0, 1.0),
        line(4, "US-2015-8", "East", "TEC-PH-3", 30.0, 2.0),
        line(5, "US-2015-9", "North", "TEC-PH-3", 30.0, 2.0),
        line(6, "MX-2013-5", "East", "TEC-PH-4", None, 2.0),
        line(7, None, "East", "TEC-PH-4", 1.0, 2.0),
    ]
    frame = spark.createDataFrame(lines, ORDER_LINES).withColumn(
        "Order_Date", F.expr("CASE Row_ID WHEN 4 THEN DATE'2015-01-31' WHEN 5 THEN NULL ELSE Order_Date END"))
    people = spark.createDataFrame([("Ann", "West"), ("Bo", "East"), ("Cy", "East"), ("Di", "North"), ("Ed", None)], PEOPLE)
    modes = spark.createDataFrame([(o, "High,Ground", 1) for o in ("CA-2014-7", "CA-2014-07", "US-2015-9")], MODES)
    return frame, people, modes


def rows(df):
    return Counter(tuple(r) for r in df.select(*ENRICHED_COLUMNS).collect())


def started(inputs):
    target = unique_table_name("refreshed")
    build_enriched(*inputs, target)
    return target


def test_updates_in_any_order_end_as_a_full_run(spark, inputs):
    lines, people, modes = inputs
    batches = [[("CA-2014-7", "Low", 1, day(1)), ("CA-2014-7", "Air", 2, day(1)), ("US-2015-8", "Low,Air", 1, day(1))],
               [("CA-2014-7", "Medium,Rail", 1, day(2))],
               [("CA-2014-7-x", "High,Air", 1, day(3)), ("US-2015-8", "High,Rail", 1, day(3))]]
    everything = spark.createDataFrame(sum(batches, []), UPDATES)
    wanted = rows(enrich(lines, people, current_modes(modes, everything)).distinct())
    target, arrived = started(inputs), []
    for batch in [batches[2], batches[0], batches[1], batches[2]]:
        arrived += [row for row in batch if row not in arrived]
        now = current_modes(modes, spark.createDataFrame(arrived, UPDATES))
        refresh_changed_modes(lines, people, now, spark.createDataFrame(batch, UPDATES), target)
        assert rows(spark.table(target)) == rows(enrich(lines, people, now).distinct())
    assert rows(spark.table(target)) == wanted


def test_a_failing_row_leaves_the_target_unchanged(spark, inputs):
    lines, people, modes = inputs
    target = started(inputs)
    before = rows(spark.table(target))
    update = spark.createDataFrame([("MX-2013-5", "Low,Air", 1, day(1)), ("US-2015-9", "Low,Air", 1, day(1))], UPDATES)
    with pytest.raises(Exception, match="Sales is NULL"):
        refresh_changed_modes(lines, people, current_modes(modes, update), update, target)
    assert rows(spark.table(target)) == before


def test_people_come_go_and_leave_months_empty(spark, inputs):
    lines, people, modes = inputs
    target = started(inputs)
    sheets = [[("Ann", "West"), ("Successor", "North")], [("Ann", "West"), ("Ann", "West")], [("Flo", "North")]]
    former = people
    for sheet in sheets:
        now = spark.createDataFrame(sheet, PEOPLE)
        refresh_changed_people(lines, now, former, modes, target)
        assert rows(spark.table(target)) == rows(enrich(lines, now, modes).distinct())
        former = now


def test_months_without_changes_keep_their_files(spark, inputs):
    lines, people, modes = inputs
    target = started(inputs)
    files = lambda: {r[0] for r in spark.table(target).where("order_month IS NOT NULL").select(F.input_file_name()).collect()}
    before = files()
    update = spark.createDataFrame([("US-2015-9", "Low,Air", 1, day(1))], UPDATES)
    refresh_changed_modes(lines, people, current_modes(modes, update), update, target)
    assert files() == before and spark.table(target).where("Sub_Mode = 'Air'").count() == 1
