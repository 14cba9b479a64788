"""Properties: the split matches a plain Python model; results ignore partitioning and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.text import split_parts
from ordermill.jobs.enrich import enrich_to_json, reload_enriched_json
from ordermill.plans.enrichment import enrich
from ordermill.session import scratch_path
from ordermill.sources.tables import read_modes, read_order_lines, read_people


def model_split(text: str, delimiter: str) -> list[str]:
    """Split on every delimiter, then drop trailing empty parts; '' stays ['']."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab-,. é\t", max_size=12), min_size=1, max_size=20))
def test_split_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.p for r in df.select(split_parts("v", ",").alias("p")).collect()]
    assert got == [model_split(t, ",") for t in texts]
    got_dash = [r.p for r in df.select(split_parts("v", "-").alias("p")).collect()]
    assert got_dash == [model_split(t, "-") for t in texts]


def test_enrichment_ignores_partitioning_and_repeated_lines(spark, sf0001):
    lines, people, modes = read_order_lines(spark, sf0001), read_people(spark, sf0001), read_modes(spark, sf0001)
    base = enrich(lines, people, modes)
    spread = enrich(lines.repartition(7, "Customer_ID"), people.repartition(3), modes.repartition(5))
    doubled = enrich(lines.unionByName(lines.withColumn("Row_ID", F.col("Row_ID") + 1)), people.unionByName(people), modes)
    for other in (spread, doubled):
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_json_reload_equals_table_rows(spark, sf0001):
    lines, people, modes = read_order_lines(spark, sf0001), read_people(spark, sf0001), read_modes(spark, sf0001)
    folder = scratch_path(spark, "enriched_json")
    enrich_to_json(lines, people, modes, folder)
    table = enrich(lines, people, modes)
    reloaded = reload_enriched_json(spark, folder)
    assert table.exceptAll(reloaded).count() == 0 and reloaded.exceptAll(table).count() == 0
