"""Keeping an enriched table up to date when modes or people change.

The target is partitioned by order month and holds each enriched row once.
A refresh takes the inputs as they now stand and what changed in them. It
enriches the affected lines again, and rewrites the months of these lines
with their other rows as they were. Months without an affected line are
neither read nor written.

The affected lines are enriched before the target is touched, so a row that
breaks an enrichment rule leaves the target unchanged. A refresh that was
stopped while it published its months is completed by repeating it. Repeating
a completed one changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import split_parts
from ordermill.operators.enrich import ORDER_ID_PARTS
from ordermill.plans.enrichment import enrich
from ordermill.schemas import ENRICHED_BY_MONTH, ORDER_MONTH
from ordermill.session import shared_dir
from ordermill.sinks.tables import clear_partition, overwrite_partitions, replace_partitions


def build_enriched(lines: DataFrame, people: DataFrame, modes: DataFrame, target: str) -> None:
    """Write the distinct enriched rows to ``target``, partitioned by order month."""
    replace_partitions(_by_month(enrich(lines, people, modes, collapse=False)), target, [ORDER_MONTH], ENRICHED_BY_MONTH)


def current_modes(modes: DataFrame, updates: DataFrame) -> DataFrame:
    """The modes rows that hold after ``updates`` (modes rows with a ``loaded_at``).

    An order's rows of its latest ``loaded_at`` replace all its earlier ones,
    those in ``modes`` included, whatever order the updates arrived in.
    """
    latest_first = Window.partitionBy("Order_ID").orderBy(F.desc("loaded_at"))
    latest = updates.withColumn("_age", F.rank().over(latest_first)).where("_age = 1")
    kept = modes.join(updates.select("Order_ID").distinct(), "Order_ID", "left_anti")
    return kept.select(*modes.columns).unionByName(latest.select(*modes.columns))


def refresh_changed_modes(lines: DataFrame, people: DataFrame, modes: DataFrame, changed: DataFrame, target: str) -> None:
    """Bring ``target`` up to date after the modes rows of the orders in ``changed`` (``Order_ID``) changed.

    ``modes`` holds all rows as they now stand. Enriched rows keep only the
    parts of an order's id, so orders that share these parts ("07" and "7" are
    one number) are enriched again together.
    """
    parts = _order_parts("Order_ID")
    _refresh(lines, people, modes, changed.select(*parts), parts, target)


def refresh_changed_people(lines: DataFrame, people: DataFrame, former: DataFrame, modes: DataFrame, target: str) -> None:
    """Bring ``target`` up to date after the people sheet changed from ``former`` to ``people``.

    Affected are the lines of the regions that gained or lost a person.
    """
    pair = ["string_field_0", "string_field_1"]
    now, before = people.select(*pair), former.select(*pair)
    changed = now.subtract(before).unionByName(before.subtract(now)).select(F.col("string_field_1").alias("Region"))
    _refresh(lines, people, modes, changed.where("Region IS NOT NULL"), [F.col("Region")], target)


def _order_parts(order_id: str) -> list[Column]:
    """The parts of an order's id as the enriched rows hold them."""
    parts = split_parts(order_id, "-")
    kind, year, number = (F.get(parts, i) for i in range(3))
    return [kind.alias(ORDER_ID_PARTS[0]), year.try_cast("long").alias(ORDER_ID_PARTS[1]),
            number.try_cast("long").alias(ORDER_ID_PARTS[2])]


def _month() -> Column:
    return F.date_format("Order_Date", "yyyy-MM")


def _by_month(enriched: DataFrame) -> DataFrame:
    return enriched.distinct().withColumn(ORDER_MONTH, _month())


def _with_keys(rows: DataFrame, keys: DataFrame, how: str, own: list[Column] | None = None) -> DataFrame:
    """Semi or anti join of ``rows`` with ``keys``, NULLs equal; ``own`` are the key's values in ``rows``."""
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns]).distinct()
    values = own or [F.col(c) for c in keys.columns]
    same = [value.eqNullSafe(F.col(f"_key_{c}")) for value, c in zip(values, keys.columns)]
    return rows.join(wanted, reduce(Column.__and__, same), how)


def _in_months(months: list[str | None]) -> Column:
    """Whether a row of the target lies in one of ``months``; Spark reads only these partitions."""
    named = F.col(ORDER_MONTH).isin([m for m in months if m is not None])
    return named | F.col(ORDER_MONTH).isNull() if None in months else named


def _refresh(lines: DataFrame, people: DataFrame, modes: DataFrame, keys: DataFrame, own: list[Column], target: str) -> None:
    """Enrich the lines whose values ``own`` are among ``keys`` again and let them replace the target's rows of these keys."""
    spark = lines.sparkSession
    shared_dir(spark)
    keys = keys.distinct().checkpoint(eager=True)
    affected = _with_keys(lines, keys, "left_semi", own)
    # One row per calendar month, however many lines there are.
    months = [row[0] for row in affected.select(_month()).distinct().collect()]
    if not months:
        return
    their_modes = modes.join(affected.select("Order_ID").distinct(), "Order_ID", "left_semi")
    fresh = _by_month(enrich(affected, people, their_modes, collapse=False)).checkpoint(eager=True)
    kept = _with_keys(spark.table(target).where(_in_months(months)), keys, "left_anti")
    filled = {row[0] for row in fresh.select(ORDER_MONTH).distinct().collect()}
    unsure = [m for m in months if m not in filled]
    if unsure:
        filled |= {row[0] for row in kept.where(_in_months(unsure)).select(ORDER_MONTH).distinct().collect()}
    overwrite_partitions(kept.unionByName(fresh).hint("rebalance", ORDER_MONTH), target)
    for month in months:
        if month not in filled:
            clear_partition(spark, target, ORDER_MONTH, month)
