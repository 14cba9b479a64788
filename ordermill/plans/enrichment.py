"""The enrichment: who answers for each order line, how it ships, cost and margin.

Plan: keep the lines of regions that someone answers for, attach the order's
first two mode/priority tokens by a shuffle join on ``Order_ID``, collapse
lines that differ only in Row_ID where that join has put them, attach the
region's people by a broadcast of the small, size-checked sheet, check every
surviving row, then split ids and derive the 32-bit measures.

The tokens are one row per order, so the many-to-many join of lines with
modes is never built.
The tokens are those of the order's own values ordered by (seq, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.guards import apply_guard, guarded
from ordermill.operators.enrich import (
    ORDER_ID_PARTS,
    PRODUCT_ID_PARTS,
    enrich_rows,
    id_rules,
    measure_rules,
    split_column,
)
from ordermill.operators.enrich import derive_cost_margin as add_measures
from ordermill.operators import relational as rel
from ordermill.schemas import LINE_KEY_COLUMNS, ORDER_MONTH
from ordermill.session import broadcast_if_small
from ordermill.sources.tables import read_modes, read_order_lines, read_people


def join_collapsed(collapsed: DataFrame, people: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collapsed lines with their person and their order's tokens (unchecked).

    ``tokens`` is ``order_tokens`` of the modes, one row per order.
    """
    sheet = broadcast_if_small(rel.region_people(people))
    return with_people(collapsed, sheet).join(tokens, "Order_ID", "inner")


def lines_with_tokens(lines: DataFrame, sheet: DataFrame, modes: DataFrame, collapse: bool = True) -> DataFrame:
    """Distinct lines, or all of them, that a person of ``sheet`` answers for, with their order's tokens.

    Lines are collapsed after the join, which has brought those of an order
    together, so each line is shuffled once.
    """
    own = lines.select(*LINE_KEY_COLUMNS)
    answered = own.join(sheet, own["Region"] == sheet["_person_region"], "left_semi")
    joined = answered.join(rel.order_tokens(modes), "Order_ID", "inner")
    return joined.distinct() if collapse else joined


def with_people(lines: DataFrame, sheet: DataFrame) -> DataFrame:
    """Each line once per person of ``sheet`` who answers for its region."""
    return lines.join(sheet, lines["Region"] == sheet["_person_region"], "inner").drop("_person_region")


def joined_for_enrichment(lines: DataFrame, people: DataFrame, modes: DataFrame, collapse: bool = True) -> DataFrame:
    """Distinct lines, or all of them, with their person and their order's tokens (unchecked)."""
    sheet = broadcast_if_small(rel.region_people(people))
    return with_people(lines_with_tokens(lines, sheet, modes, collapse), sheet)


def enrich(lines: DataFrame, people: DataFrame, modes: DataFrame, typed: bool = True, collapse: bool = True) -> DataFrame:
    """The 32 enriched columns; number parts typed, or kept as text for JSON.

    Callers that group equal enriched rows themselves set ``collapse`` to
    false: repeated lines then stay.
    """
    return enrich_rows(joined_for_enrichment(lines, people, modes, collapse), typed=typed)


def enrich_by_month(lines: DataFrame, people: DataFrame, modes: DataFrame) -> DataFrame:
    """The enriched rows with their order month, those of a month together in a few tasks.

    The lines are brought together before they get their people and the
    derived columns, so the shuffle carries fewer and shorter rows.
    """
    month = F.date_format("Order_Date", "yyyy-MM")
    sheet = broadcast_if_small(rel.region_people(people))
    own = lines_with_tokens(lines, sheet, modes).withColumn(ORDER_MONTH, month).hint("rebalance", ORDER_MONTH)
    return enrich_rows(with_people(own.drop(ORDER_MONTH), sheet)).withColumn(ORDER_MONTH, month)


def enrich_collapsed(collapsed: DataFrame, people: DataFrame, tokens: DataFrame, typed: bool = True) -> DataFrame:
    """The enrichment of lines already collapsed to their 23 columns.

    For callers that collapse lines themselves (a stream's de-duplication)
    and compute the order tokens once.
    """
    return enrich_rows(join_collapsed(collapsed, people, tokens), typed=typed)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_order_lines(spark, folder), read_people(spark, folder), read_modes(spark, folder)


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment of the folder's tables, as typed rows (no sink)."""
    return enrich(*_inputs(spark, folder))


def join_region_people(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line paired with each person answering for its region."""
    lines, people, _ = _inputs(spark, folder)
    return rel.join_region_people(lines, people)


def join_order_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Region-matched lines paired with every modes row of their order."""
    lines, people, modes = _inputs(spark, folder)
    return rel.join_order_modes(rel.join_region_people(lines, people), modes)


def distinct_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Region-matched lines collapsed per (23 line columns, person)."""
    lines, people, _ = _inputs(spark, folder)
    return rel.distinct_order_lines(lines, people)


def concat_modes_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's mode and priority values as one comma-joined string."""
    return rel.concat_modes_per_order(read_modes(spark, folder))


def enrichment_source_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines joined to people and modes and grouped, with concatenated tokens."""
    return rel.enrichment_source(*_inputs(spark, folder))


def _surviving_keys(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Distinct values of ``column`` among lines that meet a person and a modes row."""
    lines, people, modes = _inputs(spark, folder)
    collapsed = lines.select(column, "Region", "Order_ID").distinct()
    sheet = broadcast_if_small(rel.region_people(people).select("_person_region").distinct())
    matched = collapsed.join(sheet, collapsed["Region"] == sheet["_person_region"], "left_semi")
    orders = modes.select("Order_ID").distinct()
    return matched.join(orders, "Order_ID", "left_semi").select(column).distinct()


def _checked_parts(ids: DataFrame, column: str, names: list[str], rules) -> DataFrame:
    """Split ids into named parts; every part column carries the id checks."""
    split = split_column(ids, column, "-", names, drop=False)
    return split.select(column, *[guarded(F.col(n), rules).alias(n) for n in names])


def split_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Order type, year and number of each enriched order id, as text."""
    ids = _surviving_keys(spark, folder, "Order_ID")
    return _checked_parts(ids, "Order_ID", ORDER_ID_PARTS, id_rules("Order_ID", [], typed=False))


def split_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Category code, sub-category code and number of each enriched product id."""
    ids = _surviving_keys(spark, folder, "Product_ID")
    rules = id_rules("Product_ID", [], typed=False) + [("Product_ID is empty", F.col("Product_ID") == F.lit(""), F.col("Product_ID"))]
    return _checked_parts(ids, "Product_ID", PRODUCT_ID_PARTS, rules)


def split_mode_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Priority (token 1) and ship mode (token 2) of each order's tokens."""
    tokens = rel.split_tokens(rel.concat_modes_per_order(read_modes(spark, folder)))
    checked = apply_guard(tokens, [
        ("ModePriority is NULL", F.col("ModePriority").isNull(), F.col("Order_ID")),
        ("ModePriority has fewer than two tokens", F.col("tokens") < 2, F.col("ModePriority")),
    ])
    return checked.select("Order_ID", "Sub_Priority", "Sub_Mode")


def derive_cost_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and margin of every enrichment source row, in 32-bit floats."""
    source = rel.enrichment_source(*_inputs(spark, folder)).drop("ModePriority")
    rules = measure_rules()
    measured = add_measures(source)
    return measured.select(*LINE_KEY_COLUMNS, "People", guarded(F.col("Cost"), rules).alias("Cost"),
                           guarded(F.col("Margin"), rules).alias("Margin"))
