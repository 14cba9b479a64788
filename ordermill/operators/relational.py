"""Joins, de-duplication and concatenation over order lines, people and modes.

The people sheet is a small lookup and is broadcast after a row-count check;
``modes`` grows with the orders and always joins by shuffle on ``Order_ID``
(adaptive execution may still broadcast it when small at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import has_text, split_parts
from ordermill.schemas import LINE_KEY_COLUMNS, ORDER_COLUMNS
from ordermill.session import broadcast_if_small


def join_region_people(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Attach every person responsible for a line's region.

    Inner equi-join on ``Region = string_field_1``, exact text. Repeats on
    either side multiply; NULL or unmatched regions yield nothing.
    """
    sheet = broadcast_if_small(people.select("string_field_0", "string_field_1"))
    joined = lines.join(sheet, lines["Region"] == sheet["string_field_1"], "inner")
    return joined.select(*[lines[c] for c in lines.columns], sheet["string_field_0"], sheet["string_field_1"])


def join_order_modes(region_lines: DataFrame, modes: DataFrame) -> DataFrame:
    """Many-to-many join of region-matched lines to their order's modes rows."""
    m = modes.select(F.col("Order_ID").alias("_mode_order"), "ModePriority", "seq")
    joined = region_lines.join(m, region_lines["Order_ID"] == m["_mode_order"], "inner")
    return joined.drop("_mode_order")


def region_people(people: DataFrame) -> DataFrame:
    """Distinct (People, Region) pairs of the sheet with a non-NULL region."""
    return (
        people.where(F.col("string_field_1").isNotNull())
        .select(F.col("string_field_0").alias("People"), F.col("string_field_1").alias("_person_region"))
        .distinct()
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines differing only in Row_ID collapsed to one row (NULLs equal).

    The aggregation runs partially before its shuffle, so exact copies of a
    line, however many, are merged on the map side.
    """
    return lines.select(*LINE_KEY_COLUMNS).distinct()


def distinct_order_lines(lines: DataFrame, people: DataFrame) -> DataFrame:
    """One row per distinct (23 line columns, responsible person).

    Collapsing lines before the people join gives the same rows as collapsing
    after it, without multiplying duplicates first.
    """
    collapsed = distinct_lines(lines)
    sheet = broadcast_if_small(region_people(people))
    joined = collapsed.join(sheet, collapsed["Region"] == sheet["_person_region"], "inner")
    return joined.select(*LINE_KEY_COLUMNS, "People")


def ordered_concat(value: str, delimiter: str, *order: str) -> Column:
    """Non-NULL values joined by ``delimiter`` in the given order; NULL if none."""
    keys = ", ".join(f"`{c}`" for c in order)
    return F.expr(f"listagg(`{value}`, '{delimiter}') WITHIN GROUP (ORDER BY {keys})")


def concat_modes_per_order(modes: DataFrame) -> DataFrame:
    """Each order's non-NULL ModePriority values joined by commas.

    Ordered by ``seq`` then by text (code-point order); repeats kept, nothing
    trimmed; NULL when all of an order's values are NULL.
    """
    return modes.groupBy("Order_ID").agg(ordered_concat("ModePriority", ",", "seq", "ModePriority").alias("ModePriority"))


def order_tokens(modes: DataFrame) -> DataFrame:
    """Per order of ``modes``: the first two comma tokens of its concatenation.

    Gives ``Order_ID``, ``Sub_Priority``, ``Sub_Mode`` and ``two_tokens``
    (whether the concatenation has at least two tokens once trailing empty
    ones are dropped), without building the concatenation. Only the two
    smallest values by (seq, text) matter for the tokens; a row-number limit
    keeps at most two rows per order on each side of the shuffle, so an order
    with a huge number of rows costs no more than any other. Whether a second
    token exists also depends on whether any later value holds text, which a
    plain count answers.
    """
    values = modes.where(F.col("ModePriority").isNotNull())
    by_order = Window.partitionBy("Order_ID").orderBy("seq", "ModePriority")
    first_two = (
        values.select("Order_ID", "ModePriority", F.row_number().over(by_order).alias("_rn"))
        .where(F.col("_rn") <= 2)
        .groupBy("Order_ID")
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.col("ModePriority"))).alias("_v1"),
            F.max(F.when(F.col("_rn") == 2, F.col("ModePriority"))).alias("_v2"),
        )
    )
    counts = modes.groupBy("Order_ID").agg(
        F.count_if(has_text("ModePriority", ",")).alias("_with_text"),
    )
    summary = counts.join(first_two, "Order_ID", "left")
    head = F.split(F.concat_ws(",", "_v1", "_v2"), ",", -1)
    v1_trimmed = F.rtrim(F.col("_v1"), F.lit(","))
    later_text = F.col("_with_text") - F.when(has_text("_v1", ","), 1).otherwise(0)
    two = F.coalesce(v1_trimmed.contains(",") | (later_text > 0), F.lit(False))
    return summary.select(
        "Order_ID",
        F.when(F.col("_v1").isNotNull(), F.get(head, 0)).alias("Sub_Priority"),
        F.when(F.col("_v1").isNotNull(), F.get(head, 1)).alias("Sub_Mode"),
        two.alias("two_tokens"),
    )


def split_tokens(concatenated: DataFrame) -> DataFrame:
    """Tokens 1 and 2 of each concatenated ModePriority, with the token count."""
    parts = split_parts("ModePriority", ",")
    return concatenated.select(
        "Order_ID",
        "ModePriority",
        F.get(parts, 0).alias("Sub_Priority"),
        F.get(parts, 1).alias("Sub_Mode"),
        F.coalesce(F.size(parts), F.lit(0)).alias("tokens"),
    )


def enrichment_source(lines: DataFrame, people: DataFrame, modes: DataFrame) -> DataFrame:
    """Lines joined to people and modes, grouped on the 23 line columns and the person.

    ModePriority concatenates the group's values once per joined row: each of
    the order's values (ordered by seq, then text) appears once per
    (order line, people row) pair of the group. The pair count is computed by
    counting instead of by joining, so no many-to-many rows are produced.
    """
    line_groups = lines.groupBy(*LINE_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_line_rows"))
    sheet = broadcast_if_small(
        people.where(F.col("string_field_1").isNotNull())
        .groupBy("string_field_0", "string_field_1")
        .agg(F.count(F.lit(1)).alias("_people_rows"))
    )
    per_order = modes.groupBy("Order_ID").agg(
        F.expr(
            "array_sort(collect_list(named_struct('seq', seq, 'v', ModePriority)))"
        ).alias("_values")
    )
    with_people = line_groups.join(sheet, line_groups["Region"] == sheet["string_field_1"], "inner")
    joined = with_people.join(per_order, "Order_ID", "inner")
    times = F.col("_line_rows") * F.col("_people_rows")
    repeated = F.flatten(
        F.transform(
            F.filter("_values", lambda s: s["v"].isNotNull()),
            lambda s: F.array_repeat(s["v"], times.cast("int")),
        )
    )
    concatenated = F.when(F.size(repeated) > 0, F.array_join(repeated, ","))
    return joined.select(
        *LINE_KEY_COLUMNS,
        F.col("string_field_0").alias("People"),
        concatenated.alias("ModePriority"),
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """All rows of every input, matched by column name, repeats kept."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_order_sources(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Warehouse lines plus loaded export rows, in order_lines' columns."""
    return union_sources(lines.select(*ORDER_COLUMNS), loaded.select(*ORDER_COLUMNS))
