"""Per-row enrichment steps: id splits, token split, cost and margin.

Each step is a ``DataFrame -> DataFrame`` transform built from JVM-side
expressions, so the whole chain fuses into the surrounding code-generated
stage. Rules that the enrichment enforces (a surviving row must have full
ids, two tokens and both measures) are failure guards: one broken row fails
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.guards import apply_guard
from ordermill.functions.measures import cost, margin
from ordermill.functions.text import only_digits, split_parts
from ordermill.schemas import ENRICHED, ENRICHED_COLUMNS, NUMBER_PARTS

ORDER_ID_PARTS = ["OrderType", "OrderYear", "OrderNumber"]
PRODUCT_ID_PARTS = ["CategoryID", "SubCategoryID", "ProductNumber"]


def split_column(df: DataFrame, source: str, delimiter: str, names: list[str], drop: bool = True) -> DataFrame:
    """Add the first ``len(names)`` parts of ``source`` as text columns.

    Parts come from a split that drops trailing empty parts; later parts are
    ignored and missing ones are NULL. The source column is dropped unless
    ``drop`` is false.
    """
    parts = split_parts(source, delimiter)
    out = df.withColumns({name: F.get(parts, i) for i, name in enumerate(names)})
    return out.drop(source) if drop else out


def id_rules(source: str, number_indexes: list[int], typed: bool) -> list[tuple[str, Column, Column]]:
    """Failure rules for a '-'-separated id with three parts.

    NULL or fewer than three parts always fails; with ``typed``, a non-empty
    number part that is not all digits (or does not fit a long) fails too.
    """
    value = F.col(source)
    parts = split_parts(source, "-")
    rules = [
        (f"{source} is NULL", value.isNull(), value),
        (f"{source} has fewer than three parts", F.size(parts) < 3, value),
    ]
    if typed:
        for i in number_indexes:
            p = F.get(parts, i)
            bad = (p != F.lit("")) & ~(only_digits(p) & p.try_cast("long").isNotNull())
            rules.append((f"{source} part {i + 1} is not a number", bad, value))
    return rules


def measure_rules() -> list[tuple[str, Column, Column]]:
    return [
        ("Sales is NULL", F.col("Sales").isNull(), F.col("Sales")),
        ("Profit is NULL", F.col("Profit").isNull(), F.col("Profit")),
    ]


def token_rules(two_tokens: str = "two_tokens", shown: str = "Order_ID") -> list[tuple[str, Column, Column]]:
    return [("ModePriority has fewer than two tokens", ~F.col(two_tokens), F.col(shown))]


def split_order_id(df: DataFrame, drop: bool = True) -> DataFrame:
    """Order_ID -> OrderType, OrderYear, OrderNumber (text, zeros kept)."""
    return split_column(df, "Order_ID", "-", ORDER_ID_PARTS, drop)


def split_product_id(df: DataFrame, drop: bool = True) -> DataFrame:
    """Product_ID -> CategoryID, SubCategoryID, ProductNumber (text, zeros kept)."""
    return split_column(df, "Product_ID", "-", PRODUCT_ID_PARTS, drop)


def split_mode_priority(df: DataFrame, drop: bool = True) -> DataFrame:
    """ModePriority -> Sub_Priority (token 1), Sub_Mode (token 2)."""
    return split_column(df, "ModePriority", ",", ["Sub_Priority", "Sub_Mode"], drop)


def derive_cost_margin(df: DataFrame) -> DataFrame:
    """Add Cost = Sales + Profit and Margin = Profit / Sales, in 32-bit floats."""
    return df.withColumns({"Cost": cost(F.col("Sales"), F.col("Profit")),
                           "Margin": margin(F.col("Sales"), F.col("Profit"))})


def number_part(name: str) -> Column:
    """A text id part as a long: '' is NULL (guards reject other non-numbers)."""
    c = F.col(name)
    return F.when(c != F.lit(""), c.try_cast("long"))


def enrich_rows(joined: DataFrame, typed: bool = True) -> DataFrame:
    """Finish the enrichment of joined, de-duplicated rows.

    ``joined`` holds the 23 line columns, ``People``, and the order's
    ``Sub_Priority``, ``Sub_Mode`` and ``two_tokens``. The result has the 32
    enriched columns: typed number parts with ``typed``, else the parts as
    text. Every row is checked first, so a bad surviving row fails the job.
    """
    rules = (
        id_rules("Order_ID", [1, 2], typed)
        + id_rules("Product_ID", [2], typed)
        + token_rules()
        + measure_rules()
    )
    checked = apply_guard(joined, rules)
    out = apply_steps(checked, split_order_id, split_product_id, derive_cost_margin)
    if typed:
        out = out.withColumns({name: number_part(name) for name in NUMBER_PARTS})
        return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED.fields])
    return out.select(*ENRICHED_COLUMNS)


def apply_steps(df: DataFrame, *steps) -> DataFrame:
    """Apply ``DataFrame -> DataFrame`` steps in sequence."""
    for step in steps:
        df = df.transform(step)
    return df


def edit_fields(df: DataFrame, set_columns: dict[str, Column] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Add or overwrite some columns and remove others; the rest pass through."""
    out = df.withColumns(set_columns or {})
    return out.drop(*(drop or []))
