"""Data-quality reports: what the enrichment and the loads would lose, fail on or double.

Each report is a DataFrame transform over the input relations. Text is
compared exactly unless a report says otherwise, and NULL keys form their own
group where a report groups on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import only_digits, split_parts
from ordermill.operators.relational import distinct_lines
from ordermill.schemas import LINE_KEY_COLUMNS
from ordermill.session import broadcast_if_small


def _id_rules() -> list[tuple[str, Column]]:
    """The rules that a line's Order_ID and Product_ID may break."""
    oid, pid = split_parts("Order_ID", "-"), split_parts("Product_ID", "-")

    def bad_number(parts, i):
        p = F.get(parts, i)
        return (p != F.lit("")) & ~only_digits(p)

    return [
        ("order_id_missing", F.col("Order_ID").isNull()),
        ("order_id_short", F.size(oid) < 3),
        ("order_number_bad", bad_number(oid, 1) | bad_number(oid, 2)),
        ("product_id_missing", F.col("Product_ID").isNull()),
        ("product_id_short", F.size(pid) < 3),
        ("product_number_bad", bad_number(pid, 2)),
    ]


def lines_with_whole_ids(lines: DataFrame) -> DataFrame:
    """The lines whose Order_ID and Product_ID break no rule."""
    return lines.where(~reduce(Column.__or__, (F.coalesce(rule, F.lit(False)) for _, rule in _id_rules())))


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, broken rule) for ids and measures that would fail enrichment."""
    rules = _id_rules() + [
        ("sales_missing", F.col("Sales").isNull()),
        ("profit_missing", F.col("Profit").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return lines.select("Row_ID", "Order_ID", "Product_ID", F.explode(broken).alias("rule"))


def lines_without_person(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Regions no person answers for, with their lines and distinct orders."""
    regions = broadcast_if_small(people.where(F.col("string_field_1").isNotNull())
                                 .select(F.col("string_field_1").alias("_r")).distinct())
    unmatched = lines.join(regions, lines["Region"] == regions["_r"], "left_anti")
    return unmatched.groupBy("Region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("Order_ID").alias("orders"),
    )


def orders_without_modes(lines: DataFrame, modes: DataFrame) -> DataFrame:
    """Non-NULL orders of the lines with no modes row, and their line counts."""
    per_order = lines.where(F.col("Order_ID").isNotNull()).groupBy("Order_ID").agg(F.count(F.lit(1)).alias("lines"))
    return per_order.join(modes.select("Order_ID").distinct(), "Order_ID", "left_anti")


def orphan_mode_orders(modes: DataFrame, *order_sources: DataFrame) -> DataFrame:
    """Modes orders that no order source names, with their modes row counts."""
    per_order = modes.groupBy("Order_ID").agg(F.count(F.lit(1)).alias("mode_rows"))
    for source in order_sources:
        per_order = per_order.join(source.select("Order_ID").distinct(), "Order_ID", "left_anti")
    return per_order


def duplicate_line_groups(lines: DataFrame) -> DataFrame:
    """Lines repeated apart from Row_ID: copies and distinct Row_IDs per group."""
    groups = lines.groupBy(*LINE_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("Row_ID").alias("row_ids"),
    )
    return groups.where(F.col("copies") > 1)


def region_key_mismatches(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Line regions that miss a person only by case or surrounding spaces."""
    sheet = people.where(F.col("string_field_1").isNotNull()).select(F.col("string_field_1").alias("_r")).distinct()
    folded = broadcast_if_small(sheet.select("_r", F.lower(F.trim(F.col("_r"), F.lit(" "))).alias("_fold")))
    exact = broadcast_if_small(sheet)
    per_region = lines.where(F.col("Region").isNotNull()).groupBy("Region").agg(F.count(F.lit(1)).alias("lines"))
    unmatched = per_region.join(exact, per_region["Region"] == exact["_r"], "left_anti")
    near = unmatched.join(folded, F.lower(F.trim(unmatched["Region"], F.lit(" "))) == folded["_fold"], "inner")
    return near.groupBy("Region", "lines").agg(F.min("_r").alias("matched_region")).select("Region", "matched_region", "lines")


def modes_shape_report(modes: DataFrame, concatenated: DataFrame) -> DataFrame:
    """Per modes order: rows, NULL values, token count and repeated values."""
    per_value = modes.where(F.col("ModePriority").isNotNull()).groupBy("Order_ID", "ModePriority").agg(
        F.count(F.lit(1)).alias("_n"))
    repeated = per_value.groupBy("Order_ID").agg(F.max(F.col("_n") > 1).alias("repeated"))
    counts = modes.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("mode_rows"),
        F.count_if(F.col("ModePriority").isNull()).alias("null_values"),
    )
    tokens = concatenated.select("Order_ID", F.coalesce(F.size(split_parts("ModePriority", ",")), F.lit(0)).alias("tokens"))
    out = counts.join(tokens, "Order_ID", "left").join(repeated, "Order_ID", "left")
    return out.select("Order_ID", "mode_rows", "null_values", F.col("tokens").cast("int").alias("tokens"),
                      F.coalesce(F.col("repeated"), F.lit(False)).alias("repeated"))


def people_sheet_issues(people: DataFrame, lines: DataFrame) -> DataFrame:
    """Sheet rows with NULL, unused or shared regions, or repeated."""
    rows = people.groupBy("string_field_0", "string_field_1").agg(F.count(F.lit(1)).alias("copies"))
    used = lines.where(F.col("Region").isNotNull()).select(F.col("Region").alias("_used")).distinct()
    shared = (people.where(F.col("string_field_1").isNotNull())
              .groupBy(F.col("string_field_1").alias("_shared"))
              .agg(F.count_distinct("string_field_0").alias("_people"))
              .where(F.col("_people") > 1).select("_shared"))
    flagged = (rows.join(used, rows["string_field_1"] == used["_used"], "left")
               .join(shared, rows["string_field_1"] == shared["_shared"], "left"))
    region = F.col("string_field_1")
    issues = F.array(
        F.when(region.isNull(), F.lit("null_region")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(region.isNotNull() & F.col("_used").isNull(), F.lit("unused_region")),
        F.when(F.col("_shared").isNotNull(), F.lit("shared_region")),
    )
    return flagged.select(
        "string_field_0", "string_field_1",
        F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"),
        "copies",
    )


def token_conflicts(enriched: DataFrame) -> DataFrame:
    """Counts of enriched lines whose tokens disagree with the line's own values."""
    differs = ~F.col("Sub_Priority").eqNullSafe(F.col("Order_Priority")) | ~F.col("Sub_Mode").eqNullSafe(F.col("Ship_Mode"))
    return (enriched.where(differs)
            .groupBy("Order_Priority", "Sub_Priority", "Ship_Mode", "Sub_Mode")
            .agg(F.count(F.lit(1)).alias("rows")))


def order_year_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose id year is digits and differs from the order date's year."""
    year_part = F.get(split_parts("Order_ID", "-"), 1)
    id_year = F.when(only_digits(year_part), year_part.try_cast("long"))
    out = lines.select("Row_ID", "Order_ID", "Order_Date", id_year.alias("id_year"))
    return out.where(F.col("Order_Date").isNotNull() & F.col("id_year").isNotNull()
                     & (F.col("id_year") != F.year("Order_Date")))


def ship_before_order(lines: DataFrame) -> DataFrame:
    """Lines shipped before they were ordered, with the days between."""
    out = lines.where(F.col("Ship_Date") < F.col("Order_Date"))
    return out.select("Row_ID", "Order_ID", "Order_Date", "Ship_Date",
                      F.datediff("Order_Date", "Ship_Date").cast("int").alias("days_early"))


def reexported_lines(non_header_lines: DataFrame) -> DataFrame:
    """Non-empty line texts found in more than one export file."""
    return (non_header_lines.where(F.col("line") != F.lit(""))
            .groupBy("line")
            .agg(F.count_distinct("export_file").alias("files"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .where(F.col("files") > 1))


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_export_files(loaded: DataFrame, file_landed: DataFrame, min_days: int = 14) -> DataFrame:
    """Files that landed more than ``min_days`` after their newest order date."""
    newest = loaded.where(F.col("Order_Date").isNotNull()).groupBy("export_file").agg(
        F.max("Order_Date").alias("latest_order_date"))
    out = newest.join(file_landed, "export_file", "inner").select(
        "export_file", "landed_at", "latest_order_date",
        F.datediff(utc_date("landed_at"), F.col("latest_order_date")).cast("int").alias("days_late"))
    return out.where(F.col("days_late") > min_days)


def customer_name_variants(lines: DataFrame) -> DataFrame:
    """Customer ids recorded under more than one exact name spelling."""
    names = (lines.where(F.col("Customer_ID").isNotNull() & F.col("Customer_Name").isNotNull())
             .groupBy("Customer_ID", "Customer_Name").agg(F.lit(1).alias("_x")))
    variants = (names.groupBy("Customer_ID")
                .agg(F.sort_array(F.collect_list("Customer_Name")).alias("names"))
                .where(F.size("names") > 1))
    per_id = lines.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("lines"))
    return variants.join(per_id, "Customer_ID", "inner").select("Customer_ID", "names", "lines")


def dedupe_exact_rows(lines: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal)."""
    return lines.distinct()


def collapsed_lines(lines: DataFrame) -> DataFrame:
    """Lines differing only in Row_ID collapsed to one."""
    return distinct_lines(lines)


def quarantine_reasons(errors: DataFrame) -> DataFrame:
    """Quarantined lines per export file, reason and failing column."""
    return errors.groupBy("export_file", "reason", "column").agg(F.count(F.lit(1)).alias("lines"))


def lost_lines_by_cause(lines: DataFrame, people: DataFrame, modes: DataFrame) -> DataFrame:
    """Order lines the enrichment drops, by cause, with their orders and sales.

    ``no_person``: the region meets no person; ``no_modes``: the order has no
    modes row; ``no_person_no_modes``: both. Lines, distinct orders and the
    sum of Sales are given per cause; repeats count.
    """
    regions = broadcast_if_small(people.where(F.col("string_field_1").isNotNull())
                                 .select(F.col("string_field_1").alias("_region")).distinct()
                                 .withColumn("_has_person", F.lit(True)))
    orders = modes.select(F.col("Order_ID").alias("_order")).distinct().withColumn("_has_modes", F.lit(True))
    flagged = (lines.join(regions, lines["Region"] == regions["_region"], "left")
               .join(orders, lines["Order_ID"] == orders["_order"], "left"))
    person = F.col("_has_person").isNotNull()
    moded = F.col("_has_modes").isNotNull()
    cause = (F.when(~person & ~moded, F.lit("no_person_no_modes"))
             .when(~person, F.lit("no_person"))
             .when(~moded, F.lit("no_modes")))
    return (flagged.where(cause.isNotNull()).groupBy(cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Order_ID").alias("orders"),
                 F.sum("Sales").alias("sales")))


def audit_table(table: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct rows on which ``table`` and the ``current`` rows disagree, with an ``issue`` and the copies ``found``.

    ``missing`` rows are current but not in the table, ``repeated`` ones are
    current and in it more than once, ``stale`` ones are in it but not
    current. Rows are the same if all columns of ``current`` are, NULLs being
    equal. Both sides are counted in one aggregation, which combines copies
    before its shuffle, so repeated rows are never paired.
    """
    columns = current.columns
    marked = current.select(*columns, F.lit(1).alias("_current"), F.lit(0).alias("_found")).unionByName(
        table.select(*columns, F.lit(0).alias("_current"), F.lit(1).alias("_found")))
    counted = marked.groupBy(*columns).agg(F.max("_current").alias("_current"), F.sum("_found").alias("found"))
    issue = (F.when(F.col("_current") == 0, "stale").when(F.col("found") == 0, "missing").when(F.col("found") > 1, "repeated"))
    return counted.withColumn("issue", issue).where("issue IS NOT NULL").select(*columns, "issue", "found")
