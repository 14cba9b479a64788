"""Record formats: raw CSV lines to columns, and rows to and from JSON text.

The export dialect is a bare comma split: quotes are data, nothing is
trimmed, trailing empty fields are dropped, a short line leaves its last
columns NULL, and a line of more than 24 fields cannot load. Spark's CSV
reader differs on every one of these points, so lines are split with
string expressions instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.guards import apply_guard, guarded
from ordermill.functions.parse import convert, day_first_date, first_failure
from ordermill.functions.text import split_parts
from ordermill.schemas import CSV_HEADER, ORDER_COLUMNS, ORDER_LINES, all_text
from ordermill.sources.landing import fields_with_header

FIELDS = "_fields"
VALUES = "_values"


def is_header(line: Column | str, header: str = CSV_HEADER) -> Column:
    """True for a line that contains the header text anywhere (case-sensitive)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.contains(header)


def filter_header_lines(lines: DataFrame, column: str = "line", header: str = CSV_HEADER) -> DataFrame:
    """Drop every line containing the exact header text; empty lines stay."""
    return lines.where(~is_header(column, header))


def with_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the comma split of each line (trailing empty fields dropped).

    The split is produced by a one-element ``explode``. A filter on columns
    derived from it then stays above the split instead of being pushed
    below it with the split copied into every field check, so each line is
    split once.
    """
    return lines.select("*", F.explode(F.array(split_parts(column, ","))).alias(FIELDS))


def fixed_columns(names: list[str]) -> list[Column]:
    """Field i of the split as column ``names[i]`` (NULL when missing)."""
    return [F.get(F.col(FIELDS), i).alias(name) for i, name in enumerate(names)]


def too_many_fields(names: list[str]) -> Column:
    return F.size(F.col(FIELDS)) > F.lit(len(names))


def split_csv_fixed_columns(lines: DataFrame, names: list[str] = ORDER_COLUMNS, column: str = "line",
                            keep: list[str] | None = None) -> DataFrame:
    """Turn lines into text columns named by position; too many fields fail the job.

    ``keep`` names input columns carried along (for example the file and line
    number); the line itself is dropped.
    """
    keep = keep or []
    split = with_fields(lines, column)
    checked = apply_guard(split, [(f"line has more than {len(names)} fields", too_many_fields(names), F.col(column))])
    return checked.select(*keep, *fixed_columns(names))


def with_values(split: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the typed values of the split fields, those of ``schema``'s columns that are not text.

    Like the split, they come from a one-element ``explode``: each field is
    converted once per line, however often later columns and filters use it.
    """
    values = [convert(F.get(F.col(FIELDS), i), f.dataType)[0].alias(f.name)
              for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
    return split.select("*", F.explode(F.array(F.struct(F.lit(True).alias("_"), *values))).alias(VALUES))


def typed_fields(schema: T.StructType) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` from the fields and values of ``with_values``, and the failing column name.

    The second value names the first non-text column whose field is neither
    empty nor an exact value of its type, or is NULL when all convert.
    """
    values, checks = [], []
    for i, f in enumerate(schema.fields):
        text = F.get(F.col(FIELDS), i)
        if isinstance(f.dataType, T.StringType):
            values.append(text.alias(f.name))
            continue
        value = F.col(VALUES).getField(f.name)
        values.append(value.alias(f.name))
        checks.append((f.name, value.isNotNull() | (text == F.lit(""))))  # NULL, so no failure, without a field
    return values, first_failure(checks)


def classify_export_lines(lines: DataFrame, schema: T.StructType = ORDER_LINES, column: str = "line",
                          header: str = CSV_HEADER) -> DataFrame:
    """Classify every line and parse the ones that are not headers.

    Keeps the input columns and adds ``_reason``: ``header``,
    ``too_many_fields``, ``bad_value``, or NULL for a line that loads;
    ``_column``, the first unconvertible column of a ``bad_value`` line; and
    the typed columns of ``schema``.
    """
    names = schema.fieldNames()
    split = with_values(with_fields(lines, column), schema)
    values, failing = typed_fields(schema)
    header_line = is_header(column, header)
    reason = (
        F.when(header_line, F.lit("header"))
        .when(too_many_fields(names), F.lit("too_many_fields"))
        .when(failing.isNotNull(), F.lit("bad_value"))
    )
    column_name = F.when(~header_line & ~too_many_fields(names), failing)
    return split.select(*lines.columns, reason.alias("_reason"), column_name.alias("_column"), *values)


def parse_export_lines(lines: DataFrame, schema: T.StructType = ORDER_LINES, column: str = "line",
                       header: str = CSV_HEADER) -> DataFrame:
    """``classify_export_lines`` without the header lines."""
    return classify_export_lines(filter_header_lines(lines, column, header), schema, column, header)


def load_rows(parsed: DataFrame, keep: list[str] | None = None, schema: T.StructType = ORDER_LINES) -> DataFrame:
    """The lines of ``parse_export_lines`` that load, as typed rows."""
    return parsed.where(F.col("_reason").isNull()).select(*schema.fieldNames(), *(keep or []))


def quarantined_lines(parsed: DataFrame, keep: list[str], column: str = "line") -> DataFrame:
    """The lines that cannot load, with the reason and the failing column."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        *keep, column, F.col("_reason").alias("reason"), F.col("_column").alias("column"))


def classify_by_header(lines: DataFrame, schema: T.StructType = ORDER_LINES) -> DataFrame:
    """Every line after its file's header, its fields taken by the header's names.

    Has export_file, line_no, line, ``_reason`` (``unknown_column`` for every
    line of a file whose header has a name that ``schema`` lacks,
    ``too_many_fields``, ``bad_value``, or NULL), ``_column`` (the unknown or
    unconvertible one) and the typed columns of ``schema``.
    """
    unknown = F.array_except("names", F.array(*map(F.lit, schema.fieldNames())))
    split = with_values(fields_with_header(lines, schema.fieldNames()).withColumnRenamed("fields", FIELDS), schema)
    values, failing = typed_fields(schema)
    too_long = F.col("count") > F.size("names")
    reason = (F.when(F.size(unknown) > 0, "unknown_column").when(too_long, "too_many_fields")
              .when(failing.isNotNull(), "bad_value"))
    column = F.when(F.size(unknown) > 0, F.get(unknown, 0)).when(~too_long, failing)
    return split.select("export_file", "line_no", "line", reason.alias("_reason"), column.alias("_column"), *values)


# Fields before and after the one that may hold commas, in an export line.
_BEFORE_NAME = ORDER_COLUMNS.index("Product_Name")
_AFTER_NAME = len(ORDER_COLUMNS) - _BEFORE_NAME - 1


def repair_lines(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines read once more, by rules that allow the common faults of an export.

    A product name within double quotes may hold commas, and dates may be
    day first (``d/M/yyyy``). Nothing is guessed: a line with any other fault
    keeps it. Has export_file, line_no, ``_repaired`` and the typed order
    columns; quotes and spaces stay as they are.
    """
    fields, count = F.col(FIELDS), F.size(FIELDS)
    name = F.array_join(F.slice(fields, _BEFORE_NAME + 1, F.greatest(count - _BEFORE_NAME - _AFTER_NAME, F.lit(0))), ",")
    long = count > len(ORDER_COLUMNS)
    joined = F.concat(F.slice(fields, 1, _BEFORE_NAME), F.array(name), F.slice(fields, F.greatest(count - _AFTER_NAME + 1, F.lit(1)), _AFTER_NAME))
    quoted = name.startswith('"') & name.endswith('"')
    once = with_fields(quarantined).select(
        "export_file", "line_no", (~long | quoted).alias("_quoted"), F.explode(F.array(F.when(long, joined).otherwise(fields))).alias(FIELDS))
    values, checks = [], []
    for i, field in enumerate(ORDER_LINES.fields):
        text = F.get(FIELDS, i)
        value, ok = convert(text, field.dataType)
        if isinstance(field.dataType, T.DateType):
            value = F.coalesce(value, day_first_date(text))
            ok = ok | value.isNotNull()
        values.append(value.alias(field.name))
        checks.append(ok)
    return once.select("export_file", "line_no", reduce(Column.__and__, checks, F.col("_quoted")).alias("_repaired"), *values)


def load_or_fail(parsed: DataFrame, keep: list[str] | None = None, schema: T.StructType = ORDER_LINES,
                 column: str = "line") -> DataFrame:
    """Typed rows of every parsed line; any line that cannot load fails the job."""
    checked = apply_guard(parsed, [
        ("line has too many fields", F.col("_reason") == F.lit("too_many_fields"), F.col(column)),
        ("value does not convert", F.col("_reason") == F.lit("bad_value"),
         F.concat_ws(": ", F.col("_column"), F.col(column))),
    ])
    return checked.select(*schema.fieldNames(), *(keep or []))


def audit_lines(lines: DataFrame, name: str = "load_audit", column: str = "line") -> tuple[DataFrame, Observation]:
    """Count lines read and header lines as the lines pass, without changing them.

    Returns the same rows and an ``Observation`` whose ``get`` holds
    ``lines_read`` and ``header_lines`` once an action has run.
    """
    obs = Observation(name)
    observed = lines.observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(is_header(column)).alias("header_lines"),
    )
    return observed, obs


def rows_to_json(df: DataFrame) -> DataFrame:
    """One JSON object text per row; NULL values omit their key."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "true"}).alias("value"))


def json_to_rows(json_lines: DataFrame, schema: T.StructType = ORDER_LINES, column: str = "value",
                 allow_unknown_keys: bool = False) -> DataFrame:
    """Parse JSON-object lines, every value read as text, into ``schema``.

    Keys are matched by name and a missing key is NULL. A line that is not a
    JSON object, an unknown key (unless allowed) or a value that does not
    convert to its column's type fails the job.

    The line is parsed once into a struct; the checks and conversions then
    wrap one struct-valued expression, which the optimizer keeps as a single
    projection instead of re-parsing the line for every column.
    """
    text_schema = all_text(schema)
    parsed = json_lines.select(
        F.col(column),
        F.json_object_keys(F.col(column)).alias("_keys"),
        F.from_json(F.col(column), text_schema, {"mode": "FAILFAST"}).alias("_obj"),
    )
    known = F.array(*[F.lit(n) for n in schema.fieldNames()])
    converted, checks = [], []
    for f in schema.fields:
        value, ok = convert(F.col("_obj").getField(f.name), f.dataType)
        converted.append(value.alias(f.name))
        checks.append((f.name, ok))
    failing = first_failure(checks)
    rules = [("line is not a JSON object", F.col("_keys").isNull(), F.col(column))]
    if not allow_unknown_keys:
        rules.append(("unknown key", F.size(F.array_except(F.col("_keys"), known)) > 0, F.col(column)))
    rules.append(("value does not convert", failing.isNotNull(), F.concat_ws(": ", failing, F.col(column))))
    row = guarded(F.struct(*converted), rules)
    return parsed.select(row.alias("_row")).select("_row.*")
