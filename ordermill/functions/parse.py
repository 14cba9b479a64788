"""Exact text-to-type conversion for loading CSV fields and JSON values.

A field converts only if all of it is a value of the column's type: integers
are optional sign and ASCII digits, decimals a plain or exponent number, dates
``yyyy-M-d`` with a one- or two-digit month and day. The empty string is
NULL in non-text columns. Nothing is trimmed. Each converter returns the
typed value and a flag telling whether the text converted, so callers can
either fail the job or quarantine the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

DATE_PATTERN = "yyyy-M-d"


def convert(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """Return ``(value, ok)`` for one text field under ``data_type``.

    ``ok`` is true when the field is NULL, empty (for non-text types), or
    converts exactly; ``value`` is then the typed value (NULL for empty).
    """
    if isinstance(data_type, T.StringType):
        return text, F.lit(True)
    blank = text.isNull() | (text == F.lit(""))
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        parsed = F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        parsed = F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    elif isinstance(data_type, T.DateType):
        parsed = F.when(text.rlike(_DATE), F.try_to_date(text, DATE_PATTERN))
    else:
        raise TypeError(f"no text conversion for {data_type.simpleString()}")
    return parsed, blank | parsed.isNotNull()


def day_first_date(text: Column) -> Column:
    """The date of a ``d/M/yyyy`` text, day and month of one or two digits; NULL for any other text."""
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy"))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose flag is false, else NULL."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr
