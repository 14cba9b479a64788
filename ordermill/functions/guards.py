"""Row checks that fail the whole job.

A guard is an expression that raises, naming the rule and the value, when
a row breaks a rule. It is placed in one of two ways:

* ``apply_guard`` adds it as a filter. A filter is never pruned with unused
  columns, but the optimizer may push it below joins and aggregations when it
  refers to one side only, where it would also see rows that do not survive.
  Use it when the rule refers to columns of both join sides or to every row.
* ``guarded`` wraps an output column. A projection is never pushed below a
  join or aggregation, but the check disappears if a caller drops the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of every message raised by a guard, so callers can tell a data
# failure from other errors.
GUARD_PREFIX = "ordermill row check failed"


def _message(rule: str, value: Column) -> Column:
    return F.concat(
        F.lit(f"{GUARD_PREFIX}: {rule}: "),
        F.coalesce(value.cast("string"), F.lit("NULL")),
    )


def guard(rules: list[tuple[str, Column, Column]]) -> Column:
    """One boolean expression that raises on the first broken rule.

    ``rules`` holds ``(name, broken, shown_value)``; ``broken`` is a boolean
    column, NULL counting as not broken.
    """
    expr = F.lit(True)
    for name, broken, shown in reversed(rules):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.raise_error(_message(name, shown)).cast("boolean")).otherwise(expr)
    return expr


def guarded(value: Column, rules: list[tuple[str, Column, Column]]) -> Column:
    """``value``, unless the row breaks a rule, in which case the job fails."""
    expr = value
    for name, broken, shown in reversed(rules):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.raise_error(_message(name, shown))).otherwise(expr)
    return expr


def apply_guard(df: DataFrame, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """Keep every row, failing the job when any row breaks a rule."""
    if not rules:
        return df
    return df.where(guard(rules))


def is_guard_failure(error: BaseException) -> bool:
    """True when an exception was raised by a guard."""
    return GUARD_PREFIX in str(error)
