"""Delimited-text helpers that stay inside Spark's JVM expressions.

Composite values (order ids, product ids, concatenated mode tokens, CSV
lines) are split the way a plain single-character split that drops trailing
empty parts does: ``'CA-2014-'`` has two parts, ``'CA--7'`` three, ``',,'``
none, and the empty string one (``''``). Spark's own ``split`` keeps trailing
empty parts, so the trailing delimiters are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_parts(value: Column | str, delimiter: str) -> Column:
    """Split on a one-character delimiter, dropping trailing empty parts.

    NULL stays NULL. A non-empty value made only of delimiters gives an empty
    array; the empty string gives ``['']``.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    v = _col(value)
    trimmed = F.rtrim(v, F.lit(delimiter))
    empty = F.array().cast("array<string>")
    return (
        F.when((trimmed == F.lit("")) & (v != F.lit("")), empty)
        .otherwise(F.split(trimmed, re.escape(delimiter), -1))
    )


def part(parts: Column, index: int) -> Column:
    """The 1-based ``index``-th element of an array, NULL when absent."""
    return F.get(parts, index - 1)


def count_parts(value: Column | str, delimiter: str) -> Column:
    """Number of parts ``split_parts`` gives (NULL for NULL)."""
    return F.size(split_parts(value, delimiter))


def has_text(value: Column | str, delimiter: str) -> Column:
    """True when the value holds some character other than the delimiter."""
    return _col(value).rlike("[^" + re.escape(delimiter) + "]")


def only_digits(value: Column | str) -> Column:
    """True for a non-empty value made only of ASCII digits."""
    return _col(value).rlike("^[0-9]+$")
