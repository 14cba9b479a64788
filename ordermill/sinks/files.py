"""Folder sinks: JSON lines and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per line into ``folder``, replacing its contents.

    NULL values omit their key; dates are written as ``yyyy-MM-dd``. File
    names, count and line order are left to Spark (one file per task). The
    files are compressed by gzip, as the names repeat on every line; Spark
    reads them like plain ones.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "true").option("compression", "gzip").json(folder)


def write_text_lines(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one string column as text lines into ``folder``, replacing it."""
    df.select(column).write.mode("overwrite").text(folder)
