"""Words, their hashes, and documents dealt into groups of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordermill.session import scratch_path

# A word is a run of characters other than ASCII white space; bytes.split()
# cuts UTF-8 text at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"

# Text in one group of documents, unless a single document is longer. A task
# holds a few numpy arrays of eight bytes per word or byte of a group.
GROUP_BYTES = 4 << 20

# Texts and bytes of text that a Python task handles at a time, unless a single
# text is longer. Arrow batches are bounded by rows alone.
SLICE_TEXTS = 256
SLICE_BYTES = 2 << 20

_MULTIPLIERS = np.random.default_rng(20110101).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_groups(docs: DataFrame, size: int, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes and ``grp``, a group of about ``group_bytes`` of text.

    ``size`` is the bytes of all texts. The group follows from the row's own
    values, so a task that runs again sees the same groups.
    """
    groups = max(1, math.ceil(size / group_bytes))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("grp"),
    )


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(
    batches: Iterable[pa.RecordBatch], text: str | int = "text", texts: int = SLICE_TEXTS, size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of at most ``texts`` rows and about ``size`` bytes (or items) of column ``text``."""
    for batch in batches:
        column = batch.column(text)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            full = int(np.searchsorted(ends, before + size, side="right"))
            end = min(max(full, start + 1), start + texts)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    out = left * _MULTIPLIERS[level]
    out += right
    out ^= out >> np.uint64(31)
    return out


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` consecutive items; empty if there are fewer.

    Windows of doubling length are joined; the last join may overlap.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, span, level = hashes, 1, 0
    while span < length:
        step = min(span, length - span)
        out = _joined(out[:-step], out[step:], level)
        span, level = span + step, level + 1
    return out * _MULTIPLIERS[level]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``length`` items that begins at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0
