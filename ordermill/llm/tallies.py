"""Counting hashed keys over a whole corpus without a row for each key.

A group of documents asks about its keys: for each range of key values it
sends one row with the sorted distinct keys it has and how often. The task
that owns the range sums the counts of all groups and replies to each with
the totals, in the order asked. A key that a third of all documents hold
arrives once per group, not once per document, so no range gets hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASKED = "grp int, range int, keys binary, counts binary"
REPLIED = "grp int, range int, totals binary"

# Keys that one task sums at a time.
KEYS_PER_RANGE = 1 << 21

# Set in a count when the key was asked about as one of the index.
INDEXED = np.uint32(1 << 31)


def range_bits(expected_keys: float) -> int:
    """Number of leading key bits that choose a range, for about ``expected_keys`` keys."""
    return max(0, math.ceil(math.log2(max(1.0, expected_keys / KEYS_PER_RANGE))))


def _bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]])


def question(grp: int, keys: np.ndarray, bits: int, exact: bool, indexed: np.ndarray | None = None) -> pa.Table:
    """Rows of ``ASKED`` for a group's ``keys`` (64-bit, in any order, repeated as they occur).

    ``exact`` sends whole keys. Otherwise 32 bits below the range's are sent,
    so that now and then a total also counts another key: enough where a
    total only chooses what to look at. ``indexed`` marks keys of an index.
    """
    distinct, counts = np.unique(keys, return_counts=True)
    counts = counts.astype(np.uint32)
    if indexed is not None:
        counts[np.searchsorted(distinct, np.unique(keys[indexed]))] |= INDEXED
    sent = distinct if exact else ((distinct << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    bounds = _bounds(distinct, bits)
    full = np.flatnonzero(np.diff(bounds))
    cut = lambda values: [values[bounds[i]:bounds[i + 1]].tobytes() for i in full]
    return pa.table({
        "grp": pa.array(np.full(len(full), grp, np.int32)), "range": pa.array(full.astype(np.int32)),
        "keys": pa.array(cut(sent), pa.binary()), "counts": pa.array(cut(counts), pa.binary()),
    })


def _sum_range(rows: pa.Table, kind: type) -> pa.Table:
    keys = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["counts"]])
    sizes = [len(x.as_buffer()) // np.dtype(kind).itemsize for x in rows["keys"]]
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    totals = np.minimum(np.add.reduceat((counts & ~INDEXED).astype(np.int64), firsts), int(INDEXED) - 1)
    totals = totals.astype(np.uint32) | np.bitwise_or.reduceat(counts & INDEXED, firsts)
    replies = np.empty(len(keys), np.uint32)
    replies[order] = np.repeat(totals, np.diff(np.append(firsts, len(keys))))
    ends = np.cumsum(sizes)
    return pa.table({
        "grp": rows["grp"], "range": rows["range"],
        "totals": pa.array([replies[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
    })


def replies(asked: DataFrame, exact: bool) -> DataFrame:
    """Rows of ``REPLIED`` for rows of ``ASKED``."""
    kind = np.uint64 if exact else np.uint32
    return asked.groupBy("range").applyInArrow(lambda rows: _sum_range(rows, kind), REPLIED)


def totals(keys: np.ndarray, replied: pa.Table) -> np.ndarray:
    """The total of each of the group's ``keys``, given in any order, from the replies to it."""
    if not len(keys):
        return np.empty(0, np.uint32)
    by_range = np.argsort(replied["range"].to_numpy())
    blobs = replied["totals"]
    known = np.concatenate([np.frombuffer(blobs[int(i)].as_buffer(), np.uint32) for i in by_range])
    return known[np.unique(keys, return_inverse=True)[1]]


def texts(group: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    """``doc_id`` and text of a group's rows; a NULL text is empty."""
    for doc_id, text in zip(group["doc_id"], group["text"]):
        yield doc_id.as_py(), text.as_py() or b""
