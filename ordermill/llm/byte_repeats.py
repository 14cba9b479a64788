"""Removing long byte strings that repeat anywhere in the corpus.

Every window of the text is keyed by the least hash of the short strings in
it, so equal windows have equal keys wherever they stand, and a run of
neighbouring windows shares one. Runs whose key occurs once are unique.
Equal runs count as one piece. The pieces that share a key with a different
one meet in one task, which sorts their suffixes in two stages and compares
neighbours' common prefixes.

A key that very many runs share would make that task too large. Their windows
are compared by 64-bit hashes instead, each sent once per group of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordermill.llm import tallies
from ordermill.llm.suffixes import repeated_windows
from ordermill.llm.text import GROUP_BYTES, covered, documents, in_groups, text_bytes, window_hashes

WINDOW_BYTES = 400

# Length of the strings whose hashes key a window.
_KEY_BYTES = 64

# Runs of one key that one task may sort.
MOST_RUNS = 1024

# Bytes of all texts for each task that sorts; most of them are unique and not sorted.
_BUCKET_BYTES = 1 << 20

# Windows hashed at a time.
_SLAB = 1 << 18

_HASH_OF_BYTE = np.random.default_rng(400).integers(0, 1 << 64, 256, dtype=np.uint64, endpoint=False)

# Least hashes are small numbers; times this odd one they spread over all ranges.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_PIECES = "grp int, bucket int, digests binary, pieces array<binary>, windows binary"
_SORTED = "grp int, digests binary, counts binary, starts binary, windows binary"


def _least(hashes: np.ndarray, length: int) -> np.ndarray:
    """The least of each ``length`` consecutive hashes."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes, span = np.minimum(hashes[:-step], hashes[step:]), span + step
    return hashes


class _Runs:
    """Runs of windows with one key, over the documents of a group end to end."""

    def __init__(self, group: pa.Table, window: int, occurrences: bool = False):
        self.window = window
        # Runs are also cut where slabs end, so every pass needs the same order.
        rows = sorted(tallies.texts(group), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        self.ids, self.text = [i for i, _ in rows], b"".join(t for _, t in rows)
        self.ends = np.cumsum([len(t) for _, t in rows])
        self.firsts = self.ends - [len(t) for _, t in rows]
        data, spread = np.frombuffer(self.text, np.uint8), window - _KEY_BYTES + 1
        places, keys, times = [], [], []
        for at in range(0, len(data) - window + 1, _SLAB):
            hashes = window_hashes(_HASH_OF_BYTE[data[at:at + _SLAB + window - 1]], _KEY_BYTES)
            least = _least(hashes, spread)
            new = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
            places.append(new + at)
            keys.append(least[new])
            if occurrences:
                stops = np.append(new[1:], len(least)) - 1 + spread
                times.extend(np.count_nonzero(hashes[a:b] == k) for a, b, k in zip(new.tolist(), stops.tolist(), least[new]))
        places = np.concatenate([np.empty(0, np.int64), *places])
        keys = np.concatenate([np.empty(0, np.uint64), *keys])
        starts = np.union1d(places, self.firsts[self.ends - self.firsts >= window]).astype(np.int64)
        owner = np.searchsorted(self.ends, starts, "right")
        inside = starts + window <= self.ends[np.minimum(owner, len(self.ends) - 1)] if len(starts) else np.empty(0, bool)
        stops = np.minimum(np.append(starts[1:], len(data)), np.append(self.ends, 0)[owner] - window + 1)[inside]
        self.starts, self.stops, self.owner = starts[inside], stops, owner[inside]
        run = np.searchsorted(places, self.starts, "right") - 1
        self.keys, self.times = keys[run] * _SPREAD, np.array(times, np.int64)[run] if occurrences else None
        self.digests = np.fromiter((xxh3_64_intdigest(self.piece(i)) for i in range(len(self.starts))), np.uint64, len(self.starts))

    def piece(self, run: int) -> bytes:
        return self.text[self.starts[run]:self.stops[run] - 1 + self.window]

    def hashes(self, run: int) -> np.ndarray:
        """Hashes of the run's windows."""
        return window_hashes(_HASH_OF_BYTE[np.frombuffer(self.piece(run), np.uint8)], self.window)

    def judged(self, replied: pa.Table, most_runs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which runs repeat as a whole, which meet different ones of their key, and which of these are too many to sort."""
        found = tallies.totals(np.concatenate([self.keys, self.digests]), replied)
        of_key, of_run = found[:len(self.keys)], found[len(self.keys):]
        return of_run > 1, of_key > of_run, of_key > most_runs


def _sort_bucket(rows: pa.Table, window: int) -> pa.Table:
    """For each row of ``_PIECES``: the repeated window starts of its pieces and its repeated hashes."""
    pieces: dict[int, bytes] = {}
    digests = [np.frombuffer(d.as_py(), np.uint64) for d in rows["digests"]]
    for own, texts in zip(digests, rows["pieces"]):
        for digest, text in zip(own.tolist(), texts):
            if digest not in pieces:
                pieces[digest] = text.as_py()
    starts = dict(zip(pieces, repeated_windows(list(pieces.values()), window))) if pieces else {}
    hashes = [np.frombuffer(w.as_py(), np.uint64) for w in rows["windows"]]
    distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
    again = distinct[counts > 1]
    found = [[starts[d] for d in own.tolist()] for own in digests]
    return pa.table({
        "grp": rows["grp"], "digests": rows["digests"],
        "counts": pa.array([np.array([len(s) for s in own], np.int64).tobytes() for own in found], pa.binary()),
        "starts": pa.array([np.concatenate([np.empty(0, np.int64), *own]).astype(np.int64).tobytes() for own in found], pa.binary()),
        "windows": pa.array([np.intersect1d(own, again).tobytes() for own in hashes], pa.binary()),
    })


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES,
    most_runs: int = MOST_RUNS,
) -> DataFrame:
    """Each document without the bytes covered by a window that occurs more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts
    are UTF-8 bytes. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).
    ``window_bytes`` is at least 64. Windows do not cross documents and are
    judged on the input. One row per input row: a NULL text is empty, a
    repeated row counts as another document, and an empty table gives an
    empty result.
    """
    size = text_bytes(docs)
    grouped = in_groups(docs, size, group_bytes).groupBy("grp")
    bits = tallies.range_bits(size / 80)
    bucket_bits = max(0, int(np.ceil(np.log2(max(1, size / _BUCKET_BYTES)))))

    def ask(key, group):
        runs = _Runs(group, window_bytes, occurrences=True)
        keys = np.concatenate([np.repeat(runs.keys, runs.times), runs.digests])
        return tallies.question(key[0].as_py(), keys, bits, True)

    def send(key, group, replied):
        out: dict[int, tuple[dict[int, bytes], list[np.ndarray]]] = {}
        if group.num_rows:
            runs = _Runs(group, window_bytes)
            whole, met, many = runs.judged(replied, most_runs)
            for i in np.flatnonzero(met).tolist():
                if not many[i]:
                    bucket = int(runs.keys[i]) >> (64 - bucket_bits) if bucket_bits else 0
                    out.setdefault(bucket, ({}, []))[0][int(runs.digests[i])] = runs.piece(i)
            hot = [runs.hashes(i) for i in np.flatnonzero(met & many).tolist()]
            hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *hot]), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            cuts = np.searchsorted(hashes, np.arange(1, 1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)) if bucket_bits else []
            for bucket, own in enumerate(np.split(hashes, cuts)):
                if len(own):
                    out.setdefault(bucket, ({}, []))[1].append(own)
        return pa.table({
            "grp": pa.array([key[0].as_py()] * len(out), pa.int32()), "bucket": pa.array(list(out), pa.int32()),
            "digests": pa.array([np.array(list(p), np.uint64).tobytes() for p, _ in out.values()], pa.binary()),
            "pieces": pa.array([list(p.values()) for p, _ in out.values()], pa.list_(pa.binary())),
            "windows": pa.array([b"".join(w.tobytes() for w in own) for _, own in out.values()], pa.binary()),
        })

    def clean(key, group, replied):
        runs = _Runs(group, window_bytes)
        first = replied.filter(pa.compute.is_valid(replied["range"]))
        second = replied.filter(pa.compute.is_null(replied["range"]))
        whole, met, many = runs.judged(first, most_runs)
        starts_of, again = {}, [np.empty(0, np.uint64)]
        for digests, counts, starts, windows in zip(*(second[c].to_pylist() for c in ("digests", "counts", "starts", "windows"))):
            ends = np.cumsum(np.frombuffer(counts, np.int64))
            starts_of.update(zip(np.frombuffer(digests, np.uint64).tolist(), np.split(np.frombuffer(starts, np.int64), ends[:-1])))
            again.append(np.frombuffer(windows, np.uint64))
        again = np.concatenate(again)
        firsts, lengths = [runs.starts[whole]], [runs.stops[whole] - runs.starts[whole] - 1 + window_bytes]
        for i in np.flatnonzero(met & ~whole).tolist():
            found = np.flatnonzero(np.isin(runs.hashes(i), again)) if many[i] else starts_of[int(runs.digests[i])]
            firsts.append(runs.starts[i] + found)
            lengths.append(np.full(len(found), window_bytes))
        gone = covered(np.concatenate(firsts), np.concatenate(lengths), len(runs.text))
        data, rows = np.frombuffer(runs.text, np.uint8), []
        for doc_id, a, b in zip(runs.ids, runs.firsts.tolist(), runs.ends.tolist()):
            own = gone[a:b]
            removed = int(np.count_nonzero(own))
            spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[0]) if removed else 0
            rows.append((doc_id, b - a, removed, spans, data[a:b][~own].tobytes() if removed else runs.text[a:b]))
        kinds = (("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()))
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds)})

    known = tallies.replies(grouped.applyInArrow(ask, tallies.ASKED), exact=True)
    pieces = grouped.cogroup(known.groupBy("grp")).applyInArrow(send, _PIECES)
    found = pieces.groupBy("bucket").applyInArrow(lambda rows: _sort_bucket(rows, window_bytes), _SORTED)
    both = known.unionByName(found, allowMissingColumns=True)
    return grouped.cogroup(both.groupBy("grp")).applyInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once 400-byte repeats are gone, with a digest of the kept bytes."""
    cleaned = remove_repeated_bytes(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
