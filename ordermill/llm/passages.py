"""Removing word passages that repeat anywhere in the corpus.

Every document is indexed by its non-overlapping blocks of half a window. Any
window holds one whole block of each text it occurs in, so every rolling
block-sized window is looked up in that index. Around the hits, windows of
full length are compared, and repeated ones that touch join to maximal
exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import tallies
from ordermill.llm.text import (
    GROUP_BYTES,
    covered,
    documents,
    in_groups,
    text_bytes,
    window_hashes,
    word_hashes,
)

WINDOW_WORDS = 35

# A lower bound on the bytes of a word with its space, to size key ranges.
_BYTES_PER_WORD = 5


class _Blocks:
    """Block-sized windows of a group's documents, end to end."""

    def __init__(self, group: pa.Table, window: int):
        self.window, self.block = window, (window + 1) // 2
        self.ids, self.words = [], []
        for doc_id, text in tallies.texts(group):
            self.ids.append(doc_id)
            self.words.append(text.split())
        self.hashes = [word_hashes(words) for words in self.words]
        rolling = [window_hashes(h, self.block) for h in self.hashes]
        self.keys = np.concatenate([np.empty(0, np.uint64), *rolling])
        self.aligned = np.concatenate([np.empty(0, bool), *(np.arange(len(r)) % self.block == 0 for r in rolling)])
        self.ends = np.cumsum([len(r) for r in rolling])

    def windows_at_hits(self, replied: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each document: starts and hashes of the full windows that hold a block found elsewhere."""
        found = tallies.totals(self.keys, replied)
        hits = (found >= tallies.INDEXED) & ((found & ~tallies.INDEXED) >= 2)
        out = []
        for hashes, end in zip(self.hashes, self.ends):
            count = len(hashes) - self.window + 1
            if count < 1:
                out.append((np.empty(0, np.int64), np.empty(0, np.uint64)))
                continue
            before = np.concatenate([[0], np.cumsum(hits[end - len(hashes) + self.block - 1:end])])
            starts = np.flatnonzero(before[self.window - self.block + 1:] > before[:count])
            out.append((starts, window_hashes(hashes, self.window)[starts]))
        return out


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Each document without the words covered by a window that occurs more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining
    words joined by one space. Windows do not cross documents and are judged
    on the input. One row per input row: a NULL or blank text has no words
    and an empty ``kept_text``; a repeated row counts as another document;
    an empty table gives an empty result.
    """
    size = text_bytes(docs)
    groups = in_groups(docs, size, group_bytes)
    bits = tallies.range_bits(size / _BYTES_PER_WORD)

    def ask_blocks(key, group):
        blocks = _Blocks(group, window_words)
        return tallies.question(key[0].as_py(), blocks.keys, bits, False, blocks.aligned)

    def ask_windows(key, group, replied):
        found = _Blocks(group, window_words).windows_at_hits(replied) if group.num_rows else []
        keys = np.concatenate([np.empty(0, np.uint64), *(hashes for _, hashes in found)])
        return tallies.question(key[0].as_py(), keys, bits, True)

    def clean(key, group, replied):
        first, second = (replied.filter(pa.compute.equal(replied["step"], i)) for i in (1, 2))
        blocks = _Blocks(group, window_words)
        found = blocks.windows_at_hits(first)
        again = tallies.totals(np.concatenate([np.empty(0, np.uint64), *(h for _, h in found)]), second) >= 2
        rows, at = [], 0
        for doc_id, words, (starts, hashes) in zip(blocks.ids, blocks.words, found):
            gone = covered(starts[again[at:at + len(hashes)]], window_words, len(words))
            at += len(hashes)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pa.table(
            {name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate((
                ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
            ))})

    grouped = groups.groupBy("grp")
    hits = tallies.replies(grouped.applyInArrow(ask_blocks, tallies.ASKED), exact=False)
    windows = grouped.cogroup(hits.groupBy("grp")).applyInArrow(ask_windows, tallies.ASKED)
    repeated = tallies.replies(windows, exact=True)
    both = hits.withColumn("step", F.lit(1)).unionByName(repeated.withColumn("step", F.lit(2)))
    return grouped.cogroup(both.groupBy("grp")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string")


def corpus_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once 35-word repeats are gone, with a digest of the kept text."""
    cleaned = remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
