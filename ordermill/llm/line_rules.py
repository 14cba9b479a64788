"""Quality rules that judge lines first and documents by what is left.

Lines that fail a punctuation, navigation or boilerplate rule are removed. A
document goes if it loses too much of its text, or if it is too short or
mostly repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.text import covered, documents, slices, window_hashes, word_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Words of a line among which the distinct ones are counted. Their share falls
# as any text grows, so longer lines are judged by windows of this length.
DISTINCT_WINDOW = 256

# Share of a document's words that its failing lines may hold.
MAX_LOST_PERCENT = 30

_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"

# Phrases of page furniture, matched in lower case in lines of few words.
_FURNITURE = re.compile(
    r"accept (?:all )?cookies|enable javascript|click here|log in|sign up|subscribe|read more|share on|"
    r"add to cart|back to top|skip to (?:main )?content|previous page|next page")

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, kept_text string")


def _says_little(words: list[str]) -> bool:
    """Whether a line has the same few words, or the same passage, again and again."""
    count = len(words)
    distinct = sum(len(set(words[i:i + DISTINCT_WINDOW])) for i in range(0, count, DISTINCT_WINDOW))
    if distinct * 3 < count:
        return True
    if count <= DISTINCT_WINDOW:
        return False
    passages = window_hashes(word_hashes([word.encode("utf-8", "replace") for word in words]), REPEAT_WINDOW)
    return len(np.unique(passages)) * 3 < len(passages)


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line with words is symbols, navigation or boilerplate rather than text."""
    count = len(words)
    symbols = sum(line.count(s) for s in _SYMBOLS)
    if symbols * 4 > count + 2:  # symbols where prose has none
        return True
    if count >= 8 and _says_little(words):
        return True
    if count <= 12 and _FURNITURE.search(line.lower()):
        return True
    letters = sum(map(str.isalpha, line))
    return letters * 2 < sum(map(len, words))


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows that occur at least twice in the text."""
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    distinct, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(distinct) == len(windows):
        return 0
    return int(covered(np.flatnonzero(counts[place] > 1), REPEAT_WINDOW, len(words)).sum())


def _judge(doc_id: int | None, text: str) -> tuple:
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    full = [line for line in lines if line.strip(_SPACE)]
    repeated = _repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    seen, kept, lost = set(), [], 0
    for line in lines:
        parts = re.split(f"[{_SPACE}]+", line.strip(_SPACE)) if line.strip(_SPACE) else []
        if parts and (line in seen or line_fails(line, parts)):
            lost += len(parts)
        else:
            kept.append(line)
        if parts:
            seen.add(line)
    return (doc_id, len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(full) - len(set(full)), repeated, base_failed,
            not base_failed and 100 * lost <= MAX_LOST_PERCENT * len(words), "\n".join(kept) if lost else text)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measures, verdict and cleaned text of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (in eight-word windows found twice or more),
    ``base_failed``, ``kept`` and ``kept_text`` (the text without failing
    lines). A NULL or blank text has no words and is not kept. Texts are
    judged whole, one at a time.
    """
    def judge(batches):
        for batch in slices(batches):
            rows = [_judge(i.as_py(), t.as_py() or "") for i, t in zip(batch["doc_id"], batch["text"])]
            kinds = [pa.int64()] * 6 + [pa.bool_(), pa.bool_(), pa.string()]
            names = [part.split()[0] for part in _SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(judge, _SCHEMA)


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`clean_lines` keeps, without their failing lines; all columns stay."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in slices(batches, at):
            found = [_judge(None, t.as_py() or "") for t in batch.column(at)]
            cleaned = batch.set_column(at, batch.schema.field(at), pa.array([f[-1] for f in found], batch.schema.field(at).type))
            yield cleaned.filter(pa.array([f[-2] for f in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def judged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(documents(spark, folder)).drop("kept_text")
