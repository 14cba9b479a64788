"""Grouping the spelling variants of a corpus by their most frequent form.

Words one edit apart are found by an asymmetric join. The shorter word of a
pair is cut into two disjoint chunks, one of which survives any single edit.
The other word looks for that chunk among its own positional grams, at the
same place or shifted by one. Common chunks would pair very many words, so a
chunk travels with the part of the other one that the edit spares too, up to a
gap of two letters. What meets is then verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import documents, slices, staged

MIN_LETTERS = 6
MIN_OCCURRENCES = 5

# How much more frequent a word's form must be.
FORM_RATIO = 5

# One run of letters in about this many loses a letter, as if mistyped.
DROP_EVERY = 199

# Letters between the two parts of a key, where the edit may be.
GAP = 2

# Distinct words that a task counts before it passes them on.
_COUNTED = 1 << 18


def count_words(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES, drop_every: int | None = DROP_EVERY,
) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words long and frequent enough.

    Words are maximal runs of Latin letters (A to Z, a to z, U+00C0 to
    U+00FF) with A to Z lower-cased. With ``drop_every`` a run loses the
    letter that the checksum of ``<doc_id>:<run>`` points at, where the
    number divides the checksum. A NULL ``doc_id`` counts as empty text, a
    NULL text as one without words.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % max(1, min_letters))

    def count(batches):
        found: Counter[str] = Counter()
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = runs.findall((text.as_py() or b"").lower().decode("utf-8", "replace"))
                if drop_every:
                    start = zlib.crc32(b"%s:" % (doc_id.as_py() or "").encode())
                    for i, word in enumerate(words):
                        number = zlib.crc32(word.encode(), start)
                        if number % drop_every == 0:
                            at = number % len(word)
                            words[i] = word[:at] + word[at + 1:]
                found.update(words)
            if len(found) >= _COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_occurrences))


def _keys(word: Column, size: Column, shift: int) -> Column:
    """What is left of a word around each gap of a chunked word of ``size`` letters; ``shift`` more letters lie in the gap."""
    def around(i: Column) -> Column:
        start = i * GAP
        return F.struct(start.alias("start"), F.concat(
            F.substring(word, F.lit(1), start), F.lit("|"), F.substring(word, start + GAP + shift + 1, F.length(word))).alias("text"))

    return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / GAP).cast("int")), around)


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that deals both sides out.

    Words compress well, so their files look small enough to broadcast, but
    the driver would have to hold all their keys.
    """
    return rows.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` that differ by exactly one inserted, deleted or replaced letter, once each.

    ``words`` has distinct ``word`` with at least one letter and ``n``.
    Returns ``a``, ``n_a``, ``b`` and ``n_b``, ``a`` being the shorter word
    or the first of two equally long ones.

    Words that share a key differ in a gap of two or three letters, so their
    number is bounded by the alphabet, however many words there are.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), size.alias("size"),
                          F.explode(_keys(F.col("word"), size, 0)).alias("key"))
    grams = [words.where(size > shift).select(F.col("word").alias("b"), F.col("n").alias("n_b"), (size - shift).alias("size"),
                                              F.explode(_keys(F.col("word"), size - shift, shift)).alias("key")) for shift in (0, 1)]
    met = _dealt(chunks).join(grams[0].unionByName(grams[1]), ["size", "key"])
    longer = F.length("b") > F.col("size")
    # An inserted letter may lie in the gap before as well; that key has the pair then.
    before = (F.col("key.start") > 0) & (F.expr("substring(a, key.start + 1)") == F.expr("substring(b, key.start + 2)"))
    return (met.where(F.when(longer, ~before).otherwise(F.col("a") < F.col("b")))
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for each row of ``forms`` (``word``, ``form``).

    Every pass doubles the steps taken. A form is several times as frequent
    as its word, so chains are short.
    """
    found = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(found.join(_dealt(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found


def group_spellings(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """The form that each word is a variant of, and the root of its group.

    ``words`` has distinct ``word`` and ``n``. A word's ``form`` is the most
    frequent word one edit away (ties: first in code-point order) if that is
    at least ``form_ratio`` times as frequent, else NULL. Its ``root`` is the
    last form reached by following forms, the word itself if it has none.
    ``n_near`` counts the words one edit away and ``form_n`` is the form's
    frequency. Returns one row per word; without words there are none.
    """
    words = staged(words.select("word", "n"), "words")
    pairs = near_words(words)
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.fewer")).alias("near_n"))
    is_form = F.col("near_n") >= form_ratio * F.col("n")
    judged = staged(words.join(_dealt(best), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(_dealt(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling groups of all frequent words of the documents."""
    return group_spellings(count_words(documents(spark, folder)))
