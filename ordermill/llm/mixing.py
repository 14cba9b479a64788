"""Mixing sources to target weights.

Each source's documents stand in a keyed random order, repeated up to three
times, and are cut into blocks of equal words. A source's target is a quota of
its first blocks. The quotas are split over the output shards by a tree: each
half of the shards draws its blocks from the parent's without replacement
(multivariate hypergeometric), so every block lands in exactly one shard and
every shard has about the mix's proportions. Within a shard, documents are
shuffled by a keyed hash.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.text import documents, staged, word_count

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SHARDS = 16
SEED = 11

# Words in a block, unless the mix is so small that a shard would get few blocks.
BLOCK_WORDS = 100_000

# Documents of a source that one task puts in order at a time, on average.
_SLICE_DOCUMENTS = 20_000


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Words to take of each source: the sum of ``sizes`` shared by weight, at most ``most`` times a size.

    What a source cannot take is shared by weight among the others.
    """
    full: set[int] = set()
    while True:
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        share = [most * s if i in full else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, s in enumerate(sizes) if i not in full and share[i] > most * s}
        if not over:
            return share
        full |= over


def split_quotas(quotas: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); the columns add up to ``quotas``."""
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(left: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            out[first] = left
            return
        half = count // 2
        drawn = rng.multivariate_hypergeometric(left, int(left.sum()) * half // count, method="marginals")
        split(drawn, first, half)
        split(left - drawn, first + half, count - half)

    split(np.asarray(quotas, np.int64), 0, shards)
    return out


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = SEED,
) -> DataFrame:
    """``docs`` with each document's part in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Sources in code-point
    order, NULL last, get the ``weights`` in turn and share the words of all
    documents. Adds one column ``mix``: ``size`` and ``source_size`` (words),
    ``target`` (words to take of the source), and ``draws``, an array with
    the ``shard``, ``place`` (order in the shard) and ``words`` of each copy
    taken. Documents are taken whole: a source's last one is in if that ends
    nearer to the target than leaving it out. Texts without words are not
    drawn. One row per input row; a rerun gives the same mix. A former
    ``mix`` column is replaced.

    The driver holds one number per source and shard.
    """
    others = [f"row.`{name}`" for name in docs.columns if name != "mix"]
    return _with_draws(docs, weights, shards, seed).select(*others, "mix")


def _with_draws(docs: DataFrame, weights: tuple[float, ...], shards: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, beside its ``mix``."""
    count = docs.count()
    slices = max(1, math.ceil(count / _SLICE_DOCUMENTS))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    known = docs.select(F.struct(*docs.columns).alias("row"), "source", F.struct(
        word_count(F.col("text")).alias("size"), order.alias("order"), F.pmod(order, F.lit(slices)).alias("slice")).alias("mix"))
    sums = staged(known.groupBy("source", "mix.slice").agg(F.sum("mix.size").alias("words")), "source-slices")
    found = sums.groupBy("source").agg(F.sum("words").alias("words")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["words"] for row in found]
    share = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    block = max(1, min(BLOCK_WORDS, sum(sizes) // (shards * 64)))
    parts = split_quotas([math.ceil(round(t) / block) for t in share], shards, seed)
    plan = docs.sparkSession.createDataFrame(
        [(row["source"], row["words"], float(t), [int(x) for x in np.cumsum(parts[:, i])])
         for i, (row, t) in enumerate(zip(found, share))],
        "source string, source_size long, target double, ends array<long>")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    slice_starts = (sums.withColumn("before", before).withColumnRenamed("source", "name")
                    .join(plan, F.col("name").eqNullSafe(F.col("source")))
                    .select(F.struct("name", "slice", "before", "source_size", "target", "ends").alias("of_slice")))
    within = Window.partitionBy("source", "mix.slice").orderBy("mix.order", "row.doc_id")
    placed = known.withColumn("mix", F.col("mix").withField(
        "start", F.sum("mix.size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix.size")))
    joined = placed.join(slice_starts, F.col("source").eqNullSafe(F.col("of_slice.name"))
                         & (F.col("mix.slice") == F.col("of_slice.slice")))

    def draw(turn):
        start = turn * F.col("of_slice.source_size") + F.col("of_slice.before") + F.col("mix.start")
        words = F.when(2 * start + F.col("mix.size") <= 2 * F.col("of_slice.target"), F.col("mix.size")).otherwise(0)
        shard = F.size(F.filter("of_slice.ends", lambda end: end <= F.floor(start / block)))
        return F.struct(shard.alias("shard"), F.xxhash64("mix.order", turn).alias("place"), words.alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), draw), lambda d: d["words"] > 0)
    return joined.select("row", F.struct(
        "mix.size", "of_slice.source_size", "of_slice.target", draws.alias("draws")).alias("mix"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The mix itself: a row of ``docs`` for each draw, in one partition per shard and shuffled within it."""
    drawn = _with_draws(docs, weights, shards, SEED).select("row", F.explode("mix.draws").alias("draw"))
    return drawn.repartition(shards, "draw.shard").sortWithinPartitions("draw.shard", "draw.place").select("row.*")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    mixed = mix_sources(documents(spark, folder).select("doc_id", "source", "text"))
    taken = F.aggregate("mix.draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))
