"""Linking near copies: an exact Jaccard join of word shingles.

Shingles are ordered by how many documents hold them, rarest first. Two sets
that are similar enough must share shingles among the first few of each. How
many are indexed is chosen for each document: a longer prefix costs more
index rows, but then more of them must be shared before a pair is verified.

Equal sets are one node. Nodes that meet in a shingle which many nodes index
form a crowd: its sets are compared block by block, and only a forest of the
links leaves a task. All other candidates are paired by a join on shingles
that few nodes index. Pairs of one crowd share all their blocks, and pairs
apart share no crowded shingle, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm import tallies
from ordermill.llm.components import components
from ordermill.llm.text import (
    GROUP_BYTES,
    documents,
    in_groups,
    staged,
    text_bytes,
    window_hashes,
    word_hashes,
)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Most shingles that a pair can be asked to share before it is verified.
MOST_SHARED = 16

# Cost of comparing one shingle of a pair's sets, against one index row's.
_VERIFY_COST = 0.05

# A shingle indexed by more nodes than this makes them one crowd, compared in
# blocks; up to this many are paired by a join.
CROWD = 32

# Most sets and shingles of a block on average.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1 << 20

# Shingles counted at a time when a block's sets are compared.
_COLUMNS = 4096

_BYTES_PER_WORD = 5

_SETS = ("doc_id long, n_shingles long, digest binary, required int, prefix array<long>, shingles array<long>")


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, a blank one has none."""
    hashes = word_hashes(text.lower().split())
    if 0 < len(hashes) < words:
        return window_hashes(np.concatenate([[np.uint64(len(hashes))], hashes]), len(hashes) + 1)
    return np.unique(window_hashes(hashes, words))


def _prefix(holders: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[int, np.ndarray] | None:
    """Shared shingles required of a partner and the prefix to index; None if no partner is possible."""
    size = len(shingles)
    overlap = -(-size * percent // 100)  # least overlap with any set that is similar enough
    if not size or np.count_nonzero(holders > 1) < overlap:
        return None
    order = np.lexsort((shingles, holders))
    partners = np.cumsum(holders[order].astype(np.float64) - 1)
    required = np.arange(1, min(overlap, MOST_SHARED) + 1)
    reached = partners[size - overlap + required - 1]
    best = int(required[np.argmin(reached * (1 + _VERIFY_COST * size / required))])
    kept = order[:size - overlap + best]
    return best, shingles[kept[holders[kept] > 1]]


def _shingle_sets(docs: DataFrame, percent: int, group_bytes: int) -> DataFrame:
    size = text_bytes(docs)
    grouped = in_groups(docs, size, group_bytes).groupBy("grp")
    bits = tallies.range_bits(size / _BYTES_PER_WORD)

    def ask(key, group):
        sets = [shingle_set(text) for _, text in tallies.texts(group)]
        return tallies.question(key[0].as_py(), np.concatenate(sets), bits, False)

    def describe(key, group, replied):
        rows = [(doc_id, shingle_set(text)) for doc_id, text in tallies.texts(group)]
        holders = tallies.totals(np.concatenate([np.empty(0, np.uint64), *(s for _, s in rows)]), replied)
        out, at = [], 0
        for doc_id, shingles in rows:
            found = _prefix(holders[at:at + len(shingles)], shingles, percent)
            at += len(shingles)
            required, prefix = found or (None, None)
            out.append((doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()) if found else None, required,
                        prefix.view(np.int64) if found else None, shingles.view(np.int64) if found else None))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = ("doc_id", "n_shingles", "digest", "required", "prefix", "shingles")
        return pa.table({name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate(zip(names, kinds))})

    holders = tallies.replies(grouped.applyInArrow(ask, tallies.ASKED), exact=False)
    return grouped.cogroup(holders.groupBy("grp")).applyInArrow(describe, _SETS)


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    sets = nodes.select("node", "shingles")
    both = (pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "left"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "shingles": "right"}), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return both.where(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b")


def _side(index: DataFrame, name: str) -> DataFrame:
    return index.select("token", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "crowd", "n", "required")))


def _forest(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges (node, smallest node of its component) of the links among a few thousand sets."""
    sizes = np.array([len(s) for s in sets])
    tokens, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), holders[column] > 1
    row, column = row[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        here = (column >= first) & (column < first + _COLUMNS)
        held[row[here], column[here] - first] = 1
        common += held @ held.T
    linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * percent
    edges, left = [], np.ones(len(sets), bool)
    for start in np.argsort(nodes):
        if not left[start]:
            continue
        reached, todo = [], [start]
        left[start] = False
        while todo:
            found = np.flatnonzero(linked[todo.pop()] & left)
            left[found] = False
            todo.extend(found)
            reached.extend(found)
        edges.extend((int(nodes[x]), int(nodes[start])) for x in reached)
    return edges


def _links_in_crowds(nodes: DataFrame, crowds: DataFrame, percent: int) -> DataFrame:
    """Links within each crowd, compared block by block.

    A crowd is dealt into blocks of bounded size, and each task takes the
    sets of two blocks. It returns a forest, never the pairs.
    """
    sizes = crowds.join(nodes.select("node", "n_shingles"), "node").groupBy("crowd").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (crowds.join(sizes, "crowd").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("own != other OR blocks = 1")
             .select("node", "crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(rows):
        found = _forest(rows["node"].to_numpy(), [s.values.to_numpy().view(np.uint64) for s in rows["shingles"]], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(nodes.select("node", "shingles"), "node").groupBy("crowd", "i", "j").applyInArrow(
        compare, "a long, b long")


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes, enough of them to connect every component."""
    index = nodes.select("node", F.col("n_shingles").alias("n"), "required", F.explode("prefix").alias("token"))
    holders = index.groupBy("token").agg(F.min("node").alias("hub"), F.count("*").alias("k")).where("k > 1")
    shared = index.join(holders, "token")
    crowds = components(shared.where(F.col("k") > CROWD).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    crowds = crowds.unionByName(crowds.select(F.col("component").alias("node"), "component").distinct())
    crowds = crowds.withColumnRenamed("component", "crowd")
    few = shared.where(F.col("k") <= CROWD).join(crowds, "node", "left")
    pairs = (_side(few, "a").join(_side(few, "b"), "token")
             .where("node_a > node_b AND NOT crowd_a <=> crowd_b OR node_a > node_b AND crowd_a IS NULL")
             .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
             .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
             .agg(F.count("*").alias("shared"), F.first(F.least("required_a", "required_b")).alias("required"))
             .where("shared >= required").select("a", "b"))
    return _verified(pairs, nodes, percent).unionByName(_links_in_crowds(nodes, crowds, percent))


def link_near_copies(
    docs: DataFrame, similar_percent: int = SIMILAR_PERCENT, group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Groups of documents connected by links between similar ones.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents link when their sets of lower-cased five-word shingles have a
    Jaccard similarity of at least ``similar_percent``. A text of fewer words
    is one shingle; a NULL or blank text has none and links with nothing.
    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest
    ``doc_id`` reachable by links, its own included) for each input row.
    """
    sets = staged(_shingle_sets(docs, similar_percent, group_bytes), "shingle-sets")
    candidates = sets.where("digest IS NOT NULL")
    nodes = staged(candidates.dropDuplicates(["digest"]).withColumn("node", F.monotonically_increasing_id()),
                   "shingle-nodes")
    known = components(_links(nodes, similar_percent))
    component = (nodes.select("digest", "node").join(known, "node", "left")
                 .select("digest", F.coalesce("component", "node").alias("component")))
    grouped = candidates.select("doc_id", "n_shingles", "digest").join(component, "digest")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("digest IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.unionByName(grouped.join(smallest, "component").select("doc_id", "n_shingles", "component_id"))


def keep_one_of_each(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies; all columns stay.

    ``doc_id`` is taken as the key. Of rows equal in ``doc_id`` and text one
    stays; rows without a ``doc_id`` all stay.
    """
    copies = link_near_copies(docs, similar_percent).where("doc_id <> component_id").select("doc_id").distinct()
    same = Window.partitionBy("row.doc_id", "digest").orderBy("digest")
    return (docs.join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("digest"))
            .withColumn("copy", F.row_number().over(same)).where("row.doc_id IS NULL OR copy = 1").select("row.*"))


def corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return link_near_copies(documents(spark, folder))
