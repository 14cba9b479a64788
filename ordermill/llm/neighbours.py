"""Approximate nearest neighbours through a few stable projections.

Vectors are projected on a few Gaussian directions, where distances keep a
chi-square law: a near vector is rarely far in the projection. A kd-tree over
the projections gives candidates nearest first, which are verified on the
original vectors. The search ends when a vector nearer than the worst of the
current results would hardly be that far away in the projection.

The top of the tree deals the vectors into cells, each searched by one task.
A query first searches its own cell, then those that its test leaves open.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.text import staged

NEIGHBOURS = 10
DIRECTIONS = 8
SEED = 7

# Share of nearer vectors that the stopping test may expect to be seen.
CONFIDENCE = 0.97

CELL_VECTORS = 20_000
LEAF_VECTORS = 32

# Projections from which the top of the tree is built; all vectors are indexed.
SAMPLE_VECTORS = 20_000

_FOUND = "query_id long, vec_id long, score double"


def stop_ratio(confidence: float, directions: int) -> float:
    """The chi-square quantile of ``confidence`` for an even number of ``directions``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(directions // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def _split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves its widest side."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances of ``point`` to boxes."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([v.values.to_numpy(zero_copy_only=False) for v in column], np.float64)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither NULL nor zero and has only finite components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)) & some)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, confidence: float = CONFIDENCE,
) -> DataFrame:
    """The vectors found nearest to each query by Euclidean distance.

    Both tables have ``vec_id`` and ``vector``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the distance), ties to the
    smaller ``vec_id``. A query does not find rows of its own id. Vectors that are NULL,
    zero, hold a NULL or non-finite component, or have another length than
    most take no part. With fewer candidates, all are returned; without any,
    the result is empty.

    Of equal vectors only the smallest ids can be results, so no more than
    those are indexed.
    """
    known = _usable(vectors)
    length = known.agg(F.mode(F.size("vector"))).first()[0] or 0
    same = Window.partitionBy("vector").orderBy("vec_id")
    base = (known.where(F.size("vector") == length).dropDuplicates(["vec_id", "vector"])
            .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= neighbours + 1).drop("copy"))
    base = staged(base, "vectors")
    asked = _usable(queries).where(F.size("vector") == length).dropDuplicates(["vec_id"])
    directions = np.random.default_rng(SEED).standard_normal((length, DIRECTIONS))
    ratio = stop_ratio(confidence, DIRECTIONS)

    count = base.count()
    share = min(1.0, SAMPLE_VECTORS / max(1, count))
    sample = base.sample(share, SEED).limit(2 * SAMPLE_VECTORS).select("vector").toArrow()
    seen = _vectors(sample["vector"]) @ directions if sample.num_rows else np.zeros((1, DIRECTIONS))
    cells = _split(seen, max(1, math.ceil(len(seen) * CELL_VECTORS / max(CELL_VECTORS, count))))
    centres = np.array([seen[rows].mean(axis=0) for rows in cells])

    def with_cell(batches):
        for batch in batches:
            if batch.num_rows:
                points = _vectors(batch["vector"]) @ directions
                nearest = [int(np.argmin(((centres - p) ** 2).sum(axis=1))) for p in points]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(nearest, pa.int32()),
                                                  pa.array(list(points), pa.list_(pa.float64()))], ["vec_id", "vector", "cell", "point"])

    placed = "vec_id long, vector array<double>, cell int, point array<double>"
    base, asked = staged(base.mapInArrow(with_cell, placed), "cells"), staged(asked.mapInArrow(with_cell, placed), "queries")

    def search(key, rows, wanted):
        out = []
        if rows.num_rows and wanted.num_rows:
            ids, own, points = rows["vec_id"].to_numpy(), _vectors(rows["vector"]), _vectors(rows["point"])
            leaves = _split(points, LEAF_VECTORS)
            low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
            for query, vector, point, bound in zip(wanted["vec_id"].to_numpy(), _vectors(wanted["vector"]),
                                                   _vectors(wanted["point"]), wanted["bound"].to_numpy()):
                away = _distances(low, high, point)
                best: list[tuple[float, int]] = []
                for leaf in np.argsort(away):
                    worst = min(bound, best[-1][0] if len(best) == neighbours else math.inf)
                    if away[leaf] > ratio * worst ** 2:
                        break
                    inside = leaves[leaf]
                    scores = np.sqrt(((own[inside] - vector) ** 2).sum(axis=1))
                    best = sorted(best + [(s, i) for s, i in zip(scores.tolist(), ids[inside].tolist()) if i != query])[:neighbours]
                out.extend((int(query), i, s) for s, i in best)
        return pa.table({n: pa.array([r[i] for r in out], k) for i, (n, k) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    def found_in(cell_queries: DataFrame) -> DataFrame:
        columns = cell_queries.select("cell", "vec_id", "vector", "point", "bound")
        return base.groupBy("cell").cogroup(columns.groupBy("cell")).applyInArrow(search, _FOUND)

    first = staged(found_in(asked.withColumn("bound", F.lit(math.inf))), "first-neighbours")
    boxes = base.groupBy("cell").agg(*(
        F.array(*(f(F.col("point")[i]) for i in range(DIRECTIONS))).alias(n) for n, f in (("low", F.min), ("high", F.max))))
    boxes = {row["cell"]: (row["low"], row["high"]) for row in boxes.collect()}  # one row per cell
    numbers = np.array(sorted(boxes), np.int32)
    low, high = (np.array([boxes[c][i] for c in numbers.tolist()], np.float64).reshape(-1, DIRECTIONS) for i in (0, 1))

    def open_cells(batches):
        for batch in batches:
            rows = batch.to_pylist()
            found = [(n, r) for r in rows for n in numbers[_distances(low, high, np.array(r["point"])) <= ratio * r["bound"] ** 2].tolist()
                     if n != r["cell"]]
            yield pa.RecordBatch.from_pylist([{**r, "cell": n} for n, r in found], schema=batch.schema)

    bounds = first.groupBy("query_id").agg(F.count("*").alias("k"), F.max("score").alias("worst"))
    bound = F.when(F.col("k") == neighbours, F.col("worst")).otherwise(F.lit(math.inf))
    others = (asked.join(bounds, F.col("vec_id") == F.col("query_id"), "left")
              .select("vec_id", "vector", "cell", "point", F.coalesce(bound, F.lit(math.inf)).alias("bound")))
    second = found_in(others.mapInArrow(open_cells, placed + ", bound double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (first.unionByName(second).withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
