"""Whitening embeddings: projections on their principal components, scaled to unit variance.

Entries are first put on a grid of integers. Sums and centred products of
integers are exact, so the covariance does not depend on how the rows are
dealt over tasks. Its pivoted Cholesky factor is triangular; a one-sided Jacobi
iteration rotates the factor's columns until they are orthogonal. Their norms
then give the eigenvalues, and the columns of unit length the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8

# An entry c becomes the integer floor(GRID * c) + OFFSET.
GRID = 1024
OFFSET = 100_000

# Largest magnitude of these integers, far beyond any embedding's.
MOST = float(1 << 40)

# Rows that a task multiplies at a time.
_ROWS = 4096

_OUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the integers of each vector with only finite entries; huge entries take ``MOST``."""
    whole = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def grid(entry: Column) -> Column:
        return F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), entry.cast("double") * GRID))) + OFFSET

    return vectors.where(F.col("vector").isNotNull() & whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("vector", grid).alias("x"))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of Arrow batches and the integers in their column ``x``, a row for each vector."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(start, _ROWS)
            yield rows, rows["x"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _products(x: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of the entries less ``centre``, exact up to 2**53.

    Each task sends one row per dimension, whatever its number of vectors.
    """
    size = len(centre)

    def multiply(batches):
        total = np.zeros((size, size))
        for _, own in _slices(batches):
            away = (own - centre).astype(np.float64)
            total += away.T @ away
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "products"])

    parts = x.select("x").mapInArrow(multiply, "i int, products array<double>")
    sums = parts.groupBy("i").agg(F.array(*(F.sum(F.col("products")[j]) for j in range(size))).alias("products"))
    return np.array([row["products"] for row in sums.orderBy("i").collect()])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite ``matrix``; triangular but for the order of its rows.

    The largest remaining diagonal entry is the next pivot. ``L`` has as many
    columns as the matrix has rank, to double precision.
    """
    rest = np.array(np.diag(matrix), np.float64)
    least = len(matrix) * np.finfo(np.float64).eps * rest.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0  # earlier pivots
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column ** 2, 0)
        rest[pivot] = 0
    return factor


def _meetings(count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rounds of disjoint pairs in which each of ``count`` columns (an even number) meets every other once."""
    seats, rounds = list(range(count)), []
    for _ in range(count - 1):
        rounds.append((np.array(seats[:count // 2]), np.array(seats[:count // 2 - 1:-1])))
        seats.insert(1, seats.pop())
    return rounds


def jacobi_columns(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of ``factor @ factor.T``, largest first.

    Pairs of columns are rotated until all are orthogonal.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    rounds = _meetings(columns.shape[1]) if columns.shape[1] else []
    turning = bool(rounds)
    while turning:
        turning = False
        for a, b in rounds:
            left, right = columns[:, a], columns[:, b]
            aa, bb, ab = (left ** 2).sum(axis=0), (right ** 2).sum(axis=0), (left * right).sum(axis=0)
            turn = np.abs(ab) > 4 * np.finfo(np.float64).eps * np.sqrt(aa * bb)
            if not turn.any():
                continue
            turning = True
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
    norms = np.sqrt((columns ** 2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    return norms[order] ** 2, columns[:, order] / norms[order]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened projections on the first principal ``components``.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are ignored. All
    vectors with only finite entries are fitted and returned, repeated ones as
    often as given; of vectors of several lengths only those of the most
    frequent length are (the longest, in a tie). The rest take no part.

    Returns a row per vector and component (numbered from 1 by falling
    variance): ``n`` (vectors fitted); ``deviation``, the sum of squares of
    ``n * x - S`` over the vector's integers ``x`` and their sums ``S`` (NULL
    beyond the range of a long); ``whitened``; ``explained``, the component's
    share of all variance; and ``identity_error``, how far the covariance of
    the whitened values is from the identity. Directions without variance are
    no components, so equal vectors or a single one give no rows.

    The driver holds one number per pair of dimensions.
    """
    x = on_grid(vectors)
    lengths = x.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).where("size > 0")
    found = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return vectors.sparkSession.createDataFrame([], _OUT)
    size, n = found
    x = x.where(F.size("x") == size)
    sums = x.agg(F.array(*(F.sum(F.col("x")[i]) for i in range(size)))).first()[0]
    centre = np.array([s // n for s in sums])  # the mean, to the next lower integer
    rest = np.array([s % n for s in sums])
    shift = rest / n
    spread = _products(x, centre) / n - np.outer(shift, shift)
    variances, directions = jacobi_columns(pivoted_cholesky(spread))
    count = min(components, len(variances))
    scales = directions[:, :count] / np.sqrt(variances[:count])
    error = float(np.abs(scales.T @ spread @ scales - np.eye(count)).max(initial=0))
    shares = variances[:count] / np.trace(spread)

    def project(batches):
        for rows, own in _slices(batches):
            away = own - centre
            real = away - shift
            large = (real ** 2).sum(axis=1) * n * n >= 2.0 ** 63
            away[large] = 0
            deviation = pa.array(((n * away - rest) ** 2).sum(axis=1), mask=large)
            each = np.repeat(np.arange(len(own)), count)
            every = lambda values, kind: pa.array(np.tile(values, len(own)), kind)
            yield pa.RecordBatch.from_arrays([
                rows["vec_id"].take(pa.array(each)), every(np.arange(1, count + 1), pa.int32()), every([n] * count, pa.int64()),
                deviation.take(pa.array(each)), pa.array((real @ scales).ravel()), every(shares, pa.float64()),
                every([error] * count, pa.float64())], [part.split()[0] for part in _OUT.split(", ")])

    return x.mapInArrow(project, _OUT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's projections on the first eight components of all of them."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whiten(table.select("vec_id", F.col("embedding").alias("vector")))
