"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import shared_dir


def _directed(edges: DataFrame) -> DataFrame:
    """Edges from the larger node to the smaller, once each, no loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def _is_finished(edges: DataFrame) -> bool:
    """Whether every node with a smaller one has a single edge, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    found = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return found.where("up > 1 OR up = 1 AND least = 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b) that has a smaller one.

    Alternates large-star and small-star steps until every component is a
    star around its smallest node: a number of steps that grows with the
    logarithm of the longest path. A node with very many edges costs sums and
    joins over its edges, never a list of them.
    """
    shared_dir(edges.sparkSession)
    edges = _directed(edges).checkpoint()
    while not _is_finished(edges):
        edges = _directed(_small_star(_directed(_large_star(edges)))).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
