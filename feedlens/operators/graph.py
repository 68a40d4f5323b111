"""Connected components of an undirected graph with DataFrame operations.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds whatever the diameter. Each step is one grouping and one
join; the edge set is checkpointed after every step so the plan (and the
lineage a lost executor would recompute) stays one round long.

At convergence every component is a star around its smallest vertex, so the
component label is the smallest vertex id in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import shared_root


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self loops dropped, each once."""
    return (pairs.where(F.col("x") != F.col("y"))
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of N(u) + u."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalise(both.join(smallest, "u")
                      .where(F.col("v") > F.col("u"))
                      .select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(smallest, "a")
    return _normalise(
        joined.select(F.col("b").alias("x"), F.col("m").alias("y")).unionByName(
            joined.select(F.col("a").alias("x"), F.col("m").alias("y"))))


def _same(left: DataFrame, right: DataFrame) -> bool:
    """Equality of two checkpointed edge sets (each without repeats): equal
    sizes and one side contained in the other."""
    return left.count() == right.count() and left.exceptAll(right).isEmpty()


def connected_components(spark: SparkSession, vertices: DataFrame,
                         edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices``: column ``id``; ``edges``: columns ``src``, ``dst`` of the same
    type. Returns ``id, component`` for every vertex.
    """
    shared_root(spark)  # makes sure checkpoints go to the shared folder
    current = _normalise(edges.select(F.col("src").alias("x"),
                                      F.col("dst").alias("y"))).checkpoint()
    for _ in range(max_rounds):
        step = _large_star(current).checkpoint()
        step = _small_star(step).checkpoint()
        if _same(current, step):
            current = step
            break
        current = step
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (vertices.select("id").distinct()
            .join(parent, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
