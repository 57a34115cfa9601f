"""Groups of linked rows: within a task by numpy, over a whole table by joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.storage import saved


def pairs_within(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within consecutive groups of rows, the smaller position first."""
    ends = np.cumsum(sizes)
    later = np.repeat(ends, sizes) - np.arange(ends[-1] if len(ends) else 0) - 1
    left = np.repeat(np.arange(len(later)), later)
    return left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)


def connect(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n positions, the smallest one that the links lead to."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[left], roots[right])
        if (roots[left] == low).all() and (roots[right] == low).all():
            return roots
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (columns a and b): rows of node and root, the smallest node reachable.

    Each turn points the larger neighbours of every node at its smallest neighbour, and then its smaller
    ones, until every node points at its root; the turns grow with the logarithm of the longest chain.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _points_at_roots(now):
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = saved(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = saved(smaller.union(lowest).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def _points_at_roots(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("least"))
    return counts.where("links > 1 or (links > 0 and least = 0)").isEmpty()
