"""Approximate nearest neighbours by a forest of hash strings that are matched by prefix.

Each tree gives a vector a long string of bits, one for each of its planes. A query descends in each tree
to the longest prefix that it shares with enough vectors. They are counted in a bounded sample of the table, so
the table holds at least as many. The prefix is long for queries in clusters and short for those
far from others. How many are enough is measured on the same sample, with known neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.vectors import matrix, usable

TREES = 8
BITS = 32
#: Vectors in the sample that planes are drawn from and recall is measured on, and queries among them.
SAMPLE, TRIALS = 4000, 200
RECALL = 0.97
#: Indexed vectors that one task compares with its queries.
BLOCK = 20_000


@dataclass(frozen=True)
class Forest:
    """Planes and offsets of all trees, the sorted strings of the sample in each, and how many of them a query needs.

    A cell is a prefix of a tree's strings: its bits behind a leading 1, so that 1 alone is the whole table.
    """

    planes: np.ndarray
    offsets: np.ndarray
    known: np.ndarray
    enough: int

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash strings of each vector, a row per vector and a column per tree; the first bit is the highest."""
        sides = vectors @ self.planes.T > self.offsets
        return sides.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def deepest(self, strings: np.ndarray) -> np.ndarray:
        """For each string the smallest cell that holds enough of the sample besides one vector, the query itself."""
        found = np.ones_like(strings)
        for tree, known in enumerate(self.known):
            for prefix in range(1, BITS + 1):
                head = strings[:, tree] >> BITS - prefix
                heads = known >> BITS - prefix
                held = np.searchsorted(heads, head, "right") - np.searchsorted(heads, head) > self.enough
                if not held.any():
                    break
                found[held, tree] = (1 << prefix | head)[held]
        return found


def fit(sample: np.ndarray, nearest: int) -> Forest:
    """Planes half-way between random pairs of the sample, and the fewest candidates that reach RECALL on it.

    Neighbours in the whole table are closer than in a sample of it, so recall there is higher.
    """
    draw = np.random.default_rng(5)
    a, b = sample[draw.integers(0, len(sample), (2, TREES * BITS))]
    a = np.where((a == b).all(1)[:, None], a + draw.standard_normal(a.shape), a)
    forest = Forest(a - b, ((a + b) / 2 * (a - b)).sum(1), np.zeros((TREES, 0), np.int64), nearest)
    strings, trials = forest.strings(sample), np.arange(min(TRIALS, len(sample)))
    forest = replace(forest, known=np.sort(strings.T, axis=1))
    distances = ((sample[trials, None, :] - sample[None, :, :]) ** 2).sum(2) if len(sample) <= TRIALS else (
        (sample[trials] ** 2).sum(1)[:, None] + (sample**2).sum(1) - 2 * sample[trials] @ sample.T
    )
    distances[trials, trials] = np.inf
    closest = np.argsort(distances, 1)[:, : max(0, min(nearest, len(sample) - 1))]
    while forest.enough < len(sample):
        cells = forest.deepest(strings[trials])
        unused = BITS + 1 - np.frexp(cells.astype(float))[1]
        shared = (strings[closest] >> unused[:, None] == (cells ^ 1 << BITS - unused)[:, None]).any(2)
        if shared.size and shared.mean() >= RECALL:
            break
        forest = replace(forest, enough=forest.enough * 5 // 4 + 1)
    return forest


def _search(table: pa.Table, nearest: int) -> pa.Table:
    """The nearest other rows of each query in one cell, by exact distances."""
    keys, asks = table.column("key").to_numpy(), table.column("query").to_numpy(zero_copy_only=False)
    vectors, nodes = matrix(table.column("vector")), table.column("node").to_numpy()
    rows = np.flatnonzero(~asks)
    squares = (vectors * vectors).sum(1)
    out: list[tuple[int, int, int, int, float]] = []
    for q in np.flatnonzero(asks):
        others = rows[nodes[rows] != nodes[q]]
        if not len(others):
            continue
        rough = squares[others] + squares[q] - 2 * vectors[others] @ vectors[q]
        limit = np.partition(rough, min(nearest, len(rough)) - 1)[min(nearest, len(rough)) - 1]
        others = others[rough <= limit + 1e-9 * (squares[q] + squares[others])]
        exact = np.sqrt(((vectors[others] - vectors[q]) ** 2).sum(1))
        for i in np.lexsort((keys[others], exact))[:nearest]:
            out.append((nodes[q], keys[q], nodes[others[i]], keys[others[i]], exact[i]))
    names = ["node", "query_id", "found", "vec_id", "score"]
    return pa.table([pa.array([r[i] for r in out], pa.float64() if i == 4 else pa.int64()) for i in range(5)], names)


def search(rows: DataFrame, key: str, vector: str, queries, nearest: int = 10) -> DataFrame:
    """The nearest other vectors of each query: query_id, rank (from 1), vec_id and score, the Euclidean distance.

    queries is a condition on rows that marks the queries; every row is indexed. Ties go to the smaller
    key. Vectors that are missing, zero, of another length than most, or hold components that are missing or not
    finite take no part, nor do rows without a key. key holds whole numbers.
    """
    able = rows.where(usable(F.col(vector)) & F.col(key).isNotNull())
    lengths = able.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return empty
    table = able.where(F.size(vector) == lengths["length"]).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"),
    ).withColumn("node", F.xxhash64("key", "vector"))
    sample = table.orderBy("node").limit(SAMPLE).select("node", "vector").toArrow()
    distinct = np.unique(sample.column("node").to_numpy(), return_index=True)[1]  # repeated rows are no candidates
    forest = fit(matrix(sample.column("vector"))[distinct], nearest)

    place = "array<struct<tree: int, cell: long>>"

    @F.pandas_udf(place)
    def own_cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = forest.deepest(forest.strings(np.stack(batch.tolist()))) if len(batch) else []
            # The whole table is the same in every tree, and holds all other cells.
            yield pd.Series([[{"tree": t, "cell": c} for t, c in enumerate(row)] if min(row) > 1 else [{"tree": 0, "cell": 1}] for row in map(np.ndarray.tolist, found)], dtype=object)

    asked = table.where("query").select("*", F.inline(own_cells("vector")))
    # Cells with enough of the sample are few, however large the table is.
    wanted = [(r.tree, r.cell) for r in asked.select("tree", "cell").distinct().collect()]
    levels = {}
    for tree, cell in wanted:
        levels.setdefault((tree, cell.bit_length() - 1), []).append(cell)

    @F.pandas_udf(place)
    def asked_cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [[] for _ in range(len(batch))]
            strings = forest.strings(np.stack(batch.tolist())) if len(batch) else np.zeros((0, TREES), np.int64)
            for (tree, prefix), cells in levels.items():
                own = 1 << prefix | strings[:, tree] >> BITS - prefix
                for i in np.flatnonzero(np.isin(own, cells)):
                    found[i].append({"tree": tree, "cell": int(own[i])})
            yield pd.Series(found, dtype=object)

    placed = table.select("*", F.inline(asked_cells("vector")))
    sizes = placed.groupBy("tree", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    columns = ["tree", "cell", "block", "node", "key", "vector", "query"]
    indexed = placed.join(sizes, ["tree", "cell"]).withColumn("block", F.pmod("node", F.col("blocks"))).withColumn("query", F.lit(False))
    asked = asked.join(sizes, ["tree", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = indexed.select(columns).union(asked.select(columns)).repartition("tree", "cell", "block").groupBy("tree", "cell", "block").applyInArrow(
        lambda part: _search(part, nearest), "node long, query_id long, found long, vec_id long, score double"
    )
    best = Window.partitionBy("node", "query_id").orderBy("score", "vec_id", "found")
    ranked = found.dropDuplicates(["node", "found"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
