"""Near-duplicate embeddings by a forest of random projections.

Each tree splits the unit sphere again and again by random planes; vectors near a plane go down both sides, so
close vectors rarely part. Vectors of one leaf are compared, links are verified in double precision, and
the links of all trees together form groups. Within a group every pair is then looked at once to count links.
Equal vectors of a label take part once, with the number of their copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.grouping import components, connect
from feedworks.llm.storage import saved
from feedworks.llm.vectors import block_pairs, matrix, usable

TREES = 4
LEAF = 1024
#: Distance from a plane within which a vector goes down both sides.
SPILL = 0.03
BLOCK = 2048


def leaves(vectors: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each vector the leaves that it reaches in all trees."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, paths = [], []
    for tree in range(TREES):
        planes = np.random.default_rng(tree).standard_normal((depth, vectors.shape[1]))
        side = unit @ (planes / np.linalg.norm(planes, axis=1, keepdims=True)).T
        row, path = np.arange(len(unit)), np.full(len(unit), tree + TREES, np.int64)
        for level in range(depth):
            at = side[row, level]
            near = np.abs(at) < SPILL
            path = np.concatenate([path * 2 + (at > 0), path[near] * 2 + (at[near] <= 0)])
            row = np.concatenate([row, row[near]])
        rows.append(row)
        paths.append(path)
    rows, paths = np.concatenate(rows), np.concatenate(paths)
    return np.split(paths[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=len(unit)))[:-1])


def _similar(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in the two blocks of a table, and which of their pairs have a cosine of least or more."""
    vectors, block = matrix(table.column("vector")), table.column("block").to_numpy()
    left, right = (np.flatnonzero(block == table.column(side)[0].as_py()) for side in ("first", "second"))
    norms = np.sqrt((vectors * vectors).sum(1))
    near = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right]) >= least
    return left, right, near & (left[:, None] != right)


def group_vectors(rows: DataFrame, key: str, vector: str, label: str, least: float = 0.98) -> DataFrame:
    """One row per vector: key, n_links, component_id (the smallest key of its group) and kept.

    Vectors with equal labels and a cosine of least or more are linked; n_links counts a vector's links.
    Vectors without a label or direction (missing, zero, or with components that are missing or not
    finite) are linked with nothing, as are vectors of another length. Repeated keys keep a row each.
    """
    named = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    # Equal vectors of a label have one digest; rows that are linked with nothing have none.
    text = F.concat_ws(" ", F.col("vector").cast("string"), F.to_json(F.struct("label")))
    digest = F.when(usable(F.col("vector")) & F.col("label").isNotNull(), F.unhex(F.sha2(text, 256)))
    table = saved(named.withColumns({"digest": digest, "node": F.monotonically_increasing_id()}), "vectors")
    distinct = saved(
        table.where("digest is not null").groupBy("digest").agg(F.min("node").alias("node"), F.count("*").alias("copies"), F.min("key").alias("low")),
        "distinct",
    )
    able = saved(
        table.select("node", "vector", F.struct("label", F.size("vector").alias("length")).alias("label")).join(distinct.select("node", "copies"), "node"),
        "vectors",
    )
    depth = max(0, math.ceil(math.log2(max(1, able.count()) / LEAF)))

    @F.pandas_udf("array<long>")
    def reached(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            for _, part in batch.groupby(batch.map(len)):
                out[part.index] = pd.Series(leaves(np.stack(part.tolist()).astype(np.float64), depth), part.index)
            yield out

    def linked(part: pa.Table) -> pa.Table:
        left, right, near = _similar(part, least)
        a, b = np.nonzero(near)
        nodes, roots = part.column("node").to_numpy(), connect(part.num_rows, left[a], right[b])
        moved = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[roots[moved]]})

    def counted(part: pa.Table) -> pa.Table:
        left, right, near = _similar(part, least)
        counts, copies = np.zeros(part.num_rows, np.int64), part.column("copies").to_numpy()
        counts[left] += near @ copies[right]
        if part.column("first")[0] != part.column("second")[0]:
            counts[right] += copies[left] @ near
        return pa.table({"node": part.column("node"), "n": counts})

    dealt = block_pairs(able.select("node", "vector", "label", F.explode(reached("vector")).alias("leaf")), ["label", "leaf"], "node", BLOCK)
    # Dealt by block, or all blocks of a leaf would stay where the join brought the leaf.
    pairs = ["label", "leaf", "first", "second"]
    links = dealt.repartition(*pairs).groupBy(*pairs).applyInArrow(linked, "a long, b long")
    groups = saved(components(links), "groups")
    # Rows that are linked have one label, so a group's root stands for the label as well.
    members = block_pairs(able.select("node", "vector", "copies").join(groups, "node"), ["root"], "node", BLOCK)
    counts = members.repartition("root", "first", "second").groupBy("root", "first", "second").applyInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n_links"))
    rooted = distinct.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    linked_with = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
    answers = rooted.join(smallest, "root").join(counts, "node", "left").select("digest", linked_with.alias("n_links"), "component_id")
    found = table.select("key", "digest").join(answers, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return found.select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )
