"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is there, all its components are finite numbers, and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column with lists of one length, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def block_pairs(rows: DataFrame, group: list[str], node: str, most: int) -> DataFrame:
    """Deals each group into blocks of about most rows, and each row to every pair of blocks that has its own.

    Adds block, first and second: within groups of group, first and second all pairs of rows meet once.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / most).alias("blocks"))
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = dealt.withColumn("other", other).drop("blocks")
    return paired.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other")
