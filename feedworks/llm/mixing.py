"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as long as all documents together. Each source is dealt into shards of bounded size, and blocks of
equal length are given to the shards by highest quotients, as seats are to parties. A shard's documents stand in
a seeded order, and the mix takes its blocks from the front; a shard that has to give more than it holds begins again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.storage import saved

#: Words of a shard, about.
SHARD = 100_000
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; a missing text has none."""
    # Each word shrinks to a sign with the white space around it, which takes less memory than a list of words.
    word = SPACE.replace("[", "[^")
    marks = F.length(F.regexp_replace(text, f"{SPACE}*+{word}++{SPACE}*+", "x"))
    return F.when(text.rlike(word), marks).otherwise(0).cast("long")


def ranked(sources: DataFrame) -> DataFrame:
    """sources (one row each) with their place, from 0, by code point, a missing source last.

    Sorted parts are numbered by themselves and moved on by the sizes of the parts before, so no task sees all.
    """
    parts = saved(sources.orderBy(F.asc_nulls_last("source")).withColumn("part", F.spark_partition_id()), "sorted-sources")
    sizes = dict(sorted((r["part"], r["count"]) for r in parts.groupBy("part").count().collect()))
    before = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    moved = F.create_map(*(F.lit(x).cast("long") for pair in before.items() for x in pair)) if before else F.lit(None)
    number = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source")))
    return parts.withColumn("place", number - 1 + F.coalesce(moved[F.col("part").cast("long")], F.lit(0))).drop("part") if before else sources.withColumn("place", F.lit(0))


def with_targets(sources: DataFrame, most: float) -> DataFrame:
    """Adds target: the share of all words that weight gives each source, at most most times its words.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    limit = F.col("words") * most
    total = float(sources.agg(F.sum("words")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = limit <= F.lit(level) * F.col("weight")
        taken, free, count = sources.agg(
            F.sum(F.when(capped, limit).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count_if(capped)
        ).first()
        if count == full or not free:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))
        level, full = (total - taken) / free, count


def apportion(cells: DataFrame, votes: str, seats: int, order: list[str]) -> DataFrame:
    """Adds seats, which sum up to the given number: they go to the highest of the quotients votes / (2 * seats + 1).

    That is the same as rounding votes by a common divisor, which is searched for with sums over all cells. Equal
    quotients go by order.
    """
    held = lambda divisor: F.floor(F.col(votes) / F.lit(float(divisor)) + 0.5).cast("long")
    most = float(cells.agg(F.max(votes)).first()[0] or 0)
    if not most or not seats:
        return cells.withColumn("seats", F.lit(0).cast("long"))
    # With low the largest cell alone has enough seats, with high nobody has one.
    low, high = most / (seats + 1), 4 * most
    while high / low > 1 + 1e-12:
        divisors = np.geomspace(low, high, 34)[1:-1]
        sums = cells.agg(*(F.sum(held(d)) for d in divisors)).first()
        for divisor, count in zip(divisors, sums):
            if count == seats:
                return cells.withColumn("seats", held(divisor))
        low = max([low, *(d for d, n in zip(divisors, sums) if n > seats)])
        high = min([high, *(d for d, n in zip(divisors, sums) if n < seats)])
    # What is left are seats with equal quotients.
    given = cells.withColumn("seats", held(high))
    missing = seats - given.agg(F.sum("seats")).first()[0]
    tied = given.where(held(low) > F.col("seats")).orderBy(*(F.asc_nulls_last(c) for c in order)).limit(int(missing))
    more = tied.select(*(F.col(c).alias(f"tied_{c}") for c in order), F.lit(1).alias("more"))
    same = [F.col(c).eqNullSafe(F.col(f"tied_{c}")) for c in order]
    joined = given.join(more, same, "left").withColumn("seats", F.col("seats") + F.coalesce("more", F.lit(0)))
    return joined.select(*cells.columns, "seats")


def mix(docs: DataFrame, key: str, text: str, source: str, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, block: int = 16, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes: key, size, source_size, target (of the source) and taken, in words.

    Sources in the order of their names, a missing one last, have the weights in turn. No document is taken more than
    most times. Missing and empty texts have size 0. Repeated rows are documents of their own. The same rows
    give the same mix on every run.
    """
    sized = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "document-sizes")
    sources = ranked(sized.groupBy("source").agg(F.sum("size").alias("words")))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = saved(with_targets(saved(sources.withColumn("weight", weight), "weighed-sources"), most), "source-targets")

    named = sources.select(F.col("source").alias("name"), "place", "words", "target")
    draw = F.xxhash64("key", F.lit(seed))
    dealt = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("draw", draw)
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("draw"), F.ceil((F.col("words") + 1) / SHARD))).drop("source", "name")
    cells = dealt.groupBy("place", "shard").agg(F.sum("size").alias("held"), F.first("words").alias("all"), F.first("target").alias("goal"))
    cells = saved(cells.withColumn("votes", F.when(F.col("all") > 0, F.col("goal") * F.col("held") / F.col("all")).otherwise(0.0)), "shard-votes")
    seats = round((cells.agg(F.sum("held")).first()[0] or 0) / block)
    quotas = apportion(cells, "votes", seats, ["place", "shard"]).select("place", "shard", "held", F.least(F.col("seats") * block, F.col("held") * most).alias("quota"))

    order = Window.partitionBy("place", "shard").orderBy("draw", "key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(quotas, ["place", "shard"]).withColumn("end", F.sum("size").over(order))
    rest = F.expr("quota % nullif(held, 0)") - (F.col("end") - F.col("size"))
    taken = F.expr("quota div nullif(held, 0)") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(
        F.col("key").alias(key), "size", F.col("words").alias("source_size"), "target", F.when(F.col("held") > 0, taken).otherwise(0).cast("long").alias("taken")
    )
