"""Near-duplicate texts by a chosen-path similarity join over word shingles.

Each distinct set of shingles has a row of minwise hashes. In each tree of the join, a node picks a few
coordinates of that row, and sets that agree in one of them meet in a child. Small nodes are compared
exhaustively by short sketches, large ones branch again. What this links loosely forms families, within
which full shingle sets decide: no link between different texts is taken from an estimate.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm import texts
from feedworks.llm.grouping import components, connect, pairs_within
from feedworks.llm.storage import saved

WORDS = 5
#: Links need 100 * intersection >= SIMILAR * union.
SIMILAR = 75
COORDINATES = 64
TREES = 9
DEPTH = 4
#: Sets in a node that is compared exhaustively.
LEAF = 64
#: Sketches of sets that are similar agree in fewer places about once in 30,000 times.
AGREE = 34
#: Shingles in the sets that one task compares with each other.
BLOCK = 2**18

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_PLACES = texts.mix(np.arange(11, 11 + WORDS, dtype=np.uint64)) | np.uint64(1)
_FACTORS = texts.mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingles(batch: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text with fewer words has one, without words none."""
    for _, block in texts.blocks([t or "" for t in batch]):
        data, starts = texts.utf8(block)
        data = _LOWER[data]
        begins, ends = texts.word_spans(data, ~_SPACE)
        words = texts.hash_spans(data, begins, ends)
        bounds = np.searchsorted(begins, starts)
        found = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            found += words[i : len(found) + i] * _PLACES[i]
        found = texts.mix(found)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(found[a : b - WORDS + 1])
            else:
                whole = (words[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)
                yield texts.mix(np.array([whole] if b > a else [], np.uint64))


def minwise(values: np.ndarray) -> np.ndarray:
    """The smallest of the values under each of COORDINATES scrambles, in pieces that fit the cache."""
    parts = [(values[i : i + 4096, None] * _FACTORS).min(0) for i in range(0, len(values), 4096)]
    return (np.min(parts, 0) >> np.uint64(32)).astype(np.uint32)


def describe(batch: list[str | None]) -> pd.DataFrame:
    """For each text its number of shingles, an id of their set, its minwise hashes and their low bytes."""
    rows = []
    for values in shingles(batch):
        if len(values):
            low = minwise(values)
            identity = texts.mix(np.array([texts.mix(values).sum() + np.uint64(len(values))]))[0]
            rows.append((len(values), int(identity.view(np.int64)), low.view(np.int32), low.astype(np.uint8).tobytes()))
        else:
            rows.append((0, None, None, None))
    found = pd.DataFrame(rows, columns=["n_shingles", "set_id", "minwise", "sketch"], dtype=object)
    return found.assign(n_shingles=found["n_shingles"].astype("int64"), set_id=pd.array(found["set_id"].tolist(), dtype="Int64"))


def _roots() -> list[tuple[int, int]]:
    """The coordinates that the root of each tree picks: on average 100 / SIMILAR, at least one."""
    draw = random.Random(7)
    picks = [[i for i in range(COORDINATES) if draw.random() < 100 / SIMILAR / COORDINATES] for _ in range(TREES)]
    return [(tree, i) for tree, found in enumerate(picks) for i in found or [draw.randrange(COORDINATES)]]


def _branch(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The children of large nodes: each node picks its own coordinates, 100 / SIMILAR on average."""
    chance = int(2**30 * 100 / SIMILAR / COORDINATES)
    picked = F.filter(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.pmod(F.xxhash64("node", i), F.lit(2**30)) < chance)
    keys = F.transform(picked, lambda i: F.xxhash64("node", i, F.get("minwise", i)))
    return members.join(sets.select("set_id", "minwise"), "set_id").select("set_id", F.explode(keys).alias("node"))


def _compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within nodes: sets whose sketches agree often enough, each linked to one set of its group."""
    for batch in batches:
        members = batch.column(0)
        sizes = np.diff(members.offsets.to_numpy())
        flat = members.flatten()
        ids = flat.field(0).to_numpy()
        sketches = np.frombuffer(b"".join(flat.field(1).to_pylist()), np.uint8).reshape(-1, COORDINATES)
        left, right = pairs_within(sizes)
        near = np.concatenate(
            [(sketches[left[i : i + 2**18]] == sketches[right[i : i + 2**18]]).sum(1) >= AGREE for i in range(0, len(left), 2**18)] or [np.zeros(0, bool)]
        )
        roots = connect(len(ids), left[near], right[near])
        moved = roots != np.arange(len(ids))
        yield pa.RecordBatch.from_pydict({"a": ids[moved], "b": ids[roots[moved]]})


def loose_links(sets: DataFrame) -> DataFrame:
    """Links between sets that may be similar, by walking the trees level by level."""
    keys = [F.xxhash64(F.lit(tree), F.lit(i), F.get("minwise", F.lit(i))) for tree, i in _roots()]
    nodes = sets.select("set_id", F.explode(F.array(*keys)).alias("node"))
    found = []
    for level in range(DEPTH):
        nodes = saved(nodes, "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("set_id").alias("first")).where("size > 1")
        sized = saved(nodes.join(sizes, "node"), "members")
        leaves = sized.where(F.col("size") <= LEAF).join(sets.select("set_id", "sketch"), "set_id")
        groups = leaves.groupBy("node").agg(F.collect_list(F.struct("set_id", "sketch")).alias("members")).select("members")
        found.append(groups.mapInArrow(_compare_leaves, "a long, b long"))
        large = sized.where(F.col("size") > LEAF)
        if level == DEPTH - 1:
            # Sets that agreed all the way down are close; their full sets are compared later on.
            found.append(large.select(F.col("set_id").alias("a"), F.col("first").alias("b")))
        elif large.isEmpty():
            break
        else:
            nodes = _branch(large.select("set_id", "node"), sets)
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def similar_sets(sets: list[np.ndarray], probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a probe and another set that are similar, and how close each set is to the others in all.

    probes flags the sets to compare with all others. Shared shingles are counted over the lists of
    the sets that hold each shingle.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owners[np.argsort(shingle, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    begins = np.cumsum(sizes) - sizes
    left, right, closeness = [], [], np.zeros(len(sets))
    for i in np.flatnonzero(probes):
        shared = np.bincount(texts.spread(holders, starts, shingle[begins[i] : begins[i] + sizes[i]])[0], minlength=len(sets))
        union = sizes + sizes[i] - shared
        closeness[i] = (shared / union).sum()
        links = np.flatnonzero(100 * shared >= SIMILAR * union)
        left.append(np.full(len(links), i))
        right.append(links)
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)]), closeness


def _compare_sets(table: pa.Table) -> pa.Table:
    """Links between the sets of one group, as few as connect them, and its most central set (b is NULL)."""
    ids, probes = table.column("set_id").to_numpy(), table.column("probe").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    left, right, closeness = similar_sets(sets, probes)
    roots = connect(len(ids), left, right)
    moved = np.flatnonzero(roots != np.arange(len(ids)))
    center = [int(ids[closeness.argmax()])]
    return pa.table({"a": pa.array([*ids[moved].tolist(), *center], pa.int64()), "b": pa.array([*ids[roots[moved]].tolist(), None], pa.int64())})


def exact_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family.

    sets has family, set_id, n_shingles and shingles (binary). A family of more than BLOCK shingles is dealt into blocks.
    Each block is compared within itself and names its most central set; these are compared with the
    whole family, which gathers most of it around them. What is left outside the family's largest
    group is compared with the whole family as well, so no link is missed, and large families of close
    copies do not need all pairs.
    """
    sizes = sets.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    dealt = saved(sets.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))), "families")
    within = dealt.select("family", "block", "set_id", "shingles", F.lit(True).alias("probe"))
    # Dealt by block, or all blocks of a family would stay where the join brought the family.
    found = saved(within.repartition("family", "block").groupBy("family", "block").applyInArrow(_compare_sets, "a long, b long"), "compared")
    links = found.where("b is not null")
    split = dealt.where("blocks > 1")
    if split.isEmpty():
        return links
    probes = split.join(found.where("b is null").select(F.col("a").alias("set_id")), "set_id", "left_semi")
    links = links.union(_probe(split, probes))
    groups = components(links)
    grouped = split.select("family", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    largest = grouped.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", "count").alias("largest"))
    outside = grouped.join(largest, "family").where("root != largest").select("set_id")
    return links.union(_probe(split, split.join(outside, "set_id", "left_semi")))


def _probe(split: DataFrame, probes: DataFrame) -> DataFrame:
    """Links between probes and all sets of their families, in blocks of either."""
    parts = probes.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"))
    part = lambda: F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    members = split.join(parts, "family").select("family", "block", part().alias("part"), "set_id", "shingles", F.lit(False).alias("probe"))
    sent = probes.join(parts, "family").select(
        "family", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"), "set_id", "shingles", F.lit(True).alias("probe"),
    )
    both = members.union(sent).repartition("family", "block", "part").groupBy("family", "block", "part")
    return saved(both.applyInArrow(_compare_sets, "a long, b long"), "probed").where("b is not null")


def group_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: key, n_shingles, component_id (the smallest key of its group) and kept.

    Documents are linked if they share three quarters of their distinct shingles of five words, in lower
    case; groups are what links connect. Texts that are missing or have no words are groups of their own, as are
    rows without a key, whose component_id is NULL. Repeated keys keep a row each. key holds whole numbers.
    """

    @F.pandas_udf("n_shingles long, set_id long, minwise array<int>, sketch binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield describe(batch.tolist())

    @F.pandas_udf("set_id long, shingles binary")
    def full_sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.tolist()
            ids = describe(values)["set_id"]
            yield pd.DataFrame({"set_id": ids, "shingles": [s.tobytes() for s in shingles(values)]})

    # Else Spark would run it on every text, to tell which results are there.
    full_sets = full_sets.asNondeterministic()
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = saved(rows.select("key", described("text").alias("d")).select("key", "d.*"), "described")
    sets = found.where("set_id is not null").groupBy("set_id").agg(
        F.min("key").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("minwise").alias("minwise"), F.first("sketch").alias("sketch")
    )
    sets = saved(sets, "sets")
    families = components(loose_links(sets)).select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    wanted = sets.select("set_id", "first", "n_shingles").join(families, "set_id")
    texts_wanted = rows.join(wanted.select(F.col("first").alias("key")).distinct(), "key", "left_semi").select(full_sets("text").alias("s")).select("s.*")
    full = texts_wanted.dropDuplicates(["set_id"]).join(wanted.drop("first"), "set_id")
    groups = components(exact_links(full)).withColumnRenamed("node", "set_id")
    grouped = sets.select("set_id", "first").join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = saved(grouped.join(smallest, "root").select("set_id", "component_id"), "labels")
    labelled = found.select("key", "n_shingles", "set_id").join(labels, "set_id", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return labelled.select(F.col("key").alias(key), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))
    )


def drop_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """docs with one document of each group of near-duplicates: that with the smallest key.

    Rows that share a key stay or go together.
    """
    dropped = group_duplicates(docs, key, text).groupBy(key).agg(F.max("kept").alias("kept")).where("not kept").select(key)
    return docs.join(dropped, key, "left_anti")
