"""Ranked lexical search with the Best Position Algorithm.

The documents' occurrences of the search terms are indexed once. Each task then holds the impact lists of
its own documents: for every term, its documents by falling contribution to the score. A search goes down the
lists of its terms together. A document that turns up is looked up in all other lists at once, which also marks
its places there as seen. What no document below can exceed is the sum of the contributions at the last place
of each list up to which all places are seen; once the k-th best score lies above that sum, the search ends.
The best of all tasks are ranked together, which is exact, as every document lies in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm import texts
from feedworks.llm.storage import saved

_WORDS = texts.word_table(digits=True)
#: Bytes of search texts that are served by one pass over the documents.
BLOCK_BYTES = 4_000_000
#: Occurrences that a task holds at a time.
SHARD = 1_000_000
#: Tasks whose best documents are ranked together first.
FAN_IN = 256


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, the terms in all of them, and the weight of each search term."""

    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each occurrence of a term in a document of a length adds to the score."""
        size = 50 + (50 * lengths * self.documents) // self.length
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * size))


def best(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, equal ones by rising document."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((docs[near], -scores[near]))[:k]]
    return np.lexsort((docs, -scores))[:k]


class Shard:
    """Impact lists of some documents, with direct access from a document to its places in all lists."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """Document d holds terms[starts[d]:starts[d + 1]] with their impacts."""
        self.starts, self.terms, self.impacts = starts, terms, impacts
        self.owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        self.order = np.lexsort((-impacts, terms))
        self.lists = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.places = np.empty(len(terms), np.int64)
        self.places[self.order] = np.arange(len(terms)) - self.lists[terms[self.order]]

    def search(self, wanted: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents of this shard that can be among the k best for the wanted terms, and their scores.

        Documents that score less than floor may be missing.
        """
        wanted = wanted[self.lists[wanted + 1] > self.lists[wanted]]
        sizes = self.lists[wanted + 1] - self.lists[wanted]
        slots = np.full(len(self.lists), -1)
        slots[wanted] = np.arange(len(wanted))
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        seen = np.zeros(firsts[-1] + 1, bool)
        known = np.zeros(len(self.starts) - 1, bool)
        reached = np.zeros(len(wanted), np.int64)
        docs, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 8
        while depth < sizes.max(initial=0):
            read = [self.order[self.lists[t] + depth : self.lists[t] + min(n, depth + step)] for t, n in zip(wanted, sizes) if n > depth]
            found = np.unique(self.owners[np.concatenate(read)])
            found = found[~known[found]]
            known[found] = True
            at, bounds = texts.spread(np.arange(len(self.terms)), self.starts, found)
            slot = slots[self.terms[at]]
            hit = slot >= 0
            owner = np.repeat(np.arange(len(found)), np.diff(bounds))[hit]
            added = np.zeros(len(found), np.int64)
            np.add.at(added, owner, self.impacts[at[hit]])
            seen[firsts[slot[hit]] + self.places[at[hit]]] = True
            docs, scores = np.concatenate([docs, found]), np.concatenate([scores, added])
            depth, step = depth + step, 2 * step

            limit = 0
            for i, n in enumerate(sizes):
                ahead = seen[firsts[i] + reached[i] : firsts[i + 1]]
                reached[i] += len(ahead) if ahead.all() else ahead.argmin()
                if reached[i] < n:
                    limit += self.impacts[self.order[self.lists[wanted[i]] + reached[i] - 1]]
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            if max(kth, floor) > limit:
                break
        return docs, scores


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[dict]:
    """Items as their sets of terms, in blocks of bounded size."""
    rows = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).dropna()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / BLOCK_BYTES)
    for i in range(count):
        found = defaultdict(set)
        for row in rows.where(F.pmod(F.xxhash64("item"), F.lit(count)) == i).toLocalIterator():
            found[row["item"]].update(texts.count_words(bytes(row["text"]), _WORDS))
        yield {name: sorted(terms) for name, terms in found.items() if terms}


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with a term: doc, its number of terms, and its search terms with their counts."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, block in texts.blocks(batch.column("text").to_pylist()):
                keep, sizes, terms, counts = [], [], [], []
                for i, text in enumerate(block):
                    words = texts.count_words(text, _WORDS)
                    if words:
                        held = [w for w in words if w in vocabulary]
                        keep.append(begin + i)
                        sizes.append(words.total())
                        terms.append([vocabulary[w] for w in held])
                        counts.append([words[w] for w in held])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(keep, pa.int64())), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    ["doc", "size", "terms", "counts"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(indexed, f"doc {kind}, size long, terms array<int>, counts array<long>")


def _statistics(index: DataFrame, n_terms: int) -> Corpus:
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(n_terms, np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    return Corpus(documents, max(1, length), np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64))


def _shards(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[tuple[np.ndarray, Shard]]:
    """Shards of about SHARD occurrences, with the ids of their documents."""
    held, total = [], 0
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            held.append(batch.slice(begin, 1000))
            total += len(held[-1].column("terms").flatten())
            if total >= SHARD:
                yield _shard(held, corpus)
                held, total = [], 0
    if held:
        yield _shard(held, corpus)


def _shard(held: list[pa.RecordBatch], corpus: Corpus) -> tuple[np.ndarray, Shard]:
    rows = pa.Table.from_batches(held).combine_chunks()
    flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    terms, counts = flat("terms"), flat("counts")
    sizes = np.array([n.as_py() for n in pa.compute.list_value_length(rows.column("terms"))], np.int64)
    lengths = np.repeat(rows.column("size").to_numpy(), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return rows.column("doc").to_numpy(), Shard(starts, terms, corpus.impacts(lengths, terms, counts), len(corpus.weights))


def _top(rows: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: dict, kind: str, k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    index = saved(_index(docs, vocabulary), "lexical-index")
    corpus = _statistics(index, len(vocabulary))
    names = list(items)
    wanted = [np.array([vocabulary[t] for t in terms], np.int64) for terms in items.values()]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for ids, shard in _shards(batches, corpus):
            for i, terms in enumerate(wanted):
                docs, scores = top[i]
                found, added = shard.search(terms, k, int(scores[-1]) if len(scores) == k else 0)
                docs, scores = np.concatenate([docs, ids[found]]), np.concatenate([scores, added])
                docs, scores = docs[scores > 0], scores[scores > 0]
                chosen = best(scores, docs, k)
                top[i] = docs[chosen], scores[chosen]
        for i, (docs, scores) in enumerate(top):
            yield pa.RecordBatch.from_pydict({"item": pa.array([i] * len(docs), pa.int32()), "doc": pa.array(docs, pa.int64()), "score": scores})

    found = index.mapInArrow(searched, "item int, doc long, score long")
    # With very many tasks, those of a group are ranked first, so that no item's list grows with the corpus.
    found = _top(found.withColumn("group", F.floor(F.spark_partition_id() / FAN_IN)), k, "item", "group").drop("rank", "group")
    labels = docs.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names)], f"item int, name {kind}")
    return _top(found, k, "item").join(labels, "item").select("name", "rank", "doc", "score")


def search(docs: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, k: int = 50) -> DataFrame:
    """The k documents that score highest for each item: item, rank (from 1), key and score.

    Terms are runs of letters and digits, with A-Z lower-cased. Equal scores go by rising key, an integer.
    Documents without a key, a text or a term take no part, and neither do items without an id or a term. Rows that
    repeat an item's id count as one item with the terms of all of them; repeated documents are ranked each.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")).dropna()
    kind = items.schema[item].dataType.simpleString()
    parts = [_search_block(rows, block, kind, k) for block in _blocks(items, item, item_text) if block]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"`{item}` {kind}, rank int, `{key}` long, score long")
    return reduce(DataFrame.union, parts).toDF(item, "rank", key, "score")
