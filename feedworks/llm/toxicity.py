"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learning keeps a rate for each coordinate and an L1 penalty that leaves most weights at
zero, so the model that is sent to the tasks is a short list of features. Features count once per
text, whatever its length, so a few words decide about a long text as about a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import texts

BUCKETS = 2**21
#: Bytes of words: ASCII letters and digits, and all bytes of other letters.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BY_PLACE = texts.mix(np.arange(101, 106, dtype=np.uint64)) | np.uint64(1)
#: Inflected forms share their first letters, which count as a word of their own.
STEM = 5
PASSES = 3


def features(block: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts, and the text that each belongs to: words, stems, pairs and pairs with a gap."""
    data, starts = texts.utf8([t.lower() for t in block])
    begins, ends = texts.word_spans(data, _WORD)
    owners = np.searchsorted(starts, begins, side="right") - 1
    words = texts.hash_spans(data, begins, ends)
    stems = texts.hash_spans(data, begins, np.minimum(ends, begins + STEM)) * _BY_PLACE[4]
    pairs = [words[:-gap] * _BY_PLACE[gap - 1] + words[gap:] * _BY_PLACE[gap + 1] for gap in (1, 2)]
    kept = [owners[:-gap] == owners[gap:] for gap in (1, 2)]
    found = np.concatenate([words, stems, pairs[0][kept[0]], pairs[1][kept[1]]])
    holders = np.concatenate([owners, owners, owners[:-1][kept[0]], owners[:-2][kept[1]]])
    return ((found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64), holders


@dataclass
class Ftrl:
    """FTRL-proximal state for one model: accumulated gradients and their squares by coordinate."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0

    def __post_init__(self):
        self.z, self.n = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
        self.bias = -2.0

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / step)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features at."""
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(self.bias + weights.sum(), -30, 30))) - label
        rate = (np.sqrt(self.n[at] + error * error) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += error - rate * weights
        self.n[at] += error * error
        self.bias -= 0.01 * error


@dataclass
class Model:
    """Features with a weight, in order, their weights, and the score's constant part."""

    at: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float32)
        table[self.at] = self.weights
        return table

    def scores(self, batch: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a missing or empty text has only the constant part."""
        out = np.full(len(batch), self.bias)
        for begin, block in texts.blocks([t or "" for t in batch]):
            found, holders = features(block)
            hit = np.flatnonzero(self.table[found])
            once = np.unique(holders[hit] * BUCKETS + found[hit])
            out[begin : begin + len(block)] += np.bincount(once // BUCKETS, self.table[once % BUCKETS], len(block))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_texts(labelled: Iterator[tuple[list[str | None], list[int]]]) -> Model:
    """Several passes over labelled texts, always in the order given."""
    rows: list[tuple[np.ndarray, int]] = []
    for batch, labels in labelled:
        for begin, block in texts.blocks([t or "" for t in batch]):
            found, holders = features(block)
            found = found[np.argsort(holders, kind="stable")].astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum(np.bincount(holders, minlength=len(block)))])
            rows += [(np.unique(found[bounds[i] : bounds[i + 1]]), labels[begin + i]) for i in range(len(block))]
    state = Ftrl()
    for _ in range(PASSES):
        for at, label in rows:
            state.learn(at, label)
    at = np.flatnonzero(state.weights(np.arange(BUCKETS)))
    return Model(at, state.weights(at), float(state.bias))


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = 12_000) -> Model:
    """Learns from docs joined with labels (0 or 1) on key.

    At most about most labelled rows take part, drawn evenly by a hash of their key; one task learns
    from them in turn. Rows without a key, text or label are left out. Without any labelled row, every text
    gets the same low score.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    chosen = rows.join(F.broadcast(known), "key").select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_texts((b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        yield pa.RecordBatch.from_pydict(
            {"at": pa.array([model.at.tolist()], pa.list_(pa.int64())), "weights": pa.array([model.weights.tolist()], pa.list_(pa.float64())), "bias": [model.bias]}
        )

    found = chosen.mapInArrow(learned, "at array<long>, weights array<double>, bias double").collect()
    at, weights, bias = found[0] if found else ([], [], Ftrl().bias)
    return Model(np.array(at, np.int64), np.array(weights), bias)


def score(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that a text is toxic; NULL and empty texts get that of a text without features."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return scored(text)
