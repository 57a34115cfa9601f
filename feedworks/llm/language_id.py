"""Language identification with spans for texts that mix languages.

A word's script narrows the languages that it can be in. Letter triples score the word in each of
them, and the Viterbi path over the words, on which each change of language costs a penalty, cuts the text
into spans. Most texts keep to one language, which sums over the text prove at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import texts

BUCKETS = 2**16
#: Cost, in nats, of changing the language between two words.
SWITCH = 15.0
#: Score of a word in a language that is not written in its script.
FOREIGN = -30.0
UNKNOWN = "und"
#: First code points of runs of scripts: each run lasts to the next one.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """The lower case of every code point, where it is one code point."""
    return np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)], np.uint32)


def words(block: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of the words of all texts, their scripts, the letter triples of all words one after
    the other, where each word's triples begin, and where each text begins; all in code points."""
    points, starts = texts.code_points(block)
    letters = texts.char_classes()[points] == texts.LETTER
    begins, ends = texts.runs(letters)
    plain = np.concatenate([[32], np.where(letters, _lower()[points], 32)]).astype(np.uint32)
    at = np.flatnonzero(letters) + 1
    triples = plain[at - 1] * np.uint32(0x9E3779B1) + plain[at] * np.uint32(0x85EBCA77) + plain[np.minimum(at + 1, len(plain) - 1)] * np.uint32(0xC2B2AE3D)
    triples = (triples ^ triples >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    scripts = _SCRIPT[np.searchsorted(_STARTS, points[begins], side="right") - 1]
    sizes = ends - begins
    return begins, ends, scripts, triples, np.cumsum(sizes) - sizes, starts


@dataclass(frozen=True)
class Model:
    """Languages, the log probability of each letter triple in each, and which scripts each is written in."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def spans(self, batch: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """For each text its main language, the share of letters in it, and the spans (start, end, lang)."""
        for _, block in texts.blocks([t or "" for t in batch]):
            begins, ends, scripts, triples, firsts, starts = words(block)
            bounds = np.searchsorted(begins, starts)
            if not len(begins) or not self.languages:
                yield from ((UNKNOWN, 0.0, []) for _ in block)
                continue
            scores = np.stack([np.add.reduceat(row[triples], firsts) for row in self.triples], 1).astype(np.float64)
            allowed = self.scripts[scripts]
            scores = np.where(allowed | ~allowed.any(1)[:, None], scores, FOREIGN + scores.min(1)[:, None])
            for i, path in enumerate(self._paths(scores, bounds)):
                a, b = bounds[i], bounds[i + 1]
                if a == b:
                    yield UNKNOWN, 0.0, []
                    continue
                sizes = np.bincount(path, ends[a:b] - begins[a:b], len(self.languages))
                edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
                found = [
                    {"start": int(begins[a + x] - starts[i]), "end": int(ends[a + y - 1] - starts[i]), "lang": self.languages[path[x]]}
                    for x, y in zip(edges[:-1], edges[1:])
                ]
                yield self.languages[int(sizes.argmax())], float(sizes.max() / sizes.sum()), found

    def _paths(self, scores: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """The best language of each word, text by text."""
        total = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0)])
        best = (total[bounds[1:]] - total[bounds[:-1]]).argmax(1)
        owners = np.repeat(np.arange(len(best)), np.diff(bounds))
        # How much any run of words would gain in another language: the largest rise of a running sum. Two
        # neighbouring runs can share a change of language, so each has to pay for half of one.
        # Each text's sums lie far below those of the text before, so that minima do not reach over.
        gains = np.cumsum(scores - scores[np.arange(len(scores)), best[owners], None], 0)
        far = 2 * np.abs(gains).max(initial=0) + 1
        level = np.concatenate([np.zeros((1, scores.shape[1])), gains])[:-1] - far * owners[:, None]
        rises = (gains - far * owners[:, None] - np.minimum.accumulate(level, 0)).max(1)
        for i, main in enumerate(best):
            a, b = bounds[i], bounds[i + 1]
            if a == b or rises[a:b].max() <= SWITCH / 2:
                yield np.full(b - a, main)
            else:
                yield viterbi(scores[a:b])


def viterbi(scores: np.ndarray) -> np.ndarray:
    """The path of languages with the highest sum of scores, less SWITCH for every change."""
    n, k = scores.shape
    best, origin = scores[0].copy(), np.zeros((n, k), np.int32)
    same = np.arange(k)
    for t in range(1, n):
        top = int(best.argmax())
        stay = best >= best[top] - SWITCH
        origin[t] = np.where(stay, same, top)
        best = np.where(stay, best, best[top] - SWITCH) + scores[t]
    path = np.empty(n, np.int64)
    path[-1] = best.argmax()
    for t in range(n - 1, 0, -1):
        path[t - 1] = origin[t, path[t]]
    return path


def fit(labelled: DataFrame, text: str, lang: str, most: int = 4000) -> Model:
    """Learns the languages named in lang from about most texts of each, drawn by a hash of the text.

    Rows without a text or language are left out. Counts of letter triples are summed before they
    leave the tasks; what reaches the driver has at most 65,536 rows for each language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros((len(_NAMES), 0), bool))
    share = F.create_map(*(F.lit(x) for l, n in sizes.items() for x in (l, min(1.0, most / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for name, group in frame.groupby("lang"):
                total = sums.setdefault(name, np.zeros(BUCKETS + len(_NAMES), np.int64))
                for _, block in texts.blocks(group["text"].tolist()):
                    begins, ends, scripts, triples, _, _ = words(block)
                    total[:BUCKETS] += np.bincount(triples, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts, ends - begins, len(_NAMES)).astype(np.int64)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "at": at, "n": total[at]})

    counts = chosen.mapInArrow(counted, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((len(languages), BUCKETS + len(_NAMES)))
    table[[languages.index(l) for l in counts["lang"]], counts["at"].to_numpy(np.int64)] = counts["n"]
    triples = table[:, :BUCKETS] + 0.5
    scripts = table[:, BUCKETS:].T
    return Model(languages, np.log(triples / triples.sum(1)[:, None]).astype(np.float32), scripts > 0.01 * np.maximum(1, scripts.sum(0)))


def identify(text: Column, model: Model) -> Column:
    """Struct of lang, score (0 to 1: the share of letters that are in it) and spans (start, end in code points, lang).

    lang is one of the model's languages, or und for a text that is missing or has no letter.
    """

    @F.pandas_udf("lang string, score double, spans array<struct<start: long, end: long, lang: string>>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(model.spans(batch.tolist()))
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    # Spark would otherwise run it once more for each filter on its result.
    return identified.asNondeterministic()(text)
