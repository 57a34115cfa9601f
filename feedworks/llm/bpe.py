"""Byte-pair encoding of many words at once: ranked merges folded over the byte arrays of distinct words.

Words of similar length form the rows of a matrix of symbols. Each pass joins, in every row, the
leftmost pair of the lowest rank, which is the order in which tokenizer libraries merge.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from feedworks.llm.texts import hash_spans, spread

NONE = np.int32(2**31 - 1)
#: Stands right of a row's last symbol; no vocabulary here has so many tokens.
PAD = 2**16 - 1
#: Longer words go to the tokenizer library, whose time does not grow with the square of the length.
LONGEST = 256
_WIDTHS = np.array([2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONGEST])


class Lookup:
    """Positions of unsigned 32-bit keys, for whole arrays at once; position 0 stands for a missing key.

    slots maps hashed keys to positions; keys whose slot is taken are in the next table.
    """

    def __init__(self, keys: list[int]):
        self.keys = np.array([2**32 - 1, *keys], np.uint32)
        self.slots: list[np.ndarray] = []
        left, size = np.arange(1, len(self.keys), dtype=np.int32), 2**21
        while len(left):
            slots = np.zeros(size, np.int32)
            slots[self._slot(self.keys[left], size)] = left
            left = left[slots[self._slot(self.keys[left], size)] != left]
            self.slots.append(slots)
            size = 2**14 if len(self.slots) < 6 else size * 2

    @staticmethod
    def _slot(keys: np.ndarray, size: int) -> np.ndarray:
        return (keys * np.uint32(2654435769)) >> np.uint32(33 - size.bit_length())

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(keys.shape, np.int32)
        for slots in self.slots:
            at = slots[self._slot(keys, len(slots))]
            np.copyto(found, at, where=self.keys[at] == keys)
        return found


@dataclass(frozen=True)
class Merges:
    """Pairs of symbols that merge: their ranks and results by position; symbols of single bytes."""

    pairs: Lookup
    ranks: np.ndarray
    results: np.ndarray
    inner: np.ndarray
    final: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The position of each pair: 0, whose rank is NONE, if it does not merge."""
        return self.pairs(left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32))


def _merges(pairs: dict[tuple[int, int], tuple[int, int]], inner: Sequence[int], final: Sequence[int]) -> Merges:
    values = np.array([(NONE, 0), *pairs.values()], np.int32)
    keys = Lookup([a << 16 | b for a, b in pairs])
    return Merges(keys, values[:, 0].copy(), values[:, 1].copy(), np.array(inner, np.int32), np.array(final, np.int32))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def rank_merges(ranks: dict[bytes, int]) -> Merges:
    """Merges of a rank file: two tokens merge if their joined bytes are a token, whose id is the rank."""
    pairs = {
        (ranks[token[:i]], ranks[token[i:]]): (rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    single = [ranks[bytes([b])] for b in range(256)]
    return _merges(pairs, single, single)


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(moved)) for b in range(256)]


def word_merges(model: str) -> Merges:
    """Merges of a tokenizers JSON file's content whose words end in a suffix symbol."""
    spec = json.loads(model)["model"]
    vocab, end = spec["vocab"], spec["end_of_word_suffix"]
    pairs: dict[tuple[int, int], tuple[int, int]] = {}
    for rank, merge in enumerate(spec["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        pairs.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
    letters = byte_letters()
    return _merges(pairs, [vocab[c] for c in letters], [vocab[c + end] for c in letters])


def fold(symbols: np.ndarray, sizes: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row of symbols (sizes of them, then PAD) until no pair merges; returns rows and their new sizes."""
    done, counts = symbols.copy(), sizes.copy()
    if symbols.shape[1] < 2 or not len(symbols):
        return done, counts
    rows, columns = np.arange(len(symbols)), np.arange(symbols.shape[1])
    ranks = merges.ranks[merges.find(symbols[:, :-1], symbols[:, 1:])]
    while True:
        at = ranks.argmin(1)
        live = ranks[np.arange(len(rows)), at] != NONE
        if not live.all():
            done[rows[~live]] = symbols[~live]
            counts[rows[~live]] = sizes[~live]
            rows, symbols, sizes, ranks, at = rows[live], symbols[live], sizes[live], ranks[live], at[live]
        if not len(rows):
            return done, counts
        here = np.arange(len(rows))
        merged = merges.results[merges.find(symbols[here, at], symbols[here, at + 1])]
        later = columns[:-1] > at[:, None]
        symbols = np.concatenate([np.where(later, symbols[:, 1:], symbols[:, :-1]), np.full((len(rows), 1), PAD, symbols.dtype)], 1)
        symbols[here, at] = merged
        ranks = np.concatenate([np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1]), np.full((len(rows), 1), NONE)], 1)
        ranks[here, at] = merges.ranks[merges.find(merged, symbols[here, at + 1])]
        before = at > 0
        ranks[here[before], at[before] - 1] = merges.ranks[merges.find(symbols[here[before], at[before] - 1], merged[before])]
        sizes = sizes - 1


def word_rows(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray):
    """Groups of words of similar length: their indices and byte matrices (what lies right of a word is arbitrary)."""
    group = np.searchsorted(_WIDTHS, sizes)
    for g in np.unique(group[sizes <= LONGEST]):
        rows = np.flatnonzero(group == g)
        yield rows, data[np.minimum(begins[rows, None] + np.arange(_WIDTHS[g]), len(data) - 1)]


def encode_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, merges: Merges, encode_long: Callable[[bytes], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words, one after the other, and where each word's ids begin (with the end).

    encode_long gives the ids of the bytes of a word longer than LONGEST.
    """
    sizes = ends - begins
    counts = np.zeros(len(begins), np.int64)
    parts = []
    for rows, letters in word_rows(data, begins, sizes):
        places, size = np.arange(letters.shape[1]), sizes[rows, None]
        symbols = np.where(places < size - 1, merges.inner[letters], np.where(places == size - 1, merges.final[letters], PAD))
        symbols, counts[rows] = fold(symbols, sizes[rows], merges)
        parts.append((rows, symbols))
    for row in np.flatnonzero(sizes > LONGEST):
        ids = np.array(encode_long(data[begins[row] : ends[row]].tobytes()), np.int64)
        counts[row] = len(ids)
        parts.append((np.array([row]), ids[None]))
    starts = np.concatenate([[0], np.cumsum(counts)])
    ids = np.zeros(starts[-1], np.uint32)
    for rows, symbols in parts:
        places = np.arange(symbols.shape[1])
        kept = places < counts[rows, None]
        ids[(starts[rows, None] + places)[kept]] = symbols[kept]
    return ids, starts


class WordMemory:
    """What some function gives for distinct words; remembers up to about keep words from batch to batch.

    The function takes bytes with the begins and ends of words in them, and returns the words' values
    one after the other and where each word's values begin (with the end).
    """

    def __init__(self, work: Callable[..., tuple[np.ndarray, np.ndarray]], keep: int = 500_000):
        self.work, self.keep = work, keep
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.values, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, its place among starts; it holds until the next call."""
        if len(self.hashes) > self.keep:
            self._forget()
        hashes, first, inverse = np.unique(hash_spans(data, begins, ends), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes
        if new.any():
            values, starts = self.work(data, begins[first[new]], ends[first[new]])
            known = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(known, kind="stable")
            starts = np.concatenate([self.starts[:-1], starts + len(self.values)])
            self.values, self.starts = spread(np.concatenate([self.values, values]), starts, order)
            self.hashes = known[order]
        return np.searchsorted(self.hashes, hashes)[inverse]
