"""Packing of tokenized documents into fixed windows with minimum bin slack.

Each partition streams its documents through a bounded pool of pieces. A window takes the largest
piece, and a subset-sum dynamic program over the multiset of the other lengths, kept as the bits of an
integer, finds the selection that fills the rest best. Windows are written as soon as they are full, so
a partition holds one pool in memory, and a repeated task gives the same windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import word_tokens

#: Pieces in the pool before windows are filled; with so many lengths nearly every window fills exactly.
POOL = 2048

Piece = tuple[object, int, np.ndarray, int]


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to capacity as can be, not above it."""
    reach, steps, full = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        steps.append((length, reach))
        for _ in range(min(counts[length], capacity // length)):
            grown = (reach | reach << length) & full
            if grown == reach:
                break
            reach = grown
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Pool:
    """Pieces shorter than a window, by length."""

    def __init__(self, window: int):
        self.window, self.pieces, self.size = window, defaultdict(list), 0

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece[2])].append(piece)
        self.size += 1

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.size -= 1
        return piece

    def fill(self) -> list[Piece]:
        """Takes the largest piece and the best selection for the rest of its window."""
        chosen = [self.take(max(self.pieces))]
        rest = self.window - len(chosen[0][2])
        for length, count in best_fill({k: len(v) for k, v in self.pieces.items()}, rest).items():
            chosen += [self.take(length) for _ in range(count)]
        return chosen

    def cut(self, chosen: list[Piece]) -> Iterator[list[Piece]]:
        """Fills what is left of a window with the head of another piece.

        With no piece left, cuts the window's content into sequences whose lengths are powers of two.
        """
        slack = self.window - sum(len(p[2]) for p in chosen)
        if slack and self.pieces:
            doc, start, ids, total = self.take(max(self.pieces))
            chosen.append((doc, start, ids[:slack], total))
            self.add((doc, start + slack, ids[slack:], total))
            slack = 0
        if not slack:
            yield chosen
            return
        left = self.window - slack
        while left:
            room, sequence = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc, start, ids, total = chosen.pop()
                sequence.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    chosen.append((doc, start + room, ids[room:], total))
                room -= len(sequence[-1][2])
            yield sequence


def pack(documents: Iterator[tuple[object, np.ndarray]], window: int) -> Iterator[list[Piece]]:
    """Sequences of (document, start, ids, document length) that hold every id once.

    All sequences are full, but for the last few of a stream, whose lengths are powers of two.
    """
    pool = Pool(window)
    for doc, ids in documents:
        rest = len(ids) - len(ids) % window
        for start in range(0, rest, window):
            yield [(doc, start, ids[start : start + window], len(ids))]
        if rest < len(ids):
            pool.add((doc, rest, ids[rest:].copy(), len(ids)))
        while pool.size >= POOL:
            chosen = pool.fill()
            yield from pool.cut(chosen)
    while pool.size:
        yield from pool.cut(pool.fill())


def pack_documents(docs: DataFrame, key: str, text: Column, model: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the token ids of all documents, each closed by end_id, into sequences of window ids.

    Returns a row per piece: the key's value, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence. Sequences are full,
    but for at most one of each smaller power of two in each partition, so nothing needs padding. Missing and empty texts have
    just the end_id; repeated keys are documents of their own; other columns are left behind.
    """
    kind = docs.schema[key].dataType
    schema = f"`{key}` {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents():
            for batch in batches:
                for doc, ids in zip(batch.column(0).to_pylist(), word_tokens.token_ids(batch.column(1).to_pylist(), model)):
                    yield doc, np.append(ids, np.uint32(end_id))

        first = TaskContext.get().partitionId() << 33
        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(list(c), t or key_type) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names)

        for number, sequence in enumerate(pack(documents(), window)):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, first + number, offset))
                offset += len(ids)
            if len(rows) >= 4096:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(kind)
    return docs.select(F.col(key), text.alias("text")).mapInArrow(packed, schema)
