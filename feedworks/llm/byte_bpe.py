"""Byte-level BPE encoding and decoding of a text column.

Ranked merges are folded over the byte arrays of distinct words; decoding concatenates the bytes of
the tokens. Both are narrow: no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.llm import bpe, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _words(lines: bytes) -> bpe.WordMemory:
    ranks = bpe.read_ranks(lines)
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    merges = bpe.rank_merges(ranks)
    return bpe.WordMemory(lambda *words: bpe.encode_words(*words, merges, lambda word: library.encode_ordinary(word.decode())))


@lru_cache(maxsize=2)
def _pieces(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    ranks = bpe.read_ranks(lines)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])


def encode_texts(batch: list[str | None], lines: bytes) -> Iterator[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers; none for a missing text."""
    for _, block in texts.blocks([t or "" for t in batch]):
        points, starts = texts.code_points(block)
        begins, ends = texts.split_words(points, starts, keep_spaces=True)
        places = texts.byte_places(points)
        data = texts.utf8(block)[0]
        words = _words(lines)
        picks = words(data, places[begins], places[ends])
        ids, offsets = texts.spread(words.values, words.starts, picks)
        ids = ids.astype("<u4", copy=False)
        bounds = offsets[np.searchsorted(begins, starts)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield ids[a:b].tobytes()


def encode(text: Column, lines: bytes) -> Column:
    """Binary column of token ids (little-endian unsigned 32-bit); NULL and empty texts give no ids.

    lines is the content of a .tiktoken rank file: under a megabyte, sent to the tasks with the function.
    """

    @F.pandas_udf("binary")
    def encoded(batch: pd.Series) -> pd.Series:
        return pd.Series(list(encode_texts(batch.tolist(), lines)), dtype=object)

    return encoded(text)


def decode(ids: Column, lines: bytes) -> Column:
    """Binary column of the bytes that the ids stand for; NULL gives no bytes. An unknown id is an error."""

    @F.pandas_udf("binary")
    def decoded(batch: pd.Series) -> pd.Series:
        data, starts = _pieces(lines)
        picks = (np.frombuffer(x or b"", "<u4").astype(np.int64) for x in batch)
        return pd.Series([texts.spread(data, starts, x)[0].tobytes() for x in picks], dtype=object)

    return decoded(ids)
