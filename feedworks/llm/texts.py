"""Batches of texts as flat numpy arrays: UTF-8 bytes, spans of words and 64-bit word hashes.

These helpers run inside Spark tasks, on one Arrow batch at a time. A batch is cut into blocks of
bounded size, so memory does not depend on how many rows Spark puts in a batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
import unicodedata

import numpy as np

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK_CHARS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class (OTHER, LETTER, NUMBER or SPACE) of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def blocks(texts: Sequence[str], size: int = BLOCK_CHARS) -> Iterator[tuple[int, Sequence[str]]]:
    """Consecutive slices of texts with their first index; at most size characters, or one longer text."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield begin, texts[begin:i]
            begin, total = i, 0
        total += len(text) + 1
    if begin < len(texts):
        yield begin, texts[begin:]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, a line feed after each, and where each text begins (with the end)."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4")
    return data, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])


def utf8(texts: Sequence[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, a line feed after each, and where each text begins (with the end)."""
    parts = [t.encode() if isinstance(t, str) else t for t in texts]
    return np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])


def word_table(digits: bool) -> bytes:
    """A table for bytes.translate that lowers ASCII letters and blanks the bytes between words.

    Words are runs of ASCII letters, all other letters and signs above U+007F and, with digits, ASCII digits.
    """
    inside = lambda b: b >= 128 or chr(b).isalpha() or (digits and chr(b).isdigit())
    return bytes(ord(chr(b).lower()) if b < 128 and inside(b) else b if inside(b) else 32 for b in range(256))


def count_words(text: bytes, table: bytes, size: int = 1 << 20) -> Counter[bytes]:
    """How often each word occurs in a UTF-8 text; a long text is split in parts of about size bytes."""
    plain, counts, begin = text.translate(table), Counter(), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + size)
        end = len(plain) if end < 0 else end
        counts.update(plain[begin:end].split())
        begin = end
    return counts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that close inputs give unrelated outputs."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order, apart from each other or touching, and not empty."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    sizes = ends - begins
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), 0xD6E8FEB86659FD93, np.uint64))
    values = _BYTE_VALUES[data[places + np.repeat(begins, sizes)]] * powers[places]
    return mix(np.add.reduceat(values, firsts) + sizes.astype(np.uint64))


def byte_places(points: np.ndarray) -> np.ndarray:
    """Where each code point begins in the UTF-8 form of the same texts (with the end)."""
    sizes = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(points: np.ndarray, starts: np.ndarray, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the pieces that a byte-pair tokenizer encodes apart from each other.

    With keep_spaces, as the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+ has it; without, as
    's|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+ has it.
    """
    kinds = char_classes()[points]
    gaps = starts[1:] - 1
    kinds[gaps] = 9
    changes = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    if not keep_spaces:
        changes |= kinds == NUMBER
    edges = np.concatenate([np.flatnonzero(changes), [len(points)]])
    begins, ends, kinds = edges[:-1], edges[1:], kinds[edges[:-1]]
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    spaced = np.concatenate([[False], (kinds[:-1] == SPACE) & (points[ends[:-1] - 1] == 32)]) & (kinds != 9)

    # An apostrophe on its own takes the letters of a contraction from the word behind it.
    quotes = np.flatnonzero((kinds == OTHER) & (ends - begins == 1) & (points[begins] == 39) & ~(spaced & keep_spaces))
    one, two = padded[begins[quotes] + 1], padded[begins[quotes] + 2]
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 2 * np.any([(one == a) & (two == b) for a, b in pairs], 0))
    quotes, taken = quotes[taken > 0], taken[taken > 0]
    begins, ends = begins.copy(), ends.copy()
    ends[quotes] += taken
    begins[quotes + 1] += taken

    if keep_spaces:
        # The last white space before a word joins it if it is a plain space, and stands alone otherwise.
        before = np.concatenate([(kinds[1:] != 9), [False]]) & (kinds == SPACE)
        begins[spaced] -= 1
        ends[before] -= 1
        alone = np.flatnonzero(before & (points[np.minimum(ends, len(points) - 1)] != 32))
        order = np.argsort(np.concatenate([begins, ends[alone]]), kind="stable")
        ends = np.concatenate([ends, ends[alone] + 1])[order]
        begins, kinds = np.concatenate([begins, edges[1:][alone] - 1])[order], np.concatenate([kinds, kinds[alone]])[order]
    kept = (kinds != 9) & (ends > begins) & (keep_spaces | (kinds != SPACE))
    return begins[kept], ends[kept]


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of bytes that inside (a flag for each byte value) marks as parts of words."""
    return runs(inside[data])


def spread(values: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked groups' values one after the other, and where each pick begins (with the end)."""
    counts = np.diff(starts)[picks]
    out = np.concatenate([[0], np.cumsum(counts)])
    return values[np.repeat(starts[picks] - out[:-1], counts) + np.arange(out[-1])], out
