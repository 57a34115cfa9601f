"""Token ids of whole texts under a lower-casing word BPE vocabulary, equal to those of the tokenizers library."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from feedworks.llm import bpe, texts

#: How a letter takes part in normalising: PLAIN ones stay as they are, JOINING ones can melt into the letter before
#: them, CHANGING ones become others, and UNKNOWN ones are newer than Python's tables.
PLAIN, JOINING, CHANGING, UNKNOWN = range(4)
#: The one letter whose lower case is two code points, and those.
DOTTED_I, DOTTED_I_LOWER = "\u0130", "i\u0307"


@lru_cache(maxsize=2)
def library(model: str):
    """The tokenizer of a tokenizers JSON file's content."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model)


@lru_cache(maxsize=2)
def special_tokens(model: str) -> tuple[str, ...]:
    """Strings that are one token wherever they stand in a text."""
    return tuple(token.content for token in library(model).get_added_tokens_decoder().values())


def _library_ids(model: str, text: str) -> list[int]:
    return library(model).encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _words(model: str) -> bpe.WordMemory:
    merges = bpe.word_merges(model)
    return bpe.WordMemory(lambda *words: bpe.encode_words(*words, merges, lambda word: _library_ids(model, word.decode())))


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point, the lower case and the part it takes in normalising."""
    lower, parts = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, np.uint8)
    parts[0x1161:0x1176] = parts[0x11A8:0x11C3] = JOINING  # vowels and finals of Korean syllables
    for c in range(0x110000):
        letter = chr(c)
        small = letter.lower()
        if small != letter:
            lower[c] = ord(small[0])
        if unicodedata.combining(letter):
            parts[c] = JOINING
        elif unicodedata.category(letter) == "Cn":
            parts[c] = UNKNOWN
        made_of = unicodedata.decomposition(letter)
        if made_of and made_of[0] != "<":
            if unicodedata.normalize("NFC", letter) != letter:
                parts[c] = parts[c] or CHANGING
            elif " " in made_of:
                parts[int(made_of.split()[1], 16)] = JOINING
    parts[ord(DOTTED_I)] = CHANGING
    return lower, parts


def _normal(text: str) -> tuple[str, np.ndarray]:
    """Normal form C of a text, and for each of its code points (and the end) where it began in the text.

    -1 stands for code points inside a group of letters that changed: no prefix of the text ends there.
    """
    parts = _letters()[1][texts.code_points([text])[0][:-1]]
    begins = np.flatnonzero(parts != JOINING)
    if not len(begins) or begins[0]:
        begins = np.concatenate([[0], begins])
    ends = np.append(begins[1:], len(text))
    pieces, places, done = [], [], 0
    for i in np.flatnonzero((ends - begins > 1) | (parts[begins] != PLAIN)):
        old = text[begins[i] : ends[i]]
        new = unicodedata.normalize("NFC", old).replace(DOTTED_I, DOTTED_I_LOWER)
        if new != old:
            pieces += [text[done : begins[i]], new]
            places += [np.arange(done, begins[i] + 1), np.full(len(new) - 1, -1)]
            done = int(ends[i])
    return "".join([*pieces, text[done:]]), np.concatenate([*places, np.arange(done, len(text) + 1)])


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, one text after the other."""

    #: Indices of texts that only the library can split (special tokens, unknown letters); they count as empty here.
    odd: list[int]
    #: Lower-cased UTF-8 bytes of the normalised texts, with the words' begins and ends in them.
    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    #: The words' begins in code points of the normalised texts, and how many words lie before each text (with the end).
    first: np.ndarray
    bounds: np.ndarray
    #: For each code point of the normalised texts, where it began in its own text, or -1.
    places: np.ndarray


def split(block: Sequence[str], special: Sequence[str]) -> Words:
    """Normalises and lower-cases the texts of a block and finds their words, for the whole block at once."""
    lower, letters = _letters()
    points, starts = texts.code_points(block)
    parts = letters[points]
    most = np.maximum.reduceat(parts, starts[:-1])
    odd = [i for i, text in enumerate(block) if most[i] == UNKNOWN or any(token in text for token in special)]
    skipped = set(odd)
    changed = {i: _normal(block[i]) for i in np.flatnonzero(most).tolist() if i not in skipped}
    if odd or changed:
        block = ["" if i in skipped else changed[i][0] if i in changed else text for i, text in enumerate(block)]
        points, starts = texts.code_points(block)
    places = np.arange(len(points)) - np.repeat(starts[:-1], np.diff(starts))
    for i, (_, origins) in changed.items():
        places[starts[i] : starts[i + 1]] = origins
    points = lower[points]
    begins, ends = texts.split_words(points, starts, keep_spaces=False)
    at = texts.byte_places(points)
    data = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    return Words(odd, data, at[begins], at[ends], begins, np.searchsorted(begins, starts), places)


def token_ids(batch: list[str | None], model: str):
    """An array of token ids for each text; none for a missing or empty text."""
    for _, block in texts.blocks([t or "" for t in batch]):
        found, words = split(block, special_tokens(model)), _words(model)
        picks = words(found.data, found.begins, found.ends)
        ids, offsets = texts.spread(words.values, words.starts, picks)
        bounds = offsets[found.bounds]
        others = {i: np.array(_library_ids(model, block[i]), np.uint32) for i in found.odd}
        for i in range(len(block)):
            yield others[i] if i in others else ids[bounds[i] : bounds[i + 1]]
