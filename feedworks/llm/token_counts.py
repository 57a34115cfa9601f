"""Exact token counts of texts and of all their prefixes, without encoding any prefix again.

For each distinct word a dynamic program over its bytes stores the token count of every prefix. The
last token of a prefix is the one whose joint with the last token before it no merge can cross, so
each count is one more than that of a shorter prefix. Sums over words then answer how many tokens a
text has and where it must be cut to fit a budget.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.llm import bpe, texts, word_tokens


class PrefixCounter:
    """Token counts of every prefix of words."""

    def __init__(self, model: str):
        self.model, self.merges = model, bpe.word_merges(model)
        spec = json.loads(model)["model"]
        end, letters = spec["end_of_word_suffix"], {c: b for b, c in enumerate(bpe.byte_letters())}
        size = max(spec["vocab"].values()) + 1
        # How each token was made: the rank of its merge (-1 for single bytes) and its two parts.
        self.made = np.full(size, -1, np.int32)
        self.parts = np.zeros((size, 2), np.int32)
        keys, ranks, results = self.merges.pairs.keys[1:], self.merges.ranks[1:], self.merges.results[1:]
        self.made[results] = ranks
        self.parts[results] = np.stack([keys >> np.uint32(16), keys & np.uint32(0xFFFF)], 1)
        # A tree of the tokens' bytes: node and byte lead to a node; tokens inside and at the end of a word by node.
        edges: dict[int, int] = {}
        tokens = {}
        reachable = set(results.tolist()) | set(self.merges.inner.tolist()) | set(self.merges.final.tolist())
        for token, i in spec["vocab"].items():
            if i in reachable:
                node, final = 0, token.endswith(end)
                for c in token.removesuffix(end):
                    node = edges.setdefault(node << 8 | letters[c], len(edges) + 1)
                tokens[node, final] = i
        self.edges = bpe.Lookup(list(edges))
        self.tokens = np.full((len(edges) + 1, 2), -1, np.int32)
        for (node, final), i in tokens.items():
            self.tokens[node, int(final)] = i
        #: Letters that the longest token stands for.
        self.reach = max(len(token.removesuffix(end)) for token in spec["vocab"])

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two neighbouring tokens stay apart: no merge across their joint comes before those that made them."""
        stays = np.ones(len(left), bool)
        left_until, right_until = np.full(len(left), bpe.NONE), np.full(len(left), bpe.NONE)
        rows = np.arange(len(left))
        while len(rows):
            crossing = self.merges.ranks[self.merges.find(left, right)]
            crosses = (crossing < left_until) & (crossing <= right_until) & (crossing != bpe.NONE)
            stays[rows[crosses]] = False
            # Undo the later merge of the two; of equal ones the right-hand one came later.
            left_made, right_made = self.made[left], self.made[right]
            undo = left_made > right_made
            left_until, right_until = np.where(undo, left_made, left_until), np.where(undo, right_until, right_made)
            left, right = np.where(undo, self.parts[left, 1], left), np.where(undo, right, self.parts[right, 0])
            rest = ~crosses & ((left_made >= 0) | (right_made >= 0))
            rows, left, right, left_until, right_until = (x[rest] for x in (rows, left, right, left_until, right_until))
        return stays

    def _rows(self, letters: np.ndarray, size: int, budget: int | None = None) -> np.ndarray:
        """Token counts of the first 1 to size bytes of each row, each taken as a whole word.

        With a budget, the counts end where no longer prefix can fit it.
        """
        n = len(letters)
        last, counts = np.zeros((n, size + 1), np.int32), np.zeros((n, size + 1), np.int32)
        whole = np.zeros((n, size), np.int32)
        nodes = np.zeros((n, size), np.uint32)
        alive = np.zeros(0, np.int64)
        for end in range(1, size + 1):
            alive = np.append(alive, end - 1)
            step = nodes[:, alive] << np.uint32(8) | letters[:, end - 1, None]
            reached = self.edges(step)
            reached[:, :-1][nodes[:, alive[:-1]] == 0] = 0
            nodes[:, alive] = reached
            alive = alive[reached.any(0)]
            # Of all tokens that end here, one has a stable joint with the last token before it.
            tokens = np.where((nodes[:, alive] > 0)[..., None], self.tokens[nodes[:, alive]], -1)
            rows, at, final = np.nonzero(tokens >= 0)
            tokens, before = tokens[rows, at, final], alive[at]
            kept = before == 0
            kept[~kept] = self.stable(last[rows[~kept], before[~kept]], tokens[~kept])
            rows, before, tokens, final = rows[kept], before[kept], tokens[kept], final[kept] == 1
            whole[rows[final], end - 1] = counts[rows[final], before[final]] + 1
            last[rows[~final], end] = tokens[~final]
            counts[rows[~final], end] = counts[rows[~final], before[~final]] + 1
            # A longer prefix has one token more than one of the last prefixes.
            if budget is not None and end >= self.reach and counts[:, end - self.reach + 1 : end + 1].min() >= budget:
                return whole[:, :end]
        return whole

    def long_word(self, letters: np.ndarray, budget: int) -> np.ndarray:
        """Counts of a word's prefixes, up to where no longer one fits the budget."""
        return self._rows(letters[None], len(letters), budget)[0]

    def __call__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of all prefixes of the words, one word after the other, and where each word's begin.

        A word of over bpe.LONGEST bytes has one entry, for the whole word, from the library; see long_word.
        """
        sizes = ends - begins
        starts = np.concatenate([[0], np.cumsum(np.where(sizes > bpe.LONGEST, 1, sizes))])
        out = np.zeros(starts[-1], np.uint32)
        for rows, letters in bpe.word_rows(data, begins, sizes):
            longest = int(sizes[rows].max())
            counts = self._rows(letters, longest)
            kept = np.arange(longest) < sizes[rows, None]
            out[(starts[rows, None] + np.arange(longest))[kept]] = counts[kept]
        for row in np.flatnonzero(sizes > bpe.LONGEST):
            word = data[begins[row] : ends[row]].tobytes().decode()
            out[starts[row]] = len(word_tokens.library(self.model).encode(word, add_special_tokens=False).ids)
        return out, starts


@lru_cache(maxsize=2)
def _prefixes(model: str) -> bpe.WordMemory:
    return bpe.WordMemory(PrefixCounter(model), keep=500_000)


def _longest_fit(model: str, found: word_tokens.Words, picks: np.ndarray, total: np.ndarray, begin: int, budget: int) -> int:
    """How many code points from the start of a text, whose first word is begin, have at most budget tokens."""
    words = _prefixes(model)
    word = int(np.searchsorted(total, total[begin] + budget, side="right")) - 1
    while word >= begin:
        left = budget - int(total[word] - total[begin])
        letters = found.data[found.begins[word] : found.ends[word]]
        counts = words.values[words.starts[picks[word]] : words.starts[picks[word] + 1]]
        if len(counts) < len(letters):
            counts = words.work.long_word(letters, left)
        # Prefixes that end with a whole code point, by how many they have; a cut contraction is other words.
        ends = np.flatnonzero(np.append(letters[1:] & 0xC0 != 0x80, True))
        places = found.places[found.first[word] + np.arange(len(ends) + 1)]
        ends = ends[ends < len(counts)]
        fits = np.concatenate([[True], (counts[ends] <= left) & ((letters[0] != 39) | (ends == len(letters) - 1))])
        fits &= places[: len(fits)] >= 0
        if fits.any():
            return int(places[np.flatnonzero(fits)[-1]])
        word -= 1
    return 0


def _special_text(model: str, text: str, budget: int) -> tuple[int, int]:
    """The same answers for a text that holds special tokens: each counts one, and what lies between them is apart."""
    special = sorted(word_tokens.special_tokens(model), key=len, reverse=True)
    parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
    between = list(count_texts(parts[::2], model, budget))
    tokens = fits = 0
    for i, part in enumerate(parts):
        count = 1 if i % 2 else between[i // 2][0]
        if tokens <= budget < tokens + count:
            fits += 0 if i % 2 else next(count_texts([part], model, budget - tokens))[1]
        elif tokens + count <= budget:
            fits += len(part)
        tokens += count
    return tokens, fits


def _unknown_text(model: str, text: str, budget: int) -> tuple[int, int]:
    """The same answers from the library, for a text with letters whose classes only the library knows."""
    count = lambda size: len(word_tokens.library(model).encode(text[:size], add_special_tokens=False).ids)
    ends = word_tokens.library(model).encode(text, add_special_tokens=False).offsets
    if len(ends) <= budget:
        return len(ends), len(text)
    cut = ends[budget - 1][1] if budget else 0
    while cut and count(cut) > budget:
        cut -= 1
    return len(ends), cut


def count_texts(batch: Sequence[str | None], model: str, budget: int) -> Iterator[tuple[int, int]]:
    """For each text its token count, and how many code points from its start fit the budget."""
    for _, block in texts.blocks([t or "" for t in batch]):
        found, words = word_tokens.split(block, word_tokens.special_tokens(model)), _prefixes(model)
        picks = words(found.data, found.begins, found.ends)
        total = np.concatenate([[0], np.cumsum(words.values[words.starts[picks + 1] - 1], dtype=np.int64)])
        rows = []
        for i, text in enumerate(block):
            begin, end = found.bounds[i : i + 2]
            tokens = int(total[end] - total[begin])
            rows.append((tokens, len(text) if tokens <= budget else _longest_fit(model, found, picks, total, begin, budget)))
        for i in found.odd:
            special = any(token in block[i] for token in word_tokens.special_tokens(model))
            rows[i] = (_special_text if special else _unknown_text)(model, block[i], budget)
        yield from rows


def count_tokens(text: Column, model: str, budget: int) -> Column:
    """Struct of n_tokens and fit_chars (how many leading code points have at most budget tokens).

    model is the content of a tokenizers JSON file whose words end in a suffix symbol. Counts are the
    library's, without added special tokens; special strings inside texts count as one token, as by
    the library's default. A missing text counts as empty. fit_chars never ends inside a group of letters
    that normalising changes, such as a letter and its accent that become one.
    """

    @F.pandas_udf("n_tokens long, fit_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(count_texts(batch.tolist(), model, budget))
            yield pd.DataFrame(rows, columns=["n_tokens", "fit_chars"], dtype="int64")

    return counted(text)
