"""The join of texts within two edits against measuring all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from feedworks.operators.similar import within_edits


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_join_finds_every_pair_within_two_edits(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abé😀 ") for _ in range(n))
    left = {word(rng.randrange(0, 9)) for _ in range(300)} | {"the long tail show", "x"}
    right = {word(rng.randrange(0, 9)) for _ in range(300)} | {"the lng tail shows", "long tail show", "the long tail show"}
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in sorted(texts)] + [(None,)], f"{name} string")
    found = within_edits(frame(left, "show"), frame(right, "title"), "show", "title").collect()
    expected = {(a, b, d) for a in left for b in right if a and b and (d := edits(a, b)) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    plan = within_edits(frame(left, "show"), frame(right, "title"), "show", "title")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
