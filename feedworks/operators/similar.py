"""Pairs of texts within two edits of each other, found by segments that an edit leaves alone.

A text is cut into three segments. Two edits spoil two of them at most, so any text within two edits holds the
third as it is, moved by at most two places. Texts are joined on such segments, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SEGMENTS = EDITS + 1


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment i of a text of a length; later segments take what is left over."""
    size = F.floor(length / SEGMENTS)
    longer = length - size * SEGMENTS
    shift = F.greatest(F.lit(0), i - (SEGMENTS - longer))
    return size * i + shift, size + F.when(F.lit(i) >= SEGMENTS - longer, 1).otherwise(0)


def _part(text: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    part = F.struct(length.cast("int").alias("length"), F.lit(i).alias("i"), F.substring(text, start + 1, size).alias("part"))
    return F.when((start >= 0) & (start + size <= F.length(text)) & (length > 0), part)


def within_edits(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Pairs (a, b, distance) of a text of left and one of right that at most two edits turn into each other.

    An edit inserts, removes or replaces one code point. Texts are expected to be distinct; missing and empty ones
    have no partner.
    """
    length = F.length(a)
    windows = [
        _part(F.col(a), length + d, i, start + moved, size)
        for d in range(-EDITS, EDITS + 1) for i in range(SEGMENTS) for start, size in [_segment(length + d, i)] for moved in range(-EDITS, EDITS + 1)
    ]
    own = [_part(F.col(b), F.length(b), i, *_segment(F.length(b), i)) for i in range(SEGMENTS)]
    keyed = lambda rows, name, parts: rows.where(F.col(name) != "").select(name, F.explode(F.array_distinct(F.array_compact(F.array(*parts)))).alias("key"))
    pairs = keyed(left, a, windows).join(keyed(right, b, own), "key").select(a, b).distinct()
    return pairs.withColumn("distance", F.levenshtein(a, b, EDITS)).where("distance >= 0")
