"""Key and label normalisation, and object-key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def join_key(col: Column | str) -> Column:
    """Codes and join keys: outer U+0020 spaces trimmed, then lower-cased."""
    return F.lower(F.trim(_c(col)))


def label(col: Column | str) -> Column:
    """Display names: outer spaces trimmed only."""
    return F.trim(_c(col))


def key_or_null(col: Column | str) -> Column:
    """A join key where '' (after trimming) counts as missing."""
    return blank_to_null(join_key(col))


def label_or_null(col: Column | str) -> Column:
    return blank_to_null(label(col))


def folder_of(key: Column | str) -> Column:
    """Everything up to and including the last '/', or '' for a bare name."""
    return F.regexp_extract(_c(key), r"^(.*/)", 1)


def file_name_of(key: Column | str) -> Column:
    return F.substring_index(_c(key), "/", -1)


def client_of(key: Column | str) -> Column:
    """Second path part, lower-cased, for keys under ``raw/``; 'unknown' otherwise."""
    parts = F.split(_c(key), "/")
    return F.when(F.get(parts, 0) == "raw", F.coalesce(F.lower(F.get(parts, 1)), F.lit("unknown"))).otherwise(
        F.lit("unknown")
    )


def unquote(col: Column | str) -> Column:
    """Remove every double quote, as object stores quote their ETags."""
    return F.translate(_c(col), '"', "")
