"""Ad-platform report files, held as one row per text line.

Each file carries its own header, and the header decides which column holds each field, so
lines are parsed with column expressions: a line is split into cells (a cell that starts
with a double quote runs to its closing quote, may hold commas, and ``""`` inside it is one
quote), data lines are joined to their file's header line, and the canonical fields are
looked up by header name. Only lines that hold a quote go through a regular expression; the rest
are split at their commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import parse_date

# One CSV cell after a leading comma: a quoted cell (with doubled quotes inside) or a bare one.
# The runs between quotes are possessive, so a long cell does not take a stack frame per character.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Header aliases for each canonical field, tried in this order, compared lower-cased.
REVENUE_ALIASES = ("revenue", "sales", "earnings")
ORDERS_ALIASES = ("orders", "units")
IMPRESSIONS_ALIASES = ("impressions",)
CODE_ALIASES = ("discount_code", "code")
SHOW_ALIASES = ("show_name", "show")
DATE_CANDIDATES = ("date", "report_date", "period_start", "created_at", "sale_date")


def split_cells(line: Column) -> Column:
    """CSV cells of one line; enclosing quotes dropped, '' as NULL, spaces kept."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)

    def clean(x: Column) -> Column:
        quoted = x.startswith(F.lit('"')) & x.endswith(F.lit('"')) & (F.length(x) >= 2)
        inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(x), F.lit(""))

    plain = F.transform(F.split(line, ","), lambda x: F.nullif(x, F.lit("")))
    return F.when(F.contains(line, F.lit('"')), F.transform(raw, clean)).otherwise(plain)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header cells and the position of each canonical field.

    Positions are resolved once per file, so data lines only index into their cells.
    """
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("src_key", split_cells(F.col("line")).alias("header"))
        .dropDuplicates(["src_key"])
    )
    h = F.col("header")
    return headers.select(
        "src_key",
        "header",
        alias_index(h, REVENUE_ALIASES).alias("revenue_idx"),
        alias_index(h, ORDERS_ALIASES).alias("orders_idx"),
        alias_index(h, IMPRESSIONS_ALIASES).alias("impressions_idx"),
        alias_index(h, CODE_ALIASES).alias("code_idx"),
        alias_index(h, SHOW_ALIASES).alias("show_idx"),
        *[alias_index(h, (d,)).alias(f"date_idx_{i}") for i, d in enumerate(DATE_CANDIDATES)],
    )


def parse_ad_lines(lines: DataFrame, with_fields: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty data line: ``src_key, line_no, header, cells``.

    ``cells`` has one entry per header cell: missing trailing cells are NULL and extra
    cells are dropped. The header of a file is its line 1. With ``with_fields`` the rows
    also carry the canonical field cells and the first valid date. Columns named in
    ``keep`` (such as a run id) are carried through from the data lines.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "src_key", "line_no", split_cells(F.col("line")).alias("_cells"), "line", *keep
    )
    # A row per file: sent to the lines, so that those are not shuffled just to find their header.
    parsed = data.join(F.broadcast(file_headers(lines)), "src_key", "inner")
    aligned = F.transform(F.col("header"), lambda h, i: F.get(F.col("_cells"), i))
    parsed = parsed.withColumn("cells", aligned)
    if not with_fields:
        return parsed.select("src_key", "line_no", "header", "cells", *keep)
    c = F.col("cells")
    # One parser for all candidates: the JVM does not compile the long method that one for each would make.
    dates = F.transform(F.array(*[F.get(c, F.col(f"date_idx_{i}")) for i in range(len(DATE_CANDIDATES))]), lambda x: parse_date(x))
    return parsed.select(
        "src_key",
        "line_no",
        "header",
        "cells",
        *keep,
        F.get(F.array_compact(dates), F.lit(0)).alias("date"),
        F.get(c, F.col("code_idx")).alias("code_cell"),
        F.get(c, F.col("show_idx")).alias("show_cell"),
        F.get(c, F.col("revenue_idx")).alias("revenue_cell"),
        F.get(c, F.col("orders_idx")).alias("orders_cell"),
        F.get(c, F.col("impressions_idx")).alias("impressions_cell"),
        F.col("revenue_idx").isNotNull().alias("has_revenue_column"),
    )


def _last_index(header: Column, name: str) -> Column:
    """0-based index of the last header cell equal to ``name`` ignoring case, else -1."""
    return F.array_max(
        F.transform(header, lambda h, i: F.when(F.lower(h) == F.lit(name), i).otherwise(F.lit(-1)))
    )


def alias_index(header: Column, aliases: tuple[str, ...]) -> Column:
    """Index of the header cell for the first alias present, else NULL."""
    candidates = [F.when(_last_index(header, a) >= 0, _last_index(header, a)) for a in aliases]
    return F.coalesce(*candidates)


def resolve_columns(lines: DataFrame) -> DataFrame:
    """Per file, the header cell (as written) that supplies each canonical field."""
    h = file_headers(lines)

    def name(idx: str) -> Column:
        return F.get(F.col("header"), F.col(idx))

    dates = F.filter(
        F.array(*[name(f"date_idx_{i}") for i in range(len(DATE_CANDIDATES))]), lambda x: x.isNotNull()
    )
    return h.select(
        "src_key",
        name("revenue_idx").alias("revenue_column"),
        name("orders_idx").alias("orders_column"),
        name("impressions_idx").alias("impressions_column"),
        name("code_idx").alias("code_column"),
        name("show_idx").alias("show_column"),
        dates.alias("date_columns"),
    )


def cells_json(header: Column, cells: Column) -> Column:
    """Compact JSON object of header name to cell, NULL names and cells omitted."""
    pairs = F.filter(F.arrays_zip(header.alias("k"), cells.alias("v")), lambda p: p["k"].isNotNull() & p["v"].isNotNull())
    entries = F.transform(
        pairs,
        lambda p: F.concat(_json_string(p["k"]), F.lit(":"), _json_string(p["v"])),
    )
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def _json_string(s: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    quoted = F.to_json(F.array(s))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)
