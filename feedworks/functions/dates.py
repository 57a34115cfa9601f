"""Date text to ``DateType``.

Feeds write dates in many styles. The rule: trim outer spaces, treat '' as NULL, then take
the first format that matches the whole text and names a real day. Month-first applies to
slash dates and day-first to dash dates, so ``03/04/2024`` is 4 March and ``03-04-2024`` is
3 April. Every field has exactly the digits shown, so ``1/5/2024`` fits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import blank_to_null

# Accepted date formats in the order they are tried (Spark datetime patterns).
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy",
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
)

_FIELD_REGEX = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}"}


def format_regex(fmt: str) -> str:
    """Whole-text regex for a pattern, so the parser never sees near misses."""
    out = fmt
    for token, rx in _FIELD_REGEX.items():
        out = out.replace(token, rx)
    return "^" + out + r"\z"


def parse_date(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First format that parses, as a date; NULL when none does."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    if tuple(formats) == DATE_FORMATS:
        return _parse_default_formats(text)
    text = blank_to_null(text)
    attempts = [
        F.when(text.rlike(format_regex(fmt)), F.to_date(F.try_to_timestamp(text, F.lit(fmt))))
        for fmt in formats
    ]
    return F.coalesce(*attempts)


# The nine default formats: two dates that may have a time of day, and one that may not.
_DEFAULT_SHAPE = r"^((\d{4}-\d{2}-\d{2}|\d{2}([-/])\d{2}\3\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}/\d{2}/\d{2})\z"


def _parse_default_formats(text: Column) -> Column:
    """The nine default formats with one regex and fixed-position fields.

    Equivalent to trying the formats in order: the third character tells the layouts apart, and the only
    ambiguity (slash dates with the year last) is month-first unless that names no real day. The expression is
    kept short, because the JVM does not compile the long methods that Spark would make of many such columns.
    """

    def at(pos: int, length: int = 1) -> Column:
        return F.substring(text, pos, length)

    separator, year, first, second = at(3), at(7, 4), at(1, 2), at(4, 2)
    dashed = lambda *fields: F.concat_ws("-", *fields).try_cast("date")
    value = (
        F.when(separator == "/", F.coalesce(dashed(year, first, second), dashed(year, second, first)))
        .when(separator == "-", dashed(year, second, first))
        .otherwise(F.translate(at(1, 10), "/", "-").try_cast("date"))
    )
    return F.when(text.rlike(_DEFAULT_SHAPE), value)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text with an offset, such as ``2024-01-01T16:09:00+00:00``, as an instant."""
    return F.try_to_timestamp(text)


def date_sql(expr: str, formats: tuple[str, ...] = DATE_FORMATS) -> str:
    """The same rule as :func:`parse_date`, as DuckDB SQL over the text ``expr``."""
    strf = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}
    text = f"NULLIF(trim(CAST({expr} AS VARCHAR)), '')"
    branches = []
    for fmt in formats:
        pattern = fmt
        for token, code in strf.items():
            pattern = pattern.replace(token, code)
        rx = format_regex(fmt).removeprefix("^").removesuffix(r"\z")
        branches.append(
            f"CASE WHEN regexp_full_match({text}, '{rx}') THEN CAST(try_strptime({text}, '{pattern}') AS DATE) END"
        )
    return "COALESCE(" + ", ".join(branches) + ")"
