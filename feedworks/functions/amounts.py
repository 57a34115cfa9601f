"""Money text to ``DoubleType``.

Remove currency signs and ASCII white space; '' is NULL. Text that is an optional minus,
digits, one comma and digits uses the comma as a decimal point (so ``1,234`` is 1.234).
Anything else keeps only digits, '.' and '-'. What remains must read as a number, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_AND_SPACE_CHARS = "₹$€£ \t\n\x0b\f\r"
DECIMAL_COMMA = r"^-?\d+,\d+$"
NOT_NUMERIC = r"[^0-9.\-]"


def clean_amount(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.translate(c.cast("string"), CURRENCY_AND_SPACE_CHARS, "")
    numeric = F.when(stripped.rlike(DECIMAL_COMMA), F.translate(stripped, ",", ".")).otherwise(
        F.regexp_replace(stripped, NOT_NUMERIC, "")
    )
    return numeric.try_cast("double")


def measure(col: Column | str) -> Column:
    """Orders, segment amounts and impressions: an unparseable amount counts as 0."""
    return F.coalesce(clean_amount(col), F.lit(0.0))


def amount_sql(expr: str) -> str:
    """The same rule as :func:`clean_amount`, as DuckDB SQL over the text ``expr``."""
    stripped = f"NULLIF(regexp_replace(CAST({expr} AS VARCHAR), '[₹$€£\\s]', '', 'g'), '')"
    return (
        f"TRY_CAST(CASE WHEN regexp_full_match({stripped}, '-?\\d+,\\d+') THEN replace({stripped}, ',', '.') "
        f"ELSE regexp_replace({stripped}, '[^0-9.\\-]', '', 'g') END AS DOUBLE)"
    )


def measure_sql(expr: str) -> str:
    return f"COALESCE({amount_sql(expr)}, 0.0)"
