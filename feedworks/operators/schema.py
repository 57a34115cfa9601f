"""The fixed silver schema and the projection that conforms any feed aggregate to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SILVER_FIELDS: tuple[tuple[str, str], ...] = (
    ("date", "date"),
    ("client_id", "string"),
    ("discount_code", "string"),
    ("show_name", "string"),
    ("revenue", "double"),
    ("orders", "double"),
    ("new_orders", "double"),
    ("lapsed_orders", "double"),
    ("active_orders", "double"),
    ("impressions", "double"),
    ("revenue_per_order", "double"),
    ("revenue_per_impression", "double"),
    ("impressions_per_order", "double"),
    ("source_file", "string"),
    ("run_id", "string"),
)
SILVER_COLUMNS = tuple(n for n, _ in SILVER_FIELDS)
GOLD_COLUMNS = SILVER_COLUMNS + ("loaded_at",)
REPORT_COLUMNS = SILVER_COLUMNS[:10]
MEASURES = ("revenue", "orders", "new_orders", "lapsed_orders", "active_orders", "impressions")

_TYPES = {"date": DateType(), "string": StringType(), "double": DoubleType(), "timestamp": TimestampType()}

SILVER_SCHEMA = StructType([StructField(n, _TYPES[t]) for n, t in SILVER_FIELDS])
GOLD_SCHEMA = StructType(list(SILVER_SCHEMA.fields) + [StructField("loaded_at", TimestampType())])

# Longest text, in UTF-8 bytes, that a gold column takes.
TEXT_LIMITS = {"client_id": 64, "discount_code": 256, "show_name": 512, "source_file": 1024, "run_id": 128}

QUARANTINE_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("client_id", "source_file", "reason", "raw_payload", "run_id")]
)
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)


def conform_schema(
    df: DataFrame,
    client_id: str | Column | None = None,
    source_file: str | Column | None = None,
    run_id: str | Column | None = None,
) -> DataFrame:
    """Casts and orders to the silver schema; absent columns become typed NULLs.

    Lineage (``client_id``, ``source_file``, ``run_id``) is added only where the input
    lacks it; extra input columns are dropped. One projection, so it folds into the stage.
    """
    lineage = {"client_id": client_id, "source_file": source_file, "run_id": run_id}
    present = set(df.columns)
    cols = []
    for name, typ in SILVER_FIELDS:
        if name in present:
            cols.append(F.col(name).try_cast(typ).alias(name))
        elif lineage.get(name) is not None:
            value = lineage[name]
            value = F.lit(value) if isinstance(value, str) else value
            cols.append(value.cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)
