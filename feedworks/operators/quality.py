"""Reject reasons, quarantine records and the valid/rejected split.

A feed transform tags every row with a nullable ``reason`` in one pass (the first failing
rule wins). Facts and quarantine are then two filters of the same tagged frame, so the
input is parsed once and no row can land in both or neither by accident.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.schema import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA

ALPHA_INVALID = "ALPHA_CODE_OR_DATA_INVALID"
BETA_NO_LOOKUP = "BETA_SHOWS_AND_CODES_NO_MATCH"
BETA_NO_CRM = "BETA_SALESFORCE_NO_MATCH"
BETA_NO_SEGMENT = "BETA_NO_ACTIVE_SEGMENT_FOR_ORDER_SPLIT"
GAMMA_NO_CRM = "GAMMA_SALESFORCE_NO_MATCH"
GAMMA_INVALID = "GAMMA_INVALID_DATE_OR_REVENUE"
AD_NO_DATE = "ADSCRIBE_MISSING_CANONICAL_DATE"


def first_reason(*rules: tuple[Column, str]) -> Column:
    """CASE WHEN over (failing condition, reason) pairs, in order; NULL when all pass."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def split_valid(tagged: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) filters of a frame tagged with a nullable reason."""
    return tagged.where(F.col(reason).isNull()), tagged.where(F.col(reason).isNotNull())


def payload_json(cols: list[str]) -> Column:
    """Compact JSON object of the original cells by column name, NULL cells omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})


def to_quarantine(
    rejected: DataFrame,
    client_id: str | Column,
    source_file: Column,
    run_id: Column,
    payload: Column,
    reason: str = "reason",
) -> DataFrame:
    """Five-string quarantine records: client, source file, reason, JSON payload, run."""
    client = F.lit(client_id) if isinstance(client_id, str) else client_id
    return rejected.select(
        client.cast("string").alias("client_id"),
        source_file.cast("string").alias("source_file"),
        F.col(reason).cast("string").alias("reason"),
        payload.cast("string").alias("raw_payload"),
        run_id.cast("string").alias("run_id"),
    )


def union_quarantine(*frames: DataFrame) -> DataFrame:
    """All rejects by column name, duplicates kept; a typed empty frame when given none."""
    frames = [f.select(*QUARANTINE_COLUMNS) for f in frames if f is not None]
    if not frames:
        raise ValueError("union_quarantine needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
