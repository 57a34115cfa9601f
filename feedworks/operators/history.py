"""What each load of a series did to the gold facts, worked out for all loads at once.

A load owns the keys of its rows: uploads own (date, client, code, show), and clients that replace whole dates
own the date. Rows stay in gold until the next load that owns the same key. So the order of the loads
within each key, found with one window over a row per key and load, says what every load removed and when
every row came and went; no load has to be applied to find out.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.merge import AD_CLIENT
from feedworks.operators.schema import SILVER_COLUMNS, TEXT_LIMITS

LOADED, FAILED = "loaded", "failed"
OWNED = ("client_id", "date", "_code", "_show")


def exceeds_limits() -> Column:
    """Whether a fact row has a text that is longer, in UTF-8 bytes, than its gold column takes."""
    return reduce(or_, (F.coalesce(F.octet_length(name) > size, F.lit(False)) for name, size in TEXT_LIMITS.items()))


def runs(batches: DataFrame) -> DataFrame:
    """One row per run (client_id, run_id): landed_at, the latest of its rows, and status: failed if a text is too long."""
    return batches.groupBy("client_id", "run_id").agg(
        F.max("landed_at").alias("landed_at"), F.when(F.max(exceeds_limits()), FAILED).otherwise(LOADED).alias("status")
    )


def _owned(rows: DataFrame, date_clients) -> DataFrame:
    by_date = F.col("client_id").isin(*date_clients)
    text = lambda name: F.when(by_date, "").otherwise(F.coalesce(F.col(name), F.lit("")))
    return rows.withColumn("_code", text("discount_code")).withColumn("_show", text("show_name"))


def ownership(current: DataFrame, batches: DataFrame, date_clients=(AD_CLIENT,)) -> DataFrame:
    """One row per key and load that owned it, current (run_id NULL) being the first: how many rows and how much
    revenue the load brought, what it removed, and the load that removed it in turn (valid_to, replaced_by)."""
    found = runs(batches)
    loaded = batches.drop("landed_at").join(found.where(F.col("status") == LOADED), ["client_id", "run_id"])
    first = current.withColumn("run_id", F.lit(None).cast("string")).withColumn("landed_at", F.lit(None).cast("timestamp"))
    columns = ["date", "client_id", "discount_code", "show_name", "revenue", "run_id", "landed_at"]
    rows = _owned(first.select(*columns).unionByName(loaded.select(*columns)), date_clients)
    held = rows.groupBy(*OWNED, "run_id", "landed_at").agg(
        F.count("*").alias("rows"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")
    )
    order = Window.partitionBy(*OWNED).orderBy(F.asc_nulls_first("landed_at"), F.asc_nulls_first("run_id"))
    return held.select(
        "*",
        F.lag("rows").over(order).alias("removed_rows"),
        F.lag("revenue").over(order).alias("removed_revenue"),
        F.lead("landed_at").over(order).alias("valid_to"),
        F.lead("run_id").over(order).alias("replaced_by"),
    )


def change_log(batches: DataFrame, owned: DataFrame) -> DataFrame:
    """One row per run: its table, status, and the rows and revenue that it removed and added (0 for a failed one)."""
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind)
    done = owned.where(F.col("run_id").isNotNull()).groupBy("client_id", "run_id").agg(
        total("removed_rows", "long").alias("rows_removed"),
        total("rows", "long").alias("rows_added"),
        total("removed_revenue", "double").alias("revenue_removed"),
        total("revenue", "double").alias("revenue_added"),
    )
    counts = ["rows_removed", "rows_added", "revenue_removed", "revenue_added"]
    return runs(batches).join(done, ["client_id", "run_id"], "left").select(
        "client_id", "run_id", "landed_at",
        F.when(F.col("client_id") == AD_CLIENT, "fact_adscribe").otherwise("fact_uploads").alias("target_table"),
        "status", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
    )


def versions(current: DataFrame, batches: DataFrame, owned: DataFrame, date_clients=(AD_CLIENT,)) -> DataFrame:
    """Every row that was ever in gold, with the load times between which it was there, and loaded_at where it is known.

    Rows of current have no valid_from, rows that are still there no valid_to.
    """
    spans = owned.select(*OWNED, "run_id", F.col("landed_at").alias("valid_from"), "valid_to", "replaced_by")
    first = _owned(current, date_clients).join(spans.where("run_id is null").drop("run_id"), list(OWNED))
    loaded = _owned(batches, date_clients).join(spans, [*OWNED, "run_id"])
    columns = [*SILVER_COLUMNS, "valid_from", "valid_to", "replaced_by"]
    return first.select(*columns, "loaded_at").unionByName(loaded.select(*columns), allowMissingColumns=True)
