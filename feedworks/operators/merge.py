"""Merging silver runs into gold facts: upsert by key, or replace whole dates.

Both rules are a left-anti join of the target against the batch's keys plus a union of
the batch, so they are idempotent: merging the same batch again removes exactly the rows
it added and adds them back. Replaying many runs is done in closed form, not one run at a
time: for each key (or ad date) the surviving rows come from the last run that has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.schema import GOLD_COLUMNS, SILVER_COLUMNS

UPSERT_KEYS = ("date", "client_id", "discount_code", "show_name")
AD_CLIENT = "adscribe"


def key_columns(keys=UPSERT_KEYS) -> list[Column]:
    """Merge key: NULL and '' are one key for the text columns."""
    out = []
    for k in keys:
        if k in ("discount_code", "show_name"):
            out.append(F.coalesce(F.col(k), F.lit("")).alias(f"_k_{k}"))
        else:
            out.append(F.col(k).alias(f"_k_{k}"))
    return out


def with_loaded_at(batch: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Batch rows in the gold layout, all stamped with one load time."""
    ts = loaded_at if loaded_at is not None else F.current_timestamp()
    return batch.select(*SILVER_COLUMNS, ts.cast("timestamp").alias("loaded_at"))


def upsert_facts(target: DataFrame, batch: DataFrame, keys=UPSERT_KEYS, loaded_at: Column | None = None) -> DataFrame:
    """Target rows whose key is in no batch row, plus every batch row."""
    kcols = [f"_k_{k}" for k in keys]
    batch_keys = batch.select(*key_columns(keys)).distinct()
    kept = target.select("*", *key_columns(keys)).join(batch_keys, kcols, "left_anti").select(*GOLD_COLUMNS)
    return kept.unionByName(with_loaded_at(batch, loaded_at))


def replace_dates(target: DataFrame, batch: DataFrame, client: str = AD_CLIENT, loaded_at: Column | None = None) -> DataFrame:
    """All of ``client``'s target rows on dates present in the batch are replaced by the batch."""
    dates = batch.select("date").distinct().withColumn("_hit", F.lit(True))
    marked = target.join(dates, "date", "left")
    kept = marked.where(~(F.col("client_id").eqNullSafe(F.lit(client)) & F.col("_hit").isNotNull())).select(*GOLD_COLUMNS)
    return kept.unionByName(with_loaded_at(batch, loaded_at))


def latest_run_rows(batches: DataFrame, per: str | None = "client_id") -> DataFrame:
    """Rows of the run with the latest ``landed_at`` (ties: greatest run id), per client or overall."""
    runs = batches.groupBy("client_id", "run_id").agg(F.max("landed_at").alias("_landed"))
    group = [per] if per else []
    best = runs.groupBy(*group).agg(F.max(F.struct("_landed", "run_id")).alias("_b")).select(
        *group, F.col("_b.run_id").alias("run_id")
    )
    return batches.join(best, group + ["run_id"], "left_semi")


def replay_runs(
    current: DataFrame, batches: DataFrame, date_clients=(AD_CLIENT,), loaded_at: Column | None = None, tie: str = "run_id"
) -> DataFrame:
    """Final gold state after applying every run in the order of landed_at, then tie (a column with one value per run).

    Upload runs: per merge key, rows come from the last run containing the key, else from
    ``current``. Runs of ``date_clients``: per client and date, rows come from the last run
    with that date, else from ``current``. Both are a max-aggregate per key and a join back: no driver loop.
    """
    order = F.struct(F.col("landed_at"), F.col(tie))
    runs = batches.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"))
    b = batches.drop("landed_at").join(runs, "run_id").withColumn("_order", order)
    by_date = F.coalesce(F.col("client_id").isin(*date_clients), F.lit(False))

    up = b.where(~by_date).select("*", *key_columns())
    kcols = [f"_k_{k}" for k in UPSERT_KEYS]
    last_up = up.groupBy(*kcols).agg(F.max("_order").alias("_order"))
    up_rows = up.join(last_up, kcols + ["_order"], "left_semi")
    cur_up = current.where(~by_date).select("*", *key_columns())
    cur_up = cur_up.join(last_up.select(*kcols), kcols, "left_anti")

    ad = b.where(by_date)
    last_ad = ad.groupBy("client_id", "date").agg(F.max("_order").alias("_order"))
    ad_rows = ad.join(last_ad, ["client_id", "date", "_order"], "left_semi")
    cur_ad = current.where(by_date).join(last_ad, ["client_id", "date"], "left_anti")

    added = up_rows.unionByName(ad_rows, allowMissingColumns=True)
    return (
        cur_up.select(*GOLD_COLUMNS)
        .unionByName(cur_ad.select(*GOLD_COLUMNS))
        .unionByName(with_loaded_at(added, loaded_at))
    )
