"""Gold merges of waiting silver runs: single loads, per-client newest runs and full replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.config import DELETE_INSERT, UPSERT
from feedworks.operators import merge as mg
from feedworks.operators.schema import GOLD_COLUMNS
from feedworks.sinks import gold
from feedworks.sources.tables import Tables
from feedworks.workspace import new_work_dir

UPLOAD_CLIENTS = ("alpha", "beta", "gamma")


def _rewritten(current: DataFrame, batch: DataFrame, merge, path: str) -> DataFrame:
    """current after a merge: the partitions that the batch touches are written to path, the others stay where they are."""
    touched, others = gold.split_touched(current.select(*GOLD_COLUMNS), batch)
    gold.write_gold(merge(touched, batch), path)
    return others.select(*GOLD_COLUMNS).unionByName(gold.read_gold(current.sparkSession, path))


def upsert_facts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each upload client's newest run upserted into gold, rewriting only touched partitions."""
    t = Tables(spark, root)
    uploads = F.col("client_id").isin(*UPLOAD_CLIENTS)
    batch = mg.latest_run_rows(t.fact_batches.where(uploads), per="client_id")
    return _rewritten(t.fact_current.where(uploads), batch, mg.upsert_facts, f"{work or new_work_dir(spark, 'upsert')}/gold")


def replace_dates(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The newest ad run replacing the ad client's rows on its dates (those partitions only)."""
    t = Tables(spark, root)
    ads = F.col("client_id") == mg.AD_CLIENT
    batch = mg.latest_run_rows(t.fact_batches.where(ads), per="client_id")
    return _rewritten(t.fact_current.where(ads), batch, mg.replace_dates, f"{work or new_work_dir(spark, 'replace')}/gold")


def _load_newest_run(spark: SparkSession, root: str) -> tuple[DataFrame, str | None, gold.LoadResult]:
    """The gold table after loading the newest run, that run's client, and how the load went."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "load")
    latest = mg.latest_run_rows(t.fact_batches, per=None)
    head = latest.select("client_id").limit(1).collect()
    client = head[0]["client_id"] if head else None
    is_ad = client == mg.AD_CLIENT
    target = t.fact_current.where(F.col("client_id").eqNullSafe(mg.AD_CLIENT) == is_ad).select(*GOLD_COLUMNS)
    path = gold.ensure_fact_tables(spark, "gold", work, skip_ddl=True)["fact_adscribe" if is_ad else "fact_uploads"]
    touched, others = gold.split_touched(target, latest)
    gold.write_gold(touched, path)
    result = gold.load_batch(spark, path, latest, DELETE_INSERT if is_ad else UPSERT, f"{work}/staging", client=client)
    return others.select(*GOLD_COLUMNS).unionByName(gold.read_gold(spark, path)), client, result


def load_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the most recently landed run into its gold table by its client's strategy."""
    return _load_newest_run(spark, root)[0]


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """How the load of the most recently landed run went (loaded or skipped_no_load_rows), and the table's rows after it."""
    rows, client, result = _load_newest_run(spark, root)
    return rows.agg(
        F.lit(client).cast("string").alias("client_id"), F.lit(result.status).alias("status"), F.count("*").alias("table_rows")
    )


def replay_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """Gold state after applying every waiting run in landing order, in closed form."""
    t = Tables(spark, root)
    return mg.replay_runs(t.fact_current, t.fact_batches)
