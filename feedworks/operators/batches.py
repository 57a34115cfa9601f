"""Batch selection: which landed rows belong to each runnable batch.

A batch is one folder. Its chosen file per role comes from the listing (newest file wins);
only rows of chosen files enter a feed job. Each batch gets a stable run id derived from
its data file's key and content hash, so a rerun over the same files reuses the same id.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS, FeedConfig, config_map, per_client
from feedworks.functions.runids import run_id
from feedworks.operators.files import chosen_files

# Role whose file carries the rows of each feed transform (its key and hash name the run).
DATA_ROLE = {"alpha": "orders", "beta": "sales", "gamma": "sales", "adscribe": "adscribe"}


def data_role(cfg: FeedConfig) -> str:
    return DATA_ROLE.get(cfg.transform_name, cfg.required_roles[0])


def with_run_ids(batches: DataFrame, configs=DEFAULT_CONFIGS) -> DataFrame:
    """Adds the run id of each batch to rows with client_id, input_files and input_hashes."""
    role = per_client(F.col("client_id"), {c.client_id: F.lit(data_role(c)) for c in configs})
    key, content = (F.try_element_at(F.col(files), role) for files in ("input_files", "input_hashes"))
    return batches.withColumn("run_id", run_id(F.col("client_id"), key, content))


def client_batches(listing: DataFrame, client: str, configs=DEFAULT_CONFIGS, runnable: DataFrame | None = None) -> DataFrame:
    """Per folder of ``client`` that has every required role: one column ``<role>_key`` per role.

    Optional roles are left-joined (NULL when absent). With ``runnable`` (folders that
    passed the readiness checks), only those folders are kept. If it has their ``input_files`` and
    ``input_hashes`` as well, the listing is not searched for them again.
    """
    cfg = config_map(configs)[client]
    if runnable is not None and {"client_id", "input_files", "input_hashes"} <= set(runnable.columns):
        kinds = (("key", "input_files"), ("hash", "input_hashes"))
        files = [F.try_element_at(name, F.lit(r)).alias(f"{r}_{kind}") for r in cfg.roles for kind, name in kinds]
        own = with_run_ids(runnable.where(F.col("client_id") == client), configs).select("folder", *files, "run_id")
        return own.where(reduce(and_, [F.col(f"{r}_key").isNotNull() for r in cfg.required_roles], F.lit(True)))
    chosen = chosen_files(listing, configs).where(F.col("client_id") == client)
    per_folder = chosen.groupBy("folder").agg(
        *[
            F.max(F.when(F.col("role") == r, F.struct(F.col("object_key").alias("k"), F.col("file_hash").alias("h"))))
            .alias(f"_{r}")
            for r in cfg.roles
        ]
    )
    cols = []
    for r in cfg.roles:
        cols += [F.col(f"_{r}.k").alias(f"{r}_key"), F.col(f"_{r}.h").alias(f"{r}_hash")]
    batches = per_folder.select("folder", *cols)
    for r in cfg.required_roles:
        batches = batches.where(F.col(f"{r}_key").isNotNull())
    data = data_role(cfg)
    batches = batches.withColumn("run_id", run_id(F.lit(client), F.col(f"{data}_key"), F.col(f"{data}_hash")))
    if runnable is not None:
        batches = batches.join(runnable.select("folder"), "folder", "left_semi")
    return batches


def rows_of_role(table: DataFrame, batches: DataFrame, role: str, with_run: bool = False) -> DataFrame:
    """Rows of ``table`` that come from the batch's chosen ``role`` file, with their folder."""
    cols = [F.col(f"{role}_key").alias("src_key"), "folder"] + (["run_id"] if with_run else [])
    keys = batches.where(F.col(f"{role}_key").isNotNull()).select(*cols)
    # A row per batch: sent to the table's rows, so that those are not shuffled just to find their batch.
    return table.join(F.broadcast(keys), "src_key", "inner")
