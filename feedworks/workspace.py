"""Where jobs write: a folder on storage that every executor and the driver share.

The location comes from the session's ``spark.checkpoint.dir`` (the cluster's shared
checkpoint folder). Only when a session has none, as in a local test session, a local
scratch folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
import tempfile
import uuid

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a scratch folder only when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="feedworks-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run (never reused)."""
    return f"{shared_dir(spark)}/feedworks/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *partitions: str) -> DataFrame:
    """df with the rows of each output partition in one task, and the partitions over as many tasks as joins have.

    For tables with many small partitions: opening files takes most of the time, so it should not fall to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partitions)


def saved(df: DataFrame, name: str) -> DataFrame:
    """df as a table in a fresh folder: it is computed once, and a lost executor costs a retry, not the run."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """job of every item, in their order. Jobs run at the same time, so one is planned while another has the executors."""
    with ThreadPoolExecutor(8) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]]
