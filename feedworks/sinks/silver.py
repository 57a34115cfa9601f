"""Silver outputs of feed runs: run snapshots, curated history and quarantine.

Every writer overwrites only the partitions it writes (dynamic partition overwrite), so a
retried run replaces its own earlier copy and never touches another run's files. Reads
give the declared schema, so partition values keep their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS
from feedworks.operators.schema import (
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from feedworks.sinks import commits
from feedworks.sinks.partitions import overwrite_partitions
from feedworks.workspace import saved, spread

SNAPSHOT_PARTITIONS = ("client_id", "run_id")
CURATED_PARTITIONS = ("client_id", "date", "run_id")
QUARANTINE_PARTITIONS = ("client_id", "run_id")


def write_run_snapshot(facts: DataFrame, root: str) -> str:
    """Each run's silver facts under ``<root>/silver/load/client_id=<c>/run_id=<r>/``."""
    path = f"{root}/silver/load"
    overwrite_partitions(facts.select(*SILVER_COLUMNS).hint("rebalance", *SNAPSHOT_PARTITIONS), SNAPSHOT_PARTITIONS, path)
    return path


def loose_curated(spark: SparkSession, root: str) -> str:
    """Where runs are added to the curated history since it was last compacted."""
    compacted = commits.newest_number(spark, f"{root}/silver/compactions")
    return f"{root}/silver/curated" if compacted is None else f"{root}/silver/curated_since/{compacted}"


def append_curated(facts: DataFrame, root: str) -> str:
    """Per-client curated history partitioned by client, date and run.

    Partitioning by run as well as date makes the append idempotent: a retried run
    rewrites only its own partitions instead of adding a second copy. Once the history was
    compacted, runs are added beside the compacted files; ``compaction.read_curated`` reads both.
    """
    path = loose_curated(facts.sparkSession, root)
    overwrite_partitions(spread(facts.select(*SILVER_COLUMNS), *CURATED_PARTITIONS), CURATED_PARTITIONS, path)
    return path


def write_quarantine(quarantine: DataFrame, root: str) -> str:
    """Each run's rejects under ``<root>/quarantine/client_id=<c>/run_id=<r>/``.

    Partitioned writes only create folders for partitions that have rows, so a run
    without rejects writes nothing.
    """
    path = f"{root}/quarantine"
    overwrite_partitions(quarantine.select(*QUARANTINE_COLUMNS).hint("rebalance", *QUARANTINE_PARTITIONS), QUARANTINE_PARTITIONS, path)
    return path


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)


def has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def register_curated(spark: SparkSession, curated: str, database: str | None = None, configs=DEFAULT_CONFIGS) -> list[str]:
    """One external table ``silver_<client>`` per client over its curated folder.

    The table is created once with the silver schema (never altered afterwards); each call
    only discovers partitions that appeared on disk since.
    """
    names = []
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields if f.name != "client_id"
    )
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for cfg in configs:
        location = f"{curated}/client_id={cfg.client_id}"
        if not has_data(spark, location):
            continue
        table = f"silver_{cfg.client_id}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}`{table}` ({cols}) USING parquet "
            f"PARTITIONED BY (date, run_id) LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {prefix}`{table}` RECOVER PARTITIONS")
        names.append(f"{database}.{table}" if database else table)
    return names


def curated_row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Rows per (table, date), queried through the catalog."""
    parts = [
        spark.table(t).groupBy("date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.split(".")[-1]).alias("table_name"), "date", "row_count"
        )
        for t in tables
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, date date, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Spark lists a catalog table's partitions with a task for each, which takes longer than the listing itself.
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return saved(out, "row-counts")
    finally:
        spark.conf.set(tasks, before)
