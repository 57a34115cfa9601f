"""Named Parquet tables under one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = (
    "promo_orders",
    "promo_codes",
    "show_sale_rows",
    "show_code_map",
    "crm_refs",
    "unit_sale_rows",
    "ad_report_lines",
)
CONTROL_TABLES = ("object_listing", "object_events", "run_ledger")
GOLD_TABLES = ("fact_current", "fact_batches")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).promo_orders`` is a DataFrame over that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        return df

    def path(self, name: str) -> str:
        return table_path(self.root, name)


class PrunedTables:
    """Tables whose feed rows are read for a range of batch folders only.

    The first and last folder become a filter of the scan, so Parquet skips files and row groups outside; batches
    land in folders that are named by date, so a run's batches lie close together. Rows between them
    that belong to other batches are left to the jobs' joins.
    """

    def __init__(self, tables: Tables, folders: DataFrame):
        self._tables = tables
        self.spark = tables.spark
        client = F.regexp_extract("folder", "^([^/]*/[^/]*/)", 1).alias("prefix")
        # One range per client's prefix, so a handful of rows.
        self._ranges = folders.groupBy(client).agg(F.min("folder").alias("first"), F.max("folder").alias("last")).collect()

    def __getattr__(self, name: str) -> DataFrame:
        rows = getattr(self._tables, name)
        if name not in FEED_TABLES:
            return rows
        inside = F.lit(False)
        for r in self._ranges:
            inside = inside | F.col("src_key").between(r["first"], r["last"] + "\U0010ffff")
        return rows.where(inside)
