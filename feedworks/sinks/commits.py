"""Two-step commits of Parquet tables: rows are staged as a whole before they replace others.

An overwrite that stops half-way leaves a table without partitions that it had begun to replace. Their
rows are still in the staged copy, so ``finish`` puts that copy in place before the table is read
again. A table has one writer at a time, so at most its newest staged copy can be waiting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

STAGED = "_STAGED"
PUBLISHED = "_PUBLISHED"


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Leaves an empty file in folder; names that begin with '_' are no data to Spark."""
    fs, path = _file_system(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def marked(spark: SparkSession, folder: str, name: str) -> bool:
    fs, path = _file_system(spark, f"{folder}/{name}")
    return fs.exists(path)


def newest_number(spark: SparkSession, staging: str) -> int | None:
    """The greatest number that a file or folder in staging has as its name."""
    fs, path = _file_system(spark, staging)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=None)


def finish(spark: SparkSession, staging: str, put: Callable[[DataFrame], None]) -> None:
    """Puts a complete staged copy in place that a stopped run left waiting. Doing so twice does no harm."""
    newest = newest_number(spark, staging)
    folder = f"{staging}/{newest}"
    if newest is not None and marked(spark, folder, STAGED) and not marked(spark, folder, PUBLISHED):
        put(spark.read.parquet(folder))
        mark(spark, folder, PUBLISHED)


def publish(rows: DataFrame, staging: str, put: Callable[[DataFrame], None]) -> None:
    """Stages rows in a new folder, puts them in place from there, and removes that folder."""
    spark = rows.sparkSession
    newest = newest_number(spark, staging)
    folder = f"{staging}/{0 if newest is None else newest + 1}"
    rows.write.parquet(folder)
    mark(spark, folder, STAGED)
    put(spark.read.parquet(folder))
    mark(spark, folder, PUBLISHED)
    fs, path = _file_system(spark, folder)
    fs.delete(path, True)
