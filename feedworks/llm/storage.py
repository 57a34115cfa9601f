"""Intermediate tables in the shared folder, which outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedworks.workspace import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes df as Parquet under the session's shared folder and reads it back.

    This cuts the lineage, and lets Spark plan later joins with the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
