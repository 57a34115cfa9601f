"""Writing tables with many small partitions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import functions as F
import pytest

from feedworks.sinks.partitions import overwrite_partitions

NAMES = ("client", "day")
SCHEMA = "client string, day date, amount double, label string"
# Made-up clients with characters that folder names escape.
ROWS = [
    ("a/b=c %{x}", dt.date(2024, 1, 2), 1.5, "é"),
    ("a/b=c %{x}", dt.date(2024, 1, 2), 1.5, "é"),
    ("ü", None, None, None),
    (None, dt.date(2024, 1, 3), 2.0, ""),
]


def read(spark, path):
    return spark.read.schema(SCHEMA).parquet(path).select("client", "day", "amount", "label")


def folders(path: str) -> set[str]:
    return {str(f.parent.relative_to(path)) for f in Path(path).rglob("part-*.parquet")}


def folders_in_place(path: str) -> list[Path]:
    return list(Path(path).glob("client=*"))


def test_new_table_has_the_folders_and_rows_of_sparks_writer(spark, scratch):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    overwrite_partitions(rows, NAMES, f"{scratch}/new")
    rows.write.partitionBy(*NAMES).parquet(f"{scratch}/plain")
    assert folders(f"{scratch}/new") == folders(f"{scratch}/plain")
    assert sorted(map(str, read(spark, f"{scratch}/new").collect())) == sorted(map(str, rows.collect()))
    # No file besides the partitions' own: checksum files show that each file took the slow way.
    assert not list(Path(f"{scratch}/new").rglob("*.crc"))


def test_later_rows_replace_only_their_partitions(spark, scratch):
    path = f"{scratch}/table"
    overwrite_partitions(spark.createDataFrame(ROWS, SCHEMA), NAMES, path)
    again = [("a/b=c %{x}", dt.date(2024, 1, 2), 9.0, "new")]
    overwrite_partitions(spark.createDataFrame(again, SCHEMA), NAMES, path)
    assert sorted(map(str, read(spark, path).collect())) == sorted(map(str, spark.createDataFrame(again + ROWS[2:], SCHEMA).collect()))


def test_a_write_that_fails_leaves_no_partition(spark, scratch):
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("amount", F.when(F.col("client") == "ü", F.raise_error("stopped")).otherwise(F.col("amount")).cast("double"))
    with pytest.raises(PySparkException):
        overwrite_partitions(rows, NAMES, f"{scratch}/table")
    assert not folders_in_place(f"{scratch}/table")


def test_new_partitions_of_known_clients_are_added(spark, scratch):
    path = f"{scratch}/table"
    first = [("a", dt.date(2024, 1, day), 1.0, "x") for day in (1, 2)]
    second = [("a", dt.date(2024, 1, day), 2.0, "y") for day in (2, 3)]
    for rows in (first, second, second):
        overwrite_partitions(spark.createDataFrame(rows, SCHEMA), NAMES, path)
    assert sorted(map(str, read(spark, path).collect())) == sorted(map(str, spark.createDataFrame(first[:1] + second, SCHEMA).collect()))
    assert {f.name for f in Path(path).iterdir() if f.is_dir()} == {"client=a"}
