"""Streaming jobs equal their batch counterparts, also when input arrives split and late."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from feedworks.plans import feeds, files
from feedworks.streaming import ad_totals

from compare import assert_same_rows


def _split_copy(spark, src_root: str, dst_root: str, name: str, parts: int, order_col: str | None = None):
    """Copy a table into a folder of ``parts`` files (a shuffled order when asked)."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    if order_col:
        df = df.orderBy(F.xxhash64(order_col, "src_key") if "src_key" in df.columns else F.xxhash64(order_col))
    df.repartition(parts).write.mode("overwrite").parquet(f"{dst_root}/{name}.parquet")


def _link_tables(src_root: str, dst_root: str, skip: set[str]):
    for p in Path(src_root).glob("*.parquet"):
        if p.stem not in skip:
            os.symlink(p, Path(dst_root) / p.name)


def test_ad_totals_stream_equals_batch_with_split_input_and_restart(spark, sf0001, scratch):
    root = f"{scratch}/tables"
    os.makedirs(root)
    _link_tables(sf0001, root, {"ad_report_lines"})
    _split_copy(spark, sf0001, root, "ad_report_lines", 4, order_col="line_no")
    work = f"{scratch}/work"
    first = ad_totals.ad_totals_stream(spark, root, work=work, max_files_per_trigger=1)
    expected = feeds.ad_performance_feed(spark, sf0001)
    cols = [c for c in expected.columns if c != "run_id"]
    assert_same_rows(first.select(*cols).collect(), expected.select(*cols).collect(), cols)
    # a restart from the checkpoint with nothing new changes nothing
    again = ad_totals.ad_totals_stream(spark, root, work=work, max_files_per_trigger=1)
    assert again.count() == first.count()
