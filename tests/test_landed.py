"""Ingestion of CSV files as clients land them, and manifests of a store; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

from feedworks.config import DEFAULT_CONFIGS
from feedworks.plans.feeds import promo_order_feed
from feedworks.sinks import silver

ALPHA = DEFAULT_CONFIGS[0]
AT = dt.datetime(2024, 3, 20)


def land(spark, root, files):
    """Writes files (key: content) and returns their listing."""
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    rows = [(k, len(c.encode()), AT, f'"{hashlib.md5(c.encode()).hexdigest()}"', c.partition("\n")[0] or None) for k, c in files.items()]
    return spark.createDataFrame(rows, "object_key string, object_size long, modified_at timestamp, etag string, header_line string")


def test_feed_jobs_keep_their_outputs(spark, sf0001, scratch):
    rows = lambda df: sorted(map(str, df.collect()))
    facts = rows(promo_order_feed(spark, sf0001, scratch))
    for _ in range(2):
        assert rows(silver.read_silver(spark, f"{scratch}/silver/load")) == rows(silver.read_silver(spark, f"{scratch}/silver/curated")) == facts
        assert not silver.read_quarantine(spark, f"{scratch}/quarantine").isEmpty()
        promo_order_feed(spark, sf0001, scratch)
