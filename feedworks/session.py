"""Session settings the jobs are planned for.

The jobs work with any session; these settings are what they are tuned for: adaptive
execution (coalescing small shuffle partitions, splitting skewed join partitions, turning
joins whose side proves small at run time into broadcasts), UTC as the session time zone
(ledger and listing times are UTC instants), and dynamic partition overwrite as the
default for partitioned writes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(app_name: str = "feedworks", master: str | None = None, conf: dict[str, str] | None = None):
    """A session builder with the recommended settings (``conf`` overrides them)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b
