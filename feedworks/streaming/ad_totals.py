"""Ad-platform daily totals kept current while raw report lines stream in.

Lines can arrive in any order and split across micro-batches; a file's header may come
after its data lines, and late lines for an old date must update that date's row. So the
job keeps the lines themselves as state (a line store partitioned by batch folder), and
each micro-batch recomputes the facts of the folders it touched from all of their lines,
replacing those folders' fact partitions. There is no watermark, so nothing late is ever
dropped. The line store is read de-duplicated on (file, line number), which makes a
replayed micro-batch harmless, and the fact rewrite is a dynamic partition overwrite, so
a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import folder_of
from feedworks.operators.batches import client_batches, rows_of_role
from feedworks.operators.feeds import ad_performance
from feedworks.operators.schema import SILVER_COLUMNS, SILVER_SCHEMA
from feedworks.sinks.silver import has_data
from feedworks.sources.streams import stream_table
from feedworks.sources.tables import Tables
from feedworks.streaming.keyed import run_stream
from feedworks.workspace import new_work_dir

PART = "_folder_id"


def _folder_id(col) -> F.Column:
    return F.xxhash64(col)


def ad_totals_stream(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Final ad facts after consuming every available line; equal to the batch ad job."""
    work = work or new_work_dir(spark, "ad-totals")
    store, facts_path = f"{work}/lines", f"{work}/facts"
    listing = Tables(spark, root).object_listing
    lines = stream_table(spark, root, "ad_report_lines", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("src_key", "line_no", "line").withColumn("folder", folder_of("src_key"))
        batch = batch.withColumn(PART, _folder_id(F.col("folder"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[PART] for r in batch.select(PART).distinct().collect()]
            if not touched:
                return
            batch.write.mode("append").partitionBy(PART).parquet(store)
            all_lines = (
                spark.read.parquet(store)
                .where(F.col(PART).isin(touched))
                .dropDuplicates(["src_key", "line_no"])
                .select("src_key", "line_no", "line", "folder")
            )
            folders = all_lines.select("folder").distinct()
            batches = client_batches(listing, "adscribe", runnable=folders)
            rows = rows_of_role(all_lines.drop("folder"), batches, "adscribe", with_run=True)
            facts = ad_performance(rows).facts.withColumn(PART, _folder_id(folder_of("source_file")))
            (
                facts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART)
                .parquet(facts_path)
            )
        finally:
            batch.unpersist()

    run_stream(lines, apply, f"{work}/checkpoint", output_mode="append")
    if not has_data(spark, facts_path):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(facts_path).select(*SILVER_COLUMNS)
