"""Landing a windowed extract of the ad platform's rows as a dated CSV.

The daily pull asks for a look-back window that is clamped to a reporting season:
``end = min(as_of - 1 day, hi)``; nothing when ``end < lo``; otherwise
``start = max(end - clamp(lookback, 1, 7) + 1, lo)``. The default season runs from
15 March to 15 April of ``as_of``'s year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.workspace import new_work_dir

MIN_LOOKBACK, MAX_LOOKBACK = 1, 7


def default_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 3, 15), dt.date(as_of.year, 4, 15)


def clamped_window(as_of: dt.date, lookback: int, bounds: tuple[dt.date, dt.date] | None = None):
    """(start, end) of the pull, or None when the season has not started."""
    lo, hi = bounds or default_bounds(as_of)
    end = min(as_of - dt.timedelta(days=1), hi)
    if end < lo:
        return None
    days = max(MIN_LOOKBACK, min(MAX_LOOKBACK, int(lookback)))
    start = max(end - dt.timedelta(days=days - 1), lo)
    return start, end


def landing_path(root: str, start: dt.date, end: dt.date) -> str:
    return f"{root}/raw/adscribe/{end.isoformat()}/adscribe_{start.isoformat()}_{end.isoformat()}.csv"


def window_rows(parsed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Parsed ad rows (with ``date``) inside ``[start, end]``, with the window bounds."""
    return parsed.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), "*"
    )


def land_csv(rows: DataFrame, path: str) -> None:
    """Write the window's rows as one header CSV file at ``path``.

    Tasks write parts in parallel, which are then copied one after the other into a single file. It gets its name once it
    is complete, so a pull that stops leaves no half file. Rows of files without a revenue column get
    revenue 0, which is how such files are read.
    """
    out = rows.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("code_cell").alias("code"),
        F.col("show_cell").alias("show"),
        F.when(F.col("has_revenue_column"), F.col("revenue_cell")).otherwise("0").alias("revenue"),
        F.col("orders_cell").alias("orders"),
        F.col("impressions_cell").alias("impressions"),
    )
    parts = new_work_dir(rows.sparkSession, "csv-parts")
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.options(escape='"', **spaces).csv(parts)
    join_parts(rows.sparkSession, parts, path, ",".join(out.columns))


def join_parts(spark: SparkSession, parts: str, path: str, header: str) -> None:
    """Joins the text files of a written folder under one header line into the file ``path``, replacing it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder, target, begun = (hadoop.fs.Path(p) for p in (parts, path, f"{path}.incomplete"))
    store = target.getFileSystem(conf)
    joined = store.create(begun, True)
    joined.write(bytearray(f"{header}\n".encode()))
    for name in sorted(f.getPath().getName() for f in folder.getFileSystem(conf).listStatus(folder)):
        if not name.startswith(("_", ".")):
            part = folder.getFileSystem(conf).open(hadoop.fs.Path(folder, name))
            hadoop.io.IOUtils.copyBytes(part, joined, conf, False)
            part.close()
    joined.close()
    if store.exists(target):
        store.delete(target, False)
    store.rename(begun, target)
