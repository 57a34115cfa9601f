"""The user-facing report and the views derived from it.

The report stacks both gold fact tables, filters an inclusive date range with typed
literals (pushed down to the Parquet scans), sums by date, client, code and show, and
keeps the first rows in a fully deterministic order. The top-k is planned as a
``TakeOrderedAndProject``: each task keeps its own best rows, so the sort never shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.metrics import ad_ratio_columns
from feedworks.operators.schema import MEASURES, REPORT_COLUMNS

REPORT_LIMIT = 1000
NOT_AVAILABLE = "n/a"


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def default_range(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Today minus 30 days through today."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=30), today


def filter_facts(facts: DataFrame, start=None, end=None, client: str | None = None) -> DataFrame:
    """Rows with ``start <= date <= end`` (typed), optionally of one exact client id."""
    if start is None or end is None:
        lo, hi = default_range()
        start = lo if start is None else start
        end = hi if end is None else end
    out = facts.where(F.col("date").between(_date(start), _date(end)))
    if client is not None:
        out = out.where(F.col("client_id") == F.lit(client))
    return out


def union_facts(uploads: DataFrame, ads: DataFrame) -> DataFrame:
    """UNION ALL of the ten report columns of two fact tables."""
    return uploads.select(*REPORT_COLUMNS).unionByName(ads.select(*REPORT_COLUMNS))


def report_totals(facts: DataFrame) -> DataFrame:
    """Sums by date, client, code and show, a missing code or show reading 'n/a'."""
    keys = [
        F.col("date"),
        F.col("client_id"),
        F.coalesce(F.col("discount_code"), F.lit(NOT_AVAILABLE)).alias("discount_code"),
        F.coalesce(F.col("show_name"), F.lit(NOT_AVAILABLE)).alias("show_name"),
    ]
    return facts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def report_order() -> list[Column]:
    """Newest date first, then client, code and show: the four keys identify a row."""
    return [F.col("date").desc(), F.col("client_id").asc(), F.col("discount_code").asc(), F.col("show_name").asc()]


def top_report_rows(report: DataFrame, limit: int = REPORT_LIMIT, position: bool = False) -> DataFrame:
    """The first ``limit`` rows, newest date first; optionally numbered from 1."""
    top = report.orderBy(*report_order()).limit(limit)
    if not position:
        return top
    # At most ``limit`` rows reach this window, so one partition is bounded.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*report_order())).cast("int"))


def sales_report(facts: DataFrame, start=None, end=None, client: str | None = None, limit: int = REPORT_LIMIT) -> DataFrame:
    """The report: daily sums by client, code and show over a date range, top rows only."""
    return top_report_rows(report_totals(filter_facts(facts, start, end, client)), limit)


def kpi_summary(report: DataFrame) -> DataFrame:
    """Row count, total revenue and orders (NULL as 0), distinct non-empty clients."""
    client = F.when(F.col("client_id") != "", F.col("client_id"))
    return report.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0.0)).alias("total_orders"),
        F.countDistinct(client).alias("client_count"),
    )


def report_views(report: DataFrame) -> DataFrame:
    """Uploads view (segment columns) and ads view (impressions, ratios recomputed from sums)."""
    is_ads = F.col("client_id").eqNullSafe(F.lit("adscribe"))
    ratios = ad_ratio_columns(F.col("revenue"), F.col("orders"), F.col("impressions"))
    null = F.lit(None).cast("double")
    ads = report.where(is_ads).select(
        F.lit("ads").alias("view"),
        "date", "client_id", "discount_code", "show_name", "revenue", "orders",
        null.alias("new_orders"), null.alias("lapsed_orders"), null.alias("active_orders"),
        "impressions",
        *ratios,
    )
    uploads = report.where(~is_ads).select(
        F.lit("uploads").alias("view"),
        "date", "client_id", "discount_code", "show_name", "revenue", "orders",
        "new_orders", "lapsed_orders", "active_orders",
        null.alias("impressions"),
        null.alias("revenue_per_order"), null.alias("revenue_per_impression"), null.alias("impressions_per_order"),
    )
    return uploads.unionByName(ads)


def export_json(report: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name; NULLs written as null."""
    return report.select(
        F.to_json(F.struct(*REPORT_COLUMNS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("json")
    )
