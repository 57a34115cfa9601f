"""Report and analytics jobs over the gold fact tables.

``fact_current`` holds both gold tables (uploads and the ad feed) in one frame; the
report queries read it with column pruning and, where a date range applies, a pushed-down
date filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.operators import report as rp
from feedworks.operators.merge import AD_CLIENT
from feedworks.operators.metrics import ad_ratio_columns, revenue_per_order
from feedworks.operators.schema import GOLD_COLUMNS
from feedworks.sources.tables import Tables

# Parameters of the standing monthly report.
REPORT_START = dt.date(2024, 3, 1)
REPORT_END = dt.date(2024, 3, 31)


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sums over all gold facts by date, client, code and show."""
    return rp.report_totals(Tables(spark, root).fact_current)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the full report frame."""
    return rp.kpi_summary(report_totals(spark, root))


def top_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 report rows, numbered, newest date first."""
    return rp.top_report_rows(report_totals(spark, root), position=True)


def union_facts(spark: SparkSession, root: str) -> DataFrame:
    """Both gold states stacked in the ten report columns."""
    t = Tables(spark, root)
    return rp.union_facts(t.fact_current, t.fact_batches)


def sales_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, client=None) -> DataFrame:
    """The user-facing report for a date range (query and refresh serve the same rows)."""
    return rp.sales_report(Tables(spark, root).fact_current, start, end, client)


def filter_facts(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, client="beta") -> DataFrame:
    """Gold fact rows of one client in an inclusive date range."""
    return rp.filter_facts(Tables(spark, root).fact_current, start, end, client).select(*GOLD_COLUMNS)


def report_views(spark: SparkSession, root: str) -> DataFrame:
    """The report split into an uploads view and an ads view."""
    return rp.report_views(sales_report(spark, root))


def export_report_json(spark: SparkSession, root: str) -> DataFrame:
    """The report rows as JSON objects, as served to the dashboard."""
    return rp.export_json(sales_report(spark, root))


def revenue_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded revenue per order by upload client and code."""
    facts = Tables(spark, root).fact_current.where(F.col("client_id").isin("alpha", "beta", "gamma"))
    sums = facts.groupBy("client_id", "discount_code").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    return sums.withColumn("revenue_per_order", revenue_per_order())


def ad_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Ad ratios per day, code and show, recomputed from sums and rounded half up."""
    facts = Tables(spark, root).fact_current.where(F.col("client_id") == "adscribe")
    sums = facts.groupBy("date", "discount_code", "show_name").agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0.0)).alias("orders"),
        F.coalesce(F.sum("impressions"), F.lit(0.0)).alias("impressions"),
    )
    return sums.select("*", *ad_ratio_columns(F.col("revenue"), F.col("orders"), F.col("impressions")))


def code_revenue_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top codes by revenue per client.

    ``row_number() <= k`` is planned with a partial window group limit before the shuffle,
    so each map task forwards at most ``k`` rows per client.
    """
    facts = Tables(spark, root).fact_current.where(F.col("discount_code").isNotNull())
    sums = facts.groupBy("client_id", "discount_code").agg(F.sum("revenue").alias("revenue")).where(
        F.col("revenue").isNotNull()
    )
    w = Window.partitionBy("client_id").orderBy(F.col("revenue").desc(), F.col("discount_code").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("client_id", F.col("rank").cast("int").alias("rank"), "discount_code", "revenue")


def monthly_client_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, orders, active codes and active days per client."""
    facts = Tables(spark, root).fact_current
    return facts.groupBy("client_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.countDistinct("discount_code").alias("code_count"),
        F.countDistinct("date").alias("days"),
    )


def ad_sales_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per month and code, what the ad platform reports next to what the clients sold."""
    facts = Tables(spark, root).fact_current
    is_ad = F.col("client_id") == AD_CLIENT
    total = lambda name, condition: F.sum(F.when(condition, F.col(name)))
    sums = facts.groupBy(F.trunc("date", "month").alias("month"), F.nullif("discount_code", F.lit("")).alias("discount_code")).agg(
        *(total(name, is_ad).alias(f"ad_{name}") for name in ("revenue", "orders", "impressions")),
        *(total(name, ~is_ad).alias(f"sales_{name}") for name in ("revenue", "orders")),
    )
    return sums.withColumn("revenue_ratio", F.when(F.col("sales_revenue") > 0, F.col("ad_revenue") / F.col("sales_revenue")))


def approx_revenue_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of fact revenue per client (GK sketch)."""
    facts = Tables(spark, root).fact_current.where(F.col("revenue").isNotNull())
    q = facts.groupBy("client_id").agg(F.percentile_approx("revenue", [0.5, 0.95], accuracy).alias("q"))
    return q.select("client_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.
_MEASURE_SUMS = (
    "sum(revenue) AS revenue, sum(orders) AS orders, sum(new_orders) AS new_orders, "
    "sum(lapsed_orders) AS lapsed_orders, sum(active_orders) AS active_orders, sum(impressions) AS impressions"
)
_REPORT_GROUP = (
    "SELECT date, client_id, COALESCE(discount_code, 'n/a') AS discount_code, "
    "COALESCE(show_name, 'n/a') AS show_name, " + _MEASURE_SUMS
)

REPORT_TOTALS_SQL = _REPORT_GROUP + " FROM fact_current GROUP BY 1, 2, 3, 4"

KPI_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, COALESCE(sum(revenue), 0.0) AS total_revenue,
       COALESCE(sum(orders), 0.0) AS total_orders, count(DISTINCT NULLIF(client_id, '')) AS client_count
FROM ({REPORT_TOTALS_SQL})
"""

TOP_REPORT_ROWS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY date DESC, client_id, discount_code, show_name) AS INT) AS position
FROM ({REPORT_TOTALS_SQL}) ORDER BY date DESC, client_id, discount_code, show_name LIMIT 1000
"""

UNION_FACTS_SQL = """
SELECT date, client_id, discount_code, show_name, revenue, orders, new_orders, lapsed_orders, active_orders, impressions
FROM fact_current
UNION ALL
SELECT date, client_id, discount_code, show_name, revenue, orders, new_orders, lapsed_orders, active_orders, impressions
FROM fact_batches
"""

SALES_REPORT_SQL = (
    _REPORT_GROUP
    + " FROM fact_current WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY 1, 2, 3, 4"
    + " ORDER BY date DESC, client_id, discount_code, show_name LIMIT 1000"
)

FILTER_FACTS_SQL = """
SELECT * FROM fact_current
WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND client_id = 'beta'
"""

REVENUE_PER_ORDER_SQL = """
SELECT client_id, discount_code, revenue, orders,
       CASE WHEN orders > 0 AND revenue IS NOT NULL THEN revenue / orders END AS revenue_per_order
FROM (
  SELECT client_id, discount_code, sum(revenue) AS revenue, sum(orders) AS orders
  FROM fact_current WHERE client_id IN ('alpha', 'beta', 'gamma') GROUP BY client_id, discount_code
)
"""

CODE_REVENUE_RANKING_SQL = """
SELECT client_id, CAST(rnk AS INT) AS rank, discount_code, revenue
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY revenue DESC, discount_code) AS rnk
  FROM (
    SELECT client_id, discount_code, sum(revenue) AS revenue FROM fact_current
    WHERE discount_code IS NOT NULL GROUP BY client_id, discount_code
  ) WHERE revenue IS NOT NULL
) WHERE rnk <= 10
"""

MONTHLY_CLIENT_REVENUE_SQL = """
SELECT client_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue, sum(orders) AS orders,
       count(DISTINCT discount_code) AS code_count, count(DISTINCT date) AS days
FROM fact_current GROUP BY 1, 2
"""

AD_SALES_COMPARISON_SQL = """
WITH ads AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, COALESCE(discount_code, '') AS code,
         sum(revenue) AS revenue, sum(orders) AS orders, sum(impressions) AS impressions
  FROM fact_current WHERE client_id = 'adscribe' GROUP BY 1, 2
), sales AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, COALESCE(discount_code, '') AS code,
         sum(revenue) AS revenue, sum(orders) AS orders
  FROM fact_current WHERE client_id <> 'adscribe' GROUP BY 1, 2
)
SELECT month, NULLIF(code, '') AS discount_code, ads.revenue, ads.orders, ads.impressions, sales.revenue, sales.orders,
       CASE WHEN sales.revenue > 0 THEN ads.revenue / sales.revenue END AS revenue_ratio
FROM ads FULL JOIN sales USING (month, code)
"""
