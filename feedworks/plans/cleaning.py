"""Cleaning rules applied to every distinct raw value of the feed tables.

Each job reports the rule's result per distinct input text, which is how the rules are
audited: the distinct values are few next to the rows, and ``distinct`` keeps the work
map-side until one shuffle of the distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.amounts import amount_sql, clean_amount, measure, measure_sql
from feedworks.functions.dates import date_sql, parse_date
from feedworks.functions.text import join_key, label
from feedworks.operators.metrics import segment_shares
from feedworks.sources.tables import Tables


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order date text and the date it parses to (NULL when none fits)."""
    orders = Tables(spark, root).promo_orders
    return orders.select("order_date").distinct().select("order_date", parse_date("order_date").alias("date"))


def clean_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct money text of alpha prices and gamma euro values, and its amount."""
    t = Tables(spark, root)
    texts = t.promo_orders.select(F.col("subtotal_price").alias("raw_amount")).unionByName(
        t.unit_sale_rows.select(F.col("value_eur").alias("raw_amount"))
    )
    return texts.distinct().select("raw_amount", clean_amount("raw_amount").alias("amount"))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Join key and display label of each distinct promo code and show text."""
    t = Tables(spark, root)
    codes = t.promo_orders.select(F.lit("code").alias("kind"), F.col("code").alias("raw"))
    shows = t.show_sale_rows.select(F.lit("show").alias("kind"), F.col("show").alias("raw"))
    distinct = codes.unionByName(shows).distinct()
    return distinct.select(
        "kind",
        "raw",
        join_key("raw").alias("join_key"),
        F.when(F.col("kind") == "show", label("raw")).alias("label"),
    )


def fill_measures(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct beta order or segment text and its value, unparseable as 0."""
    sales = Tables(spark, root).show_sale_rows
    texts = reduce(
        DataFrame.unionByName,
        [sales.select(F.col(c).alias("raw_amount")) for c in ("orders", "new", "lapsed", "active")],
    )
    return texts.distinct().select("raw_amount", measure("raw_amount").alias("value"))


def allocate_segments(spark: SparkSession, root: str) -> DataFrame:
    """Orders split equally across positive segments, per distinct (orders, new, lapsed, active)."""
    sales = Tables(spark, root).show_sale_rows
    tuples = sales.select("orders", "new", "lapsed", "active").distinct()
    shares = segment_shares(measure("orders"), measure("new"), measure("lapsed"), measure("active"))
    return tuples.select(
        "orders",
        "new",
        "lapsed",
        "active",
        shares["segment_count"].cast("int").alias("segment_count"),
        shares["new_orders"].alias("new_orders"),
        shares["lapsed_orders"].alias("lapsed_orders"),
        shares["active_orders"].alias("active_orders"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
NORMALIZE_DATES_SQL = f"""
SELECT order_date, {date_sql('order_date')} AS date
FROM (SELECT DISTINCT order_date FROM promo_orders)
"""

CLEAN_AMOUNTS_SQL = f"""
SELECT raw_amount, {amount_sql('raw_amount')} AS amount
FROM (SELECT subtotal_price AS raw_amount FROM promo_orders UNION SELECT value_eur FROM unit_sale_rows)
"""

NORMALIZE_KEYS_SQL = """
SELECT kind, raw, lower(trim(raw)) AS join_key, CASE WHEN kind = 'show' THEN trim(raw) END AS label
FROM (SELECT 'code' AS kind, code AS raw FROM promo_orders UNION SELECT 'show', "show" FROM show_sale_rows)
"""

FILL_MEASURES_SQL = f"""
SELECT raw_amount, {measure_sql('raw_amount')} AS value
FROM (SELECT orders AS raw_amount FROM show_sale_rows UNION SELECT "new" FROM show_sale_rows
      UNION SELECT lapsed FROM show_sale_rows UNION SELECT active FROM show_sale_rows)
"""

ALLOCATE_SEGMENTS_SQL = f"""
SELECT orders, "new", lapsed, active, segment_count,
       CASE WHEN n > 0 THEN o / segment_count ELSE 0.0 END AS new_orders,
       CASE WHEN l > 0 THEN o / segment_count ELSE 0.0 END AS lapsed_orders,
       CASE WHEN a > 0 THEN o / segment_count ELSE 0.0 END AS active_orders
FROM (
  SELECT *, CAST((n > 0) AS INT) + CAST((l > 0) AS INT) + CAST((a > 0) AS INT) AS segment_count
  FROM (
    SELECT orders, "new", lapsed, active, {measure_sql('orders')} AS o, {measure_sql('"new"')} AS n,
           {measure_sql('lapsed')} AS l, {measure_sql('active')} AS a
    FROM (SELECT DISTINCT orders, "new", lapsed, active FROM show_sale_rows)
  )
)
"""
