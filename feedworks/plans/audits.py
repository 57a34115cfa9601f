"""Data-quality audits of the landed feeds: repeats, lookup fan-out, misses and late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.amounts import amount_sql, clean_amount
from feedworks.functions.dates import date_sql, parse_date, utc_date
from feedworks.functions.text import client_of, join_key, key_or_null
from feedworks.operators import feeds as fx
from feedworks.operators.similar import within_edits
from feedworks.sources.tables import Tables


def duplicate_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Alpha order ids delivered more than once (each delivery is counted by the job)."""
    orders = Tables(spark, root).promo_orders.where(F.col("order_id").isNotNull())
    # Whole rows are shuffled once, an id's rows of one file together; after that only counts are.
    rows = orders.repartition("order_id", "src_key").groupBy("order_id", "src_key", "code", "order_date", "subtotal_price").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    per_file = rows.groupBy("order_id", "src_key").agg(F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    per_id = per_file.groupBy("order_id").agg(
        F.sum("row_count").alias("row_count"), F.sum("distinct_rows").alias("distinct_rows"), F.count("src_key").alias("file_count")
    )
    return per_id.where(F.col("row_count") > 1)


def lookup_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Show titles listed more than once in one beta lookup file."""
    lookup = Tables(spark, root).show_code_map
    keyed = lookup.select("src_key", join_key("show_title").alias("show_key"), key_or_null("code").alias("code_key"))
    per_key = keyed.where(F.col("show_key").isNotNull()).groupBy("src_key", "show_key").agg(
        F.count(F.lit(1)).alias("lookup_rows"), F.countDistinct("code_key").alias("distinct_codes")
    )
    return per_key.where(F.col("lookup_rows") > 1)


def unmatched_shows(spark: SparkSession, root: str) -> DataFrame:
    """Beta shows no lookup file of their batch knows, with the sales they hold back."""
    t = Tables(spark, root)
    e = fx.enrich_show_codes(t.show_sale_rows, t.show_code_map).where(~F.col("matched"))
    return e.groupBy("show_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("folder").alias("batch_count"),
        F.sum(clean_amount("sales")).alias("revenue"),
    )


def suggest_show_titles(spark: SparkSession, root: str) -> DataFrame:
    """Known titles within two edits of a show that its batch's lookup lacks, with their codes and the sales at stake."""
    shows = unmatched_shows(spark, root).select("show_key", "row_count", "revenue")
    listed = Tables(spark, root).show_code_map.select(key_or_null("show_title").alias("title_key"), key_or_null("code").alias("code"))
    titles = listed.where(F.col("title_key").isNotNull()).groupBy("title_key").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    pairs = within_edits(shows.select("show_key"), titles.select("title_key"), "show_key", "title_key")
    return pairs.join(titles, "title_key").join(shows, "show_key").select("show_key", "title_key", "distance", "codes", "row_count", "revenue")


def late_row_report(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per upload file: dated rows, rows dated more than ``days`` before landing, oldest date."""
    t = Tables(spark, root)
    dated = reduce(
        DataFrame.unionByName,
        [
            t.promo_orders.select("src_key", parse_date("order_date").alias("date")),
            t.show_sale_rows.select("src_key", parse_date("date").alias("date")),
            t.unit_sale_rows.select("src_key", parse_date("sale_date").alias("date")),
        ],
    ).where(F.col("date").isNotNull())
    landed = t.object_listing.select(F.col("object_key").alias("src_key"), utc_date(F.col("modified_at")).alias("landed"))
    joined = dated.join(landed, "src_key", "inner")
    late = F.col("date") < F.date_sub(F.col("landed"), days)
    return joined.groupBy("src_key").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.min("date").alias("oldest_date"),
    ).select("src_key", client_of("src_key").alias("client_id"), "dated_rows", "late_rows", "oldest_date")


# Reference SQL (DuckDB, tables as views under their names) stating what each audit returns.
DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (order_id, code, order_date, subtotal_price, src_key)) AS distinct_rows,
       count(DISTINCT src_key) AS file_count
FROM promo_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

LOOKUP_FANOUT_AUDIT_SQL = """
SELECT src_key, lower(trim(show_title)) AS show_key, count(*) AS lookup_rows,
       count(DISTINCT NULLIF(lower(trim(code)), '')) AS distinct_codes
FROM show_code_map WHERE show_title IS NOT NULL
GROUP BY src_key, lower(trim(show_title)) HAVING count(*) > 1
"""

LATE_ROW_REPORT_SQL = f"""
WITH d AS (
  SELECT src_key, {date_sql('order_date')} AS dt FROM promo_orders
  UNION ALL SELECT src_key, {date_sql('date')} FROM show_sale_rows
  UNION ALL SELECT src_key, {date_sql('sale_date')} FROM unit_sale_rows
), l AS (
  SELECT object_key AS src_key, CAST(timezone('UTC', modified_at) AS DATE) AS landed FROM object_listing
)
SELECT src_key,
       CASE WHEN split_part(src_key, '/', 1) = 'raw' THEN lower(split_part(src_key, '/', 2)) ELSE 'unknown' END AS client_id,
       count(*) AS dated_rows, sum(CASE WHEN dt < landed - 7 THEN 1 ELSE 0 END) AS late_rows, min(dt) AS oldest_date
FROM d JOIN l USING (src_key) WHERE dt IS NOT NULL GROUP BY src_key
"""

UNMATCHED_SHOWS_SQL = f"""
WITH s AS (
  SELECT regexp_extract(src_key, '^(.*/)', 1) AS folder, NULLIF(lower(trim("show")), '') AS show_key,
         {amount_sql('sales')} AS r
  FROM show_sale_rows
), lk AS (
  SELECT DISTINCT regexp_extract(src_key, '^(.*/)', 1) AS folder, NULLIF(lower(trim(show_title)), '') AS show_key
  FROM show_code_map
)
SELECT s.show_key, count(*) AS row_count, count(DISTINCT s.folder) AS batch_count, sum(r) AS revenue
FROM s LEFT JOIN lk ON s.folder = lk.folder AND s.show_key = lk.show_key
WHERE lk.show_key IS NULL GROUP BY s.show_key
"""

SUGGEST_SHOW_TITLES_SQL = f"""
WITH shows AS ({UNMATCHED_SHOWS_SQL}), titles AS (
  SELECT lower(trim(show_title)) AS title_key, list_sort(list(DISTINCT NULLIF(lower(trim(code)), ''))
         FILTER (NULLIF(lower(trim(code)), '') IS NOT NULL)) AS codes
  FROM show_code_map WHERE lower(trim(show_title)) <> '' GROUP BY 1
)
SELECT show_key, title_key, levenshtein(show_key, title_key) AS distance, COALESCE(codes, []) AS codes, row_count, revenue
FROM shows JOIN titles ON levenshtein(show_key, title_key) <= 2
"""
