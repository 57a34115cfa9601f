"""Feed jobs over a folder of tables, and the component queries they are built from.

Every function takes ``(spark, root)``: ``root`` holds one Parquet table per name (the
landed feed rows, the object listing, ...). Jobs read whole tables; nothing is sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS
from feedworks.functions.amounts import amount_sql, measure_sql
from feedworks.functions.dates import date_sql
from feedworks.functions.text import folder_of, join_key, key_or_null
from feedworks.operators import feeds as fx
from feedworks.operators.batches import client_batches, rows_of_role
from feedworks.operators.quality import union_quarantine
from feedworks.operators.schema import conform_schema
from feedworks.sinks import silver
from feedworks.sources.ad_csv import parse_ad_lines, resolve_columns
from feedworks.sources.tables import Tables
from feedworks.workspace import new_work_dir

# ------------------------------------------------------------ batch feed jobs


def alpha_feed(t: Tables, runnable: DataFrame | None = None, configs=DEFAULT_CONFIGS, client: str = "alpha") -> fx.FeedResult:
    batches = client_batches(t.object_listing, client, configs, runnable)
    orders = rows_of_role(t.promo_orders, batches, "orders", with_run=True)
    codes = rows_of_role(t.promo_codes, batches, "codes")
    return fx.promo_orders(orders, codes, client=client)


def beta_feed(t: Tables, runnable: DataFrame | None = None, configs=DEFAULT_CONFIGS, client: str = "beta") -> fx.FeedResult:
    batches = client_batches(t.object_listing, client, configs, runnable)
    sales = rows_of_role(t.show_sale_rows, batches, "sales", with_run=True)
    lookup = rows_of_role(t.show_code_map, batches, "shows_and_codes")
    crm = rows_of_role(t.crm_refs.where(F.col("client_id") == client), batches, "salesforce")
    return fx.show_sales(sales, lookup, crm, client=client)


def gamma_feed(t: Tables, runnable: DataFrame | None = None, configs=DEFAULT_CONFIGS, client: str = "gamma") -> fx.FeedResult:
    batches = client_batches(t.object_listing, client, configs, runnable)
    sales = rows_of_role(t.unit_sale_rows, batches, "sales", with_run=True)
    crm = rows_of_role(t.crm_refs.where(F.col("client_id") == client), batches, "salesforce")
    return fx.unit_sales(sales, crm, client=client)


def adscribe_feed(t: Tables, runnable: DataFrame | None = None, configs=DEFAULT_CONFIGS, client: str = "adscribe") -> fx.FeedResult:
    batches = client_batches(t.object_listing, client, configs, runnable)
    lines = rows_of_role(t.ad_report_lines, batches, "adscribe", with_run=True)
    return fx.ad_performance(lines, client)


# Named feed transforms: a client's config names one (by default its client id), and any client may use any.
TRANSFORMS = {
    "alpha": alpha_feed,
    "beta": beta_feed,
    "gamma": gamma_feed,
    "adscribe": adscribe_feed,
}


def all_feeds(t: Tables, runnable: DataFrame | None = None) -> list[fx.FeedResult]:
    return [job(t, runnable) for job in TRANSFORMS.values()]


def store_outputs(result: fx.FeedResult, out: str) -> DataFrame:
    """Writes a feed's run snapshots, curated history and rejects under ``out`` and returns the facts as written.

    Each run replaces its own earlier outputs only, so running a feed again changes nothing.
    """
    spark = result.facts.sparkSession
    # Rejects and facts both come from the tagged rows, which are worked out once.
    result.tagged.persist(StorageLevel.MEMORY_AND_DISK)
    silver.write_quarantine(result.quarantine, out)
    snapshot = silver.write_run_snapshot(result.facts, out)
    result.tagged.unpersist()
    facts = silver.read_silver(spark, snapshot).where(F.col("client_id") == result.client_id)
    silver.append_curated(facts, out)
    return facts


def promo_order_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alpha job: daily orders and revenue per approved code, for every alpha batch."""
    return store_outputs(alpha_feed(Tables(spark, root)), out or new_work_dir(spark, "alpha"))


def show_sales_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Beta job: show sales attributed to codes, CRM-gated, orders split by segment."""
    return store_outputs(beta_feed(Tables(spark, root)), out or new_work_dir(spark, "beta"))


def unit_sales_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gamma job: daily units and revenue per code from euro sales files."""
    return store_outputs(gamma_feed(Tables(spark, root)), out or new_work_dir(spark, "gamma"))


def ad_performance_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ad job: daily revenue, orders, impressions and ratios per code and show."""
    return store_outputs(adscribe_feed(Tables(spark, root)), out or new_work_dir(spark, "adscribe"))


def union_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """All rejects of the four feed jobs in one quarantine table, duplicates kept."""
    return union_quarantine(*[r.quarantine for r in all_feeds(Tables(spark, root))])


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per client and reason, and in how many files."""
    q = union_quarantine_job(spark, root)
    return q.groupBy("client_id", "reason").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("source_file").alias("file_count")
    )


def feed_row_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per upload feed file: input rows against loaded, rejected and dropped rows (copies count)."""
    t = Tables(spark, root)
    parts = []
    for client, job, table, role in (
        ("alpha", alpha_feed, t.promo_orders, "orders"),
        ("beta", beta_feed, t.show_sale_rows, "sales"),
        ("gamma", gamma_feed, t.unit_sale_rows, "sales"),
    ):
        result = job(t)
        inputs = table.groupBy("src_key").agg(F.count(F.lit(1)).alias("input_rows"))
        # every chosen data file, including files that hold no rows
        files = client_batches(t.object_listing, client).select(F.col(f"{role}_key").alias("src_key"))
        bal = files.join(inputs, "src_key", "left").join(result.balance(), "src_key", "left")
        parts.append(
            bal.select(
                F.lit(client).alias("client_id"),
                F.col("src_key").alias("source_file"),
                F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
                F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
                F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
                F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ component queries


def distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-blank normalised promo codes of each allow-list file."""
    codes = Tables(spark, root).promo_codes
    return (
        codes.select("src_key", join_key("promo_code").alias("discount_code"))
        .where(F.col("discount_code") != "")
        .distinct()
    )


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Alpha rows per file and reason (NULL for valid rows)."""
    t = Tables(spark, root)
    tagged = fx.tag_orders(t.promo_orders, t.promo_codes)
    return tagged.groupBy("src_key", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected alpha rows as quarantine records with their original cells as JSON."""
    t = Tables(spark, root)
    orders = t.promo_orders.withColumn("folder", folder_of("src_key"))
    orders = orders.withColumn("run_id", F.sha1(F.concat(F.lit("alpha:"), F.col("folder"))))
    return fx.promo_orders(orders, t.promo_codes).quarantine


def match_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """Alpha rows per file and normalised code, flagged when the folder's allow-list has it."""
    t = Tables(spark, root)
    tagged = fx.tag_orders(t.promo_orders, t.promo_codes)
    return tagged.groupBy("src_key", "code_key", "listed").agg(F.count(F.lit(1)).alias("row_count"))


def daily_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Alpha daily orders and revenue per file and code over all valid rows."""
    t = Tables(spark, root)
    facts = fx.promo_orders(t.promo_orders, t.promo_codes).facts
    return facts.select(F.col("source_file").alias("src_key"), "date", "discount_code", "orders", "revenue")


def enrich_show_codes(spark: SparkSession, root: str) -> DataFrame:
    """Beta sale rows paired with lookup rows of their folder; misses counted once."""
    t = Tables(spark, root)
    e = fx.enrich_show_codes(t.show_sale_rows, t.show_code_map)
    pairs = F.when(F.col("matched"), F.col("_n_lookup")).otherwise(F.lit(1))
    return e.groupBy("src_key", "show_key", F.when(F.col("matched"), F.col("discount_code")).alias("discount_code"), "matched").agg(
        F.sum(pairs).cast("bigint").alias("row_count")
    )


def daily_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Beta daily totals per file and code from matched lookup pairs (no CRM gate)."""
    t = Tables(spark, root)
    facts = fx.show_sales(t.show_sale_rows, t.show_code_map, None).facts
    return facts.select(
        F.col("source_file").alias("src_key"),
        "date",
        "discount_code",
        "show_name",
        "orders",
        "revenue",
        "new_orders",
        "lapsed_orders",
        "active_orders",
    )


def crm_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per sales file: whether a usable CRM list exists and how many rows pass or fail it."""
    t = Tables(spark, root)
    parts = []
    for client, table, key_col, headers in (
        ("beta", t.show_sale_rows, "show", fx.BETA_CRM_HEADERS),
        ("gamma", t.unit_sale_rows, "id", fx.GAMMA_CRM_HEADERS),
    ):
        present, counts = fx._crm_counts(t.crm_refs.where(F.col("client_id") == client), headers)
        rows = table.select("src_key", folder_of("src_key").alias("folder"), key_or_null(key_col).alias("_crm_key"))
        g = rows.join(present, "folder", "left").join(counts, ["folder", "_crm_key"], "left")
        has = F.coalesce(F.col("_crm_present"), F.lit(False))
        passed = F.when(has, F.coalesce(F.col("_n_crm"), F.lit(0))).otherwise(F.lit(1))
        rejected = F.when(has & F.col("_n_crm").isNull(), F.lit(1)).otherwise(F.lit(0))
        parts.append(
            g.groupBy("src_key").agg(
                F.max(has).alias("crm_present"),
                F.count(F.lit(1)).alias("rows_in"),
                F.sum(passed).cast("bigint").alias("rows_passed"),
                F.sum(rejected).cast("bigint").alias("rows_rejected"),
            ).select(F.lit(client).alias("client_id"), "src_key", "crm_present", "rows_in", "rows_passed", "rows_rejected")
        )
    return reduce(DataFrame.unionByName, parts)


def daily_unit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Gamma daily units and revenue per file and code (NULL code a group), no CRM gate."""
    t = Tables(spark, root)
    tagged = fx.tag_unit_sales(t.unit_sale_rows, None, blank_as_null=False)
    daily = fx.unit_daily(tagged.where(F.col("_status") == fx.LOADED))
    return daily.select("src_key", "date", "discount_code", "show_name", "orders", "revenue", "revenue_per_order")


def conform_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Gamma daily totals conformed to the silver schema with lineage added."""
    t = Tables(spark, root)
    tagged = fx.tag_unit_sales(t.unit_sale_rows, None, blank_as_null=False)
    daily = fx.unit_daily(tagged.where(F.col("_status") == fx.LOADED)).drop("run_id")
    daily = daily.withColumn("run_id", F.sha1(F.concat(F.lit("gamma:"), F.col("src_key"))))
    return conform_schema(daily, client_id="gamma", source_file=F.col("src_key"))


def parse_ad_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw ad-report lines as header-aligned text cells."""
    return parse_ad_lines(Tables(spark, root).ad_report_lines)


def resolve_ad_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per ad file, the header cell that supplies each canonical field."""
    return resolve_columns(Tables(spark, root).ad_report_lines)


def first_valid_date(spark: SparkSession, root: str) -> DataFrame:
    """Per ad data line, the first candidate date column whose cell parses."""
    p = parse_ad_lines(Tables(spark, root).ad_report_lines, with_fields=True)
    return p.select("src_key", "line_no", "date")


def daily_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Ad daily totals of revenue, orders and impressions per file, code and show."""
    tagged = fx.tag_ad_rows(Tables(spark, root).ad_report_lines)
    daily = fx.ad_daily(tagged.where(F.col("_status") == fx.LOADED))
    return daily.select("src_key", "date", "discount_code", "show_name", "revenue", "orders", "impressions")


# Reference SQL (DuckDB, tables as views under their names) stating what each query returns.
_ORDERS_TAGGED = f"""
WITH allow AS (
  SELECT DISTINCT regexp_extract(src_key, '^(.*/)', 1) AS folder, lower(trim(promo_code)) AS code_key
  FROM promo_codes WHERE lower(trim(promo_code)) <> ''
), o AS (
  SELECT src_key, regexp_extract(src_key, '^(.*/)', 1) AS folder, lower(trim(code)) AS code_key,
         {date_sql('order_date')} AS d, {amount_sql('subtotal_price')} AS r
  FROM promo_orders
), t AS (
  SELECT o.*, COALESCE(a.code_key IS NOT NULL AND o.code_key <> '', false) AS listed
  FROM o LEFT JOIN allow a ON o.folder = a.folder AND o.code_key = a.code_key
), tagged AS (
  SELECT *, CASE WHEN listed AND d IS NOT NULL AND r IS NOT NULL THEN NULL
                 ELSE 'ALPHA_CODE_OR_DATA_INVALID' END AS reason
  FROM t
)"""

DISTINCT_CODES_SQL = """
SELECT DISTINCT src_key, lower(trim(promo_code)) AS discount_code
FROM promo_codes WHERE lower(trim(promo_code)) <> ''
"""

SPLIT_VALID_SQL = _ORDERS_TAGGED + """
SELECT src_key, reason, count(*) AS row_count FROM tagged GROUP BY src_key, reason
"""

MATCH_ALLOWLIST_SQL = _ORDERS_TAGGED + """
SELECT src_key, code_key, listed, count(*) AS row_count FROM tagged GROUP BY src_key, code_key, listed
"""

DAILY_ORDER_TOTALS_SQL = _ORDERS_TAGGED + """
SELECT src_key, d AS date, code_key AS discount_code, CAST(count(*) AS DOUBLE) AS orders, sum(r) AS revenue
FROM tagged WHERE reason IS NULL GROUP BY src_key, d, code_key
"""

_SHOW_PAIRS = f"""
WITH s AS (
  SELECT src_key, regexp_extract(src_key, '^(.*/)', 1) AS folder, NULLIF(lower(trim("show")), '') AS show_key,
         NULLIF(trim("show"), '') AS show_label, NULLIF(lower(trim(promo_code)), '') AS own,
         {date_sql('date')} AS d, {amount_sql('sales')} AS r, {measure_sql('orders')} AS o,
         {measure_sql('"new"')} AS n, {measure_sql('lapsed')} AS l, {measure_sql('active')} AS a
  FROM show_sale_rows
), lk AS (
  SELECT regexp_extract(src_key, '^(.*/)', 1) AS folder, NULLIF(lower(trim(show_title)), '') AS show_key,
         NULLIF(lower(trim(code)), '') AS code
  FROM show_code_map WHERE NULLIF(lower(trim(show_title)), '') IS NOT NULL
), pairs AS (
  SELECT s.*, lk.show_key IS NOT NULL AS matched,
         CASE WHEN lk.show_key IS NOT NULL THEN COALESCE(lk.code, s.own) END AS discount_code,
         CAST((n > 0) AS INT) + CAST((l > 0) AS INT) + CAST((a > 0) AS INT) AS segment_count
  FROM s LEFT JOIN lk ON s.folder = lk.folder AND s.show_key = lk.show_key
)"""

ENRICH_SHOW_CODES_SQL = _SHOW_PAIRS + """
SELECT src_key, show_key, discount_code, matched, count(*) AS row_count FROM pairs
GROUP BY src_key, show_key, discount_code, matched
"""

DAILY_SEGMENT_TOTALS_SQL = _SHOW_PAIRS + """
SELECT src_key, d AS date, discount_code, max(show_label) AS show_name, sum(o) AS orders, sum(r) AS revenue,
       sum(CASE WHEN n > 0 THEN o / segment_count ELSE 0.0 END) AS new_orders,
       sum(CASE WHEN l > 0 THEN o / segment_count ELSE 0.0 END) AS lapsed_orders,
       sum(CASE WHEN a > 0 THEN o / segment_count ELSE 0.0 END) AS active_orders
FROM pairs
WHERE matched AND segment_count > 0 AND d IS NOT NULL AND r IS NOT NULL AND discount_code IS NOT NULL
GROUP BY src_key, d, discount_code
"""

DAILY_UNIT_TOTALS_SQL = f"""
SELECT src_key, date, discount_code, show_name, orders, revenue,
       CASE WHEN orders > 0 THEN revenue / orders END AS revenue_per_order
FROM (
  SELECT src_key, d AS date, code AS discount_code, sum(u) AS orders, sum(r) AS revenue, max(item) AS show_name
  FROM (
    SELECT src_key, {date_sql('sale_date')} AS d, {amount_sql('value_eur')} AS r, {measure_sql('units')} AS u,
           lower(trim(code)) AS code, trim(item_id) AS item
    FROM unit_sale_rows
  ) WHERE d IS NOT NULL AND r IS NOT NULL
  GROUP BY src_key, d, code
)
"""

CRM_GATE_SQL = """
WITH crm AS (
  SELECT client_id, regexp_extract(src_key, '^(.*/)', 1) AS folder, lower(ref_header) AS h,
         NULLIF(lower(trim(ref_value)), '') AS k
  FROM crm_refs
), usable AS (
  SELECT * FROM crm
  WHERE (client_id = 'beta' AND h IN ('show', 'show_name', 'omaha showname'))
     OR (client_id = 'gamma' AND h IN ('id', 'showid'))
), present AS (SELECT DISTINCT client_id, folder FROM usable),
cnt AS (SELECT client_id, folder, k, count(*) AS n FROM usable WHERE k IS NOT NULL GROUP BY client_id, folder, k),
sales AS (
  SELECT 'beta' AS client_id, src_key, regexp_extract(src_key, '^(.*/)', 1) AS folder,
         NULLIF(lower(trim("show")), '') AS k FROM show_sale_rows
  UNION ALL
  SELECT 'gamma', src_key, regexp_extract(src_key, '^(.*/)', 1), NULLIF(lower(trim(id)), '') FROM unit_sale_rows
), j AS (
  SELECT s.client_id, s.src_key, p.folder IS NOT NULL AS has, c.n
  FROM sales s
  LEFT JOIN present p ON p.client_id = s.client_id AND p.folder = s.folder
  LEFT JOIN cnt c ON c.client_id = s.client_id AND c.folder = s.folder AND c.k = s.k
)
SELECT client_id, src_key, bool_or(has) AS crm_present, count(*) AS rows_in,
       sum(CASE WHEN has THEN COALESCE(n, 0) ELSE 1 END) AS rows_passed,
       sum(CASE WHEN has AND n IS NULL THEN 1 ELSE 0 END) AS rows_rejected
FROM j GROUP BY client_id, src_key
"""
