"""The four feed transforms, each a single tagging pass plus two filters.

Every transform takes already-selected input rows (a ``src_key`` per row, ``run_id`` when
the rows come from a batch) and returns a :class:`FeedResult`: the tagged rows, the daily
facts and the quarantine records.

Lookup and CRM lists are not deduplicated: a title listed twice doubles its sales. Instead
of materialising those copies, the lists are pre-aggregated to one row per key with a copy
count (``n_lookup``, ``n_crm``), joined many-to-one, and the copy count weights the sums.
Only rejected copies are expanded, because each one is a quarantine record. The joins are
on (folder, key), are never exploded into all pairs, and a hot key is split by adaptive
skew-join handling rather than sent to one task. The lists are looked up in hash tables: folders
begin alike, so sorting all rows by them takes longer than all other work on these rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.amounts import clean_amount, measure
from feedworks.functions.dates import parse_date
from feedworks.functions.text import folder_of, join_key, key_or_null, label, label_or_null
from feedworks.operators.metrics import ad_ratio_columns, revenue_per_order, segment_shares
from feedworks.operators.quality import (
    AD_NO_DATE,
    ALPHA_INVALID,
    BETA_NO_CRM,
    BETA_NO_LOOKUP,
    BETA_NO_SEGMENT,
    GAMMA_INVALID,
    GAMMA_NO_CRM,
    first_reason,
    payload_json,
    to_quarantine,
)
from feedworks.operators.schema import conform_schema
from feedworks.sources.ad_csv import cells_json, parse_ad_lines

ORDER_CELLS = ["order_id", "code", "order_date", "subtotal_price"]
SHOW_SALE_CELLS = ["date", "show", "promo_code", "sales", "orders", "new", "lapsed", "active"]
UNIT_SALE_CELLS = ["id", "sale_date", "value_eur", "item_id", "units", "code"]

# CRM header cells (lower-cased) that make a CRM file usable, per feed.
BETA_CRM_HEADERS = ("show", "show_name", "omaha showname")
GAMMA_CRM_HEADERS = ("id", "showid")

LOADED, REJECTED, DROPPED = "loaded", "rejected", "dropped"


@dataclass
class FeedResult:
    client_id: str
    tagged: DataFrame  # one row per input row (or per distinct lookup code), with reason/status/copies
    facts: DataFrame  # silver schema
    quarantine: DataFrame  # quarantine schema

    def balance(self) -> DataFrame:
        """Per source file: copies loaded, rejected and dropped."""
        t = self.tagged

        def total(status):
            return F.sum(F.when(F.col("_status") == status, F.col("_copies")).otherwise(F.lit(0))).cast("bigint")

        return t.groupBy("src_key").agg(
            total(LOADED).alias("loaded_rows"),
            total(REJECTED).alias("rejected_rows"),
            total(DROPPED).alias("dropped_rows"),
        )


def _with_batch_columns(df: DataFrame) -> DataFrame:
    cols = df.columns
    out = df
    if "folder" not in cols:
        out = out.withColumn("folder", folder_of("src_key"))
    if "run_id" not in cols:
        out = out.withColumn("run_id", F.lit(None).cast("string"))
    return out


def _expand(rejected: DataFrame) -> DataFrame:
    """One row per rejected copy."""
    return rejected.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))


def _crm_counts(crm: DataFrame, headers: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(folders with a usable CRM list, copy count per (folder, key))."""
    usable = _with_batch_columns(crm).where(F.lower(F.col("ref_header")).isin(list(headers)))
    # At most a row per batch.
    present = F.broadcast(usable.select("folder").distinct().withColumn("_crm_present", F.lit(True)))
    counts = (
        usable.select("folder", key_or_null("ref_value").alias("_crm_key"))
        .where(F.col("_crm_key").isNotNull())
        .groupBy("folder", "_crm_key")
        .agg(F.count(F.lit(1)).alias("_n_crm"))
    )
    return present, counts


# ---------------------------------------------------------------- alpha


def allow_list(codes: DataFrame) -> DataFrame:
    """Distinct non-blank normalised codes per folder."""
    codes = _with_batch_columns(codes)
    return (
        codes.select("folder", join_key("promo_code").alias("code_key"))
        .where(F.col("code_key") != "")
        .distinct()
    )


def tag_orders(orders: DataFrame, codes: DataFrame, fallback_codes: DataFrame | None = None) -> DataFrame:
    """Alpha rows with code key, date, revenue, listed flag and reason.

    ``fallback_codes`` (a ``code_key`` column) is a corrected allow-list that also counts,
    used when rejected rows are replayed.
    """
    orders = _with_batch_columns(orders)
    o = orders.select("*", join_key("code").alias("code_key"))
    allowed = allow_list(codes).withColumn("_listed", F.lit(True))
    t = o.join(allowed.hint("shuffle_hash"), ["folder", "code_key"], "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    if fallback_codes is not None:
        fb = fallback_codes.select("code_key").distinct().withColumn("_fallback", F.lit(True))
        t = t.join(fb, "code_key", "left")
        listed = listed | F.coalesce(F.col("_fallback"), F.lit(False))
    # Parsed after the joins, so that their shuffles carry the cells only.
    t = t.select("*", parse_date("order_date").alias("_date"), clean_amount("subtotal_price").alias("_revenue"))
    listed = listed & (F.col("code_key") != "")
    reason = first_reason((~listed | F.col("_date").isNull() | F.col("_revenue").isNull(), ALPHA_INVALID))
    return t.select(
        "*",
        listed.alias("listed"),
        reason.alias("reason"),
        F.when(reason.isNull(), LOADED).otherwise(REJECTED).alias("_status"),
        F.lit(1).alias("_copies"),
    )


def promo_orders(orders: DataFrame, codes: DataFrame, fallback_codes: DataFrame | None = None, client: str = "alpha") -> FeedResult:
    """Alpha: daily orders (one per valid row) and revenue per approved code."""
    t = tag_orders(orders, codes, fallback_codes)
    valid = t.where(F.col("reason").isNull())
    daily = valid.groupBy("src_key", "run_id", F.col("_date").alias("date"), F.col("code_key").alias("discount_code")).agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum("_revenue").alias("revenue"),
    )
    facts = conform_schema(
        daily.withColumn("revenue_per_order", revenue_per_order()),
        client_id=client,
        source_file=F.col("src_key"),
    )
    rejected = t.where(F.col("reason").isNotNull())
    quarantine = to_quarantine(rejected, client, F.col("src_key"), F.col("run_id"), payload_json(ORDER_CELLS))
    return FeedResult(client, t, facts, quarantine)


# ---------------------------------------------------------------- beta


def lookup_counts(lookup: DataFrame) -> DataFrame:
    """Lookup rows collapsed to (folder, show key, code) with how many rows gave them."""
    lookup = _with_batch_columns(lookup)
    return (
        lookup.select("folder", key_or_null("show_title").alias("show_key"), key_or_null("code").alias("_lookup_code"))
        .where(F.col("show_key").isNotNull())
        .groupBy("folder", "show_key", "_lookup_code")
        .agg(F.count(F.lit(1)).alias("_n_lookup"))
    )


def prepare_show_sales(sales: DataFrame) -> DataFrame:
    shares = segment_shares(measure("orders"), measure("new"), measure("lapsed"), measure("active"))
    return sales.select(
        "*",
        label_or_null("show").alias("_show"),
        parse_date("date").alias("_date"),
        clean_amount("sales").alias("_revenue"),
        measure("orders").alias("_orders"),
        shares["segment_count"].alias("segment_count"),
        shares["new_orders"].alias("_new"),
        shares["lapsed_orders"].alias("_lapsed"),
        shares["active_orders"].alias("_active"),
    )


def enrich_show_codes(sales: DataFrame, lookup: DataFrame, fallback_lookup: DataFrame | None = None) -> DataFrame:
    """Sale rows joined to the distinct lookup codes of their folder, with copy counts.

    With ``fallback_lookup`` (lookup rows of a corrected list), rows whose folder's lookup
    misses their show are looked up there instead.
    """
    s = _with_batch_columns(sales).withColumn("show_key", key_or_null("show"))
    t = s.join(lookup_counts(lookup).hint("shuffle_hash"), ["folder", "show_key"], "left")
    if fallback_lookup is not None:
        fb = lookup_counts(fallback_lookup).drop("folder")
        fb = fb.groupBy("show_key", "_lookup_code").agg(F.sum("_n_lookup").alias("_n_lookup"))
        found = t.where(F.col("_n_lookup").isNotNull())
        missed = t.where(F.col("_n_lookup").isNull()).drop("_lookup_code", "_n_lookup").join(fb, "show_key", "left")
        t = found.unionByName(missed)
    return t.select(
        "*",
        F.col("_n_lookup").isNotNull().alias("matched"),
        F.coalesce(F.col("_lookup_code"), key_or_null("promo_code")).alias("discount_code"),
    )


def _fallback_crm(t: DataFrame, fallback_crm: DataFrame | None, headers, key: str) -> tuple[DataFrame, Column]:
    """Adds the corrected CRM list's copy count per key (no folder) as a second chance."""
    if fallback_crm is None:
        return t, F.col("_n_crm")
    _, counts = _crm_counts(fallback_crm, headers)
    fb = counts.groupBy("_crm_key").agg(F.sum("_n_crm").alias("_n_crm_fallback")).withColumnRenamed("_crm_key", key)
    return t.join(fb, key, "left"), F.coalesce(F.col("_n_crm"), F.col("_n_crm_fallback"))


def tag_show_sales(
    sales: DataFrame,
    lookup: DataFrame,
    crm: DataFrame | None = None,
    fallback_lookup: DataFrame | None = None,
    fallback_crm: DataFrame | None = None,
) -> DataFrame:
    t = enrich_show_codes(sales, lookup, fallback_lookup)
    if crm is not None:
        present, counts = _crm_counts(crm, BETA_CRM_HEADERS)
        t = t.join(present, "folder", "left").join(
            counts.withColumnRenamed("_crm_key", "show_key").hint("shuffle_hash"), ["folder", "show_key"], "left"
        )
        crm_present = F.coalesce(F.col("_crm_present"), F.lit(False))
        t, n_crm = _fallback_crm(t, fallback_crm, BETA_CRM_HEADERS, "show_key")
    else:
        crm_present = F.lit(False)
        n_crm = F.lit(None).cast("long")
    # Parsed after the joins, so that their shuffles carry the cells only.
    t = prepare_show_sales(t)
    matched = F.col("matched")
    crm_ok = ~crm_present | n_crm.isNotNull()
    weight = F.col("_n_lookup") * F.when(crm_present, n_crm).otherwise(F.lit(1))
    reason = first_reason(
        (~matched, BETA_NO_LOOKUP),
        (~crm_ok, BETA_NO_CRM),
        (F.col("segment_count") == 0, BETA_NO_SEGMENT),
    )
    incomplete = F.col("_date").isNull() | F.col("_revenue").isNull() | F.col("discount_code").isNull()
    copies = F.when(~matched, F.lit(1)).when(~crm_ok, F.col("_n_lookup")).otherwise(weight)
    status = F.when(reason.isNotNull(), REJECTED).when(incomplete, DROPPED).otherwise(LOADED)
    return t.select(
        "*",
        reason.alias("reason"),
        status.alias("_status"),
        copies.cast("long").alias("_copies"),
    )


def show_sales(
    sales: DataFrame,
    lookup: DataFrame,
    crm: DataFrame | None = None,
    fallback_lookup: DataFrame | None = None,
    fallback_crm: DataFrame | None = None,
    client: str = "beta",
) -> FeedResult:
    """Beta: show sales attributed to codes, gated by the optional CRM list, orders split by segment."""
    t = tag_show_sales(sales, lookup, crm, fallback_lookup, fallback_crm)
    valid = t.where(F.col("_status") == LOADED)
    w = F.col("_copies")
    daily = valid.groupBy("src_key", "run_id", F.col("_date").alias("date"), "discount_code").agg(
        F.sum(F.col("_revenue") * w).alias("revenue"),
        F.sum(F.col("_orders") * w).alias("orders"),
        F.sum(F.col("_new") * w).alias("new_orders"),
        F.sum(F.col("_lapsed") * w).alias("lapsed_orders"),
        F.sum(F.col("_active") * w).alias("active_orders"),
        F.max("_show").alias("show_name"),
    )
    facts = conform_schema(
        daily.withColumn("revenue_per_order", revenue_per_order()),
        client_id=client,
        source_file=F.col("src_key"),
    )
    rejected = _expand(t.where(F.col("_status") == REJECTED))
    quarantine = to_quarantine(rejected, client, F.col("src_key"), F.col("run_id"), payload_json(SHOW_SALE_CELLS))
    return FeedResult(client, t, facts, quarantine)


# ---------------------------------------------------------------- gamma


def prepare_unit_sales(sales: DataFrame, blank_as_null: bool = True) -> DataFrame:
    code = key_or_null("code") if blank_as_null else join_key("code")
    show = label_or_null("item_id") if blank_as_null else label("item_id")
    return sales.select(
        "*",
        parse_date("sale_date").alias("_date"),
        clean_amount("value_eur").alias("_revenue"),
        measure("units").alias("_orders"),
        code.alias("discount_code"),
        show.alias("_show"),
    )


def tag_unit_sales(
    sales: DataFrame, crm: DataFrame | None = None, blank_as_null: bool = True, fallback_crm: DataFrame | None = None
) -> DataFrame:
    t = _with_batch_columns(sales).withColumn("_id_key", key_or_null("id"))
    if crm is not None:
        present, counts = _crm_counts(crm, GAMMA_CRM_HEADERS)
        t = t.join(present, "folder", "left").join(
            counts.withColumnRenamed("_crm_key", "_id_key").hint("shuffle_hash"), ["folder", "_id_key"], "left"
        )
        crm_present = F.coalesce(F.col("_crm_present"), F.lit(False))
        t, n_crm = _fallback_crm(t, fallback_crm, GAMMA_CRM_HEADERS, "_id_key")
    else:
        crm_present = F.lit(False)
        n_crm = F.lit(None).cast("long")
    # Parsed after the joins, so that their shuffles carry the cells only.
    t = prepare_unit_sales(t, blank_as_null)
    crm_miss = crm_present & n_crm.isNull()
    reason = first_reason(
        (crm_miss, GAMMA_NO_CRM),
        (F.col("_date").isNull() | F.col("_revenue").isNull(), GAMMA_INVALID),
    )
    copies = F.when(crm_miss, F.lit(1)).when(crm_present, n_crm).otherwise(F.lit(1))
    return t.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), LOADED).otherwise(REJECTED).alias("_status"),
        copies.cast("long").alias("_copies"),
    )


def unit_daily(valid: DataFrame) -> DataFrame:
    w = F.col("_copies")
    daily = valid.groupBy("src_key", "run_id", F.col("_date").alias("date"), "discount_code").agg(
        F.sum(F.col("_orders") * w).alias("orders"),
        F.sum(F.col("_revenue") * w).alias("revenue"),
        F.max("_show").alias("show_name"),
    )
    return daily.withColumn("revenue_per_order", revenue_per_order())


def unit_sales(sales: DataFrame, crm: DataFrame | None = None, fallback_crm: DataFrame | None = None, client: str = "gamma") -> FeedResult:
    """Gamma: daily units and revenue per code, optionally checked against the CRM id list."""
    t = tag_unit_sales(sales, crm, fallback_crm=fallback_crm)
    daily = unit_daily(t.where(F.col("_status") == LOADED))
    facts = conform_schema(daily, client_id=client, source_file=F.col("src_key"))
    rejected = _expand(t.where(F.col("_status") == REJECTED))
    quarantine = to_quarantine(rejected, client, F.col("src_key"), F.col("run_id"), payload_json(UNIT_SALE_CELLS))
    return FeedResult(client, t, facts, quarantine)


# ---------------------------------------------------------------- adscribe


def tag_ad_rows(lines: DataFrame) -> DataFrame:
    """Parsed ad rows with canonical fields, measures and reason."""
    lines = _with_batch_columns(lines)
    p = parse_ad_lines(lines.select("src_key", "line_no", "line", "run_id"), with_fields=True, keep=("run_id",))
    revenue = F.when(F.col("has_revenue_column"), clean_amount("revenue_cell")).otherwise(F.lit(0.0))
    reason = first_reason((F.col("date").isNull(), AD_NO_DATE))
    return p.select(
        "*",
        join_key("code_cell").alias("discount_code"),
        label("show_cell").alias("show_name"),
        revenue.alias("_revenue"),
        measure("orders_cell").alias("_orders"),
        measure("impressions_cell").alias("_impressions"),
        reason.alias("reason"),
        F.when(reason.isNull(), LOADED).otherwise(REJECTED).alias("_status"),
        F.lit(1).alias("_copies"),
    )


def ad_daily(valid: DataFrame) -> DataFrame:
    return valid.groupBy("src_key", "run_id", "date", "discount_code", "show_name").agg(
        F.sum("_revenue").alias("revenue"),
        F.sum("_orders").alias("orders"),
        F.sum("_impressions").alias("impressions"),
    )


def ad_performance(lines: DataFrame, client: str = "adscribe") -> FeedResult:
    """Adscribe: daily revenue, orders, impressions and ratios from files whose headers vary."""
    t = tag_ad_rows(lines)
    daily = ad_daily(t.where(F.col("_status") == LOADED))
    daily = daily.select("*", *ad_ratio_columns(F.col("revenue"), F.col("orders"), F.col("impressions")))
    facts = conform_schema(daily, client_id=client, source_file=F.col("src_key"))
    rejected = t.where(F.col("_status") == REJECTED)
    quarantine = to_quarantine(
        rejected, client, F.col("src_key"), F.col("run_id"), cells_json(F.col("header"), F.col("cells"))
    )
    return FeedResult(client, t, facts, quarantine)
