"""Replaying rejects against corrected lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedworks.operators import feeds as fx


def test_corrected_allow_list_loads_rejected_code(spark):
    orders = spark.createDataFrame(
        [("1", "NEW1", "2024-03-15", "10"), ("2", "OLD", "2024-03-15", "5")],
        "order_id string, code string, order_date string, subtotal_price string",
    ).withColumn("src_key", F.lit("raw/alpha/b1/orders.csv"))
    codes = spark.createDataFrame([("OLD",)], "promo_code string").withColumn("src_key", F.lit("raw/alpha/b1/codes.csv"))
    fixed = spark.createDataFrame([("raw/alpha/b9/", "new1")], "folder string, code_key string")
    before = {r.discount_code for r in fx.promo_orders(orders, codes).facts.collect()}
    after = {r.discount_code for r in fx.promo_orders(orders, codes, fixed).facts.collect()}
    assert before == {"old"} and after == {"old", "new1"}


def test_corrected_show_lookup_and_crm(spark):
    sales = spark.createDataFrame(
        [("2024-03-15", "Ghost Pod", None, "10", "1", "1", "0", "0")],
        "date string, show string, promo_code string, sales string, orders string, new string, lapsed string, active string",
    ).withColumn("src_key", F.lit("raw/beta/b1/sales.csv"))
    lookup = spark.createDataFrame([("Other", "X")], "show_title string, code string").withColumn(
        "src_key", F.lit("raw/beta/b1/shows_and_codes.csv")
    )
    crm = spark.createDataFrame([("beta", "Show", "Other")], "client_id string, ref_header string, ref_value string").withColumn(
        "src_key", F.lit("raw/beta/b1/salesforce.csv")
    )
    fixed_lookup = lookup.withColumn("show_title", F.lit("ghost pod")).withColumn("code", F.lit("G1"))
    fixed_crm = crm.withColumn("ref_value", F.lit("Ghost Pod"))
    assert fx.show_sales(sales, lookup, crm).facts.count() == 0
    rows = fx.show_sales(sales, lookup, crm, fixed_lookup, fixed_crm).facts.collect()
    assert [(r.discount_code, r.revenue) for r in rows] == [("g1", 10.0)]
