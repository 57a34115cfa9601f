"""Whole results of rejects, balances, statuses and report outputs over small tables made up for the tests."""

from __future__ import annotations
import datetime as dt
import json

import pytest
from feedworks.plans import audits, report

DAY = dt.date(2024, 3, 15)
AT = dt.datetime(2024, 3, 20)
HEADERS = {
    "raw/alpha/b/orders.csv": "order_id,code,order_date,subtotal_price",
    "raw/alpha/b/codes.csv": "Promo Code",
    "raw/alpha/late/orders.csv": "order_id,code,order_date,subtotal_price",
    "raw/beta/b/sales.csv": "date,Show,Promo Code,Sales,Orders,New,Lapsed,Active",
    "raw/beta/b/shows_and_codes.csv": "OMAHA SHOWNAME,CODE",
    "raw/beta/b/salesforce.csv": "Show",
    "raw/gamma/b/sales.csv": "id,sale_date,value_eur,item_id,units",
    "raw/gamma/b/salesforce.csv": "ShowId",
    "raw/adscribe/b/adscribe.csv": "Report_Date,code,Revenue",
}


def test_repeated_orders_are_counted_per_id_with_few_rows_shuffled(spark, tmp_path):
    rows = [
        ("1", "a", "2024-03-15", "5", "f1"), ("1", "a", "2024-03-15", "5", "f1"), ("1", None, "2024-03-15", "5", "f1"), ("1", "a", "2024-03-15", "5", "f2"),
        ("2", "a", "2024-03-15", "5", "f1"), (None, "a", "2024-03-15", "5", "f1"), (None, "a", "2024-03-15", "5", "f1"), ("", None, None, None, "f1"), ("", None, None, None, "f1"),
    ]
    spark.createDataFrame(rows, "order_id string, code string, order_date string, subtotal_price string, src_key string").write.parquet(f"{tmp_path}/promo_orders.parquet")
    found = audits.duplicate_order_audit(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("1", 4, 3, 2), ("", 2, 1, 1)}
    # Several distinct counts at once would shuffle each order once for each of them.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
