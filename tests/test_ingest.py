"""Ingestion of batches by their clients' configs, on small files' rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from feedworks.config import DEFAULT_CONFIGS, DELETE_INSERT, FeedConfig
from feedworks.operators.batches import client_batches
from feedworks.operators.files import runnable_batches
from feedworks.sources.tables import Tables

ALPHA = DEFAULT_CONFIGS[0]
CONFIGS = (
    *DEFAULT_CONFIGS,
    FeedConfig("delta", ALPHA.required_roles, required_columns=ALPHA.required_columns, transform="alpha", load_strategy=DELETE_INSERT),
)


def landing(spark, source, root, orders):
    """A folder of tables as in source, with an orders and a codes file for each (client, code) of orders."""
    os.makedirs(root)
    changed = ("promo_orders", "promo_codes", "object_listing", "fact_current")
    for name in os.listdir(source):
        if name.split(".")[0] not in changed:
            os.symlink(f"{source}/{name}", f"{root}/{name}")
    at = dt.datetime(2024, 3, 20)
    files = [
        (f"raw/{client}/b1/{role}.csv", 10, at, f'"{client}{role}"', header)
        for client, _ in orders
        for role, header in (("orders", "order_id,code,order_date,subtotal_price"), ("codes", "Promo Code"))
    ]
    tables = {
        "object_listing": spark.createDataFrame(files, "object_key string, object_size long, modified_at timestamp, etag string, header_line string"),
        "promo_orders": spark.createDataFrame(
            [("1", code, "2024-03-15", "10", f"raw/{client}/b1/orders.csv") for client, code in orders],
            "order_id string, code string, order_date string, subtotal_price string, src_key string",
        ),
        "promo_codes": spark.createDataFrame([(code, f"raw/{client}/b1/codes.csv") for client, code in orders], "promo_code string, src_key string"),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_checked_batches_need_no_second_look_at_the_listing(spark, sf0001):
    listing = Tables(spark, sf0001).object_listing
    ready = runnable_batches(listing).where("status = 'ready'").persist()
    for client in ("alpha", "beta", "gamma", "adscribe"):
        rows = lambda batches: sorted(map(str, batches.collect()))
        expected = rows(client_batches(listing, client, runnable=ready.select("folder")))
        assert expected and rows(client_batches(None, client, runnable=ready)) == expected
