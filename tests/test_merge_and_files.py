"""Merges, file checks, change detection and windows on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedworks.operators import files as fl
from feedworks.operators import merge as mg
from feedworks.operators.schema import GOLD_SCHEMA
from feedworks.sinks.landing import clamped_window

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def facts(spark, rows, client="alpha"):
    """Gold rows from (date, code, show, revenue)."""
    full = [
        (d, client, c, s, r, 1.0, None, None, None, None, None, None, None, "f.csv", "run", T0)
        for d, c, s, r in rows
    ]
    return spark.createDataFrame(full, GOLD_SCHEMA)


def keyset(df):
    return sorted((r.date, r.discount_code, r.show_name, r.revenue) for r in df.collect())


TARGET = [(D1, "x", None, 10.0), (D1, "y", "S", 20.0), (D2, "x", None, 30.0)]
A, B, C = TARGET


@pytest.mark.parametrize(
    "batch, upsert, replace",
    [
        ([(D1, "x", "", 11.0)], [(D1, "x", "", 11.0), B, C], [(D1, "x", "", 11.0), C]),
        ([(D1, "y", "T", 21.0)], [A, B, (D1, "y", "T", 21.0), C], [(D1, "y", "T", 21.0), C]),
        ([(D3, "x", None, 5.0)], [A, B, C, (D3, "x", None, 5.0)], [A, B, C, (D3, "x", None, 5.0)]),
        ([], [A, B, C], [A, B, C]),
    ],
)
def test_merge_rules(spark, batch, upsert, replace):
    target = facts(spark, TARGET).unionByName(facts(spark, [(D1, "z", None, 99.0)], client="beta"))
    b = facts(spark, batch)
    up = mg.upsert_facts(target, b.drop("loaded_at")).where(F.col("client_id") == "alpha")
    rep = mg.replace_dates(target, b.drop("loaded_at"), client="alpha").where(F.col("client_id") == "alpha")
    assert keyset(up) == sorted(upsert, key=lambda r: (r[0], r[1], r[2] or "", r[3]))
    assert keyset(rep) == sorted(replace, key=lambda r: (r[0], r[1], r[2] or "", r[3]))
    # other clients never change
    assert mg.upsert_facts(target, b.drop("loaded_at")).where(F.col("client_id") == "beta").count() == 1


def test_replay_in_landing_order(spark):
    current = facts(spark, TARGET)
    runs = facts(spark, [(D1, "x", None, 1.0)]).withColumn("run_id", F.lit("r1")).withColumn("landed_at", F.lit(T0))
    later = facts(spark, [(D1, "x", None, 2.0)]).withColumn("run_id", F.lit("r0")).withColumn(
        "landed_at", F.lit(T0 + dt.timedelta(hours=1))
    )
    out = mg.replay_runs(current, runs.unionByName(later).drop("loaded_at"))
    assert keyset(out) == sorted([(D1, "x", None, 2.0), B, C], key=lambda r: (r[0], r[1]))


def listing(spark, rows):
    return spark.createDataFrame(
        [(k, s, T0 + dt.timedelta(minutes=m), f'"h{i}"', h) for i, (k, s, m, h) in enumerate(rows)],
        "object_key string, object_size long, modified_at timestamp, etag string, header_line string",
    )


def test_file_checks(spark):
    lst = listing(
        spark,
        [
            ("raw/alpha/b1/orders_v1.csv", 10, 0, "order_id,code,order_date,subtotal_price"),
            ("raw/alpha/b1/orders_v2.csv", 10, 5, "order_id,code,order_date,subtotal_price"),
            ("raw/alpha/b1/codes.csv", 10, 1, "promo code"),
            ("raw/alpha/b1/notes.csv", 10, 1, "x"),
            ("raw/alpha/b2/orders.csv", 10, 1, "order_id,code,order_date,subtotal_price"),
            ("raw/gamma/b1/sales.csv", 10, 1, '﻿"id","sale_date","value_eur","item_id","units","code"'),
            ("raw/gamma/b1/salesforce.csv", 0, 9, None),
            ("raw/adscribe/b1/adscribe_x.csv", 0, 1, None),
            ("raw/delta/b1/orders.csv", 10, 1, "x"),
        ],
    )
    roles = {r.object_key: (r.role, r.status) for r in fl.classify_files(lst).collect()}
    assert roles["raw/alpha/b1/notes.csv"] == ("unknown", "unknown_role")
    assert roles["raw/gamma/b1/salesforce.csv"] == ("salesforce", "ok")
    assert roles["raw/delta/b1/orders.csv"][1] == "unknown_client"
    chosen = {(r.folder, r.role): r.object_key for r in fl.latest_file_per_role(lst).collect()}
    assert chosen[("raw/alpha/b1/", "orders")] == "raw/alpha/b1/orders_v2.csv"
    ready = {r.folder: (r.ready, list(r.missing_roles)) for r in fl.batch_readiness(lst).collect()}
    assert ready["raw/alpha/b2/"] == (False, ["codes"])
    assert ready["raw/gamma/b1/"] == (True, [])
    headers = {r.object_key: list(r.missing_columns) for r in fl.check_headers(lst).collect()}
    assert headers["raw/alpha/b1/codes.csv"] == ["Promo Code"]
    assert headers["raw/gamma/b1/sales.csv"] == []
    empty = {r.object_key for r in fl.check_empty_files(lst).collect()}
    assert empty == {"raw/adscribe/b1/adscribe_x.csv"}


@pytest.mark.parametrize(
    "as_of, lookback, window",
    [
        (dt.date(2024, 3, 15), 1, None),
        (dt.date(2024, 3, 16), 7, (dt.date(2024, 3, 15), dt.date(2024, 3, 15))),
        (dt.date(2024, 4, 1), 0, (dt.date(2024, 3, 31), dt.date(2024, 3, 31))),
        (dt.date(2024, 4, 1), 30, (dt.date(2024, 3, 25), dt.date(2024, 3, 31))),
        (dt.date(2024, 9, 1), 3, (dt.date(2024, 4, 13), dt.date(2024, 4, 15))),
    ],
)
def test_extract_window(as_of, lookback, window):
    assert clamped_window(as_of, lookback) == window


def test_report_plan_is_top_k_with_pushed_filter(spark, sf001):
    from feedworks.plans import report

    plan = report.sales_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in plan and "date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("output", ["facts", "quarantine"])
@pytest.mark.parametrize("name", ["alpha", "beta", "gamma", "adscribe"])
def test_feed_plans_stay_jvm_side_without_pair_joins(spark, sf0001, name, output):
    from feedworks.plans import feeds
    from feedworks.sources.tables import Tables

    plan = getattr(feeds.TRANSFORMS[name](Tables(spark, sf0001)), output)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "WholeStageCodegen" in plan or "AdaptiveSparkPlan" in plan


def test_newest_run_loads_with_a_status(spark, sf0001):
    from feedworks.plans import merge
    from feedworks.sources.tables import Tables

    t = Tables(spark, sf0001)
    newest = mg.latest_run_rows(t.fact_batches, per=None)
    loaded = merge.load_run(spark, sf0001)
    run = newest.first().run_id
    assert loaded.where(F.col("run_id") == run).count() >= newest.count() > 0
    status = merge.load_status(spark, sf0001).first()
    assert (status.client_id, status.status, status.table_rows) == (newest.first().client_id, "loaded", loaded.count())
