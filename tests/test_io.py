"""Sources, sinks and configuration on small inputs written by the test."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from feedworks.config import DEFAULT_CONFIGS, load_configs
from feedworks.operators.schema import SILVER_SCHEMA
from feedworks.sinks import silver
from feedworks.sources.tables import Tables


def test_config_index_round_trip(scratch):
    alpha = {"required_roles": ["orders", "codes"], "required_columns": {"codes": ["Promo Code"]}}
    (Path(scratch) / "alpha.json").write_text(json.dumps(alpha))
    (Path(scratch) / "index.json").write_text(json.dumps({"clients": {"alpha": "alpha.json"}}))
    (cfg,) = load_configs(str(Path(scratch) / "index.json"))
    assert cfg.client_id == "alpha" and cfg.roles == ("orders", "codes")
    assert cfg.transform_name == "alpha" and cfg.load_strategy == "upsert"
    assert {c.client_id for c in DEFAULT_CONFIGS} == {"alpha", "beta", "gamma", "adscribe"}


def test_snapshot_and_curated_rewrite_only_their_runs(spark, sf0001, scratch):
    from feedworks.sources.tables import Tables

    batches = Tables(spark, sf0001).fact_batches.drop("landed_at")
    for _ in range(2):
        snap = silver.write_run_snapshot(batches, scratch)
        cur = silver.append_curated(batches, scratch)
    assert silver.read_silver(spark, snap).count() == batches.count()
    assert silver.read_silver(spark, cur).count() == batches.count()
    one_run = batches.where(F.col("run_id") == batches.select("run_id").first()[0])
    silver.append_curated(one_run, scratch)
    assert silver.read_silver(spark, cur).count() == batches.count()
    tables = silver.register_curated(spark, cur, "curated_test")
    counts = silver.curated_row_counts(spark, tables).agg(F.sum("row_count")).first()[0]
    assert counts == batches.count()


def test_landed_ad_window_reads_back_as_the_same_measures(spark, scratch):
    from feedworks.operators import feeds as fx
    from feedworks.sinks.landing import land_csv
    from feedworks.sources.ad_csv import parse_ad_lines

    lines = [("raw/a.csv", 1, "date,code,orders"), ("raw/a.csv", 2, "2024-03-26,X,3")]
    ads = spark.createDataFrame(lines, "src_key string, line_no long, line string")
    land_csv(parse_ad_lines(ads, with_fields=True), f"{scratch}/window.csv")
    text = [r.value for r in spark.read.text(f"{scratch}/window.csv").collect()]
    back = spark.createDataFrame([("raw/b.csv", i + 1, line) for i, line in enumerate(text)], ads.schema)
    measures = lambda df: [(r.date, r.discount_code, r.revenue, r.orders) for r in fx.ad_performance(df).facts.collect()]
    assert measures(back) == measures(ads) and measures(ads)[0][2] == 0.0


def test_forecast_of_a_held_out_month(spark):
    """Sales on Mondays only: the month that was held out is forecast, quiet days included."""
    import datetime as dt

    from feedworks.plans.analytics import forecast_revenue

    days = [dt.date(2024, 1, 1) + dt.timedelta(weeks=w) for w in range(30)]
    sales = spark.createDataFrame([("alpha", d, 100.0) for d in days], "client_id string, date date, revenue double")
    rows = forecast_revenue(sales.where(F.col("date") < days[25]), 28).collect()
    expected = {d: 100.0 for d in days[25:]}
    assert len(rows) == 28 and all(r.revenue_forecast >= 0 and r.revenue_low >= 0 for r in rows)
    assert all(abs(r.revenue_forecast - expected.get(r.forecast_date, 0.0)) < 15 for r in rows)


def test_catalog_partitions_are_listed_by_few_tasks(spark, scratch):
    days = spark.range(60).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"), F.lit("alpha").alias("client_id"), F.lit("r").alias("run_id"))
    rows = spark.createDataFrame([], SILVER_SCHEMA).unionByName(days, allowMissingColumns=True)
    tables = silver.register_curated(spark, silver.append_curated(rows, scratch), "curated_listing_test")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    counts = silver.curated_row_counts(spark, tables)
    assert spark.conf.get(setting) == before
    assert counts.count() == 60 and counts.agg(F.sum("row_count")).first()[0] == 60
    # The counts are a table by now, so reading them lists no partition again.
    assert not [f for f in counts.inputFiles() if "client_id=" in f]
