"""Sketch-based and forecasting analytics over the order history and gold facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import parse_date
from feedworks.functions.text import join_key
from feedworks.sources.tables import Tables

# HyperLogLog sketch size (log2 of buckets): relative standard error about 1.04 / 2^(K/2).
HLL_LG_K = 14


def approx_daily_distinct_codes(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct promo codes per order day from mergeable HLL sketches.

    A day's sketch stays small whatever the day's volume, and at low counts the sketch
    keeps exact coupons, so small days are counted exactly. Sketches of partitions or
    days can be merged later with ``hll_union_agg``.
    """
    orders = Tables(spark, root).promo_orders
    rows = orders.select(parse_date("order_date").alias("date"), join_key("code").alias("code")).where(
        F.col("date").isNotNull() & (F.col("code") != "")
    )
    sketches = rows.groupBy("date").agg(F.hll_sketch_agg("code", lg_k).alias("sketch"))
    return sketches.select("date", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_codes"))


def daily_revenue_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast per client for the next ``horizon_days`` days."""
    return forecast_revenue(Tables(spark, root).fact_current, horizon_days)


def forecast_revenue(facts: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast of each client's daily revenue after its last day in facts.

    Model per client: a least-squares linear trend over the daily revenue series, times a
    day-of-week factor (mean revenue of that weekday over the overall mean). Days without sales
    count as days of revenue 0, and no forecast is below 0. The interval
    is the forecast plus or minus 1.96 standard deviations of the in-sample residuals.
    Everything is grouped aggregates over the daily series, so the work scales with the
    fact table and each client's model is a few numbers.
    """
    sold = facts.where(F.col("revenue").isNotNull() & F.col("date").isNotNull())
    daily = sold.groupBy("client_id", "date").agg(F.sum("revenue").alias("revenue"))
    first = daily.groupBy("client_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    days = first.select("*", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    series = days.join(daily, ["client_id", "date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    series = series.withColumn("t", F.datediff("date", "first_date").cast("double")).withColumn("dow", F.dayofweek("date"))

    trend = series.groupBy("client_id").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.count(F.lit(1)).alias("days_observed"),
    )
    weekday = series.groupBy("client_id", "dow").agg(F.avg("revenue").alias("dow_mean"))
    model = trend.join(first, "client_id")

    def fitted(df: DataFrame) -> DataFrame:
        base = F.coalesce(F.col("intercept"), F.col("mean_revenue")) + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t")
        factor = F.when(F.col("mean_revenue") != 0, F.coalesce(F.col("dow_mean"), F.col("mean_revenue")) / F.col("mean_revenue")).otherwise(F.lit(1.0))
        return df.withColumn("fit", F.greatest(base * factor, F.lit(0.0)))

    in_sample = fitted(series.join(model.drop("first_date", "last_date"), "client_id").join(weekday, ["client_id", "dow"], "left"))
    spread = in_sample.groupBy("client_id").agg(F.stddev_samp(F.col("revenue") - F.col("fit")).alias("resid_sd"))

    horizon = model.select(
        "*",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date"),
    )
    horizon = horizon.withColumn("t", F.datediff("forecast_date", "first_date").cast("double")).withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    out = fitted(horizon.join(weekday, ["client_id", "dow"], "left")).join(spread, "client_id", "left")
    sd = F.coalesce(F.col("resid_sd"), F.lit(0.0))
    return out.select(
        "client_id",
        "forecast_date",
        F.datediff("forecast_date", "last_date").alias("horizon_day"),
        F.col("fit").alias("revenue_forecast"),
        F.greatest(F.col("fit") - 1.96 * sd, F.lit(0.0)).alias("revenue_low"),
        (F.col("fit") + 1.96 * sd).alias("revenue_high"),
        "days_observed",
    )
