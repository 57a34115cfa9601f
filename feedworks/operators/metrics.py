"""Measures derived after aggregation: revenue per order, ad ratios, segment shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guarded_ratio(num: Column, den: Column, places: int | None = None) -> Column:
    """``num / den`` only when ``den > 0`` and ``num`` is not NULL; optionally rounded half up.

    ``try_divide`` alone would let negative denominators through. Spark rounds a double on
    its shortest decimal form, so 1.005 rounds to 1.01.
    """
    value = F.try_divide(num, den)
    if places is not None:
        value = F.round(value, places)
    return F.when((den > 0) & num.isNotNull(), value)


def revenue_per_order(revenue: Column = None, orders: Column = None) -> Column:
    revenue = F.col("revenue") if revenue is None else revenue
    orders = F.col("orders") if orders is None else orders
    return guarded_ratio(revenue, orders)


def ad_ratio_columns(revenue: Column, orders: Column, impressions: Column) -> list[Column]:
    """Revenue per order (2 places), per impression and impressions per order (6 places)."""
    return [
        guarded_ratio(revenue, orders, 2).alias("revenue_per_order"),
        guarded_ratio(revenue, impressions, 6).alias("revenue_per_impression"),
        guarded_ratio(impressions, orders, 6).alias("impressions_per_order"),
    ]


def add_ad_ratios(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("revenue_per_order", "revenue_per_impression", "impressions_per_order")],
        *ad_ratio_columns(F.col("revenue"), F.col("orders"), F.col("impressions")),
    )


def segment_shares(orders: Column, new: Column, lapsed: Column, active: Column) -> dict[str, Column]:
    """Orders split equally over the segments whose amount is above 0 (amounts are flags).

    Returns ``segment_count`` and the three shares; all shares are 0 when no segment is.
    """
    flags = [(new > 0), (lapsed > 0), (active > 0)]
    count = sum(f.cast("int") for f in flags)
    share = F.try_divide(orders, count.cast("double"))
    return {
        "segment_count": count,
        "new_orders": F.when(flags[0], share).otherwise(F.lit(0.0)),
        "lapsed_orders": F.when(flags[1], share).otherwise(F.lit(0.0)),
        "active_orders": F.when(flags[2], share).otherwise(F.lit(0.0)),
    }
