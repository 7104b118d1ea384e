"""Fulfilment lead times: how long items take from order to shipment and from shipment
to delivery, per order month, with exact distributed quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import exact_quantiles

MICROS_PER_HOUR = 3_600_000_000.0


def _hours(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)


def fulfillment_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: items, shipped and delivered items, median and 90th-percentile hours
    from order to shipment and from shipment to delivery, and the number of items whose
    timestamps run backwards (negative durations are kept in the statistics)."""
    dated = sales.where(F.col("order_month").isNotNull()).select(
        F.date_format("order_month", "yyyy-MM-dd").alias("_month"),
        _hours("item_shipped_at", "order_created_at").alias("_to_ship"),
        _hours("item_delivered_at", "item_shipped_at").alias("_to_deliver"),
        "is_shipped", "is_delivered",
    )
    counts = dated.groupBy("_month").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("is_shipped").cast("long").alias("shipped_items"),
        F.sum("is_delivered").cast("long").alias("delivered_items"),
        F.count_if((F.col("_to_ship") < 0) | (F.col("_to_deliver") < 0)).alias("backward_items"),
    )
    ship = exact_quantiles(dated.select("_month", F.col("_to_ship").alias("_v")), "_month", "_v",
                           [0.5, 0.9], ["median_hours_to_ship", "p90_hours_to_ship"])
    deliver = exact_quantiles(dated.select("_month", F.col("_to_deliver").alias("_v")), "_month", "_v",
                              [0.5, 0.9], ["median_hours_to_deliver", "p90_hours_to_deliver"])
    return (
        counts.join(ship, "_month", "left").join(deliver, "_month", "left")
        .select(F.to_date("_month").alias("order_month"), "items", "shipped_items", "delivered_items",
                "median_hours_to_ship", "p90_hours_to_ship", "median_hours_to_deliver",
                "p90_hours_to_deliver", "backward_items")
        .orderBy("order_month")
    )
