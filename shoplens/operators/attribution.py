"""Credit orders to the website visit that came last before them.

Visits and orders meet in hours of one user, so a very active account is spread over many
tasks. An order without an earlier visit in its own hour takes the last one of the hours
before, which a table with one row per user and hour supplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def orders_of(sales: DataFrame) -> DataFrame:
    """One row per order: its user, its time and the exact sum of its revenue."""
    return sales.groupBy("order_id").agg(
        F.min("user_id").alias("user_id"), F.min("order_created_at").alias("ordered_at"),
        F.sum("revenue").cast("decimal(28,6)").alias("revenue"),
    )


def credit_last_visit(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the session, time and source of its user's latest event at or before it.

    Events at the same time go by the largest id. Events without a user are never credited;
    an order without any earlier event keeps NULLs.
    """
    visits = events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("created_at").alias("at"),
        F.struct(F.col("created_at").alias("visited_at"), "id", "session_id", "traffic_source").alias("visit"),
    )
    moments = orders.withColumnRenamed("ordered_at", "at").unionByName(visits, allowMissingColumns=True)
    moments = moments.withColumn("hour", F.floor(F.unix_micros("at") / F.lit(MICROS_PER_HOUR)))
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("order_id").isNotNull(), "visit.id")
    same_hour = moments.withColumn(
        "last_visit", F.last("visit", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("order_id").isNotNull())
    hours_before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = moments.groupBy("user_id", "hour").agg(
        F.max("visit").alias("latest"), F.count("order_id").alias("orders")
    ).withColumn("earlier_visit", F.last("latest", ignorenulls=True).over(hours_before)).where(F.col("orders") > 0)
    credited = same_hour.join(earlier.select("user_id", "hour", "earlier_visit"), ["user_id", "hour"], "left")
    visit = F.coalesce("last_visit", "earlier_visit")
    return credited.select(
        "order_id", "user_id", "revenue", visit["session_id"].alias("session_id"),
        visit["visited_at"].alias("visited_at"), visit["traffic_source"].alias("traffic_source"),
    )


def revenue_by_credited_source(credited: DataFrame) -> DataFrame:
    """Orders and revenue per credited source; orders without a visit are a row of their own."""
    return credited.groupBy(F.col("visited_at").isNotNull().alias("has_visit"), "traffic_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(28,6)").alias("revenue")
    )
