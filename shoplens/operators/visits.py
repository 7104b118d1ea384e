"""Revenue of website visits, from the order numbers that the tracker records at purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visit_revenue(clicks: DataFrame, sales: DataFrame) -> DataFrame:
    """Per visit: entry_source, orders and their exact revenue (0 without any).

    An order belongs to the visit of the earliest click that carries it, so a receipt opened
    again later adds nothing. The entry source is that of the visit's first click. Copies of a
    click do not matter.
    """
    earliest = F.min_by("visit_id", F.struct("created_at", "id"))
    owners = clicks.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(earliest.alias("visit_id"))
    orders = sales.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    earned = owners.join(orders, "order_id").groupBy("visit_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    # In a struct, a missing source stays that of the first click.
    entry = F.min_by(F.struct("traffic_source"), F.struct("sequence_number", "id"))["traffic_source"]
    visits = clicks.groupBy("visit_id").agg(entry.alias("entry_source"))
    return visits.join(earned, "visit_id", "left").select(
        "visit_id", "entry_source", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,6)").alias("revenue"),
    )


def revenue_by_entry_source(visits: DataFrame) -> DataFrame:
    """Visits, orders and revenue per entry source (NULL a source of its own)."""
    return visits.groupBy("entry_source").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
