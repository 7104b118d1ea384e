"""Keep the saved sales table current while order items are delivered in numbered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_month
from shoplens.operators import model
from shoplens.operators.refresh import apply_delivery, read_refreshed
from shoplens.plans import common
from shoplens.sources.schemas import SALES


def deliver_order_items(spark: SparkSession, path: str, table: str, delivery: int, order_items: DataFrame) -> bool:
    """Bring the sales table up to date with one delivery of new and changed order items.

    Only the months whose orders the delivery touches are rewritten. Applying a delivery again
    changes nothing (returns False), and a late older one never undoes a newer one. Copies of an
    item or a user count once; items without their order, product or user are left out.
    """
    t = common.raw(spark, path, ["shop_orders", "products", "shop_users", "distribution_centers"])
    rows = model.sales_wide(
        order_items.dropDuplicates(["id"]), t["shop_orders"], t["products"], t["shop_users"].dropDuplicates(["id"]),
        t["distribution_centers"],
    )
    return apply_delivery(table, delivery, rows, "order_item_id", utc_month(F.col("order_created_at")))


def refreshed_sales(spark: SparkSession, table: str) -> DataFrame:
    """The saved sales table after all deliveries so far."""
    return read_refreshed(spark, table, SALES)
