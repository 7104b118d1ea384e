"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that some order contains, with how much more often than by chance.

    An order has a product once, however many units. `lift` is the share of orders with both,
    divided by what the shares of each would give if they were independent.
    """
    work_dir(sales.sparkSession)
    baskets = sales.select("order_id", "product_id").distinct().checkpoint()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    orders = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    other = baskets.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = baskets.join(other, "order_id").where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    other_sizes = sizes.select(F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_product_orders"))
    chance = F.col("product_orders").cast("double") * F.col("other_product_orders")
    return pairs.join(sizes, "product_id").join(other_sizes, "other_product_id").select(
        "product_id", "other_product_id", "orders_together", "product_orders", "other_product_orders",
        (F.col("orders_together") * orders.scalar() / chance).alias("lift"),
    )
