"""Per-product figures: page views against sales, and the monthly stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, utc_month

PRODUCT_PAGE = "/product/"


def page_conversion(products: DataFrame, events: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product: views of its page, sessions with a view, items sold, revenue and items per session.

    Views are counted per page address before they meet the products, so a popular page is
    one row in the join. A repeated event counts once; products without views or sales stay.
    """
    views = (
        events.where(F.col("uri").startswith(PRODUCT_PAGE))
        .groupBy(F.substring_index("uri", "?", 1).alias("page"))
        .agg(F.count_distinct("id").alias("views"), F.count_distinct("session_id").alias("sessions"))
    )
    sold = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue"))
    pages = products.select(
        F.col("id").alias("product_id"), F.concat(F.lit(PRODUCT_PAGE), F.col("id").cast("string")).alias("page")
    )
    counted = pages.join(views, "page", "left").join(sold, "product_id", "left").fillna(0, ["views", "sessions", "items"])
    return counted.select(
        "product_id", "views", "sessions", "items",
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,6)").alias("revenue"),
        ratio(F.col("items"), F.col("sessions")).alias("items_per_session"),
    )


def stock_ledger(inventory: DataFrame) -> DataFrame:
    """Per product and month with a movement: units received and sold, units left and their cost.

    The running balance sees one row per product and month, whatever the number of units.
    """
    def movement(at: str, received: int, cost: F.Column) -> F.Column:
        return F.struct(
            utc_month(F.col(at)).alias("month"), F.lit(received).alias("received"),
            F.lit(1 - received).alias("sold"), cost.cast("decimal(18,6)").alias("cost"),
        )

    moved = inventory.select("product_id", F.inline(F.array(
        movement("created_at", 1, F.col("cost")), movement("sold_at", 0, -F.col("cost"))
    ))).where(F.col("month").isNotNull())
    monthly = moved.groupBy("product_id", "month").agg(
        F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.sum("cost").alias("cost")
    )
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "product_id", "month", "received", "sold",
        F.sum(F.col("received") - F.col("sold")).over(so_far).alias("closing_units"),
        F.sum("cost").over(so_far).cast("decimal(28,6)").alias("closing_cost"),
    )
