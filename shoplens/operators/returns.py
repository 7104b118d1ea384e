"""Return-rate metrics: overall, by order month, category, brand and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import exact_quantiles


def _rate_measures() -> list:
    return [
        F.avg(F.col("is_returned").cast("double")).alias("return_rate"),
        F.sum("is_returned").cast("long").alias("returned_items"),
        F.count(F.lit(1)).alias("total_items"),
    ]


def overall_return_rate(sales: DataFrame) -> DataFrame:
    """Item rows, returned items and the percentage returned (NULL without rows)."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.coalesce(F.sum("is_returned"), F.lit(0)).cast("long").alias("returned_items"),
        (F.lit(100.0) * F.try_divide(F.sum("is_returned").cast("double"), F.count(F.lit(1))))
        .alias("return_rate_pct"),
    )


def return_rate_by_month(sales: DataFrame) -> DataFrame:
    """Per order month (non-NULL), ascending: rate, returned and total items, percent."""
    return (
        sales.where(F.col("order_month").isNotNull())
        .groupBy("order_month").agg(*_rate_measures())
        .select("order_month", "return_rate", "returned_items", "total_items",
                (F.col("return_rate") * 100).alias("return_rate_pct"))
        .orderBy("order_month")
    )


def return_rate_by_category(sales: DataFrame, min_items: int = 200) -> DataFrame:
    """Per category with at least `min_items` rows: rate, items and percent, highest first."""
    return (
        sales.where(F.col("product_category").isNotNull())
        .groupBy("product_category").agg(*_rate_measures())
        .where(F.col("total_items") >= min_items)
        .select("product_category", "return_rate", "total_items",
                (F.col("return_rate") * 100).alias("return_rate_pct"))
        .orderBy(F.desc("return_rate"), F.asc("product_category"))
    )


def return_rate_by_brand(sales: DataFrame, k: int = 10) -> DataFrame:
    """Rate, items, revenue and percent of the k brands with most items, highest rate first."""
    return (
        sales.where(F.col("product_brand").isNotNull()).groupBy("product_brand").agg(
            F.avg(F.col("is_returned").cast("double")).alias("return_rate"),
            F.count("order_item_id").alias("total_items"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .orderBy(F.desc("total_items"), F.asc("product_brand")).limit(k)
        .select("product_brand", "return_rate", "total_items", "revenue",
                (F.col("return_rate") * 100).alias("return_rate_pct"))
        .orderBy(F.desc("return_rate"), F.asc("product_brand"))
    )


def return_rate_by_price_band(sales: DataFrame) -> DataFrame:
    """Per category and list-price quarter of that category (1 cheapest .. 4 dearest, cut at
    the category's interpolated price quartiles): price range, items, returns and rate.

    Quartile edges are exact distributed quantiles, one row per category, so the
    edge table joined back is bounded by the number of categories.
    """
    priced = sales.where(F.col("unit_price").isNotNull() & F.col("product_category").isNotNull())
    edges = exact_quantiles(
        priced.select("product_category", F.col("unit_price").cast("double").alias("_p")),
        "product_category", "_p", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"],
    )
    price = F.col("unit_price").cast("double")
    band = (F.lit(1) + (price > F.col("_q1")).cast("int") + (price > F.col("_q2")).cast("int")
            + (price > F.col("_q3")).cast("int"))
    return (
        priced.join(edges, "product_category", "inner")
        .withColumn("price_band", band.cast("int"))
        .groupBy("product_category", "price_band").agg(
            F.min(price).alias("min_price"), F.max(price).alias("max_price"),
            F.count(F.lit(1)).alias("total_items"),
            F.sum("is_returned").cast("long").alias("returned_items"),
            F.avg(F.col("is_returned").cast("double")).alias("return_rate"),
        )
        .orderBy("product_category", "price_band")
    )


def return_rate_by_department(sales: DataFrame) -> DataFrame:
    """Per department (NULL a group): items, returned items, rate and percent."""
    return sales.groupBy("product_department").agg(*_rate_measures()).select(
        "product_department", "total_items", "returned_items", "return_rate",
        (F.col("return_rate") * 100).alias("return_rate_pct"),
    )
