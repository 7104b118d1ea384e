"""Shared inputs of the jobs: raw tables and the modelled sales tables, read from one folder.

Every job takes (spark, path) where `path` is the folder holding one Parquet
file or folder per raw table, named after the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import model
from shoplens.session import run_dir
from shoplens.sources.tables import read_table, read_tables

SALES_INPUTS = ["order_items", "shop_orders", "products", "shop_users", "distribution_centers"]


def raw(spark: SparkSession, path: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw tables by name (all seven by default), checked against their schemas."""
    return read_tables(spark, path, names)


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, name)


def fact(spark: SparkSession, path: str) -> DataFrame:
    t = raw(spark, path, ["order_items", "shop_orders", "products"])
    return model.order_item_fact(t["order_items"], t["shop_orders"], t["products"])


def wide(spark: SparkSession, path: str) -> DataFrame:
    """The 38-column wide sales table built from the raw tables."""
    t = raw(spark, path, SALES_INPUTS)
    return model.sales_wide(
        t["order_items"], t["shop_orders"], t["products"], t["shop_users"], t["distribution_centers"]
    )


def analysis(spark: SparkSession, path: str) -> DataFrame:
    """The analysis table: the wide table with labels filled and the order month."""
    return model.clean_sales(wide(spark, path))


def analysis_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Some columns of the analysis table, joined once and kept in the working folder, for
    jobs that pass over them more than once."""
    target = run_dir(spark, "analysis-columns")
    analysis(spark, path).select(*columns).write.parquet(target)
    return spark.read.parquet(target)


def saved_analysis(spark: SparkSession, model_dir: str) -> DataFrame:
    """The analysis table from a wide sales table saved by `build_sales_model`, so reports
    can run on the saved model instead of joining the raw tables again."""
    return model.clean_sales(spark.read.parquet(f"{model_dir.rstrip('/')}/sales_analytics"))
