"""Modelling jobs: load and validate the raw tables, build and save the star schema,
classify web events, quarantine bad order items, and export the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import model, quality
from shoplens.plans import common
from shoplens.session import run_dir
from shoplens.sources import files
from shoplens.sources.schemas import SALES


def raw_table_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the seven raw tables against their declared schemas; rows and columns per table."""
    return quality.table_sizes(common.raw(spark, path))


def dim_users(spark: SparkSession, path: str) -> DataFrame:
    """Users dimension with normalised gender."""
    return model.dim_users(common.table(spark, path, "shop_users"))


def gender_normalization(spark: SparkSession, path: str) -> DataFrame:
    """Every raw gender spelling, its normalised value and how many user rows carry it."""
    return model.gender_mapping(common.table(spark, path, "shop_users"))


def dim_products(spark: SparkSession, path: str) -> DataFrame:
    """Products dimension with `product_` prefixes."""
    return model.dim_products(common.table(spark, path, "products"))


def dim_distribution_centers(spark: SparkSession, path: str) -> DataFrame:
    """Distribution centre dimension."""
    return model.dim_distribution_centers(common.table(spark, path, "distribution_centers"))


def order_item_fact(spark: SparkSession, path: str) -> DataFrame:
    """Order-item fact: items with their order's user, statuses, measures and flags."""
    return common.fact(spark, path)


def clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """The analysis table used by the revenue, return, customer and profile jobs."""
    return common.analysis(spark, path)


def return_flags_from_status(spark: SparkSession, path: str) -> DataFrame:
    """Status-based and timestamp-based return flags side by side per fact row."""
    return model.return_flag_comparison(common.fact(spark, path))


def save_sales_model(spark: SparkSession, path: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the three dimensions, the fact and the wide table as Parquet under `out_dir`,
    register the five tables as views, and return them read back from storage.

    The rows of the fact and of the wide table come from the written files, and are saved
    side by side as `row_counts`.
    """
    t = common.raw(spark, path, common.SALES_INPUTS)
    tables = {
        "dim_users": model.dim_users(t["shop_users"]),
        "dim_products": model.dim_products(t["products"]),
        "dim_distribution_centers": model.dim_distribution_centers(t["distribution_centers"]),
        "fact_order_items": model.order_item_fact(t["order_items"], t["shop_orders"], t["products"]),
    }
    saved, rows = {}, {}

    def save(name: str, df: DataFrame) -> None:
        files.export_table(df, f"{out_dir}/{name}", fmt="parquet")
        rows[name] = files.rows_written(spark, f"{out_dir}/{name}", "parquet")
        saved[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    for name, df in tables.items():
        save(name, df)
    parts = [saved[n] for n in ("fact_order_items", "dim_users", "dim_products", "dim_distribution_centers")]
    save("sales_analytics", model.sales_from_model(*parts))
    model.register_views(saved)
    counts = [(rows["fact_order_items"], rows["sales_analytics"])]
    files.export_table(spark.createDataFrame(counts, "n_fact long, n_sales_view long"), f"{out_dir}/row_counts", fmt="parquet")
    return saved


def build_sales_model(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Model and save the star schema; returns the saved wide sales table."""
    return save_sales_model(spark, path, out_dir or run_dir(spark, "sales_model"))["sales_analytics"]


def event_user_classification(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Label every web event registered or anonymous and save the table; returns it read back."""
    t = common.raw(spark, path, ["web_events", "shop_users"])
    target = out_dir or run_dir(spark, "classified_events")
    files.export_table(model.classify_events(t["web_events"], t["shop_users"]), target, fmt="parquet")
    return spark.read.parquet(target)


def order_item_quarantine(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Split raw order items into clean and quarantined tables; returns all rows with their reason."""
    t = common.raw(spark, path, ["order_items", "shop_orders", "products", "inventory_items", "shop_users"])
    checked = quality.quarantine_order_items(
        t["order_items"], t["shop_orders"], t["products"], t["inventory_items"], t["shop_users"]
    )
    base = out_dir or run_dir(spark, "order_item_quarantine")
    staged = checked.checkpoint(eager=True)
    files.export_table(staged.where("quarantine_reason IS NULL"), f"{base}/clean", fmt="parquet")
    files.export_table(staged.where("quarantine_reason IS NOT NULL"), f"{base}/quarantined", fmt="parquet")
    return spark.read.parquet(f"{base}/clean").unionByName(spark.read.parquet(f"{base}/quarantined"))


def sales_export_roundtrip(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Export the wide sales table as header CSV and read it back with its declared types."""
    target = out_dir or run_dir(spark, "sales_export")
    files.export_table(common.wide(spark, path), target, fmt="csv")
    return files.read_typed_csv(spark, target, SALES)
