"""Data-quality jobs over the raw tables and the sales tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans import common


def base_quality_checks(spark: SparkSession, path: str) -> DataFrame:
    """Row counts, duplicate keys, orphans, backward timestamps and price validity in one result."""
    return quality.base_quality_checks(common.raw(spark, path))


def duplicate_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows each raw table's primary key fails to tell apart."""
    return quality.duplicate_key_counts(common.raw(spark, path))


def foreign_key_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Child rows whose foreign key is NULL or finds no parent, per relation."""
    return quality.foreign_key_orphans(common.raw(spark, path))


def invalid_order_timestamps(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose lifecycle timestamps run backwards."""
    return quality.invalid_order_timestamps(common.table(spark, path, "shop_orders"))


def product_price_validity(spark: SparkSession, path: str) -> DataFrame:
    """Products with negative cost, negative list price or zero list price."""
    return quality.price_validity(common.table(spark, path, "products"))


def sales_grain_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows and wide rows side by side."""
    return quality.grain_reconciliation(common.fact(spark, path), common.wide(spark, path))


def duplicate_row_count(spark: SparkSession, path: str) -> DataFrame:
    """Exact repeated rows per raw table and for the wide sales table."""
    tables = dict(common.raw(spark, path))
    tables["sales"] = common.wide(spark, path)
    return reduce(DataFrame.unionByName, [
        quality.duplicate_row_count(df).select(F.lit(name).alias("table_name"), "duplicate_rows")
        for name, df in tables.items()
    ])


def duplicate_rows(spark: SparkSession, path: str) -> DataFrame:
    """The surplus copies of repeated wide sales rows."""
    return quality.duplicate_rows(common.wide(spark, path))


def missing_value_profile(spark: SparkSession, path: str) -> DataFrame:
    """Missing values per wide-table column, worst first."""
    return quality.missing_values(common.wide(spark, path))


def column_type_overview(spark: SparkSession, path: str) -> DataFrame:
    """Type, profiling kind and non-NULL count per analysis-table column."""
    return quality.column_overview(common.analysis(spark, path))


def fulfillment_flag_rates(spark: SparkSession, path: str) -> DataFrame:
    """Shares of shipped, delivered and returned sales rows."""
    return quality.flag_rates(common.analysis(spark, path))


def flag_combinations(spark: SparkSession, path: str) -> DataFrame:
    """The five most frequent fulfilment-flag combinations."""
    return quality.flag_combinations(common.analysis(spark, path))


def table_preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first n analysis rows by order item id."""
    return quality.preview(common.analysis(spark, path), "order_item_id", n)
