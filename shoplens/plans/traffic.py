"""Web-traffic jobs over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import attribution, events, products, visits
from shoplens.plans import common
from shoplens.session import run_dir
from shoplens.sources import files


def visit_revenue(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Exact revenue of every tracked visit; returned from storage.

    Visits, orders and revenue per entry source are saved beside it as `by_source`.
    """
    target = out_dir or run_dir(spark, "visit-revenue")
    found = visits.visit_revenue(common.table(spark, path, "tracked_clicks"), common.analysis(spark, path))
    files.export_table(found, f"{target}/visits", fmt="parquet")
    saved = spark.read.schema(found.schema).parquet(f"{target}/visits")
    files.export_table(visits.revenue_by_entry_source(saved), f"{target}/by_source", fmt="parquet")
    return saved


def order_traffic_attribution(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Every order credited to its user's last visit before it; returned from storage.

    Orders and revenue per credited source are saved beside it as `by_source`.
    """
    target = out_dir or run_dir(spark, "attribution")
    files.export_table(attribution.orders_of(common.analysis(spark, path)), f"{target}/orders", fmt="parquet")
    credited = attribution.credit_last_visit(
        spark.read.parquet(f"{target}/orders"), common.table(spark, path, "web_events")
    )
    files.export_table(credited, f"{target}/credited", fmt="parquet")
    credited = spark.read.parquet(f"{target}/credited")
    files.export_table(attribution.revenue_by_credited_source(credited), f"{target}/by_source", fmt="parquet")
    return credited


def product_page_conversion(spark: SparkSession, path: str) -> DataFrame:
    """Page views and sales per product."""
    t = common.raw(spark, path, ["products", "web_events"])
    return products.page_conversion(t["products"], t["web_events"], common.analysis(spark, path))


def event_type_counts_by_user_type(spark: SparkSession, path: str) -> DataFrame:
    """Web events per user type and event type."""
    t = common.raw(spark, path, ["web_events", "shop_users"])
    return events.event_type_counts(t["web_events"], t["shop_users"])


def anonymous_event_share_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly events split into registered and anonymous traffic."""
    t = common.raw(spark, path, ["web_events", "shop_users"])
    return events.anonymous_share_by_month(t["web_events"], t["shop_users"])


def session_summary(spark: SparkSession, path: str) -> DataFrame:
    """One summary row per browsing session."""
    return events.session_summary(common.table(spark, path, "web_events"))


def session_funnel_by_source(spark: SparkSession, path: str) -> DataFrame:
    """Sessions reaching product, cart and purchase per entry traffic source."""
    return events.session_funnel(common.table(spark, path, "web_events"))


def approx_event_visitors_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Sketch estimates of daily distinct sessions, addresses and users."""
    return events.approx_visitors_by_day(common.table(spark, path, "web_events"))


def top_event_users(spark: SparkSession, path: str) -> DataFrame:
    """The twenty accounts with most web events."""
    return events.top_event_users(common.table(spark, path, "web_events"))


def session_conversion_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Sessions, purchase sessions and conversion share per day."""
    return events.session_conversion_by_day(common.table(spark, path, "web_events"))
