"""Revenue and return-rate jobs over the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, month_end, products, returns, revenue
from shoplens.operators.events import approx_distinct
from shoplens.plans import common
from shoplens.session import run_dir


def revenue_totals(spark: SparkSession, path: str) -> DataFrame:
    """Exact total revenue and gross margin of the wide sales table."""
    return revenue.revenue_totals(common.wide(spark, path))


def status_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Sales rows per resolved status, most first."""
    return revenue.status_distribution(common.wide(spark, path))


def revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue, orders and buyers with moving average and month-over-month growth."""
    return revenue.revenue_by_month(common.analysis(spark, path))


def mom_revenue_growth(spark: SparkSession, path: str) -> DataFrame:
    """Month-over-month revenue growth for months that have one."""
    return revenue.mom_revenue_growth(revenue_by_month(spark, path))


def peak_and_low_months(spark: SparkSession, path: str) -> DataFrame:
    """The five highest- and five lowest-revenue months."""
    return revenue.peak_and_low_months(revenue_by_month(spark, path))


def revenue_by_category_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue, items and orders per category."""
    return revenue.revenue_by_category_month(common.analysis(spark, path))


def revenue_by_country_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue and buyers per customer country."""
    return revenue.revenue_by_country_month(common.analysis(spark, path))


def revenue_by_traffic_source(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, orders and buyers per acquisition source."""
    return revenue.revenue_by_traffic_source(common.analysis(spark, path))


def distribution_center_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, margin and items per distribution centre, unknown centres included."""
    return revenue.distribution_center_revenue(common.analysis(spark, path))


def bi_sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """Sales figures by month, category, country and source, with all subtotals."""
    return revenue.sales_cube(common.analysis(spark, path))


def product_stock_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Units received, sold and left per product and month, with their cost."""
    return products.stock_ledger(common.table(spark, path, "inventory_items"))


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of products bought in the same order, for cross-selling."""
    return baskets.products_bought_together(common.analysis(spark, path))


def month_end_reports(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Revenue and returns by order month as known at each month's end.

    With the same `out_dir` a later call adds the months since then and leaves published ones alone.
    """
    target = out_dir or run_dir(spark, "month-ends")
    month_end.publish_month_ends(common.analysis(spark, path), target)
    return month_end.published_month_ends(spark, target)


def margin_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, cost, margin and margin share per category."""
    return revenue.category_margins(common.analysis(spark, path))


def category_margin_trend(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue, cost and margin share per product category, to see margins erode."""
    return revenue.category_margins(common.analysis(spark, path), "order_month")


def signup_to_purchase_by_source(spark: SparkSession, path: str) -> DataFrame:
    """Share of users per acquisition source who first order within 30 days of signing up."""
    t = common.raw(spark, path, ["shop_users", "shop_orders"])
    return revenue.signup_to_purchase(t["shop_users"], t["shop_orders"])


def top_categories_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The ten categories with the highest exact revenue."""
    return revenue.top_categories_by_revenue(common.wide(spark, path))


def top_priced_items(spark: SparkSession, path: str) -> DataFrame:
    """The twenty sales rows with the highest unit price."""
    return revenue.top_items(common.analysis(spark, path), "unit_price")


def top_margin_items(spark: SparkSession, path: str) -> DataFrame:
    """The twenty sales rows with the highest gross margin."""
    return revenue.top_items(common.analysis(spark, path), "gross_margin")


def top_brands_by_volume(spark: SparkSession, path: str) -> DataFrame:
    """The ten brands with most items sold."""
    return revenue.top_brands_by_volume(common.analysis(spark, path))


def top_brand_items(spark: SparkSession, path: str) -> DataFrame:
    """All sales rows of the ten highest-volume brands."""
    return revenue.rows_of_top_brands(common.analysis(spark, path))


def unsold_stock_by_center(spark: SparkSession, path: str) -> DataFrame:
    """Unsold inventory units and cost per product distribution centre."""
    t = common.raw(spark, path, ["inventory_items", "products"])
    return revenue.unsold_stock_by_center(t["inventory_items"], t["products"])


def approx_distinct_users_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Sketch estimates of distinct buyers and orders per month."""
    sales = common.analysis(spark, path)
    return sales.groupBy("order_month").agg(
        approx_distinct("user_id").alias("users_estimate"),
        approx_distinct("order_id").alias("orders_estimate"),
    )


def overall_return_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of sold items that were returned."""
    return returns.overall_return_rate(common.analysis(spark, path))


def return_rate_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Monthly return rate by order month."""
    return returns.return_rate_by_month(common.analysis(spark, path))


def return_rate_by_category(spark: SparkSession, path: str, min_items: int = 200) -> DataFrame:
    """Return rate per category with at least `min_items` items, highest first."""
    return returns.return_rate_by_category(common.analysis(spark, path), min_items)


def return_rate_by_brand(spark: SparkSession, path: str) -> DataFrame:
    """Return rate and revenue of the ten highest-volume brands."""
    return returns.return_rate_by_brand(common.analysis(spark, path))


def return_rate_by_department(spark: SparkSession, path: str) -> DataFrame:
    """Return rate per department."""
    return returns.return_rate_by_department(common.analysis(spark, path))


def return_prediction(spark: SparkSession, path: str) -> DataFrame:
    """Return probability of delivered items ordered from mid-2024 on, learned from earlier ones."""
    from shoplens.operators.prediction import predict_returns

    return predict_returns(common.analysis(spark, path))


def fulfillment_lead_times(spark: SparkSession, path: str) -> DataFrame:
    """Order-to-shipment and shipment-to-delivery hours per order month."""
    from shoplens.operators.fulfillment import fulfillment_lead_times as lead_times

    return lead_times(common.analysis(spark, path))


def return_rate_by_price_band(spark: SparkSession, path: str) -> DataFrame:
    """Return rate per category and the category's list-price quarter."""
    return returns.return_rate_by_price_band(common.analysis(spark, path))


def inventory_age_by_center(spark: SparkSession, path: str) -> DataFrame:
    """Unsold stock per distribution centre and age bucket."""
    t = common.raw(spark, path, ["inventory_items", "products"])
    return revenue.inventory_age_by_center(t["inventory_items"], t["products"])


def brand_margin_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, cost, margin and margin share per brand, ranked by margin share."""
    return revenue.brand_margins(common.analysis(spark, path))


def order_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Orders and revenue per number of items in the order, by month."""
    return revenue.order_size_distribution(common.analysis(spark, path))
