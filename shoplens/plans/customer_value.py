"""Customer jobs: RFM measures, ranks, scores and segments, and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_DAY
from shoplens.operators import churn, customers
from shoplens.plans import common
from shoplens.session import run_dir
from shoplens.sources import files


def customer_rfm_measures(spark: SparkSession, path: str) -> DataFrame:
    """Recency, frequency, monetary value and returns per purchasing user."""
    return customers.rfm_measures(common.analysis(spark, path))


def customer_value_rank(spark: SparkSession, path: str) -> DataFrame:
    """Unique ascending ranks of users by frequency and by monetary value."""
    return customers.value_ranks(customer_rfm_measures(spark, path))


def customer_rfm_scores(spark: SparkSession, path: str) -> DataFrame:
    """R, F, M scores, their sum and the value segment per purchasing user."""
    return customers.rfm_scores(customer_rfm_measures(spark, path))


def segment_summary(spark: SparkSession, path: str) -> DataFrame:
    """Customers, revenue, returns, frequency and recency per value segment."""
    return customers.segment_summary(customer_rfm_scores(spark, path))


def rfm_code_summary(spark: SparkSession, path: str) -> DataFrame:
    """The same measures per three-digit RFM code."""
    return customers.rfm_code_summary(customer_rfm_scores(spark, path))


def top_rfm_codes(spark: SparkSession, path: str) -> DataFrame:
    """The fifteen RFM codes with most revenue and their return percentage."""
    return customers.top_rfm_codes(rfm_code_summary(spark, path))


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    """Buyers per first-order month and how many ordered again within 30, 60 and 90 days."""
    return customers.repeat_purchase_rate(common.analysis(spark, path))


def customer_segment_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Customers, revenue and mean return rate per value segment and country."""
    sales = common.analysis(spark, path)
    return customers.segment_by_country(customers.rfm_scores(customers.rfm_measures(sales)), sales)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Monthly retention of buyers by the month of their first order."""
    return customers.cohort_retention(common.analysis(spark, path))


def customer_churn_risk(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Churn probability per customer 180 days before the latest order, beside what happened since.

    Scores of all customers as of the latest order are saved as `current_scores`.
    """
    target = out_dir or run_dir(spark, "churn")
    files.export_table(churn.customer_orders(common.analysis(spark, path)), f"{target}/orders", fmt="parquet")
    orders = spark.read.parquet(f"{target}/orders")
    latest = orders.agg(F.max("at")).first()[0] or 0
    current = churn.churn_risk(orders, latest + 1).select("user_id", "churn_probability")
    files.export_table(current, f"{target}/current_scores", fmt="parquet")
    return churn.churn_risk(orders, latest - churn.HORIZON_DAYS * MICROS_PER_DAY)
