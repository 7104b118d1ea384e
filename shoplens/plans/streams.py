"""Streaming jobs: each streams one raw table from the folder, runs until the data
available now is processed, and returns the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_dir
from shoplens.streaming import carts, stream_jobs


def events_per_day_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Daily distinct events, anonymous events and sessions, kept current as events stream in."""
    return stream_jobs.run_events_per_day(spark, path, out_dir or run_dir(spark, "events_per_day"))


def streaming_revenue_by_month(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue, orders and buyers, kept current as order items stream in."""
    return stream_jobs.run_streaming_revenue(spark, path, out_dir or run_dir(spark, "streaming_revenue"))


def streaming_event_classification(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Web events classified registered or anonymous, appended as they stream in."""
    return stream_jobs.run_event_classification(spark, path, out_dir or run_dir(spark, "streaming_events"))


def abandoned_carts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Carts filled but not bought, with e-mail address and viewed products for a reminder,
    kept current as events stream in."""
    return carts.run_abandoned_carts(spark, path, out_dir or run_dir(spark, "abandoned_carts"))
