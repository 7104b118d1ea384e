"""Profiling jobs over the analysis table: summaries, frequencies and money distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import profile, sketches
from shoplens.plans import common
from shoplens.session import run_dir
from shoplens.sources.schemas import (
    MONEY_COLUMNS,
    NUMERIC_PROFILE_COLUMNS,
    TEXT_PROFILE_COLUMNS,
    TIMESTAMP_PROFILE_COLUMNS,
)


def raw_table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the seven raw tables, profiled by its type."""
    return profile.profile_tables(common.raw(spark, path))


def save_money_summaries(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Save one small summary per money column and month; `sketches.range_quantiles` answers from them."""
    found = sketches.monthly_summaries(common.analysis(spark, path), MONEY_COLUMNS)
    found.write.parquet(out_dir)
    return spark.read.schema(found.schema).parquet(out_dir)


def money_quantiles_by_range(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of each money column from every month to the last, read from saved summaries."""
    return sketches.quantiles_since(save_money_summaries(spark, path, out_dir or run_dir(spark, "money-summaries")))


def numeric_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each numeric column."""
    return profile.describe_numeric(common.analysis_columns(spark, path, NUMERIC_PROFILE_COLUMNS), NUMERIC_PROFILE_COLUMNS)


def timestamp_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count, mean, extremes and quartiles of each timestamp column."""
    return profile.describe_timestamps(common.analysis_columns(spark, path, TIMESTAMP_PROFILE_COLUMNS), TIMESTAMP_PROFILE_COLUMNS)


def categorical_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count per text column."""
    return profile.describe_categorical(common.analysis(spark, path), TEXT_PROFILE_COLUMNS)


def value_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """Frequency of every value of every text column."""
    return profile.value_counts(common.analysis(spark, path), TEXT_PROFILE_COLUMNS)


def top_text_values(spark: SparkSession, path: str) -> DataFrame:
    """The ten most frequent values of each text column."""
    return profile.top_values(value_frequencies(spark, path))


def money_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Tail and central quantiles of each money column."""
    return profile.quantile_table(common.analysis(spark, path), MONEY_COLUMNS)


def approx_money_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate percentiles of each money column within a fixed rank error."""
    return profile.approx_quantile_table(common.analysis(spark, path), MONEY_COLUMNS)


def iqr_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Interquartile-range outlier counts of each money column."""
    return profile.iqr_outlier_summary(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS)


def money_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Fifty-bin histogram of each money column."""
    return profile.histogram(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS, 50)


def log_money_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Fifty-bin histogram of log(1 + x) of each money column."""
    return profile.log_histogram(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS, 50)


def auto_bin_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Histogram of each money column with an automatic bin count."""
    return profile.auto_histogram(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS)


def money_density_curve(spark: SparkSession, path: str) -> DataFrame:
    """Gaussian kernel density of each money column on 200 points."""
    return profile.density_curve(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS, 200)


def normal_qq_points(spark: SparkSession, path: str) -> DataFrame:
    """Normal Q-Q plot data and its fitted line for each money column."""
    return profile.normal_qq(common.analysis(spark, path), MONEY_COLUMNS)


def money_box_stats(spark: SparkSession, path: str) -> DataFrame:
    """Box-plot figures of each money column."""
    return profile.box_stats(common.analysis_columns(spark, path, MONEY_COLUMNS), MONEY_COLUMNS)
