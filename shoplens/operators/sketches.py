"""Quantiles of any range of months, from small summaries that are saved once and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a summary. Ranks in merged ones are off by about 0.1 % of the rows; 0.5 % is practically never reached.
SUMMARY_SIZE = 4096
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def monthly_summaries(sales: DataFrame, columns: list[str], month: str = "order_month") -> DataFrame:
    """Per column and month: n, the number of its values, and a KLL sketch of them (NULL if n is 0)."""
    both = lambda c: F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SUMMARY_SIZE)).alias("sketch"))
    found = sales.where(F.col(month).isNotNull()).groupBy(month).agg(*[both(c).alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)["n"].alias("n"), F.col(c)["sketch"].alias("sketch")) for c in columns]))
    return found.select(F.col(month).alias("month"), rows.alias("r")).select(
        "r.column_name", "month", "r.n", F.when(F.col("r.n") > 0, F.col("r.sketch")).alias("sketch")
    )


def _quantiles(merged: DataFrame) -> list:
    value = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return [value(p).alias(name) for name, p in QUANTILES.items()]


def range_quantiles(summaries: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Quantiles per column over the months from `first` to `last`, both included, from summaries alone."""
    months = summaries
    if first:
        months = months.where(F.col("month") >= F.lit(first).cast("date"))
    if last:
        months = months.where(F.col("month") <= F.lit(last).cast("date"))
    merged = months.groupBy("column_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("column_name", "n", *_quantiles(merged))


def quantiles_since(summaries: DataFrame) -> DataFrame:
    """Quantiles per column from every month to the last one.

    The window runs over summaries, of which there is one per column and month.
    """
    later = Window.partitionBy("column_name").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        "column_name", F.col("month").alias("start_month"), F.sum("n").over(later).alias("n"), F.kll_merge_agg_double("sketch").over(later).alias("sketch")
    )
    return merged.select("column_name", "start_month", "n", *_quantiles(merged))
