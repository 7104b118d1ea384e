"""Reports as they stood at each month's end, published once and kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, utc_month
from shoplens.session import work_dir
from shoplens.sources import versions

MONTH_END = "run_month date, order_month date, items bigint, revenue decimal(28,6), returned_items bigint, return_rate_pct double"


def _cells(sales: DataFrame) -> DataFrame:
    """Items and revenue by order month and month of return: one pass serves every run."""
    return sales.groupBy("order_month", utc_month(F.col("item_returned_at")).alias("returned_month")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue")
    )


def publish_month_ends(sales: DataFrame, table: str, again: list[str] | None = None) -> list[str]:
    """Write the report of every month that has none yet, and of the months in `again`; returns them.

    A month's run knows the orders placed and the items returned before its end. The runs go
    without gaps from the first order month to the last order or return.
    """
    spark = sales.sparkSession
    work_dir(spark)
    cells = _cells(sales).checkpoint()
    last = F.greatest(F.max("order_month"), F.max("returned_month"))
    months = cells.agg(F.min("order_month").alias("first"), last.alias("last")).where("first is not null")
    months = months.select(F.explode(F.sequence("first", "last", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("run_month"))
    done = versions.partition_names(spark, table) - set(again or [])
    due = months.where(~F.col("run_month").cast("string").isin(sorted(done)))
    wanted = sorted(str(r.run_month) for r in due.collect())  # months of the calendar
    if not wanted:
        return []
    known = due.join(F.broadcast(cells), F.col("order_month") <= F.col("run_month"))
    returned = F.coalesce(F.col("returned_month") <= F.col("run_month"), F.lit(False))
    report = known.groupBy("run_month", "order_month").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(28,6)").alias("revenue"),
        F.coalesce(F.sum(F.when(returned, F.col("items"))), F.lit(0)).cast("long").alias("returned_items"),
    ).withColumn("return_rate_pct", 100 * ratio(F.col("returned_items"), F.col("items")))
    versions.replace_partitions(report, table, None, F.col("run_month"))
    return wanted


def published_month_ends(spark: SparkSession, table: str) -> DataFrame:
    """All published reports."""
    return versions.read_partitions(spark, table, MONTH_END)
