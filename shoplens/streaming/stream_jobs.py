"""Structured Streaming versions of the revenue and traffic jobs.

Raw tables arrive as files; each job keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it left off.

Distinct counts are not available as streaming aggregates, so the stateful
step aggregates per fine key (month x order x user, or day x session), which
spreads state over the cluster by key. A table of the latest value of each key is
kept by month. Each micro-batch reads and replaces only the months it touches, in
that table and in the published totals, so its work does not grow with the number
of batches before it. Months are replaced at once, and a batch that is replayed
after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import utc_date, utc_month
from shoplens.operators import model
from shoplens.operators.refresh import newest_rows
from shoplens.session import run_dir
from shoplens.sources import versions
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import table_path

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, base: str, name: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read raw table `name` under `base` as a stream of files, oldest first.

    A table stored as a folder is streamed as it is; a table stored as a single
    file is streamed from its parent folder with a file-name filter.
    """
    location = table_path(base, name, fmt)
    listed = spark.read.format(fmt).load(location).inputFiles()
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format(fmt).option(
        "maxFilesPerTrigger", files_per_batch
    )
    single_file = len(listed) == 1 and listed[0].rstrip("/").endswith(location.rstrip("/").split("/")[-1])
    if single_file:
        return reader.option("pathGlobFilter", location.rstrip("/").split("/")[-1]).load(base)
    return reader.load(location)


def keyed_update_sink(
    out_dir: str,
    keys: list[str],
    partition_of: Callable[[], Column],
    summarize: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: bring the latest value of each key up to date, then republish the
    summary rows of every partition (a month) that the batch touched."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{out_dir}/keys"
        # The list of months and the new state both read the batch: compute it once.
        staged = run_dir(spark, "batch")
        batch.withColumn("_age", F.lit(1)).write.parquet(staged)
        batch = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("_age", T.IntegerType())])).parquet(staged)
        # The months one batch touches are bounded by the calendar, so the list is small.
        touched = [r[0] for r in batch.select(versions.part_name(partition_of())).distinct().collect()]
        stored = T.StructType([f for f in batch.schema.fields if f.name != "_age"])
        known = versions.read_partitions(spark, state, stored, touched).withColumn("_age", F.lit(0))
        current = newest_rows(known.unionByName(batch), keys, "_age").drop("_age")
        versions.replace_partitions(current, state, batch_id, partition_of())
        current = versions.read_partitions(spark, state, stored, touched)
        versions.replace_partitions(summarize(current), f"{out_dir}/published", batch_id, partition_of())

    return write


MONTHLY_PUBLISHED = "order_month date, revenue double, orders bigint, users bigint"
DAILY_PUBLISHED = "event_date date, events bigint, anonymous_events bigint, sessions bigint"


def read_published(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The totals published so far; a month is never seen half-way."""
    return versions.read_partitions(spark, f"{out_dir}/published", schema)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source yields."""
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def order_prices(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """What the revenue of an item needs of the static tables, joined once and saved for all batches:
    (order_id, user_id, order_month) of orders with a known user, and (product_id, retail_price)."""
    static = {n: spark.read.schema(RAW_SCHEMAS[n]).parquet(table_path(path, n)) for n in ["shop_orders", "products", "shop_users"]}
    users = static["shop_users"].select(F.col("id").alias("user_id"))
    heads = static["shop_orders"].join(users, "user_id").select("order_id", "user_id", utc_month(F.col("created_at")).alias("order_month"))
    target = run_dir(spark, "order-heads")
    heads.write.parquet(target)
    prices = static["products"].select(F.col("id").alias("product_id"), "retail_price")
    return spark.read.schema(heads.schema).parquet(target), prices


def monthly_revenue_stream(items: DataFrame, heads: DataFrame, prices: DataFrame) -> DataFrame:
    """Streaming revenue per (order month, order, user) from a stream of order items."""
    return (
        items.select("order_id", "product_id").join(heads, "order_id").join(prices, "product_id")
        .where(F.col("order_month").isNotNull())
        .groupBy("order_month", "order_id", "user_id")
        .agg(F.sum("retail_price").alias("revenue"))
    )


def summarize_months(current: DataFrame) -> DataFrame:
    return current.groupBy("order_month").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )


def run_streaming_revenue(spark: SparkSession, path: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep monthly revenue, orders and buyers current while order items stream in.

    Returns the published monthly totals.
    """
    items = stream_table(spark, path, "order_items", files_per_batch=files_per_batch)
    stream = monthly_revenue_stream(items, *order_prices(spark, path))
    sink = keyed_update_sink(out_dir, ["order_month", "order_id", "user_id"], lambda: F.col("order_month"), summarize_months)
    run_to_end(stream, sink, f"{out_dir}/checkpoint")
    return read_published(spark, out_dir, MONTHLY_PUBLISHED)


def daily_session_stream(events: DataFrame) -> DataFrame:
    """Streaming distinct events and anonymous events per (UTC day, session), each id once.

    There is no watermark: one event with a time far in the future would make it drop all
    later ones.
    """
    unique = events.dropDuplicates(["id"])
    return unique.groupBy(utc_date(F.col("created_at")).alias("event_date"), "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
    )


def summarize_days(current: DataFrame) -> DataFrame:
    return current.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        F.sum("anonymous_events").alias("anonymous_events"),
        F.count(F.lit(1)).alias("sessions"),
    )


def run_events_per_day(spark: SparkSession, path: str, out_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep daily event, anonymous-event and session counts current while events stream in."""
    stream = daily_session_stream(stream_table(spark, path, "web_events", files_per_batch=files_per_batch))
    sink = keyed_update_sink(out_dir, ["event_date", "session_id"], lambda: F.trunc("event_date", "month"), summarize_days)
    run_to_end(stream, sink, f"{out_dir}/checkpoint")
    return read_published(spark, out_dir, DAILY_PUBLISHED)


def run_event_classification(spark: SparkSession, path: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append classified web events to a Parquet table as they stream in.

    The file sink commits each batch once in its metadata log, so a restarted
    query never writes an event twice or skips one.
    """
    # Every batch joins the users again: save the one column that it needs.
    target = run_dir(spark, "user-ids")
    spark.read.schema(RAW_SCHEMAS["shop_users"]).parquet(table_path(path, "shop_users")).select("id").write.parquet(target)
    users = spark.read.schema("id long").parquet(target)
    events = stream_table(spark, path, "web_events", files_per_batch=files_per_batch)
    classified = model.classify_events(events, users)
    query = (
        classified.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True).start(f"{out_dir}/events")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/events")
