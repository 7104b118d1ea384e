"""Carts that visitors filled but did not buy, kept current while web events stream in.

The state of a session is its latest cart and purchase, its user and the pages it opened. These
are extremes and sets, so neither the order of events nor repeated ones matter. Each micro-batch
adds the sessions that it changed to a log, with an empty time where a purchase withdrew the cart.
Readers take the newest row of each session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.products import PRODUCT_PAGE
from shoplens.operators.refresh import newest_rows
from shoplens.session import run_dir
from shoplens.sources import versions
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import table_path
from shoplens.streaming.stream_jobs import FILES_PER_BATCH, run_to_end, stream_table

CART_LOG = "session_id string, user_id bigint, email string, left_at timestamp, viewed_products array<bigint>, batch bigint"


def session_carts(events: DataFrame) -> DataFrame:
    """Per session with a cart: user, product pages opened, and when the cart was left; that is
    NULL if a purchase came at the same time as the latest cart or after it."""
    page = F.split_part("uri", F.lit("?"), F.lit(1))
    when = lambda kind: F.max(F.when(F.col("event_type") == kind, F.col("created_at")))
    sessions = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), when("cart").alias("cart"), when("purchase").alias("bought"),
        F.collect_set(F.when(page.startswith(PRODUCT_PAGE), page)).alias("pages"),
    )
    left = F.when(F.col("bought").isNull() | (F.col("bought") < F.col("cart")), F.col("cart"))
    return sessions.where("cart is not null").select("session_id", "user_id", left.alias("left_at"), "pages")


def with_reminder_details(carts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the pages of carts by the products they show, and add the user's e-mail address.

    Addresses and products are found apart and brought together by session, so carts without a
    user take no part in the join with the users.
    """
    known = products.select(F.concat(F.lit(PRODUCT_PAGE), F.col("id").cast("string")).alias("page"), F.col("id").alias("product_id"))
    address = users.select(F.col("id").alias("user_id"), F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"))
    nothing = lambda kind: F.lit(None).cast(kind)
    open_carts = carts.where("left_at is not null")
    viewed = open_carts.select("session_id", F.explode("pages").alias("page")).join(known, "page").select("session_id", "product_id")
    emails = open_carts.where("user_id is not null").select("session_id", "user_id").join(address, "user_id").select("session_id", "email")
    rows = (
        carts.select("session_id", "user_id", "left_at", nothing("string").alias("email"), nothing("bigint").alias("product_id"))
        .unionByName(viewed, allowMissingColumns=True).unionByName(emails, allowMissingColumns=True)
    )
    return rows.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"), F.max("email").alias("email"), F.max("left_at").alias("left_at"),
        F.sort_array(F.collect_set("product_id")).alias("viewed_products"),
    )


def read_abandoned_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The carts that are abandoned as far as events have arrived, one row per session."""
    log = versions.read_partitions(spark, f"{out_dir}/carts", CART_LOG)
    return newest_rows(log, ["session_id"], "batch").where("left_at is not null").drop("batch")


def run_abandoned_carts(spark: SparkSession, path: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the list of abandoned carts current while events stream in, and return it."""
    users, products = (spark.read.schema(RAW_SCHEMAS[n]).parquet(table_path(path, n)) for n in ["shop_users", "products"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Three steps read the batch: compute it once.
        staged = run_dir(spark, "carts")
        batch.write.parquet(staged)
        carts = with_reminder_details(spark.read.schema(batch.schema).parquet(staged), users, products)
        number = F.lit(batch_id).cast("long")
        versions.replace_partitions(carts.withColumn("batch", number), f"{out_dir}/carts", batch_id, number)

    events = stream_table(spark, path, "web_events", files_per_batch=files_per_batch)
    run_to_end(session_carts(events), write, f"{out_dir}/checkpoint")
    return read_abandoned_carts(spark, out_dir)
