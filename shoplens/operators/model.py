"""Star-schema modelling: dimensions, the order-item fact, the wide sales table and
the analysis table, plus event classification.

Join plan for the wide table: orders are joined to their users and products to
their (left) distribution centres first; the item rows then join the orders on
`order_id` and the products on `product_id`, so the largest table is shuffled
twice. Adaptive execution turns a join into a broadcast only when the runtime
size of a side proves small, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import normalize_gender, present_flag, utc_month
from shoplens.sources.schemas import CLEAN_SALES_COLUMNS, MONEY, SALES_COLUMNS

# Defaults for missing labels in the analysis table.
LABEL_DEFAULTS = {"user_city": "Unknown", "product_brand": "Unbranded", "product_name": "unidentified"}


def dim_users(users: DataFrame) -> DataFrame:
    """Users dimension: `id` -> `user_id`, `created_at` -> `user_created_at`, gender normalised."""
    return users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "age",
        normalize_gender(F.col("gender")).alias("gender"), "city", "state", "country",
        "postal_code", "latitude", "longitude", "traffic_source",
        F.col("created_at").alias("user_created_at"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Products dimension with `product_` prefixes; money stays decimal(18,6)."""
    return products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("brand").alias("product_brand"), F.col("category").alias("product_category"),
        F.col("department").alias("product_department"), F.col("sku").alias("product_sku"),
        F.col("cost").cast(MONEY).alias("product_cost"),
        F.col("retail_price").cast(MONEY).alias("product_retail_price"),
        "distribution_center_id",
    )


def dim_distribution_centers(centers: DataFrame) -> DataFrame:
    """Distribution centre dimension with renamed id, name and coordinates."""
    return centers.select(
        F.col("id").alias("distribution_center_id"),
        F.col("name").alias("distribution_center_name"),
        F.col("latitude").alias("dc_latitude"), F.col("longitude").alias("dc_longitude"),
    )


def gender_mapping(users: DataFrame) -> DataFrame:
    """Each raw gender spelling, its normalised value and the user rows carrying it."""
    return (
        users.groupBy(F.col("gender").alias("raw_gender"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select("raw_gender", normalize_gender(F.col("raw_gender")).alias("gender"), "users")
    )


def resolve_status(df: DataFrame, item_col: str = "item_status", order_col: str = "order_status") -> DataFrame:
    """Lower-case both statuses (no trimming); `status` is the item's, or the order's when NULL."""
    return df.withColumns({
        item_col: F.lower(item_col), order_col: F.lower(order_col),
    }).withColumn("status", F.coalesce(F.col(item_col), F.col(order_col)))


def fulfillment_flags(df: DataFrame) -> DataFrame:
    """is_shipped, is_delivered, is_returned: 1 when the item's timestamp is present."""
    return df.withColumns({
        "is_shipped": present_flag(F.col("item_shipped_at")),
        "is_delivered": present_flag(F.col("item_delivered_at")),
        "is_returned": present_flag(F.col("item_returned_at")),
    })


def item_measures(df: DataFrame, price: str = "retail_price", cost: str = "cost") -> DataFrame:
    """quantity 1; unit_price = revenue = list price; unit_cost = cogs = cost; margin = price - cost."""
    return df.withColumns({
        "quantity": F.lit(1).cast("int"),
        "unit_price": F.col(price).cast(MONEY),
        "unit_cost": F.col(cost).cast(MONEY),
        "revenue": F.col(price).cast(MONEY),
        "cogs": F.col(cost).cast(MONEY),
        "gross_margin": (F.col(price) - F.col(cost)).cast(MONEY),
    })


def fill_missing_labels(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL labels: city 'Unknown', brand 'Unbranded', product name 'unidentified'."""
    return df.fillna(defaults or LABEL_DEFAULTS)


def with_order_month(df: DataFrame, ts: str = "order_created_at") -> DataFrame:
    """Add `order_month`: the first day of the UTC month of the order's time."""
    return df.withColumn("order_month", utc_month(F.col(ts)))


def return_flag_from_status(df: DataFrame) -> DataFrame:
    """Add `is_returned` from the status text when the column is absent: 1 for 'returned'
    in any case, else 0 (also for NULL); a frame that has the flag is returned unchanged."""
    if "is_returned" in df.columns or "status" not in df.columns:
        return df
    return df.withColumn("is_returned", F.coalesce((F.lower("status") == "returned").cast("int"), F.lit(0)))


def _items_with_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items inner-joined to their order; `user_id` is the order's, statuses lower-cased."""
    items = order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "inventory_item_id",
        F.col("created_at").alias("item_created_at"),
        F.col("shipped_at").alias("item_shipped_at"),
        F.col("delivered_at").alias("item_delivered_at"),
        F.col("returned_at").alias("item_returned_at"),
        F.col("status").alias("item_status"),
    )
    heads = orders.select(
        "order_id", "user_id", F.col("created_at").alias("order_created_at"),
        F.col("status").alias("order_status"),
    )
    return resolve_status(items.join(heads, "order_id", "inner"))


MEASURE_COLUMNS = [
    "quantity", "unit_price", "unit_cost", "revenue", "cogs", "gross_margin",
    "is_shipped", "is_delivered", "is_returned",
]


FACT_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id",
    "order_created_at", "item_created_at", "item_shipped_at", "item_delivered_at",
    "item_returned_at", "order_status", "item_status", "status", "quantity", "unit_price",
    "unit_cost", "revenue", "cogs", "gross_margin", "is_shipped", "is_delivered", "is_returned",
]


def order_item_fact(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item matched to an order and a product (inner joins, no status filter).

    Revenue is the product's list price; cancelled and returned items count.
    """
    prices = products.select(F.col("id").alias("product_id"), "retail_price", "cost")
    joined = _items_with_orders(order_items, orders).join(prices, "product_id", "inner")
    return fulfillment_flags(item_measures(joined)).select(*FACT_COLUMNS)


def sales_wide(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    users: DataFrame,
    centers: DataFrame,
) -> DataFrame:
    """The 38-column wide sales table: fact rows with user, product and centre details.

    Users and products are inner joins (repeated user rows multiply the item),
    the centre a left join. The smaller sides are joined first (orders with
    their users, products with their centres), so the item rows are shuffled
    only twice, by order and by product. Product ids are unique, so the one
    product join supplies both the measures and the product attributes.
    """
    users_d = dim_users(users).select(
        "user_id", F.col("gender").alias("user_gender"), F.col("age").alias("user_age"),
        F.col("city").alias("user_city"), F.col("state").alias("user_state"),
        F.col("country").alias("user_country"),
        F.col("traffic_source").alias("user_traffic_source"), "user_created_at",
    )
    heads = orders.select(
        "order_id", "user_id", F.col("created_at").alias("order_created_at"),
        F.col("status").alias("order_status"),
    ).join(users_d, "user_id", "inner")
    products_d = (
        dim_products(products)
        .join(dim_distribution_centers(centers), "distribution_center_id", "left")
        .withColumns({"retail_price": F.col("product_retail_price"), "cost": F.col("product_cost")})
    )
    items = order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "inventory_item_id",
        F.col("created_at").alias("item_created_at"),
        F.col("shipped_at").alias("item_shipped_at"),
        F.col("delivered_at").alias("item_delivered_at"),
        F.col("returned_at").alias("item_returned_at"),
        F.col("status").alias("item_status"),
    )
    joined = resolve_status(items.join(heads, "order_id", "inner")).join(products_d, "product_id", "inner")
    return fulfillment_flags(item_measures(joined)).select(*SALES_COLUMNS)


def sales_from_model(fact: DataFrame, users: DataFrame, products: DataFrame, centers: DataFrame) -> DataFrame:
    """The wide sales table from the saved fact and dimensions: what `sales_wide` gives, without
    joining items and orders again."""
    buyers = users.select(
        "user_id", *[F.col(c).alias(f"user_{c}") for c in ("gender", "age", "city", "state", "country", "traffic_source")],
        "user_created_at",
    )
    details = products.join(centers, "distribution_center_id", "left")
    return fact.join(buyers, "user_id").join(details, "product_id").select(*SALES_COLUMNS)


def clean_sales(wide: DataFrame) -> DataFrame:
    """The analysis table: missing labels filled and the order's UTC month added."""
    return with_order_month(fill_missing_labels(wide)).select(*CLEAN_SALES_COLUMNS)


def return_flag_comparison(fact: DataFrame) -> DataFrame:
    """Status-based return flag next to the timestamp-based one, per fact row."""
    return fact.select(
        "order_item_id", "status",
        F.coalesce((F.lower("status") == "returned").cast("int"), F.lit(0)).alias(
            "status_return_flag"
        ),
        F.col("is_returned").alias("timestamp_return_flag"),
    )


def classify_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event with `user_type`: 'registered' when a user row has its user_id, else 'anonymous'.

    One scan and one left join on (is_anonymous, key). Events without a user_id
    carry the flag and the hash of the row as their key, so they never
    match a user and never pile into one shuffle partition; a hot account is
    split by adaptive skew-join handling. Repeated user rows repeat the event.
    """
    event_cols = events.columns
    anonymous = F.col("user_id").isNull()
    keyed = events.withColumns({
        "_anon": anonymous,
        "_key": F.when(anonymous, F.xxhash64(*event_cols))
        .otherwise(F.col("user_id")),
    })
    user_keys = users.select(
        F.lit(False).alias("_anon"), F.col("id").alias("_key"), F.lit(True).alias("_matched")
    )
    return keyed.join(user_keys, ["_anon", "_key"], "left").select(
        *event_cols,
        F.when(F.col("_matched"), F.lit("registered")).otherwise(F.lit("anonymous")).alias("user_type"),
    )


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make model tables queryable by name through `spark.sql`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
