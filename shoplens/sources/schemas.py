"""Declared schemas of the raw shop tables and of the modelled sales tables.

Raw tables are read against these schemas; a file whose column is missing or
has another type is rejected rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(28, 6)

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DISTRIBUTION_CENTERS = _struct(("id", _L), ("name", _S), ("latitude", _D), ("longitude", _D))

SHOP_USERS = _struct(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I),
    ("gender", _S), ("city", _S), ("state", _S), ("country", _S), ("postal_code", _S),
    ("latitude", _D), ("longitude", _D), ("traffic_source", _S), ("created_at", _TS),
)

PRODUCTS = _struct(
    ("id", _L), ("cost", MONEY), ("category", _S), ("name", _S), ("brand", _S),
    ("retail_price", MONEY), ("department", _S), ("sku", _S), ("distribution_center_id", _L),
)

SHOP_ORDERS = _struct(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("created_at", _TS),
    ("returned_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("num_of_item", _I),
)

ORDER_ITEMS = _struct(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L), ("inventory_item_id", _L),
    ("status", _S), ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS),
    ("returned_at", _TS), ("sale_price", MONEY),
)

INVENTORY_ITEMS = _struct(
    ("id", _L), ("product_id", _L), ("created_at", _TS), ("sold_at", _TS), ("cost", MONEY),
)

WEB_EVENTS = _struct(
    ("id", _L), ("user_id", _L), ("sequence_number", _I), ("session_id", _S), ("created_at", _TS),
    ("ip_address", _S), ("city", _S), ("state", _S), ("postal_code", _S), ("browser", _S),
    ("traffic_source", _S), ("uri", _S), ("event_type", _S),
)

TRACKED_CLICKS = _struct(
    ("id", _L), ("visit_id", _L), ("user_id", _L), ("sequence_number", _I), ("created_at", _TS),
    ("traffic_source", _S), ("uri", _S), ("event_type", _S), ("order_id", _L),
)

# Raw table name -> declared schema, in the order the load report lists them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "inventory_items": INVENTORY_ITEMS,
    "distribution_centers": DISTRIBUTION_CENTERS,
    "web_events": WEB_EVENTS,
}

# Every table that can be read by name: the raw ones, and clicks of a tracker that records orders.
SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, "tracked_clicks": TRACKED_CLICKS}

# Primary key of each raw table.
PRIMARY_KEYS: dict[str, str] = {
    "shop_users": "id",
    "shop_orders": "order_id",
    "order_items": "id",
    "products": "id",
    "inventory_items": "id",
    "distribution_centers": "id",
    "web_events": "id",
}

# The eight foreign keys the quality checks verify: (child, column, parent, column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "user_id", "shop_users", "id"),
    ("shop_orders", "user_id", "shop_users", "id"),
    ("order_items", "product_id", "products", "id"),
    ("order_items", "inventory_item_id", "inventory_items", "id"),
    ("inventory_items", "product_id", "products", "id"),
    ("products", "distribution_center_id", "distribution_centers", "id"),
    ("web_events", "user_id", "shop_users", "id"),
]

# The wide order-item sales table, 38 columns in order.
SALES = _struct(
    ("order_item_id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
    ("inventory_item_id", _L), ("order_created_at", _TS), ("item_created_at", _TS),
    ("item_shipped_at", _TS), ("item_delivered_at", _TS), ("item_returned_at", _TS),
    ("status", _S), ("user_gender", _S), ("user_age", _I), ("user_city", _S), ("user_state", _S),
    ("user_country", _S), ("user_traffic_source", _S), ("user_created_at", _TS),
    ("product_name", _S), ("product_brand", _S), ("product_category", _S),
    ("product_department", _S), ("product_sku", _S), ("product_cost", MONEY),
    ("product_retail_price", MONEY), ("distribution_center_id", _L),
    ("distribution_center_name", _S), ("dc_latitude", _D), ("dc_longitude", _D),
    ("quantity", _I), ("unit_price", MONEY), ("unit_cost", MONEY), ("revenue", MONEY),
    ("cogs", MONEY), ("gross_margin", MONEY), ("is_shipped", _I), ("is_delivered", _I),
    ("is_returned", _I),
)

SALES_COLUMNS = [f.name for f in SALES.fields]

# The analysis table: the wide table plus the month of the order.
CLEAN_SALES = T.StructType(SALES.fields + [T.StructField("order_month", T.DateType(), True)])

CLEAN_SALES_COLUMNS = [f.name for f in CLEAN_SALES.fields]

# Money columns that the distribution profiles describe.
MONEY_COLUMNS = ["unit_price", "revenue", "gross_margin", "unit_cost"]

# Numeric columns of the analysis table that the numeric summary describes.
NUMERIC_PROFILE_COLUMNS = [
    "user_age", "quantity", "product_cost", "product_retail_price", "unit_price", "unit_cost",
    "revenue", "cogs", "gross_margin", "dc_latitude", "dc_longitude", "is_shipped",
    "is_delivered", "is_returned",
]

# Timestamp columns of the analysis table.
TIMESTAMP_PROFILE_COLUMNS = [
    "order_created_at", "item_created_at", "item_shipped_at", "item_delivered_at",
    "item_returned_at", "user_created_at",
]

# Text columns of the analysis table.
TEXT_PROFILE_COLUMNS = [
    "status", "user_gender", "user_city", "user_state", "user_country", "user_traffic_source",
    "product_name", "product_brand", "product_category", "product_department", "product_sku",
    "distribution_center_name",
]
