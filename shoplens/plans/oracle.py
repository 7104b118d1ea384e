"""Reference SQL (DuckDB dialect) over the raw tables, one statement per job.

The tests run these next to the Spark jobs and compare results. The raw tables
are registered as views under their own names; timestamps are read as
timestamps with time zone and converted to UTC wall time where a date is taken.
"""

from __future__ import annotations

from shoplens.sources.schemas import (
    CLEAN_SALES_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_PROFILE_COLUMNS,
    RAW_SCHEMAS,
    SALES,
    SALES_COLUMNS,
    TEXT_PROFILE_COLUMNS,
)

GENDER_CASE = """CASE WHEN lower(gender) IN ('m', 'male') THEN 'Male'
            WHEN lower(gender) IN ('f', 'female') THEN 'Female'
            WHEN gender IS NULL OR trim(gender) = '' THEN 'Unknown'
            ELSE gender END"""

DIM_USERS_SQL = f"""
SELECT id AS user_id, first_name, last_name, email, age, {GENDER_CASE} AS gender, city, state,
       country, postal_code, latitude, longitude, traffic_source, created_at AS user_created_at
FROM shop_users"""

GENDER_MAPPING_SQL = f"""
SELECT gender AS raw_gender, {GENDER_CASE} AS gender, count(*) AS users
FROM shop_users GROUP BY ALL"""

DIM_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, brand AS product_brand, category AS product_category,
       department AS product_department, sku AS product_sku, cost AS product_cost,
       retail_price AS product_retail_price, distribution_center_id
FROM products"""

DIM_CENTERS_SQL = """
SELECT id AS distribution_center_id, name AS distribution_center_name, latitude AS dc_latitude,
       longitude AS dc_longitude
FROM distribution_centers"""

ORDER_ITEM_FACT_SQL = """
SELECT oi.id AS order_item_id, oi.order_id, o.user_id, oi.product_id, oi.inventory_item_id,
       o.created_at AS order_created_at, oi.created_at AS item_created_at,
       oi.shipped_at AS item_shipped_at, oi.delivered_at AS item_delivered_at,
       oi.returned_at AS item_returned_at, lower(o.status) AS order_status,
       lower(oi.status) AS item_status, coalesce(lower(oi.status), lower(o.status)) AS status,
       1 AS quantity, p.retail_price AS unit_price, p.cost AS unit_cost, p.retail_price AS revenue,
       p.cost AS cogs, CAST(p.retail_price - p.cost AS DECIMAL(18, 6)) AS gross_margin,
       CAST(oi.shipped_at IS NOT NULL AS INTEGER) AS is_shipped,
       CAST(oi.delivered_at IS NOT NULL AS INTEGER) AS is_delivered,
       CAST(oi.returned_at IS NOT NULL AS INTEGER) AS is_returned
FROM order_items oi
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN products p ON oi.product_id = p.id"""

SALES_SQL = f"""
SELECT f.order_item_id, f.order_id, f.user_id, f.product_id, f.inventory_item_id,
       f.order_created_at, f.item_created_at, f.item_shipped_at, f.item_delivered_at,
       f.item_returned_at, f.status, u.gender AS user_gender, u.age AS user_age,
       u.city AS user_city, u.state AS user_state, u.country AS user_country,
       u.traffic_source AS user_traffic_source, u.user_created_at, p.product_name, p.product_brand,
       p.product_category, p.product_department, p.product_sku, p.product_cost,
       p.product_retail_price, p.distribution_center_id, c.distribution_center_name,
       c.dc_latitude, c.dc_longitude, f.quantity, f.unit_price, f.unit_cost, f.revenue, f.cogs,
       f.gross_margin, f.is_shipped, f.is_delivered, f.is_returned
FROM ({ORDER_ITEM_FACT_SQL}) f
JOIN ({DIM_USERS_SQL}) u ON f.user_id = u.user_id
JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id
LEFT JOIN ({DIM_CENTERS_SQL}) c ON p.distribution_center_id = c.distribution_center_id"""

CLEAN_SALES_SQL = f"""
SELECT * REPLACE (coalesce(user_city, 'Unknown') AS user_city,
                  coalesce(product_brand, 'Unbranded') AS product_brand,
                  coalesce(product_name, 'unidentified') AS product_name),
       CAST(date_trunc('month', timezone('UTC', order_created_at)) AS DATE) AS order_month
FROM ({SALES_SQL}) s"""


def _over_sales(body: str) -> str:
    return f"WITH sales AS ({CLEAN_SALES_SQL})\n{body}"


def _over_wide(body: str) -> str:
    return f"WITH wide AS ({SALES_SQL})\n{body}"


RETURN_FLAGS_SQL = f"""
SELECT order_item_id, status,
       CASE WHEN lower(status) = 'returned' THEN 1 ELSE 0 END AS status_return_flag,
       is_returned AS timestamp_return_flag
FROM ({ORDER_ITEM_FACT_SQL}) f"""

_RAW = [
    ("shop_users", "id", 14), ("shop_orders", "order_id", 9), ("order_items", "id", 11),
    ("products", "id", 9), ("inventory_items", "id", 5), ("distribution_centers", "id", 4),
    ("web_events", "id", 13),
]

TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {n} AS columns FROM {t}" for t, _, n in _RAW
)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) - count(DISTINCT {k}) AS dup_pk FROM {t}" for t, k, _ in _RAW
)

_RELATIONS = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "user_id", "shop_users", "id"),
    ("shop_orders", "user_id", "shop_users", "id"),
    ("order_items", "product_id", "products", "id"),
    ("order_items", "inventory_item_id", "inventory_items", "id"),
    ("inventory_items", "product_id", "products", "id"),
    ("products", "distribution_center_id", "distribution_centers", "id"),
    ("web_events", "user_id", "shop_users", "id"),
]

ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc} -> {p}.{pc}' AS relation, count(*) AS orphans FROM {c} ch "
    f"WHERE ch.{cc} IS NULL OR NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{cc})"
    for c, cc, p, pc in _RELATIONS
)

INVALID_ORDERS_SQL = """
SELECT count(*) AS invalid_orders FROM shop_orders
WHERE coalesce(shipped_at < created_at OR delivered_at < shipped_at OR returned_at < created_at, false)"""

PRICE_VALIDITY_SQL = """
SELECT count(*) FILTER (WHERE cost < 0) AS negative_cost,
       count(*) FILTER (WHERE retail_price < 0) AS negative_retail_price,
       count(*) FILTER (WHERE retail_price = 0) AS zero_retail_price
FROM products"""

BASE_CHECKS_SQL = f"""
SELECT 'row_count' AS "check", table_name AS subject, CAST(rows AS BIGINT) AS value FROM ({TABLE_SIZES_SQL})
UNION ALL SELECT 'duplicate_key', table_name, dup_pk FROM ({DUPLICATE_KEYS_SQL})
UNION ALL SELECT 'orphan', relation, orphans FROM ({ORPHANS_SQL})
UNION ALL SELECT 'invalid_order_timestamps', 'shop_orders', invalid_orders FROM ({INVALID_ORDERS_SQL})
UNION ALL SELECT 'negative_cost', 'products', negative_cost FROM ({PRICE_VALIDITY_SQL})
UNION ALL SELECT 'negative_retail_price', 'products', negative_retail_price FROM ({PRICE_VALIDITY_SQL})
UNION ALL SELECT 'zero_retail_price', 'products', zero_retail_price FROM ({PRICE_VALIDITY_SQL})"""

GRAIN_SQL = f"""
SELECT (SELECT count(*) FROM ({ORDER_ITEM_FACT_SQL})) AS n_fact,
       (SELECT count(*) FROM ({SALES_SQL})) AS n_sales_view"""

DUPLICATE_ROW_COUNT_SQL = _over_wide("\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - "
     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows" for t, _, _ in _RAW]
    + ["SELECT 'sales' AS table_name, (SELECT count(*) FROM wide) - "
       "(SELECT count(*) FROM (SELECT DISTINCT * FROM wide)) AS duplicate_rows"]
))

DUPLICATE_ROWS_SQL = _over_wide("SELECT * FROM wide EXCEPT ALL SELECT DISTINCT * FROM wide")

MISSING_VALUES_SQL = _over_wide(
    "SELECT column_name, missing, "
    "CASE WHEN total > 0 THEN missing / total ELSE 0.0 END AS missing_share, "
    "CASE WHEN total > 0 THEN 100.0 * missing / total ELSE 0.0 END AS missing_pct FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS total FROM wide"
        for c in SALES_COLUMNS
    )
    + ")\nORDER BY missing DESC, column_name"
)

_TYPE_NAMES = {f.name: f.dataType.simpleString() for f in SALES.fields}
_TYPE_NAMES["order_month"] = "date"


def _kind(type_name: str) -> str:
    if type_name == "string":
        return "text"
    if type_name in ("int", "bigint", "double") or type_name.startswith("decimal"):
        return "numeric"
    return "other"


COLUMN_OVERVIEW_SQL = _over_sales("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_TYPE_NAMES[c]}' AS data_type, '{_kind(_TYPE_NAMES[c])}' AS kind, "
    f"count({c}) AS non_null, count(*) AS rows FROM sales"
    for c in CLEAN_SALES_COLUMNS
))

FLAG_RATES_SQL = _over_sales("""
SELECT count(*) AS rows, avg(is_shipped) AS shipped_rate, avg(is_delivered) AS delivered_rate,
       avg(is_returned) AS returned_rate FROM sales""")

FLAG_COMBINATIONS_SQL = _over_sales("""
SELECT is_shipped, is_delivered, is_returned, count(*) AS items FROM sales GROUP BY ALL
ORDER BY items DESC, is_shipped NULLS FIRST, is_delivered NULLS FIRST, is_returned NULLS FIRST LIMIT 5""")

PREVIEW_SQL = _over_sales("SELECT * FROM sales ORDER BY order_item_id LIMIT 5")

REVENUE_TOTALS_SQL = _over_wide(
    "SELECT sum(revenue) AS total_revenue, sum(gross_margin) AS total_gross_margin FROM wide")

STATUS_DISTRIBUTION_SQL = _over_wide(
    "SELECT status, count(*) AS items FROM wide GROUP BY status ORDER BY items DESC, status NULLS FIRST")

_MONTHLY_BODY = """
monthly AS (
  SELECT order_month, CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders,
         count(DISTINCT user_id) AS users
  FROM sales WHERE order_month IS NOT NULL GROUP BY order_month),
report AS (
  SELECT order_month, revenue, orders, users,
         CASE WHEN count(*) OVER w3 = 3 THEN avg(revenue) OVER w3 END AS revenue_ma3,
         100.0 * (revenue / nullif(lag(revenue) OVER (ORDER BY order_month), 0) - 1) AS mom_growth_pct
  FROM monthly
  WINDOW w3 AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))"""


def _over_monthly(body: str, more: str = "") -> str:
    extra = f",{more}" if more else ""
    return f"WITH sales AS ({CLEAN_SALES_SQL}),{_MONTHLY_BODY}{extra}\n{body}"


MONTHLY_REVENUE_SQL = _over_monthly("SELECT * FROM report ORDER BY order_month")

MOM_GROWTH_SQL = _over_monthly(
    "SELECT order_month, mom_growth_pct FROM report WHERE mom_growth_pct IS NOT NULL ORDER BY order_month")

PEAK_LOW_SQL = _over_monthly("""
SELECT * FROM (
  SELECT 'peak' AS kind, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, order_month) AS INTEGER) AS rank,
         order_month, revenue FROM report)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'low' AS kind, CAST(row_number() OVER (ORDER BY revenue NULLS LAST, order_month) AS INTEGER) AS rank,
         order_month, revenue FROM report)
WHERE rank <= 5""")

CATEGORY_MONTH_SQL = _over_sales("""
SELECT order_month, product_category, CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS items,
       count(DISTINCT order_id) AS orders
FROM sales GROUP BY ALL""")

COUNTRY_MONTH_SQL = _over_sales("""
SELECT order_month, user_country, CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS users
FROM sales GROUP BY ALL""")

TRAFFIC_SOURCE_SQL = _over_sales("""
SELECT user_traffic_source, CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users
FROM sales GROUP BY ALL""")

CENTER_REVENUE_SQL = _over_sales("""
SELECT distribution_center_id, max(distribution_center_name) AS distribution_center_name,
       sum(revenue) AS revenue, sum(gross_margin) AS gross_margin, count(*) AS items
FROM sales GROUP BY distribution_center_id""")

CATEGORY_MARGIN_SQL = _over_sales("""
SELECT product_category, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_margin) AS gross_margin,
       100.0 * CAST(sum(gross_margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_pct
FROM sales GROUP BY product_category""")

CATEGORY_MARGIN_TREND_SQL = _over_sales("""
SELECT order_month, product_category, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_margin) AS gross_margin,
       100.0 * CAST(sum(gross_margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_pct
FROM sales GROUP BY order_month, product_category""")

SIGNUP_TO_PURCHASE_SQL = """
WITH u AS (SELECT DISTINCT id, traffic_source, created_at FROM shop_users),
o AS (SELECT user_id, min(created_at) AS first_order FROM shop_orders GROUP BY user_id)
SELECT traffic_source, count(*) AS users,
       count(*) FILTER (first_order >= created_at AND first_order <= created_at + INTERVAL 720 HOUR) AS buyers_30d,
       count(*) FILTER (first_order >= created_at AND first_order <= created_at + INTERVAL 720 HOUR) / count(*) AS share_30d
FROM u LEFT JOIN o ON u.id = o.user_id GROUP BY traffic_source"""

TOP_CATEGORIES_SQL = _over_wide("""
SELECT product_category, sum(revenue) AS total_revenue FROM wide GROUP BY product_category
ORDER BY total_revenue DESC NULLS FIRST, product_category LIMIT 10""")

_ITEM_DETAILS = ("order_item_id, product_name, product_category, product_brand, unit_price, unit_cost, "
                 "gross_margin, status")

TOP_PRICED_SQL = _over_sales(
    f"SELECT {_ITEM_DETAILS} FROM sales ORDER BY unit_price DESC NULLS LAST, order_item_id LIMIT 20")

TOP_MARGIN_SQL = _over_sales(
    f"SELECT {_ITEM_DETAILS} FROM sales ORDER BY gross_margin DESC NULLS LAST, order_item_id LIMIT 20")

_TOP_BRANDS = """
top_brands AS (
  SELECT product_brand, count(order_item_id) AS items FROM sales WHERE product_brand IS NOT NULL
  GROUP BY product_brand ORDER BY items DESC, product_brand LIMIT 10)"""

TOP_BRANDS_SQL = _over_sales(f"SELECT * FROM (WITH {_TOP_BRANDS} SELECT * FROM top_brands)")

TOP_BRAND_ITEMS_SQL = _over_sales(
    f"SELECT * FROM (WITH {_TOP_BRANDS} SELECT s.* FROM sales s "
    "WHERE s.product_brand IN (SELECT product_brand FROM top_brands))")

UNSOLD_STOCK_SQL = """
SELECT p.distribution_center_id, count(*) AS units, sum(i.cost) AS stock_cost
FROM inventory_items i LEFT JOIN products p ON i.product_id = p.id
WHERE i.sold_at IS NULL GROUP BY p.distribution_center_id"""

OVERALL_RETURN_SQL = _over_sales("""
SELECT count(*) AS total_items, coalesce(sum(is_returned), 0) AS returned_items,
       100.0 * sum(is_returned) / nullif(count(*), 0) AS return_rate_pct FROM sales""")

RETURNS_BY_MONTH_SQL = _over_sales("""
SELECT order_month, avg(is_returned) AS return_rate, sum(is_returned) AS returned_items,
       count(*) AS total_items, 100 * avg(is_returned) AS return_rate_pct
FROM sales WHERE order_month IS NOT NULL GROUP BY order_month ORDER BY order_month""")

RETURNS_BY_CATEGORY_SQL = _over_sales("""
SELECT product_category, avg(is_returned) AS return_rate, count(*) AS total_items,
       100 * avg(is_returned) AS return_rate_pct
FROM sales WHERE product_category IS NOT NULL GROUP BY product_category HAVING count(*) >= 200
ORDER BY return_rate DESC, product_category""")

RETURNS_BY_BRAND_SQL = _over_sales(f"""
SELECT * FROM (WITH {_TOP_BRANDS}
SELECT product_brand, avg(is_returned) AS return_rate, count(order_item_id) AS total_items,
       CAST(sum(revenue) AS DOUBLE) AS revenue, 100 * avg(is_returned) AS return_rate_pct
FROM sales WHERE product_brand IN (SELECT product_brand FROM top_brands)
GROUP BY product_brand ORDER BY return_rate DESC, product_brand)""")

RETURNS_BY_DEPARTMENT_SQL = _over_sales("""
SELECT product_department, count(*) AS total_items, sum(is_returned) AS returned_items,
       avg(is_returned) AS return_rate, 100 * avg(is_returned) AS return_rate_pct
FROM sales GROUP BY product_department""")

_RFM = """
rfm AS (
  SELECT user_id,
         CAST(floor((epoch_us((SELECT max(order_created_at) FROM sales)) + 86400000000
                     - epoch_us(max(order_created_at))) / 86400000000) AS BIGINT) AS recency,
         count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary,
         coalesce(sum(is_returned), 0) AS return_items, count(*) AS total_items,
         coalesce(sum(is_returned), 0) / count(*) AS return_rate
  FROM sales GROUP BY user_id),
ranks AS (
  SELECT user_id, frequency, row_number() OVER (ORDER BY frequency, user_id) AS frequency_rank,
         monetary,
         CASE WHEN monetary IS NOT NULL
              THEN row_number() OVER (ORDER BY monetary NULLS LAST, user_id) END AS monetary_rank
  FROM rfm),
edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(recency AS DOUBLE), 0.5) AS q2,
         quantile_cont(CAST(recency AS DOUBLE), 0.75) AS q3,
         (SELECT count(frequency_rank) FROM ranks) AS n_f, (SELECT count(monetary_rank) FROM ranks) AS n_m
  FROM rfm),
scored AS (
  SELECT r.*,
         CAST(coalesce(4 - CAST(r.recency > e.q1 AS INT) - CAST(r.recency > e.q2 AS INT)
                         - CAST(r.recency > e.q3 AS INT), 1) AS INTEGER) AS "R",
         CAST(CASE WHEN e.n_f > 1 AND k.frequency_rank IS NOT NULL
                   THEN greatest(1, (4 * (k.frequency_rank - 1) + e.n_f - 2) // (e.n_f - 1)) ELSE 1 END AS INTEGER) AS "F",
         CAST(CASE WHEN e.n_m > 1 AND k.monetary_rank IS NOT NULL
                   THEN greatest(1, (4 * (k.monetary_rank - 1) + e.n_m - 2) // (e.n_m - 1)) ELSE 1 END AS INTEGER) AS "M"
  FROM rfm r JOIN ranks k USING (user_id) CROSS JOIN edges e),
final AS (
  SELECT *, "R" + "F" + "M" AS "RFM_Score",
         CASE WHEN "R" + "F" + "M" >= 10 THEN 'High Value' WHEN "R" + "F" + "M" >= 7 THEN 'Mid Value'
              ELSE 'Low Value' END AS segment
  FROM scored),
codes AS (
  SELECT CAST("R" AS VARCHAR) || CAST("F" AS VARCHAR) || CAST("M" AS VARCHAR) AS rfm_code,
         count(*) AS customers, CAST(sum(monetary) AS DOUBLE) AS total_revenue,
         avg(return_rate) AS avg_return_rate, avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
  FROM final GROUP BY 1)"""


def _over_rfm(body: str) -> str:
    return f"WITH sales AS ({CLEAN_SALES_SQL}),{_RFM}\n{body}"


RFM_MEASURES_SQL = _over_rfm("SELECT * FROM rfm")

VALUE_RANK_SQL = _over_rfm("SELECT * FROM ranks")

RFM_SCORES_SQL = _over_rfm("""
SELECT user_id, recency, frequency, monetary, return_items, total_items, return_rate, "R", "F", "M",
       "RFM_Score", segment FROM final""")

SEGMENTS_SQL = _over_rfm("""
SELECT segment, count(*) AS customers, CAST(avg(monetary) AS DOUBLE) AS avg_revenue_per_user,
       CAST(sum(monetary) AS DOUBLE) AS total_revenue, avg(return_rate) AS avg_return_rate,
       avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
FROM final GROUP BY segment ORDER BY total_revenue DESC NULLS LAST, segment""")

RFM_CODES_SQL = _over_rfm("SELECT * FROM codes ORDER BY total_revenue DESC NULLS LAST, rfm_code")

def _repair(col: str, table: str) -> str:
    """Percent repair of `col` over all rows of `table` as a SQL expression; `col` may carry
    a table alias, the share is computed on the bare column of `table`."""
    bare = col.split(".")[-1]
    share = (f"(SELECT count(*) FILTER (WHERE {bare} BETWEEN 0 AND 1) / nullif(count(*), 0) "
             f"FROM {table})")
    scaled = f"(CASE WHEN coalesce({share} > 0.7, false) THEN {col} * 100.0 ELSE {col} END)"
    return f"(CASE WHEN {scaled} BETWEEN 0 AND 100 THEN {scaled} END)"


TOP_RFM_CODES_SQL = _over_rfm(f"""
SELECT rfm_code, customers, total_revenue, {_repair('avg_return_rate', 'codes')} AS avg_return_rate_pct
FROM codes ORDER BY total_revenue DESC NULLS LAST, rfm_code LIMIT 15""")

COHORT_SQL = _over_sales("""
SELECT * FROM (
WITH active AS (SELECT DISTINCT user_id, order_month FROM sales WHERE order_month IS NOT NULL),
firsts AS (SELECT user_id, min(order_month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.order_month) AS INTEGER) AS months_since,
       count(*) AS active_users, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN firsts f USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size)""")


def _numeric_summary_sql() -> str:
    parts = []
    for c in NUMERIC_PROFILE_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM sales"
        )
    return _over_sales("\nUNION ALL\n".join(parts))


NUMERIC_SUMMARY_SQL = _numeric_summary_sql()

_TEXT_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM sales WHERE {c} IS NOT NULL" for c in TEXT_PROFILE_COLUMNS
)

VALUE_FREQUENCIES_SQL = _over_sales(
    f"SELECT column_name, value, count(*) AS count FROM ({_TEXT_LONG}) GROUP BY column_name, value")

TOP_TEXT_VALUES_SQL = _over_sales(f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT column_name, value, count,
         row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS rank
  FROM (SELECT column_name, value, count(*) AS count FROM ({_TEXT_LONG}) GROUP BY column_name, value))
WHERE rank <= 10""")

CATEGORICAL_SUMMARY_SQL = _over_sales("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count({c}) FROM sales) AS count, "
    f"(SELECT count(DISTINCT {c}) FROM sales) AS unique, t.value AS top, t.freq FROM "
    f"(SELECT 1) d LEFT JOIN (SELECT {c} AS value, count(*) AS freq FROM sales WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY freq DESC, value COLLATE \"C\" LIMIT 1) t ON true"
    for c in TEXT_PROFILE_COLUMNS
))

_MONEY_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM sales WHERE {c} IS NOT NULL"
    for c in MONEY_COLUMNS
)

MONEY_QUANTILES_SQL = _over_sales(f"""
SELECT column_name, min(value) AS min, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM ({_MONEY_LONG}) GROUP BY column_name""")

IQR_OUTLIERS_SQL = _over_sales(f"""
SELECT * FROM (
WITH v AS ({_MONEY_LONG}),
q AS (SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT f.column_name, f.n, f.q1, f.q3, f.iqr, f.lower_bound, f.upper_bound,
       count(*) FILTER (WHERE v.value < f.lower_bound) AS n_outlier_low,
       count(*) FILTER (WHERE v.value > f.upper_bound) AS n_outlier_high,
       100.0 * (count(*) FILTER (WHERE v.value < f.lower_bound) + count(*) FILTER (WHERE v.value > f.upper_bound))
             / f.n AS pct_outlier_total
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, f.n, f.q1, f.q3, f.iqr, f.lower_bound, f.upper_bound)""")

BOX_STATS_SQL = _over_sales(f"""
SELECT * FROM (
WITH v AS ({_MONEY_LONG}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3, min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
FROM f JOIN v USING (column_name) GROUP BY f.column_name, f.q1, f.median, f.q3)""")


def _histogram_sql(long_sql: str, bins: int) -> str:
    return _over_sales(f"""
SELECT * FROM (
WITH v AS ({long_sql}),
r AS (SELECT column_name, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY column_name),
s AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT *, (hi - lo) / {bins} AS width FROM s),
c AS (SELECT v.column_name, least({bins}, CAST(floor((v.value - w.lo) / w.width) AS BIGINT) + 1) AS bin,
             count(*) AS count FROM v JOIN w USING (column_name) GROUP BY ALL),
g AS (SELECT column_name, lo, width, unnest(range(1, {bins} + 1)) AS bin FROM w)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.width AS bin_start,
       g.lo + g.bin * g.width AS bin_end, coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin))""")


MONEY_HISTOGRAM_SQL = _histogram_sql(_MONEY_LONG, 50)

LOG_MONEY_HISTOGRAM_SQL = _histogram_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, ln(1 + CAST({c} AS DOUBLE)) AS value FROM sales "
        f"WHERE {c} IS NOT NULL AND CAST({c} AS DOUBLE) > -1"
        for c in MONEY_COLUMNS
    ),
    50,
)

DENSITY_SQL = _over_sales(f"""
SELECT * FROM (
WITH v AS ({_MONEY_LONG}),
st AS (SELECT column_name, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
       FROM v GROUP BY column_name HAVING stddev_samp(value) > 0),
g AS (SELECT column_name, n, s * pow(n, -0.2) AS h, unnest(range(1, 201)) AS point, lo, hi FROM st),
x AS (SELECT *, CASE WHEN point = 200 THEN hi ELSE lo + (point - 1) * ((hi - lo) / 199) END AS x FROM g)
SELECT x.column_name, CAST(x.point AS INTEGER) AS point, x.x,
       sum(exp(-0.5 * ((x.x - v.value) / x.h) * ((x.x - v.value) / x.h))) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN v USING (column_name) GROUP BY x.column_name, x.point, x.x, x.n, x.h)""")

_EVENTS_CLASSIFIED = """
SELECT e.*, CASE WHEN u.id IS NULL THEN 'anonymous' ELSE 'registered' END AS user_type
FROM web_events e LEFT JOIN (SELECT id FROM shop_users) u ON e.user_id = u.id"""

EVENT_CLASSIFICATION_SQL = _EVENTS_CLASSIFIED

EVENT_TYPE_COUNTS_SQL = (
    f"SELECT user_type, event_type, count(*) AS events FROM ({_EVENTS_CLASSIFIED}) GROUP BY ALL"
)

ANONYMOUS_SHARE_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS event_month, count(*) AS events,
       count(*) FILTER (WHERE user_type = 'anonymous') AS anonymous_events,
       count(*) FILTER (WHERE user_type = 'anonymous') / count(*) AS anonymous_share
FROM ({_EVENTS_CLASSIFIED}) GROUP BY 1 ORDER BY 1"""

SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id, count(DISTINCT id) AS events, min(created_at) AS first_at,
       max(created_at) AS last_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1000000.0 AS duration_seconds,
       coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
FROM web_events GROUP BY session_id"""

SESSION_FUNNEL_SQL = """
SELECT traffic_source, count(*) AS sessions, count(*) FILTER (WHERE p) AS product_sessions,
       count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE b) AS purchase_sessions
FROM (
  SELECT session_id, arg_min_null(traffic_source, struct_pack(s := sequence_number, i := id)) AS traffic_source,
         coalesce(bool_or(event_type = 'product'), false) AS p, coalesce(bool_or(event_type = 'cart'), false) AS c,
         coalesce(bool_or(event_type = 'purchase'), false) AS b
  FROM (SELECT DISTINCT * FROM web_events) GROUP BY session_id)
GROUP BY traffic_source"""

TOP_EVENT_USERS_SQL = """
SELECT user_id, count(DISTINCT id) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT ip_address) AS ips,
       count(DISTINCT id) / (SELECT count(DISTINCT id) FROM web_events) AS share
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY events DESC, user_id LIMIT 20"""

EVENTS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS event_date, count(DISTINCT id) AS events,
       count(DISTINCT id) FILTER (WHERE user_id IS NULL) AS anonymous_events,
       count(DISTINCT session_id) AS sessions
FROM web_events GROUP BY 1"""

STREAMING_REVENUE_SQL = _over_monthly("SELECT order_month, revenue, orders, users FROM monthly")

_RETURNS_MONTHLY = """
rates AS (
  SELECT order_month, avg(is_returned) AS return_rate, 100 * avg(is_returned) AS return_rate_pct
  FROM sales WHERE order_month IS NOT NULL GROUP BY order_month)"""

PERCENT_REPAIR_SQL = _over_monthly(f"""
SELECT r.order_month, {_repair('r.mom_growth_pct', 'report')} AS mom_growth_pct_repaired,
       {_repair('t.return_rate', 'rates')} AS return_rate_pct_repaired
FROM report r LEFT JOIN rates t USING (order_month) ORDER BY r.order_month""", _RETURNS_MONTHLY)

DATE_FILTER_SQL = MONTHLY_REVENUE_SQL

DATE_BOUNDS_SQL = _over_monthly("SELECT min(order_month) AS first_month, max(order_month) AS last_month FROM report")

KPIS_SQL = _over_monthly(f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue, avg(revenue) AS avg_monthly_revenue,
       avg({_repair('mom_growth_pct', 'report')}) AS avg_mom_growth,
       avg(mom_growth_pct) AS avg_mom_growth_unclipped,
       (SELECT avg({_repair('return_rate_pct', 'rates')}) FROM rates) AS avg_return_rate_pct
FROM report""", _RETURNS_MONTHLY)

LEAD_TIMES_SQL = _over_sales("""
SELECT order_month, count(*) AS items, sum(is_shipped) AS shipped_items, sum(is_delivered) AS delivered_items,
       quantile_cont(h_ship, 0.5) AS median_hours_to_ship, quantile_cont(h_ship, 0.9) AS p90_hours_to_ship,
       quantile_cont(h_deliver, 0.5) AS median_hours_to_deliver,
       quantile_cont(h_deliver, 0.9) AS p90_hours_to_deliver,
       count(*) FILTER (WHERE h_ship < 0 OR h_deliver < 0) AS backward_items
FROM (SELECT *, (epoch_us(item_shipped_at) - epoch_us(order_created_at)) / 3600000000.0 AS h_ship,
             (epoch_us(item_delivered_at) - epoch_us(item_shipped_at)) / 3600000000.0 AS h_deliver
      FROM sales WHERE order_month IS NOT NULL)
GROUP BY order_month ORDER BY order_month""")

def _describe_sql(col: str, label: str, table: str) -> str:
    return (f"SELECT '{label}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
            f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
            f"FROM (SELECT {_repair(col, table)} AS v FROM {table})")


SERIES_SUMMARY_SQL = _over_monthly(
    _describe_sql("return_rate_pct", "return_rate_pct", "rates") + "\nUNION ALL\n"
    + _describe_sql("mom_growth_pct", "mom_growth_pct", "report"),
    _RETURNS_MONTHLY,
)

REPEAT_PURCHASE_SQL = _over_sales("""
SELECT * FROM (
WITH orders AS (SELECT user_id, order_id, min(order_created_at) AS t FROM sales GROUP BY user_id, order_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_us(t), order_id) AS k FROM orders),
users AS (
  SELECT f.user_id, CAST(date_trunc('month', timezone('UTC', f.t)) AS DATE) AS cohort_month,
         epoch_us(s.t) - epoch_us(f.t) AS gap
  FROM ranked f LEFT JOIN ranked s ON s.user_id = f.user_id AND s.k = 2 WHERE f.k = 1)
SELECT cohort_month, count(*) AS buyers,
       count(*) FILTER (WHERE gap <= 30 * 86400000000) AS repeat_30d,
       count(*) FILTER (WHERE gap <= 60 * 86400000000) AS repeat_60d,
       count(*) FILTER (WHERE gap <= 90 * 86400000000) AS repeat_90d,
       count(*) FILTER (WHERE gap <= 90 * 86400000000) / count(*) AS repeat_rate_90d
FROM users GROUP BY cohort_month ORDER BY cohort_month)""")

PRICE_BAND_SQL = _over_sales("""
SELECT * FROM (
WITH priced AS (SELECT product_category, CAST(unit_price AS DOUBLE) AS p, is_returned FROM sales
                WHERE unit_price IS NOT NULL AND product_category IS NOT NULL),
edges AS (SELECT product_category, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS q2,
                 quantile_cont(p, 0.75) AS q3 FROM priced GROUP BY product_category)
SELECT product_category,
       CAST(1 + CAST(p > q1 AS INT) + CAST(p > q2 AS INT) + CAST(p > q3 AS INT) AS INTEGER) AS price_band,
       min(p) AS min_price, max(p) AS max_price, count(*) AS total_items, sum(is_returned) AS returned_items,
       avg(is_returned) AS return_rate
FROM priced JOIN edges USING (product_category) GROUP BY 1, 2 ORDER BY 1, 2)""")

SESSION_CONVERSION_SQL = f"""
SELECT CAST(timezone('UTC', first_at) AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE has_purchase) AS purchase_sessions,
       count(*) FILTER (WHERE has_purchase) / count(*) AS conversion_rate
FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1 ORDER BY 1"""

INVENTORY_AGE_SQL = """
SELECT p.distribution_center_id,
       CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 90 THEN '31-90'
            WHEN age BETWEEN 91 AND 180 THEN '91-180' WHEN age BETWEEN 181 AND 365 THEN '181-365'
            WHEN age >= 366 THEN '366+' ELSE 'negative' END AS age_bucket,
       count(*) AS units, sum(i.cost) AS stock_cost
FROM (SELECT *, CAST(floor(((SELECT greatest(max(epoch_us(created_at)), max(epoch_us(sold_at))) FROM inventory_items)
                            - epoch_us(created_at)) / 86400000000) AS BIGINT) AS age
      FROM inventory_items WHERE sold_at IS NULL) i
LEFT JOIN products p ON i.product_id = p.id
GROUP BY 1, 2"""

SEGMENT_COUNTRY_SQL = _over_rfm("""
SELECT f.segment, c.user_country, count(*) AS customers, CAST(sum(f.monetary) AS DOUBLE) AS total_revenue,
       avg(f.return_rate) AS avg_return_rate
FROM final f LEFT JOIN (SELECT user_id, max(user_country) AS user_country FROM sales GROUP BY user_id) c
     USING (user_id)
GROUP BY 1, 2""")

BRAND_MARGIN_SQL = _over_sales("""
SELECT *, row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, product_brand NULLS LAST) AS margin_rank
FROM (SELECT product_brand, count(*) AS items, sum(revenue) AS revenue, sum(cogs) AS cogs,
             sum(gross_margin) AS gross_margin,
             100.0 * CAST(sum(gross_margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_pct
      FROM sales GROUP BY product_brand)""")

def _top_rates(kind: str, key: str, source: str) -> str:
    return (f"SELECT * FROM (SELECT '{kind}' AS group_kind, CAST(row_number() OVER "
            f"(ORDER BY return_rate_pct DESC, {key}) AS INTEGER) AS rank, {key} AS group_value, return_rate_pct "
            f"FROM ({source}) WHERE return_rate_pct IS NOT NULL) WHERE rank <= 10")


TOP_RETURN_GROUPS_SQL = (
    _top_rates("category", "product_category", RETURNS_BY_CATEGORY_SQL) + "\nUNION ALL\n"
    + _top_rates("brand", "product_brand", RETURNS_BY_BRAND_SQL)
)

CHART_SERIES_SQL = f"""
SELECT 'revenue' AS series, strftime(order_month, '%Y-%m-%d') AS x, revenue AS y FROM ({MONTHLY_REVENUE_SQL})
UNION ALL
SELECT 'mom_growth_pct', strftime(order_month, '%Y-%m-%d'), mom_growth_pct FROM ({MONTHLY_REVENUE_SQL})
UNION ALL
SELECT 'return_rate_pct', strftime(order_month, '%Y-%m-%d'), return_rate_pct_repaired FROM ({PERCENT_REPAIR_SQL})
UNION ALL
SELECT 'segment_revenue', segment, total_revenue FROM ({SEGMENTS_SQL})
UNION ALL
SELECT 'segment_return_pct', segment, 100 * avg_return_rate FROM ({SEGMENTS_SQL})
ORDER BY series, x"""

ORDER_SIZE_SQL = _over_sales("""
SELECT order_month, order_items, count(*) AS orders, CAST(sum(r) AS DOUBLE) AS revenue
FROM (SELECT order_month, order_id, count(*) AS order_items, sum(revenue) AS r FROM sales
      WHERE order_month IS NOT NULL GROUP BY order_month, order_id)
GROUP BY order_month, order_items ORDER BY order_month, order_items""")

_CUBE = ["order_month", "product_category", "user_country", "user_traffic_source"]
_CUBE_LEVEL = "concat_ws(',', " + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE) + ")"
SALES_CUBE_SQL = _over_sales(f"""
SELECT {_CUBE_LEVEL} AS level, {", ".join(_CUBE)}, sum(revenue) AS revenue, sum(gross_margin) AS gross_margin,
       count(*) AS items, sum(is_returned) AS returned_items, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS customers
FROM sales GROUP BY CUBE ({", ".join(_CUBE)})""")

ORDER_ATTRIBUTION_SQL = _over_sales("""
, orders AS (
  SELECT order_id, min(user_id) AS user_id, min(order_created_at) AS ordered_at, sum(revenue) AS revenue
  FROM sales GROUP BY order_id),
credited AS (
  SELECT o.order_id, arg_max(e, (e.created_at, e.id)) AS visit
  FROM orders o JOIN web_events e ON e.user_id = o.user_id AND e.created_at <= o.ordered_at GROUP BY o.order_id)
SELECT order_id, user_id, revenue, visit.session_id AS session_id, visit.created_at AS visited_at,
       visit.traffic_source AS traffic_source
FROM orders LEFT JOIN credited USING (order_id)""")

PAGE_CONVERSION_SQL = _over_sales("""
, views AS (
  SELECT split_part(uri, '?', 1) AS page, count(DISTINCT id) AS views, count(DISTINCT session_id) AS sessions
  FROM web_events GROUP BY page),
sold AS (SELECT product_id, count(*) AS items, sum(revenue) AS revenue FROM sales GROUP BY product_id)
SELECT p.id AS product_id, coalesce(views, 0) AS views, coalesce(sessions, 0) AS sessions,
       coalesce(items, 0) AS items, coalesce(revenue, 0) AS revenue, coalesce(items, 0) / nullif(coalesce(sessions, 0), 0) AS items_per_session
FROM products p LEFT JOIN views v ON v.page = '/product/' || p.id LEFT JOIN sold s ON s.product_id = p.id""")

STOCK_LEDGER_SQL = """
WITH moves AS (
  SELECT product_id, date_trunc('month', timezone('UTC', created_at)) AS month, 1 AS received, 0 AS sold, cost FROM inventory_items
  UNION ALL
  SELECT product_id, date_trunc('month', timezone('UTC', sold_at)), 0, 1, -cost FROM inventory_items WHERE sold_at IS NOT NULL),
monthly AS (
  SELECT product_id, CAST(month AS DATE) AS month, sum(received) AS received, sum(sold) AS sold, sum(cost) AS cost
  FROM moves GROUP BY ALL)
SELECT product_id, month, received, sold, sum(received - sold) OVER w AS closing_units, sum(cost) OVER w AS closing_cost
FROM monthly WINDOW w AS (PARTITION BY product_id ORDER BY month)"""


def _profile_sql() -> str:
    """One SELECT per column of the raw tables, by the column's declared type."""
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            c, kind = field.name, _kind(field.dataType.simpleString())
            top = f"(SELECT {{}} FROM (SELECT {c} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1))"
            text = [top.format("v"), top.format("n")] if kind == "text" else ["CAST(NULL AS VARCHAR)", "CAST(NULL AS BIGINT)"]
            v = f"CAST({c} AS DOUBLE)"
            numeric = [f"avg({v})", f"stddev_samp({v})", f"min({v})"] + [f"quantile_cont({v}, {q})" for q in (0.25, 0.5, 0.75)] + [f"max({v})"]
            numeric = numeric if kind == "numeric" else ["CAST(NULL AS DOUBLE)"] * 7
            times = [f"min({c})", f"max({c})"] if kind == "other" else ["CAST(NULL AS TIMESTAMPTZ)"] * 2
            names = ["top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max", "first_at", "last_at"]
            figures = ", ".join(f'{x} AS "{n}"' for x, n in zip([*text, *numeric, *times], names))
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS kind, count(*) AS rows, "
                f'count({c}) AS count, count(DISTINCT {c}) AS "unique", {figures} FROM {table}'
            )
    return "\nUNION ALL\n".join(parts)


RAW_PROFILE_SQL = _profile_sql()

VISIT_REVENUE_SQL = _over_sales("""
, clicks AS (SELECT DISTINCT * FROM tracked_clicks),
owners AS (SELECT order_id, arg_min(visit_id, (created_at, id)) AS visit_id FROM clicks WHERE order_id IS NOT NULL GROUP BY order_id),
earned AS (SELECT w.visit_id, count(DISTINCT s.order_id) AS orders, sum(s.revenue) AS revenue
           FROM owners w JOIN sales s ON w.order_id = s.order_id GROUP BY w.visit_id),
entries AS (SELECT visit_id, traffic_source FROM clicks
            QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY sequence_number, id) = 1)
SELECT e.visit_id, e.traffic_source AS entry_source, coalesce(w.orders, 0) AS orders, coalesce(w.revenue, 0) AS revenue
FROM entries e LEFT JOIN earned w ON e.visit_id = w.visit_id""")

BOUGHT_TOGETHER_SQL = _over_sales("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM sales),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together, any_value(x.n) AS product_orders,
       any_value(y.n) AS other_product_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM sales)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON a.product_id = x.product_id JOIN sizes y ON b.product_id = y.product_id
GROUP BY a.product_id, b.product_id""")

MONTH_END_SQL = _over_sales("""
, dated AS (SELECT *, CAST(date_trunc('month', timezone('UTC', item_returned_at)) AS DATE) AS returned_month FROM sales),
runs AS (SELECT CAST(unnest(generate_series(min(order_month), greatest(max(order_month), max(returned_month)), INTERVAL 1 MONTH)) AS DATE) AS run_month FROM dated)
SELECT run_month, order_month, count(*) AS items, sum(revenue) AS revenue,
       count(*) FILTER (returned_month <= run_month) AS returned_items,
       100.0 * count(*) FILTER (returned_month <= run_month) / count(*) AS return_rate_pct
FROM runs JOIN dated ON order_month <= run_month GROUP BY run_month, order_month""")

ABANDONED_CARTS_SQL = """
WITH sessions AS (
  SELECT session_id, min(user_id) AS user_id, max(created_at) FILTER (event_type = 'cart') AS left_at,
         max(created_at) FILTER (event_type = 'purchase') AS bought
  FROM web_events GROUP BY session_id),
viewed AS (
  SELECT e.session_id, list_sort(list(DISTINCT p.id)) AS ids
  FROM web_events e JOIN products p ON split_part(e.uri, '?', 1) = '/product/' || p.id GROUP BY e.session_id),
emails AS (SELECT id, nullif(lower(trim(min(email))), '') AS email FROM shop_users GROUP BY id)
SELECT s.session_id, s.user_id, m.email, s.left_at, coalesce(v.ids, []::BIGINT[]) AS viewed_products
FROM sessions s LEFT JOIN viewed v USING (session_id) LEFT JOIN emails m ON m.id = s.user_id
WHERE s.left_at IS NOT NULL AND (s.bought IS NULL OR s.bought < s.left_at)"""

REFERENCE_SQL: dict[str, str] = {
    "bi_sales_cube": SALES_CUBE_SQL,
    "order_traffic_attribution": ORDER_ATTRIBUTION_SQL,
    "product_page_conversion": PAGE_CONVERSION_SQL,
    "product_stock_ledger": STOCK_LEDGER_SQL,
    "raw_table_profile": RAW_PROFILE_SQL,
    "order_size_distribution": ORDER_SIZE_SQL,
    "top_return_rate_groups": TOP_RETURN_GROUPS_SQL,
    "dashboard_chart_series": CHART_SERIES_SQL,
    "customer_segment_by_country": SEGMENT_COUNTRY_SQL,
    "brand_margin_ranking": BRAND_MARGIN_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_SQL,
    "return_rate_by_price_band": PRICE_BAND_SQL,
    "session_conversion_by_day": SESSION_CONVERSION_SQL,
    "inventory_age_by_center": INVENTORY_AGE_SQL,
    "dashboard_series_summary": SERIES_SUMMARY_SQL,
    "fulfillment_lead_times": LEAD_TIMES_SQL,
    "dim_users": DIM_USERS_SQL,
    "gender_normalization": GENDER_MAPPING_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_distribution_centers": DIM_CENTERS_SQL,
    "order_item_fact": ORDER_ITEM_FACT_SQL,
    "build_sales_model": SALES_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "return_flags_from_status": RETURN_FLAGS_SQL,
    "raw_table_load": TABLE_SIZES_SQL,
    "duplicate_key_counts": DUPLICATE_KEYS_SQL,
    "foreign_key_orphans": ORPHANS_SQL,
    "invalid_order_timestamps": INVALID_ORDERS_SQL,
    "product_price_validity": PRICE_VALIDITY_SQL,
    "base_quality_checks": BASE_CHECKS_SQL,
    "sales_grain_reconciliation": GRAIN_SQL,
    "duplicate_row_count": DUPLICATE_ROW_COUNT_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "missing_value_profile": MISSING_VALUES_SQL,
    "column_type_overview": COLUMN_OVERVIEW_SQL,
    "fulfillment_flag_rates": FLAG_RATES_SQL,
    "flag_combinations": FLAG_COMBINATIONS_SQL,
    "table_preview": PREVIEW_SQL,
    "revenue_totals": REVENUE_TOTALS_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "revenue_by_month": MONTHLY_REVENUE_SQL,
    "mom_revenue_growth": MOM_GROWTH_SQL,
    "peak_and_low_months": PEAK_LOW_SQL,
    "revenue_by_category_month": CATEGORY_MONTH_SQL,
    "revenue_by_country_month": COUNTRY_MONTH_SQL,
    "revenue_by_traffic_source": TRAFFIC_SOURCE_SQL,
    "distribution_center_revenue": CENTER_REVENUE_SQL,
    "margin_by_category": CATEGORY_MARGIN_SQL,
    "category_margin_trend": CATEGORY_MARGIN_TREND_SQL,
    "signup_to_purchase_by_source": SIGNUP_TO_PURCHASE_SQL,
    "top_categories_by_revenue": TOP_CATEGORIES_SQL,
    "top_priced_items": TOP_PRICED_SQL,
    "top_margin_items": TOP_MARGIN_SQL,
    "top_brands_by_volume": TOP_BRANDS_SQL,
    "top_brand_items": TOP_BRAND_ITEMS_SQL,
    "unsold_stock_by_center": UNSOLD_STOCK_SQL,
    "overall_return_rate": OVERALL_RETURN_SQL,
    "return_rate_by_month": RETURNS_BY_MONTH_SQL,
    "return_rate_by_category": RETURNS_BY_CATEGORY_SQL,
    "return_rate_by_brand": RETURNS_BY_BRAND_SQL,
    "return_rate_by_department": RETURNS_BY_DEPARTMENT_SQL,
    "customer_rfm_measures": RFM_MEASURES_SQL,
    "customer_value_rank": VALUE_RANK_SQL,
    "customer_rfm_scores": RFM_SCORES_SQL,
    "segment_summary": SEGMENTS_SQL,
    "rfm_code_summary": RFM_CODES_SQL,
    "top_rfm_codes": TOP_RFM_CODES_SQL,
    "cohort_retention": COHORT_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "categorical_summary": CATEGORICAL_SUMMARY_SQL,
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "top_text_values": TOP_TEXT_VALUES_SQL,
    "money_quantiles": MONEY_QUANTILES_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "money_box_stats": BOX_STATS_SQL,
    "money_histogram": MONEY_HISTOGRAM_SQL,
    "log_money_histogram": LOG_MONEY_HISTOGRAM_SQL,
    "money_density_curve": DENSITY_SQL,
    "event_user_classification": EVENT_CLASSIFICATION_SQL,
    "streaming_event_classification": EVENT_CLASSIFICATION_SQL,
    "event_type_counts_by_user_type": EVENT_TYPE_COUNTS_SQL,
    "anonymous_event_share_by_month": ANONYMOUS_SHARE_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "session_funnel_by_source": SESSION_FUNNEL_SQL,
    "top_event_users": TOP_EVENT_USERS_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "events_per_day_stream": EVENTS_PER_DAY_SQL,
    "streaming_revenue_by_month": STREAMING_REVENUE_SQL,
    "visit_revenue": VISIT_REVENUE_SQL,
    "products_bought_together": BOUGHT_TOGETHER_SQL,
    "month_end_reports": MONTH_END_SQL,
    "percent_repair": PERCENT_REPAIR_SQL,
    "monthly_report_date_filter": DATE_FILTER_SQL,
    "report_date_bounds": DATE_BOUNDS_SQL,
    "dashboard_kpis": KPIS_SQL,
}
