"""Revenue metrics over the sales tables: totals, monthly trends, breakdowns and top lists.

Money sums stay exact decimals until a report asks for doubles. Monthly series
have one row per month, so their moving average and growth use a window over
the month rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.session import work_dir


def revenue_totals(sales: DataFrame) -> DataFrame:
    """Exact total revenue and total gross margin."""
    return sales.agg(
        F.sum("revenue").alias("total_revenue"), F.sum("gross_margin").alias("total_gross_margin")
    )


def status_distribution(sales: DataFrame) -> DataFrame:
    """Rows per resolved status (NULL a group), most first, ties by status."""
    return (
        sales.groupBy("status").agg(F.count(F.lit(1)).alias("items"))
        .orderBy(F.desc("items"), F.asc_nulls_first("status"))
    )


def monthly_revenue(sales: DataFrame, month_col: str = "order_month") -> DataFrame:
    """Per non-NULL month: revenue (double), distinct orders, distinct buyers; ascending."""
    return (
        sales.where(F.col(month_col).isNotNull())
        .groupBy(month_col)
        .agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def with_moving_average(monthly: DataFrame, col: str = "revenue", n: int = 3,
                        order_col: str = "order_month", out: str | None = None) -> DataFrame:
    """Mean of this row and the n - 1 before it; NULL until n rows are available."""
    w = Window.orderBy(order_col).rowsBetween(1 - n, 0)
    return monthly.withColumn(
        out or f"{col}_ma{n}",
        F.when(F.count(F.lit(1)).over(w) == n, F.avg(col).over(w)),
    )


def with_growth(monthly: DataFrame, col: str = "revenue", order_col: str = "order_month",
                out: str = "mom_growth_pct") -> DataFrame:
    """100 (value / previous row's value - 1); NULL on the first row or a zero/NULL base."""
    prev = F.lag(col).over(Window.orderBy(order_col))
    return monthly.withColumn(out, F.lit(100.0) * (F.try_divide(F.col(col), prev) - F.lit(1.0)))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue, orders and buyers with a 3-row moving average and MoM growth."""
    monthly = monthly_revenue(sales)
    return with_growth(with_moving_average(monthly)).select(
        "order_month", "revenue", "orders", "users", "revenue_ma3", "mom_growth_pct"
    ).orderBy("order_month")


def mom_revenue_growth(monthly_report: DataFrame) -> DataFrame:
    """Months with a growth figure, ascending."""
    return (
        monthly_report.where(F.col("mom_growth_pct").isNotNull())
        .select("order_month", "mom_growth_pct").orderBy("order_month")
    )


def peak_and_low_months(monthly_report: DataFrame, k: int = 5) -> DataFrame:
    """The k highest- and k lowest-revenue months; ties go to the earlier month."""
    peak = (
        monthly_report.orderBy(F.desc_nulls_last("revenue"), F.asc("order_month")).limit(k)
        .withColumn("kind", F.lit("peak"))
    )
    low = (
        monthly_report.orderBy(F.asc_nulls_last("revenue"), F.asc("order_month")).limit(k)
        .withColumn("kind", F.lit("low"))
    )
    w_peak = Window.partitionBy("kind").orderBy(F.desc_nulls_last("revenue"), F.asc("order_month"))
    w_low = Window.partitionBy("kind").orderBy(F.asc_nulls_last("revenue"), F.asc("order_month"))
    return peak.withColumn("rank", F.row_number().over(w_peak)).unionByName(
        low.withColumn("rank", F.row_number().over(w_low))
    ).select("kind", F.col("rank").cast("int"), "order_month", "revenue")


def revenue_by_category_month(sales: DataFrame) -> DataFrame:
    """Per (month, category): revenue, item rows and distinct orders."""
    return sales.groupBy("order_month", "product_category").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def revenue_by_country_month(sales: DataFrame) -> DataFrame:
    """Per (month, country): revenue and distinct buyers."""
    return sales.groupBy("order_month", "user_country").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("user_id").alias("users"),
    )


def revenue_by_traffic_source(sales: DataFrame) -> DataFrame:
    """Per acquisition source: revenue, distinct orders and distinct buyers."""
    return sales.groupBy("user_traffic_source").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )


def distribution_center_revenue(sales: DataFrame) -> DataFrame:
    """Per centre (NULL = no known centre): exact revenue and margin, and item rows."""
    return sales.groupBy("distribution_center_id").agg(
        F.max("distribution_center_name").alias("distribution_center_name"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_margin").alias("gross_margin"),
        F.count(F.lit(1)).alias("items"),
    )


def category_margins(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue, cost and margin, and the margin share in percent, by category and `keys`."""
    sums = sales.groupBy(*keys, "product_category").agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.sum("gross_margin").alias("gross_margin"),
    )
    return sums.withColumn("margin_pct", F.lit(100.0) * ratio(F.col("gross_margin"), F.col("revenue")))


def signup_to_purchase(users: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Per acquisition source: users, and those whose first order follows within `days` of sign-up.

    Repeated user ids count once. A user whose first order precedes the sign-up is no buyer.
    """
    first = orders.groupBy("user_id").agg(F.min("created_at").alias("first_order"))
    known = users.select("id", "traffic_source", "created_at").dropDuplicates(["id"])
    waited = F.col("first_order").between(F.col("created_at"), F.col("created_at") + F.make_dt_interval(F.lit(days)))
    return (
        known.join(first, F.col("id") == F.col("user_id"), "left").groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(waited).alias("buyers_30d"))
        .withColumn("share_30d", ratio(F.col("buyers_30d"), F.col("users")))
    )


def top_categories_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest exact revenue; a NULL total sorts first."""
    return (
        sales.groupBy("product_category").agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_category"))
        .limit(k)
    )


def brand_margins(sales: DataFrame) -> DataFrame:
    """Per brand: items, exact revenue, cost and margin, margin share in percent, and the
    brand's rank by margin share (highest first, NULL shares last, ties by brand), to spot
    low-margin brands.

    The brand table grows with the catalogue, so the rank comes from the
    distributed range numbering rather than a window over all brands.
    """
    from shoplens.operators.ranking import cumulative_weights

    sums = sales.groupBy("product_brand").agg(
        F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue"),
        F.sum("cogs").alias("cogs"), F.sum("gross_margin").alias("gross_margin"),
    ).withColumn("margin_pct", F.lit(100.0) * ratio(F.col("gross_margin"), F.col("revenue")))
    ranked = cumulative_weights(
        sums, [], [F.col("margin_pct").desc_nulls_last(), F.col("product_brand").asc_nulls_last()]
    )
    return ranked.select(
        "product_brand", "items", "revenue", "cogs", "gross_margin", "margin_pct",
        F.col("_cum_end").alias("margin_rank"),
    )


def order_size_distribution(sales: DataFrame) -> DataFrame:
    """Per order month and order size (item rows per order): orders, and their exact revenue
    as double. Orders collapse to one row each before the second aggregation."""
    orders = sales.where(F.col("order_month").isNotNull()).groupBy("order_month", "order_id").agg(
        F.count(F.lit(1)).alias("order_items"), F.sum("revenue").alias("_revenue")
    )
    return orders.groupBy("order_month", "order_items").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_revenue").cast("double").alias("revenue")
    ).orderBy("order_month", "order_items")


CUBE_DIMENSIONS = ["order_month", "product_category", "user_country", "user_traffic_source"]


def _levels(cells: DataFrame, counted: dict[str, str], without: tuple[str, ...] = (), always: tuple[str, ...] = ()) -> DataFrame:
    """Add cells up to every level that has all dimensions in `always` and none of `without`.

    `level` names the dimensions a row is split by ('' for the grand total), which tells a
    subtotal from a missing value. `counted` maps each figure to its type.
    """
    free = [d for d in CUBE_DIMENSIONS if d not in without and d not in always]
    sets = [[]]
    for dimension in free:
        sets += [[*s, dimension] for s in sets]
    dimensions = [d for d in CUBE_DIMENSIONS if d not in without]
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in dimensions])
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in counted.items()]
    sets = [[F.col(c) for c in (*always, *s)] for s in sets]
    return cells.groupingSets(sets, *dimensions).agg(level.alias("level"), *sums)


def sales_cube(sales: DataFrame) -> DataFrame:
    """Sales figures for every combination of month, category, country and source, with all subtotals.

    Only small tables of cells are multiplied by the levels. An order has one month, country and
    source, and a customer one country and source; so distinct orders and customers add up over
    these, and are counted anew only where categories or months are left out.
    """
    work_dir(sales.sparkSession)
    month, category, country, source = CUBE_DIMENSIONS
    figures = ["revenue", "gross_margin", "items", "returned_items"]
    orders = sales.groupBy(*CUBE_DIMENSIONS, "order_id", "user_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("gross_margin").alias("gross_margin"),
        F.count(F.lit(1)).alias("items"), F.sum("is_returned").alias("returned_items"),
    ).checkpoint()
    cells = orders.groupBy(*CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in figures], F.count(F.lit(1)).alias("orders"))
    money = {"revenue": "decimal(28,6)", "gross_margin": "decimal(28,6)", "items": "long", "returned_items": "long"}
    parts = [_levels(cells, money), _levels(cells, {"orders": "long"}, always=(category,))]
    count = lambda rows, name, *dims: rows.distinct().groupBy(*dims).agg(F.count(F.lit(1)).alias(name))
    whole = orders.select("order_id", month, country, source)
    parts.append(_levels(count(whole, "orders", month, country, source), {"orders": "long"}, without=(category,)))
    for kept in ([month, category], [month], [category], []):
        buyers = count(orders.select("user_id", *kept, country, source), "customers", *kept, country, source)
        left_out = tuple(d for d in (month, category) if d not in kept)
        parts.append(_levels(buyers, {"customers": "long"}, without=left_out, always=tuple(kept)))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures += ["orders", "customers"]
    return every.groupBy("level", *CUBE_DIMENSIONS).agg(
        *[F.sum(c).cast({**money, "orders": "long", "customers": "long"}[c]).alias(c) for c in figures]
    )


ITEM_DETAIL_COLUMNS = [
    "order_item_id", "product_name", "product_category", "product_brand", "unit_price",
    "unit_cost", "gross_margin", "status",
]


def top_items(sales: DataFrame, by: str, k: int = 20) -> DataFrame:
    """The k item rows with the largest `by` (NULLs last), ties by item id."""
    return (
        sales.orderBy(F.desc_nulls_last(by), F.asc_nulls_last("order_item_id"))
        .limit(k).select(*ITEM_DETAIL_COLUMNS)
    )


def top_brands_by_volume(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with most items (rows with an item id), ties by brand."""
    return (
        sales.where(F.col("product_brand").isNotNull())
        .groupBy("product_brand").agg(F.count("order_item_id").alias("items"))
        .orderBy(F.desc("items"), F.asc("product_brand"))
        .limit(k)
    )


def rows_of_top_brands(sales: DataFrame, k: int = 10) -> DataFrame:
    """All sales rows whose brand is among the k highest-volume brands."""
    top = top_brands_by_volume(sales, k).select("product_brand")
    # `top` has at most k rows by construction.
    return sales.join(F.broadcast(top), "product_brand", "left_semi").select(*sales.columns)


# Age buckets of unsold stock, in whole days since stocking: (label, lowest day, highest day).
STOCK_AGE_BUCKETS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365),
                     ("366+", 366, None)]


def inventory_age_by_center(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Unsold units and their cost per product distribution centre and age bucket.

    Age is whole days from stocking to the latest stocking or sale time in the
    table (the snapshot, a scalar subquery).
    """
    day = 86_400_000_000
    snapshot = inventory.agg(
        F.greatest(F.max(F.unix_micros("created_at")), F.max(F.unix_micros("sold_at")))
    ).scalar()
    unsold = inventory.where(F.col("sold_at").isNull()).select(
        "product_id", "cost",
        F.floor((snapshot - F.unix_micros("created_at")) / F.lit(day)).cast("long").alias("_age"),
    )
    bucket = None
    for label, low, high in STOCK_AGE_BUCKETS:
        test = F.col("_age") >= low if high is None else F.col("_age").between(low, high)
        bucket = F.when(test, F.lit(label)) if bucket is None else bucket.when(test, F.lit(label))
    centres = products.select(F.col("id").alias("product_id"), "distribution_center_id")
    return (
        unsold.join(centres, "product_id", "left")
        .groupBy("distribution_center_id", bucket.otherwise(F.lit("negative")).alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("cost").alias("stock_cost"))
    )


def unsold_stock_by_center(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Unsold units and their exact cost per product distribution centre id."""
    unsold = inventory.where(F.col("sold_at").isNull()).select("product_id", "cost")
    centres = products.select(F.col("id").alias("product_id"), "distribution_center_id")
    return (
        unsold.join(centres, "product_id", "left")
        .groupBy("distribution_center_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("cost").alias("stock_cost"))
    )
