"""Edge cases of the business rules, on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplens.functions.columns import normalize_gender, round_half_even
from shoplens.operators import customers, dashboard, model, profile, quality, returns, revenue
from shoplens.sources.schemas import ORDER_ITEMS, PRODUCTS, SHOP_ORDERS, SHOP_USERS, DISTRIBUTION_CENTERS

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def test_gender_spellings(spark):
    raw = ["M", "FEMALE", None, "  ", " m", "X", "male", "f", ""]
    df = spark.createDataFrame([(g,) for g in raw], "g string")
    got = [r[0] for r in df.select(normalize_gender(F.col("g"))).collect()]
    assert got == ["Male", "Female", "Unknown", "Unknown", " m", "X", "Male", "Female", "Unknown"]


def _shop(spark):
    """Two orders with items; item 13 lacks its order, item 14 its product, item 15 its user
    (through its order), and product 3 has an unknown centre. All rows are made up for
    the test."""
    users = spark.createDataFrame(
        [Row(id=1, first_name="a", last_name="b", email=None, age=30, gender="F", city=None,
             state="s", country="c", postal_code=None, latitude=0.0, longitude=0.0,
             traffic_source="Search", created_at=ts(2020, 1, 1))],
        SHOP_USERS,
    )
    orders = spark.createDataFrame(
        [Row(order_id=100, user_id=1, status="Shipped", gender="F", created_at=ts(2021, 3, 5, 23),
             returned_at=None, shipped_at=None, delivered_at=None, num_of_item=2),
         Row(order_id=101, user_id=2, status="Complete", gender="M", created_at=ts(2021, 4, 1),
             returned_at=None, shipped_at=None, delivered_at=None, num_of_item=1)],
        SHOP_ORDERS,
    )
    products = spark.createDataFrame(
        [Row(id=1, cost=Decimal("4.5"), category="Tops", name=None, brand=None,
             retail_price=Decimal("10"), department="Women", sku="a", distribution_center_id=1),
         Row(id=3, cost=Decimal("1"), category="Socks", name="s", brand="B",
             retail_price=Decimal("3"), department="Men", sku="b", distribution_center_id=11)],
        PRODUCTS,
    )
    centers = spark.createDataFrame([Row(id=1, name="North", latitude=1.0, longitude=2.0)],
                                    DISTRIBUTION_CENTERS)
    items = spark.createDataFrame(
        [Row(id=11, order_id=100, user_id=1, product_id=1, inventory_item_id=1, status=None,
             created_at=ts(2021, 3, 5), shipped_at=ts(2021, 3, 6), delivered_at=None,
             returned_at=None, sale_price=Decimal("10")),
         Row(id=12, order_id=100, user_id=1, product_id=3, inventory_item_id=2, status="RETURNED ",
             created_at=ts(2021, 3, 5), shipped_at=None, delivered_at=None,
             returned_at=ts(2021, 3, 9), sale_price=Decimal("3")),
         Row(id=13, order_id=999, user_id=1, product_id=1, inventory_item_id=3, status="Complete",
             created_at=ts(2021, 3, 5), shipped_at=None, delivered_at=None, returned_at=None,
             sale_price=Decimal("10")),
         Row(id=14, order_id=100, user_id=1, product_id=77, inventory_item_id=4, status="Complete",
             created_at=ts(2021, 3, 5), shipped_at=None, delivered_at=None, returned_at=None,
             sale_price=Decimal("10")),
         Row(id=15, order_id=101, user_id=2, product_id=1, inventory_item_id=5, status="Complete",
             created_at=ts(2021, 4, 1), shipped_at=None, delivered_at=None, returned_at=None,
             sale_price=Decimal("10"))],
        ORDER_ITEMS,
    )
    return items, orders, products, users, centers


def test_fact_and_wide_joins(spark):
    items, orders, products, users, centers = _shop(spark)
    fact = {r.order_item_id: r for r in model.order_item_fact(items, orders, products).collect()}
    assert set(fact) == {11, 12, 15}
    assert fact[11].status == "shipped" and fact[11].item_status is None
    assert fact[12].status == "returned " and fact[12].is_returned == 1
    assert fact[11].gross_margin == Decimal("5.5") and fact[11].quantity == 1
    wide = {r.order_item_id: r for r in model.sales_wide(items, orders, products, users, centers).collect()}
    assert set(wide) == {11, 12}
    assert wide[11].distribution_center_name == "North"
    assert wide[12].distribution_center_id == 11 and wide[12].distribution_center_name is None
    clean = {r.order_item_id: r for r in model.clean_sales(
        model.sales_wide(items, orders, products, users, centers)).collect()}
    assert clean[11].user_city == "Unknown" and clean[11].product_brand == "Unbranded"
    assert clean[11].product_name == "unidentified"
    assert clean[11].order_month == dt.date(2021, 3, 1)


def test_status_return_flag_needs_exact_word(spark):
    fact = spark.createDataFrame(
        [(1, "returned", 1), (2, "returned ", 1), (3, None, 0), (4, "RETURNED", 0)],
        "order_item_id long, status string, is_returned int",
    )
    got = {r.order_item_id: r.status_return_flag for r in model.return_flag_comparison(fact).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 1}


def test_orphans_count_null_keys(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert quality.orphan_count(child, "k", parent, "k").first().orphans == 2


def test_orphans_are_counted_in_small_tasks(spark):
    child = spark.range(0, 4000, 1, 10).selectExpr("cast(if(id % 2 = 0, id, null) as int) AS k")
    parent = spark.range(0, 4000, 4, 2).selectExpr("id AS k")
    orphans = quality.orphan_count(child, "k", parent.union(parent), "k")
    assert orphans.first().orphans == 3000
    plan = orphans._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "Join" not in plan
    # No task gets more rows without a key than one part of the table has.
    counted = quality.rows_per_key([("t", child, "k", 1)]).where("key is null").collect()
    assert sum(r.rows for r in counted) == 2000 and max(r.rows for r in counted) == 200


def test_duplicate_keys_count_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert quality.duplicate_key_counts({"t": df}, {"t": "id"}).first().dup_pk == 2


def test_duplicate_keys_are_counted_in_small_tasks(spark):
    table = spark.range(0, 4000, 1, 10).selectExpr("if(id % 4 = 0, null, id % 3000) AS id")
    counts = quality.duplicate_key_counts({"t": table, "none": table.where("false")}, {"t": "id", "none": "id"})
    assert {r.table_name: r.dup_pk for r in counts.collect()} == {"t": 1750, "none": 0}
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()


def test_invalid_order_counted_once(spark):
    orders = spark.createDataFrame(
        [(ts(2021, 1, 5), ts(2021, 1, 4), ts(2021, 1, 3), None),
         (ts(2021, 1, 5), None, None, None)],
        "created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp",
    )
    assert quality.invalid_order_timestamps(orders).first().invalid_orders == 1


def test_price_validity(spark):
    products = spark.createDataFrame(
        [(Decimal(-1), Decimal(5)), (Decimal(1), Decimal(-5)), (Decimal(1), Decimal(0)), (None, None)],
        "cost decimal(18,6), retail_price decimal(18,6)",
    )
    assert tuple(quality.price_validity(products).first()) == (1, 1, 1)


def test_duplicate_rows_keep_nulls_equal(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "x")], "a long, b string")
    assert quality.duplicate_row_count(df).first().duplicate_rows == 2
    assert sorted(tuple(r) for r in quality.duplicate_rows(df).collect()) == [(1, None), (1, None)]


def test_date_filter_compares_month_starts(spark):
    months = spark.createDataFrame(
        [(dt.date(2021, 1, 1),), (dt.date(2021, 2, 1),), (dt.date(2021, 3, 1),)], "order_month date"
    )
    kept = dashboard.filter_date_range(months, "order_month", "2021-01-15", "2021-03-01")
    assert [r[0] for r in kept.orderBy("order_month").collect()] == [dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    assert dashboard.filter_date_range(months, "order_month", None, "2021-03-01").count() == 3


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.1, 0.2, 0.3, 50.0], [10.0, 20.0, 30.0, None]),
        ([0.1, 0.2, None], [0.1, 0.2, None]),
        ([-5.0, 12.0, 150.0], [None, 12.0, None]),
        ([None, None], [None, None]),
    ],
)
def test_percent_repair(spark, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r.v for r in dashboard.repair_percent(df, "v").orderBy("i").collect()]
    assert [None if g is None else round(g, 9) for g in got] == expected


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()] == [0.12, 1.01, 2.68]


def test_iqr_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    r = profile.iqr_outlier_summary(df, ["v"]).first()
    assert (r.q1, r.q3, r.upper_bound, r.n_outlier_low, r.n_outlier_high) == (1.75, 5.5, 11.125, 0, 0)


def test_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    rows = profile.histogram(df, ["v"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.histogram(const, ["v"], bins=2).orderBy("bin").collect()
    assert rows[0].bin_start == 2.5 and rows[-1].bin_end == 3.5 and sum(r["count"] for r in rows) == 2


def _sales(spark, rows):
    return spark.createDataFrame(rows, "product_category string, is_returned int, order_item_id long")


def test_category_minimum_items(spark):
    rows = [("a", 0, i) for i in range(199)] + [("b", 1, i) for i in range(200)]
    got = returns.return_rate_by_category(_sales(spark, rows)).collect()
    assert [r.product_category for r in got] == ["b"] and got[0].return_rate_pct == 100.0


def test_recency_counts_elapsed_days(spark):
    sales = spark.createDataFrame(
        [(1, 10, ts(2021, 1, 1, 23), Decimal(5), 0), (2, 11, ts(2021, 1, 2, 1), Decimal(5), 0)],
        "user_id long, order_id long, order_created_at timestamp, revenue decimal(18,6), is_returned int",
    )
    got = {r.user_id: r.recency for r in customers.rfm_measures(sales).collect()}
    # snapshot = 2 January 01:00 + 1 day; user 1's last order is 26 hours before 3 January 01:00.
    assert got == {1: 1, 2: 1}


def test_segment_thresholds(spark):
    df = spark.createDataFrame([(s,) for s in [6, 7, 9, 10]], "RFM_Score int")
    seg = F.when(F.col("RFM_Score") >= customers.HIGH_VALUE_MIN, "High Value").when(
        F.col("RFM_Score") >= customers.MID_VALUE_MIN, "Mid Value").otherwise("Low Value")
    assert [r[0] for r in df.select(seg).collect()] == ["Low Value", "Mid Value", "Mid Value", "High Value"]


def test_moving_average_and_growth(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2021, 1, 1), 100.0), (dt.date(2021, 2, 1), 200.0), (dt.date(2021, 4, 1), 300.0)],
        "order_month date, revenue double",
    )
    rows = revenue.with_growth(revenue.with_moving_average(monthly)).orderBy("order_month").collect()
    assert [r.revenue_ma3 for r in rows] == [None, None, 200.0]
    assert [r.mom_growth_pct for r in rows] == [None, 100.0, 50.0]


@pytest.mark.parametrize("n, expected", [(6, [1, 1, 2, 3, 4, 4]), (7, [1, 1, 2, 2, 3, 4, 4]), (1, [1])])
def test_rank_quartiles_split_ties_by_user(spark, n, expected):
    rfm = spark.createDataFrame(
        [(u, 5, 1, Decimal(10), 0, 1, 0.0) for u in range(1, n + 1)],
        "user_id long, recency long, frequency long, monetary decimal(28,6), return_items long, "
        "total_items long, return_rate double",
    )
    scored = customers.rfm_scores(rfm).orderBy("user_id").collect()
    assert [r.F for r in scored] == expected and [r.M for r in scored] == expected
    assert {r.R for r in scored} == {4}


def test_top_values_ties_to_smaller_value(spark):
    counts = spark.createDataFrame(
        [("c", "b", 5), ("c", "a", 5), ("c", "z", 1), ("d", "q", 2)], "column_name string, value string, count long"
    )
    got = [(r.column_name, r.rank, r.value) for r in profile.top_values(counts, k=2).orderBy("column_name", "rank").collect()]
    assert got == [("c", 1, "a"), ("c", 2, "b"), ("d", 1, "q")]


def test_event_classification_keeps_copies(spark):
    events = spark.createDataFrame(
        [(1, 7), (1, 7), (2, None), (3, 99)], "id long, user_id long"
    )
    users = spark.createDataFrame([(7,), (7,)], "id long")
    got = sorted((r.id, r.user_type) for r in model.classify_events(events, users).collect())
    assert got == [(1, "registered")] * 4 + [(2, "anonymous"), (3, "anonymous")]
