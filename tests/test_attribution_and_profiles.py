"""Jobs on small tables with known answers: visit attribution, table profiles, plain report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import attribution, dashboard, profile
from shoplens.sources import files


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_orders_are_credited_to_the_last_visit_at_or_before_them(spark):
    orders = spark.createDataFrame(
        [(1, 10, _at(2, 5), None), (2, 10, _at(9), None), (3, 10, _at(1), None), (4, 20, _at(9), None)],
        "order_id long, user_id long, ordered_at timestamp, revenue decimal(28,6)",
    )
    events = spark.createDataFrame(
        [
            (1, 10, _at(2, 4), "a", "Email"), (2, 10, _at(2, 5), "b", "Search"), (3, 10, _at(2, 5), "c", None),
            (3, 10, _at(2, 5), "c", None), (4, 10, _at(2, 6), "d", "Email"), (5, None, _at(9), "e", "Email"),
        ],
        "id long, user_id long, created_at timestamp, session_id string, traffic_source string",
    )
    credited = attribution.credit_last_visit(orders, events)
    assert {r.order_id: r.session_id for r in credited.collect()} == {1: "c", 2: "d", 3: None, 4: None}
    by_source = {(r.has_visit, r.traffic_source): r.orders for r in attribution.revenue_by_credited_source(credited).collect()}
    assert by_source == {(True, None): 1, (True, "Email"): 1, (False, None): 2}


def test_profile_follows_the_types_of_any_table(spark):
    odd = spark.createDataFrame(
        [("a", 1.0, None, [1]), ("b", float("nan"), None, [1]), ("b", 3.0, None, None), ("", None, None, None)],
        "`a name` string, x double, nothing int, list array<int>",
    )
    rows = {r.column_name: r for r in profile.profile_tables({"odd": odd, "none": odd.limit(0)}).where("table_name = 'odd'").collect()}
    assert (rows["a name"].top, rows["a name"].freq, rows["a name"]["count"], rows["a name"].unique) == ("b", 2, 4, 3)
    assert (rows["x"]["count"], rows["x"]["mean"], rows["x"].p50, rows["x"].top) == (2, 2.0, 2.0, None)
    assert (rows["nothing"].kind, rows["nothing"]["count"], rows["nothing"]["min"]) == ("numeric", 0, None)
    assert (rows["list"].kind, rows["list"].unique, rows["list"].rows) == ("other", 1, 4)


def test_dashboard_keeps_names_of_plain_files_exactly(spark, scratch_dir):
    # Made-up report files: names with a comma, quotes, a line break, no text, and the word None.
    names = ["a, b", 'the "best"', "two\nlines", "", "None"]
    brands = "return_rate,product_brand\n" + "".join(
        f'0.{i + 1},"{n.replace(chr(34), chr(34) * 2)}"\n' for i, n in enumerate(names)
    )
    with open(f"{scratch_dir}/brands.csv", "w") as out:
        out.write(brands)
    read = files.read_report(spark, f"{scratch_dir}/brands.csv")
    empty = read.limit(0)
    reports = {name: empty for name in files.REPORT_COLUMNS} | {
        "return_rate_by_brand": dashboard.resolve_percent_column(read, "return_rate_pct", ["return_rate_pct", "return_rate"])
    }
    for name in ("revenue_by_month", "mom_revenue_growth", "return_rate_by_month"):
        reports[name] = empty.withColumn("order_month", F.lit(None).cast("date"))
    panels = dashboard.dashboard_panels(reports).where("panel = 'brand_return_pct'").collect()
    assert {r.item: round(r.value) for r in panels} == {n: 10 * (i + 1) for i, n in enumerate(names)}
