"""Sources, sinks and whole jobs: CSV round trips, schema rejection, quarantine, report
files and the return model's held-out quality."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import prediction, quality
from shoplens.plans import common, modelling, reports
from shoplens.sources import files
from shoplens.sources.schemas import ORDER_ITEMS, SALES
from shoplens.sources.tables import SchemaMismatchError, read_table

UTC = dt.timezone.utc


def _wide_row(item_id: int, name, brand) -> Row:
    values = {f.name: None for f in SALES.fields}
    values.update(
        order_item_id=item_id, order_id=1, user_id=2, product_id=3, inventory_item_id=4,
        order_created_at=dt.datetime(2021, 5, 6, 7, 8, 9, 123456, tzinfo=UTC),
        item_created_at=dt.datetime(2021, 5, 6, 7, 8, 9, 1, tzinfo=UTC),
        status="shipped", user_gender="Female", user_age=33, user_city="Zürich",
        product_name=name, product_brand=brand, product_category="Tops",
        product_cost=Decimal("1.000001"), product_retail_price=Decimal("999.123456"),
        dc_latitude=-33.5, dc_longitude=151.25, quantity=1, unit_price=Decimal("0.000001"),
        revenue=Decimal("12.5"), gross_margin=Decimal("-3.25"), is_shipped=1, is_delivered=0, is_returned=0,
    )
    return Row(**values)


def test_sales_csv_round_trip_keeps_text_and_precision(spark, scratch_dir):
    # Product names made up for the test: commas, quotes, line breaks, non-ASCII and empty text.
    rows = [
        _wide_row(1, 'Jacket, "wool"', "Brand\nTwo"),
        _wide_row(2, "Çà et là — ü", ""),
        _wide_row(3, None, "plain"),
    ]
    df = spark.createDataFrame(rows, SALES)
    target = os.path.join(scratch_dir, "sales_csv")
    files.export_table(df, target, "csv")
    back = files.read_typed_csv(spark, target, SALES)
    assert back.schema == SALES
    got = sorted(back.collect(), key=lambda r: r.order_item_id)
    assert got[0].product_name == 'Jacket, "wool"' and got[0].product_brand == "Brand\nTwo"
    assert got[1].product_name == "Çà et là — ü" and got[1].product_brand in ("", None)
    assert got[2].product_name is None
    assert got[0].order_created_at.replace(tzinfo=None) == dt.datetime(2021, 5, 6, 7, 8, 9, 123456)
    assert got[0].item_created_at.microsecond == 1
    assert got[0].product_retail_price == Decimal("999.123456") and got[0].unit_price == Decimal("0.000001")


def test_typed_csv_turns_bad_values_into_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", newline="") as handle:
        handle.write("order_item_id,order_created_at,revenue,status\n")
        handle.write("1,2021-01-01T00:00:00.000000Z,12.5,ok\n")
        handle.write("x,junk,,\n")
    schema = T.StructType([SALES["order_item_id"], SALES["order_created_at"], SALES["revenue"],
                           SALES["status"], SALES["user_age"]])
    got = sorted(files.read_typed_csv(spark, path, schema).collect(), key=lambda r: str(r.status))
    assert got[1].order_item_id == 1 and got[1].revenue == Decimal("12.5")
    assert (got[0].order_item_id, got[0].order_created_at, got[0].revenue) == (None, None, None)
    assert got[0].user_age is None


def test_raw_load_rejects_wrong_types_and_missing_columns(spark, scratch_dir, sf001):
    items = read_table(spark, sf001, "order_items")
    items.withColumn("sale_price", F.col("sale_price").cast("double")).write.parquet(
        os.path.join(scratch_dir, "order_items.parquet"))
    with pytest.raises(SchemaMismatchError, match="sale_price"):
        read_table(spark, scratch_dir, "order_items")
    other = os.path.join(scratch_dir, "other")
    items.drop("status").write.parquet(os.path.join(other, "order_items.parquet"))
    with pytest.raises(SchemaMismatchError, match="missing column status"):
        read_table(spark, other, "order_items")


def test_quarantine_reasons(spark):
    # Order items made up for the test: copies, and rows missing each kind of parent.
    base = dict(user_id=1, product_id=10, inventory_item_id=100, status="Complete",
                created_at=dt.datetime(2021, 1, 1, tzinfo=UTC), shipped_at=None, delivered_at=None,
                returned_at=None, sale_price=Decimal("5"))
    item = lambda i, **kw: Row(**{"id": i, "order_id": 7, **base, **kw})
    items = spark.createDataFrame(
        [item(1), item(1), item(1), item(2, order_id=None), item(3, product_id=99),
         item(4, inventory_item_id=555), item(5, user_id=42), item(6, order_id=8)],
        ORDER_ITEMS,
    )
    orders = spark.createDataFrame([(7,), (7,)], "order_id long")
    products = spark.createDataFrame([(10,)], "id long")
    inventory = spark.createDataFrame([(100,)], "id long")
    users = spark.createDataFrame([(1,), (1,)], "id long")
    got = sorted((r.id, r.quarantine_reason or "") for r in
                 quality.quarantine_order_items(items, orders, products, inventory, users).collect())
    assert got == [(1, ""), (1, "repeated_row"), (1, "repeated_row"), (2, "missing_order"),
                   (3, "missing_product"), (4, "missing_inventory"), (5, "missing_user"),
                   (6, "missing_order")]


def test_quarantine_job_splits_into_two_tables(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine")
    result = modelling.order_item_quarantine(spark, sf001, out)
    raw = read_table(spark, sf001, "order_items")
    assert result.count() == raw.count()
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.where("quarantine_reason IS NOT NULL").count() == 0
    assert spark.read.parquet(os.path.join(out, "quarantined")).where("quarantine_reason IS NULL").count() == 0


def test_report_files_are_rounded_ordered_and_read_back(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    written = {r.report: r.rows for r in reports.sales_report_export(spark, sf001, out).collect()}
    assert set(written) == set(files.REPORT_COLUMNS)
    monthly_csv = glob.glob(os.path.join(out, "revenue_by_month", "*.csv"))
    assert len(monthly_csv) == 1
    with open(monthly_csv[0], newline="") as handle:
        lines = list(csv.reader(handle))
    assert lines[0] == list(files.REPORT_COLUMNS["revenue_by_month"])
    assert lines[1][4] == "" and lines[1][5] == ""  # no moving average or growth on the first month
    assert all(len(line[1].split(".")[1]) == 2 for line in lines[1:])
    months = [line[0] for line in lines[1:]]
    assert months == sorted(months) and written["revenue_by_month"] == len(lines) - 1
    back = reports.read_reports(spark, out)
    assert "return_rate_pct" in back["return_rate_by_month"].columns
    assert "avg_return_rate_pct" in back["rfm_summary"].columns
    assert dict(back["revenue_by_month"].dtypes)["order_month"] == "date"


def test_report_reader_treats_tokens_as_missing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rep")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as handle:
        handle.write("order_month,return_rate\n2021-01-01,0.25\nNA,N/A\n2021-03-01,null\n")
    rows = sorted(files.read_report(spark, path).collect(), key=lambda r: str(r.order_month))
    assert rows[0].order_month == dt.date(2021, 1, 1) and rows[0].return_rate == 0.25
    assert rows[1].return_rate is None and rows[2].order_month is None and rows[2].return_rate is None


def test_return_model_beats_chance_on_held_out_items(spark, sf001):
    sales = common.analysis(spark, sf001)
    scored = prediction.predict_returns(sales)
    assert scored.where("return_probability < 0 OR return_probability > 1").count() == 0
    assert scored.count() == scored.select("order_item_id").distinct().count()
    assert scored.agg(F.stddev("return_probability")).first()[0] > 0
    assert prediction.held_out_auc(sales, scored) >= 0.55


def test_saved_model_gives_the_same_analysis_table(spark, sf001, scratch_dir):
    from compare import assert_same_rows, rows_of_spark

    out = os.path.join(scratch_dir, "model")
    wide = modelling.build_sales_model(spark, sf001, out)
    assert wide.columns == list(SALES.fieldNames())
    counts = spark.read.parquet(os.path.join(out, "row_counts")).first()
    assert counts.n_sales_view == wide.count()
    assert counts.n_fact == spark.read.parquet(os.path.join(out, "fact_order_items")).count()
    assert spark.sql("SELECT count(*) FROM sales_analytics").first()[0] == wide.count()
    assert_same_rows(rows_of_spark(common.saved_analysis(spark, out)), rows_of_spark(common.analysis(spark, sf001)))


def test_report_roundtrip_counts_match_the_written_reports(spark, sf001, scratch_dir):
    from functools import reduce

    got = {r.report: r for r in reports.report_csv_roundtrip(spark, sf001, os.path.join(scratch_dir, "r")).collect()}
    for name, df in reports.build_reports(common.analysis(spark, sf001)).items():
        rounded = files.round_report(df, files.REPORT_COLUMNS[name])
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in rounded.columns])
        expected = rounded.agg(F.count(F.lit(1)), nulls).first()
        assert (got[name].rows, got[name].columns, got[name].null_cells) == (
            expected[0], len(rounded.columns), expected[1])


def test_sales_export_round_trip_job_returns_the_wide_rows(spark, sf001, scratch_dir):
    from compare import assert_same_rows, rows_of_spark

    back = modelling.sales_export_roundtrip(spark, sf001, os.path.join(scratch_dir, "csv"))
    wide = common.wide(spark, sf001)
    empty_as_null = wide.select(*[
        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in wide.schema.fields
    ])
    assert back.schema == SALES
    assert_same_rows(rows_of_spark(back), rows_of_spark(empty_as_null))


def test_csv_keeps_spaces_around_text(spark, scratch_dir):
    rows = [_wide_row(1, "  padded name ", " brand"), _wide_row(2, "tab\tinside", "x ")]
    target = os.path.join(scratch_dir, "spaces")
    files.export_table(spark.createDataFrame(rows, SALES), target, "csv")
    got = sorted(files.read_typed_csv(spark, target, SALES).collect(), key=lambda r: r.order_item_id)
    assert (got[0].product_name, got[0].product_brand) == ("  padded name ", " brand")
    assert (got[1].product_name, got[1].product_brand) == ("tab\tinside", "x ")


def test_coercion_parses_each_value_on_its_own(spark):
    # Values made up for the test: mixed precision, empty and junk text.
    df = spark.createDataFrame(
        [("2021-03-04 05:06:07.123456", "12.5"), ("2021-03-04 05:06:07", "NaN"), ("", "x"), ("junk", None)],
        "ts string, amount string",
    )
    got = files.coerce_numerics(files.coerce_timestamps(df, ["ts", "absent"]), ["amount", "absent"]).collect()
    stamps = [r.ts for r in got]
    assert stamps[0].microsecond == 123456 and stamps[1].second == 7
    assert stamps[2] is None and stamps[3] is None
    assert [r.amount for r in got] == [12.5, None, None, None]
    assert "absent" not in files.coerce_timestamps(df, ["absent"]).columns
