"""Tables and reports that are published once and kept: files are checked, months stand, summaries merge."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import month_end, sketches, visits
from shoplens.sources import files
from shoplens.sources.tables import SchemaMismatchError, read_table

CENTRE = "id long, name string, latitude double, longitude double"


@pytest.mark.parametrize("bad", ["id long, name string, latitude double", "id long, name string, latitude double, longitude string", "id int, name string, latitude double, longitude double"])
def test_one_bad_file_among_good_ones_is_rejected(spark, scratch_dir, bad):
    path = os.path.join(scratch_dir, "distribution_centers.parquet")
    good = spark.createDataFrame([(1, "a", 1.0, 2.0), (2, "b", 1.0, 2.0)], CENTRE)
    good.repartition(2).write.parquet(path)
    assert read_table(spark, scratch_dir, "distribution_centers").count() == 2
    spark.range(1).select(*[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in bad.split(", ")]).write.mode("append").parquet(path)
    for _ in range(2):
        with pytest.raises(SchemaMismatchError):
            read_table(spark, scratch_dir, "distribution_centers")


def test_every_raw_type_is_recognised_in_footers(spark, data_root, scratch_dir):
    for name in ("order_items", "shop_users", "products"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        assert not read_table(spark, scratch_dir, name).isEmpty()


def test_written_rows_are_counted(spark, scratch_dir):
    for rows, fmt in ((1234, "parquet"), (0, "parquet"), (77, "csv")):
        files.export_table(spark.range(rows), f"{scratch_dir}/{rows}", fmt=fmt)
        assert files.rows_written(spark, f"{scratch_dir}/{rows}", fmt) == rows


def _sales(spark, rows):
    known = [(dt.date.fromisoformat(m), r and dt.datetime.fromisoformat(r), v) for m, r, v in rows]
    return spark.createDataFrame(known, "order_month date, item_returned_at timestamp, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(18,6)"))


def test_published_months_stand_and_missed_ones_follow(spark, scratch_dir):
    early = [("2024-01-01", None, 5), ("2024-01-01", "2024-02-10", 7), ("2024-02-01", None, None)]
    late = early + [("2024-05-01", "2024-05-02", 1), ("2024-01-01", None, 100)]
    read = lambda: {(str(r.run_month), str(r.order_month)): tuple(r)[2:] for r in month_end.published_month_ends(spark, scratch_dir).collect()}
    assert month_end.publish_month_ends(_sales(spark, early), scratch_dir) == ["2024-01-01", "2024-02-01"]
    first = read()
    assert first["2024-01-01", "2024-01-01"] == (2, 12, 0, 0.0) and first["2024-02-01", "2024-01-01"] == (2, 12, 1, 50.0)
    assert first["2024-02-01", "2024-02-01"] == (1, None, 0, 0.0)
    assert month_end.publish_month_ends(_sales(spark, early), scratch_dir) == []
    assert month_end.publish_month_ends(_sales(spark, late), scratch_dir) == ["2024-03-01", "2024-04-01", "2024-05-01"]
    second = read()
    assert {k: v for k, v in second.items() if k in first} == first and second["2024-05-01", "2024-01-01"][0] == 3
    assert month_end.publish_month_ends(_sales(spark, late), scratch_dir, again=["2024-01-01"]) == ["2024-01-01"]
    assert read()["2024-01-01", "2024-01-01"][0] == 3 and read()["2024-02-01", "2024-01-01"] == first["2024-02-01", "2024-01-01"]


def test_any_range_is_answered_from_summaries(spark):
    values = np.random.default_rng(1).lognormal(3, 1, 60_000).round(1)
    rows = [(dt.date(2024, 1 + i % 6, 1), float(v), None) for i, v in enumerate(values)]
    summaries = sketches.monthly_summaries(spark.createDataFrame(rows, "order_month date, a double, b double"), ["a", "b"]).checkpoint()
    found = {r.column_name: r for r in sketches.range_quantiles(summaries, "2024-02-01", "2024-04-01").collect()}
    own = np.sort([v for m, v, _ in rows if 2 <= m.month <= 4])
    assert found["a"].n == len(own) and found["b"].n == 0 and found["b"].p50 is None
    for name, p in sketches.QUANTILES.items():
        low, high = np.searchsorted(own, found["a"][name], "left") + 1, np.searchsorted(own, found["a"][name], "right")
        assert low - 0.005 * len(own) <= p * len(own) <= high + 0.005 * len(own)
    assert sketches.quantiles_since(summaries).where("start_month = '2024-06-01' and column_name = 'a'").first().n == 10_000


def test_a_reopened_receipt_earns_nothing(spark):
    clicks = [(1, 10, 1, 1, None, None), (2, 10, 2, 2, "ads", 7), (2, 10, 2, 2, "ads", 7), (3, 11, 1, 9, "mail", 7), (4, 12, 1, 3, "mail", 99)]
    clicks = [(i, v, s, dt.datetime(2024, 1, d), t, o) for i, v, s, d, t, o in clicks]
    frame = spark.createDataFrame(clicks, "id long, visit_id long, sequence_number int, created_at timestamp, traffic_source string, order_id long")
    sales = spark.createDataFrame([(7, 5), (7, None), (8, 1)], "order_id long, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(18,6)"))
    assert sorted(tuple(r) for r in visits.visit_revenue(frame, sales).collect()) == [(10, None, 1, 5), (11, "mail", 0, 0), (12, "mail", 0, 0)]
