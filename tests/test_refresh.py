"""Saved tables that are kept current by deliveries: the result depends on the rows alone."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from shoplens.operators.refresh import apply_delivery, read_refreshed
from shoplens.sources import versions

SCHEMA = "id long, day string, state string"


def _apply(spark, table, number, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return apply_delivery(table, number, frame, "id", F.col("day").cast("date"))


def _rows(spark, table):
    found = read_refreshed(spark, table, spark.createDataFrame([], SCHEMA).schema)
    return [tuple(r) for r in found.orderBy("id").collect()]


def test_order_and_repetition_of_deliveries_do_not_matter(spark, scratch_dir):
    deliveries = {
        1: [(1, "2024-01-01", "new"), (2, "2024-01-01", "new"), (3, None, "new")],
        2: [(1, "2024-01-01", "shipped"), (4, "2024-02-01", "new")],
        3: [],
        4: [(1, "2024-01-01", "returned"), (3, None, "shipped")],
    }
    expected = [(1, "2024-01-01", "returned"), (2, "2024-01-01", "new"), (3, None, "shipped"), (4, "2024-02-01", "new")]
    for name, order in {"forth": [1, 2, 3, 4, 1], "back": [4, 3, 2, 1, 4], "mixed": [2, 2, 4, 1, 3]}.items():
        table, seen = os.path.join(scratch_dir, name), set()
        for number in order:
            assert _apply(spark, table, number, deliveries[number]) == (number not in seen)
            seen.add(number)
        assert _rows(spark, table) == expected


def test_a_delivery_replaces_only_its_own_months(spark, scratch_dir):
    _apply(spark, scratch_dir, 1, [(1, "2024-01-01", "a"), (2, "2024-02-01", "a")])
    _apply(spark, scratch_dir, 2, [(2, "2024-02-01", "b")])
    written = [os.path.basename(p) for p in glob.glob(f"{scratch_dir}/versions/version=2/part=*")]
    assert written == ["part=2024-02-01"]
    assert _rows(spark, scratch_dir) == [(1, "2024-01-01", "a"), (2, "2024-02-01", "b")]


def test_a_version_counts_only_once_it_is_committed(spark, scratch_dir):
    """As after a crash: rows of the next version are there, its commit is not."""
    _apply(spark, scratch_dir, 1, [(1, "2024-01-01", "a")])
    spark.createDataFrame([(9, "2024-01-01", "half", 2)], SCHEMA + ", _delivery long").write.parquet(f"{scratch_dir}/versions/version=2/part=2024-01-01")
    assert _rows(spark, scratch_dir) == [(1, "2024-01-01", "a")]
    _apply(spark, scratch_dir, 2, [(1, "2024-01-01", "b")])
    assert _rows(spark, scratch_dir) == [(1, "2024-01-01", "b")]
    assert versions.is_committed(spark, scratch_dir, 2) and not versions.is_committed(spark, scratch_dir, 3)
