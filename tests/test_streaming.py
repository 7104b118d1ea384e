"""Streaming jobs: files arrive in several steps, the query stops and restarts, and a
committed micro-batch is replayed; the final result must equal the batch result."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from shoplens.operators import events as event_ops
from shoplens.operators import model, revenue
from shoplens.plans import common
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import read_table
from shoplens.streaming import carts, stream_jobs


def _stage(spark, src: str, dst: str, streamed: str, parts: int, late_first: bool = False):
    """Copy the static tables to `dst`; return the streamed table cut into `parts` slices."""
    for name in ["shop_orders", "products", "shop_users", "distribution_centers"]:
        read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    table = read_table(spark, src, streamed).withColumn(
        "_slice", F.pmod(F.xxhash64("id"), F.lit(parts))
    )
    if late_first:
        # Newest rows first: later slices carry older events, which arrive late.
        table = table.withColumn("_slice", F.when(F.col("created_at") > F.lit("2023-01-01"), 0).otherwise(
            1 + F.pmod(F.xxhash64("id"), F.lit(parts - 1))))
    return [table.where(F.col("_slice") == i).drop("_slice") for i in range(parts)]


def _arrive(df, dst: str, name: str) -> None:
    df.coalesce(1).write.mode("append").parquet(os.path.join(dst, f"{name}.parquet"))


def _replay_last_batch(out_dir: str) -> None:
    """Forget the last commit, as after a crash between writing output and committing."""
    commits = sorted(glob.glob(os.path.join(out_dir, "checkpoint", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_streaming_revenue_survives_restart_and_replay(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    dst, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    slices = _stage(spark, src, dst, "order_items", 3)
    # Repeat some rows across arrivals: each input row must still count exactly once.
    _arrive(slices[0], dst, "order_items")
    stream_jobs.run_streaming_revenue(spark, dst, out)
    _arrive(slices[1].unionByName(slices[0].limit(3)), dst, "order_items")
    stream_jobs.run_streaming_revenue(spark, dst, out)
    _replay_last_batch(out)
    _arrive(slices[2], dst, "order_items")
    final = stream_jobs.run_streaming_revenue(spark, dst, out)
    expected = revenue.monthly_revenue(common.analysis(spark, dst)).select(
        "order_month", "revenue", "orders", "users")
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected))


def test_events_per_day_counts_late_and_repeated_rows_once(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    dst, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    slices = _stage(spark, src, dst, "web_events", 3, late_first=True)
    _arrive(slices[0], dst, "web_events")
    stream_jobs.run_events_per_day(spark, dst, out)
    _arrive(slices[1].unionByName(slices[0].limit(5)), dst, "web_events")
    stream_jobs.run_events_per_day(spark, dst, out)
    _replay_last_batch(out)
    _arrive(slices[2], dst, "web_events")
    final = stream_jobs.run_events_per_day(spark, dst, out)
    expected = event_ops.events_per_day(read_table(spark, dst, "web_events"))
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected))


def test_event_classification_stream_writes_each_event_once(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    dst, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    slices = _stage(spark, src, dst, "web_events", 2)
    _arrive(slices[0], dst, "web_events")
    stream_jobs.run_event_classification(spark, dst, out)
    _replay_last_batch(out)
    _arrive(slices[1], dst, "web_events")
    final = stream_jobs.run_event_classification(spark, dst, out)
    expected = model.classify_events(read_table(spark, dst, "web_events"), read_table(spark, dst, "shop_users"))
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected.select(*final.columns)))


def test_an_event_in_the_far_future_drops_no_later_event(spark, data_root, scratch_dir):
    """A made-up event of the year 9999 arrives first, ordinary events after it."""
    events = read_table(spark, os.path.join(data_root, "sf0.001"), "web_events").dropDuplicates(["id"]).limit(200).checkpoint()
    _arrive(events.limit(1).withColumns({"id": F.lit(-1).cast("long"), "created_at": F.lit("9999-01-01").cast("timestamp")}), scratch_dir, "web_events")
    _arrive(events, scratch_dir, "web_events")
    out = stream_jobs.run_events_per_day(spark, scratch_dir, os.path.join(scratch_dir, "out"), files_per_batch=1)
    assert out.agg(F.sum("events")).first()[0] == events.count() + 1


def test_a_late_purchase_withdraws_a_cart(spark, scratch_dir):
    """Made-up sessions whose events arrive out of order, with a restart and a replayed batch."""
    def events(*rows):
        names = "id long, session_id string, user_id long, created_at string, event_type string, uri string"
        found = spark.createDataFrame([(i, s, u, f"2024-01-31 {t}", e, p) for i, s, u, t, e, p in rows], names)
        return found.select(*(
            (F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["web_events"]
        ))

    def static(name, rows, names):
        _arrive(spark.createDataFrame(rows, names), scratch_dir, name)

    static("shop_users", [(1, " Ann@Example.COM "), (1, " Ann@Example.COM "), (2, "  ")], "id long, email string")
    static("products", [(10,), (9,), (12,)], "id long")
    out = os.path.join(scratch_dir, "out")
    _arrive(events(
        (1, "a", None, "10:00:00", "product", "/product/10?from=mail"), (2, "a", 1, "10:01:00", "cart", "/cart"),
        (3, "b", 2, "10:00:00", "cart", "/cart"), (4, "c", None, "10:00:00", "cart", "/cart"), (5, "d", 1, "10:00:00", "home", "/"),
        (6, "e", 1, "10:00:00", "purchase", "/purchase"),
    ), scratch_dir, "web_events")
    first = {r.session_id: r for r in carts.run_abandoned_carts(spark, scratch_dir, out).collect()}
    assert {s: (r.user_id, r.email, r.viewed_products) for s, r in first.items()} == {
        "a": (1, "ann@example.com", [10]), "b": (2, None, []), "c": (None, None, [])}
    _replay_last_batch(out)
    _arrive(events(
        (7, "b", 2, "10:00:00", "purchase", "/purchase"), (8, "a", 1, "09:00:00", "product", "/product/9"), (2, "a", 1, "10:01:00", "cart", "/cart"),
        (9, "a", 1, "09:30:00", "purchase", "/purchase"), (10, "a", 1, "09:31:00", "product", "/product/012"), (11, "e", 1, "10:00:01", "cart", "/cart"),
    ), scratch_dir, "web_events")
    last = {r.session_id: r for r in carts.run_abandoned_carts(spark, scratch_dir, out).collect()}
    assert {s: r.viewed_products for s, r in last.items()} == {"a": [9, 10], "c": [], "e": []}
    assert str(last["a"].left_at) == "2024-01-31 10:01:00"
