"""Invariants across jobs, independence from the partition count, and plan shape:
no Python evaluation anywhere, and single-partition windows only over monthly series."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from shoplens.plans import common, customer_value, profiling, reports, sales
from shoplens.plans.catalog import JOBS
from shoplens.sources.schemas import MONEY_COLUMNS

# Jobs whose windows run over one row per month (a calendar-bounded table).
MONTHLY_WINDOW_JOBS = {
    "revenue_by_month", "mom_revenue_growth", "peak_and_low_months", "percent_repair",
    "monthly_report_date_filter", "report_date_bounds", "dashboard_kpis",
    "dashboard_chart_series", "dashboard_series_summary",
}
# Jobs that write files or run streams return what they read back from storage, so their
# returned plan is a plain scan; their computation is covered by their own tests.
STORED_RESULT_JOBS = {
    "build_sales_model", "event_user_classification", "order_item_quarantine",
    "sales_export_roundtrip", "sales_report_export", "report_csv_roundtrip", "order_traffic_attribution",
    "events_per_day_stream", "streaming_revenue_by_month", "streaming_event_classification",
}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def single_partition_windows(plan: str) -> int:
    """Window operators fed (possibly through a sort) by an exchange to a single partition,
    other than the running sum over per-range totals in the ranking helper, whose input
    has one row per range (bounded by the partition count)."""
    lines, found = plan.splitlines(), 0
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth, j = _depth(line), i - 1
        while j >= 0:
            if _depth(lines[j]) < depth:
                op = lines[j].strip(" :+-").split(" ")[0]
                if op == "Sort":
                    depth = _depth(lines[j])
                    j -= 1
                    continue
                found += op == "Window" and "_range_total" not in lines[j]
                break
            j -= 1
    return found


@pytest.mark.parametrize("name", sorted(set(JOBS) - STORED_RESULT_JOBS))
def test_plan_has_no_python_and_no_global_window(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
    if name not in MONTHLY_WINDOW_JOBS:
        assert single_partition_windows(plan) == 0


def test_histogram_counts_sum_to_values(spark, sf001):
    analysis = common.analysis(spark, sf001)
    n = {c: analysis.where(F.col(c).isNotNull()).count() for c in MONEY_COLUMNS}
    for job in (profiling.money_histogram, profiling.auto_bin_histogram):
        totals = {r.column_name: r.total for r in
                  job(spark, sf001).groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
        assert totals == n


def test_revenue_reports_add_up(spark, sf001):
    total = float(sales.revenue_totals(spark, sf001).first().total_revenue)
    monthly = sales.revenue_by_month(spark, sf001).agg(F.sum("revenue")).first()[0]
    segments = customer_value.segment_summary(spark, sf001).agg(
        F.sum("total_revenue"), F.sum("customers")).first()
    users = customer_value.customer_rfm_measures(spark, sf001).count()
    assert monthly == pytest.approx(total, rel=1e-9)
    assert segments[0] == pytest.approx(total, rel=1e-9) and segments[1] == users


def test_kpis_over_all_months_match_monthly_report(spark, sf001):
    kpi = reports.dashboard_kpis(spark, sf001).first()
    monthly = sales.revenue_by_month(spark, sf001).agg(F.sum("revenue"), F.avg("revenue")).first()
    assert kpi.total_revenue == pytest.approx(monthly[0]) and kpi.avg_monthly_revenue == pytest.approx(monthly[1])
    bounds = reports.report_date_bounds(spark, sf001).first()
    same = reports.dashboard_kpis(spark, sf001, bounds.first_month, bounds.last_month).first()
    assert same == kpi


@pytest.mark.parametrize("name", ["customer_value_rank", "money_quantiles", "normal_qq_points", "top_text_values"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    before = rows_of_spark(JOBS[name](spark, sf001))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(JOBS[name](spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(after, before)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    from shoplens.sources.schemas import SCHEMAS

    folder = str(tmp_path_factory.mktemp("empty"))
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    result = JOBS[name](spark, empty_tables)
    result.collect()
    assert result.columns
