"""Report jobs: the seven exported report files, their read-back, and the dashboard's data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import customers, dashboard, model, returns, revenue
from shoplens.plans import common
from shoplens.session import run_dir
from shoplens.sources import files

# Row order each report file is written in: (column, descending).
REPORT_ORDER = {
    "revenue_by_month": [("order_month", False)],
    "mom_revenue_growth": [("order_month", False)],
    "return_rate_by_month": [("order_month", False)],
    "return_rate_by_category": [("return_rate", True), ("product_category", False)],
    "return_rate_by_brand": [("return_rate", True), ("product_brand", False)],
    "customer_segment_summary": [("total_revenue", True), ("segment", False)],
    "rfm_summary": [("total_revenue", True), ("rfm_code", False)],
}


def _ordering(name: str) -> list:
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in REPORT_ORDER[name]]


def build_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """The seven reports, unrounded, from one analysis table."""
    # The monthly figures and the scored customers feed two reports each: materialise them once.
    monthly = revenue.revenue_by_month(sales).checkpoint(eager=True)
    scored = customers.rfm_scores(customers.rfm_measures(sales)).checkpoint(eager=True)
    return {
        "revenue_by_month": monthly,
        "mom_revenue_growth": monthly,
        "return_rate_by_month": returns.return_rate_by_month(sales),
        "return_rate_by_category": returns.return_rate_by_category(sales),
        "return_rate_by_brand": returns.return_rate_by_brand(sales),
        "customer_segment_summary": customers.segment_summary(scored),
        "rfm_summary": customers.rfm_code_summary(scored),
    }


def export_reports(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Round and write the seven reports under `out_dir` (one folder each); returns
    (report, rows) with the data rows written to each."""
    counts = []
    for name, df in build_reports(sales).items():
        target = f"{out_dir}/{name}"
        counts.append((name, files.write_report(df, target, files.REPORT_COLUMNS[name], _ordering(name))))
    return spark.createDataFrame(counts, "report string, rows long")


# Columns of the analysis table that the seven reports read.
REPORT_INPUT_COLUMNS = [
    "order_item_id", "order_id", "user_id", "order_created_at", "order_month", "revenue",
    "is_returned", "product_category", "product_brand",
]


def sales_report_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """From the sales table to seven rounded report files; rows written per report.

    Only the columns the reports read are materialised, once, and shared by all
    seven reports instead of rebuilding the joins for each.
    """
    sales = common.analysis(spark, path).select(*REPORT_INPUT_COLUMNS).checkpoint(eager=True)
    return export_reports(spark, sales, out_dir or run_dir(spark, "reports"))


def read_reports(spark: SparkSession, report_dir: str, suffix: str = "") -> dict[str, DataFrame]:
    """Read the report files back by column name, repairing percent columns as the dashboard does.

    With the suffix '.csv' the reports are plain files such as `revenue_by_month.csv`.
    """
    out = {}
    for name in files.REPORT_COLUMNS:
        df = files.read_report(spark, f"{report_dir}/{name}{suffix}")
        if name.startswith("return_rate"):
            df = dashboard.resolve_percent_column(df, "return_rate_pct", ["return_rate_pct", "return_rate"])
        elif name in ("customer_segment_summary", "rfm_summary"):
            df = dashboard.resolve_percent_column(df, "avg_return_rate_pct", ["avg_return_rate"])
        out[name] = df
    return out


def dashboard_from_report_files(spark: SparkSession, report_dir: str) -> DataFrame:
    """Everything the dashboard shows, read from a folder of plain CSV report files."""
    return dashboard.dashboard_panels(read_reports(spark, report_dir, suffix=".csv"))


def report_csv_roundtrip(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven reports, read them back by column name and count rows, columns and NULL fields.

    The reports, with percent columns derived and repaired, can then be queried by name. The
    counts describe the files as written.
    """
    report_dir = out_dir or run_dir(spark, "report_roundtrip")
    sales_report_export(spark, path, report_dir)
    model.register_views(read_reports(spark, report_dir))
    summaries = []
    for name in files.REPORT_COLUMNS:
        df = files.read_report(spark, f"{report_dir}/{name}")
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns])
        summaries.append(df.agg(
            F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("null_cells")
        ).select(F.lit(name).alias("report"), "rows", F.lit(len(df.columns)).alias("columns"),
                 "null_cells"))
    return reduce(DataFrame.unionByName, summaries)


def _monthly(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    sales = common.analysis(spark, path)
    return revenue.revenue_by_month(sales), returns.return_rate_by_month(sales)


def percent_repair(spark: SparkSession, path: str) -> DataFrame:
    """Repaired growth and return-rate percentages per revenue month."""
    monthly, rates = _monthly(spark, path)
    return dashboard.percent_repair_by_month(monthly, rates)


def monthly_report_date_filter(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The monthly revenue report restricted to start <= month <= end (no filter without both)."""
    monthly = revenue.revenue_by_month(common.analysis(spark, path))
    return dashboard.filter_date_range(monthly, "order_month", start, end).orderBy("order_month")


def report_date_bounds(spark: SparkSession, path: str) -> DataFrame:
    """First and last month of the monthly revenue report."""
    return dashboard.date_bounds(revenue.revenue_by_month(common.analysis(spark, path)))


def dashboard_kpis(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The four headline figures over a month range (all months by default)."""
    monthly, rates = _monthly(spark, path)
    return dashboard.dashboard_kpis(monthly, rates, start, end)


def dashboard_series_summary(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Summary statistics of the repaired monthly return percentage and growth series."""
    monthly, rates = _monthly(spark, path)
    return dashboard.series_summary(monthly, rates, start, end)


def dashboard_chart_series(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's chart data as (series, x, y) points."""
    sales = common.analysis(spark, path)
    monthly = revenue.revenue_by_month(sales)
    repaired = dashboard.percent_repair_by_month(monthly, returns.return_rate_by_month(sales))
    segments = customers.segment_summary(customers.rfm_scores(customers.rfm_measures(sales)))
    return dashboard.chart_series(monthly, repaired, segments)


def top_return_rate_groups(spark: SparkSession, path: str) -> DataFrame:
    """The ten categories and ten brands with the highest return percentage."""
    sales = common.analysis(spark, path)
    return dashboard.top_rate_groups(
        returns.return_rate_by_category(sales), returns.return_rate_by_brand(sales)
    )
