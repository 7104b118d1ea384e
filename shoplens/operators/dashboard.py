"""Dashboard data: percent repair, month-range filtering, headline KPIs and chart series.

The dashboard reads small monthly, segment and group reports. Column-wide
decisions (whether a column holds fractions) are one aggregation used as a
scalar subquery, never a collect.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A column is taken to hold fractions when strictly more than this share of all
# its rows (NULLs included) lies in [0, 1]; percentages are valid in [0, 100].
FRACTION_SHARE = 0.7
PERCENT_MIN = 0.0
PERCENT_MAX = 100.0


def repair_percent(
    df: DataFrame,
    col: str,
    out: str | None = None,
    threshold: float = FRACTION_SHARE,
    lo: float = PERCENT_MIN,
    hi: float = PERCENT_MAX,
) -> DataFrame:
    """Bring a rate-like column to a 0-100 scale and blank impossible values.

    If strictly more than `threshold` of all rows lie in [0, 1] the column is
    multiplied by 100; afterwards values outside [lo, hi] become NULL. An
    all-NULL column stays unchanged.
    """
    value = F.col(col).cast("double")
    share = df.agg(
        F.try_divide(F.count_if(value.between(0.0, 1.0)).cast("double"), F.count(F.lit(1)))
    ).scalar()
    scaled = F.when(F.coalesce(share > F.lit(threshold), F.lit(False)), value * 100.0).otherwise(value)
    repaired = F.when(scaled.between(lo, hi), scaled)
    return df.withColumn(out or col, repaired)


def resolve_percent_column(df: DataFrame, out: str, candidates: list[str]) -> DataFrame:
    """Repair the first candidate column present into `out`; NULL when none is present."""
    for name in candidates:
        if name in df.columns:
            return repair_percent(df, name, out)
    return df.withColumn(out, F.lit(None).cast("double"))


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def filter_date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Keep start <= col <= end; no filter when the column or either bound is missing."""
    start, end = _as_date(start), _as_date(end)
    if col not in df.columns or start is None or end is None:
        return df
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def date_bounds(df: DataFrame, col: str = "order_month") -> DataFrame:
    """First and last value of a month column (NULL when empty)."""
    return df.agg(F.min(col).alias("first_month"), F.max(col).alias("last_month"))


def percent_repair_by_month(monthly_report: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Per revenue month: repaired growth and the repaired return rate of that month."""
    growth = repair_percent(monthly_report, "mom_growth_pct", "mom_growth_pct_repaired")
    rates = repair_percent(monthly_returns, "return_rate", "return_rate_pct_repaired").select(
        "order_month", "return_rate_pct_repaired"
    )
    return growth.join(rates, "order_month", "left").select(
        "order_month", "mom_growth_pct_repaired", "return_rate_pct_repaired"
    ).orderBy("order_month")


def dashboard_kpis(monthly_report: DataFrame, monthly_returns: DataFrame, start=None, end=None) -> DataFrame:
    """Total and mean monthly revenue, mean growth (repaired and raw) and mean return percent.

    Repair runs over all months before the month-range filter; means ignore
    NULLs and the total is 0 when no month is kept.
    """
    revenue = filter_date_range(
        repair_percent(monthly_report, "mom_growth_pct", "_growth_repaired"), "order_month", start, end
    )
    returns = filter_date_range(
        repair_percent(monthly_returns, "return_rate_pct", "_return_pct_repaired"),
        "order_month", start, end,
    )
    avg_return = returns.agg(F.avg("_return_pct_repaired")).scalar()
    return revenue.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.avg("revenue").alias("avg_monthly_revenue"),
        F.avg("_growth_repaired").alias("avg_mom_growth"),
        F.avg("mom_growth_pct").alias("avg_mom_growth_unclipped"),
    ).withColumn("avg_return_rate_pct", avg_return)


def series_summary(monthly_report: DataFrame, monthly_returns: DataFrame, start=None, end=None) -> DataFrame:
    """The dashboard's quick check: count, mean, std, min, quartiles and max of the repaired
    monthly return percentage and of the repaired month-over-month growth, over the
    chosen month range (repair runs over all months first)."""
    from shoplens.operators.profile import describe_numeric

    returns = filter_date_range(
        repair_percent(monthly_returns, "return_rate_pct"), "order_month", start, end
    )
    growth = filter_date_range(
        repair_percent(monthly_report, "mom_growth_pct"), "order_month", start, end
    )
    # Both series have one row per month.
    return describe_numeric(returns, ["return_rate_pct"], few_values=True).unionByName(
        describe_numeric(growth, ["mom_growth_pct"], few_values=True)
    )


def chart_series(monthly_report: DataFrame, repaired: DataFrame, segments: DataFrame) -> DataFrame:
    """The dashboard's chart points as (series, x, y), ordered by series then x."""
    month_x = F.date_format("order_month", "yyyy-MM-dd")
    parts = [
        monthly_report.select(F.lit("revenue").alias("series"), month_x.alias("x"),
                              F.col("revenue").cast("double").alias("y")),
        monthly_report.select(F.lit("mom_growth_pct").alias("series"), month_x.alias("x"),
                              F.col("mom_growth_pct").cast("double").alias("y")),
        repaired.select(F.lit("return_rate_pct").alias("series"), month_x.alias("x"),
                        F.col("return_rate_pct_repaired").cast("double").alias("y")),
        segments.select(F.lit("segment_revenue").alias("series"), F.col("segment").alias("x"),
                        F.col("total_revenue").cast("double").alias("y")),
        segments.select(F.lit("segment_return_pct").alias("series"), F.col("segment").alias("x"),
                        (F.col("avg_return_rate") * 100.0).alias("y")),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("series", "x")


def dashboard_panels(reports: dict[str, DataFrame], groups: int = 10, codes: int = 15) -> DataFrame:
    """Everything the dashboard shows as (panel, item, value), from the report tables alone.

    The return-rate reports come with their percent column in place; growth is repaired here.
    A column that a report lacks counts as NULL.
    """
    def points(panel: str, report: str, item: str, value: str, k: int | None = None) -> DataFrame:
        df = reports[report]
        df = df.withColumns({c: F.lit(None).cast("string") for c in (item, value) if c not in df.columns})
        label = F.date_format(item, "yyyy-MM-dd") if item == "order_month" else F.col(item)
        out = df.select(F.lit(panel).alias("panel"), label.alias("item"), F.col(value).cast("double").alias("value"))
        if k is None:
            return out
        return out.where(F.col("value").isNotNull()).orderBy(F.desc("value"), F.asc("item")).limit(k)

    revenue = points("revenue", "revenue_by_month", "order_month", "revenue")
    growth = repair_percent(points("mom_growth_pct", "mom_revenue_growth", "order_month", "mom_growth_pct"), "value")
    returns = points("return_rate_pct", "return_rate_by_month", "order_month", "return_rate_pct")
    kpis = revenue.agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_revenue"), F.avg("value").alias("avg_monthly_revenue")
    ).withColumns({
        "avg_mom_growth": growth.agg(F.avg("value")).scalar(),
        "avg_return_rate_pct": returns.agg(F.avg("value")).scalar(),
    })
    headline = kpis.select(F.lit("kpi").alias("panel"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in kpis.columns
    ])))
    return reduce(DataFrame.unionByName, [
        headline, revenue, growth, returns,
        points("segment_revenue", "customer_segment_summary", "segment", "total_revenue"),
        points("category_return_pct", "return_rate_by_category", "product_category", "return_rate_pct", groups),
        points("brand_return_pct", "return_rate_by_brand", "product_brand", "return_rate_pct", groups),
        points("rfm_revenue", "rfm_summary", "rfm_code", "total_revenue", codes),
    ])


def top_rate_groups(by_category: DataFrame, by_brand: DataFrame, k: int = 10) -> DataFrame:
    """The k categories and k brands with the highest return percentage, ranked per kind."""
    def top(df: DataFrame, kind: str, key: str) -> DataFrame:
        kept = (
            df.where(F.col("return_rate_pct").isNotNull())
            .select(F.lit(kind).alias("group_kind"), F.col(key).alias("group_value"), "return_rate_pct")
            .orderBy(F.desc("return_rate_pct"), F.asc("group_value")).limit(k)
        )
        w = Window.partitionBy("group_kind").orderBy(F.desc("return_rate_pct"), F.asc("group_value"))
        return kept.withColumn("rank", F.row_number().over(w).cast("int"))

    return top(by_category, "category", "product_category").unionByName(
        top(by_brand, "brand", "product_brand")
    ).select("group_kind", "rank", "group_value", "return_rate_pct")
