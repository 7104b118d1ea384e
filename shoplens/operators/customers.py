"""Customer value: RFM measures, unique value ranks, RFM scores and segments, cohorts.

Per-user tables grow with the data, so nothing here collects users: ranks come
from the range-partitioned numbering in `ranking`, quartile edges from exact
distributed quantiles, and scalars (snapshot time, user counts) travel as
scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_DAY, month_diff, ratio
from shoplens.operators.dashboard import repair_percent
from shoplens.operators.ranking import cumulative_weights
from shoplens.session import work_dir

# Segment thresholds on the summed R + F + M score.
HIGH_VALUE_MIN = 10
MID_VALUE_MIN = 7


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Per purchasing user: recency (whole days to the snapshot), frequency, monetary, returns.

    The snapshot is the latest order time of all rows plus one day; recency
    counts elapsed 24-hour periods, not calendar dates.
    """
    latest_all = sales.agg(F.max(F.unix_micros("order_created_at"))).scalar()
    per_user = sales.groupBy("user_id").agg(
        F.max(F.unix_micros("order_created_at")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"),
        F.coalesce(F.sum("is_returned"), F.lit(0)).cast("long").alias("return_items"),
        F.count(F.lit(1)).alias("total_items"),
    )
    elapsed = latest_all + F.lit(MICROS_PER_DAY) - F.col("_last")
    return per_user.select(
        "user_id",
        F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("long").alias("recency"),
        "frequency", "monetary", "return_items", "total_items",
        ratio(F.col("return_items"), F.col("total_items")).alias("return_rate"),
    )


def value_ranks(rfm: DataFrame) -> DataFrame:
    """Unique ascending ranks by frequency and by exact monetary value, ties by user_id.

    Both measures are stacked into one (measure, value, user) table and ranked in
    one distributed pass; values compare exactly as decimals. Users with a NULL
    value get a NULL rank.
    """
    base = rfm.select("user_id", "frequency", "monetary")
    exact = "decimal(38,6)"
    stacked = base.select(
        "user_id",
        F.inline(F.array(
            F.struct(F.lit("frequency").alias("_measure"), F.col("frequency").cast(exact).alias("_v")),
            F.struct(F.lit("monetary").alias("_measure"), F.col("monetary").cast(exact).alias("_v")),
        )),
    ).where(F.col("_v").isNotNull())
    ranked = cumulative_weights(stacked, ["_measure"], [F.col("_v").asc(), F.col("user_id").asc()])
    ranks = ranked.groupBy("user_id").agg(
        F.max(F.when(F.col("_measure") == "frequency", F.col("_cum_end"))).alias("frequency_rank"),
        F.max(F.when(F.col("_measure") == "monetary", F.col("_cum_end"))).alias("monetary_rank"),
    )
    return base.join(ranks, "user_id", "left").select(
        "user_id", "frequency", "frequency_rank", "monetary", "monetary_rank"
    )


def quartile_score_by_rank(rank: F.Column, n: F.Column) -> F.Column:
    """1..4 from a unique rank among n: max(1, ceil(4 (rank - 1) / (n - 1))); 1 when n = 1
    or the rank is NULL. The ceiling is taken as floor((a + b - 1) / b) on whole numbers,
    so quarter boundaries are never blurred by rounding."""
    scaled = F.lit(4) * (rank - F.lit(1))
    span = n - F.lit(1)
    score = F.greatest(F.lit(1), F.floor((scaled + span - F.lit(1)) / span))
    return F.coalesce(F.when(n > 1, score), F.lit(1)).cast("int")


def quartile_score_by_value(value: F.Column, edges: F.Column) -> F.Column:
    """4 - [v > q1] - [v > q2] - [v > q3] for an array of three cut points: low values
    score 4, equal values share a score, NULL scores 1."""
    v = value.cast("double")
    score = F.lit(4) - (v > edges[0]).cast("int") - (v > edges[1]).cast("int") - (v > edges[2]).cast("int")
    return F.coalesce(score, F.lit(1)).cast("int")


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """RFM measures plus R, F, M (1-4), their sum and the value segment.

    The per-user table feeds two ranks, the recency quartiles and the final
    join, so it is checkpointed once rather than recomputed from the sales
    rows for each branch.
    """
    work_dir(rfm.sparkSession)
    rfm = rfm.checkpoint(eager=True)
    ranks = value_ranks(rfm).select("user_id", "frequency_rank", "monetary_rank")
    # Recency is a whole number of days inside the data's time span, so the exact
    # percentile's map of distinct values is bounded by the calendar, not by the data.
    q = rfm.agg(F.percentile(F.col("recency").cast("double"), [0.25, 0.5, 0.75])).scalar()
    # Ranked users are those with a value: count them on the materialised table.
    counts = rfm.agg(F.array(F.count("frequency"), F.count("monetary"))).scalar()
    n_freq, n_money = counts[0], counts[1]
    r_score = quartile_score_by_value(F.col("recency"), q)
    scored = rfm.join(ranks, "user_id", "inner").select(
        *rfm.columns,
        r_score.cast("int").alias("R"),
        quartile_score_by_rank(F.col("frequency_rank"), n_freq).alias("F"),
        quartile_score_by_rank(F.col("monetary_rank"), n_money).alias("M"),
    )
    total = F.col("R") + F.col("F") + F.col("M")
    return scored.withColumn("RFM_Score", total.cast("int")).withColumn(
        "segment",
        F.when(F.col("RFM_Score") >= HIGH_VALUE_MIN, F.lit("High Value"))
        .when(F.col("RFM_Score") >= MID_VALUE_MIN, F.lit("Mid Value"))
        .otherwise(F.lit("Low Value")),
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: customers, mean and total revenue, mean return rate, frequency, recency."""
    return (
        scored.groupBy("segment").agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("monetary").cast("double").alias("avg_revenue_per_user"),
            F.sum("monetary").cast("double").alias("total_revenue"),
            F.avg("return_rate").alias("avg_return_rate"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
            F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("segment"))
    )


def segment_by_country(scored: DataFrame, sales: DataFrame) -> DataFrame:
    """Per value segment and customer country: customers, revenue and mean return rate.

    A user's country is taken from their sales rows (copies of a user row carry
    the same country); NULL country is a group of its own.
    """
    countries = sales.groupBy("user_id").agg(F.max("user_country").alias("user_country"))
    return (
        scored.join(countries, "user_id", "left")
        .groupBy("segment", "user_country").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast("double").alias("total_revenue"),
            F.avg("return_rate").alias("avg_return_rate"),
        )
    )


def rfm_code_summary(scored: DataFrame) -> DataFrame:
    """Per three-digit RFM code: customers, revenue, mean return rate, frequency, recency."""
    code = F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string"))
    return (
        scored.withColumn("rfm_code", code)
        .groupBy("rfm_code").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast("double").alias("total_revenue"),
            F.avg("return_rate").alias("avg_return_rate"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
            F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("rfm_code"))
    )


def top_rfm_codes(code_summary: DataFrame, k: int = 15) -> DataFrame:
    """The k codes with most revenue, with the return rate repaired to a percentage."""
    repaired = repair_percent(code_summary, "avg_return_rate", "avg_return_rate_pct")
    return (
        repaired.orderBy(F.desc_nulls_last("total_revenue"), F.asc("rfm_code")).limit(k)
        .select("rfm_code", "customers", "total_revenue", "avg_return_rate_pct")
    )


def repeat_purchase_rate(sales: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per first-order month: buyers, and buyers whose second order came within 30, 60 and
    90 days (elapsed 24-hour periods) of their first; plus the 90-day share.

    Orders collapse to one row each; the first order per user is a plain
    aggregation, and the second is the earliest order after it, found with a
    join on the user and a second aggregation, so no per-user list is built.
    """
    orders = sales.groupBy("user_id", "order_id").agg(F.min("order_created_at").alias("_t"))
    key = F.struct(F.unix_micros("_t").alias("t"), F.col("order_id").alias("o"))
    firsts = orders.groupBy("user_id").agg(F.min(key).alias("_first"))
    seconds = (
        orders.join(firsts, "user_id", "inner").where(key > F.col("_first"))
        .groupBy("user_id").agg(F.min(F.unix_micros("_t")).alias("_second"))
    )
    users = firsts.join(seconds, "user_id", "left").select(
        F.trunc(F.date_from_unix_date(F.floor(F.col("_first.t") / F.lit(MICROS_PER_DAY)).cast("int")),
                "month").alias("cohort_month"),
        (F.col("_second") - F.col("_first.t")).alias("_gap"),
    )
    counts = [
        F.count_if(F.col("_gap") <= F.lit(days * MICROS_PER_DAY)).alias(f"repeat_{days}d") for days in windows
    ]
    last = f"repeat_{windows[-1]}d"
    return (
        users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("buyers"), *counts)
        .withColumn(f"repeat_rate_{windows[-1]}d", ratio(F.col(last), F.col("buyers")))
        .orderBy("cohort_month")
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active n calendar months later.

    Users collapse to their distinct active months first (at most one row per
    user and month), so the per-user window holds a bounded number of rows.
    """
    active = sales.where(F.col("order_month").isNotNull()).select("user_id", "order_month").distinct()
    firsts = active.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    spans = active.join(firsts, "user_id", "inner").withColumn(
        "months_since", month_diff(F.col("order_month"), F.col("cohort_month"))
    )
    counts = spans.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_users", "cohort_size",
        ratio(F.col("active_users"), F.col("cohort_size")).alias("retention"),
    )
