"""Profiles and distributions of the analysis table.

Columns are first turned into a long (column_name, value) table so that one
pass and one shuffle serve every column. Exact quantiles come from the
distributed order statistics in `ranking`; per-column parameters (fences,
ranges, bandwidths) are small tables with one row per column, safe to
broadcast. Plots are delivered as the tables behind them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.stats import with_normal_quantile
from shoplens.operators.quality import column_kind
from shoplens.operators.ranking import cumulative_weights, exact_quantiles

QUANTILE_PROBS = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
QUANTILE_NAMES = ["min", "p01", "p05", "p25", "p50", "p75", "p95", "p99", "max"]
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
APPROX_NAMES = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]


def to_long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """(column_name, value) rows, one per input row and column, values cast to one type."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])
    return df.select(F.inline(entries))


def column_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A small frame listing `cols` with their position, to keep every column in a report."""
    return df.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(c) for c in cols])).alias("_order", "column_name")
    )


def _per_column(df: DataFrame, cols: Sequence[str], result: DataFrame) -> DataFrame:
    """Left-join per-column results onto the column list and keep the requested order."""
    return column_names(df, cols).join(result, "column_name", "left").orderBy("_order").drop("_order")


def describe_numeric(df: DataFrame, cols: Sequence[str], few_values: bool = False) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column (NULLs ignored).

    With `few_values` (a table of bounded size, such as one row per month) the
    quartiles come from Spark's exact `percentile` in the same aggregation;
    otherwise from the distributed order statistics.
    """
    long = to_long(df, cols)
    moments = [
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    ]
    if few_values:
        q = F.percentile("value", [0.25, 0.5, 0.75])
        joined = long.groupBy("column_name").agg(*moments, q.alias("_q")).select(
            "*", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
        )
    else:
        quartiles = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
        joined = long.groupBy("column_name").agg(*moments).join(quartiles, "column_name", "left")
    out = _per_column(df, cols, joined)
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def describe_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, min, quartiles and max per timestamp column, as timestamps.

    Means and interpolated quantiles are exact on microseconds and truncated
    toward the past.
    """
    long = to_long(df.select(*[F.unix_micros(c).alias(c) for c in cols]), cols, "long")
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    n = F.count("value")
    moments = long.groupBy("column_name").agg(
        n.alias("count"),
        F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("long")).alias("_mean"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    )
    quartiles = exact_quantiles(
        long, "column_name", "value", [0.25, 0.5, 0.75], ["_p25", "_p50", "_p75"], as_micros=True
    )
    out = _per_column(df, cols, moments.join(quartiles, "column_name", "left"))
    ts = {name: F.timestamp_micros(F.col(f"_{name}")).alias(name) for name in
          ["mean", "min", "p25", "p50", "p75", "max"]}
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        ts["mean"], ts["min"], ts["p25"], ts["p50"], ts["p75"], ts["max"],
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every non-NULL value of every column."""
    return (
        to_long(df, cols, "string").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top (ties to the smallest value) and freq per text column."""
    per_col = value_counts(df, cols).groupBy("column_name").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
    )
    out = _per_column(df, cols, per_col)
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"), (-F.col("_top.neg")).cast("long").alias("freq"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table, profiled by the column's type alone.

    Every column gets its row, value and distinct counts (NULL and NaN are missing); text its
    most frequent value; numbers mean, deviation, extremes and quartiles; dates and
    timestamps their first and last. Figures of another kind are NULL.
    """
    spark = next(iter(tables.values())).sparkSession
    listed, texts, numbers, times, sizes = [], [], [], [], []
    for table, df in tables.items():
        as_text, as_number, as_time = [], [], []
        for field in df.schema.fields:
            key, value, data_type = F.lit(len(listed)).alias("column_id"), F.col(f"`{field.name}`"), field.dataType.simpleString()
            if data_type in ("double", "float"):
                value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 and 0.0 are one value
            kind = column_kind(data_type)
            listed.append((len(listed), table, field.name, kind))
            as_text.append(F.struct(key, value.cast("string").alias("value")))
            if kind == "numeric":
                as_number.append(F.struct(key, value.cast("double").alias("value")))
            if data_type in ("timestamp", "timestamp_ntz", "date"):
                as_time.append(F.struct(key, value.cast("timestamp").alias("value")))
        for entries, parts in ((as_text, texts), (as_number, numbers), (as_time, times)):
            if entries:
                parts.append(df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull()))
        sizes.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    out = spark.createDataFrame(listed, "column_id int, table_name string, column_name string, kind string")
    out = out.join(reduce(DataFrame.unionByName, sizes), "table_name")
    counts = reduce(DataFrame.unionByName, texts).groupBy("column_id", "value").agg(F.count(F.lit(1)).alias("n"))
    out = out.join(counts.groupBy("column_id").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
    ), "column_id", "left").fillna(0, ["count", "unique"])
    empty = spark.createDataFrame([], "column_id int, value double")
    long = reduce(DataFrame.unionByName, numbers, empty)
    out = out.join(long.groupBy("column_id").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    ), "column_id", "left")
    quartiles = exact_quantiles(long, "column_id", "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    moments = reduce(DataFrame.unionByName, times, spark.createDataFrame([], "column_id int, value timestamp"))
    out = out.join(quartiles, "column_id", "left").join(
        moments.groupBy("column_id").agg(F.min("value").alias("first_at"), F.max("value").alias("last_at")), "column_id", "left"
    )
    text = F.col("kind") == "text"
    return out.orderBy("column_id").select(
        "table_name", "column_name", "kind", "rows", "count", "unique",
        F.when(text, F.col("_top.value")).alias("top"), F.when(text, -F.col("_top.neg")).alias("freq"),
        "mean", "std", "min", "p25", "p50", "p75", "max", "first_at", "last_at",
    )


def top_per_group(df: DataFrame, group_col: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under `order`, with their rank 1..k.

    Each group is first cut into hash buckets and trimmed to k rows per bucket,
    so a group with many rows is never ranked in a single task; the final
    ranking sees at most buckets x k rows per group.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[c for c in df.columns if c != group_col]), F.lit(buckets)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(*order))
    ).where(F.col("_local") <= k).drop("_local", "_bucket")
    return local.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("int")
    ).where(F.col(rank_col) <= k)


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per column the k most frequent values, ties to the smaller value; ranked 1..k."""
    ranked = top_per_group(counts, "column_name", [F.desc("count"), F.asc("value")], k)
    return ranked.select("column_name", "rank", "value", "count")


def quantile_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, p01, p05, p25, p50, p75, p95, p99, max per column, linearly interpolated."""
    q = exact_quantiles(to_long(df, cols), "column_name", "value", QUANTILE_PROBS, QUANTILE_NAMES)
    return _per_column(df, cols, q).select("column_name", *QUANTILE_NAMES)


def _fences(long: DataFrame, whisker: float) -> DataFrame:
    quart = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return quart.select(
        "column_name", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(whisker) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("upper_bound"),
    )


def iqr_outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """n, q1, q3, iqr, fences, strict low/high outlier counts and their share; nothing removed."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    fences = _fences(long, k)
    # One row per column: a bounded broadcast side.
    counted = long.join(F.broadcast(fences), "column_name", "inner").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") < F.col("lower_bound")).alias("n_outlier_low"),
        F.count_if(F.col("value") > F.col("upper_bound")).alias("n_outlier_high"),
    )
    joined = fences.join(counted, "column_name", "inner")
    out = _per_column(df, cols, joined)
    return out.select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "q1", "q3", "iqr",
        "lower_bound", "upper_bound", "n_outlier_low", "n_outlier_high",
        (F.lit(100.0) * (F.col("n_outlier_low") + F.col("n_outlier_high")) / F.col("n"))
        .alias("pct_outlier_total"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and outlier count."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    fences = _fences(long, whisker)
    inside_low = F.col("value") >= F.col("lower_bound")
    inside_high = F.col("value") <= F.col("upper_bound")
    # One row per column: a bounded broadcast side.
    whiskers = long.join(F.broadcast(fences), "column_name", "inner").groupBy("column_name").agg(
        F.min(F.when(inside_low, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside_high, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside_low | ~inside_high).alias("n_outliers"),
    )
    out = _per_column(df, cols, fences.join(whiskers, "column_name", "inner"))
    return out.select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"))


def _histogram_from_ranges(long: DataFrame, ranges: DataFrame) -> DataFrame:
    """Counts per equal-width bin, empty bins kept. `ranges` has column_name, lo, hi, bins."""
    spans = ranges.select(
        "column_name", "bins",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    # One row per column: a bounded broadcast side.
    binned = long.join(F.broadcast(spans), "column_name", "inner").select(
        "column_name",
        F.least(F.col("bins").cast("long"),
                F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1).alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spans.select(
        "column_name", "lo", "width", "bins",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("bins").cast("long"))).alias("bin"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("bins").cast("int").alias("bins"),
    )


def _ranges(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n")
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width histogram from min to max per column; the maximum falls in the last bin."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    ranges = _ranges(long).withColumn("bins", F.lit(bins))
    return _histogram_from_ranges(long, ranges).drop("bins").orderBy("column_name", "bin")


def log_histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """The histogram of ln(1 + x); values <= -1 are left out."""
    long = to_long(df, cols).where(F.col("value") > -1.0).withColumn("value", F.log1p("value"))
    ranges = _ranges(long).withColumn("bins", F.lit(bins))
    return _histogram_from_ranges(long, ranges).drop("bins").orderBy("column_name", "bin")


def auto_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Histogram with the narrower of the Sturges and Freedman-Diaconis bin widths."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    quart = exact_quantiles(long, "column_name", "value", [0.25, 0.75], ["q1", "q3"])
    stats = _ranges(long).join(quart, "column_name", "inner")
    span = F.col("hi") - F.col("lo")
    sturges = span / (F.log2(F.col("n").cast("double")) + 1.0)
    iqr = F.col("q3") - F.col("q1")
    fd = 2.0 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(span == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(span / width)))
    ranges = stats.select("column_name", "lo", "hi", bins.cast("int").alias("bins"))
    return _histogram_from_ranges(long, ranges).orderBy("column_name", "bin")


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth s n^(-1/5)) on an even grid from min to max.

    Values collapse to (value, count) first; each distinct value then meets the
    column's grid, and partial sums combine per grid point.
    """
    long = to_long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where(F.col("s") > 0)
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = stats.select(
        "column_name", "n", "h", "lo", "hi", step.alias("step"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    ).select(
        "column_name", "n", "h", "point",
        F.when(F.col("point") == points, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("point") - 1) * F.col("step")).alias("x"),
    )
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    # The grid has `points` rows per column: a bounded broadcast side.
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * z * z)
    sums = counted.join(F.broadcast(grid), "column_name", "inner").groupBy(
        "column_name", "point", "x", "n", "h"
    ).agg(F.sum(kernel).alias("_k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    out = sums.select("column_name", F.col("point").cast("int").alias("point"), "x",
                      (F.col("_k") / norm).alias("density"))
    return column_names(df, cols).join(out, "column_name", "inner").orderBy("_order", "point").drop("_order")


def normal_qq(df: DataFrame, cols: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """Sorted values against standard normal quantiles (Filliben positions), plus the
    least-squares line and correlation per column (NULL when n < 2)."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    cum = cumulative_weights(counted, ["column_name"], ["value"], "_c")
    cum = cum.withColumn("_first", F.col("_cum_end") - F.col("_c") + 1)
    # Cut long runs of equal values into chunks before numbering the copies.
    chunks = cum.select(
        "column_name", "value", "_first", "_cum_end",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / chunk).cast("long")))
        .alias("_chunk"),
    ).select(
        "column_name", "value",
        (F.col("_first") + F.col("_chunk") * chunk).alias("_from"),
        F.least(F.col("_cum_end"), F.col("_first") + (F.col("_chunk") + 1) * chunk - 1).alias("_to"),
    ).repartition("column_name", "value", "_from")
    ordered = chunks.select(
        "column_name", F.explode(F.sequence("_from", "_to")).alias("i"),
        F.col("value").alias("ordered_value"),
    )
    sizes = cum.groupBy("column_name").agg(F.max("_cum_end").alias("n"))
    # One row per column: a bounded broadcast side.
    with_n = ordered.join(F.broadcast(sizes), "column_name", "inner")
    last = F.pow(F.lit(0.5), F.lit(1.0) / F.col("n"))
    m = (
        F.when(F.col("i") == F.col("n"), last)
        .when(F.col("i") == 1, F.lit(1.0) - last)
        .otherwise((F.col("i") - 0.3175) / (F.col("n") + 0.365))
    )
    points = with_normal_quantile(with_n, m, "theoretical")
    fit = points.groupBy("column_name").agg(
        F.regr_slope("ordered_value", "theoretical").alias("slope"),
        F.regr_intercept("ordered_value", "theoretical").alias("intercept"),
        F.corr("theoretical", "ordered_value").alias("r"),
        F.max("n").alias("_n"),
    ).select(
        "column_name",
        *[F.when(F.col("_n") >= 2, F.col(c)).alias(c) for c in ["slope", "intercept", "r"]],
    )
    # One row per column: a bounded broadcast side.
    return points.join(F.broadcast(fit), "column_name", "inner").select(
        "column_name", F.col("i").cast("long").alias("i"), "theoretical", "ordered_value",
        "slope", "intercept", "r",
    )


def approx_quantile_table(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate p01..p99 per column with rank error about 1/accuracy of n."""
    long = to_long(df, cols)
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", APPROX_PROBS, accuracy).alias("_q")
    )
    out = _per_column(df, cols, q)
    return out.select("column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(APPROX_NAMES)])
