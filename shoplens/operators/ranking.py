"""Order statistics without a single-task window.

A global `row_number()` or a running sum over an unpartitioned window moves
every row into one task. Instead the rows are range-partitioned on the sort
key (ties split by a tie-breaker so one hot value cannot fill a range), each
range is numbered locally, and each range's offset comes from a small table of
per-range totals (one row per range and group, so its size is bounded by the
partition count). The range assignment is checkpointed once so the local
numbering and the totals always agree, even when tasks are retried.

On top of that sit exact interpolated quantiles, unique ascending ranks and a
balanced "repeat each row k times" expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import work_dir

# Largest number of copies one task emits when a counted row is expanded again.
EXPAND_CHUNK = 100_000


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cumulative_weights(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weight_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `_cum_end`: the running total of `weight_col` (1 per row if None) within
    each group, in `order_cols` order, inclusive of the row itself.

    Rows that tie on all order columns receive distinct running totals in an
    unspecified order, so pass a unique tie-breaker when that matters.
    """
    work_dir(df.sparkSession)
    group_cols = list(group_cols)
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    sort_key = [*group_cols, *order_cols]
    weighted = df.withColumn("_w", weight)
    # Without an explicit count, adaptive execution may merge adjacent small ranges;
    # merged partitions stay contiguous and in order, so partition ids still follow the key.
    ranged = (weighted.repartitionByRange(partitions, *sort_key) if partitions
              else weighted.repartitionByRange(*sort_key))
    keyed = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    within = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.withColumn("_local_cum", F.sum("_w").over(within))
    totals = keyed.groupBy("_range", *group_cols).agg(F.sum("_w").alias("_range_total"))
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "_range", *group_cols,
        F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    # One row per (range, group): bounded by the partition count times the groups.
    return (
        local.join(F.broadcast(offsets), ["_range", *group_cols], "inner")
        .withColumn("_cum_end", F.col("_offset") + F.col("_local_cum"))
        .drop("_offset", "_local_cum", "_range", "_w")
    )


def unique_rank(
    df: DataFrame,
    value_col: str,
    tiebreak_col: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Rank rows 1..n by `value_col` ascending, ties by `tiebreak_col` ascending.

    Rows with a NULL value get a NULL rank and are not counted.
    """
    valued = df.where(F.col(value_col).isNotNull())
    ranked = cumulative_weights(
        valued, [], [F.col(value_col).asc(), F.col(tiebreak_col).asc()], None, partitions
    ).withColumnRenamed("_cum_end", out_col)
    missing = df.where(F.col(value_col).isNull()).withColumn(out_col, F.lit(None).cast("long"))
    return ranked.unionByName(missing)


def exact_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    as_micros: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position 1 + p(n - 1).

    `long_df` holds (group, value) rows; NULL values are ignored. Equal values
    collapse to one weighted row first, so the sort only sees distinct values.
    Returns one row per group present with one column per name. With
    `as_micros` the values are epoch microseconds and interpolated results are
    truncated toward the past to whole microseconds (long); otherwise doubles.
    """
    counted = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    cum = cumulative_weights(counted, [group_col], [value_col], "_count", partitions)
    cum = cum.withColumn("_cum_start", F.col("_cum_end") - F.col("_count"))
    sizes = cum.groupBy(group_col).agg(F.max("_cum_end").alias("_n"))
    wanted = F.array(*[
        F.struct(F.lit(i).alias("_pi"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)
    ])
    positions = (
        sizes.select(group_col, "_n", F.explode(wanted).alias("_q"))
        .select(group_col, F.col("_q._pi").alias("_pi"),
                (F.lit(1.0) + F.col("_q._p") * (F.col("_n") - 1)).alias("_pos"))
        .withColumns({
            "_lo": F.floor("_pos"),
            "_hi": F.ceil("_pos"),
        })
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .select(F.col(group_col).alias("_g"), "_pi", "_frac", "_lo", "_hi",
                F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    )
    # At most groups x probabilities x 2 rows: a bounded broadcast side.
    hits = cum.join(
        F.broadcast(positions),
        (F.col(group_col) == F.col("_g"))
        & (F.col("_cum_start") < F.col("_rank"))
        & (F.col("_rank") <= F.col("_cum_end")),
        "inner",
    ).select(
        group_col, "_pi", "_frac",
        F.when(F.col("_rank") == F.col("_lo"), F.col(value_col)).alias("_v_lo"),
        F.when(F.col("_rank") == F.col("_hi"), F.col(value_col)).alias("_v_hi"),
    )
    per_q = hits.groupBy(group_col, "_pi").agg(
        F.max("_v_lo").alias("_v_lo"), F.max("_v_hi").alias("_v_hi"), F.max("_frac").alias("_frac")
    )
    if as_micros:
        lo = F.col("_v_lo").cast("long")
        q = lo + F.floor(F.col("_frac") * (F.col("_v_hi").cast("long") - lo)).cast("long")
    else:
        lo = F.col("_v_lo").cast("double")
        q = lo + (F.col("_v_hi").cast("double") - lo) * F.col("_frac")
    per_q = per_q.withColumn("_q", q)
    return per_q.groupBy(group_col).agg(*[
        F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)
    ])


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row `count_col` times (rows with a count below 1 vanish).

    Large counts are first cut into chunks of at most `chunk` copies that are
    spread over the cluster, so one heavily repeated row never makes one task
    emit all of its copies.
    """
    cols = [c for c in df.columns if c != count_col]
    chunks = (
        df.where(F.col(count_col) >= 1)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("long"),
                                 F.floor((F.col(count_col) - 1) / chunk).cast("long"))),
        )
        .withColumn(
            "_copies",
            F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("_chunk") * chunk),
        )
    )
    spread = chunks.repartition(shuffle_partitions(df), *[F.col(c) for c in cols], F.col("_chunk"))
    return spread.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    ).select(*cols)
