"""Distributed statistics against brute-force numpy/pandas versions on generated data,
including heavy ties (one value holding a third of the rows) and NULLs."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions.stats import with_normal_quantile
from shoplens.operators import profile, ranking


def _values(seed: int, n: int = 900) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vals = np.round(rng.lognormal(3.5, 0.8, n), 2)
    vals[: n // 3] = 19.99  # a hot value holding a third of the rows
    return vals


def _frame(spark, vals, with_nulls=True):
    rows = [(float(v),) for v in vals] + ([(None,)] * 7 if with_nulls else [])
    return spark.createDataFrame(rows, "v double").repartition(5)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    vals = _values(seed)
    probs = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    got = profile.quantile_table(_frame(spark, vals), ["v"]).first()
    expected = np.quantile(vals, probs)
    assert [got[n] for n in profile.QUANTILE_NAMES] == pytest.approx(list(expected), rel=1e-12)


def test_quantiles_of_single_value_and_empty(spark):
    one = spark.createDataFrame([(5.0,), (None,)], "v double")
    row = profile.quantile_table(one, ["v"]).first()
    assert row["p25"] == 5.0 and row["max"] == 5.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.quantile_table(empty, ["v"]).first()["p50"] is None


def test_unique_rank_matches_pandas(spark):
    rng = np.random.default_rng(3)
    users = rng.permutation(2000) + 1
    freqs = rng.integers(1, 4, 2000)
    rows = [(int(u), None if i < 10 else int(f)) for i, (u, f) in enumerate(zip(users, freqs))]
    df = spark.createDataFrame(rows, "user_id long, f long").repartition(4)
    got = {r.user_id: r.rk for r in ranking.unique_rank(df, "f", "user_id", "rk", partitions=5).collect()}
    valued = sorted((f, u) for u, f in rows if f is not None)
    expected = {u: rank for rank, (_, u) in enumerate(valued, start=1)}
    assert {u: r for u, r in got.items() if r is not None} == expected
    assert sum(r is None for r in got.values()) == 10


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("x", 7), ("y", 1), ("z", 0)], "k string, n long")
    got = ranking.expand_counts(df, "n", chunk=3).groupBy("k").count().orderBy("k").collect()
    assert [(r.k, r["count"]) for r in got] == [("x", 7), ("y", 1)]


def test_normal_quantile_matches_stdlib(spark):
    ps = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in with_normal_quantile(df, F.col("p"), "z").collect()]
    assert got == pytest.approx([statistics.NormalDist().inv_cdf(p) for p in ps], rel=1e-12)


def test_normal_qq_matches_brute_force(spark):
    vals = _values(4, 300)
    rows = profile.normal_qq(_frame(spark, vals), ["v"]).orderBy("i").toPandas()
    n = len(vals)
    i = np.arange(1, n + 1)
    m = (i - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    theo = np.array([statistics.NormalDist().inv_cdf(x) for x in m])
    ordered = np.sort(vals)
    slope, intercept = np.polyfit(theo, ordered, 1)
    assert rows["i"].tolist() == list(i)
    assert rows["theoretical"].to_numpy() == pytest.approx(theo, rel=1e-10)
    assert rows["ordered_value"].to_numpy() == pytest.approx(ordered)
    assert rows["slope"].iloc[0] == pytest.approx(slope, rel=1e-9)
    assert rows["intercept"].iloc[0] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
    assert rows["r"].iloc[0] == pytest.approx(np.corrcoef(theo, ordered)[0, 1], rel=1e-9)


def test_density_matches_brute_force(spark):
    vals = _values(5, 400)
    got = profile.density_curve(_frame(spark, vals), ["v"], points=200).orderBy("point").toPandas()
    n, s = len(vals), np.std(vals, ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(vals.min(), vals.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert got["x"].to_numpy() == pytest.approx(xs, rel=1e-12)
    assert got["density"].to_numpy() == pytest.approx(dens, rel=1e-9)


def test_auto_bins_follow_the_narrower_rule(spark):
    vals = _values(6, 500)
    got = profile.auto_histogram(_frame(spark, vals), ["v"]).toPandas()
    n, span = len(vals), vals.max() - vals.min()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    width = min(span / (math.log2(n) + 1), 2 * (q3 - q1) * n ** (-1 / 3))
    bins = max(1, math.ceil(span / width))
    assert got["bins"].iloc[0] == bins and len(got) == bins and got["count"].sum() == n


def test_timestamp_summary_truncates_toward_past(spark):
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    micros = [0, 1, 2, 10_000_001]
    df = spark.createDataFrame([(base + dt.timedelta(microseconds=m),) for m in micros] + [(None,)], "t timestamp")
    row = profile.describe_timestamps(df, ["t"]).first()
    as_micros = lambda t: round((t.replace(tzinfo=dt.timezone.utc) - base).total_seconds() * 1e6)
    assert row["count"] == 4
    assert as_micros(row["mean"]) == math.floor(sum(micros) / 4)
    assert as_micros(row["p25"]) == math.floor(0 + 0.75 * (1 - 0))
    assert as_micros(row["p75"]) == math.floor(2 + 0.25 * (10_000_001 - 2))


def test_approx_quantiles_within_rank_error(spark):
    vals = _values(7, 5000)
    got = profile.approx_quantile_table(_frame(spark, vals, with_nulls=False), ["v"]).first()
    ordered = np.sort(vals)
    n = len(vals)
    for name, p in zip(profile.APPROX_NAMES, profile.APPROX_PROBS):
        ranks = np.nonzero(ordered == got[name])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - p * n)) <= math.ceil(0.001 * n)


def test_categorical_summary_counts_and_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    row = profile.describe_categorical(df, ["s"]).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_sketch_estimates_within_five_percent(spark, sf001):
    from shoplens.functions.columns import utc_date
    from shoplens.plans import common, sales, traffic
    from shoplens.sources.tables import read_table

    events = read_table(spark, sf001, "web_events")
    exact = events.groupBy(utc_date(F.col("created_at")).alias("event_date")).agg(
        F.count_distinct("session_id").alias("s"), F.count_distinct("ip_address").alias("i"),
        F.count_distinct("user_id").alias("u"))
    joined = traffic.approx_event_visitors_by_day(spark, sf001).join(exact, "event_date", "full")
    assert joined.count() == exact.count()
    for est, ex in [("sessions_estimate", "s"), ("ips_estimate", "i"), ("users_estimate", "u")]:
        assert joined.where(F.abs(F.col(est) - F.col(ex)) > 0.05 * F.col(ex)).count() == 0
    monthly = common.analysis(spark, sf001).groupBy("order_month").agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("order_id").alias("o"))
    joined = sales.approx_distinct_users_by_month(spark, sf001).join(monthly, "order_month", "full")
    assert joined.where((F.abs(F.col("users_estimate") - F.col("u")) > 0.05 * F.col("u"))
                        | (F.abs(F.col("orders_estimate") - F.col("o")) > 0.05 * F.col("o"))).count() == 0
