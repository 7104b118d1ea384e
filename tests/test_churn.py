"""Churn risk on small made-up order histories."""

from __future__ import annotations

from shoplens.functions.columns import MICROS_PER_DAY
from shoplens.operators.churn import churn_risk

COLUMNS = "user_id long, order_id long, at long, signup long, user_age int, gender string, traffic_source string"


def _orders(spark, days_by_user):
    rows = [
        (user, user * 1000 + i, day * MICROS_PER_DAY, None, 30 if user % 2 else None, "F", None)
        for user, days in days_by_user.items() for i, day in enumerate(days)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _risks(orders, day):
    return {r.user_id: (r.churn_probability, r.churned) for r in churn_risk(orders, day * MICROS_PER_DAY).collect()}


def test_regular_buyers_get_lower_risks_and_later_orders_change_none(spark):
    history = {u: list(range(u, 1000, 50)) for u in range(1, 31)} | {u: [u * 5] for u in range(31, 61)}
    found = _risks(_orders(spark, history), 700)
    assert set(found) == set(range(1, 61))
    assert max(found[u][0] for u in range(1, 31)) < min(found[u][0] for u in range(31, 61))
    assert all(found[u][1] == (u > 30) for u in found)

    before = _risks(_orders(spark, {u: [d for d in days if d < 700] for u, days in history.items()}), 700)
    assert all(abs(before[u][0] - found[u][0]) < 1e-9 and before[u][1] == 1 for u in found)


def test_without_history_every_risk_is_even(spark):
    assert _risks(_orders(spark, {1: [100], 2: [120, 300]}), 150) == {1: (0.5, 1), 2: (0.5, 0)}
    assert _risks(_orders(spark, {1: [100]}).limit(0), 150) == {}
