"""Estimates against exact counts and quantiles computed by DuckDB, within the stated errors."""

import math
import os

import pytest

from order_insights import jobs
from order_insights.functions.clock import duration_us_sql

from .compare import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_per_restaurant(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r.restaurant_id: r.distinct_customers for r in jobs.approx_distinct_customers_per_restaurant(spark, d).collect()}
    want = dict(
        duck(d)
        .execute(
            "SELECT restaurant_id, count(DISTINCT customer_id) FROM food_orders "
            "WHERE restaurant_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(want)
    for rid, exact in want.items():
        if exact < 100:
            assert got[rid] == exact, rid
        else:
            assert abs(got[rid] - exact) <= 0.05 * exact, rid


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_active_customers(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r.month: r.active_customers for r in jobs.approx_monthly_active_customers(spark, d).collect()}
    want = dict(
        duck(d)
        .execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) FROM food_orders "
            "WHERE order_date IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(want)
    for m, exact in want.items():
        assert abs(got[m] - exact) <= 0.02 * exact, m


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_time_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r.city: (r.p50_minutes, r.p90_minutes, r.p99_minutes) for r in jobs.approx_delivery_time_quantiles(spark, d).collect()}
    rows = (
        duck(d)
        .execute(
            f"SELECT r.city, CAST({duration_us_sql('o.order_time', 'd.delivery_time')} AS DOUBLE) / 60000000.0 "
            "FROM food_orders o JOIN food_deliveries d ON o.order_id = d.order_id "
            "JOIN outlets r ON o.restaurant_id = r.restaurant_id WHERE d.delivery_status = 'Delivered'"
        )
        .fetchall()
    )
    by_city = {}
    for city, m in rows:
        if m is not None:
            by_city.setdefault(city, []).append(m)
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        for est, q in zip(got[city], (0.5, 0.9, 0.99)):
            exact = _nearest_rank(values, q)
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9, (city, q)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_dishes(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    k = 20
    got = {r.dish: r.estimated_orders for r in jobs.heavy_hitter_dishes(spark, d).collect()}
    counts = dict(
        duck(d).execute("SELECT order_item, count(*) FROM food_orders WHERE order_item IS NOT NULL GROUP BY 1").fetchall()
    )
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(k, len(ranked)) - 1]
    assert len(got) <= 2 * k
    for dish, n in counts.items():
        if n >= 1.1 * kth:
            assert dish in got, dish
    for dish, est in got.items():
        assert counts[dish] >= 0.9 * kth
        assert abs(est - counts[dish]) <= 0.01 * counts[dish]
