"""Counted order-delivery pairs equal the row-by-row pairs, including a hot order id holding most rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from order_insights.operators.deliveries import counted_delivery_pairs, delivery_pairs, duration_sums
from order_insights.sources.schemas import SCHEMAS

from .compare import assert_same_rows


def _orders(spark):
    day = dt.date(2024, 5, 1)
    at = dt.datetime(2024, 5, 1)
    # made-up rows: order 1 is re-sent 40 times with two clocks; odd rows have NULL ids or bad clocks
    rows = [(1, 10, 100, "Dish", day, "12:00" if i % 3 else "12:05", "Placed", Decimal("4.00"), at) for i in range(40)]
    rows += [
        (2, 11, 100, "Dish", day, "23:50", "Placed", Decimal("2.00"), at),
        (2, 11, 100, "Dish", day, "23:50", "Placed", Decimal("2.00"), at),
        (3, 12, 101, "Dish", day, "25:00", "Placed", None, at),
        (None, 13, 101, "Dish", day, "10:00", "Placed", Decimal("1.00"), at),
        (4, 14, None, "Dish", None, "10:00", "Placed", Decimal("1.00"), at),
    ]
    return spark.createDataFrame(rows, SCHEMAS["food_orders"])


def _deliveries(spark):
    at = dt.datetime(2024, 5, 1)
    rows = [(i, 1, "Delivered", "12:18", 7, at) for i in range(10)]
    rows += [
        (20, 1, "Delivered", "11:00", 8, at),
        (21, 1, "Cancelled", "12:40", 8, at),
        (22, 2, "Delivered", "00:10", 9, at),
        (23, 3, "Delivered", "10:00", None, at),
        (24, None, "Delivered", "10:00", 9, at),
        (25, 4, "Delivered", "bad", 9, at),
        (26, 4, "delivered", "10:30", 9, at),
    ]
    return spark.createDataFrame(rows, SCHEMAS["food_deliveries"])


def test_counted_pairs_match_every_pair(spark):
    o, d = _orders(spark), _deliveries(spark)
    keys = ["order_id", "restaurant_id", "rider_id", "order_us", "delivery_us", "duration_us"]
    every = delivery_pairs(o, d, ["restaurant_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counted = counted_delivery_pairs(o, d, ["restaurant_id"]).groupBy(*keys).agg(F.sum("pairs").alias("n"))
    assert_same_rows(counted.collect(), every.collect(), "pairs")


def test_duration_sums_match_row_sums(spark):
    o, d = _orders(spark), _deliveries(spark)
    want = (
        delivery_pairs(o, d, [])
        .groupBy("rider_id")
        .agg(F.sum("duration_us").alias("s"), F.count("duration_us").alias("n"))
        .collect()
    )
    got = counted_delivery_pairs(o, d, []).groupBy("rider_id").agg(*duration_sums("s", "n")).collect()
    assert_same_rows(got, want, "sums")
    # rider 7: 10 attempts at 12:18 against 26 rows at 12:00 and 14 at 12:05
    by_rider = {r.rider_id: r for r in got}
    assert by_rider[7].n == 400
    assert by_rider[7].s == 10 * (26 * 18 + 14 * 13) * 60_000_000
