"""Recommendations, dish sets, rider load and survival on small rows made up for the tests."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from order_insights.plans import rider_load, survival, tastes
from order_insights.sources.schemas import DELIVERIES, ORDERS, SCHEMAS
from order_insights.sources.tables import Tables

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _eaten(spark, rows):
    return spark.createDataFrame([(k, c, 1, dish, d, "12:00", "Completed", Decimal(1), NOW) for k, (c, dish, d) in enumerate(rows)], SCHEMAS[ORDERS])


def test_recommendations_follow_customers_with_the_same_favourite(spark):
    day, late = dt.date(2024, 1, 1), dt.date(2024, 11, 1)
    rows = [(c, x, day) for c in range(1, 40) for x in ("tea", "TEA", "cake")] + [(c, x, day) for c in range(40, 100) for x in ("beer", "beer", "nuts")]
    rows += [(200, "  tea ", day), (201, "beer", day), (201, None, day), (202, " ", day), (None, "pie", day), (203, "late only", late)]
    found = tastes.dish_recommendations(_eaten(spark, rows), k=2).collect()
    picks = {c: [r.dish for r in sorted(found, key=lambda r: r.recommendation_rank) if r.customer_id == c] for c in (1, 200, 201, 202, 203)}
    assert picks == {1: ["beer", "nuts"], 200: ["cake", "beer"], 201: ["nuts", "tea"], 202: [], 203: []}


def test_everyone_gets_as_many_new_dishes_as_there_are(spark, data_root):
    orders = Tables(spark, os.path.join(data_root, "odd")).orders
    known, dishes = {}, set()
    for r in tastes.dishes_by_customer(orders.where("order_date < '2024-10-01'")).collect():
        known.setdefault(r.customer_id, set()).add(r.dish)
        dishes.add(r.dish)
    found = {}
    for r in tastes.dish_recommendations(orders, k=7, neighbours=3).collect():
        found.setdefault(r.customer_id, []).append((r.recommendation_rank, r.dish))
    assert found.keys() == {c for c in known if len(dishes - known[c])}
    for c, picks in found.items():
        assert sorted(n for n, _ in picks) == list(range(1, min(7, len(dishes - known[c])) + 1))
        assert not known[c] & {d for _, d in picks} and len({d for _, d in picks}) == len(picks)


def test_each_task_gets_a_fixed_number_of_customers(spark):
    day = dt.date(2024, 1, 1)
    orders = _eaten(spark, [(c, x, day) for c in range(60) for x in ("tea", "cake", "pie", f"soup {c % 7}")])
    few = tastes.dish_recommendations(orders, customers_a_task=10)
    assert ", 7), REPARTITION_BY_NUM" in few._jdf.queryExecution().executedPlan().toString()
    assert sorted(few.collect()) == sorted(tastes.dish_recommendations(orders).collect())


@pytest.mark.parametrize("least", ["0.25", "0.3"])
def test_dish_sets_equal_all_combinations(spark, least):
    menu = ["a", "b", "c", "d", "e"]
    baskets = {c: {menu[(c * k) % 5] for k in range(1 + c % 4)} | {menu[c % 3]} for c in range(1, 21)}
    rows = [(c, x.upper() if c % 2 else f" {x} ", dt.date(2024, 1, 1)) for c, basket in baskets.items() for x in basket]
    counts = Counter(s for b in baskets.values() for n in range(1, 6) for s in combinations(sorted(b), n))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= Decimal(least) * 20}
    found = tastes.dishes_ordered_together(_eaten(spark, [*rows, *rows]), least).collect()
    assert want and {tuple(r.dishes): r.customers for r in found} == want
    for r in found:
        chance = 1.0
        for dish in r.dishes:
            chance *= counts[(dish,)] / 20
        assert r.support == r.customers / 20 and abs(r.lift - r.support / chance) < 1e-9


def test_dish_sets_do_not_read_the_orders_again(spark):
    orders = _eaten(spark, [(c, x, dt.date(2024, 1, 1)) for c in range(20) for x in ("tea", "cake", "pie")])
    found = tastes.dishes_ordered_together(orders)
    assert found.inputFiles() and found.count() == 4
    assert tastes.dishes_ordered_together(orders.limit(0)).count() == 0


def test_orders_on_hand(spark):
    day = dt.date(2024, 5, 1)
    spans = {1: ("12:00", "12:30"), 2: ("12:10", "12:40"), 3: ("12:30", "12:50"), 4: ("23:50", "00:10"), 5: ("09:00", "09:00"), 6: ("oops", "10:00")}
    orders = spark.createDataFrame([(o, 1, 1, "x", day, s, "Completed", Decimal(1), NOW) for o, (s, _) in spans.items()], SCHEMAS[ORDERS])
    done = [(o, o, "Delivered", u, 7, NOW) for o, (_, u) in spans.items()] + [(20, 1, "Delivered", "12:20", 7, NOW), (21, 1, "Not Delivered", "13:00", 7, NOW), (22, 2, "Delivered", "12:40", None, NOW)]
    found = rider_load.rider_concurrent_orders(orders, spark.createDataFrame(done, SCHEMAS[DELIVERIES]))
    rows = found.withColumn("most_from", F.date_format("most_from", "dd HH:mm")).orderBy("day").collect()
    assert [tuple(r) for r in rows] == [(7, day, 4, 2, "01 12:10"), (7, dt.date(2024, 5, 2), 1, 1, "02 00:00")]


def test_survival_counts_active_customers_as_censored(spark):
    orders = {1: ["2022-01", "2022-03"], 2: ["2022-01"], 3: ["2022-02", "2024-01"], 4: ["2022-12", "2023-06"], 5: ["2023-02", "2024-01"]}
    rows = [(c, "x", dt.date.fromisoformat(m + "-15")) for c, months in orders.items() for m in months]
    found = [tuple(r) for r in survival.customer_survival(_eaten(spark, rows)).orderBy("n").collect()]
    # The cut-off is January 2023: 1 and 2 stopped after 2 and 0 months, 3 and 4 are censored at 11 and 1, 5 came later.
    assert [r[:4] for r in found[:4]] == [(0, 4, 1, 0), (1, 3, 0, 1), (2, 2, 1, 0), (3, 1, 0, 0)]
    assert found[-1][:4] == (11, 1, 0, 1) and [round(r[4], 6) for r in found[:3]] == [0.75, 0.75, 0.375]
    assert survival.customer_survival(_eaten(spark, rows).limit(0)).count() == 0
