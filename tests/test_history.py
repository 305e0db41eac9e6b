"""Stored tables built from order versions, and reports as of an earlier moment. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from order_insights.operators.versions import known_at
from order_insights.plans import history, pay_runs
from order_insights.sources.schemas import DELIVERIES, ORDERS, SCHEMAS
from order_insights.sources.tables import Tables


def _at(day, hour=12, month=1):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    """Rows of order, customer, restaurant, date, status, amount and arrival."""
    full = [(o, c, r, "rice", d, "12:00", s, None if a is None else Decimal(a), t) for o, c, r, d, s, a, t in rows]
    return spark.createDataFrame(full, SCHEMAS[ORDERS])


def _deliveries(spark, rows):
    return spark.createDataFrame([(d, o, "Delivered", "13:00", r, t) for d, o, r, t in rows], SCHEMAS[DELIVERIES])


def _tree(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


DAY = dt.date(2024, 1, 1)
FIRST = (1, 7, 5, DAY, "Pending", "10", _at(1))
LATE = (1, 7, 5, DAY, "Cancelled", "10", _at(2))  # arrives after AGAIN in some orders of batches
AGAIN = (1, 7, 5, DAY, "Pending", "10", _at(3))
OTHER = (2_500_000, 8, 5, DAY, "Completed", "3", _at(1))


@pytest.mark.parametrize("batches", [[[FIRST, LATE, AGAIN, OTHER]], [[FIRST, OTHER], [AGAIN], [LATE], [AGAIN, FIRST]], [[AGAIN, AGAIN], [OTHER, FIRST], [LATE]]])
def test_late_version_splits_a_state(spark, tmp_path, batches):
    for batch in batches:
        history.update_order_history(spark, _orders(spark, batch), str(tmp_path))
    rows = history.read_order_history(spark, str(tmp_path)).withColumns({c: F.unix_timestamp(c) for c in ("valid_from", "valid_to")})
    found = sorted((r.order_id, r.order_status, r.valid_from, r.valid_to) for r in rows.collect())
    one, two, three = (_at(d).timestamp() for d in (1, 2, 3))
    assert found == [(1, "Cancelled", two, three), (1, "Pending", one, two), (1, "Pending", three, None), (2_500_000, "Completed", one, None)]
    then = history.read_order_history(spark, str(tmp_path), as_of=_at(2)).collect()
    assert sorted((r.order_id, r.order_status) for r in then) == [(1, "Cancelled"), (2_500_000, "Completed")]


def test_repeated_version_continues_a_state(spark, tmp_path):
    history.update_order_history(spark, _orders(spark, [FIRST, AGAIN]), str(tmp_path))
    assert [r.valid_to for r in history.read_order_history(spark, str(tmp_path)).collect()] == [None]
    before = _tree(tmp_path / "versions")
    history.update_order_history(spark, _orders(spark, [AGAIN]), str(tmp_path))
    assert _tree(tmp_path / "versions") == before  # nothing is stored twice


def test_states_are_written_where_the_versions_of_an_order_meet(spark, tmp_path, monkeypatch):
    rows = [FIRST, FIRST, LATE, OTHER, (None, 7, None, None, None, None, _at(1)), (None, 7, None, None, "x", None, _at(2)), (None, 7, None, None, "x", None, _at(3))]
    plans, write = [], history.replace_parts
    monkeypatch.setattr(history, "replace_parts", lambda states, *where: (plans.append(states._jdf.queryExecution().executedPlan().toString()), write(states, *where)))
    for batch in (rows, rows[3:], [AGAIN]):
        history.update_order_history(spark, _orders(spark, batch), str(tmp_path))
    states = history.read_order_history(spark, str(tmp_path)).select("order_id", "order_status", F.day("valid_from"), F.day("valid_to"))
    want = [(None, "x", 2, None), (None, None, 1, 2), (1, "Cancelled", 2, 3), (1, "Pending", 1, 2), (1, "Pending", 3, None), (2_500_000, "Completed", 1, None)]
    assert sorted(map(tuple, states.collect()), key=repr) == sorted(want, key=repr)
    assert [plan.count("Exchange ") for plan in plans] == [1, 1, 1]


def test_correction_rewrites_only_its_days(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    start = [(k, k % 3, 5, d, "Completed", "10", _at(4)) for k, d in enumerate([*days, *days, None])]
    update = lambda rows: history.update_daily_sales(spark, _orders(spark, rows), str(tmp_path))
    read = lambda: {(r.order_date, r.restaurant_id): (r.orders, r.revenue, r.customers) for r in history.read_daily_sales(spark, str(tmp_path)).collect()}
    update(start)
    assert read() == {(d, 5): (2, 20, 1) for d in days} | {(None, 5): (1, 10, 1)}
    before = _tree(tmp_path / "days")
    moved = [(0, 0, 6, days[1], "Completed", "4", _at(5)), (3, 0, 5, days[1], "Completed", None, _at(5))]
    update(moved)
    want = {(days[1], 5): (3, 20, 2), (days[1], 6): (1, 4, 1), (days[2], 5): (2, 20, 1), (None, 5): (1, 10, 1)}
    assert read() == want  # the first day lost both of its orders
    after = _tree(tmp_path / "days")
    same = {f for f in before if after.get(f) == before[f]}
    assert {f.split("order_date=")[1].split("/")[0] for f in same} == {"2024-01-03", "__HIVE_DEFAULT_PARTITION__"}
    update(moved)
    update(start)
    assert read() == want


@pytest.mark.parametrize(
    "update, read",
    [(history.update_order_history, history.read_order_history), (history.update_daily_sales, history.read_daily_sales)],
)
def test_batches_in_any_order_give_one_table(spark, data_root, tmp_path, update, read):
    orders = Tables(spark, os.path.join(data_root, "odd")).orders.where("order_date >= '2024-12-10' or order_date is null")
    part = F.pmod(F.hash("order_id", "loaded_at"), F.lit(3))
    for name, order in (("once", [None]), ("forward", [0, 1, 2]), ("backward", [2, 1, 0, 1])):
        for k in order:
            update(spark, orders if k is None else orders.where(part == k), str(tmp_path / name), 500)
    results = [sorted(map(repr, read(spark, str(tmp_path / name)).collect())) for name in ("once", "forward", "backward")]
    assert results[0] and results[0] == results[1] == results[2]


def test_restatement_of_late_and_moved_orders(spark):
    january, february = dt.date(2024, 1, 20), dt.date(2024, 2, 10)
    rows = [
        (1, 1, 1, january, "Completed", "100", _at(20)),
        (2, 1, 1, january, "Completed", "50", _at(20)),
        (2, 1, 1, january, "Completed", "60", _at(3, month=2)),  # corrected after January closed
        (3, 1, 1, january, "Completed", "7", _at(5, month=2)),  # late
        (4, 1, 1, january, "Completed", "30", _at(20)),
        (4, 1, 1, february, "Completed", "30", _at(10, month=2)),  # moved to February before that closed
        (5, 1, 1, january, "Completed", None, _at(2, 0, month=2)),  # known exactly at closing
        (5, 1, 1, january, "Completed", None, _at(2, 0, month=2)),
        (6, 1, 1, None, "Completed", "1000", _at(20)),
    ]
    found = {r.month: tuple(r)[1:] for r in history.monthly_sales_restatement(_orders(spark, rows)).collect()}
    assert found == {dt.date(2024, 1, 1): (180, 167, 7, -20), dt.date(2024, 2, 1): (30, 30, 0, 0)}


def test_amount_known_when_reported(spark):
    orders = _orders(spark, [(1, 1, 1, DAY, "x", "10", _at(1)), (1, 1, 1, DAY, "x", None, _at(2)), (1, 1, 1, DAY, "x", "12", _at(3)), (1, 1, 1, DAY, "x", "12", _at(3))])
    attempts = _deliveries(spark, [(1, 1, 9, _at(1, 11)), (2, 1, 9, _at(1)), (3, 1, 9, _at(2)), (4, 1, 9, _at(4)), (5, 99, 9, _at(4)), (6, None, 9, _at(4)), (4, 1, 9, _at(4))])
    found = history.amount_known_at_delivery(orders, attempts)
    rows = {r.delivery_id: (r.known_since is not None, r.amount_known, r.amount_now, r.amount_change) for r in found.collect()}
    assert rows == {1: (False, None, 12, None), 2: (True, 10, 12, 2), 3: (True, None, 12, None), 4: (True, 12, 12, 0), 5: (False, None, None, None), 6: (False, None, None, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_known_at_equals_a_search(spark):
    versions = spark.range(300).selectExpr("id % 7 as k", "timestamp_seconds(hash(id) % 50) as at", "hash(id) % 50 as v").distinct()
    events = spark.range(200).selectExpr("id % 9 as k", "timestamp_seconds(hash(id, 1) % 60) as seen", "id as e")
    stored = [(r.k, r.at, r.v) for r in versions.collect()]
    for r in known_at(events, "seen", versions, "k", "at", F.col("v")).collect():
        earlier = max(((at, v) for k, at, v in stored if k == r.k and at <= r.seen), default=(None, None))
        latest = max(((at, v) for k, at, v in stored if k == r.k), default=(None, None))
        assert (r.known_since, r.known, r.latest) == (*earlier, latest[1])


def test_later_changes_are_settled_by_the_next_run(spark, tmp_path):
    january, february = dt.date(2024, 1, 20), dt.date(2024, 2, 10)
    orders = [(1, 1, 1, january, "x", "100", _at(20)), (2, 1, 1, february, "x", "50", _at(10, month=2))]
    attempts = [(1, 1, 9, _at(20)), (2, 2, 9, _at(10, month=2))]
    read = lambda: {(r.rider_id, r.month.month): (r.earned, r.adjustment, r.payout, r.due_to_date) for r in pay_runs.read_pay_runs(spark, str(tmp_path)).collect()}
    run = lambda **more: pay_runs.add_pay_runs(spark, _orders(spark, orders), _deliveries(spark, attempts), str(tmp_path), **more)
    run(closed_by=_at(1, month=2))
    assert read() == {}  # January closes a day later
    run(closed_by=_at(2, month=2))
    assert read() == {(9, 1): (8, 0, 8, 8)}
    orders += [(1, 1, 1, january, "x", "40", _at(5, month=2)), (3, 1, 1, january, "x", "10", _at(6, month=2))]
    attempts += [(3, 3, 8, _at(6, month=2))]
    run()
    run()
    want = {(9, 1): (8, 0, 8, 8), (9, 2): (4, Decimal("-4.80"), Decimal("-0.80"), Decimal("7.20")), (8, 2): (0, Decimal("0.80"), Decimal("0.80"), Decimal("0.80"))}
    assert read() == want
    # A row that claims an earlier arrival than the last run should have known it: the next run settles it.
    orders += [(4, 1, 1, january, "x", "100", _at(21)), (5, 1, 1, dt.date(2024, 3, 1), "x", None, _at(1, month=3))]
    attempts += [(4, 4, 9, _at(21))]
    run()
    assert read() == want | {(9, 3): (0, 8, 8, Decimal("15.20"))}


def test_tables_without_orders_are_empty(spark, tmp_path):
    for update, read in ((history.update_order_history, history.read_order_history), (history.update_daily_sales, history.read_daily_sales)):
        update(spark, _orders(spark, []), str(tmp_path / update.__name__))
        assert read(spark, str(tmp_path / update.__name__)).count() == 0
