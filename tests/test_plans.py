"""Physical plans: filters reach the scan, no Python in the analyses, no forced fact broadcast."""

import os

import pytest

from order_insights import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_trailing_year_reaches_the_scan(spark, tables_dir):
    plan = _plan(jobs.top_restaurant_per_city(spark, tables_dir))
    assert "GreaterThanOrEqual(order_date" in plan


def test_year_filters_are_ranges_in_the_scan(spark, tables_dir):
    plan = _plan(jobs.city_revenue_ranking_for_year(spark, tables_dir))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in plan and "LessThan(order_date,2024-01-01" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(jobs.peak_time_slots(spark, tables_dir))
    assert "ReadSchema: struct<order_time:string>" in plan or "struct<order_time:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["undelivered_orders", "churned_customers", "cancellation_rate_yoy", "restaurant_scorecard", "customer_360",
     "executive_monthly_kpis", "rider_monthly_statement", "dish_popularity_normalised", "order_version_audit"],
)
def test_no_python_and_no_nested_loop_join(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
