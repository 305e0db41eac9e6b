"""Runnable jobs: each reads the tables from a folder and returns its result.

Every function here takes ``(spark, tables_dir)``, reads the five tables
under their declared schemas and calls the DataFrame operator with its
default parameters. Jobs that persist results write under a fresh folder
inside the cluster's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from .plans import approx, audits, cities, customers, demand, history, models, pay_runs, quality, refresh, restaurants, rider_load, riders, survival, tastes, text
from .sources.schemas import TABLES
from .streaming import feeds, late_orders, order_streams
from .sources.tables import Tables, new_run_dir, shared_dir


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# customers


def top_dishes_for_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.top_dishes_for_customer(t.orders, t.diners)


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.high_value_customers(t.orders, t.diners)


def frequent_customer_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.frequent_customer_aov(t.orders, t.diners)


def churned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churned_customers(_t(spark, tables_dir).orders)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(_t(spark, tables_dir).orders)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.customer_lifetime_value(t.orders, t.diners)


def high_value_customers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.high_value_customers_by_name(t.orders, t.diners)


def customer_spend_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend_ratio(_t(spark, tables_dir).orders)


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.cohort_activity(t.orders, t.diners)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.customer_360(t.orders, t.diners)


def customer_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_reactivation(_t(spark, tables_dir).orders)


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.monthly_retention(_t(spark, tables_dir).orders)


# demand


def peak_time_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.peak_time_slots(_t(spark, tables_dir).orders)


def peak_day_per_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return demand.peak_day_per_restaurant(t.orders, t.outlets)


def seasonal_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.seasonal_demand(_t(spark, tables_dir).orders)


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.monthly_sales_trend(_t(spark, tables_dir).orders)


# restaurants


def top_restaurant_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.top_restaurant_per_city(t.orders, t.outlets)


def top_dish_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.top_dish_per_city(t.orders, t.outlets)


def undelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.undelivered_orders(t.orders, t.outlets, t.deliveries)


def undelivered_orders_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.undelivered_orders_null_safe(t.orders, t.outlets, t.deliveries)


def undelivered_orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.undelivered_orders_by_city(t.orders, t.outlets, t.deliveries)


def cancellation_rate_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.cancellation_rate_yoy(t.orders, t.deliveries)


def underperforming_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.underperforming_restaurants(t.orders, t.deliveries)


def restaurant_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.restaurant_monthly_growth(t.orders, t.deliveries)


def restaurant_monthly_growth_no_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.restaurant_monthly_growth_no_year(t.orders, t.deliveries)


def restaurant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return restaurants.restaurant_scorecard(t.orders, t.outlets, t.deliveries)


def restaurant_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurants.restaurant_cumulative_revenue(_t(spark, tables_dir).orders)


# riders


def delivery_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.delivery_durations(t.orders, t.deliveries)


def rider_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_efficiency(t.orders, t.deliveries)


def rider_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_ratings(t.orders, t.deliveries)


def rider_ratings_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_ratings_lowercase(t.orders, t.deliveries)


def rider_monthly_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_monthly_earnings(t.orders, t.deliveries)


def rider_monthly_earnings_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_monthly_earnings_unrounded(t.orders, t.deliveries)


def rider_avg_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_avg_delivery_time(t.orders, t.deliveries)


def rider_five_star_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_five_star_rate(t.orders, t.deliveries)


def rider_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.rider_monthly_statement(t.orders, t.deliveries)


def first_attempt_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.first_attempt_success_rate(_t(spark, tables_dir).deliveries)


# cities


def city_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.city_revenue_ranking(t.orders, t.outlets)


def city_revenue_ranking_for_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.city_revenue_ranking_for_year(t.orders, t.outlets)


def recoverable_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.recoverable_revenue(t.orders, t.outlets, t.deliveries)


def restaurant_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.restaurant_revenue_at_risk(t.orders, t.outlets, t.deliveries)


def rider_shift_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour, delivered attempts against active riders."""
    t = _t(spark, tables_dir)
    return riders.rider_shift_coverage(t.orders, t.deliveries, t.outlets)


def revenue_rollup_city_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.revenue_rollup_city_restaurant(t.orders, t.outlets)


def slot_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.slot_delivery_speed(t.orders, t.outlets, t.deliveries)


def city_operations_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.city_operations_summary(t.orders, t.outlets, t.deliveries)


def executive_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.executive_monthly_kpis(t.orders, t.deliveries)


# data quality


def _all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return {name: t[name] for name in TABLES}


def incomplete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_customers(_t(spark, tables_dir).diners)


def incomplete_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_restaurants(_t(spark, tables_dir).outlets)


def incomplete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_orders(_t(spark, tables_dir).orders)


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_violations(_all(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_violations(_all(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_all(spark, tables_dir))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_violations(_all(spark, tables_dir))


# jobs that write tables


def drop_incomplete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned order table to a new location and return it, read back."""
    t = _t(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "drop_incomplete_orders"), "cleaned_orders")
    quality.drop_incomplete_orders(t.orders).write.mode("overwrite").parquet(path)
    return spark.read.schema(t.orders.schema).parquet(path)


def fill_missing_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order table with missing amounts set to 0.00 and return it, read back."""
    t = _t(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "fill_missing_amounts"), "orders_filled")
    quality.fill_missing_amounts(t.orders).write.mode("overwrite").parquet(path)
    return spark.read.schema(t.orders.schema).parquet(path)


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit, _ = refresh.clean_orders(spark, _t(spark, tables_dir), new_run_dir(spark, "clean_orders_job"))
    return audit


def ingest_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.ingest_typed_tables(spark, _t(spark, tables_dir), new_run_dir(spark, "ingest_typed_tables"))


def validate_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.validate_integrity(spark, _t(spark, tables_dir), new_run_dir(spark, "validate_integrity"))


def current_orders_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    table_dir = os.path.join(state_dir or new_run_dir(spark, "current_orders_upsert"), "current_orders")
    return refresh.current_state(spark, _t(spark, tables_dir).orders, table_dir, "order_id", "loaded_at")


def current_deliveries_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    table_dir = os.path.join(state_dir or new_run_dir(spark, "current_deliveries_upsert"), "current_deliveries")
    return refresh.current_state(spark, _t(spark, tables_dir).deliveries, table_dir, "delivery_id", "updated_at")


def order_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    table_dir = os.path.join(state_dir or new_run_dir(spark, "order_history"), "order_history")
    history.update_order_history(spark, _t(spark, tables_dir).orders, table_dir)
    return history.read_order_history(spark, table_dir)


def daily_sales_table(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    table_dir = os.path.join(state_dir or new_run_dir(spark, "daily_sales_table"), "daily_sales")
    history.update_daily_sales(spark, _t(spark, tables_dir).orders, table_dir)
    return history.read_daily_sales(spark, table_dir)


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.nightly_report_refresh(spark, _t(spark, tables_dir), new_run_dir(spark, "nightly_report_refresh"))


# what was known at an earlier moment


def monthly_sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_sales_restatement(_t(spark, tables_dir).orders)


def rider_pay_runs(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t, ledger_dir = _t(spark, tables_dir), os.path.join(state_dir or new_run_dir(spark, "rider_pay_runs"), "pay_runs")
    pay_runs.add_pay_runs(spark, t.orders, t.deliveries, ledger_dir)
    return pay_runs.read_pay_runs(spark, ledger_dir)


def amount_known_at_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.amount_known_at_delivery(t.orders, t.deliveries)


# audits, text and estimates


def order_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_version_audit(_t(spark, tables_dir).orders)


def order_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.order_delivery_reconciliation(t.orders, t.deliveries)


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arrival_audit(_t(spark, tables_dir).orders)


def dish_popularity_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.dish_popularity_normalised(_t(spark, tables_dir).orders)


def city_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)  # components checkpoint each round to the shared folder
    return text.city_spelling_groups(_t(spark, tables_dir).outlets)


def orders_outside_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return text.orders_outside_opening_hours(t.orders, t.outlets)


def approx_distinct_customers_per_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_per_restaurant(_t(spark, tables_dir).orders)


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_t(spark, tables_dir).orders)


def approx_delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return approx.approx_delivery_time_quantiles(t.orders, t.outlets, t.deliveries)


def heavy_hitter_dishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_dishes(_t(spark, tables_dir).orders)


# streams, run over the whole feed


def _stream_dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    run = state_dir or new_run_dir(spark, job)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def stream_order_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_order_ingest", state_dir)
    order_streams.ingest_orders(feeds.order_feed(spark, tables_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


def stream_first_order_versions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_first_order_versions", state_dir)
    order_streams.first_order_versions(feeds.order_feed(spark, tables_dir), out, ck).awaitTermination()
    return order_streams.read_first_versions(spark, out)


def hourly_orders_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "hourly_orders_stream", state_dir)
    order_streams.windowed_order_counts(
        feeds.order_feed(spark, tables_dir), out, ck, [], "1 hour", "1 hour", dt.timedelta(hours=2)
    ).awaitTermination()
    return order_streams.read_windows(spark, out, order_streams.HOURLY_SCHEMA)


def restaurant_load_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "restaurant_load_stream", state_dir)
    order_streams.windowed_order_counts(
        feeds.order_feed(spark, tables_dir), out, ck, ["restaurant_id"], "30 minutes", "10 minutes", dt.timedelta(hours=1)
    ).awaitTermination()
    return order_streams.read_windows(spark, out, order_streams.LOAD_SCHEMA_WITH_REVENUE).drop("revenue")


def customer_order_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "customer_order_sessions", state_dir)
    order_streams.customer_sessions(feeds.order_feed(spark, tables_dir), out, ck).awaitTermination()
    return order_streams.read_sessions(spark, out)


def delivery_sla_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "delivery_sla_stream", state_dir)
    events = order_streams.sla_feed(feeds.order_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    order_streams.delivery_sla(events, out, ck).awaitTermination()
    return order_streams.read_sla(spark, out)


def late_order_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "late_order_alerts", state_dir)
    events = late_orders.late_order_events(feeds.order_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    late_orders.late_order_alerts(events, out, ck).awaitTermination()
    return late_orders.read_alerts(spark, out)


# learned models


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return models.customer_rfm_segments(t.orders, t.diners)


def churn_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return models.churn_propensity_model(t.orders, t.diners)


def delivery_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return models.delivery_time_model(t.orders, t.outlets, t.deliveries)


def order_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return models.order_volume_forecast(t.orders, t.outlets)


# added analyses


def restaurant_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurants.restaurant_repeat_rate(_t(spark, tables_dir).orders)


def rider_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.rider_hourly_load(_t(spark, tables_dir).deliveries)


def delivery_attempt_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cities.delivery_attempt_funnel(t.orders, t.outlets, t.deliveries)


def menu_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.menu_price_drift(_t(spark, tables_dir).orders)


def courier_tenure_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return riders.courier_tenure_speed(t.orders, t.deliveries, t.couriers)


def rider_concurrent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rider_load.rider_concurrent_orders(t.orders, t.deliveries)


def customer_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.customer_survival(_t(spark, tables_dir).orders)


def dish_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tastes.dish_recommendations(_t(spark, tables_dir).orders)


def dishes_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tastes.dishes_ordered_together(_t(spark, tables_dir).orders)
