"""Jobs that persist tables: typed ingest, integrity report, cleaning, current state, nightly refresh.

Each job writes under an output folder it is given and returns a small
summary DataFrame. Writes use ``overwrite`` on fresh paths, so a rerun
replaces rather than appends. Counts are read back from what was written
(Parquet footers), so each input is scanned once per written table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import clock_interval, clock_micros_sql, clock_text
from ..sources.schemas import CLOCK_COLUMNS, TABLES
from ..sources.snapshots import merge_latest, read_current
from ..sources.tables import Tables, stored
from . import cities, customers, demand, quality, restaurants, riders, text

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
    ]
)


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def typed_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that pass typing, with clock text turned into time since midnight."""
    out = df.where(quality.typing_passes(table))
    for t, col in CLOCK_COLUMNS:
        if t == table:
            out = out.withColumn(col, clock_interval(F.col(col)))
    return out


def quarantined_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that fail typing, raw, with the failing columns and reasons."""
    failures = quality._failure_array(table)
    reasons = F.transform(
        failures,
        lambda f: F.struct(
            f["column_name"].alias("column_name"),
            F.when(f["column_name"].isin([c for t, c in CLOCK_COLUMNS if t == table]), F.lit("invalid clock text"))
            .otherwise(F.lit("text too long"))
            .alias("reason"),
        ),
    )
    return df.where(~quality.typing_passes(table)).select(
        F.lit(table).alias("table_name"), *df.columns, reasons.alias("failures")
    )


def ingest_typed_tables(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Write typed tables and quarantined rows; one count row per table."""
    rows = []
    for table in TABLES:
        raw = tables[table]
        typed_path = os.path.join(out_dir, "typed", table)
        quarantine_path = os.path.join(out_dir, "quarantine", table)
        typed_rows(raw, table).write.mode("overwrite").parquet(typed_path)
        quarantined_rows(raw, table).write.mode("overwrite").parquet(quarantine_path)
        loaded = _count(spark, typed_path)
        held = _count(spark, quarantine_path)
        rows.append((table, loaded + held, loaded, held))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


class TypedTables(Tables):
    """The typed tables in a folder, with times as clock text again, as every analysis reads them."""

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(os.path.join(self.tables_dir, name))
        for table, column in CLOCK_COLUMNS:
            if table == name:
                df = df.withColumn(column, clock_text(column))
        return df


INTEGRITY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("violating_rows", T.LongType()),
    ]
)


class IntegrityError(RuntimeError):
    """Raised when integrity checks find violations and the run is asked to fail."""


def validate_integrity(
    spark: SparkSession, tables: Tables, out_dir: str, fail: bool = False, checks_at_once: int = 4
) -> DataFrame:
    """Write the violating rows of every check and return a count per check.

    ``checks_at_once`` checks run side by side, as many of them are small.
    """

    def write(check: tuple[str, str, str, Callable[[], DataFrame]]) -> tuple[str, str, str, int]:
        table, column, rule, violating_rows = check
        path = os.path.join(out_dir, "violations", f"{table}.{column}.{rule}")
        violating_rows().write.mode("overwrite").parquet(path)
        return table, column, rule, _count(spark, path)

    with ThreadPoolExecutor(checks_at_once) as pool:
        rows = list(pool.map(write, quality.integrity_checks({t: tables[t] for t in TABLES})))
    result = spark.createDataFrame(rows, INTEGRITY_SCHEMA)
    if fail and any(r[3] > 0 for r in rows):
        raise IntegrityError(f"{sum(1 for r in rows if r[3] > 0)} integrity checks failed; see {out_dir}/violations")
    return result


CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("incomplete_customers", T.LongType()),
        T.StructField("incomplete_restaurants", T.LongType()),
        T.StructField("incomplete_orders", T.LongType()),
        T.StructField("orders_written", T.LongType()),
    ]
)


def clean_orders(spark: SparkSession, tables: Tables, out_dir: str) -> tuple[DataFrame, str]:
    """Audit missing values, write the cleaned orders and the incomplete rows.

    Returns the one-row audit and the path of the cleaned order table. The raw
    table is only read.
    """
    cleaned_path = os.path.join(out_dir, "cleaned_orders")
    audit_path = os.path.join(out_dir, "incomplete_orders")
    quality.drop_incomplete_orders(tables.orders).write.mode("overwrite").parquet(cleaned_path)
    quality.incomplete_orders(tables.orders).write.mode("overwrite").parquet(audit_path)
    customers_missing = quality.incomplete_customers(tables.diners).first()[0]
    restaurants_missing = quality.incomplete_restaurants(tables.outlets).first()[0]
    row = (customers_missing, restaurants_missing, _count(spark, audit_path), _count(spark, cleaned_path))
    return spark.createDataFrame([row], CLEAN_SCHEMA), cleaned_path


def current_state(spark: SparkSession, updates: DataFrame, table_dir: str, key: str, version_col: str) -> DataFrame:
    """Merge versions into the keyed current-state table and return its newest snapshot."""
    merge_latest(spark, table_dir, updates, key, version_col)
    return read_current(spark, table_dir, updates.schema)


#: Every business report. A report's table parameters are named as the tables in ``build_report``.
REPORTS: tuple[Callable[..., DataFrame], ...] = (
    customers.top_dishes_for_customer,
    customers.high_value_customers,
    customers.customer_lifetime_value,
    customers.high_value_customers_by_name,
    customers.frequent_customer_aov,
    customers.churned_customers,
    customers.customer_spend_ratio,
    customers.customer_segments,
    customers.cohort_activity,
    customers.customer_360,
    customers.monthly_retention,
    customers.customer_reactivation,
    demand.peak_time_slots,
    demand.peak_day_per_restaurant,
    demand.seasonal_demand,
    demand.monthly_sales_trend,
    restaurants.top_restaurant_per_city,
    restaurants.top_dish_per_city,
    restaurants.undelivered_orders,
    restaurants.undelivered_orders_null_safe,
    restaurants.undelivered_orders_by_city,
    restaurants.cancellation_rate_yoy,
    restaurants.underperforming_restaurants,
    restaurants.restaurant_monthly_growth,
    restaurants.restaurant_monthly_growth_no_year,
    restaurants.restaurant_scorecard,
    restaurants.restaurant_cumulative_revenue,
    restaurants.restaurant_repeat_rate,
    riders.delivery_durations,
    riders.rider_avg_delivery_time,
    riders.rider_efficiency,
    riders.rider_ratings,
    riders.rider_ratings_lowercase,
    riders.rider_five_star_rate,
    riders.rider_monthly_earnings,
    riders.rider_monthly_earnings_unrounded,
    riders.rider_monthly_statement,
    riders.first_attempt_success_rate,
    riders.rider_shift_coverage,
    riders.rider_hourly_load,
    riders.courier_tenure_speed,
    cities.city_revenue_ranking,
    cities.city_revenue_ranking_for_year,
    cities.recoverable_revenue,
    cities.restaurant_revenue_at_risk,
    cities.revenue_rollup_city_restaurant,
    cities.city_operations_summary,
    cities.slot_delivery_speed,
    cities.executive_monthly_kpis,
    cities.delivery_attempt_funnel,
    text.dish_popularity_normalised,
    text.menu_price_drift,
    text.orders_outside_opening_hours,
)


def build_report(
    report: Callable[..., DataFrame], orders: DataFrame, tables: Tables, deliveries: DataFrame | None = None
) -> DataFrame:
    """One report with its default parameters over the given (cleaned) orders, deliveries if given, and the other tables."""
    given = {
        "orders": orders,
        "deliveries": tables.deliveries if deliveries is None else deliveries,
        "diners": tables.diners,
        "outlets": tables.outlets,
        "couriers": tables.couriers,
    }
    return report(**{name: given[name] for name in signature(report).parameters if name in given})


REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def nightly_report_refresh(
    spark: SparkSession, tables: Tables, out_dir: str, fail_on_violation: bool = False, reports_at_once: int = 4
) -> DataFrame:
    """Load and type the tables, validate them, clean orders, then rewrite every report.

    The raw tables are read by the typing step only. Every later step reads the
    typed tables, and every report the cleaned orders, so rows in quarantine
    reach no report. ``reports_at_once`` reports run side by side, so that small
    ones fill the cores that the last tasks of others leave idle. Returns one row
    per written output.
    """
    log = []
    summary = ingest_typed_tables(spark, tables, os.path.join(out_dir, "ingest"))
    for r in summary.collect():
        log.append(("ingest", r.table_name, r.rows_loaded))
    typed = TypedTables(spark, os.path.join(out_dir, "ingest", "typed"))
    checks = validate_integrity(spark, typed, os.path.join(out_dir, "integrity"), fail=fail_on_violation)
    log.append(("validate", "violations", sum(r.violating_rows for r in checks.collect())))
    audit, cleaned_path = clean_orders(spark, typed, os.path.join(out_dir, "clean"))
    log.append(("clean", cleaned_path, audit.first().orders_written))
    cleaned = spark.read.schema(typed.orders.schema).parquet(cleaned_path)
    deliveries = stored(typed.deliveries, "report-deliveries")  # times as text once, not in every report

    def write(report: Callable[..., DataFrame]) -> tuple[str, str, int]:
        path = os.path.join(out_dir, "reports", report.__name__)
        build_report(report, cleaned, typed, deliveries).write.mode("overwrite").parquet(path)
        return "report", report.__name__, _count(spark, path)

    with ThreadPoolExecutor(reports_at_once) as pool:
        log.extend(pool.map(write, REPORTS))
    return spark.createDataFrame(log, REFRESH_SCHEMA)


# Reference SQL (DuckDB) over the raw tables.

CURRENT_ORDERS_UPSERT_SQL = """
SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM food_orders)
WHERE rn = 1
"""

CURRENT_DELIVERIES_UPSERT_SQL = """
SELECT delivery_id, order_id, delivery_status, delivery_time, rider_id, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) AS rn FROM food_deliveries)
WHERE rn = 1
"""

CLEAN_ORDERS_JOB_SQL = """
SELECT
  (SELECT count(*) FROM diners WHERE customer_name IS NULL OR reg_date IS NULL) AS incomplete_customers,
  (SELECT count(*) FROM outlets WHERE restaurant_name IS NULL OR city IS NULL OR opening_hours IS NULL)
    AS incomplete_restaurants,
  (SELECT count(*) FROM food_orders WHERE order_item IS NULL OR order_date IS NULL OR order_time IS NULL
     OR order_status IS NULL OR total_amount IS NULL) AS incomplete_orders,
  (SELECT count(*) FROM food_orders WHERE order_item IS NOT NULL AND order_date IS NOT NULL
     AND order_time IS NOT NULL AND order_status IS NOT NULL AND total_amount IS NOT NULL) AS orders_written
"""

_OT = clock_micros_sql("order_time")
_DT = clock_micros_sql("delivery_time")

INGEST_TYPED_TABLES_SQL = f"""
WITH f AS (
  SELECT 'diners' AS table_name, coalesce(length(customer_name) > 100, false) AS bad FROM diners
  UNION ALL SELECT 'outlets', coalesce(length(restaurant_name) > 100, false) OR coalesce(length(city) > 50, false)
    OR coalesce(length(opening_hours) > 50, false) FROM outlets
  UNION ALL SELECT 'couriers', coalesce(length(rider_name) > 100, false) FROM couriers
  UNION ALL SELECT 'food_orders', coalesce(length(order_item) > 255, false) OR coalesce(length(order_status) > 20, false)
    OR (order_time IS NOT NULL AND {_OT} IS NULL) FROM food_orders
  UNION ALL SELECT 'food_deliveries', coalesce(length(delivery_status) > 20, false)
    OR (delivery_time IS NOT NULL AND {_DT} IS NULL) FROM food_deliveries)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_loaded,
  count(*) FILTER (WHERE bad) AS rows_quarantined
FROM f GROUP BY 1
"""

VALIDATE_INTEGRITY_SQL = """
WITH dup AS (
  SELECT 'diners' AS t, 'customer_id' AS c, customer_id AS k FROM diners
  UNION ALL SELECT 'outlets', 'restaurant_id', restaurant_id FROM outlets
  UNION ALL SELECT 'couriers', 'rider_id', rider_id FROM couriers
  UNION ALL SELECT 'food_orders', 'order_id', order_id FROM food_orders
  UNION ALL SELECT 'food_deliveries', 'delivery_id', delivery_id FROM food_deliveries
  UNION ALL SELECT 'food_deliveries', 'order_id', order_id FROM food_deliveries),
dup_counts AS (
  SELECT t, c, sum(n) FILTER (WHERE n > 1) AS v FROM (
    SELECT t, c, k, count(*) AS n FROM dup WHERE k IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
checks AS (
  SELECT 'diners' AS table_name, 'customer_name' AS column_name, 'not_null' AS rule,
    (SELECT count(*) FROM diners WHERE customer_name IS NULL) AS violating_rows
  UNION ALL SELECT 'outlets', 'restaurant_name', 'not_null', (SELECT count(*) FROM outlets WHERE restaurant_name IS NULL)
  UNION ALL SELECT 'couriers', 'rider_name', 'not_null', (SELECT count(*) FROM couriers WHERE rider_name IS NULL)
  UNION ALL SELECT 'food_orders', 'order_date', 'not_null', (SELECT count(*) FROM food_orders WHERE order_date IS NULL)
  UNION ALL SELECT 'food_orders', 'order_time', 'not_null', (SELECT count(*) FROM food_orders WHERE order_time IS NULL)
  UNION ALL SELECT 'food_orders', 'total_amount', 'not_null', (SELECT count(*) FROM food_orders WHERE total_amount IS NULL)
  UNION ALL SELECT t, c, 'duplicate_key', coalesce(v, 0) FROM dup_counts
  UNION ALL SELECT 'food_orders', 'customer_id', 'orphan', (SELECT count(*) FROM food_orders o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diners p WHERE p.customer_id = o.customer_id))
  UNION ALL SELECT 'food_orders', 'restaurant_id', 'orphan', (SELECT count(*) FROM food_orders o
    WHERE o.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM outlets p WHERE p.restaurant_id = o.restaurant_id))
  UNION ALL SELECT 'food_deliveries', 'order_id', 'orphan', (SELECT count(*) FROM food_deliveries d
    WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders p WHERE p.order_id = d.order_id))
  UNION ALL SELECT 'food_deliveries', 'rider_id', 'orphan', (SELECT count(*) FROM food_deliveries d
    WHERE d.rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM couriers p WHERE p.rider_id = d.rider_id)))
SELECT table_name, column_name, rule, CAST(violating_rows AS BIGINT) AS violating_rows FROM checks
"""
