"""Stored tables that order versions keep up to date, and reports on what was known at an earlier moment.

- ``order_history``: every state an order has had, with the span of time it held.
- ``daily_sales``: orders, revenue and customers per day and restaurant.
- ``monthly_sales_restatement``: how far a month's sales moved after it was closed.
- ``amount_known_at_delivery``: the order amount known when each attempt was reported, beside the current one.

The two stored tables take any batch of order versions, early or late, once or repeatedly, and end up the same. Both keep
a ``VersionLog`` beside the table. A batch rewrites only the folders it affects. If its run is stopped, running it again
completes it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_start
from ..operators.relational import latest_per_key
from ..operators.versions import known_at, version_spans
from ..sources.schemas import ORDERS, SCHEMAS
from ..sources.version_log import PART, VersionLog, by_part, file_of, replace_parts

_HISTORY_COLUMNS = SCHEMAS[ORDERS].names[:-1]
_HISTORY_SCHEMA = T.StructType([*SCHEMAS[ORDERS].fields[:-1], *[T.StructField(c, T.TimestampType()) for c in ("valid_from", "valid_to")]])


def order_states(versions: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per state of an order: its values, ``valid_from`` and ``valid_to``.

    A version that repeats the values of the one before continues its state. Each version must come once, as in a
    ``VersionLog``. Columns ``dealt_by`` follow from the order's id; rows already dealt to tasks by them stay there.
    """
    by_time = Window.partitionBy(*dealt_by, "order_id").orderBy("loaded_at")
    opens = F.row_number().over(by_time) == 1
    for c in _HISTORY_COLUMNS[1:]:  # one by one: a struct of them would be sorted along with the row, at twice its size
        opens |= ~F.col(c).eqNullSafe(F.lag(c).over(by_time))
    opened = versions.withColumn("_opens", opens).where("_opens").drop("_opens")
    return opened.withColumn("valid_to", F.lead("loaded_at").over(by_time)).withColumnRenamed("loaded_at", "valid_from")


def update_order_history(spark: SparkSession, batch: DataFrame, table_dir: str, orders_per_part: int = 1_000_000) -> None:
    """Extend the history in ``table_dir`` by the order versions in ``batch``; a late version splits the span it falls in."""
    log = VersionLog(spark, os.path.join(table_dir, "versions"), SCHEMAS[ORDERS], "order_id", "loaded_at", orders_per_part)
    parts = log.add(batch)
    # An order's versions meet in the task that writes its states, so they are shuffled once.
    versions = by_part(log.rows(parts).withColumn("_file", file_of("order_id")), file="_file")
    replace_parts(order_states(versions, PART, "_file").drop("_file"), os.path.join(table_dir, "states"))


def read_order_history(spark: SparkSession, table_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The stored history, or only the states that held at the moment ``as_of``."""
    states = spark.read.schema(_HISTORY_SCHEMA).parquet(os.path.join(table_dir, "states")).select(*_HISTORY_SCHEMA.names)
    if as_of is None:
        return states
    return states.where((F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of))))


_SALES_COLUMNS = ("order_id", "customer_id", "restaurant_id", "order_date", "total_amount", "loaded_at")
_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("customers", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)


def daily_totals(current: DataFrame) -> DataFrame:
    """Orders, revenue and customers per day and restaurant from one row per order."""
    return current.groupBy("order_date", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _on_days(days: list[dt.date | None]) -> F.Column:
    known = [d for d in days if d is not None]
    return F.col("order_date").isin(known) | (F.col("order_date").isNull() if None in days else F.lit(False))


def update_daily_sales(spark: SparkSession, batch: DataFrame, table_dir: str, orders_per_part: int = 1_000_000) -> None:
    """Bring the daily sales in ``table_dir`` up to date with the order versions in ``batch``.

    Affected are the days that any version of the batch's orders names, as a correction can move an order from one day to
    another. These days are counted anew from their orders' current versions; the files of all others stay as they are.
    """
    schema = T.StructType([SCHEMAS[ORDERS][c] for c in _SALES_COLUMNS])
    log = VersionLog(spark, os.path.join(table_dir, "versions"), schema, "order_id", "loaded_at", orders_per_part)
    parts = log.add(batch)
    touched = batch.select(F.col("order_id").alias("_touched")).distinct()
    versions = log.rows(parts).join(touched, F.col("order_id").eqNullSafe(F.col("_touched")), "left_semi")
    days = [r[0] for r in versions.select("order_date").distinct().collect()]  # as many as the calendar has at most
    around = log.parts(log.rows().where(_on_days(days)))  # where orders of these days may have later versions
    current = latest_per_key(log.rows(around).select(*_SALES_COLUMNS), "order_id", "loaded_at").where(_on_days(days))
    # A row without orders stands for each day, so that the folder of a day that lost all its orders is replaced too.
    marks = spark.createDataFrame([(None, 0, None, 0, d) for d in days], _DAILY_SCHEMA)
    totals = daily_totals(current).select(*_DAILY_SCHEMA.names).union(marks)
    replace_parts(by_part(totals, files=1, part="order_date"), os.path.join(table_dir, "days"), "order_date")


def read_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored daily sales."""
    days = spark.read.schema(_DAILY_SCHEMA).parquet(os.path.join(table_dir, "days"))
    return days.where("orders > 0").select("order_date", "restaurant_id", "orders", "revenue", "customers")


def month_closing(month: F.Column, close_after: dt.timedelta) -> F.Column:
    """The moment at which a month's books close: some time after its last day ends."""
    return F.add_months(month, 1).cast("timestamp") + F.lit(close_after)


def monthly_sales_restatement(orders: DataFrame, close_after: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Sales of each month as known at its closing and now, and the change split into late orders and corrections.

    Every version is judged at the closing of its own month, so one pass serves all months. The session's time zone
    should be UTC, as closings are at midnight there.
    """
    rows = orders.select("order_id", "order_date", "total_amount", "loaded_at")
    first = F.min("loaded_at").over(Window.partitionBy("order_id"))
    spans = version_spans(rows, "order_id", "loaded_at").withColumn("first_known", first)
    closing = month_closing(F.col("month"), close_after)
    dated = spans.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date")).withColumn("closing", closing)
    now = F.col("known_until").isNull()
    at_close = (F.col("loaded_at") <= F.col("closing")) & (now | (F.col("known_until") > F.col("closing")))

    def total(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")

    sums = dated.groupBy("month").agg(
        total(at_close).alias("sales_at_close"),
        total(now).alias("sales_now"),
        total(now & (F.col("first_known") > F.col("closing"))).alias("late_amount"),
    )
    correction = F.col("sales_now") - F.col("sales_at_close") - F.col("late_amount")
    return sums.withColumn("correction_amount", correction.cast("decimal(20,2)"))


def amount_known_at_delivery(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each delivery attempt the order amount known when it was reported, and the current one."""
    attempts = latest_per_key(deliveries.select("delivery_id", "order_id", "rider_id", "updated_at"), "delivery_id", "updated_at")
    found = known_at(attempts, "updated_at", orders, "order_id", "loaded_at", F.col("total_amount"))
    return found.select(
        *attempts.columns,
        "known_since",
        F.col("known").alias("amount_known"),
        F.col("latest").alias("amount_now"),
        (F.col("latest") - F.col("known")).cast("decimal(11,2)").alias("amount_change"),
    )


# Reference SQL (DuckDB) over the raw tables.

ORDER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM food_orders),
o AS (
  SELECT *, row_number() OVER w AS n,
    (customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount) IS DISTINCT FROM
    lag((customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount)) OVER w AS changed
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount,
  loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
FROM o WHERE n = 1 OR changed
"""

DAILY_SALES_SQL = """
SELECT order_date, restaurant_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT customer_id) AS customers
FROM (SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
GROUP BY 1, 2
"""

MONTHLY_SALES_RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT order_id, order_date, total_amount, loaded_at FROM food_orders),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closing
  FROM v WHERE order_date IS NOT NULL),
at_close AS (
  SELECT m.month, v.* FROM months m JOIN v ON v.loaded_at <= m.closing
  QUALIFY row_number() OVER (PARTITION BY m.month, v.order_id ORDER BY v.loaded_at DESC) = 1),
now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
c AS (SELECT month, sum(total_amount) AS s FROM at_close WHERE date_trunc('month', order_date) = month GROUP BY 1),
n AS (
  SELECT m.month, sum(total_amount) AS s,
    sum(total_amount) FILTER (WHERE NOT EXISTS (SELECT 1 FROM at_close a WHERE a.month = m.month AND a.order_id = now.order_id)) AS late
  FROM months m JOIN now ON date_trunc('month', now.order_date) = m.month GROUP BY 1)
SELECT m.month, CAST(coalesce(c.s, 0) AS DECIMAL(20,2)) AS sales_at_close, CAST(coalesce(n.s, 0) AS DECIMAL(20,2)) AS sales_now,
  CAST(coalesce(n.late, 0) AS DECIMAL(20,2)) AS late_amount,
  CAST(coalesce(n.s, 0) - coalesce(c.s, 0) - coalesce(n.late, 0) AS DECIMAL(20,2)) AS correction_amount
FROM months m LEFT JOIN c USING (month) LEFT JOIN n USING (month)
"""

AMOUNT_KNOWN_AT_DELIVERY_SQL = """
WITH a AS (SELECT * FROM food_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1),
o AS (SELECT DISTINCT order_id, loaded_at, total_amount FROM food_orders),
known AS (
  SELECT a.delivery_id, o.loaded_at, o.total_amount FROM a JOIN o ON a.order_id = o.order_id AND o.loaded_at <= a.updated_at
  QUALIFY row_number() OVER (PARTITION BY a.delivery_id ORDER BY o.loaded_at DESC) = 1),
now AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT a.delivery_id, a.order_id, a.rider_id, a.updated_at, k.loaded_at AS known_since, k.total_amount AS amount_known,
  n.total_amount AS amount_now, CAST(n.total_amount - k.total_amount AS DECIMAL(11,2)) AS amount_change
FROM a LEFT JOIN known k ON k.delivery_id = a.delivery_id LEFT JOIN now n ON n.order_id = a.order_id
"""
