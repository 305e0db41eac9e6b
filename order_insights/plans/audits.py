"""Audits: repeated order versions, late loading, and orders at odds with their deliveries.

Orders can arrive more than once: exact re-sends (same ``loaded_at``) and
real corrections (a later ``loaded_at`` with changed values). Rows can also
reach the platform long after they were placed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import clock_micros_sql, placement_micros
from ..operators.relational import latest_per_key

MICROS_PER_MINUTE = 60_000_000.0


def _changed(value: str) -> F.Column:
    """Non-NULL values are not all equal, or some rows are NULL and some not."""
    nonnull = F.sum(F.when(F.col(value).isNotNull(), F.col("_copies")))
    # min <> max tests "not all equal" without a distinct aggregate (no Expand)
    return F.coalesce(F.min(value) != F.max(value), F.lit(False)) | (
        (F.coalesce(nonnull, F.lit(0)) > 0) & (F.coalesce(nonnull, F.lit(0)) < F.sum("_copies"))
    )


def order_version_audit(orders: DataFrame) -> DataFrame:
    """Orders held by two or more rows: versions, distinct versions, load span, what changed.

    Exact copies are first collapsed with a count (one partial aggregate over
    all columns), so the per-order step sees each distinct version once.
    """
    distinct_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per = distinct_rows.groupBy("order_id").agg(
        F.sum("_copies").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        _changed("total_amount").alias("amount_changed"),
        _changed("order_status").alias("status_changed"),
    )
    return per.where(F.col("versions") >= 2)


def late_arrival_audit(orders: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per placement day: rows, rows loaded more than ``late_after`` after placement, worst lag."""
    placed = placement_micros("order_date", "order_time")
    lag = F.unix_micros("loaded_at") - placed
    threshold = int(late_after.total_seconds() * 1_000_000)
    # NULL lags (no date or no valid time) are skipped by the aggregates and
    # days without any are dropped afterwards; a filter on the lag itself
    # would make Catalyst parse the clock text twice
    rows = orders.select("order_date", lag.alias("lag_us"))
    per = rows.groupBy("order_date").agg(
        F.count("lag_us").alias("rows_total"),
        F.count_if(F.col("lag_us") > threshold).alias("rows_late"),
        (F.max("lag_us").cast("double") / MICROS_PER_MINUTE).alias("max_lag_minutes"),
    )
    return per.where(F.col("order_date").isNotNull() & (F.col("rows_total") > 0))


def order_delivery_reconciliation(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders whose status and delivery attempts contradict each other, one row per issue.

    Current versions count. Attempts are reduced to one number per order before they meet the orders.
    """
    current = latest_per_key(orders.select("order_id", "order_status", "total_amount", "loaded_at"), "order_id", "loaded_at")
    attempts = latest_per_key(deliveries.select("delivery_id", "order_id", "delivery_status", "updated_at"), "delivery_id", "updated_at")
    folded = lambda status: F.lower(F.trim(status))
    delivered = attempts.where(folded("delivery_status") == "delivered").groupBy("order_id").agg(F.count(F.lit(1)).alias("delivered_attempts"))
    joined = current.join(delivered, "order_id", "left").na.fill(0, ["delivered_attempts"])
    status, count = folded("order_status"), F.col("delivered_attempts")
    issues = {
        "completed_not_delivered": (status == "completed") & (count == 0),
        "cancelled_but_delivered": (status == "cancelled") & (count > 0),
        "pending_but_delivered": (status == "pending") & (count > 0),
        "delivered_repeatedly": count > 1,
    }
    found = F.array_compact(F.array(*[F.when(applies, name) for name, applies in issues.items()]))
    return joined.select("order_id", F.explode(found).alias("issue"), "order_status", "delivered_attempts", "total_amount")


# Reference SQL (DuckDB) over the raw tables, with default parameters.

ORDER_DELIVERY_RECONCILIATION_SQL = """
WITH o AS (SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
a AS (SELECT * FROM food_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1),
j AS (
  SELECT o.order_id, order_status, total_amount, lower(trim(order_status)) AS s,
    (SELECT count(*) FROM a WHERE a.order_id = o.order_id AND lower(trim(delivery_status)) = 'delivered') AS n FROM o)
SELECT order_id, 'completed_not_delivered' AS issue, order_status, n AS delivered_attempts, total_amount FROM j WHERE s = 'completed' AND n = 0
UNION ALL SELECT order_id, 'cancelled_but_delivered', order_status, n, total_amount FROM j WHERE s = 'cancelled' AND n >= 1
UNION ALL SELECT order_id, 'pending_but_delivered', order_status, n, total_amount FROM j WHERE s = 'pending' AND n >= 1
UNION ALL SELECT order_id, 'delivered_repeatedly', order_status, n, total_amount FROM j WHERE n >= 2
"""

ORDER_VERSION_AUDIT_SQL = """
WITH d AS (
  SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount,
    loaded_at, count(*) AS k
  FROM food_orders GROUP BY ALL),
g AS (
  SELECT order_id, sum(k) AS versions, count(*) AS dv, min(loaded_at) AS f, max(loaded_at) AS l,
    count(DISTINCT total_amount) AS da, coalesce(sum(k) FILTER (WHERE total_amount IS NOT NULL), 0) AS na,
    count(DISTINCT order_status) AS ds, coalesce(sum(k) FILTER (WHERE order_status IS NOT NULL), 0) AS ns
  FROM d GROUP BY 1)
SELECT order_id, CAST(versions AS BIGINT) AS versions, CAST(dv AS BIGINT) AS distinct_versions,
  f AS first_loaded_at, l AS last_loaded_at,
  (da > 1 OR (na > 0 AND na < versions)) AS amount_changed, (ds > 1 OR (ns > 0 AND ns < versions)) AS status_changed
FROM g WHERE versions >= 2
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH t AS (
  SELECT order_date,
    epoch_us(loaded_at) - (date_diff('day', DATE '1970-01-01', order_date) * 86400000000
      + {clock_micros_sql('order_time')}) AS lag
  FROM food_orders WHERE order_date IS NOT NULL)
SELECT order_date, CAST(count(*) AS BIGINT) AS rows_total,
  CAST(count(*) FILTER (WHERE lag > 3600000000) AS BIGINT) AS rows_late,
  CAST(max(lag) AS DOUBLE) / 60000000.0 AS max_lag_minutes
FROM t WHERE lag IS NOT NULL GROUP BY 1
"""
