"""Monthly pay runs for riders: a ledger that is only ever added to.

A rider earns a share of the amount of every order they carried. A month's run pays what is known when its books close.
Orders that arrive later, and corrections of earlier ones, are settled by the next run, so no run is ever changed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_index, month_start
from ..operators.versions import version_spans
from ..streaming.batch_state import BatchState

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("month", T.DateType()),
        *[T.StructField(c, T.DecimalType(24, 2)) for c in ("earned", "adjustment", "payout", "due_to_date")],
    ]
)


def _run_of(moment: Column, close_after: dt.timedelta) -> Column:
    """The month of the first pay run that closes at ``moment`` or later."""
    return month_start((moment - F.lit(close_after + dt.timedelta(microseconds=1))).cast("date"))


def commissions(orders: DataFrame, deliveries: DataFrame, rate: Decimal, close_after: dt.timedelta) -> DataFrame:
    """What each run adds to or takes from a rider's dues: ``rider_id``, ``run``, ``amount`` and the part ``earned``.

    A commission rests on one version of an attempt and one of its order. It counts from the first run that knows both
    and takes in the order's date, until the first that knows a newer version of either. ``earned`` is the part on
    orders of the run's own month.
    """
    known = version_spans(orders.select("order_id", "order_date", "total_amount", "loaded_at"), "order_id", "loaded_at", "order_until")
    attempts = version_spans(deliveries.select("delivery_id", "order_id", "rider_id", "updated_at"), "delivery_id", "updated_at", "attempt_until")
    pairs = known.where("order_date is not null and total_amount is not null").join(attempts.where("rider_id is not null"), "order_id")
    month = month_start("order_date")
    since = F.greatest(month, _run_of(F.col("loaded_at"), close_after), _run_of(F.col("updated_at"), close_after))
    until = F.least(_run_of(F.col("order_until"), close_after), _run_of(F.col("attempt_until"), close_after))
    amount = F.col("total_amount") * F.lit(rate)
    counted = pairs.select("rider_id", month.alias("month"), since.alias("since"), until.alias("until"), amount.alias("amount"))
    counted = counted.where("until is null or since < until")
    begins = F.struct(F.col("since").alias("run"), F.col("amount"), F.when(F.col("since") == F.col("month"), F.col("amount")).alias("earned"))
    ends = F.struct(F.col("until").alias("run"), (-F.col("amount")).alias("amount"), F.lit(None).alias("earned"))
    return counted.select("rider_id", F.inline(F.array(begins, ends))).where("run is not null")


def add_pay_runs(
    spark: SparkSession,
    orders: DataFrame,
    deliveries: DataFrame,
    ledger_dir: str,
    rate: Decimal = Decimal("0.08"),
    close_after: dt.timedelta = dt.timedelta(days=1),
    closed_by: dt.datetime | None = None,
) -> None:
    """Add the runs of all months after the last one paid, up to that of the latest order.

    ``closed_by`` leaves out months whose books close after that moment, which a monthly job sets to the present. All new
    runs come from one pass over the tables. The session's time zone should be UTC.
    """
    ledger = BatchState(spark, ledger_dir)
    paid_until = ledger.newest("runs")
    first, last = orders.agg(month_start(F.min("order_date")), month_start(F.max("order_date"))).first()
    if closed_by is not None and last is not None:
        latest = (closed_by - close_after).date().replace(day=1) - dt.timedelta(days=1)
        last = min(last, latest.replace(day=1))
    if paid_until is not None:
        first = dt.date((paid_until + 1) // 12, (paid_until + 1) % 12 + 1, 1)
    if first is None or first > last:
        return
    # Whatever earlier runs should have known and did not is settled by the first new one.
    run = F.greatest("run", F.lit(first))
    changes = commissions(orders, deliveries, rate, close_after).where(F.col("run") <= F.lit(last))
    earned = F.when(F.col("run") >= F.lit(first), F.col("earned"))
    sums = changes.groupBy("rider_id", run.alias("month")).agg(F.sum("amount").alias("amount"), F.sum(earned).alias("earned"))
    by_month = Window.partitionBy("rider_id").orderBy("month")
    due = F.round(F.sum("amount").over(by_month), 2)
    paid = read_pay_runs(spark, ledger_dir).groupBy("rider_id").agg(F.sum("payout").alias("paid"))
    dues = sums.withColumn("due_to_date", due).join(paid, "rider_id", "left")
    before = F.coalesce(F.lag("due_to_date").over(by_month), F.col("paid"), F.lit(0))
    rows = dues.select("rider_id", "month", F.round(F.coalesce("earned", F.lit(0)), 2).alias("earned"), (F.col("due_to_date") - before).alias("payout"), "due_to_date")
    rows = rows.where("payout <> 0 or earned <> 0").withColumn("adjustment", F.col("payout") - F.col("earned"))
    ledger.write("runs", last.year * 12 + last.month - 1, rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA]))


def read_pay_runs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All pay runs: a row per rider and month that earned or paid anything."""
    runs = BatchState(spark, ledger_dir).read_all("runs", LEDGER_SCHEMA)
    return runs if runs is not None else spark.createDataFrame([], LEDGER_SCHEMA)


# Reference SQL (DuckDB) over the raw tables, one month after another.

RIDER_PAY_RUNS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount, loaded_at FROM food_orders),
a AS (SELECT DISTINCT delivery_id, order_id, rider_id, updated_at FROM food_deliveries),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closing
  FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS m
    FROM o)),
ko AS (SELECT m.month, o.* FROM months m JOIN o ON o.loaded_at <= m.closing
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.loaded_at DESC) = 1),
ka AS (SELECT m.month, a.* FROM months m JOIN a ON a.updated_at <= m.closing
  QUALIFY row_number() OVER (PARTITION BY m.month, a.delivery_id ORDER BY a.updated_at DESC) = 1),
due AS (
  SELECT ka.rider_id, ka.month, round(sum(0.08 * coalesce(total_amount, 0)), 2) AS due,
    round(coalesce(sum(0.08 * total_amount) FILTER (WHERE order_date >= ka.month), 0), 2) AS earned
  FROM ka JOIN ko ON ka.month = ko.month AND ka.order_id = ko.order_id
  WHERE rider_id IS NOT NULL AND order_date < ka.month + INTERVAL 1 MONTH GROUP BY 1, 2),
every AS (
  SELECT r.rider_id, m.month, coalesce(due, 0) AS due, coalesce(earned, 0) AS earned
  FROM (SELECT DISTINCT rider_id FROM due) r CROSS JOIN months m LEFT JOIN due d ON d.rider_id = r.rider_id AND d.month = m.month),
p AS (SELECT *, due - lag(due, 1, 0) OVER (PARTITION BY rider_id ORDER BY month) AS payout FROM every)
SELECT rider_id, month, CAST(earned AS DECIMAL(24,2)) AS earned, CAST(payout - earned AS DECIMAL(24,2)) AS adjustment,
  CAST(payout AS DECIMAL(24,2)) AS payout, CAST(due AS DECIMAL(24,2)) AS due_to_date
FROM p WHERE payout <> 0 OR earned <> 0
"""
